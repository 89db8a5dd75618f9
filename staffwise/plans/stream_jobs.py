"""Jobs that run the streaming pipelines over a data folder until its files are drained.

Each run keeps its tables and stream checkpoint in a new folder under the
session's checkpoint folder, then returns the final table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staffwise.plans.extract_jobs import read_extract_lines
from staffwise.plans.feed_jobs import CURRENT_EMPLOYEES_MERGE_SQL
from staffwise.plans.model import DEFAULT_AS_OF, read_raw_employees
from staffwise.plans.sql_text import model_ctes
from staffwise.schemas import RAW_NAMES
from staffwise.session import scratch_path
from staffwise.streaming import current, extract, monthly
from staffwise.streaming.storage import stream_source_path


def stream_current_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current employee table after streaming the whole feed onto the base extract."""
    table_dir = scratch_path(spark, "current-employees")
    current.run_current_employees(read_raw_employees(spark, data_dir),
                                  stream_source_path(spark, data_dir, "employee_feed"),
                                  table_dir, f"{table_dir}/_checkpoint")
    return current.current_state(spark, table_dir)


def stream_extract_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw employee rows appended by streaming every CSV drop line."""
    table_dir = scratch_path(spark, "extract-ingest")
    extract.run_extract_ingest(spark, stream_source_path(spark, data_dir, "extract_lines"),
                               table_dir, f"{table_dir}/_checkpoint")
    rows = extract.ingested_rows(spark, table_dir)
    if rows is None:
        lines = read_extract_lines(spark, data_dir).limit(0)
        return extract.good_lines(extract.parse_extract_lines(lines))
    return rows.select("file_name", "line_no", *RAW_NAMES)


def stream_monthly_attrition(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF
                             ) -> DataFrame:
    """Monthly attrition of the current employee table after streaming the whole feed."""
    table_dir = scratch_path(spark, "monthly-attrition")
    monthly.run_monthly_attrition(read_raw_employees(spark, data_dir),
                                  stream_source_path(spark, data_dir, "employee_feed"),
                                  table_dir, f"{table_dir}/_checkpoint", as_of)
    return monthly.latest_monthly(spark, table_dir)


STREAM_MONTHLY_ATTRITION_SQL = model_ctes(
    DEFAULT_AS_OF, source="current_rows",
    before="current_rows AS (" + CURRENT_EMPLOYEES_MERGE_SQL + "), ") + "SELECT * FROM monthly"
