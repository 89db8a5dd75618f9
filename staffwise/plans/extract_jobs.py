"""Jobs over raw CSV drop lines: the loaded rows and the quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwise.operators import extract
from staffwise.schemas import EXTRACT_LINES_SCHEMA
from staffwise.sources import read_table


def read_extract_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The drop-file lines of ``data_dir`` in their declared schema."""
    return read_table(spark, data_dir, "extract_lines", schema=EXTRACT_LINES_SCHEMA)


def ingest_extract_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good drop lines parsed into the 36-column raw schema, with file and line number."""
    return extract.good_lines(extract.parse_extract_lines(read_extract_lines(spark, data_dir)))


def extract_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed drop lines with their field count and the reason they were set aside."""
    return extract.rejected_lines(extract.parse_extract_lines(read_extract_lines(spark, data_dir)))
