"""Monthly attrition kept current while employee records stream in.

After each micro-batch updates the current employee table, the monthly table
is recomputed from that table version and written as a version of its own, so
months revised by late terminations or late records are rewritten.  The
monthly table has one row per calendar month with events, so its versions
stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staffwise.plans.model import DEFAULT_AS_OF, WorkforceModel
from staffwise.schemas import RAW_NAMES
from staffwise.streaming.current import (
    INITIAL_BATCH,
    current_state,
    initialise,
    run_current_employees,
)
from staffwise.streaming.storage import latest_version, version_path, write_version


def monthly_root(table_dir: str) -> str:
    return f"{table_dir}/monthly"


def monthly_from_current(current: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Monthly attrition of the current employee rows, as if run once on them."""
    return WorkforceModel(current.select(*RAW_NAMES), as_of).monthly


def run_monthly_attrition(base: DataFrame, feed_source: str, table_dir: str, checkpoint: str,
                          as_of=DEFAULT_AS_OF, max_files_per_trigger: int | None = None,
                          available_now: bool = True):
    """Stream the feed into the current table and rewrite the monthly table every batch."""
    def refresh(spark: SparkSession, current: DataFrame, batch_id: int) -> None:
        write_version(monthly_from_current(current, as_of), monthly_root(table_dir), batch_id)

    spark = base.sparkSession
    initialise(base, table_dir)
    if latest_version(spark, monthly_root(table_dir)) is None:
        start = current_state(spark, table_dir, INITIAL_BATCH)
        write_version(monthly_from_current(start, as_of), monthly_root(table_dir), INITIAL_BATCH)
    return run_current_employees(base, feed_source, table_dir, checkpoint,
                                 max_files_per_trigger, after=refresh,
                                 available_now=available_now)


def latest_monthly(spark: SparkSession, table_dir: str) -> DataFrame:
    root = monthly_root(table_dir)
    return spark.read.parquet(version_path(root, latest_version(spark, root)))
