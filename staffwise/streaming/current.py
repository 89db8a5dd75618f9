"""The current employee table kept up to date from the record feed read as a stream.

Each micro-batch is reduced to the latest version per employee and merged
into the previous table version with the same reduction
(:func:`staffwise.operators.feed.latest_versions`).  That reduction takes the
maximum by version order, so it is idempotent and independent of how the feed
is cut into batches or in which order files arrive: a late, older version
never replaces a newer one, and re-sent or repeated rows change nothing.
Deletions are kept as tombstones so that a late older version cannot revive
a deleted employee.

Every batch rewrites the table, so batches are cut by size: a backlog takes at most
``MOST_BATCHES`` or so, however many files it has, and the work grows with the feed alone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from staffwise.operators.feed import base_versions, current_rows, feed_versions, latest_versions
from staffwise.schemas import FEED_SCHEMA
from staffwise.sources.files import total_size
from staffwise.streaming.storage import latest_version, version_path, write_version

INITIAL_BATCH = -1
SMALLEST_BATCH = 256 << 20  # bytes of feed files
MOST_BATCHES = 8


def state_root(table_dir: str) -> str:
    return f"{table_dir}/versions"


def initialise(base: DataFrame, table_dir: str) -> None:
    """Write the starting table version from the base extract, unless one exists."""
    spark = base.sparkSession
    root = state_root(table_dir)
    if latest_version(spark, root) is None:
        write_version(latest_versions(base_versions(base)), root, INITIAL_BATCH)


def upsert_batch(batch: DataFrame, batch_id: int, table_dir: str,
                 after: Callable[[SparkSession, DataFrame, int], None] | None = None) -> None:
    """Merge one micro-batch of feed rows into the newest table version before it."""
    spark = batch.sparkSession
    root = state_root(table_dir)
    previous = latest_version(spark, root, before=batch_id)
    state = spark.read.parquet(version_path(root, previous))
    merged = latest_versions(state.unionByName(feed_versions(batch)))
    write_version(merged, root, batch_id)
    if after is not None:
        after(spark, current_state(spark, table_dir, batch_id), batch_id)


def current_state(spark: SparkSession, table_dir: str, batch_id: int | None = None) -> DataFrame:
    """The current employee rows of the newest (or the given) table version."""
    root = state_root(table_dir)
    version = batch_id if batch_id is not None else latest_version(spark, root)
    return current_rows(spark.read.parquet(version_path(root, version)))


def batch_size(spark: SparkSession, feed_source: str, table_dir: str) -> int:
    """Bytes of feed files worth a rewrite of the table: as many as it has, or a fixed share of a larger feed."""
    root = state_root(table_dir)
    table = total_size(spark, version_path(root, latest_version(spark, root)))
    return max(SMALLEST_BATCH, table, total_size(spark, feed_source) // MOST_BATCHES)


def run_current_employees(base: DataFrame, feed_source: str, table_dir: str,
                          checkpoint: str, max_files_per_trigger: int | None = None,
                          after: Callable[[SparkSession, DataFrame, int], None] | None = None,
                          available_now: bool = True):
    """Start (or resume) the upsert stream; with ``available_now`` run until the feed is drained.

    Progress lives in ``checkpoint``: after a stop, a restart continues with the
    first file not yet committed, and a batch that was written but not
    committed is rewritten identically.  A batch takes files up to :func:`batch_size`, or
    ``max_files_per_trigger`` files.
    """
    spark = base.sparkSession
    initialise(base, table_dir)
    limit = (("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger
             else ("maxBytesPerTrigger", batch_size(spark, feed_source, table_dir)))
    stream = spark.readStream.schema(FEED_SCHEMA).option(*limit).parquet(feed_source)
    writer = (stream.writeStream
              .foreachBatch(lambda df, bid: upsert_batch(df, bid, table_dir, after))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query
