"""CSV drop lines ingested as a stream into the raw employee table, with a quarantine.

Each micro-batch parses its lines once and writes two table versions keyed by
the batch id: the good rows and the rejected lines.  A replayed batch rewrites
the same versions, so every line is loaded exactly once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwise.operators.extract import good_lines, parse_extract_lines, rejected_lines
from staffwise.schemas import EXTRACT_LINES_SCHEMA
from staffwise.streaming.storage import committed_versions, version_path, write_version


def rows_root(table_dir: str) -> str:
    return f"{table_dir}/rows"


def quarantine_root(table_dir: str) -> str:
    return f"{table_dir}/quarantine"


def ingest_batch(batch: DataFrame, batch_id: int, table_dir: str) -> None:
    parsed = parse_extract_lines(batch).persist()
    try:
        write_version(good_lines(parsed), rows_root(table_dir), batch_id)
        write_version(rejected_lines(parsed), quarantine_root(table_dir), batch_id)
    finally:
        parsed.unpersist()


def _read_all(spark: SparkSession, root: str) -> DataFrame | None:
    paths = [version_path(root, b) for b in committed_versions(spark, root)]
    if not paths:
        return None
    return spark.read.parquet(*paths)


def ingested_rows(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """All rows the stream has appended so far."""
    return _read_all(spark, rows_root(table_dir))


def quarantined_lines(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """All lines the stream has set aside so far."""
    return _read_all(spark, quarantine_root(table_dir))


def run_extract_ingest(spark: SparkSession, source: str, table_dir: str, checkpoint: str,
                       max_files_per_trigger: int = 1, available_now: bool = True):
    """Start (or resume) ingestion of drop-line files; with ``available_now`` drain them."""
    stream = (spark.readStream.schema(EXTRACT_LINES_SCHEMA)
              .option("maxFilesPerTrigger", max_files_per_trigger).parquet(source))
    stream = stream.select(*[F.col(f.name) for f in EXTRACT_LINES_SCHEMA.fields])
    writer = (stream.writeStream
              .foreachBatch(lambda df, bid: ingest_batch(df, bid, table_dir))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query
