"""Batch-versioned tables written by streaming micro-batches.

Each micro-batch writes a complete table version into ``<root>/batch=<id>``.
Spark's file commit makes a version visible only when the write finishes
(``_SUCCESS`` appears), so a batch replayed after a crash simply rewrites its
version with the same content, and readers always see the newest complete
version.  Paths go through the Hadoop file system API, so they may live on any
shared storage the cluster mounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staffwise.sources.files import file_names, is_file, path_exists
from staffwise.sources.tables import table_path


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Batch ids under ``root`` whose version finished writing, ascending."""
    names = [x for x in file_names(spark, root) if x.startswith("batch=")]
    return sorted(int(x.split("=", 1)[1]) for x in names if path_exists(spark, f"{root}/{x}/_SUCCESS"))


def version_path(root: str, batch_id: int) -> str:
    return f"{root}/batch={batch_id}"


def write_version(df: DataFrame, root: str, batch_id: int) -> None:
    """Write (or rewrite, on replay) the table version of ``batch_id``."""
    df.write.mode("overwrite").parquet(version_path(root, batch_id))


def latest_version(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    """The newest committed batch id, optionally only among those below ``before``."""
    ids = [b for b in committed_versions(spark, root) if before is None or b < before]
    return ids[-1] if ids else None


def stream_source_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """A path the file stream source accepts for table ``name``: its folder, or a
    glob matching exactly its single file."""
    path = table_path(spark, data_dir, name)
    return f"{path[:-1]}[{path[-1]}]" if is_file(spark, path) else path
