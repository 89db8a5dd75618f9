"""Session helpers: a configured local session and the shared work folder.

Jobs that must cut lineage or write intermediate tables use the folder named by
``spark.checkpoint.dir``.  On a cluster that setting must point at shared
storage; a private temporary folder is created only for local sessions that
leave it unset.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "staffwise", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the operators assume.

    Adaptive execution stays on so that joins against small dimensions become
    broadcast joins once their real size is known, skewed join partitions are
    split, and tiny shuffle outputs are coalesced.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating a local one if unset.

    The folder comes from ``spark.checkpoint.dir`` (or an earlier
    ``setCheckpointDir``).  Only a local-mode session without that setting gets
    a fresh private folder; any other session must name shared storage.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if current:
            sc.setCheckpointDir(current)
    if not current:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "that every executor can reach"
            )
        current = tempfile.mkdtemp(prefix="staffwise-checkpoint-")
        sc.setCheckpointDir(current)
    return current.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint folder for one run."""
    return f"{checkpoint_dir(spark)}/staffwise/{name}-{uuid.uuid4().hex[:12]}"


def work_path(spark: SparkSession, name: str) -> str:
    """A stable folder path under the checkpoint folder, reused across runs."""
    return f"{checkpoint_dir(spark)}/staffwise/{name}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the work folder and read back, which cuts its lineage and shows its real size."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
