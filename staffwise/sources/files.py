"""Look at files through Spark's file systems, wherever the cluster keeps them."""

from __future__ import annotations

from pyspark.sql import SparkSession


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the path in its terms."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    system, own = file_system(spark, path)
    return bool(system.exists(own))


def is_file(spark: SparkSession, path: str) -> bool:
    system, own = file_system(spark, path)
    return bool(system.exists(own)) and bool(system.getFileStatus(own).isFile())


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """The names in a folder, sorted; none if it doesn't exist."""
    system, own = file_system(spark, folder)
    return sorted(x.getPath().getName() for x in system.listStatus(own)) if system.exists(own) else []


def total_size(spark: SparkSession, pattern: str) -> int:
    """Bytes of all files and folders that a path or glob pattern matches."""
    system, own = file_system(spark, pattern)
    return sum(system.getContentSummary(x.getPath()).getLength() for x in system.globStatus(own) or ())


def create_empty_file(spark: SparkSession, path: str) -> None:
    """Create a file that must not exist yet."""
    system, own = file_system(spark, path)
    system.create(own, False).close()
