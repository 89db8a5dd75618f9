"""Scans and sinks.

* ``read_table`` - full scan of a stored table (Parquet folder or file, or a
  catalog table), with an optional declared schema.
* ``read_raw_csv`` - the HR CSV extract in its declared 36-column schema; quoted
  empty fields stay empty text, unquoted empty fields are null.
* ``read_jdbc`` - a partitioned JDBC read for extracts kept in a database.
* ``write_table`` - a new Parquet table and its row count.
* ``export_csv`` / ``read_csv_export`` - BI exports with a header row that
  read back to exactly the rows written (untrimmed text, empty text distinct
  from null, doubled quotes).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import types as T

from staffwise.schemas import RAW_SCHEMA
from staffwise.sources.files import path_exists

# A null marker that never occurs in data: with it, an unquoted empty CSV field
# reads as null and a quoted empty field ("") reads as empty text.
_NULL_MARKER = "\u0000<null>\u0000"


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Path of table ``name`` under ``data_dir``: the folder ``name`` if only that exists, else ``name.parquet``."""
    folder = f"{data_dir.rstrip('/')}/{name}"
    file = f"{folder}.parquet"
    return folder if not path_exists(spark, file) and path_exists(spark, folder) else file


def read_table(spark: SparkSession, data_dir: str | None, name: str,
               schema: T.StructType | None = None, missing_ok: bool = False) -> DataFrame:
    """Scan table ``name``: a Parquet file or folder under ``data_dir``, or a catalog table.

    With ``missing_ok`` a missing table yields an empty frame of ``schema``
    instead of an error.
    """
    try:
        if data_dir is None:
            df = spark.read.table(name)
        else:
            reader = spark.read
            if schema is not None:
                reader = reader.schema(schema)
            df = reader.parquet(table_path(spark, data_dir, name))
    except Exception:
        if missing_ok and schema is not None:
            return spark.createDataFrame([], schema)
        raise
    return df


def read_raw_csv(spark: SparkSession, path: str, schema: T.StructType = RAW_SCHEMA,
                 line_break: str = "\n") -> DataFrame:
    """HR CSV files whose header names the columns of the declared schema, in order.

    Every value is read exactly, line breaks inside quotes included, so each file is
    one task.  A malformed record or another header fails the load, as a bulk database load
    would; CSV drop files with bad lines go through
    :func:`staffwise.operators.extract.parse_extract_lines` instead.
    """
    return _exact_csv(spark, schema).option("enforceSchema", False).option("lineSep", line_break).csv(path)


def _exact_csv(spark: SparkSession, schema: T.StructType) -> DataFrameReader:
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", _NULL_MARKER)
        .option("multiLine", True)  # text may hold line breaks
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
    )


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read a database table over JDBC, split into parallel range reads when a column is given.

    Credentials travel in ``properties``; none are stored by the library.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or 8))
        )
    return reader.load()


def write_table(df: DataFrame, path: str) -> int:
    """Write ``df`` as a new Parquet table; return the rows written, counted in the files' footers."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path).count()


def export_csv(df: DataFrame, path: str, single_file: bool = False) -> int:
    """Write a BI export with a header row, replacing an earlier one; return rows written.

    Text is written untrimmed, empty text as ``""`` and null as an empty field,
    and quotes inside text are doubled.  ``single_file`` gathers small tables
    (dimensions, monthly series) into one part file.  The row count is read
    back from the written export.
    """
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return read_csv_export(df.sparkSession, path, df.schema).count()


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an export written by :func:`export_csv` back with its schema."""
    return _exact_csv(spark, schema).csv(path)
