"""Star-schema dimensions and the joins that attach their ids to the fact.

Members of the four dimensions are the distinct values of a fact column; null
is a member and values compare exactly (case and spaces count).  Two keyings
exist: an MD5 hash key and a dense integer id 1..n for the BI model.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffwise.operators.keys import number_rows
from staffwise.session import scratch_path

log = logging.getLogger(__name__)

# dimension name -> fact column holding its members
DIMENSIONS: dict[str, str] = {
    "department": "department",
    "position": "position",
    "manager": "manager_name",
    "race": "racedesc",
}
# dimension name -> (id column added to the fact, name column added to the wide table)
DIMENSION_COLUMNS: dict[str, tuple[str, str | None]] = {
    "department": ("department_id", "department_name"),
    "position": ("position_id", "position_title"),
    "manager": ("manager_id", None),
    "race": ("race_id", "race_name"),
}


def dimension_members(fact: DataFrame,
                      dimensions: dict[str, str] = DIMENSIONS) -> DataFrame:
    """Distinct (dimension, member) pairs over the fact, null included.

    One scan serves all four dimensions; the distinct runs as a partial
    aggregate before the shuffle, so a member carried by most rows costs nothing.
    """
    pairs = F.array(*[
        F.struct(F.lit(name).alias("dimension"), F.col(col).cast("string").alias("member"))
        for name, col in dimensions.items()
    ])
    return fact.select(F.inline(pairs)).distinct()


def hashed_dimensions(members: DataFrame) -> DataFrame:
    """Add ``member_key``: lower-case hex MD5 of the member, null hashed as empty text."""
    return members.select(
        "dimension", "member",
        F.md5(F.coalesce(F.col("member"), F.lit(""))).alias("member_key"),
    )


def numbered_dimensions(members: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Number members 1..n within each dimension, in binary text order with null last.

    The result is written to the session's work folder, so that every later join
    sees the same ids and Spark picks the join by the real size of the table.
    """
    numbered = number_rows(members, [F.col("member").asc_nulls_last()], id_col="member_id",
                           group_by=["dimension"], num_partitions=num_partitions)
    path = scratch_path(members.sparkSession, "numbered-dimensions")
    numbered.write.parquet(path)
    return members.sparkSession.read.schema(numbered.schema).parquet(path)


def clean_dimensions(numbered: DataFrame, sentinel: str = "Unknown") -> DataFrame:
    """Drop null and exactly-``sentinel`` members, keeping the original ids (gaps appear)."""
    return numbered.where(F.col("member").isNotNull() & (F.col("member") != sentinel))


def dimension_key_clashes(hashed: DataFrame) -> DataFrame:
    """Hash keys shared by two or more members of one dimension (null and empty text)."""
    return (
        hashed.groupBy("dimension", "member_key")
        .agg(F.count(F.lit(1)).alias("members"))
        .where(F.col("members") > 1)
    )


def attach_dimension_ids(fact: DataFrame, numbered: DataFrame,
                         dimensions: dict[str, str] = DIMENSIONS,
                         with_names: bool = True) -> DataFrame:
    """Left-join each dimension on its member, null matching null; row count is kept."""
    out = fact
    for name, col in dimensions.items():
        id_col, name_col = DIMENSION_COLUMNS[name]
        dim = numbered.where(F.col("dimension") == name).select(
            F.col("member").alias(f"_{name}_member"), F.col("member_id").alias(id_col))
        out = out.join(dim, out[col].eqNullSafe(dim[f"_{name}_member"]), "left")
        if with_names and name_col is not None:
            out = out.withColumnRenamed(f"_{name}_member", name_col)
        else:
            out = out.drop(f"_{name}_member")
    return out
