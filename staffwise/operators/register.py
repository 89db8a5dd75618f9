"""A register of dimension members whose ids last from refresh to refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffwise.operators.keys import number_rows
from staffwise.operators.star import DIMENSIONS

REGISTER_SCHEMA = "dimension string, member string, member_id bigint, first_batch bigint"


def batch_members(rows: DataFrame, batch: str | None = None) -> DataFrame:
    """(dimension, member, first_batch) for all members in cleaned ``rows``; null is a member.

    ``batch`` names the column with the delivery batch; without it first_batch is null.
    """
    first = F.col(batch).cast("long") if batch else F.lit(None).cast("long")
    pairs = F.array(*[F.struct(F.lit(name).alias("dimension"), F.col(c).cast("string").alias("member")) for name, c in DIMENSIONS.items()])
    return rows.select(F.inline(pairs), first.alias("first_batch")).groupBy("dimension", "member").agg(F.min("first_batch").alias("first_batch"))


def same_member(left: DataFrame, right: DataFrame):
    """Whether rows of two tables stand for the same member, null included."""
    return (left["dimension"] == right["dimension"]) & left["member"].eqNullSafe(right["member"])


def extended_register(register: DataFrame, members: DataFrame) -> DataFrame:
    """``register`` with those of the ``members`` that it lacks.

    New members take the next ids of their dimension, those of earlier batches first.  Ids that
    were given are never changed, so adding members in one run or several gives the same ids
    to the same batches.
    """
    new = members.join(register, same_member(members, register), "left_anti")
    numbered = number_rows(new, [F.col("first_batch").asc_nulls_first(), F.col("member").asc_nulls_last()], id_col="_n", group_by=["dimension"])
    taken = register.groupBy("dimension").agg(F.max("member_id").alias("_taken"))  # one row for each dimension
    added = numbered.join(F.broadcast(taken), "dimension", "left").select(
        "dimension", "member", (F.col("_n") + F.coalesce("_taken", F.lit(0))).cast("long").alias("member_id"), "first_batch")
    return register.unionByName(added)
