"""Row numbering and key checks.

``number_rows`` gives gap-free ids 1..n in a stated order without sending the
table through one task, which a global ``row_number()`` window would do:

1. range-partition the rows on the sort key (Spark samples the key to place
   the boundaries, so a hot key value is split when ``split_ties`` adds a
   tie-breaker);
2. sort within each partition and tag each row with its partition and its
   position in it;
3. checkpoint the tagged rows into the session's checkpoint folder: range
   boundaries come from a random sample, so a recomputation could place rows
   differently, while the checkpointed tags are plain data that every later
   read - and any retried task - sees identically;
4. count rows per partition (and group), a table of at most a few rows per
   partition, and turn the counts into offsets with a small window;
5. broadcast those offsets - their size is bounded by the partition count -
   and add them to the positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffwise.session import checkpoint_dir

_PID = "_nr_pid"
_POS = "_nr_pos"
_TIE = "_nr_tie"


def number_rows(df: DataFrame, order_by: list[Column], id_col: str = "id",
                group_by: list[str] | None = None, num_partitions: int | None = None,
                split_ties: bool = False) -> DataFrame:
    """Add ``id_col`` numbering rows 1..n (restarting per ``group_by``) in ``order_by`` order.

    Rows that tie on ``order_by`` take consecutive ids in an unspecified order.
    ``split_ties`` adds a per-row tie-breaker so that a value carried by a large
    share of the rows still spreads over several partitions; use it on inputs
    read straight from storage, whose row order is reproducible.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    group_by = list(group_by or [])
    keys = [F.col(g).asc_nulls_last() for g in group_by] + list(order_by)
    if split_ties:
        df = df.withColumn(_TIE, F.monotonically_increasing_id())
        keys = keys + [F.col(_TIE).asc()]
    ranged = df.repartitionByRange(n, *keys)
    positioned = ranged.sortWithinPartitions(*keys).select(
        "*",
        F.spark_partition_id().alias(_PID),
    ).withColumn(
        _POS, F.monotonically_increasing_id() - F.shiftleft(F.col(_PID).cast("long"), 33)
    )
    checkpoint_dir(spark)
    positioned = positioned.checkpoint(eager=True)

    counts = positioned.groupBy(_PID, *group_by).count()
    earlier_partitions = Window.partitionBy(*group_by).orderBy(_PID).rowsBetween(
        Window.unboundedPreceding, -1)
    if group_by:
        earlier_groups = Window.partitionBy(_PID).orderBy(
            *[F.col(g).asc_nulls_last() for g in group_by]).rowsBetween(Window.unboundedPreceding, -1)
        before_in_partition = F.coalesce(F.sum("count").over(earlier_groups), F.lit(0))
    else:
        before_in_partition = F.lit(0)
    group_keys = [f"_nr_g{i}" for i in range(len(group_by))]
    offsets = counts.select(
        F.col(_PID).alias("_nr_opid"), *[F.col(g).alias(k) for g, k in zip(group_by, group_keys)],
        (F.coalesce(F.sum("count").over(earlier_partitions), F.lit(0)) - before_in_partition)
        .cast("long").alias("_nr_offset"),
    )

    cond = [F.col(_PID) == F.col("_nr_opid")] + [
        F.col(g).eqNullSafe(F.col(k)) for g, k in zip(group_by, group_keys)
    ]
    out = positioned.join(F.broadcast(offsets), cond, "inner")
    keep = [c for c in df.columns if c != _TIE]
    return out.select(*keep, (F.col(_POS) + F.col("_nr_offset") + 1).alias(id_col))


def key_violations(df: DataFrame, key: str) -> DataFrame:
    """Key values that are null or carried by more than one row, with their row counts."""
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col(key).isNull() | (F.col("rows") > 1))
    )


def review_keys(df: DataFrame, key: str) -> DataFrame:
    """The distinct rows of ``df`` with their ``copies`` and the ``reason`` to set them aside.

    The reason is ``missing_key`` for a null key, ``conflicting_rows`` where a key has several
    different rows, and null for rows that may be loaded.  ``df`` is read twice.
    """
    rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    conflicts = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
    reason = F.when(F.col(key).isNull(), "missing_key").when(F.col("_rows").isNotNull(), "conflicting_rows")
    return rows.join(conflicts, key, "left").select(*df.columns, "copies", reason.alias("reason"))


def require_rows(df: DataFrame, what: str = "table") -> None:
    """Raise when ``df`` has no rows."""
    if df.isEmpty():
        raise ValueError(f"{what} has no rows")
