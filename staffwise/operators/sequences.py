"""Ordered sequences per key that stay parallel when one key holds many rows.

A window partitioned only by the key sends every row of that key to one task.
Here rows are split into *runs*: (key, chunk), where the chunk is a coarse
bucket that respects the order (a day of the ordering timestamp, say).  Windows
run per run; what crosses a run boundary - the last row of the previous run, or
a running total - comes from one aggregate row per run, and those are few per
key even for the hottest key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_CHUNK = "_seq_chunk"


def _desc(order: list[Column | str]) -> list[Column]:
    out = []
    for c in order:
        col = F.col(c) if isinstance(c, str) else c
        out.append(col.desc_nulls_last())
    return out


def _asc(order: list[Column | str]) -> list[Column]:
    return [(F.col(c) if isinstance(c, str) else c).asc_nulls_first() for c in order]


def neighbour_values(df: DataFrame, key: str, order: list[str], chunk: Column,
                     values: list[str], prefix: str, forward: bool = False) -> DataFrame:
    """Add ``prefix + v`` holding ``v`` of the previous row (``forward``: the next row) of the key.

    ``order`` columns sort ascending with nulls first; ``chunk`` must be
    non-decreasing along that order within a key.  Null when there is no such row.
    """
    df = df.withColumn(_CHUNK, chunk)
    order_cols = _desc(order) if forward else _asc(order)
    w = Window.partitionBy(key, _CHUNK).orderBy(*order_cols)
    local = df.select(
        "*", *[F.lag(v).over(w).alias(prefix + v) for v in values],
        (F.row_number().over(w) == 1).alias("_seq_first"))
    ordering = F.struct(*[F.col(c) for c in order])
    pick = F.min_by if forward else F.max_by
    edge = df.groupBy(key, _CHUNK).agg(pick(F.struct(*values), ordering).alias("_seq_edge"))
    runs = Window.partitionBy(key).orderBy(
        F.col(_CHUNK).desc_nulls_last() if forward else F.col(_CHUNK).asc_nulls_first())
    boundary = edge.select(key, _CHUNK, F.lag("_seq_edge").over(runs).alias("_seq_edge"))
    out = local.join(boundary, [key, _CHUNK], "left")
    return out.withColumns({
        prefix + v: F.when(F.col("_seq_first"), F.col("_seq_edge")[v])
        .otherwise(F.col(prefix + v)) for v in values
    }).drop("_seq_first", "_seq_edge", _CHUNK)


def sequence_numbers(df: DataFrame, key: str, order: list[str], chunk: Column,
                     target: str) -> DataFrame:
    """Number the rows of each key 1, 2, ... in ``order`` (ascending, nulls first)."""
    df = df.withColumn(_CHUNK, chunk)
    w = Window.partitionBy(key, _CHUNK).orderBy(*_asc(order))
    local = df.withColumn("_seq_local", F.row_number().over(w))
    sizes = df.groupBy(key, _CHUNK).agg(F.count(F.lit(1)).alias("_seq_n"))
    before = Window.partitionBy(key).orderBy(F.col(_CHUNK).asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = sizes.select(key, _CHUNK, F.coalesce(F.sum("_seq_n").over(before), F.lit(0))
                           .alias("_seq_offset"))
    out = local.join(offsets, [key, _CHUNK], "left")
    return out.withColumn(target, (F.col("_seq_offset") + F.col("_seq_local")).cast("int")).drop(
        "_seq_local", "_seq_offset", _CHUNK)


def prior_maximum(df: DataFrame, key: str, order_micros: Column, chunk: Column, value: str,
                  target: str) -> DataFrame:
    """Add ``target``: the greatest ``value`` among rows of the key strictly earlier in order.

    ``order_micros`` is a numeric ordering (microseconds); equal positions do
    not see each other.
    """
    df = df.withColumn(_CHUNK, chunk).withColumn("_seq_pos", order_micros)
    w = Window.partitionBy(key, _CHUNK).orderBy("_seq_pos").rangeBetween(
        Window.unboundedPreceding, -1)
    local = df.withColumn("_seq_local", F.max(value).over(w))
    per_run = df.groupBy(key, _CHUNK).agg(F.max(value).alias("_seq_run_max"))
    before = Window.partitionBy(key).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carried = per_run.select(key, _CHUNK, F.max("_seq_run_max").over(before).alias("_seq_prev"))
    out = local.join(carried, [key, _CHUNK], "left")
    return out.withColumn(target, F.greatest("_seq_local", "_seq_prev")).drop(
        "_seq_local", "_seq_prev", "_seq_pos", _CHUNK)


def ntz_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a timestamp without time zone; no time zone applies."""
    t = F.col(ts) if isinstance(ts, str) else ts
    days = F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("long")
    seconds = F.date_part(F.lit("SECOND"), t)
    return (days * F.lit(86_400_000_000) + F.hour(t).cast("long") * F.lit(3_600_000_000)
            + F.minute(t).cast("long") * F.lit(60_000_000)
            + (seconds * F.lit(1_000_000)).cast("long"))
