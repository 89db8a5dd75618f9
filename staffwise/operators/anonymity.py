"""Release employee rows only in groups that are large enough to hide in."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffwise.session import stored

# What can tell who somebody is, the first to be left out last.
IDENTIFYING = ["department", "gender", "racedesc", "hire_year"]
RELEASED = ["tenure_bucket", "performance_category", "is_terminated"]


def _same(left: DataFrame, right: DataFrame, columns: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[f"_{c}"]) for c in columns])


def release_levels(people: DataFrame, k: int, columns: list[str] = IDENTIFYING) -> DataFrame:
    """(``columns``, level): in which round each combination of values may be released, if in any.

    ``people`` has the ``columns`` and employee_id.  Round 1 groups by all columns; each later
    one leaves out one more, from the last, and looks only at what is not released yet.  A
    group is released whole once it has ``k`` different employees.
    """
    left, levels = stored(people.select(*columns, "employee_id").distinct(), "people"), []
    for level in range(1, len(columns) + 1):
        keys = columns[:len(columns) - level + 1]
        groups = left.groupBy(*keys).agg(F.count_distinct("employee_id").alias("_n")).where(F.col("_n") >= k)
        groups = groups.select(*[F.col(c).alias(f"_{c}") for c in keys], F.lit(level).alias("level"))
        marked = stored(left.join(groups, _same(left, groups, keys), "left").select(*columns, "employee_id", "level"), "people")
        levels.append(marked.where("level IS NOT NULL").select(*columns, "level").distinct())
        left = marked.where("level IS NULL").drop("level")
    return reduce(DataFrame.unionByName, levels)


def anonymous_extract(wide: DataFrame, k: int = 5) -> DataFrame:
    """Rows of the analytics table, each among at least ``k`` employees with the same identifying values.

    ``level`` is the round of :func:`release_levels` that released the row; columns which that
    round leaves out are null.  Rows that no round can release are withheld.  Repeated rows stay but
    don't make a group larger.
    """
    rows = wide.withColumn("hire_year", F.year("date_of_hire")).select(*IDENTIFYING, *RELEASED, "employee_id")
    levels = stored(release_levels(rows, k), "release-levels")
    levels = levels.select(*[F.col(c).alias(f"_{c}") for c in IDENTIFYING], "level")
    shown = [F.when(F.col("level") <= len(IDENTIFYING) - i, F.col(c)).alias(c) for i, c in enumerate(IDENTIFYING)]
    return rows.join(levels, _same(rows, levels, IDENTIFYING)).select("level", *shown, *RELEASED)
