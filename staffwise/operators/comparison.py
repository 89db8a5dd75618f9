"""Compare two states of a table value by value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def changed_values(before: DataFrame, after: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """(key, change, column_name, old_value, new_value) for whatever differs between two tables.

    Rows are matched on ``key``, which must be unique in both.  A row in only one table gives
    one ``added`` or ``removed`` row; a row in both gives one ``changed`` row for each of
    ``columns`` whose values differ.  A null differs from any value, but not from a null.
    Values are shown as Spark casts them to text.
    """
    old, new = (df.select(key, F.struct(*columns).alias(side)) for df, side in ((before, "_old"), (after, "_new")))
    cells = F.array(*[F.struct(
        F.lit("changed").alias("change"), F.lit(c).alias("column_name"), F.col("_old")[c].cast("string").alias("old_value"),
        F.col("_new")[c].cast("string").alias("new_value"), (~F.col("_old")[c].eqNullSafe(F.col("_new")[c])).alias("_differs"))
        for c in columns])
    nothing = F.lit(None).cast("string")
    alone = F.array(F.struct(F.when(F.col("_old").isNull(), "added").otherwise("removed").alias("change"), nothing.alias("column_name"),
                             nothing.alias("old_value"), nothing.alias("new_value"), F.lit(True).alias("_differs")))
    rows = F.when(F.col("_old").isNull() | F.col("_new").isNull(), alone).otherwise(cells)
    return old.join(new, key, "full").select(key, F.inline(rows)).where("_differs").drop("_differs")
