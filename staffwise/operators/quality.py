"""Data-quality reports on the raw extract and the BI model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffwise.functions import parse_mixed_date, parse_number
from staffwise.operators.keys import key_violations
from staffwise.operators.star import DIMENSION_COLUMNS
from staffwise.schemas import RAW_COLUMNS

# Raw text columns the cleaning parses, by parser.
DATE_TEXT_COLUMNS = ["dob", "dateofhire", "dateoftermination", "lastperformancereview_date"]
NUMBER_TEXT_COLUMNS = ["salary", "engagementsurvey", "empsatisfaction"]


def raw_key_violations(raw: DataFrame, key: str = "empid") -> DataFrame:
    """Key values (as stored, untrimmed) that are null or carried by more than one row."""
    return key_violations(raw, key).select(key, F.col("rows").cast("long"))


def raw_quality_profile(raw: DataFrame, columns: list[tuple[str, str]] = RAW_COLUMNS
                        ) -> DataFrame:
    """Per raw column: rows, nulls, blanks, values the cleaning cannot parse, distinct values.

    The table is unpivoted to (column, value) and reduced to distinct pairs
    with counts first, so the parsers run once per distinct value and every
    measure is a sum over the pairs.
    """
    present = [(c, kind) for c, kind in columns if c in raw.columns]
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c, _ in present
    ])
    counted = raw.select(F.inline(pairs)).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("cnt"))
    v = F.col("value")
    name = F.col("column_name")
    int_cols = [c for c, kind in present if kind == "int"]
    blank = v.isNotNull() & (F.trim(v) == "")
    unparsed = (
        F.when(name.isin(*DATE_TEXT_COLUMNS), parse_mixed_date(v).isNull())
        .when(name.isin(*NUMBER_TEXT_COLUMNS), parse_number(v).isNull())
    )
    order = F.array(*[F.lit(c) for c, _ in present])
    per_column = counted.groupBy("column_name").agg(
        F.sum("cnt").cast("long").alias("rows"),
        F.coalesce(F.sum(F.when(v.isNull(), F.col("cnt"))), F.lit(0)).cast("long").alias("nulls"),
        F.coalesce(F.sum(F.when(blank, F.col("cnt"))), F.lit(0)).cast("long").alias("blanks"),
        F.coalesce(F.sum(F.when(v.isNotNull() & ~blank & unparsed, F.col("cnt"))), F.lit(0))
        .cast("long").alias("unparsed"),
        F.count(v).cast("long").alias("distinct_values"),
    )
    parsed_cols = DATE_TEXT_COLUMNS + NUMBER_TEXT_COLUMNS
    every = raw.sparkSession.range(1).select(F.explode(order).alias("column_name"))
    counts = ["rows", "nulls", "blanks", "unparsed", "distinct_values"]
    per_column = every.join(per_column, "column_name", "left").fillna(0, counts)
    return per_column.select(
        "column_name", "rows", "nulls",
        F.when(~name.isin(*int_cols), F.col("blanks")).alias("blanks"),
        F.when(name.isin(*parsed_cols), F.col("unparsed")).alias("unparsed"),
        "distinct_values",
    ).orderBy(F.array_position(order, name))


def orphan_dimension_ids(bi: DataFrame, numbered: DataFrame, clean_dims: DataFrame) -> DataFrame:
    """Dimension ids referenced by BI fact rows but missing from the clean dimensions."""
    pairs = F.array(*[
        F.struct(F.lit(dim).alias("dimension"), F.col(id_col).alias("member_id"))
        for dim, (id_col, _) in DIMENSION_COLUMNS.items()
    ])
    refs = bi.select(F.inline(pairs)).groupBy("dimension", "member_id").agg(
        F.count(F.lit(1)).cast("long").alias("rows"))
    missing = refs.join(clean_dims.select("dimension", "member_id"),
                        ["dimension", "member_id"], "left_anti")
    return missing.join(numbered.select("dimension", "member_id", "member"),
                        ["dimension", "member_id"], "left").select("dimension", "member", "rows")
