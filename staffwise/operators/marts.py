"""BI marts: the slim, filtered employee fact and the monthly export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staffwise.schemas import BI_DROPPED_COLUMNS

# Rows missing any of these (after 'Unknown' becomes null) leave the BI fact, in this order.
BI_REQUIRED_COLUMNS: list[str] = [
    "racedesc", "employee_id", "department_id", "position_id", "gender", "salary",
    "date_of_hire", "performance_category",
]


def sentinel_to_null(df: DataFrame, sentinel: str = "Unknown") -> DataFrame:
    """Null every text cell exactly equal to ``sentinel`` (case and spaces count)."""
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({
        c: F.when(F.col(c) == sentinel, F.lit(None).cast("string")).otherwise(F.col(c))
        for c in text})


def slim_wide(wide: DataFrame, drop: list[str] = BI_DROPPED_COLUMNS) -> DataFrame:
    """Drop the name columns the BI model reaches through ids; absent ones are ignored."""
    return wide.drop(*[c for c in drop if c in wide.columns])


def bi_employee_fact(wide: DataFrame, required: list[str] = BI_REQUIRED_COLUMNS) -> DataFrame:
    """Slim the wide table, null 'Unknown' text, keep complete rows with a known race."""
    slim = sentinel_to_null(slim_wide(wide))
    return slim.dropna(subset=[c for c in required if c in slim.columns])


def bi_filter_report(wide: DataFrame, required: list[str] = BI_REQUIRED_COLUMNS) -> DataFrame:
    """Per completeness rule, in rule order: rows failing it, and rows it removes first."""
    slim = sentinel_to_null(slim_wide(wide))
    present = [c for c in required if c in slim.columns]
    aggs = []
    for i, c in enumerate(present):
        earlier_pass = [F.col(p).isNotNull() for p in present[:i]]
        first = F.col(c).isNull()
        for cond in earlier_pass:
            first = first & cond
        aggs += [F.count_if(F.col(c).isNull()).alias(f"f{i}"), F.count_if(first).alias(f"x{i}")]
    totals = slim.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(i).alias("rule_order"), F.lit(c).alias("rule"),
                 F.col(f"f{i}").alias("failing"), F.col(f"x{i}").alias("first_failing"))
        for i, c in enumerate(present)
    ])
    return (totals.select(F.inline(rows))
            .orderBy("rule_order")
            .select("rule", F.col("failing").cast("long"), F.col("first_failing").cast("long")))


def bi_monthly_fact(monthly: DataFrame) -> DataFrame:
    """Six export columns of the monthly table, month renamed, rows with a null dropped."""
    return monthly.select(
        F.col("event_month").alias("month"), "employees_start", "employees_left",
        "attrition_rate", "attrition_percent", "attrition_rolling3m_pct",
    ).dropna()


def attrition_trend(monthly: DataFrame) -> DataFrame:
    """Month, percent and rolling percent, in month order (the trend chart's data)."""
    return monthly.select("event_month", "attrition_percent",
                          "attrition_rolling3m_pct").orderBy("event_month")
