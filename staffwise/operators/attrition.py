"""Monthly attrition and its rolling mean.

``employees_start`` counts the distinct employees having their one event in the
month: leavers by termination month plus staff still employed by hire month.
It is neither hires nor opening headcount (see ``workforce.monthly_headcount``
for that).  Months without events have no row, and the three-month rolling
mean spans three *rows*, skipping gaps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffwise.schemas import MONTHLY_COLUMNS


def attrition_rates(df: DataFrame) -> DataFrame:
    """Add rate (left / start, 0 when start is 0) and percent (rate x 100, divided first)."""
    rate = F.when(F.col("employees_start") > 0,
                  F.col("employees_left").cast("double") / F.col("employees_start").cast("double")
                  ).otherwise(F.lit(0.0))
    return df.withColumn("attrition_rate", rate).withColumn(
        "attrition_percent", F.col("attrition_rate") * F.lit(100.0))


def rolling_mean(df: DataFrame, value: str, order: str, target: str, rows: int = 3,
                 partition_by: list[str] | None = None) -> DataFrame:
    """Mean of ``value`` over this row and up to ``rows - 1`` preceding rows in ``order``.

    Runs on aggregated monthly rows, whose number is bounded by the calendar.
    """
    w = Window.orderBy(order).rowsBetween(-(rows - 1), 0)
    if partition_by:
        w = Window.partitionBy(*partition_by).orderBy(order).rowsBetween(-(rows - 1), 0)
    return df.withColumn(target, F.avg(value).over(w))


def _distinct_employees(approx: bool, rsd: float) -> Column:
    if approx:
        return F.approx_count_distinct("employee_id", rsd)
    return F.count_distinct("employee_id")


def monthly_attrition(events: DataFrame, by: list[str] | None = None,
                      approx: bool = False, rsd: float = 0.01) -> DataFrame:
    """Per event month (and ``by`` groups): employees, leavers, rate, percent, rolling mean.

    ``events`` needs employee_id, event_year, event_month and is_terminated.
    Rows without an event month are left out; repeated rows count again in
    ``employees_left``.  ``approx`` estimates the distinct employee count with
    HyperLogLog++ (relative standard deviation ``rsd``) for very large inputs.
    """
    by = list(by or [])
    monthly = (
        events.where(F.col("event_month").isNotNull())
        .groupBy(*by, "event_year", "event_month")
        .agg(
            _distinct_employees(approx, rsd).cast("long").alias("employees_start"),
            F.sum("is_terminated").cast("long").alias("employees_left"),
        )
    )
    monthly = attrition_rates(monthly)
    monthly = rolling_mean(monthly, "attrition_percent", "event_month",
                           "attrition_rolling3m_pct", partition_by=by or None)
    return monthly.select(*by, *MONTHLY_COLUMNS)
