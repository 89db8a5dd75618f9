"""Dashboard measures over the BI fact and the monthly table.

Team measures are computed in two aggregation levels - first per group and
employee, then per group - so a group holding a large share of the rows is
pre-aggregated on every partition before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffwise.operators.star import DIMENSION_COLUMNS

SCORECARD_MEASURES = ["headcount", "leavers", "attrition_percent", "avg_salary",
                      "avg_satisfaction"]


def _percent(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, F.lit(100.0) * part.cast("double") / whole.cast("double"))


def headcount(bi: DataFrame) -> DataFrame:
    """Distinct non-null employee ids, leavers included."""
    return bi.agg(F.count_distinct("employee_id").cast("long").alias("headcount"))


def overall_attrition(monthly: DataFrame) -> DataFrame:
    """Total leavers over total employees of the monthly table, as a percent."""
    employees = F.sum("employees_start").cast("long")
    leavers = F.sum("employees_left").cast("long")
    return monthly.agg(employees.alias("employees"), leavers.alias("leavers")).select(
        "employees", "leavers",
        _percent(F.col("leavers"), F.col("employees")).alias("attrition_percent"))


def workforce_averages(bi: DataFrame) -> DataFrame:
    """Mean salary, tenure in years and satisfaction over non-null values."""
    return bi.agg(
        F.avg(F.col("salary").cast("double")).alias("avg_salary"),
        F.avg("tenure_years").cast("double").alias("avg_tenure_years"),
        F.avg("emp_satisfaction").cast("double").alias("avg_satisfaction"),
    )


def composition(bi: DataFrame, column: str, name: str | None = None) -> DataFrame:
    """Headcount (distinct employees) and share of the total, per value of ``column``."""
    counts = bi.groupBy(column).agg(F.count_distinct("employee_id").cast("long").alias("headcount"))
    total = F.sum("headcount").over(Window.partitionBy())
    return counts.select(
        F.col(column).alias(name or column), "headcount",
        (F.col("headcount").cast("double") / total.cast("double")).alias("share"))


def team_measures(df: DataFrame, keys: list[str]) -> DataFrame:
    """Headcount, leavers, attrition percent, mean salary and satisfaction per ``keys``.

    Headcount and leavers count distinct non-null employee ids; means count
    repeated rows again.
    """
    per_employee = df.groupBy(*keys, "employee_id").agg(
        F.max("is_terminated").alias("_left"),
        F.try_sum("salary").alias("_sal_sum"), F.count("salary").alias("_sal_n"),
        F.sum(F.col("salary").cast("double")).alias("_sal_rough"),
        F.sum("emp_satisfaction").alias("_sat_sum"), F.count("emp_satisfaction").alias("_sat_n"),
    )
    has_id = F.col("employee_id").isNotNull()
    per_group = per_employee.groupBy(*keys).agg(
        F.count("employee_id").cast("long").alias("headcount"),
        F.count_if(has_id & (F.col("_left") == 1)).cast("long").alias("leavers"),
        # the exact sum, or a rounded one where salaries are too long to add up exactly
        F.coalesce(F.when(F.count("_sal_sum") == F.count("_sal_rough"), F.try_sum("_sal_sum").cast("double")),
                   F.sum("_sal_rough")).alias("_sal_sum"), F.sum("_sal_n").alias("_sal_n"),
        F.sum("_sat_sum").alias("_sat_sum"), F.sum("_sat_n").alias("_sat_n"),
    )
    return per_group.select(
        *keys, "headcount", "leavers",
        _percent(F.col("leavers"), F.col("headcount")).alias("attrition_percent"),
        F.when(F.col("_sal_n") > 0, F.col("_sal_sum") / F.col("_sal_n"))
        .alias("avg_salary"),
        F.when(F.col("_sat_n") > 0, F.col("_sat_sum").cast("double") / F.col("_sat_n"))
        .alias("avg_satisfaction"),
    )


def _member_names(clean_dims: DataFrame, dimension: str, id_col: str, name_col: str) -> DataFrame:
    return clean_dims.where(F.col("dimension") == dimension).select(
        F.col("member_id").alias(id_col), F.col("member").alias(name_col))


def manager_scorecard(bi: DataFrame, clean_dims: DataFrame) -> DataFrame:
    """Per manager id: name from the clean dimension (null if absent) and team measures."""
    measures = team_measures(bi, ["manager_id"])
    names = _member_names(clean_dims, "manager", "manager_id", "manager_name")
    return measures.join(names, "manager_id", "left").select(
        "manager_name", "manager_id", *SCORECARD_MEASURES)


def largest_team_manager(scorecard: DataFrame) -> DataFrame:
    """The scorecard row of the biggest team (ties by name), as a one-row frame."""
    return scorecard.where(F.col("manager_name").isNotNull()).orderBy(
        F.col("headcount").desc(), F.col("manager_name").asc()).limit(1)


def manager_drill_through(scorecard: DataFrame, manager: str | None = None) -> DataFrame:
    """The scorecard row of the manager named exactly ``manager`` (none if absent).

    Without a name, drills into the manager with the largest team.
    """
    if manager is None:
        return largest_team_manager(scorecard)
    return scorecard.where(F.col("manager_name") == F.lit(manager))


def slice_kpis(bi: DataFrame, clean_dims: DataFrame) -> DataFrame:
    """Team measures per dimension member for all four BI dimensions in one pass.

    Each fact row is expanded to its four (dimension, id) pairs; orphan ids
    keep their rows with a null member name so that totals stay whole.
    """
    pairs = F.array(*[
        F.struct(F.lit(dim).alias("dimension"), F.col(id_col).alias("member_id"))
        for dim, (id_col, _) in DIMENSION_COLUMNS.items()
    ])
    long = bi.select(F.inline(pairs), "employee_id", "is_terminated", "salary",
                     "emp_satisfaction")
    measures = team_measures(long, ["dimension", "member_id"])
    names = clean_dims.select("dimension", "member_id", "member")
    return measures.join(names, ["dimension", "member_id"], "left").select(
        "dimension", "member", *SCORECARD_MEASURES)


def overview_kpis(bi: DataFrame, monthly: DataFrame) -> DataFrame:
    """The five overview cards in one row; attrition reads the monthly table on purpose.

    Both inputs are stacked and reduced by one aggregate, so neither is joined
    to the other.
    """
    stacked = bi.select(
        F.lit(True).alias("_bi"), "employee_id",
        F.col("salary").cast("double").alias("salary"), "tenure_years",
        F.col("emp_satisfaction").cast("double").alias("emp_satisfaction"),
    ).unionByName(
        monthly.select(F.lit(False).alias("_bi"), "employees_start", "employees_left"),
        allowMissingColumns=True,
    )
    employees = F.sum("employees_start")
    leavers = F.sum("employees_left")
    return stacked.agg(
        F.count_distinct(F.when(F.col("_bi"), F.col("employee_id"))).cast("long")
        .alias("headcount"),
        _percent(leavers, employees).alias("attrition_percent"),
        F.avg("salary").alias("avg_salary"),
        F.avg("tenure_years").cast("double").alias("avg_tenure_years"),
        F.avg("emp_satisfaction").alias("avg_satisfaction"),
    )


def top_attrition_managers(scorecard: DataFrame, k: int = 10, min_team: int = 10) -> DataFrame:
    """The ``k`` teams of at least ``min_team`` with the highest attrition, ranked 1..k.

    A distributed top-k keeps only ``k`` rows per partition before ranking.
    """
    order = [F.col("attrition_percent").desc_nulls_last(), F.col("headcount").desc(),
             F.col("manager_name").asc_nulls_last()]
    top = scorecard.where(F.col("headcount") >= min_team).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "manager_name", "manager_id", *SCORECARD_MEASURES)
