"""Attrition and pay insights over the wide table and the BI fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffwise.operators.marts import bi_employee_fact

# Groupings of the termination-reason breakdown: name -> wide-table column.
REASON_GROUPINGS: dict[str, str] = {
    "department": "department",
    "manager": "manager_name",
    "tenure_bucket": "tenure_bucket",
}

QUANTILES = [0.25, 0.5, 0.75, 0.9]


def _names(clean_dims: DataFrame, dimension: str, id_col: str, name_col: str) -> DataFrame:
    return clean_dims.where(F.col("dimension") == dimension).select(
        F.col("member_id").alias(id_col), F.col("member").alias(name_col))


def termination_reason_breakdown(wide: DataFrame,
                                 groupings: dict[str, str] = REASON_GROUPINGS) -> DataFrame:
    """Leavers per grouping member and termination reason, with the share of the member's leavers."""
    pairs = F.array(*[
        F.struct(F.lit(name).alias("grouping"), F.col(col).cast("string").alias("member"))
        for name, col in groupings.items()
    ])
    long = wide.where(F.col("attrition_flag")).select(F.inline(pairs), "termination_reason")
    counts = long.groupBy("grouping", "member", "termination_reason").agg(
        F.count(F.lit(1)).cast("long").alias("leavers"))
    member_total = F.sum("leavers").over(Window.partitionBy("grouping", "member"))
    return counts.withColumn("share", F.col("leavers").cast("double") / member_total)


def salary_attrition_correlation(bi: DataFrame, clean_dims: DataFrame) -> DataFrame:
    """Pearson correlation of salary with the leaver flag, overall and per department.

    One rollup computes both levels in a single pass, from the population
    covariance and variances (no division can fail).  The correlation is null
    with fewer than two rows or when either variable is constant.
    """
    base = bi.where(F.col("salary").isNotNull()).select(
        "department_id", F.col("salary").cast("double").alias("x"),
        F.col("is_terminated").cast("double").alias("y"))
    rolled = base.rollup("department_id").agg(
        F.grouping_id().alias("_level"),
        F.count(F.lit(1)).cast("long").alias("n"),
        F.covar_pop("x", "y").alias("_cov"),
        F.var_pop("x").alias("_var_x"), F.var_pop("y").alias("_var_y"),
        (F.min("x") < F.max("x")).alias("_vx"), (F.min("y") < F.max("y")).alias("_vy"),
    )
    names = _names(clean_dims, "department", "department_id", "department")
    r = F.try_divide(F.col("_cov"), F.sqrt(F.col("_var_x") * F.col("_var_y")))
    correlation = F.when((F.col("n") >= 2) & F.col("_vx") & F.col("_vy"), r)
    out = rolled.join(names, "department_id", "left")
    return out.select(
        F.when(F.col("_level") == 1, "all").otherwise("department").alias("scope"),
        F.when(F.col("_level") == 0, F.col("department")).alias("department"),
        "n", correlation.alias("correlation"))


def pay_equity_by_position(bi: DataFrame, clean_dims: DataFrame) -> DataFrame:
    """Mean pay of women and men per position and the gap as a percent of men's pay."""
    female = F.col("gender") == "Female"
    male = F.col("gender") == "Male"
    per_pos = bi.where(female | male).groupBy("position_id").agg(
        F.count_if(female).cast("long").alias("female_n"),
        F.count_if(male).cast("long").alias("male_n"),
        F.avg(F.when(female, F.col("salary").cast("double"))).alias("female_avg_salary"),
        F.avg(F.when(male, F.col("salary").cast("double"))).alias("male_avg_salary"),
    )
    names = _names(clean_dims, "position", "position_id", "position")
    m, f = F.col("male_avg_salary"), F.col("female_avg_salary")
    gap = F.when(m.isNotNull() & f.isNotNull() & (m != 0), F.lit(100.0) * (m - f) / m)
    return per_pos.join(names, "position_id", "left").select(
        "position", "female_n", "male_n", "female_avg_salary", "male_avg_salary",
        gap.alias("gap_pct"))


def salary_percentiles_approx(bi: DataFrame, clean_dims: DataFrame, accuracy: int = 10_000
                              ) -> DataFrame:
    """Approximate salary quartiles and 90th percentile per department.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so its
    memory does not grow with the group; the rank error is at most n / accuracy.
    """
    per_dept = bi.where(F.col("salary").isNotNull()).groupBy("department_id").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.percentile_approx(F.col("salary").cast("double"), QUANTILES, accuracy).alias("_q"),
    )
    names = _names(clean_dims, "department", "department_id", "department")
    return per_dept.join(names, "department_id", "left").select(
        "department", "n", *[F.col("_q")[i].alias(f"p{int(q * 100)}")
                             for i, q in enumerate(QUANTILES)])


def manager_influence_study(wide: DataFrame) -> DataFrame:
    """Each team's leavers against the number to expect from its positions and hire years.

    Over the rows that the BI fact keeps, an employee's risk is the share of leavers among all
    with the same position and hire year.  ``chance_spread`` is how far a team's leavers
    typically lie from ``expected_leavers`` by chance alone.
    """
    named = wide.withColumn("_named", F.struct("manager_name", "position", F.year("date_of_hire").alias("hired")))
    cells = bi_employee_fact(named).groupBy("_named").agg(F.count(F.lit(1)).alias("n"), F.sum("is_terminated").alias("left")).select("_named.*", "n", "left")
    peers = Window.partitionBy("position", "hired")  # one row per manager in each
    risk = F.sum("left").over(peers) / F.sum("n").over(peers)
    teams = cells.withColumn("risk", risk).groupBy("manager_name").agg(
        F.sum("n").alias("team"), F.sum("left").alias("leavers"), F.sum(F.col("n") * F.col("risk")).alias("expected_leavers"),
        F.sqrt(F.sum(F.col("n") * F.col("risk") * (1 - F.col("risk")))).alias("chance_spread"))
    return teams.withColumn("ratio", F.when(F.col("expected_leavers") > 0, F.col("leavers") / F.col("expected_leavers")))
