"""Jobs of the monthly attrition series and the dashboard measures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staffwise.operators import attrition, kpis, marts
from staffwise.plans.model import DEFAULT_AS_OF, WorkforceModel
from staffwise.plans.sql_text import model_ctes

_CTES = model_ctes(DEFAULT_AS_OF)
_LABELLED_CTES = model_ctes(DEFAULT_AS_OF, "labelled_employees", labelled=True)


def monthly_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event month: employees with an event, leavers, rate, percent and 3-row rolling mean."""
    return WorkforceModel.from_dir(spark, data_dir).monthly


MONTHLY_ATTRITION_SQL = _CTES + "SELECT * FROM monthly"


def bi_monthly_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly table in its BI export form."""
    return marts.bi_monthly_fact(WorkforceModel.from_dir(spark, data_dir).monthly)


BI_MONTHLY_FACT_SQL = _CTES + """
SELECT event_month AS month, employees_start, employees_left, attrition_rate, attrition_percent,
  attrition_rolling3m_pct FROM monthly
WHERE event_month IS NOT NULL AND employees_start IS NOT NULL AND employees_left IS NOT NULL
  AND attrition_rate IS NOT NULL AND attrition_percent IS NOT NULL
  AND attrition_rolling3m_pct IS NOT NULL"""


def attrition_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month, percent and rolling percent in month order."""
    return marts.attrition_trend(WorkforceModel.from_dir(spark, data_dir).monthly)


ATTRITION_TREND_SQL = _CTES + """
SELECT event_month, attrition_percent, attrition_rolling3m_pct FROM monthly ORDER BY event_month"""


def approx_monthly_attrition(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Monthly attrition with the distinct employee count estimated by HyperLogLog++."""
    model = WorkforceModel.from_dir(spark, data_dir)
    return attrition.monthly_attrition(model.events, approx=True, rsd=rsd)


def department_monthly_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly attrition and its rolling mean per department."""
    model = WorkforceModel.from_dir(spark, data_dir)
    return attrition.monthly_attrition(model.events, by=["department"])


DEPARTMENT_MONTHLY_ATTRITION_SQL = _CTES + """
SELECT department, event_year, event_month, employees_start, employees_left, attrition_rate,
  attrition_percent,
  avg(attrition_percent) OVER (PARTITION BY department ORDER BY event_month
                               ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS attrition_rolling3m_pct
FROM (
  SELECT *, attrition_rate * 100.0 AS attrition_percent FROM (
    SELECT *, CASE WHEN employees_start > 0
                   THEN CAST(employees_left AS DOUBLE) / CAST(employees_start AS DOUBLE)
                   ELSE 0.0 END AS attrition_rate
    FROM (SELECT department, event_year, event_month,
            count(DISTINCT employee_id) AS employees_start,
            CAST(sum(is_terminated) AS BIGINT) AS employees_left
          FROM wide WHERE event_month IS NOT NULL
          GROUP BY department, event_year, event_month) g) r) p"""


def headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct employees of the BI fact, leavers included."""
    return kpis.headcount(WorkforceModel.from_dir(spark, data_dir).bi_measures)


HEADCOUNT_SQL = _LABELLED_CTES + "SELECT count(DISTINCT employee_id) AS headcount FROM bi"


def overall_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total leavers over total employees of the monthly table."""
    return kpis.overall_attrition(WorkforceModel.from_dir(spark, data_dir).monthly)


OVERALL_ATTRITION_SQL = _CTES + """
SELECT CAST(sum(employees_start) AS BIGINT) AS employees,
  CAST(sum(employees_left) AS BIGINT) AS leavers,
  CASE WHEN sum(employees_start) > 0
       THEN 100.0 * CAST(sum(employees_left) AS DOUBLE) / CAST(sum(employees_start) AS DOUBLE)
  END AS attrition_percent
FROM monthly"""


def workforce_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean salary, tenure in years and satisfaction of the BI fact."""
    return kpis.workforce_averages(WorkforceModel.from_dir(spark, data_dir).bi_measures)


WORKFORCE_AVERAGES_SQL = _LABELLED_CTES + """
SELECT CAST(avg(salary) AS DOUBLE) AS avg_salary,
  CAST(avg(tenure_years) AS DOUBLE) AS avg_tenure_years,
  CAST(avg(emp_satisfaction) AS DOUBLE) AS avg_satisfaction FROM bi"""


def _composition_sql(column: str, name: str) -> str:
    return _LABELLED_CTES + f"""
SELECT {column} AS {name}, headcount,
  CAST(headcount AS DOUBLE) / CAST(sum(headcount) OVER () AS DOUBLE) AS share
FROM (SELECT {column}, count(DISTINCT employee_id) AS headcount FROM bi GROUP BY {column}) g"""


def race_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headcount and share by race in the BI fact."""
    return kpis.composition(WorkforceModel.from_dir(spark, data_dir).bi_measures, "racedesc",
                            "race_name")


RACE_COMPOSITION_SQL = _composition_sql("racedesc", "race_name")


def performance_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headcount and share by performance category in the BI fact."""
    return kpis.composition(WorkforceModel.from_dir(spark, data_dir).bi_measures,
                            "performance_category")


PERFORMANCE_MIX_SQL = _composition_sql("performance_category", "performance_category")


def tenure_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headcount and share by event-tenure bucket in the BI fact."""
    return kpis.composition(WorkforceModel.from_dir(spark, data_dir).bi_measures, "tenure_bucket")


TENURE_DISTRIBUTION_SQL = _composition_sql("tenure_bucket", "tenure_bucket")

_MEASURES_SQL = """count(DISTINCT employee_id) AS headcount,
    count(DISTINCT CASE WHEN is_terminated = 1 THEN employee_id END) AS leavers,
    CAST(avg(salary) AS DOUBLE) AS avg_salary,
    CAST(avg(emp_satisfaction) AS DOUBLE) AS avg_satisfaction"""
_PERCENT_SQL = ("CASE WHEN s.headcount > 0 THEN 100.0 * CAST(s.leavers AS DOUBLE) / "
                "CAST(s.headcount AS DOUBLE) END AS attrition_percent")
_SCORECARD_CTE = f""", scorecard AS (
  SELECT c.member AS manager_name, s.manager_id, s.headcount, s.leavers, {_PERCENT_SQL},
    s.avg_salary, s.avg_satisfaction
  FROM (SELECT manager_id, {_MEASURES_SQL} FROM bi GROUP BY manager_id) s
  LEFT JOIN (SELECT * FROM clean_dims WHERE dimension = 'manager') c
    ON c.member_id = s.manager_id)
"""


def manager_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team size, leavers, attrition percent, mean salary and satisfaction per manager."""
    model = WorkforceModel.from_dir(spark, data_dir)
    return kpis.manager_scorecard(model.bi_lean, model.clean_dimensions)


MANAGER_SCORECARD_SQL = _LABELLED_CTES + _SCORECARD_CTE + "SELECT * FROM scorecard"


def manager_drill_through(spark: SparkSession, data_dir: str, manager: str | None = None
                          ) -> DataFrame:
    """Scorecard of one named manager's team; without a name, the largest team's manager."""
    model = WorkforceModel.from_dir(spark, data_dir)
    return kpis.manager_drill_through(
        kpis.manager_scorecard(model.bi_lean, model.clean_dimensions), manager)


MANAGER_DRILL_THROUGH_SQL = _LABELLED_CTES + _SCORECARD_CTE + """
SELECT * FROM scorecard WHERE manager_name IS NOT NULL
ORDER BY headcount DESC, manager_name ASC LIMIT 1"""


def slice_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team measures per member of each BI dimension."""
    model = WorkforceModel.from_dir(spark, data_dir)
    return kpis.slice_kpis(model.bi_lean, model.clean_dimensions)


SLICE_KPIS_SQL = _LABELLED_CTES + f"""
, long AS (
  SELECT 'department' AS dimension, department_id AS member_id, * FROM bi
  UNION ALL SELECT 'position', position_id, * FROM bi
  UNION ALL SELECT 'manager', manager_id, * FROM bi
  UNION ALL SELECT 'race', race_id, * FROM bi)
SELECT s.dimension, c.member, s.headcount, s.leavers, {_PERCENT_SQL}, s.avg_salary,
  s.avg_satisfaction
FROM (SELECT dimension, member_id, {_MEASURES_SQL} FROM long GROUP BY dimension, member_id) s
LEFT JOIN clean_dims c ON c.dimension = s.dimension AND c.member_id = s.member_id"""


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headcount, overall attrition, mean salary, tenure and satisfaction in one row."""
    model = WorkforceModel.from_dir(spark, data_dir)
    return kpis.overview_kpis(model.bi_measures, model.monthly)


OVERVIEW_KPIS_SQL = _LABELLED_CTES + """
SELECT (SELECT count(DISTINCT employee_id) FROM bi) AS headcount,
  (SELECT CASE WHEN sum(employees_start) > 0 THEN 100.0 * CAST(sum(employees_left) AS DOUBLE)
               / CAST(sum(employees_start) AS DOUBLE) END FROM monthly) AS attrition_percent,
  (SELECT CAST(avg(salary) AS DOUBLE) FROM bi) AS avg_salary,
  (SELECT CAST(avg(tenure_years) AS DOUBLE) FROM bi) AS avg_tenure_years,
  (SELECT CAST(avg(emp_satisfaction) AS DOUBLE) FROM bi) AS avg_satisfaction"""


def top_attrition_managers(spark: SparkSession, data_dir: str, k: int = 10, min_team: int = 10
                           ) -> DataFrame:
    """The k teams of at least min_team people with the highest attrition."""
    model = WorkforceModel.from_dir(spark, data_dir)
    return kpis.top_attrition_managers(
        kpis.manager_scorecard(model.bi_lean, model.clean_dimensions), k, min_team)


TOP_ATTRITION_MANAGERS_SQL = _LABELLED_CTES + _SCORECARD_CTE + """
SELECT CAST(row_number() OVER (ORDER BY attrition_percent DESC NULLS LAST, headcount DESC,
    manager_name ASC NULLS LAST) AS INTEGER) AS rank, *
FROM scorecard WHERE headcount >= 10
ORDER BY attrition_percent DESC NULLS LAST, headcount DESC, manager_name ASC NULLS LAST
LIMIT 10"""
