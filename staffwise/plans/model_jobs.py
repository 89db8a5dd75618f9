"""Jobs of the star schema and the analytics tables: dimensions, id attachment,
the wide table, event features, the BI fact and its checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staffwise.operators import marts, quality, star
from staffwise.plans.model import DEFAULT_AS_OF, WorkforceModel, event_table
from staffwise.plans.sql_text import model_ctes

_CTES = model_ctes(DEFAULT_AS_OF)
_LABELLED_CTES = model_ctes(DEFAULT_AS_OF, "labelled_employees", labelled=True)


def hashed_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Department, manager, position and race members with their MD5 keys."""
    return WorkforceModel.from_dir(spark, data_dir).hashed_dimensions


HASHED_DIMENSIONS_SQL = _CTES + """
SELECT dimension, member, md5(coalesce(member, '')) AS member_key FROM dims"""


def numbered_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members of the four dimensions numbered 1..n per dimension."""
    return WorkforceModel.from_dir(spark, data_dir).numbered_dimensions


NUMBERED_DIMENSIONS_SQL = _CTES + "SELECT dimension, member, member_id FROM dims"


def clean_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """BI dimensions: numbered members without null and 'Unknown', ids kept."""
    return WorkforceModel.from_dir(spark, data_dir).clean_dimensions


CLEAN_DIMENSIONS_SQL = _CTES + "SELECT dimension, member, member_id FROM clean_dims"


def dimension_key_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash keys shared by more than one member of a dimension."""
    return star.dimension_key_clashes(WorkforceModel.from_dir(spark, data_dir).hashed_dimensions)


DIMENSION_KEY_CLASHES_SQL = _CTES + """
SELECT dimension, md5(coalesce(member, '')) AS member_key, count(*) AS members
FROM dims GROUP BY dimension, md5(coalesce(member, '')) HAVING count(*) > 1"""


def attach_dimension_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fact row with its department, position, manager and race ids."""
    model = WorkforceModel.from_dir(spark, data_dir)
    joined = star.attach_dimension_ids(model.fact_lean, model.numbered_dimensions,
                                       with_names=False)
    return joined.select("employee_id", "department_id", "position_id", "manager_id", "race_id")


ATTACH_DIMENSION_IDS_SQL = _CTES + """
SELECT employee_id, department_id, position_id, manager_id, race_id FROM wide"""


def analytics_wide_table(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The 40-column analytics table: fact, dimension ids and event features."""
    return WorkforceModel.from_dir(spark, data_dir, as_of).wide


ANALYTICS_WIDE_TABLE_SQL = _LABELLED_CTES + "SELECT * FROM wide"


def event_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range-checked dates, event date, year, month, event tenure and leaver flag per fact row."""
    model = WorkforceModel.from_dir(spark, data_dir)
    return event_table(model.fact_lean).select(
        "employee_id", "date_of_hire", "date_of_termination", "event_date", "event_year",
        "event_month", "tenure_days", "is_terminated")


EVENT_FEATURES_SQL = _CTES + """
SELECT employee_id, date_of_hire, date_of_termination, event_date, event_year, event_month,
  tenure_days, is_terminated FROM wide"""


def tenure_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event tenure per fact row and its right-closed band."""
    model = WorkforceModel.from_dir(spark, data_dir)
    return event_table(model.fact_lean).select("employee_id", "tenure_days", "tenure_bucket")


TENURE_BUCKETS_SQL = _CTES + "SELECT employee_id, tenure_days, tenure_bucket FROM wide"


def bi_employee_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The BI employee fact: slim, 'Unknown' as null, complete rows with a known race."""
    return WorkforceModel.from_dir(spark, data_dir).bi


BI_EMPLOYEE_FACT_SQL = _LABELLED_CTES + "SELECT * FROM bi"


def bi_filter_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows each completeness rule of the BI fact removes, in rule order."""
    return marts.bi_filter_report(WorkforceModel.from_dir(spark, data_dir).wide_lean)


def _filter_report_sql() -> str:
    rules = marts.BI_REQUIRED_COLUMNS
    cols = []
    for i, c in enumerate(rules):
        prior = " AND ".join([f"{p} IS NOT NULL" for p in rules[:i]] or ["TRUE"])
        cols.append(f"SELECT {i} AS o, '{c}' AS rule, count(*) FILTER (WHERE {c} IS NULL) "
                    f"AS failing, count(*) FILTER (WHERE {c} IS NULL AND {prior}) "
                    f"AS first_failing FROM slim")
    racedesc = "nullif(racedesc, 'Unknown') AS racedesc"
    employee = "nullif(employee_id, 'Unknown') AS employee_id"
    gender = "nullif(gender, 'Unknown') AS gender"
    perf = "nullif(performance_category, 'Unknown') AS performance_category"
    slim = (f"slim AS (SELECT {racedesc}, {employee}, department_id, position_id, {gender}, "
            f"salary, date_of_hire, {perf} FROM wide)")
    return (_LABELLED_CTES + f", {slim}\nSELECT rule, failing, first_failing FROM ("
            + " UNION ALL ".join(cols) + ") r ORDER BY o")


BI_FILTER_REPORT_SQL = _filter_report_sql()


def orphan_dimension_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dimension ids the BI fact references but the clean dimensions lack."""
    model = WorkforceModel.from_dir(spark, data_dir)
    return quality.orphan_dimension_ids(model.bi_lean, model.numbered_dimensions,
                                        model.clean_dimensions)


ORPHAN_DIMENSION_IDS_SQL = _LABELLED_CTES + """
, refs AS (
  SELECT 'department' AS dimension, department_id AS member_id FROM bi
  UNION ALL SELECT 'position', position_id FROM bi
  UNION ALL SELECT 'manager', manager_id FROM bi
  UNION ALL SELECT 'race', race_id FROM bi)
SELECT r.dimension, d.member, count(*) AS rows
FROM refs r LEFT JOIN dims d ON d.dimension = r.dimension AND d.member_id = r.member_id
WHERE NOT EXISTS (SELECT 1 FROM clean_dims c
                  WHERE c.dimension = r.dimension AND c.member_id = r.member_id)
GROUP BY r.dimension, r.member_id, d.member"""
