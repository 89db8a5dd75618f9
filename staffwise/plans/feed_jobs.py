"""Jobs over the employee record feed: current state, history, changes, delivery checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwise.operators import feed as feed_ops
from staffwise.plans.model import read_raw_employees
from staffwise.plans.sql_text import sql_parse_number
from staffwise.schemas import FEED_SCHEMA, RAW_NAMES
from staffwise.session import work_path
from staffwise.sources import publish_tables, read_table


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The employee record feed of ``data_dir`` in its declared schema."""
    return read_table(spark, data_dir, "employee_feed", schema=FEED_SCHEMA)


def current_employees_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current raw record of every employee: base extract upserted with the feed."""
    return feed_ops.current_employees(read_raw_employees(spark, data_dir), read_feed(spark, data_dir))


_CONTENT = [c for c in RAW_NAMES if c != "empid"]
_RAW_OUT = ", ".join("k AS empid" if c == "empid" else c for c in RAW_NAMES)
_ORDER = ("changed_at ASC NULLS FIRST, received_at ASC NULLS FIRST, "
          "source_file ASC NULLS FIRST, record_no ASC NULLS FIRST")
_FEED_CTES = f"""WITH b AS (
  SELECT nullif(trim(empid, ' '), '') AS k, * FROM raw_employees
  WHERE nullif(trim(empid, ' '), '') IS NOT NULL),
bd AS (SELECT DISTINCT k, {", ".join(_CONTENT)} FROM b),
base AS (SELECT * FROM bd WHERE k IN (SELECT k FROM bd GROUP BY k HAVING count(*) = 1)),
f AS (SELECT nullif(trim(empid, ' '), '') AS k, * FROM employee_feed
      WHERE nullif(trim(empid, ' '), '') IS NOT NULL)"""

CURRENT_EMPLOYEES_MERGE_SQL = _FEED_CTES + f""",
fl AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY k ORDER BY changed_at DESC,
         received_at DESC, source_file DESC, record_no DESC) AS rn FROM f) r WHERE rn = 1)
SELECT {_RAW_OUT}, changed_at, received_at FROM fl WHERE op <> 'D'
UNION ALL
SELECT {_RAW_OUT}, CAST(NULL AS TIMESTAMP) AS changed_at, CAST(NULL AS TIMESTAMP) AS received_at
FROM base WHERE k NOT IN (SELECT k FROM fl)"""


def employee_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return every distinct version of each employee's raw record with its validity interval."""
    history = feed_ops.employee_version_history(read_raw_employees(spark, data_dir), read_feed(spark, data_dir))
    return publish_tables(spark, work_path(spark, "version-history"), {"history": history}).table("history")


def _history_sql() -> str:
    content = ", ".join(_CONTENT)
    lags = ", ".join(f"lag({c}) OVER w AS p_{c}" for c in _CONTENT)
    differs = " OR ".join(f"{c} IS DISTINCT FROM p_{c}" for c in _CONTENT)
    return _FEED_CTES + f""",
rows AS (
  SELECT k, CAST(NULL AS TIMESTAMP) AS changed_at, CAST(NULL AS TIMESTAMP) AS received_at,
    CAST(NULL AS VARCHAR) AS source_file, CAST(NULL AS BIGINT) AS record_no, 'U' AS op, {content}
  FROM base
  UNION ALL
  SELECT k, changed_at, received_at, source_file, record_no, op, {content} FROM f),
lagged AS (SELECT *, lag(op) OVER w AS p_op, {lags} FROM rows
           WINDOW w AS (PARTITION BY k ORDER BY {_ORDER})),
marked AS (SELECT *, (op <> 'D' AND (p_op IS NULL OR p_op = 'D' OR {differs})) AS is_start
           FROM lagged),
ev AS (SELECT *, lead(changed_at) OVER (PARTITION BY k ORDER BY {_ORDER}) AS next_at
       FROM marked WHERE is_start OR op = 'D')
SELECT k AS empid,
  CAST(row_number() OVER (PARTITION BY k ORDER BY {_ORDER}) AS INTEGER) AS version,
  changed_at AS valid_from, next_at AS valid_to, next_at IS NULL AS is_current, {content}
FROM ev WHERE is_start"""


EMPLOYEE_VERSION_HISTORY_SQL = _history_sql()


def department_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each change of an employee's department across delivered versions."""
    return feed_ops.department_transfers(read_feed(spark, data_dir))


DEPARTMENT_TRANSFERS_SQL = f"""
WITH f AS (SELECT nullif(trim(empid, ' '), '') AS k, * FROM employee_feed
           WHERE nullif(trim(empid, ' '), '') IS NOT NULL),
d AS (SELECT k, changed_at, trim(department, ' ') AS dept,
        lag(trim(department, ' ')) OVER (PARTITION BY k ORDER BY {_ORDER}) AS prev_dept
      FROM f WHERE op <> 'D' AND department IS NOT NULL AND trim(department, ' ') <> '')
SELECT k AS empid, changed_at, prev_dept AS from_department, dept AS to_department
FROM d WHERE prev_dept IS NOT NULL AND lower(prev_dept) <> lower(dept)"""


def salary_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each change of an employee's parsed salary across delivered versions."""
    return feed_ops.salary_change_events(read_feed(spark, data_dir))


SALARY_CHANGE_EVENTS_SQL = f"""
WITH f AS (SELECT nullif(trim(empid, ' '), '') AS k, {sql_parse_number("salary")} AS sal, *
           FROM employee_feed WHERE nullif(trim(empid, ' '), '') IS NOT NULL),
s AS (SELECT k, changed_at, sal, lag(sal) OVER (PARTITION BY k ORDER BY {_ORDER}) AS prev
      FROM f WHERE op <> 'D' AND sal IS NOT NULL)
SELECT k AS empid, changed_at, prev AS old_salary, sal AS new_salary,
  CASE WHEN prev <> 0 THEN 100.0 * CAST(sal - prev AS DOUBLE) / CAST(prev AS DOUBLE) END
    AS change_pct
FROM s WHERE prev IS NOT NULL AND prev <> sal"""


def late_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that arrived after a newer version of the same employee."""
    return feed_ops.late_feed_records(read_feed(spark, data_dir))


LATE_FEED_RECORDS_SQL = """
WITH f AS (SELECT nullif(trim(empid, ' '), '') AS k, * FROM employee_feed
           WHERE nullif(trim(empid, ' '), '') IS NOT NULL),
m AS (SELECT source_file, record_no, k, changed_at, received_at,
        max(changed_at) OVER (PARTITION BY k ORDER BY received_at
          RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
          AS newer_changed_at
      FROM f)
SELECT DISTINCT source_file, record_no, k AS empid, changed_at, received_at, newer_changed_at
FROM m WHERE newer_changed_at > changed_at"""


def feed_duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee records delivered more than once with identical content."""
    return feed_ops.feed_duplicate_deliveries(read_feed(spark, data_dir))


FEED_DUPLICATE_DELIVERIES_SQL = f"""
SELECT empid, changed_at, op, count(*) AS copies,
  count(DISTINCT source_file || chr(31) || CAST(record_no AS VARCHAR)) AS deliveries,
  min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM employee_feed GROUP BY op, changed_at, {", ".join(RAW_NAMES)}
HAVING count(*) >= 2"""


def feed_batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery batch: rows, employees, deletions, late rows, repeats and arrival span."""
    return feed_ops.feed_batch_audit(read_feed(spark, data_dir))


FEED_BATCH_AUDIT_SQL = """
WITH d AS (SELECT batch_id, count(*) AS distinct_rows
           FROM (SELECT DISTINCT * FROM employee_feed) x GROUP BY batch_id)
SELECT e.batch_id, count(*) AS rows,
  count(DISTINCT nullif(trim(empid, ' '), '')) AS employees,
  count(*) FILTER (WHERE op = 'D') AS deletes,
  count(*) FILTER (WHERE received_at > changed_at + INTERVAL 2 DAY) AS late_rows,
  count(*) - max(d.distinct_rows) AS repeats,
  min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM employee_feed e JOIN d ON d.batch_id = e.batch_id GROUP BY e.batch_id"""
