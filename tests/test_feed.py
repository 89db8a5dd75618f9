"""Jobs on the employee feed, worked out by hand over records made up for the test."""

import contextlib
import io
from datetime import datetime

from pyspark.sql import functions as F

from staffwise.operators import feed, kpis
from staffwise.operators.cleaning import clean_employee_fact
from staffwise.schemas import RAW_COLUMNS

DAY = [datetime(2024, 1, d, 9) for d in range(1, 10)]


def _raw(spark, rows, extra=""):
    """Rows of (delivery columns ..., empid, department, salary); the other columns are null."""
    given = spark.createDataFrame(rows, f"{extra}empid string, department string, salary string")
    return given.withColumns({c: F.lit(None).cast(t) for c, t in RAW_COLUMNS if c not in given.columns})


def _feed(spark, rows):
    """Rows of (record_no, changed_at, received_at, op, empid, department, salary)."""
    return _raw(spark, [(20240101, "a.csv", *r) for r in rows],
                "batch_id long, source_file string, record_no long, changed_at timestamp_ntz, received_at timestamp_ntz, op string, ")


def test_current_employees(spark):
    base = _raw(spark, [
        ("1", "Sales", "100"), ("1", "Sales", "100"),  # a repeat counts once
        ("2", "HR", "200"), ("2", "HR", "201"),  # in conflict until a delivery settles it
        ("3", "HR", "300"), ("3", "HR", "301"),  # in conflict for good
        (" 4", "IT", "400"), ("5", "IT", "500"), (None, "IT", "600")])
    delivered = _feed(spark, [
        (1, DAY[1], DAY[1], "U", "2", "Legal", "210"),
        (2, DAY[5], DAY[5], "U", "4 ", "Ops", "410"),
        (3, DAY[2], DAY[8], "U", "4", "Late", "405"),  # arrives last but is older
        (4, DAY[3], DAY[3], "D", "5", "IT", "500"),
        (5, DAY[3], DAY[3], "U", "6", "New", None),
        (6, DAY[3], DAY[3], "U", " ", "Nobody", None)])
    rows = feed.current_employees(base, delivered).select("empid", "department", "salary").collect()
    assert sorted(map(tuple, rows)) == [
        ("1", "Sales", "100"), ("2", "Legal", "210"), ("4", "Ops", "410"), ("6", "New", None)]


def _plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        df.explain()
    return plan.getvalue()


def test_whole_records_move_once(spark):
    base = _raw(spark, [("1", "Sales", "100"), ("2", "HR", "200")])
    delivered = _feed(spark, [(1, DAY[1], DAY[1], "U", "2", "Legal", "210")])
    assert _plan(feed.current_employees(base, delivered)).count("Exchange hashpartitioning") == 1


def test_row_numbering_moves_no_unread_columns(spark):
    fact = clean_employee_fact(_raw(spark, [("2", "HR", "200"), ("1", "Sales", "100")]), "2023-12-31")
    assert "empid#" in _plan(fact) and "maritaldesc#" not in _plan(fact) and "zip#" not in _plan(fact)
    assert sorted((r["id"], r["employee_id"]) for r in fact.collect()) == [(1, "1"), (2, "2")]


def test_version_history(spark):
    base = _raw(spark, [("1", "IT", "100")])
    delivered = _feed(spark, [
        (1, DAY[1], DAY[1], "U", "1", "IT", "100"),  # nothing new
        (2, DAY[2], DAY[2], "U", "1", "Ops", "100"),
        (2, DAY[2], DAY[2], "U", "1", "Ops", "100"),
        (3, DAY[4], DAY[4], "D", "1", "Ops", "100"),
        (4, DAY[6], DAY[6], "U", "1", "Ops", "100"),  # back again
        (5, DAY[3], DAY[3], "U", "2", "HR", None)])
    rows = feed.employee_version_history(base, delivered).select(
        "empid", "version", "valid_from", "valid_to", "is_current", "department").orderBy("empid", "version").collect()
    assert list(map(tuple, rows)) == [
        ("1", 1, None, DAY[2], False, "IT"), ("1", 2, DAY[2], DAY[4], False, "Ops"),
        ("1", 3, DAY[6], None, True, "Ops"), ("2", 1, DAY[3], None, True, "HR")]


def test_transfers_pay_changes_and_late_records(spark):
    delivered = _feed(spark, [
        (1, DAY[0], DAY[0], "U", "1", "Sales", "$1,000"),
        (2, DAY[1], DAY[1], "U", "1", " sales", "1000.00"),  # the same, written differently
        (3, DAY[2], DAY[2], "U", "1", None, "n/a"),
        (4, DAY[5], DAY[5], "U", "1", "HR", "1100"),
        (5, DAY[4], DAY[7], "U", "1", "sales ", "1000")])  # older than what had arrived
    moves = feed.department_transfers(delivered).collect()
    assert list(map(tuple, moves)) == [("1", DAY[5], "sales", "HR")]
    pay = feed.salary_change_events(delivered).collect()
    assert [(r["changed_at"], float(r["old_salary"]), float(r["new_salary"]), r["change_pct"]) for r in pay] == [
        (DAY[5], 1000.0, 1100.0, 10.0)]
    late = feed.late_feed_records(delivered).select("record_no", "newer_changed_at").collect()
    assert list(map(tuple, late)) == [(5, DAY[5])]


def test_measures_of_each_slice(spark):
    bi = spark.createDataFrame([
        ("a", 1, 1, 1, 1, 1, 100.0, 4.0), ("a", 1, 1, 1, 1, 1, 100.0, None),  # a repeat counts in means only
        ("b", 1, 1, 2, 1, 0, 400.0, 2.0), (None, 2, 1, 2, 1, 1, 50.0, None)],
        "employee_id string, department_id long, position_id long, manager_id long, race_id long, is_terminated int, "
        "salary double, emp_satisfaction double")
    names = spark.createDataFrame([("department", 1, "Sales"), ("manager", 1, "Ann"), ("manager", 2, "Bo")],
                                  "dimension string, member_id long, member string")
    found = {tuple(r)[:2]: tuple(r)[2:] for r in kpis.slice_kpis(bi, names).where("dimension in ('department', 'manager')").collect()}
    assert found == {
        ("department", "Sales"): (2, 1, 50.0, 200.0, 3.0), ("department", None): (0, 0, None, 50.0, None),
        ("manager", "Ann"): (1, 1, 100.0, 100.0, 4.0), ("manager", "Bo"): (1, 0, 0.0, 225.0, 2.0)}
