"""Past states of the employee table, over records made up for the test."""

from datetime import datetime

from pyspark.sql import functions as F

from frames import spark_rows
from staffwise.functions import attrition_flag
from staffwise.operators import states
from staffwise.operators.feed import current_employees
from staffwise.plans.feed_jobs import read_feed
from staffwise.plans.model import read_raw_employees
from staffwise.schemas import RAW_COLUMNS

SCHEMA = "empid string, department string, termd int"


def _raw(spark, rows, extra=""):
    given = spark.createDataFrame(rows, extra + SCHEMA)
    return given.withColumns({c: F.lit(None).cast(t) for c, t in RAW_COLUMNS if c not in given.columns})


def _feed(spark, rows):
    """Rows of (batch_id, record_no, month changed, op, empid, department, termd); changes fall on the 5th."""
    days = [(b, "a.csv", n, datetime(2024, m, 5), datetime(2024, m, 6), *rest) for b, n, m, *rest in rows]
    return _raw(spark, days, "batch_id long, source_file string, record_no long, changed_at timestamp_ntz, received_at timestamp_ntz, op string, ")


def test_snapshot_history_by_hand(spark):
    base = _raw(spark, [("1", "IT", 0), ("2", "HR", 0), ("2", "HR", 1), ("3", "IT", 0), (None, "IT", 0)])
    feed = _feed(spark, [
        (10, 1, 2, "U", "1", "Ops", 0), (10, 1, 2, "U", "1", "Ops", 0),
        (20, 2, 1, "U", "1", "Late", 0),  # older than the current one
        (20, 3, 2, "U", "2", "HR", 0),  # settles the conflict
        (30, 4, 3, "D", "1", "Ops", 0), (40, 5, 4, "U", "1", "Ops", 0),
        (40, 6, 1, "D", "9", "X", 0)])  # never there
    rows = states.snapshot_history(base, feed).select("empid", "from_batch", "to_batch", "department").collect()
    assert sorted(map(tuple, rows), key=str) == sorted([
        ("1", None, 10, "IT"), ("1", 10, 30, "Ops"), ("1", 40, None, "Ops"), ("2", 20, None, "HR"), ("3", None, None, "IT")], key=str)


def test_snapshot_history_holds_every_state(spark, small_dir):
    base, feed = read_raw_employees(spark, small_dir), read_feed(spark, small_dir)
    history = states.snapshot_history(base, feed).persist()
    batches = sorted(r[0] for r in feed.select("batch_id").distinct().collect())
    for batch in (0, batches[0], batches[len(batches) // 3], batches[-2], batches[-1]):
        valid = history.where(((F.col("from_batch") <= batch) | F.col("from_batch").isNull()) & ((F.col("to_batch") > batch) | F.col("to_batch").isNull()))
        assert spark_rows(valid.drop("from_batch", "to_batch")) == spark_rows(current_employees(base, feed.where(F.col("batch_id") <= batch)))


def test_movements_by_hand(spark):
    base = _raw(spark, [("1", "IT", 0), ("2", "HR", 0), ("3", " it ", 0), ("4", None, 0), ("5", "Ops", 1)])
    feed = _feed(spark, [
        (1, 1, 1, "U", "1", "HR", 0), (1, 2, 1, "U", "6", "IT", 0),
        (1, 3, 3, "U", "1", " ", 0),  # no department: stays in the last one
        (1, 4, 3, "U", "2", "HR", 1), (1, 5, 3, "D", "3", "IT", 0), (1, 6, 3, "U", "5", "Ops", 0),
        (1, 7, 4, "U", "2", None, 0)])  # back in the last one
    rows = [tuple(r) for r in states.workforce_movements(base, feed).orderBy("month", "department").collect()]
    assert rows == [  # month, department, opening, joiners, leavers, moved in, moved out, closing
        ("2024-01", "hr", 1, 0, 0, 1, 0, 2), ("2024-01", "it", 2, 1, 0, 0, 1, 2), ("2024-01", "unknown", 1, 0, 0, 0, 0, 1),
        ("2024-02", "hr", 2, 0, 0, 0, 0, 2), ("2024-02", "it", 2, 0, 0, 0, 0, 2), ("2024-02", "unknown", 1, 0, 0, 0, 0, 1),
        ("2024-03", "hr", 2, 0, 1, 0, 0, 1), ("2024-03", "it", 2, 0, 1, 0, 0, 1), ("2024-03", "ops", 0, 1, 0, 0, 0, 1),
        ("2024-03", "unknown", 1, 0, 0, 0, 0, 1), ("2024-04", "hr", 1, 1, 0, 0, 0, 2), ("2024-04", "it", 1, 0, 0, 0, 0, 1),
        ("2024-04", "ops", 1, 0, 0, 0, 0, 1), ("2024-04", "unknown", 1, 0, 0, 0, 0, 1)]
    assert states.workforce_movements(base, feed.where("false")).count() == 0


def test_movements_equal_a_merge_for_each_month(spark, small_dir):
    base, feed = read_raw_employees(spark, small_dir), read_feed(spark, small_dir)
    found = {(r["month"], r["department"]): r for r in states.workforce_movements(base, feed).collect()}
    assert all(r["closing"] == r["opening"] + r["joiners"] + r["moved_in"] - r["leavers"] - r["moved_out"] for r in found.values())
    months = sorted({m for m, _ in found})
    for month in (months[0], months[9], months[-1]):
        then = feed.where(F.date_format("changed_at", "yyyy-MM") <= month)
        assert current_employees(base, then).where(~attrition_flag("termd", "dateoftermination", "employmentstatus")).count() == sum(
            r["closing"] for (m, _), r in found.items() if m == month)
        assert sum(r["moved_in"] - r["moved_out"] for (m, _), r in found.items() if m == month) == 0
