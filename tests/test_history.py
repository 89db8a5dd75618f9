"""The version history of employee records, over rows made up for the test."""

from pyspark.sql import functions as F

from staffwise.operators import feed as feed_ops
from staffwise.plans import feed_jobs
from staffwise.schemas import FEED_SCHEMA, RAW_SCHEMA
from staffwise.session import work_path
from staffwise.sources import Releases


def _rows(spark, schema, rows):
    """Rows given as dicts; columns that are not named are null."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows],
                                 ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema).replace("timestamp_ntz", "string")).select(
        *[F.col(f.name).cast(f.dataType) for f in schema])


def _feed(spark, versions):
    return _rows(spark, FEED_SCHEMA, [
        {"empid": "1", "op": op, "changed_at": at, "received_at": at, "source_file": "f", "record_no": n, "state": state, "zip": code, "batch_id": 1}
        for n, (at, op, state, code) in enumerate(versions)])


def test_versions_follow_each_other_within_and_across_days(spark):
    base = _rows(spark, RAW_SCHEMA, [{"empid": " 1", "state": "MA"}])
    feed = _feed(spark, [
        ("2023-01-01 08:00:00", "U", "MA", None), ("2023-01-01 09:00:00", "U", None, "MA"), ("2023-01-02 08:00:00", "U", None, "MA"),
        ("2023-01-03 08:00:00", "U", "NY", None), ("2023-01-03 09:00:00", "D", "NY", None), ("2023-01-04 08:00:00", "D", "NY", None),
        ("2023-01-09 08:00:00", "U", "NY", None), ("2023-01-09 08:30:00", "U", "NY", None)])
    rows = feed_ops.employee_version_history(base, feed.union(feed)).orderBy("version")
    got = [(r["version"], *(str(r[c] or "")[5:16] for c in ("valid_from", "valid_to")), r["is_current"], r["state"], r["zip"]) for r in rows.collect()]
    assert got == [(1, "", "01-01 09:00", False, "MA", None), (2, "01-01 09:00", "01-03 08:00", False, None, "MA"),
                   (3, "01-03 08:00", "01-03 09:00", False, "NY", None), (4, "01-09 08:00", "", True, "NY", None)]


def _shuffled(df):
    """The column types of each shuffle in the plan of ``df``."""
    plan = df._jdf.queryExecution().executedPlan()
    nodes, found = [plan.initialPlan() if plan.nodeName().startswith("AdaptiveSparkPlan") else plan], []
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange":
            found.append([node.output().apply(i).dataType().catalogString() for i in range(node.output().size())])
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return found


def test_history_shuffles_whole_records_once(spark, small_dir):
    feed = feed_jobs.read_feed(spark, small_dir)
    history = feed_ops.employee_version_history(feed_jobs.read_raw_employees(spark, small_dir).where("false"), feed)
    assert sum(len(types) > 35 for types in _shuffled(history)) == 1


def test_history_table_is_written(spark, small_dir):
    history = feed_jobs.employee_version_history(spark, small_dir)
    assert Releases(spark, work_path(spark, "version-history")).table("history").count() == history.count() > 0


def test_base_rows_are_shuffled_in_one_copy(spark, small_dir):
    shuffled = _shuffled(feed_ops.base_versions(feed_jobs.read_raw_employees(spark, small_dir)))
    assert sum("employee_name" in t for types in shuffled for t in types) == 1
