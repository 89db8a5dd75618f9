"""Loading, comparing, anonymising and publishing employees, over rows made up for the test."""

import collections
import tempfile

import pytest
from pyspark.sql import functions as F

from frames import spark_rows
from staffwise.operators.anonymity import IDENTIFYING, anonymous_extract
from staffwise.operators.comparison import changed_values
from staffwise.plans import refresh_jobs
from staffwise.plans.extract_jobs import read_extract_lines
from staffwise.plans.feed_jobs import read_feed
from staffwise.plans.model import WorkforceModel, read_raw_employees
from staffwise.plans.pipeline import read_exports
from staffwise.schemas import RAW_COLUMNS, RAW_NAMES
from staffwise.sources import Releases, export_csv, publish_tables


def _folder():
    return tempfile.mkdtemp(prefix="staffwise-test-")


def _raw(spark, rows):
    """Rows of (empid, employee_name, department); the other columns are null."""
    given = spark.createDataFrame(rows, "empid string, employee_name string, department string")
    return given.withColumns({c: F.lit(None).cast(t) for c, t in RAW_COLUMNS if c not in given.columns}).select(*RAW_NAMES)


def test_csv_load_keeps_every_value(spark):
    good = [("1", 'Doe, "Ana"\nMaria', ""), (" 7", " É \t", None), ("7", "中文,", "\r\n x"), ("", '""', "a\n\n,b"), ("8", None, '"')]
    odd = [("3", "a", "b"), ("3", "a", "c"), ("3", "a", "c"), (None, "nobody", "")]
    path, root = f"{_folder()}/csv", f"{_folder()}/raw"
    export_csv(_raw(spark, [*good, good[0], *odd]), path)
    loaded = refresh_jobs.load_employee_csv(spark, path, root)
    assert spark_rows(loaded) == spark_rows(_raw(spark, good))
    aside = Releases(spark, root).table("set_aside").select("empid", "department", "copies", "reason").collect()
    assert sorted(map(tuple, aside), key=str) == sorted([
        ("3", "b", 1, "conflicting_rows"), ("3", "c", 2, "conflicting_rows"), (None, "", 1, "missing_key")], key=str)


def test_refused_csv_load_changes_nothing(spark):
    folder, root = _folder(), f"{_folder()}/raw"
    export_csv(_raw(spark, [("1", "a", "b")]), f"{folder}/first")
    before = spark_rows(refresh_jobs.load_employee_csv(spark, f"{folder}/first", root, strict=True))
    for name, rows in {"null": [(None, "a", "b")], "copies": [("2", "a", "b"), ("2", "a", "b")]}.items():
        export_csv(_raw(spark, rows), f"{folder}/{name}")
        with pytest.raises(ValueError):
            refresh_jobs.load_employee_csv(spark, f"{folder}/{name}", root, strict=True)
    spark.createDataFrame([("a,b",), ("1,2",)], "value string").coalesce(1).write.text(f"{folder}/other")
    export_csv(_raw(spark, [("2", "a", "b")]).withColumn("absences", F.lit("many")), f"{folder}/typed")
    for name in ("other", "typed"):
        with pytest.raises(Exception):
            refresh_jobs.load_employee_csv(spark, f"{folder}/{name}", root)
    assert spark_rows(Releases(spark, root).table("employees")) == before


def test_releases_switch_whole(spark):
    root = f"{_folder()}/tables"
    numbers = lambda: sorted(r[0] for r in Releases(spark, root).table("b").collect())
    with pytest.raises(FileNotFoundError):
        numbers()
    publish_tables(spark, root, {"a": spark.range(1), "b": spark.range(2)})
    with pytest.raises(Exception):  # the second table can't be written
        publish_tables(spark, root, {"b": spark.range(9), "c": spark.range(1).select(F.raise_error(F.lit("stopped")).alias("x"))})
    assert numbers() == [0, 1] and Releases(spark, root).completed() == [1]
    publish_tables(spark, root, {"a": spark.range(1), "b": spark.range(3)})
    assert numbers() == [0, 1, 2]
    Releases(spark, root).switch_to(1)
    assert numbers() == [0, 1] and Releases(spark, root).table("b", 3).count() == 3
    with pytest.raises(FileNotFoundError):
        Releases(spark, root).switch_to(2)


def test_changed_values_by_hand(spark):
    schema = "id string, n decimal(38,6), d date, flag boolean, t string"
    before = spark.sql("SELECT * FROM VALUES ('1', 1.5, DATE'2020-01-31', true, 'a'), ('2', NULL, NULL, NULL, NULL), ('3', 0, NULL, true, 'x'), ('4', 1, NULL, true, 'x') AS t(id, n, d, flag, t)")
    after = spark.sql("SELECT * FROM VALUES ('1', 1.50, DATE'2020-02-01', false, 'A'), ('2', 0, NULL, NULL, ''), ('4', 1, NULL, true, 'x'), ('5', 1, NULL, true, 'x') AS t(id, n, d, flag, t)")
    before, after = (df.select(*[F.col(c.split()[0]).cast(c.split()[1]) for c in schema.split(", ")]) for df in (before, after))
    rows = changed_values(before, after, "id", ["n", "d", "flag", "t"]).collect()
    assert sorted(map(tuple, rows), key=str) == sorted([
        ("1", "changed", "d", "2020-01-31", "2020-02-01"), ("1", "changed", "flag", "true", "false"), ("1", "changed", "t", "a", "A"),
        ("2", "changed", "n", None, "0.000000"), ("2", "changed", "t", None, ""), ("3", "removed", None, None, None), ("5", "added", None, None, None)], key=str)


def test_nobody_stands_out_in_the_anonymous_extract(spark, data_root):
    released = ["tenure_bucket", "performance_category", "is_terminated"]
    wide = WorkforceModel.from_dir(spark, f"{data_root}/sf0.01").events.select("employee_id", *IDENTIFYING[:3], F.year("date_of_hire").alias("hire_year"), *released)
    people = [r.asDict() for r in wide.collect()]
    people += people[:3] * 6  # repeated rows hide nobody
    expected, left = collections.Counter(), people
    for level in range(1, 5):
        keys = IDENTIFYING[:5 - level]
        ids = collections.defaultdict(set)
        for p in left:
            ids[tuple(p[c] for c in keys)].add(p["employee_id"])
        large = {group for group, found in ids.items() if len(found - {None}) >= 5}
        for p in left:
            if tuple(p[c] for c in keys) in large:
                expected[(level, *(p[c] if c in keys else None for c in IDENTIFYING), *(p[c] for c in released))] += 1
        left = [p for p in left if tuple(p[c] for c in keys) not in large]
    rows = spark.createDataFrame([tuple(p.values()) for p in people], wide.schema).withColumn("date_of_hire", F.make_date("hire_year", F.lit(1), F.lit(1)))
    assert collections.Counter(map(tuple, anonymous_extract(rows).collect())) == expected
    assert len({k[0] for k in expected}) > 2


def test_register_keeps_ids(spark):
    clean = lambda *departments: _raw(spark, [(str(i), None, d) for i, d in enumerate(departments)])
    fed = lambda batch, *departments: clean(*departments).withColumn("batch_id", F.lit(batch).cast("long"))
    ids = lambda df: {r["member"]: (r["member_id"], r["first_batch"]) for r in df.where("dimension = 'department'").collect()}
    first, second = fed(5, "Legal", "IT").union(fed(5, "Legal")), fed(9, "Art", "Legal", "HR")
    root, once = f"{_folder()}/register", f"{_folder()}/register"
    before = ids(refresh_jobs.register_members(spark, root, clean("IT", "HR", None), None))
    assert sorted(before) == ["HR", "IT", "Unknown"] and sorted(before.values()) == [(1, None), (2, None), (3, None)]
    refresh_jobs.register_members(spark, root, None, first)
    after = ids(refresh_jobs.register_members(spark, root, None, second))
    assert after == before | {"Legal": (4, 5), "Art": (5, 9)}
    assert ids(refresh_jobs.register_members(spark, once, clean("IT", "HR", None), second.union(first))) == after


def test_nightly_refresh_ignores_how_inputs_are_cut(spark, small_dir):
    base, lines, feed = read_raw_employees(spark, small_dir), read_extract_lines(spark, small_dir), read_feed(spark, small_dir)
    root = f"{_folder()}/nightly"
    releases = refresh_jobs.refresh_workforce(base, lines, feed, root)
    again = refresh_jobs.refresh_workforce(base.orderBy(F.desc("empid")).repartition(3), lines.union(lines.where("false")), feed.repartition(5).union(feed.limit(20)), root)
    fact = lambda number: spark_rows(releases.table("tables/fact", number).drop("surrogate_id"))
    assert fact(1) == fact(2) and again.current() == 2
    rows = releases.table("tables/fact").select("id", "employee_id").orderBy("id").collect()
    assert [r["id"] for r in rows] == list(range(1, len(rows) + 1))
    assert [r["employee_id"] for r in rows] == sorted((r["employee_id"] for r in rows), key=lambda x: x.encode())
    assert len({r["employee_id"] for r in rows}) == len(rows) == releases.table("current_employees").count() == read_exports(releases)["showcase/wide"].count()
    assert releases.table("rejected_lines").count() > 0 and "reason" in releases.table("rejected_lines").columns
    with pytest.raises(ValueError):
        refresh_jobs.refresh_workforce(base.where("false"), lines.where("false"), feed.where("false"), root)
    assert releases.current() == 2
