"""Streaming jobs: any batching and a restart give the batch result exactly once."""

import tempfile

from pyspark.sql import functions as F

from frames import spark_rows
from staffwise.operators.extract import good_lines, parse_extract_lines
from staffwise.operators.feed import current_employees
from staffwise.schemas import RAW_NAMES
from staffwise.streaming import current, extract, monthly
from staffwise.streaming.storage import committed_versions
from staffwise.plans.model import WorkforceModel


def _split_by(df, column, parts, folder):
    """Write ``df`` as ``parts`` files cut along ``column``, returning the file folders."""
    bounds = sorted(r[0] for r in df.select(column).distinct().collect())
    step = max(1, len(bounds) // parts)
    groups = [bounds[i:i + step] for i in range(0, len(bounds), step)]
    paths = []
    for i, values in enumerate(groups):
        path = f"{folder}/part{i:03d}"
        df.where(F.col(column).isin(values)).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_feed_stream_with_restart_equals_batch_merge(spark, small_dir):
    base = spark.read.parquet(f"{small_dir}/raw_employees.parquet")
    feed = spark.read.parquet(f"{small_dir}/employee_feed.parquet")
    work = tempfile.mkdtemp(prefix="staffwise-test-")
    staged = _split_by(feed, "batch_id", 6, f"{work}/staged")
    source = f"{work}/source"
    spark.read.parquet(staged[0]).write.parquet(f"{source}/f000")
    table = f"{work}/table"
    ckpt = f"{work}/checkpoint"
    current.run_current_employees(base, source, table, ckpt, max_files_per_trigger=1)
    for i, path in enumerate(staged[1:], start=1):
        spark.read.parquet(path).write.parquet(f"{source}/f{i:03d}")
    # restart: the same checkpoint resumes with the files not yet processed
    current.run_current_employees(base, f"{source}/*", table, ckpt, max_files_per_trigger=1)
    got = spark_rows(current.current_state(spark, table))
    want = spark_rows(current_employees(base, feed))
    assert got == want


def test_monthly_stream_equals_batch(spark, small_dir):
    base = spark.read.parquet(f"{small_dir}/raw_employees.parquet")
    feed = spark.read.parquet(f"{small_dir}/employee_feed.parquet")
    work = tempfile.mkdtemp(prefix="staffwise-test-")
    _split_by(feed, "batch_id", 3, f"{work}/source")
    monthly.run_monthly_attrition(base, f"{work}/source/*", f"{work}/table", f"{work}/ck", max_files_per_trigger=1)
    got = spark_rows(monthly.latest_monthly(spark, f"{work}/table"))
    merged = current_employees(base, feed).select(*RAW_NAMES)
    assert got == spark_rows(WorkforceModel(merged).monthly)


def test_batches_follow_size_not_number_of_files(spark, small_dir, monkeypatch):
    base = spark.read.parquet(f"{small_dir}/raw_employees.parquet")
    feed = spark.read.parquet(f"{small_dir}/employee_feed.parquet")
    want = spark_rows(current_employees(base, feed))
    work = tempfile.mkdtemp(prefix="staffwise-test-")
    feed.repartition(12).write.parquet(f"{work}/source")

    def rewrites(name):
        current.run_current_employees(base, f"{work}/source", f"{work}/{name}", f"{work}/{name}-progress")
        assert spark_rows(current.current_state(spark, f"{work}/{name}")) == want
        return len(committed_versions(spark, current.state_root(f"{work}/{name}"))) - 1

    assert rewrites("whole") == 1
    monkeypatch.setattr(current, "SMALLEST_BATCH", 1)
    monkeypatch.setattr(current, "MOST_BATCHES", 3)
    assert 1 < rewrites("cut") < 12


def test_extract_stream_loads_each_line_once(spark, small_dir):
    lines = spark.read.parquet(f"{small_dir}/extract_lines.parquet")
    work = tempfile.mkdtemp(prefix="staffwise-test-")
    staged = _split_by(lines, "file_name", 4, f"{work}/staged")
    source = f"{work}/source"
    table, ckpt = f"{work}/table", f"{work}/ck"
    spark.read.parquet(staged[0]).write.parquet(f"{source}/f000")
    extract.run_extract_ingest(spark, source, table, ckpt)
    extract.run_extract_ingest(spark, source, table, ckpt)
    for i, path in enumerate(staged[1:], start=1):
        spark.read.parquet(path).write.parquet(f"{source}/f{i:03d}")
    extract.run_extract_ingest(spark, f"{source}/*", table, ckpt)
    got = spark_rows(extract.ingested_rows(spark, table).select("file_name", "line_no",
                                                                *RAW_NAMES))
    assert got == spark_rows(good_lines(parse_extract_lines(lines)))
    assert extract.quarantined_lines(spark, table).count() > 0
