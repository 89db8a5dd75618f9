"""Row numbering and chunked sequences, checked against single-task definitions."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from staffwise.operators.keys import number_rows
from staffwise.operators.sequences import neighbour_values, prior_maximum, sequence_numbers


def test_number_rows_is_gap_free_and_ordered(spark):
    # a third of the rows share one key, so the tie-breaker must spread them
    rows = [(f"k{i % 7}" if i % 3 else "hot", i) for i in range(3000)] + [(None, -1)] * 50
    df = spark.createDataFrame(rows, "k string, v int").repartition(5)
    for parts in (1, 3, 16):
        out = number_rows(df, [F.col("k").asc_nulls_last()], "id", num_partitions=parts,
                          split_ties=True).collect()
        ids = sorted(r["id"] for r in out)
        assert ids == list(range(1, len(rows) + 1))
        ordered = [r["k"] for r in sorted(out, key=lambda r: r["id"])]
        keys = [k for k in ordered if k is not None]
        assert keys == sorted(keys) and ordered[-50:] == [None] * 50


def test_number_rows_per_group(spark):
    rows = [(g, f"m{i:03d}") for g in ("a", "b", "c") for i in range(40 if g != "b" else 5)]
    rows.append(("c", None))
    df = spark.createDataFrame(rows, "g string, m string")
    out = number_rows(df, [F.col("m").asc_nulls_last()], "id", group_by=["g"],
                      num_partitions=4).collect()
    for g in ("a", "b", "c"):
        got = sorted((r["id"], r["m"]) for r in out if r["g"] == g)
        members = sorted([r[1] for r in rows if r[0] == g and r[1] is not None])
        expect = members + ([None] if g == "c" else [])
        assert [m for _, m in got] == expect
        assert [i for i, _ in got] == list(range(1, len(expect) + 1))


def _events(spark):
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(600):
        key = "hot" if i % 2 == 0 else f"k{i % 11}"
        rows.append((key, base + dt.timedelta(hours=7 * i), f"v{(i // 3) % 5}", i % 13))
    return spark.createDataFrame(rows, "key string, ts timestamp_ntz, v string, x int")


def test_neighbour_values_match_plain_windows(spark):
    df = _events(spark)
    day = F.to_date("ts")
    got = neighbour_values(df, "key", ["ts"], day, ["v"], "prev_")
    got = neighbour_values(got, "key", ["ts"], day, ["v"], "next_", forward=True)
    w = Window.partitionBy("key").orderBy("ts")
    want = df.select("*", F.lag("v").over(w).alias("prev_v"), F.lead("v").over(w).alias("next_v"))
    cols = ["key", "ts", "v", "prev_v", "next_v"]
    assert sorted(got.select(cols).collect()) == sorted(want.select(cols).collect())


def test_sequence_numbers_and_prior_maximum(spark):
    df = _events(spark)
    day = F.to_date("ts")
    got = sequence_numbers(df, "key", ["ts"], day, "n")
    w = Window.partitionBy("key").orderBy("ts")
    want = df.withColumn("n", F.row_number().over(w))
    assert sorted(got.select("key", "ts", "n").collect()) == sorted(
        want.select("key", "ts", "n").collect())
    micros = F.unix_micros(F.col("ts").cast("timestamp"))
    got = prior_maximum(df, "key", micros, day, "x", "m").select("key", "ts", "m")
    frame = w.rowsBetween(Window.unboundedPreceding, -1)
    want = df.select("key", "ts", F.max("x").over(frame).alias("m"))
    assert sorted(got.collect()) == sorted(want.collect())
