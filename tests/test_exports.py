"""CSV exports read back to exactly the rows written, and reruns replace them."""

import datetime as dt
import tempfile
from decimal import Decimal

from frames import spark_rows
from staffwise.sources import export_csv, read_csv_export


def test_round_trip_keeps_text_exactly(spark):
    # made-up values: padding, quotes, commas, empty text next to null
    rows = [(" Sales ", "", None, 'Doe, Ana "Sunny"', Decimal("58000.500000"),
             dt.date(2015, 1, 31), True, 1.25),
            ("Ops", None, "", "plain", None, None, False, None)]
    schema = ("a string, b string, c string, d string, salary decimal(38,6), d1 date, "
              "flag boolean, x double")
    df = spark.createDataFrame(rows, schema)
    out = tempfile.mkdtemp(prefix="staffwise-test-") + "/export"
    assert export_csv(df, out) == 2
    assert export_csv(df.limit(1), out, single_file=True) == 1
    assert export_csv(df, out) == 2
    back = read_csv_export(spark, out, df.schema)
    assert spark_rows(back) == spark_rows(df)


def test_text_with_line_breaks_reads_back(spark):
    df = spark.createDataFrame([("one\ntwo", 1), ("a\n\n\"b\",c", 2), (None, 3)], "a string, n int")  # made up
    out = tempfile.mkdtemp(prefix="staffwise-test-") + "/export"
    assert export_csv(df, out) == 3
    assert spark_rows(read_csv_export(spark, out, df.schema)) == spark_rows(df)
