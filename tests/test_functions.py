"""Column expressions checked value by value on small frames built here."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from staffwise.functions import (
    attrition_flag,
    clamp_score,
    classify_performance,
    default_blank,
    in_pandas_range,
    parse_mixed_date,
    parse_number,
    standardize_gender,
    tenure_bucket,
    trim_spaces,
)


def _one(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


DATE_CASES = [
    ("7/5/2011", dt.date(2011, 7, 5)),
    ("07/05/2011", dt.date(2011, 7, 5)),
    ("2011-07-05", dt.date(2011, 7, 5)),
    ("2011-07-05 10:00", dt.date(2011, 7, 5)),
    ("  7-5-2011 ", dt.date(2011, 7, 5)),
    ("13/04/2020", dt.date(2020, 4, 13)),
    ("05.07.2011", dt.date(2011, 5, 7)),
    ("2/29/2020", dt.date(2020, 2, 29)),
    ("03-04-2020", dt.date(2020, 3, 4)),
    ("2020/03/04", dt.date(2020, 3, 4)),
    ("07/10/83", dt.date(83, 7, 10)),
    ("13/04/20", dt.date(13, 4, 20)),
    ("02/30/2020", None),
    ("2/30/2019", None),
    ("13/13/2013", None),
    ("00/00/0000", None),
    ("n/a", None),
    ("TBD", None),
    ("", None),
    ("   ", None),
    (None, None),
]


@pytest.mark.parametrize("text,expected", DATE_CASES)
def test_parse_mixed_date(spark, text, expected):
    assert _one(spark, [text], parse_mixed_date) == [expected]


NUMBER_CASES = [
    ("$58,000.50", Decimal("58000.5")),
    ("$62,506.50", Decimal("62506.5")),
    ("(500)", Decimal("500")),
    ("58k", Decimal("58")),
    ("58.000,50", Decimal("58.0005")),
    ("4,28", Decimal("428")),
    ("4.28/5", Decimal("4.285")),
    ("-12.5", Decimal("-12.5")),
    ("1e3", Decimal("13")),
    ("1.234,56", Decimal("1.23456")),
    (".5", Decimal("0.5")),
    ("5.", Decimal("5")),
    ("USD 58000", Decimal("58000")),
    ("1-2", None),
    ("1.2.3", None),
    ("-", None),
    (".", None),
    ("n/a", None),
    ("confidential", None),
    ("", None),
    (None, None),
]


@pytest.mark.parametrize("text,expected", NUMBER_CASES)
def test_parse_number(spark, text, expected):
    got = _one(spark, [text], parse_number)[0]
    assert (got is None and expected is None) or got == expected


def test_parse_number_overflow_is_null(spark):
    assert _one(spark, ["1" * 33], parse_number) == [None]
    assert _one(spark, ["1" * 32], parse_number)[0] == Decimal("1" * 32)


def test_clamp_score(spark):
    got = _one(spark, ["4.5", "7", "-1", None, "n/a", ""],
               lambda c: clamp_score(parse_number(c)))
    assert got == [Decimal("4.5"), Decimal("5"), Decimal("0"), Decimal("5"), Decimal("5"),
                   Decimal("5")]


def test_standardize_gender(spark):
    rows = [("f", 1), ("M ", 0), ("", 0), ("X", 1), (None, None), (" female", None),
            ("MALE", 0), ("U", None)]
    df = spark.createDataFrame(rows, "sex string, code int")
    got = [r[0] for r in df.select(standardize_gender("sex", "code")).collect()]
    assert got == ["Female", "Male", "Female", "Male", "Unknown", "Female", "Male", "Unknown"]


def test_classify_performance(spark):
    values = ["Exceeds", "excellent", "Fully Meets", "Unsatisfactory", "Does not meet",
              "Needs Improvement", "poor", "PIP", None, "N/A", "exceeds expectations"]
    assert _one(spark, values, classify_performance) == [
        "High", "High", "Medium", "Medium", "Medium", "Low", "Low", "Unknown", "Unknown",
        "Unknown", "High"]


def test_tenure_bucket_edges(spark):
    values = [0, 180, 181, 365, 366, 1095, 1096, 99999, -1, 100000, None]
    got = _one(spark, values, tenure_bucket, "v int")
    assert got == ["<6 months", "<6 months", "6-12 months", "6-12 months", "1-3 years",
                   "1-3 years", "3+ years", "3+ years", None, None, None]


def test_trim_and_default(spark):
    assert _one(spark, ["  a b ", "", None], trim_spaces) == ["a b", "", None]
    assert _one(spark, ["  Sales ", "  ", None, "SALES"],
                lambda c: default_blank(c, "Unknown")) == ["Sales", "Unknown", "Unknown", "SALES"]


def test_attrition_flag(spark):
    rows = [(1, None, None), (0, "1/15/2015", None), (None, None, "TERMINATED"),
            (0, "n/a", "Active"), (None, None, None), (0, None, "Not Terminated")]
    df = spark.createDataFrame(rows, "termd int, term string, status string")
    got = [r[0] for r in df.select(attrition_flag("termd", "term", "status")).collect()]
    assert got == [True, True, True, False, False, True]


def test_pandas_range(spark):
    df = spark.createDataFrame([(dt.date(1677, 9, 22),), (dt.date(1677, 9, 21),),
                                (dt.date(2262, 4, 11),), (dt.date(2262, 4, 12),)], "v date")
    got = [r[0] for r in df.select(in_pandas_range("v")).collect()]
    assert got == [dt.date(1677, 9, 22), None, dt.date(2262, 4, 11), None]
