"""Mixed-format date text to dates, as a native expression.

A value is trimmed of spaces and must read as three numeric fields A, B, C:
1-4 digits, a separator (``-``, ``/``, ``.`` or space), 1-2 digits, a
separator, 1-4 digits, then nothing or a non-digit followed by anything (a time
suffix, say).  The orders month/day/year, year/month/day and day/month/year are
tried in turn and the first real calendar date wins.  Years are never widened:
``07/10/83`` is year 83.  Anything else gives null; nothing raises, whatever the
session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Three numeric fields separated by '-', '/', '.' or a space, with optional trailing text.
DATE_FIELDS_PATTERN = r"^(\d{1,4})[-/. ](\d{1,2})[-/. ](\d{1,4})(?:\D.*)?$"

# Dates pandas can hold as nanosecond timestamps; the BI tables null any others.
PANDAS_MIN_DATE = "1677-09-22"
PANDAS_MAX_DATE = "2262-04-11"


def _calendar_date(year: Column, month: Column, day: Column) -> Column:
    """The date of three numeric fields, or null when they name no real day.

    Fields are checked by arithmetic, since a failed attempt at reading a date costs far more.
    Nothing raises, whatever the session's ANSI setting.
    """
    leap = (year % 4 == 0) & ((year % 100 != 0) | (year % 400 == 0))
    length = F.when(month == 2, F.when(leap, 29).otherwise(28)).when(month.isin(4, 6, 9, 11), 30).otherwise(31)
    return F.when((year >= 1) & month.between(1, 12) & day.between(1, length), F.make_date(year, month, day))


def _calendar_sql(year: str, month: str, day: str) -> str:
    """:func:`_calendar_date` as SQL text."""
    leap = f"{year} % 4 = 0 AND ({year} % 100 <> 0 OR {year} % 400 = 0)"
    length = f"CASE WHEN {month} = 2 THEN IF({leap}, 29, 28) WHEN {month} IN (4, 6, 9, 11) THEN 30 ELSE 31 END"
    return (f"CASE WHEN {year} >= 1 AND {month} BETWEEN 1 AND 12 AND {day} BETWEEN 1 AND {length}"
            f" THEN make_date({year}, {month}, {day}) END")


def _date_sql(name: str) -> str:
    """The parser as SQL text over column ``name``; built once, parsed by Spark in one call.

    The lambda holds the fields, which are then extracted once for all orders.
    """
    text = f"trim(`{name}`)"
    fields = ", ".join(f"'{x}', try_cast(regexp_extract({text}, r'{DATE_FIELDS_PATTERN}', {i}) AS INT)"
                       for i, x in enumerate("abc", 1))
    orders = ", ".join(_calendar_sql(*(f"f.{x}" for x in order)) for order in ("cab", "abc", "cba"))
    return (f"CASE WHEN {text} RLIKE r'{DATE_FIELDS_PATTERN}' THEN "
            f"get(transform(array(named_struct({fields})), f -> coalesce({orders})), 0) END")


def parse_mixed_date(col: Column | str) -> Column:
    """Parse date text month first, then year first, then day first; null when nothing fits."""
    if isinstance(col, str):
        return F.expr(_date_sql(col))
    text = F.trim(col)
    fields = F.struct(*[F.regexp_extract(text, DATE_FIELDS_PATTERN, i).try_cast("int").alias(x) for i, x in enumerate("abc", 1)])
    dates = F.transform(F.array(fields), lambda f: F.coalesce(*[_calendar_date(*(f[x] for x in order)) for order in ("cab", "abc", "cba")]))
    return F.when(text.rlike(DATE_FIELDS_PATTERN), F.get(dates, F.lit(0)))


def in_pandas_range(col: Column | str) -> Column:
    """Keep a date only inside 1677-09-22..2262-04-11; null otherwise."""
    d = F.col(col) if isinstance(col, str) else col
    return F.when(
        d.between(F.lit(PANDAS_MIN_DATE).cast("date"), F.lit(PANDAS_MAX_DATE).cast("date")), d
    )
