"""Event and tenure features of the analytics table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffwise.functions import in_pandas_range, tenure_bucket

COERCED_DATES = ["date_of_birth", "date_of_hire", "date_of_termination"]


def coerce_dates(df: DataFrame, columns: list[str] = COERCED_DATES) -> DataFrame:
    """Null every date outside 1677-09-22..2262-04-11, the range BI tools can hold."""
    return df.withColumns({c: in_pandas_range(c) for c in columns if c in df.columns})


def event_features(df: DataFrame) -> DataFrame:
    """Event date (termination, else hire), its year and month, event tenure and a 0/1 leaver flag.

    Each employee has one event, so a flagged leaver without a termination date
    has its event in the hire month, and staff still employed have event tenure 0.
    Call after :func:`coerce_dates`.
    """
    event = F.coalesce(F.col("date_of_termination"), F.col("date_of_hire"))
    return df.withColumns({
        "event_date": event,
        "event_year": F.year(event),
        "event_month": F.date_format(event, "yyyy-MM"),
        "tenure_days": F.datediff(event, F.col("date_of_hire")),
        "is_terminated": F.col("attrition_flag").cast("int"),
    })


def tenure_buckets(df: DataFrame, source: str = "tenure_days",
                   target: str = "tenure_bucket") -> DataFrame:
    """Right-closed event-tenure bands: <6 months, 6-12 months, 1-3 years, 3+ years."""
    return df.withColumn(target, tenure_bucket(source))
