"""Number text to decimals, and score clamping, as native expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Parsed values keep six decimals; more than 32 integer digits gives null.
NUMBER_TYPE = "decimal(38,6)"

# What must remain after deleting everything but digits, '.' and '-':
# an optional leading minus, digits with at most one point, at least one digit.
CLEAN_NUMBER_PATTERN = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def parse_number(col: Column | str) -> Column:
    """Delete every character except digits, '.' and '-', then read a decimal.

    Symbols change meaning on purpose: ``(500)`` is 500, ``58k`` is 58,
    ``4,28`` is 428 and ``58.000,50`` is 58.0005.  Text that does not leave a
    plain number (``1-2``, ``-``, ``.``, ``n/a``), blank text and null give null.
    """
    raw = F.col(col) if isinstance(col, str) else col
    kept = F.regexp_replace(raw, r"[^0-9.\-]", "")
    return F.when(kept.rlike(CLEAN_NUMBER_PATTERN), kept.try_cast(NUMBER_TYPE))


def clamp_score(value: Column, low: float = 0, high: float = 5) -> Column:
    """``greatest(least(v, high), low)`` where a null ``v`` is ignored, so null gives ``high``."""
    return F.greatest(F.least(value, F.lit(high).cast(NUMBER_TYPE)),
                      F.lit(low).cast(NUMBER_TYPE)).cast(NUMBER_TYPE)
