"""Label rules for free-text HR fields, as native expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from staffwise.functions.dates import parse_mixed_date

# Ordered keyword rules for performance ratings: the first label whose
# keywords occur (case-insensitively) in the rating wins; otherwise 'Unknown'.
PERFORMANCE_RULES: list[tuple[str, list[str]]] = [
    ("High", ["exceed", "excel"]),
    ("Medium", ["fully", "meet", "satisf"]),
    ("Low", ["need", "improv", "poor"]),
]

# Right-closed event-tenure bands in days: (low, high] -> label.
TENURE_BANDS: list[tuple[int, int, str]] = [
    (-1, 180, "<6 months"),
    (180, 365, "6-12 months"),
    (365, 1095, "1-3 years"),
    (1095, 99999, "3+ years"),
]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(col: Column | str) -> Column:
    """Remove spaces (U+0020) at both ends; empty stays empty, null stays null."""
    return F.trim(_col(col))


def default_blank(col: Column | str, label: str) -> Column:
    """Trim, then replace null or empty text by ``label``."""
    return F.coalesce(F.nullif(F.trim(_col(col)), F.lit("")), F.lit(label))


def standardize_gender(sex: Column | str, code: Column | str) -> Column:
    """Female/Male from text starting 'f'/'m', else from code 0/1, else 'Unknown'."""
    t = F.lower(F.trim(_col(sex)))
    g = _col(code)
    return (
        F.when(t.startswith("f"), "Female")
        .when(t.startswith("m"), "Male")
        .when(g == 0, "Female")
        .when(g == 1, "Male")
        .otherwise("Unknown")
    )


def classify_performance(col: Column | str,
                         rules: list[tuple[str, list[str]]] = PERFORMANCE_RULES,
                         default: str = "Unknown") -> Column:
    """First matching keyword rule on the lower-cased rating; ``default`` otherwise."""
    t = F.lower(F.coalesce(_col(col), F.lit("")))
    expr = None
    for label, words in rules:
        cond = None
        for w in words:
            cond = t.contains(w) if cond is None else (cond | t.contains(w))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(default)


def attrition_flag(termd: Column | str, termination_text: Column | str,
                   status: Column | str) -> Column:
    """True if termd is 1, the termination date parses, or the status mentions 'termin'."""
    return (
        F.coalesce(_col(termd) == 1, F.lit(False))
        | parse_mixed_date(termination_text).isNotNull()
        | F.lower(F.coalesce(_col(status), F.lit(""))).contains("termin")
    )


def tenure_bucket(days: Column | str,
                  bands: list[tuple[int, int, str]] = TENURE_BANDS) -> Column:
    """Right-closed bands (low, high]; null outside every band or for null."""
    d = _col(days)
    expr = None
    for low, high, label in bands:
        cond = (d > low) & (d <= high)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr
