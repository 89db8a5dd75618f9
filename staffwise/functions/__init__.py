"""Column expressions shared by the operators; all are built-in Spark expressions."""

from staffwise.functions.dates import in_pandas_range, parse_mixed_date
from staffwise.functions.labels import (
    PERFORMANCE_RULES,
    attrition_flag,
    classify_performance,
    default_blank,
    standardize_gender,
    tenure_bucket,
    trim_spaces,
)
from staffwise.functions.numbers import clamp_score, parse_number

__all__ = [
    "PERFORMANCE_RULES",
    "attrition_flag",
    "clamp_score",
    "default_blank",
    "in_pandas_range",
    "parse_mixed_date",
    "parse_number",
    "tenure_bucket",
    "trim_spaces",
]
