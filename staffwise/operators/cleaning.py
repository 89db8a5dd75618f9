"""Cleaning the raw HR extract into the employee fact.

Every operator adds or replaces columns with native expressions, so the whole
clean step is one narrow projection after the scan.  ``clean_employee_fact``
chains them and numbers the rows.
"""

from __future__ import annotations

import datetime as _dt
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffwise.functions import (
    attrition_flag,
    clamp_score,
    classify_performance,
    default_blank,
    parse_mixed_date,
    parse_number,
    standardize_gender,
    trim_spaces,
)
from staffwise.operators.keys import number_rows
from staffwise.schemas import FACT_COLUMNS, RAW_NAMES

DATE_COLUMNS = {"dob": "date_of_birth", "dateofhire": "date_of_hire",
                "dateoftermination": "date_of_termination"}
NUMBER_COLUMNS = {"salary": "salary", "engagementsurvey": "engagement_survey",
                  "empsatisfaction": "emp_satisfaction"}
TRIMMED_COLUMNS = {"employee_name": "employee_name", "empid": "employee_id",
                   "racedesc": "racedesc", "position": "position"}
# Blank or missing text replaced by a sentinel label, per column.
DEFAULT_LABELS = {
    "department": ("department", "Unknown"),
    "recruitmentsource": ("recruitment_source", "Unknown"),
    "managername": ("manager_name", "No Manager"),
    "termreason": ("termination_reason", "Not Terminated"),
}
COUNT_COLUMNS = {"specialprojectscount": "special_projects_count",
                 "dayslatelast30": "days_late_last_30", "absences": "absences"}
SCORE_COLUMNS = {"engagementsurvey": "engagement_survey", "empsatisfaction": "emp_satisfaction"}
AUDIT_COLUMNS = {"performancescore": "performancescore_raw", "dateofhire": "dateofhire_raw",
                 "dateoftermination": "dateoftermination_raw"}
# Raw columns that the clean fact is made of.
FACT_SOURCES = [c for c in RAW_NAMES if c in {
    *DATE_COLUMNS, *NUMBER_COLUMNS, *TRIMMED_COLUMNS, *DEFAULT_LABELS, *COUNT_COLUMNS, *SCORE_COLUMNS, *AUDIT_COLUMNS,
    "sex", "genderid", "termd", "employmentstatus"}]


def as_of_column(as_of: _dt.date | str | Column | None) -> Column:
    """The run date as a literal date column; ``None`` means today."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, Column):
        return as_of
    return F.lit(str(as_of)).cast("date")


def normalize_dates(df: DataFrame, columns: dict[str, str] = DATE_COLUMNS) -> DataFrame:
    """Parse mixed-format date text columns ``{source: target}`` into dates."""
    return df.withColumns({dst: parse_mixed_date(src) for src, dst in columns.items()})


def normalize_numbers(df: DataFrame, columns: dict[str, str] = NUMBER_COLUMNS) -> DataFrame:
    """Parse number text columns ``{source: target}`` into decimal(38,6)."""
    return df.withColumns({dst: parse_number(src) for src, dst in columns.items()})


def trim_text(df: DataFrame, columns: dict[str, str] = TRIMMED_COLUMNS) -> DataFrame:
    """Trim spaces at both ends of text columns ``{source: target}``."""
    return df.withColumns({dst: trim_spaces(src) for src, dst in columns.items()})


def default_blanks(df: DataFrame,
                   columns: dict[str, tuple[str, str]] = DEFAULT_LABELS) -> DataFrame:
    """Trim and replace blank text by a label: ``{source: (target, label)}``."""
    return df.withColumns({dst: default_blank(src, label)
                           for src, (dst, label) in columns.items()})


def default_counts(df: DataFrame, columns: dict[str, str] = COUNT_COLUMNS) -> DataFrame:
    """Replace missing counts by 0: ``{source: target}``."""
    return df.withColumns({dst: F.coalesce(F.col(src), F.lit(0)) for src, dst in columns.items()})


def clamp_scores(df: DataFrame, columns: dict[str, str] = SCORE_COLUMNS,
                 low: float = 0, high: float = 5) -> DataFrame:
    """Parse scores and limit them to [low, high]; a missing score becomes ``high``."""
    return df.withColumns({dst: clamp_score(parse_number(src), low, high)
                           for src, dst in columns.items()})


def with_gender(df: DataFrame, sex: str = "sex", code: str = "genderid",
                target: str = "gender") -> DataFrame:
    """Female, Male or Unknown from free-text sex and the gender code."""
    return df.withColumn(target, standardize_gender(sex, code))


def with_performance_category(df: DataFrame, source: str = "performancescore",
                              target: str = "performance_category") -> DataFrame:
    """High, Medium, Low or Unknown by ordered keyword rules."""
    return df.withColumn(target, classify_performance(source))


def with_attrition_flag(df: DataFrame, target: str = "attrition_flag") -> DataFrame:
    """Leaver flag from termd, a parseable termination date or a terminated status."""
    return df.withColumn(target, attrition_flag("termd", "dateoftermination", "employmentstatus"))


def tenure(hire: Column, termination: Column, as_of: Column) -> tuple[Column, Column]:
    """Days from hire to termination (or ``as_of``) and the same in years, 2 decimals."""
    days = F.datediff(F.coalesce(termination, as_of), hire)
    years = F.round(days.cast("double") / F.lit(365.25), 2)
    return days, years


def age_at_hire(birth: Column, hire: Column) -> Column:
    """Whole years between birth and hire counting 365.25-day years; null if either is null."""
    return F.floor(F.datediff(hire, birth).cast("double") / F.lit(365.25)).cast("long")


@lru_cache(maxsize=32)
def _clean_expressions(as_of_key: str | None) -> tuple[tuple[Column, ...], tuple[Column, ...]]:
    """The two projections of the clean step, built once per run date.

    Column expressions are unresolved, so one built list serves every plan;
    building them costs many round trips to the JVM.
    """
    return _build_clean_expressions(as_of_column(as_of_key))


def _build_clean_expressions(run_date: Column) -> tuple[tuple[Column, ...], tuple[Column, ...]]:
    parse = (
        parse_mixed_date("dob").alias("_dob"),
        parse_mixed_date("dateofhire").alias("_hire"),
        parse_mixed_date("dateoftermination").alias("_term"),
    )
    days, years = tenure(F.col("_hire"), F.col("_term"), run_date)
    out = (
        trim_spaces("employee_name").alias("employee_name"),
        trim_spaces("empid").alias("employee_id"),
        trim_spaces("racedesc").alias("racedesc"),
        standardize_gender("sex", "genderid").alias("gender"),
        parse_number("salary").alias("salary"),
        trim_spaces("position").alias("position"),
        default_blank("department", "Unknown").alias("department"),
        default_blank("managername", "No Manager").alias("manager_name"),
        F.col("_dob").alias("date_of_birth"),
        F.col("_hire").alias("date_of_hire"),
        F.col("_term").alias("date_of_termination"),
        default_blank("termreason", "Not Terminated").alias("termination_reason"),
        default_blank("recruitmentsource", "Unknown").alias("recruitment_source"),
        clamp_score(parse_number("engagementsurvey")).alias("engagement_survey"),
        clamp_score(parse_number("empsatisfaction")).alias("emp_satisfaction"),
        F.coalesce("specialprojectscount", F.lit(0)).alias("special_projects_count"),
        F.coalesce("dayslatelast30", F.lit(0)).alias("days_late_last_30"),
        F.coalesce("absences", F.lit(0)).alias("absences"),
        classify_performance("performancescore").alias("performance_category"),
        (
            F.coalesce(F.col("termd") == 1, F.lit(False))
            | F.col("_term").isNotNull()
            | F.lower(F.coalesce(F.col("employmentstatus"), F.lit(""))).contains("termin")
        ).alias("attrition_flag"),
        days.alias("tenure_days"),
        years.alias("tenure_years"),
        age_at_hire(F.col("_dob"), F.col("_hire")).alias("age_at_hire"),
        F.col("performancescore").alias("performancescore_raw"),
        F.col("dateofhire").alias("dateofhire_raw"),
        F.col("dateoftermination").alias("dateoftermination_raw"),
    )
    return parse, out


def clean_columns(raw: DataFrame, as_of=None, by_date: bool = False) -> DataFrame:
    """All fact columns except the row ids, one row per raw row.

    Dates are parsed once in a first projection and reused by tenure and age.  Set ``by_date``
    for results that filter or group by hire or termination: both dates then come out of a
    one-element explode, below which no filter on them can be pushed, so that they are not
    parsed again for each mention.
    """
    if isinstance(as_of, Column):
        parse, out = _build_clean_expressions(as_of)
    else:
        parse, out = _clean_expressions(None if as_of is None else str(as_of))
    if by_date:
        birth, *dates = parse
        parsed = raw.select("*", F.inline(F.array(F.struct(*dates)))).select("*", birth)
    else:
        parsed = raw.select("*", *parse)
    extra = [c for c in raw.columns if c not in RAW_NAMES]
    return parsed.select(*extra, *out)


def employee_row_ids(raw: DataFrame, id_col: str = "id",
                     num_partitions: int | None = None) -> DataFrame:
    """Number raw rows 1..n by untrimmed empid (binary text order, nulls last).

    Rows of one empid take consecutive ids in any order.
    """
    return number_rows(raw, [F.col("empid").asc_nulls_last()], id_col=id_col,
                       num_partitions=num_partitions, split_ties=True)


def clean_employee_fact(raw: DataFrame, as_of=None, with_ids: bool = True,
                        num_partitions: int | None = None, by_date: bool = False) -> DataFrame:
    """The 28-column clean employee fact, one row per raw row, repeats kept.

    ``id`` follows the stored order (untrimmed empid, nulls last) without gaps;
    ``surrogate_id`` is the same numbering.  ``with_ids=False`` skips the
    numbering (and its shuffle) for consumers that never read the ids.  ``by_date`` is that of
    :func:`clean_columns`.
    """
    if not with_ids:
        out = clean_columns(raw, as_of, by_date)
        return out.select(*[c for c in FACT_COLUMNS if c not in ("id", "surrogate_id")])
    numbered = employee_row_ids(raw.select(*FACT_SOURCES), "id", num_partitions)  # numbering moves whole rows
    out = clean_columns(numbered, as_of, by_date).withColumn("surrogate_id", F.col("id"))
    return out.select(*FACT_COLUMNS)
