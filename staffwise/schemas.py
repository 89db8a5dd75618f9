"""Declared schemas of the raw HR tables and the derived model.

Raw data is never schema-inferred: dates, salaries and scores arrive as text
in mixed forms, so the raw schema keeps them as strings and the cleaning
operators parse them.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 36 columns of the HR extract, in file order, with their declared types.
RAW_COLUMNS: list[tuple[str, str]] = [
    ("employee_name", "string"),
    ("empid", "string"),
    ("marriedid", "int"),
    ("maritalstatusid", "int"),
    ("genderid", "int"),
    ("empstatusid", "int"),
    ("deptid", "int"),
    ("perfscoreid", "int"),
    ("fromdiversityjobfairid", "int"),
    ("salary", "string"),
    ("termd", "int"),
    ("positionid", "int"),
    ("position", "string"),
    ("state", "string"),
    ("zip", "string"),
    ("dob", "string"),
    ("sex", "string"),
    ("maritaldesc", "string"),
    ("citizendesc", "string"),
    ("hispaniclatino", "string"),
    ("racedesc", "string"),
    ("dateofhire", "string"),
    ("dateoftermination", "string"),
    ("termreason", "string"),
    ("employmentstatus", "string"),
    ("department", "string"),
    ("managername", "string"),
    ("managerid", "string"),
    ("recruitmentsource", "string"),
    ("performancescore", "string"),
    ("engagementsurvey", "string"),
    ("empsatisfaction", "string"),
    ("specialprojectscount", "int"),
    ("lastperformancereview_date", "string"),
    ("dayslatelast30", "int"),
    ("absences", "int"),
]

RAW_NAMES: list[str] = [name for name, _ in RAW_COLUMNS]
RAW_INT_COLUMNS: list[str] = [name for name, kind in RAW_COLUMNS if kind == "int"]
RAW_TEXT_COLUMNS: list[str] = [name for name, kind in RAW_COLUMNS if kind == "string"]

_TYPES = {"string": T.StringType(), "int": T.IntegerType()}

RAW_SCHEMA = T.StructType([T.StructField(n, _TYPES[k], True) for n, k in RAW_COLUMNS])

# Delivery columns that precede the raw columns in the employee record feed.
FEED_META_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType(), True),
        T.StructField("source_file", T.StringType(), True),
        T.StructField("record_no", T.LongType(), True),
        T.StructField("changed_at", T.TimestampNTZType(), True),
        T.StructField("received_at", T.TimestampNTZType(), True),
        T.StructField("op", T.StringType(), True),
    ]
)
FEED_SCHEMA = T.StructType(FEED_META_SCHEMA.fields + RAW_SCHEMA.fields)

# Raw CSV drop files, one row per physical line.
EXTRACT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

# The clean employee fact, in output order.
FACT_COLUMNS: list[str] = [
    "surrogate_id", "employee_name", "employee_id", "racedesc", "gender", "salary",
    "position", "department", "manager_name", "date_of_birth", "date_of_hire",
    "date_of_termination", "termination_reason", "recruitment_source",
    "engagement_survey", "emp_satisfaction", "special_projects_count",
    "days_late_last_30", "absences", "performance_category", "attrition_flag",
    "tenure_days", "tenure_years", "age_at_hire", "performancescore_raw",
    "dateofhire_raw", "dateoftermination_raw", "id",
]

# Columns the wide analytics table appends to the fact.
WIDE_EXTRA_COLUMNS: list[str] = [
    "department_name", "department_id", "position_title", "position_id", "manager_id",
    "race_name", "race_id", "event_date", "event_year", "event_month",
    "tenure_bucket", "is_terminated",
]
WIDE_COLUMNS: list[str] = FACT_COLUMNS + WIDE_EXTRA_COLUMNS

# Text columns the BI fact drops from the wide table (ids stay).
BI_DROPPED_COLUMNS: list[str] = [
    "department", "position", "department_name", "position_title", "manager_name", "race_name",
]
BI_COLUMNS: list[str] = [c for c in WIDE_COLUMNS if c not in BI_DROPPED_COLUMNS]

MONTHLY_COLUMNS: list[str] = [
    "event_year", "event_month", "employees_start", "employees_left",
    "attrition_rate", "attrition_percent", "attrition_rolling3m_pct",
]
