"""Eight hand-worked employees through the whole chain, run date 2020-01-01.

The rows are made up for this test; each exercises one cleaning or filtering rule.
"""

import datetime as dt
from decimal import Decimal

import pytest

from staffwise.operators import kpis, marts, quality
from staffwise.plans.model import WorkforceModel
from staffwise.schemas import RAW_NAMES, RAW_SCHEMA

AS_OF = "2020-01-01"
COLUMNS = ["empid", "sex", "genderid", "salary", "position", "department", "managername",
           "racedesc", "dob", "dateofhire", "dateoftermination", "termd", "employmentstatus",
           "performancescore", "engagementsurvey"]
ROWS = [
    ("1", "F", 0, "$50,000", "Analyst", "Ops", "M1", "A", "1/1/1990", "1/15/2015", None, 0,
     "Active", "Exceeds", "4.5"),
    ("2", "M", 1, "60000", "Analyst", "Ops", "M1", "B", "1985-06-30", "2014-07-19", "1/15/2015",
     1, "Terminated", "Fully Meets", "7"),
    ("3", "", 1, "70000", "Lead", "", None, "A", None, "13/10/2014", "4/12/2015", 0, "Active",
     "Needs Improvement", None),
    ("4", "F", 0, "40000", None, "Sales", "M2", "B", "1/1/1995", "4/1/2015", None, 0,
     "Voluntarily Terminated", "Unsatisfactory", "-1"),
    ("5", "M", 1, "55000", "Lead", "Sales", "M2", "A", "1/1/1980", "1/1/2012", "1/1/2016", 1,
     "Terminated", "PIP", "3"),
    ("6", "X", None, "45000", "Analyst", "Ops", "M1", "A", "1/1/1997", "1/1/2016", None, 0,
     "Active", "Fully Meets", "4"),
    ("7", "F", 0, "n/a", "Lead", "Ops", "M1", "B", None, "6/1/2017", "5/1/2017", 1,
     "Terminated", "Fully Meets", "2"),
    ("8", "M", 1, "52000", "Analyst", "Sales", "M2", None, None, "n/a", None, 0, "Active",
     "Exceeds", "5"),
]
# empid -> gender, performance, engagement, left, fact tenure days, years, age, event month,
# wide tenure days, bucket, in BI fact
EXPECTED = {
    "1": ("Female", "High", "4.5", False, 1812, 4.96, 25, "2015-01", 0, "<6 months", True),
    "2": ("Male", "Medium", "5", True, 180, 0.49, 29, "2015-01", 180, "<6 months", True),
    "3": ("Male", "Low", "5", True, 181, 0.50, None, "2015-04", 181, "6-12 months", True),
    "4": ("Female", "Medium", "0", True, 1736, 4.75, 20, "2015-04", 0, "<6 months", True),
    "5": ("Male", "Unknown", "3", True, 1461, 4.00, 32, "2016-01", 1461, "3+ years", False),
    "6": ("Unknown", "Medium", "4", False, 1461, 4.00, 18, "2016-01", 0, "<6 months", False),
    "7": ("Female", "Medium", "2", True, -31, -0.08, None, "2017-05", -31, None, False),
    "8": ("Male", "High", "5", False, None, None, None, None, None, None, False),
}


@pytest.fixture(scope="module")
def model(spark):
    full = [tuple(dict(zip(COLUMNS, r)).get(c) for c in RAW_NAMES) for r in ROWS]
    raw = spark.createDataFrame(full, RAW_SCHEMA)
    return WorkforceModel(raw, AS_OF)


def test_monthly_table(model):
    rows = [(r["event_month"], r["employees_start"], r["employees_left"],
             round(r["attrition_percent"], 6), round(r["attrition_rolling3m_pct"], 6))
            for r in model.monthly.orderBy("event_month").collect()]
    assert rows == [("2015-01", 2, 1, 50.0, 50.0), ("2015-04", 2, 2, 100.0, 75.0),
                    ("2016-01", 2, 1, 50.0, 66.666667), ("2017-05", 1, 1, 100.0, 83.333333)]


def test_kpis(model):
    assert kpis.headcount(model.bi).first()["headcount"] == 4
    overall = kpis.overall_attrition(model.monthly).first()
    assert (overall["employees"], overall["leavers"]) == (7, 5)
    assert overall["attrition_percent"] == pytest.approx(500 / 7)
    avg = kpis.workforce_averages(model.bi).first()
    assert avg["avg_salary"] == pytest.approx(55000.0)
    assert avg["avg_satisfaction"] == pytest.approx(5.0)
    overview = kpis.overview_kpis(model.bi, model.monthly).first()
    assert overview["headcount"] == 4 and overview["avg_salary"] == pytest.approx(55000.0)


def test_dimensions_and_orphans(model):
    clean = {(r["dimension"], r["member"]) for r in model.clean_dimensions.collect()}
    assert ("department", "Unknown") not in clean and ("manager", "No Manager") in clean
    numbered = model.numbered_dimensions.collect()
    for dim in ("department", "position", "manager", "race"):
        ids = sorted(r["member_id"] for r in numbered if r["dimension"] == dim)
        assert ids == list(range(1, len(ids) + 1))
    orphans = {(r["dimension"], r["member"], r["rows"]) for r in
               quality.orphan_dimension_ids(model.bi, model.numbered_dimensions,
                                            model.clean_dimensions).collect()}
    assert orphans == {("department", "Unknown", 1), ("position", None, 1)}


def test_filter_report_explains_the_gap(model):
    report = marts.bi_filter_report(model.wide).collect()
    assert [r["rule"] for r in report] == marts.BI_REQUIRED_COLUMNS
    assert sum(r["first_failing"] for r in report) == 8 - 4
