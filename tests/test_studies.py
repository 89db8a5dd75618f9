"""Revisions, forecasts, team comparisons and people with several ids, on rows made up for the test and on the sample."""

import collections
import math

import pytest
from pyspark.sql import functions as F
from staffwise.operators.feed import current_employees
from staffwise.operators.identity import people_with_several_ids
from staffwise.plans import refresh_jobs
from staffwise.plans.feed_jobs import read_feed
from staffwise.plans.model import WorkforceModel, read_raw_employees


def test_revisions_lead_from_one_publication_to_the_next(spark, small_dir):
    base, feed = read_raw_employees(spark, small_dir), read_feed(spark, small_dir)
    rows = refresh_jobs.attrition_revisions(spark, small_dir).collect()
    assert len({(r["published"], r["event_month"]) for r in rows}) == len(rows)
    months = sorted({r["published"] for r in rows} - {None})
    wanted, state = {None, months[0], months[len(months) // 2], months[-1]}, {}
    for published in [None, *months]:
        for r in rows:
            if r["published"] == published:
                assert (r["old_employees"], r["old_leavers"], r["old_percent"]) == state.get(r["event_month"], (0, 0, 0.0))
                assert (r["old_employees"], r["old_leavers"]) != (r["new_employees"], r["new_leavers"])
                state[r["event_month"]] = r["new_employees"], r["new_leavers"], r["new_percent"]
        if published in wanted:  # a whole run over everything received by then
            received = feed.where(F.date_format("received_at", "yyyy-MM") <= (published or ""))
            monthly = WorkforceModel(current_employees(base, received)).monthly.collect()
            assert {m: v for m, v in state.items() if v[0]} == {r["event_month"]: (r["employees_start"], r["employees_left"], r["attrition_percent"]) for r in monthly}


def test_revisions_without_deliveries(spark, small_dir):
    base, feed = read_raw_employees(spark, small_dir), read_feed(spark, small_dir)
    rows = refresh_jobs.revisions(base, feed.where("false")).collect()
    assert rows and all(r["published"] is None and r["old_employees"] == 0 for r in rows)
    assert refresh_jobs.revisions(base.where("false"), feed.where("false")).count() == 0


def test_people_with_several_ids(spark, small_dir):
    schema = "empid string, employee_name string, dob string"
    base = spark.createDataFrame([("7", "Ana  Doe ", "1/2/1990"), (" 7", "ana doe", "1990-01-02"), ("8", "Éva", "1/2/1990"), ("9", None, "1/2/1990"), ("10", "Bo", None)], schema)
    feed = spark.createDataFrame([("07", "ANA DOE", "1/2/1990"), ("7", "Ana Doe", "1/2/1990"), ("12", "Eva", "1/2/1990"), (" ", "Éva", "1/2/1990"), ("11", "Bo", "x"), ("13", " ", "1/2/1990"), ("14", "", "1/2/1990")], schema)
    rows = people_with_several_ids({"in_base": base, "in_feed": feed}).collect()
    assert sorted((r["name"], str(r["date_of_birth"]), r["employee_id"], r["in_base"], r["in_feed"]) for r in rows) == [
        ("ana doe", "1990-01-02", "07", False, True), ("ana doe", "1990-01-02", "7", True, True)]
    assert refresh_jobs.people_with_several_ids(spark, small_dir).columns == ["name", "date_of_birth", "employee_id", "in_base", "in_drops", "in_feed"]
