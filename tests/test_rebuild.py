"""A rebuild that can't go through leaves the stored tables and exports as they were."""

import tempfile

import pytest
from pyspark.sql import functions as F

from frames import spark_rows
from staffwise.operators import kpis, quality
from staffwise.plans.model import WorkforceModel, read_raw_employees
from staffwise.plans.pipeline import rebuild_workforce_model
from staffwise.sources import Releases


def test_failed_rebuild_changes_nothing(spark, small_dir):
    raw = read_raw_employees(spark, small_dir).limit(40)
    out = tempfile.mkdtemp(prefix="staffwise-test-") + "/model"
    counts = {r["table_name"]: r["rows"] for r in rebuild_workforce_model(raw, out).collect()}
    assert counts["fact"] == counts["wide"] == 40
    before = spark_rows(Releases(spark, out).table("tables/fact"))
    with pytest.raises(ValueError):
        rebuild_workforce_model(raw.where("false"), out)
    with pytest.raises(ValueError):
        rebuild_workforce_model(raw.union(raw), out, unique_employees=True)
    assert spark_rows(Releases(spark, out).table("tables/fact")) == before


def test_profile_of_an_empty_table_has_every_column(spark, small_dir):
    profile = quality.raw_quality_profile(read_raw_employees(spark, small_dir).where("false")).collect()
    assert len(profile) == 36 and {r["rows"] for r in profile} == {0}


def test_averages_accept_very_long_salaries(spark):
    bi = spark.createDataFrame([("9" * 30, 1.0, 4.0)], "s string, tenure_years double, emp_satisfaction double")
    bi = bi.withColumn("salary", F.col("s").cast("decimal(38,6)"))
    assert kpis.workforce_averages(bi).first()["avg_salary"] == pytest.approx(1e30)
    team = spark.createDataFrame([(str(i), "9" * 32, 1) for i in range(3)], "employee_id string, s string, is_terminated int").select(
        "*", F.col("s").cast("decimal(38,6)").alias("salary"), F.lit(4).alias("emp_satisfaction"), F.lit("a").alias("team"))
    assert kpis.team_measures(team, ["team"]).first()["avg_salary"] == pytest.approx(1e32)


def test_measures_need_no_dimension(spark, small_dir):
    model = WorkforceModel.from_dir(spark, small_dir)
    assert kpis.headcount(model.bi_measures).first() == kpis.headcount(model.bi_lean).first()
