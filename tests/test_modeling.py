"""Attrition models recover a signal planted in rows built here (made-up employees)."""

import random
from datetime import date, timedelta

from staffwise.operators import modeling

AS_OF = "2023-12-31"


def _planted(spark, n=2000, seed=3):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        salary = rng.uniform(30000, 150000)
        absences = rng.randint(0, 20)
        # low pay drives leaving; the other columns are noise
        p_leave = 0.85 if salary < 60000 else 0.15
        left = 1 if rng.random() < p_leave else 0
        hired = date(2022, 12, 31) - timedelta(days=rng.randint(0, 7000))
        rows.append((str(i), f"D{i % 5}", f"M{i % 40}", i % 40, float(salary),
                     hired, date(2023, 1, 1) + timedelta(days=rng.randint(0, 364)) if left else None,
                     hired - timedelta(days=rng.randint(7000, 20000)), rng.choice([1.0, 2.0, 3.0, 4.0, 5.0]),
                     rng.choice([2.0, 3.0, 4.0]), absences, rng.randint(0, 5), rng.randint(0, 6), left))
    schema = ("employee_id string, department string, manager_name string, manager_id bigint, "
              "salary double, date_of_hire date, date_of_termination date, "
              "date_of_birth date, emp_satisfaction double, "
              "engagement_survey double, absences int, days_late_last_30 int, "
              "special_projects_count int, is_terminated int")
    return spark.createDataFrame(rows, schema)


def test_held_out_accuracy_on_planted_signal(spark):
    frame = modeling.training_frame(_planted(spark), AS_OF)
    assert modeling.held_out_auc(frame) > 0.75


def test_driver_ranking_finds_pay(spark):
    ranking = modeling.attrition_driver_ranking(_planted(spark), AS_OF).collect()
    assert ranking[0]["driver"] == "pay" and ranking[0]["direction"] == "lowers risk"
    assert [r["rank"] for r in ranking] == [1, 2, 3, 4, 5]


def test_risk_scores_cover_current_staff(spark):
    wide = _planted(spark)
    scores = modeling.attrition_risk_scores(wide, AS_OF)
    assert scores.count() == wide.where("is_terminated = 0").count()
    low, high = scores.selectExpr("min(risk_score)", "max(risk_score)").first()
    assert 0.0 <= low <= high <= 1.0


def test_rows_without_a_usable_hire_date_teach_nothing(spark):
    wide = _planted(spark, 500)
    # as the wide table holds two-digit years: outside the date range, so null
    odd = wide.where("is_terminated = 1").selectExpr(
        *[f"cast(null as date) as {c}" if c == "date_of_hire" else c for c in wide.columns])
    before, after = (modeling.attrition_driver_ranking(x, AS_OF).collect() for x in (wide, wide.union(odd)))
    for x, y in zip(before, after):
        assert x["driver"] == y["driver"] and abs(x["coefficient"] - y["coefficient"]) < 1e-6


def test_only_staff_of_the_first_day_is_learned_from(spark):
    rows = [("stays", date(2020, 1, 1), None, 0), ("leaves", date(2020, 1, 1), date(2023, 6, 1), 1),
            ("left before", date(2020, 1, 1), date(2022, 6, 1), 1), ("came later", date(2023, 2, 1), None, 0),
            ("left some day", date(2020, 1, 1), None, 1)]
    wide = spark.createDataFrame(rows, "employee_id string, date_of_hire date, date_of_termination date, is_terminated int")
    wide = wide.selectExpr("*", "1 as manager_id", "date'1990-01-01' as date_of_birth", "cast(null as double) as salary", *[
        f"1 as {c}" for c in ("emp_satisfaction", "engagement_survey", "absences", "days_late_last_30", "special_projects_count")])
    found = modeling.training_frame(wide, AS_OF).orderBy("label").collect()
    assert [r["label"] for r in found] == [0.0, 1.0]
    assert {r["manager_attrition"] for r in found} == {0.25} and {r["salary"] for r in found} == {0.0}
