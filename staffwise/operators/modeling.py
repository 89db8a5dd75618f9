"""Attrition modelling with Spark ML: a risk score per current employee and a
ranking of the drivers of leaving.

The model learns from the staff of one past day: who of them left within the following
year?  Tenure and the turnover of the manager's team are taken as of that day, so that
neither gives away who left later.  Pay, scores and counts are as last recorded.
Training is Spark ML's distributed logistic regression on standardised
features; scoring is a narrow map over the rows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffwise.operators.cleaning import as_of_column
from staffwise.session import scratch_path

# Model features; a missing value counts as the mean.
RISK_FEATURES: list[str] = [
    "salary", "tenure_years", "manager_attrition", "emp_satisfaction", "engagement_survey",
    "absences", "days_late_last_30", "special_projects_count", "age_at_hire",
]
# The drivers whose influence is ranked, with the feature that measures each.
DRIVERS: dict[str, str] = {
    "pay": "salary",
    "tenure": "tenure_years",
    "manager": "manager_attrition",
    "satisfaction": "emp_satisfaction",
    "absences": "absences",
}


def _features_at(wide: DataFrame, day: Column) -> DataFrame:
    """``wide`` with the model features as of ``day``; a missing value stays null."""
    hired = wide.where(F.col("date_of_hire") <= day)
    had_left = F.coalesce(F.col("date_of_termination") <= day, F.lit(False))
    teams = hired.groupBy("manager_id").agg(F.avg(had_left.cast("double")).alias("manager_attrition"))
    days = {"tenure_years": F.datediff(day, "date_of_hire"),
            "age_at_hire": F.datediff("date_of_hire", "date_of_birth")}
    recorded = [c for c in RISK_FEATURES if c not in days and c != "manager_attrition"]
    return wide.join(teams, "manager_id", "left").withColumns(
        {c: F.col(c).cast("double") for c in recorded}
        | {c: value / F.lit(365.25) for c, value in days.items()})


def _written(frame: DataFrame) -> DataFrame:
    """``frame`` stored for the passes of the training, missing features set to their mean."""
    path = scratch_path(frame.sparkSession, "model-frame")
    frame.write.parquet(path)
    frame = frame.sparkSession.read.schema(frame.schema).parquet(path)
    means = frame.agg(*[F.avg(c).alias(c) for c in RISK_FEATURES]).first().asDict()
    return frame.fillna({c: mean or 0.0 for c, mean in means.items()})


def training_frame(wide: DataFrame, as_of=None, horizon_days: int = 365) -> DataFrame:
    """Staff employed ``horizon_days`` before ``as_of``; ``label`` is 1 for those who left since.

    Leavers without a usable termination date are left out, as are rows without a hire date.
    """
    run_date = as_of_column(as_of)
    start = F.date_sub(run_date, horizon_days)
    left = F.col("date_of_termination")
    employed = (F.col("date_of_hire") <= start) & F.when(left.isNull(), F.col("is_terminated") == 0).otherwise(left > start)
    rows = _features_at(wide, start).where(employed)
    return _written(rows.select(F.coalesce(left <= run_date, F.lit(False)).cast("double").alias("label"), *RISK_FEATURES))


def _pipeline(features: list[str], reg: float = 0.01) -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="_raw", handleInvalid="keep"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg,
                           elasticNetParam=0.0, maxIter=25, tol=1e-5),
    ])


def fit_attrition_model(frame: DataFrame, features: list[str] = RISK_FEATURES,
                        reg: float = 0.01) -> PipelineModel:
    """Fit standardised logistic regression of leaving on ``features``."""
    return _pipeline(features, reg).fit(frame)


def score(model: PipelineModel, frame: DataFrame) -> DataFrame:
    """Add ``risk_score``: the model's probability of leaving."""
    scored = model.transform(frame)
    return scored.withColumn("risk_score", vector_to_array("probability")[1])


def held_out_auc(frame: DataFrame, features: list[str] = RISK_FEATURES, seed: int = 7,
                 train_share: float = 0.8) -> float:
    """Area under the ROC curve on a held-out split (a quality check of the model)."""
    train, test = frame.randomSplit([train_share, 1 - train_share], seed)
    model = fit_attrition_model(train, features)
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label")
    return float(evaluator.evaluate(model.transform(test)))


def attrition_risk_scores(wide: DataFrame, as_of=None) -> DataFrame:
    """Score every employee still employed: the probability of leaving within a year."""
    model = fit_attrition_model(training_frame(wide, as_of))
    who = ["employee_id", "department", "manager_name"]
    current = _features_at(wide, as_of_column(as_of)).where(F.col("is_terminated") == 0)
    return score(model, _written(current.select(*who, *RISK_FEATURES))).select(*who, "risk_score")


def attrition_driver_ranking(wide: DataFrame, as_of=None, drivers: dict[str, str] = DRIVERS) -> DataFrame:
    """Rank the drivers by the size of their standardised coefficient on leaving.

    Coefficients are per standard deviation of the driver, so they compare
    across units; the sign tells whether more of the driver raises the risk.
    """
    frame = training_frame(wide, as_of)
    names = list(drivers)
    model = fit_attrition_model(frame, [drivers[n] for n in names])
    coefs = model.stages[-1].coefficients.toArray().tolist()
    spark = wide.sparkSession
    rows = spark.createDataFrame(
        [(n, drivers[n], float(c)) for n, c in zip(names, coefs)],
        "driver string, feature string, coefficient double")
    ranked = rows.withColumn("influence", F.abs("coefficient")).withColumn(
        "direction", F.when(F.col("coefficient") >= 0, "raises risk").otherwise("lowers risk"))
    order = F.row_number().over(Window.orderBy(F.col("influence").desc()))
    return ranked.select(order.alias("rank"), "driver", "feature", "coefficient", "influence",
                         "direction")
