"""Jobs that learn from the wide table: attrition risk scores and driver ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staffwise.operators import modeling
from staffwise.plans.model import DEFAULT_AS_OF, WorkforceModel


def attrition_risk_scores(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Risk of leaving for every current employee, from a model trained on the wide table."""
    return modeling.attrition_risk_scores(WorkforceModel.from_dir(spark, data_dir, as_of).wide_lean, as_of)


def attrition_driver_ranking(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Pay, tenure, manager, satisfaction and absences ranked by learned influence on leaving."""
    return modeling.attrition_driver_ranking(WorkforceModel.from_dir(spark, data_dir, as_of).wide_lean, as_of)
