"""Predictive report jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from worklens.operators import models as M
from worklens.plans.defaults import workspace


def completion_time_model(spark: SparkSession, root: str) -> DataFrame:
    return M.completion_time_model(workspace(spark, root).tasks)


def overdue_risk_model(spark: SparkSession, root: str) -> DataFrame:
    return M.overdue_risk_model(workspace(spark, root).tasks)
