"""Audit jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from worklens.operators import audit as A
from worklens.plans.defaults import workspace


def _audit(ws):
    return A.derive_audit_log(ws.api_requests, ws.users, ws.departments, ws.tasks, ws.comments, ws.attachments,
                              ws.projects, ws.task_history)


def derive_audit_log(spark: SparkSession, root: str) -> DataFrame:
    return _audit(workspace(spark, root))


def audit_feed(spark: SparkSession, root: str) -> DataFrame:
    ws = workspace(spark, root)
    return A.audit_feed(_audit(ws), ws.users)
