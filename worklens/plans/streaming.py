"""Streaming jobs: each runs its stream to the end of the log and returns
the final result table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from worklens.plans.defaults import AS_OF, workspace
from worklens.sources.snapshot import scratch_root
from worklens.sources.workspace import table_path
from worklens.streaming import dashboard, login_throttle
from worklens.streaming import request_volume as RV


def request_volume_windows(spark: SparkSession, root: str) -> DataFrame:
    workspace(spark, root)
    base = scratch_root(spark)
    return RV.stream_request_volume(spark, table_path(root, "api_requests"), f"{base}/result", f"{base}/checkpoint")


def stream_throttle_logins(spark: SparkSession, root: str) -> DataFrame:
    workspace(spark, root)
    base, requests = scratch_root(spark), RV.log_stream(spark, table_path(root, "api_requests"))
    return login_throttle.throttle_stream(spark, requests, f"{base}/judged", f"{base}/checkpoint")


def stream_dashboard_counts(spark: SparkSession, root: str) -> DataFrame:
    """Every user's tiles after the hand-overs and edits in the log."""
    ws, base, requests = workspace(spark, root), scratch_root(spark), RV.log_stream(spark, table_path(root, "api_requests"))
    return dashboard.stream_dashboard(spark, requests, ws.tasks, ws.users, AS_OF, f"{base}/tiles", f"{base}/checkpoint")


REQUEST_VOLUME_WINDOWS_SQL = """
WITH r AS (SELECT DISTINCT request_id, path, received_at FROM api_requests)
SELECT regexp_extract(split_part(path, '?', 1), '^/api/([^/]+)', 1) AS area,
  make_timestamp((epoch_us(received_at) - epoch_us(received_at) % 900000000)) AS window_start,
  count(*) AS requests
FROM r GROUP BY 1, 2
"""
