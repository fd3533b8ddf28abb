"""Search jobs and their reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from worklens.operators import search as S
from worklens.operators.search_replay import replay_searches
from worklens.plans.defaults import director, workspace

# Default search text of the job: upper case, to show case folding.
SEARCH_TEXT = "ОТЧЁТ"


def global_search(spark: SparkSession, root: str) -> DataFrame:
    ws = workspace(spark, root)
    return S.global_search(ws.tasks, ws.comments, ws.projects, ws.users, director(ws), SEARCH_TEXT)


def search_request_replay(spark: SparkSession, root: str) -> DataFrame:
    """The hits of every logged search."""
    ws = workspace(spark, root)
    return replay_searches(ws.api_requests, ws.tasks, ws.comments, ws.projects, ws.users)
