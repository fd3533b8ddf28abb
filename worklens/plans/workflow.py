"""Workflow jobs: judge hand-overs and edits of tasks, write the tables that
the accepted ones change, and derive their history and notifications.

The new tables (``tasks``, ``task_history``, ``notifications``) go to ``dest``,
or to a fresh folder under the shared checkpoint folder if none is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worklens.operators import changes as C
from worklens.operators import workflow as W
from worklens.plans.defaults import workspace
from worklens.session import cut_lineage
from worklens.sources.snapshot import scratch_root, write_versions
from worklens.sources.workspace import Workspace, table_path
from worklens.streaming import task_commands
from worklens.streaming.request_volume import log_stream

_OUT = ["request_id", "task_id", "kind", "code", "assignee_id", "status", "current_stage", "return_count", "version"]


def _written(ws: Workspace, judged: DataFrame, dest: str | None) -> DataFrame:
    judged = cut_lineage(judged)
    write_versions(ws.spark, {
        "tasks": W.task_versions(judged, ws.tasks),
        "task_history": ws.task_history.unionByName(W.derive_task_history(judged, ws.task_history)),
        "notifications": C.with_notifications(ws.notifications, W.notified_by_commands(judged)),
    }, dest)
    return judged.select(*_OUT)


def replay_task_commands(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Code of every hand-over and edit, each judged on what earlier accepted ones left."""
    ws = workspace(spark, root)
    return _written(ws, W.judge_task_commands(ws.api_requests, ws.tasks, ws.users), dest)


def stream_task_commands(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """The replay with the log read as a stream."""
    ws, state = workspace(spark, root), scratch_root(spark)
    requests = log_stream(spark, table_path(root, "api_requests"))
    judged = task_commands.replay_stream(spark, requests, ws.tasks, ws.users, f"{state}/judged", f"{state}/checkpoint")
    return _written(ws, judged, dest)


def apply_workflow_steps(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Code of the first hand-over asked for each task, judged on the snapshot."""
    ws = workspace(spark, root)
    judged = W.judge_task_commands(ws.api_requests, ws.tasks, ws.users, sequential=False, include_patches=False)
    first = F.min_by(F.struct(*judged.columns), F.struct("received_at", "request_id")).alias("first")
    task = F.coalesce("task_id", -F.col("request_id")).alias("task")
    return _written(ws, judged.groupBy(task).agg(first).select("first.*"), dest)


def derive_task_history(spark: SparkSession, root: str) -> DataFrame:
    ws = workspace(spark, root)
    return W.derive_task_history(W.judge_task_commands(ws.api_requests, ws.tasks, ws.users), ws.task_history)


def derive_notifications(spark: SparkSession, root: str) -> DataFrame:
    """Everyone that accepted requests notify: of new tasks, hand-overs, closes, deadlines and comments."""
    ws = workspace(spark, root)
    found = W.derive_notifications(W.judge_task_commands(ws.api_requests, ws.tasks, ws.users))
    created = C.create_tasks(ws.api_requests, ws.users, ws.projects, ws.departments, ws.boards, ws.tasks, ws.notifications)
    commented = C.apply_comment_changes(ws.api_requests, ws.comments, ws.tasks, ws.users, ws.notifications)
    for judged in (created, commented):
        others = F.col("user_id").isNotNull() & ~F.col("user_id").eqNullSafe(F.col("actor_id"))
        found = found.unionByName(judged.notes.where(others).select(found.columns))
    return found
