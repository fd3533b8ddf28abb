"""Task-tree jobs.  By default every task is a root, so the descendant job
returns the whole ancestor/descendant closure of the forest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worklens.operators import hierarchy as H
from worklens.plans.defaults import workspace


def _all_roots(ws):
    return ws.tasks.select(F.col("id").alias("root_id"))


def task_descendants(spark: SparkSession, root: str) -> DataFrame:
    ws = workspace(spark, root)
    return H.task_descendants(ws.tasks, _all_roots(ws))


# Closure by recursion; the depth bound (number of tasks) stops cycles.
_CLOSURE_SQL = """
WITH RECURSIVE walk(root_id, task_id, depth) AS (
  SELECT id, id, 0 FROM tasks
  UNION
  SELECT w.root_id, t.id, w.depth + 1 FROM walk w JOIN tasks t ON t.parent_task_id = w.task_id
  WHERE w.depth < (SELECT count(*) FROM tasks)),
closure AS (SELECT root_id, task_id, min(depth)::INT AS depth FROM walk GROUP BY root_id, task_id)
"""

TASK_DESCENDANTS_SQL = _CLOSURE_SQL + "SELECT * FROM closure"


def task_forest_levels(spark: SparkSession, root: str) -> DataFrame:
    return H.task_forest_levels(workspace(spark, root).tasks)


TASK_FOREST_LEVELS_SQL = _CLOSURE_SQL + """
, tops AS (SELECT id FROM tasks WHERE parent_task_id IS NULL OR parent_task_id NOT IN (SELECT id FROM tasks))
SELECT t.id AS task_id, c.root_id AS top_id, c.depth, c.root_id IS NULL AS in_cycle
FROM tasks t LEFT JOIN closure c ON c.task_id = t.id AND c.root_id IN (SELECT id FROM tops)
"""


def subtree_attachments(spark: SparkSession, root: str) -> DataFrame:
    ws = workspace(spark, root)
    return H.subtree_attachments(ws.tasks, ws.attachments, _all_roots(ws))


SUBTREE_ATTACHMENTS_SQL = _CLOSURE_SQL + """
SELECT c.root_id, a.id AS attachment_id, a.stored_name FROM closure c JOIN attachments a ON a.task_id = c.task_id
"""
