"""Task detail jobs (for the default principal) and their reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from worklens.operators import details as D
from worklens.plans.defaults import director, workspace


def task_headers(spark: SparkSession, root: str) -> DataFrame:
    ws = workspace(spark, root)
    return D.task_headers(ws.tasks, ws.users, director(ws))


TASK_HEADERS_SQL = """
SELECT t.id AS task_id, t.current_stage, t.return_reason, t.return_count, t.stage_started_at,
  c.full_name AS creator, a.full_name AS assignee
FROM tasks t JOIN users c ON c.id = t.creator_id LEFT JOIN users a ON a.id = t.assignee_id
"""


def comment_threads(spark: SparkSession, root: str) -> DataFrame:
    ws = workspace(spark, root)
    return D.comment_threads(ws.tasks, ws.comments, ws.users, director(ws))


COMMENT_THREADS_SQL = """
WITH c AS (SELECT DISTINCT ON (id) * FROM comments WHERE task_id IN (SELECT id FROM tasks))
SELECT c.id AS comment_id, c.task_id, u.full_name AS author, u.initials AS author_initials, c.body, c.created_at,
  row_number() OVER (PARTITION BY c.task_id ORDER BY c.created_at, c.id)::INT AS rank
FROM c JOIN users u ON u.id = c.author_id
"""


def task_attachment_list(spark: SparkSession, root: str) -> DataFrame:
    ws = workspace(spark, root)
    return D.task_attachment_list(ws.tasks, ws.attachments, director(ws))


TASK_ATTACHMENT_LIST_SQL = """
SELECT a.id AS attachment_id, a.task_id, a.original_name, a.mime_type, ceil(a.size_bytes / 1024.0)::BIGINT AS size_kib,
  a.created_at, row_number() OVER (PARTITION BY a.task_id ORDER BY a.created_at, a.id)::INT AS rank
FROM attachments a WHERE a.task_id IN (SELECT id FROM tasks)
"""


def task_timeline(spark: SparkSession, root: str) -> DataFrame:
    ws = workspace(spark, root)
    return D.task_timeline(ws.tasks, ws.task_history, ws.users, director(ws))


TASK_TIMELINE_SQL = """
WITH h AS (SELECT DISTINCT ON (id) * FROM task_history WHERE task_id IN (SELECT id FROM tasks))
SELECT h.id AS history_id, h.task_id, h.action, u.full_name AS author, h.changes, h.created_at,
  row_number() OVER (PARTITION BY h.task_id ORDER BY h.created_at DESC, h.id DESC)::INT AS rank
FROM h LEFT JOIN users u ON u.id = h.user_id
"""


def stage_dwell_times(spark: SparkSession, root: str) -> DataFrame:
    return D.stage_dwell_times(workspace(spark, root).task_history)


STAGE_DWELL_TIMES_SQL = """
WITH moves AS (SELECT DISTINCT ON (id) id AS history_id, task_id, created_at AS entered_at,
                 CASE WHEN json_valid(changes) THEN json_extract_string(changes, '$.stage') END AS stage
               FROM task_history WHERE action IN ('transferred', 'returned')),
timed AS (SELECT *, lead(entered_at) OVER (PARTITION BY task_id ORDER BY entered_at, history_id) AS left_at FROM moves)
SELECT history_id, task_id, stage, entered_at, left_at, (epoch_us(left_at) - epoch_us(entered_at)) / 3600000000.0 AS hours
FROM timed
"""


def subtasks(spark: SparkSession, root: str) -> DataFrame:
    ws = workspace(spark, root)
    return D.subtasks(ws.tasks, director(ws))


SUBTASKS_SQL = """
SELECT c.parent_task_id AS parent_id, c.id AS child_id, c.title, c.status,
  row_number() OVER (PARTITION BY c.parent_task_id ORDER BY c.position, c.id)::INT AS rank
FROM tasks c WHERE c.parent_task_id IN (SELECT id FROM tasks)
"""


def checklist_progress(spark: SparkSession, root: str) -> DataFrame:
    ws = workspace(spark, root)
    return D.checklist_progress(ws.tasks, ws.checklist_items, director(ws))


CHECKLIST_PROGRESS_SQL = """
SELECT i.id AS item_id, i.task_id, i.title, i.completed,
  row_number() OVER (PARTITION BY i.task_id ORDER BY i.position, i.id)::INT AS rank,
  count(*) FILTER (WHERE i.completed) OVER (PARTITION BY i.task_id) AS done,
  count(*) OVER (PARTITION BY i.task_id) AS total
FROM checklist_items i WHERE i.task_id IN (SELECT id FROM tasks)
"""


def task_activity_counts(spark: SparkSession, root: str) -> DataFrame:
    ws = workspace(spark, root)
    return D.task_activity_counts(ws.tasks, ws.comments, ws.attachments)


TASK_ACTIVITY_COUNTS_SQL = """
SELECT t.id AS task_id,
  (SELECT count(DISTINCT c.id) FROM comments c WHERE c.task_id = t.id) AS comments,
  (SELECT count(*) FROM attachments a WHERE a.task_id = t.id) AS files
FROM tasks t
"""


def task_details(spark: SparkSession, root: str) -> DataFrame:
    ws = workspace(spark, root)
    return D.task_details(ws.tasks, ws.users, ws.comments, ws.attachments, ws.task_history, ws.checklist_items,
                          director(ws))
