"""Jobs over the history of tasks, with their reference SQL."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from worklens.operators import flow
from worklens.plans.defaults import workspace

# The days that the exported snapshot covers.
FIRST_DAY, LAST_DAY = dt.date(2024, 1, 1), dt.date(2025, 4, 1)


def status_flow_by_day(spark: SparkSession, root: str, start: dt.date = FIRST_DAY, end: dt.date = LAST_DAY) -> DataFrame:
    ws = workspace(spark, root)
    return flow.status_flow_by_day(ws.tasks, ws.task_history, start, end)


STATUS_FLOW_BY_DAY_SQL = f"""
WITH h AS (SELECT DISTINCT id, task_id, created_at, changes->>'$.status' AS status FROM task_history
           WHERE json_type(changes, '$.status') = 'VARCHAR'),
d AS (SELECT unnest(generate_series(DATE '{FIRST_DAY}', DATE '{LAST_DAY}', INTERVAL 1 DAY))::DATE AS day),
s AS (SELECT unnest(['Новая', 'Назначена', 'В работе', 'На проверке руководителя', 'На согласовании заместителя',
                     'На утверждении директора', 'Выполнена', 'Закрыта']) AS status),
spans AS (SELECT t.id AS task_id, t.created_at AS born, NULL::BIGINT AS id, TIMESTAMPTZ '0001-01-01 00:00:00+00' AS since, 'Новая' AS status FROM tasks t
          UNION ALL SELECT t.id, t.created_at, h.id, h.created_at, h.status FROM tasks t JOIN h ON h.task_id = t.id),
ends AS (SELECT born, since, status, lead(since) OVER (PARTITION BY task_id ORDER BY since, id NULLS FIRST) AS until FROM spans)
SELECT d.day, s.status, count(e.status) AS tasks
FROM d CROSS JOIN s LEFT JOIN ends e ON e.status = s.status
  AND greatest(e.born, e.since) < (d.day + 1)::TIMESTAMP AT TIME ZONE 'UTC'
  AND (e.until IS NULL OR e.until >= (d.day + 1)::TIMESTAMP AT TIME ZONE 'UTC')
GROUP BY 1, 2
"""


def workflow_paths(spark: SparkSession, root: str) -> DataFrame:
    ws = workspace(spark, root)
    return flow.workflow_paths(ws.tasks, ws.task_history)


WORKFLOW_PATHS_SQL = """
WITH h AS (SELECT DISTINCT id, task_id, created_at, changes->>'$.stage' AS stage FROM task_history
           WHERE action IN ('transferred', 'returned') AND json_type(changes, '$.stage') = 'VARCHAR'),
m AS (SELECT *, lag(stage) OVER (PARTITION BY task_id ORDER BY created_at, id) AS before FROM h),
p AS (SELECT task_id, string_agg(stage, ' > ' ORDER BY created_at, id) AS path FROM m WHERE before IS DISTINCT FROM stage GROUP BY 1)
SELECT coalesce(path, '') AS path, count(*) AS tasks, count(*) FILTER (status IN ('Выполнена', 'Закрыта')) AS finished,
  avg((epoch_us(updated_at) - epoch_us(created_at)) / 86400000000.0::DOUBLE) FILTER (status IN ('Выполнена', 'Закрыта')) AS average_days
FROM tasks LEFT JOIN p ON p.task_id = tasks.id GROUP BY 1
"""


def finished_work_credit(spark: SparkSession, root: str) -> DataFrame:
    ws = workspace(spark, root)
    return flow.finished_work_credit(ws.tasks, ws.task_history)


FINISHED_WORK_CREDIT_SQL = """
WITH h AS (SELECT task_id, user_id, row_number() OVER (PARTITION BY task_id ORDER BY created_at DESC, id DESC) AS place
           FROM (SELECT DISTINCT * FROM task_history)
           WHERE action = 'transferred' AND json_type(changes, '$.status') = 'VARCHAR' AND changes->>'$.status' = 'На проверке руководителя')
SELECT h.user_id, count(*) AS finished, count(*) FILTER (t.updated_at > t.deadline) AS late, count(*) FILTER (t.return_count > 0) AS returned
FROM tasks t LEFT JOIN h ON h.task_id = t.id AND h.place = 1 WHERE t.status IN ('Выполнена', 'Закрыта') GROUP BY 1
"""
