"""Board and calendar jobs with their reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from worklens.operators import board as B
from worklens.plans.defaults import AS_OF, AS_OF_SQL, director, workspace

# Defaults of the board filter job: a free-text term and the overdue flag.
FILTER_TEXT = "отчёт"
CALENDAR_TZ = "Europe/Moscow"


def _cards(ws, who):
    return B.board_cards(ws.tasks, ws.projects, ws.departments, ws.users, ws.comments, ws.attachments, who)


def task_list(spark: SparkSession, root: str) -> DataFrame:
    ws = workspace(spark, root)
    return B.task_list(_cards(ws, director(ws)))


# The director's board: every task whose project and department exist.


def kanban_columns(spark: SparkSession, root: str) -> DataFrame:
    ws = workspace(spark, root)
    return B.kanban_columns(_cards(ws, director(ws)))


def board_facets(spark: SparkSession, root: str) -> DataFrame:
    ws = workspace(spark, root)
    return B.board_facets(_cards(ws, director(ws)))


def deadline_flags(spark: SparkSession, root: str) -> DataFrame:
    return B.deadline_flags(workspace(spark, root).tasks, AS_OF)


DEADLINE_FLAGS_SQL = f"""
SELECT id AS task_id,
  coalesce(deadline < {AS_OF_SQL} AND status NOT IN ('Выполнена','Закрыта'), false) AS overdue,
  coalesce(deadline BETWEEN {AS_OF_SQL} AND {AS_OF_SQL} + INTERVAL 7 DAY, false) AS due_week,
  deadline IS NULL AS no_deadline
FROM tasks
"""


def board_filter(spark: SparkSession, root: str) -> DataFrame:
    ws = workspace(spark, root)
    cards = _cards(ws, director(ws))
    ranked = B.global_rank(cards, B.list_order())
    return B.board_filter(ranked, AS_OF, text=FILTER_TEXT).select("task_id", "rank")


def calendar_window(spark: SparkSession, root: str) -> DataFrame:
    ws = workspace(spark, root)
    return B.calendar_window(ws.tasks, ws.users, director(ws), AS_OF)


CALENDAR_WINDOW_SQL = f"""
SELECT t.id AS task_id, t.title, t.deadline, t.status, t.priority, u.full_name AS assignee,
  row_number() OVER (ORDER BY t.deadline, t.id)::INT AS rank
FROM tasks t LEFT JOIN users u ON u.id = t.assignee_id
WHERE t.deadline BETWEEN {AS_OF_SQL} AND {AS_OF_SQL} + INTERVAL 31 DAY
"""


def calendar_by_day(spark: SparkSession, root: str) -> DataFrame:
    ws = workspace(spark, root)
    return B.calendar_by_day(B.calendar_window(ws.tasks, ws.users, director(ws), AS_OF), CALENDAR_TZ)


CALENDAR_BY_DAY_SQL = f"""
SELECT (t.deadline AT TIME ZONE '{CALENDAR_TZ}')::DATE AS day, count(*) AS tasks,
  list(t.id ORDER BY t.deadline, t.id) AS task_ids
FROM tasks t WHERE t.deadline BETWEEN {AS_OF_SQL} AND {AS_OF_SQL} + INTERVAL 31 DAY
GROUP BY 1
"""


def upcoming_deadlines(spark: SparkSession, root: str) -> DataFrame:
    ws = workspace(spark, root)
    return B.upcoming_deadlines(ws.tasks, ws.users, ws.projects, ws.departments)


UPCOMING_DEADLINES_SQL = """
WITH c AS (
  SELECT u.id AS user_id, t.id AS task_id, t.deadline,
    row_number() OVER (PARTITION BY u.id ORDER BY t.deadline, t.position, t.created_at DESC, t.id) AS rank
  FROM users u JOIN tasks t ON (u.role IN ('director','deputy')
       OR (u.role = 'manager' AND t.department_id = u.department_id)
       OR (u.role = 'expert' AND t.assignee_id = u.id))
  WHERE u.role <> 'admin' AND t.status NOT IN ('Выполнена','Закрыта') AND t.deadline IS NOT NULL
    AND t.project_id IN (SELECT id FROM projects) AND t.department_id IN (SELECT id FROM departments))
SELECT user_id, task_id, deadline, rank::INT AS rank FROM c WHERE rank <= 5
"""
