"""People, session and notification jobs with their reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worklens.operators import people as P
from worklens.plans.defaults import AS_OF, AS_OF_SQL, DEPUTY_SQL, deputy, director, workspace

# Default text of the people-search job.
PEOPLE_TEXT = "ова"


def user_directory(spark: SparkSession, root: str) -> DataFrame:
    ws = workspace(spark, root)
    return P.user_directory(ws.users, ws.departments, director(ws))


# The director lists every non-admin user.
_DIRECTORY_SQL = """
WITH dir AS (
  SELECT u.id AS user_id, u.username, u.full_name, u.position, u.role, u.status, u.email, u.phone, u.initials,
    u.department_id, d.name AS department,
    row_number() OVER (ORDER BY u.full_name COLLATE "C", u.id)::INT AS rank
  FROM users u LEFT JOIN departments d ON d.id = u.department_id
  WHERE u.role <> 'admin')
"""
USER_DIRECTORY_SQL = _DIRECTORY_SQL + "SELECT * FROM dir"


def people_search(spark: SparkSession, root: str) -> DataFrame:
    ws = workspace(spark, root)
    return P.people_search(P.user_directory(ws.users, ws.departments, director(ws)), PEOPLE_TEXT).select(
        "user_id", "rank")


PEOPLE_SEARCH_SQL = _DIRECTORY_SQL + f"""
SELECT user_id, rank FROM dir
WHERE contains(lower(full_name || ' ' || position || ' ' || coalesce(department, '')), lower('{PEOPLE_TEXT}'))
"""


def org_structure(spark: SparkSession, root: str) -> DataFrame:
    ws = workspace(spark, root)
    return P.org_structure(P.user_directory(ws.users, ws.departments, director(ws)))


ORG_STRUCTURE_SQL = _DIRECTORY_SQL + """
, g AS (SELECT department_id, department, count(*) AS members,
          list(user_id ORDER BY full_name COLLATE "C", user_id) AS member_ids, min(full_name COLLATE "C") AS first
        FROM dir WHERE department_id IS NOT NULL GROUP BY department_id, department)
SELECT department_id, department,
  row_number() OVER (ORDER BY first COLLATE "C", department COLLATE "C", department_id)::INT AS dept_no,
  members, member_ids
FROM g
"""


def department_list(spark: SparkSession, root: str) -> DataFrame:
    return P.department_list(workspace(spark, root).departments)


DEPARTMENT_LIST_SQL = """
SELECT id AS department_id, name, sort_order,
  row_number() OVER (ORDER BY sort_order, name COLLATE "C", id)::INT AS rank
FROM departments
"""


def valid_sessions(spark: SparkSession, root: str) -> DataFrame:
    ws = workspace(spark, root)
    return P.valid_sessions(ws.user_sessions, ws.users, AS_OF)


VALID_SESSIONS_SQL = f"""
SELECT s.id AS session_id, s.user_id, u.role, u.department_id, s.expires_at
FROM user_sessions s JOIN users u ON u.id = s.user_id
WHERE s.revoked_at IS NULL AND s.expires_at > {AS_OF_SQL} AND u.status = 'active'
"""


def handoff_candidates(spark: SparkSession, root: str) -> DataFrame:
    ws = workspace(spark, root)
    who = deputy(ws)
    return P.handoff_candidates(ws.tasks, P.user_directory(ws.users, ws.departments, who), who)


HANDOFF_CANDIDATES_SQL = f"""
SELECT t.id AS task_id, u.id AS candidate_id,
  CASE WHEN t.status = 'На согласовании заместителя' THEN 'submit' ELSE 'assign' END AS action
FROM tasks t JOIN users u ON u.role <> 'admin' AND u.status <> 'disabled' AND (
     (t.status = 'На согласовании заместителя' AND u.role = 'director')
  OR (t.status IS DISTINCT FROM 'На согласовании заместителя' AND u.role = 'manager'
      AND u.department_id = t.department_id))
WHERE {DEPUTY_SQL} IS NOT NULL
"""


def notification_inbox(spark: SparkSession, root: str) -> DataFrame:
    return P.notification_inbox(workspace(spark, root).notifications)


NOTIFICATION_INBOX_SQL = """
SELECT * FROM (
  SELECT user_id, id AS notification_id, task_id, type, message, read_at, created_at,
    row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, id DESC)::INT AS rank
  FROM notifications) WHERE rank <= 50
"""


def unread_badges(spark: SparkSession, root: str) -> DataFrame:
    return P.unread_badges(P.notification_inbox(workspace(spark, root).notifications))


UNREAD_BADGES_SQL = """
SELECT user_id, count(*) FILTER (WHERE read_at IS NULL) AS unread FROM (
  SELECT user_id, read_at, row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, id DESC) AS rank
  FROM notifications) WHERE rank <= 50 GROUP BY user_id
"""


def maintain_sessions(spark: SparkSession, root: str) -> DataFrame:
    from worklens.operators.sessions import maintain_sessions as run

    ws = workspace(spark, root)
    logged = ws.api_requests.agg(F.max("received_at")).first()[0]
    return run(ws.api_requests, ws.user_sessions, ws.users, ws.departments, logged and f"{logged:%Y-%m-%dT%H:%M:%S.%f}Z")
