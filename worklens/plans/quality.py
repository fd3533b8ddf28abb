"""Integrity and migration jobs with their reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from worklens.operators import quality as Qy
from worklens.plans.defaults import workspace
from worklens.sources.snapshot import write_versions
from worklens.sources.workspace import table_path


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    return Qy.check_constraints(workspace(spark, root))


def migrate_legacy_tasks(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Write the migrated tasks to ``dest`` (a fresh shared folder by default) and return their workflow columns."""
    folder = write_versions(spark, {"tasks": Qy.migrate_legacy_tasks(workspace(spark, root).tasks)}, dest)
    return spark.read.parquet(table_path(folder, "tasks")).select(
        "id", "status", "current_stage", "return_count", "version", "stage_started_at")


MIGRATE_LEGACY_TASKS_SQL = """
SELECT id,
  CASE status WHEN 'Новые' THEN 'Новая' WHEN 'На согласовании' THEN 'В работе'
    WHEN 'На проверке' THEN 'На проверке руководителя' WHEN 'Выполнено' THEN 'Выполнена' ELSE status END AS status,
  coalesce(current_stage, 'Директор') AS current_stage, coalesce(return_count, 0) AS return_count,
  coalesce(version, 1) AS version, coalesce(stage_started_at, created_at) AS stage_started_at
FROM tasks
"""


def deletable_departments(spark: SparkSession, root: str) -> DataFrame:
    ws = workspace(spark, root)
    return Qy.deletable_departments(ws.departments, ws.users, ws.tasks)


DELETABLE_DEPARTMENTS_SQL = """
SELECT d.id AS department_id, d.name FROM departments d
WHERE NOT EXISTS (SELECT 1 FROM users u WHERE u.department_id = d.id)
  AND NOT EXISTS (SELECT 1 FROM tasks t WHERE t.department_id = d.id)
"""


def deletable_projects(spark: SparkSession, root: str) -> DataFrame:
    ws = workspace(spark, root)
    return Qy.deletable_projects(ws.projects, ws.tasks)


DELETABLE_PROJECTS_SQL = """
SELECT p.id AS project_id, p.name FROM projects p WHERE NOT EXISTS (SELECT 1 FROM tasks t WHERE t.project_id = p.id)
"""


def deletable_users(spark: SparkSession, root: str) -> DataFrame:
    ws = workspace(spark, root)
    return Qy.deletable_users(ws.users, ws.tasks, ws.comments, ws.attachments, ws.projects, ws.task_history)


DELETABLE_USERS_SQL = """
WITH g AS (
  SELECT u.id,
    NOT EXISTS (SELECT 1 FROM tasks t WHERE t.creator_id = u.id OR t.assignee_id = u.id)
    AND NOT EXISTS (SELECT 1 FROM comments c WHERE c.author_id = u.id)
    AND NOT EXISTS (SELECT 1 FROM attachments a WHERE a.uploader_id = u.id) AS guard_ok,
    EXISTS (SELECT 1 FROM projects p WHERE p.created_by = u.id)
    OR EXISTS (SELECT 1 FROM task_history h WHERE h.user_id = u.id) AS blocked_by_ref
  FROM users u)
SELECT id AS user_id, guard_ok, blocked_by_ref, guard_ok AND NOT blocked_by_ref AS deletable FROM g
"""


def _check_sql() -> str:
    from worklens.model import FOREIGN_KEYS, NOT_NULL, UNIQUE

    parts = []
    for t, cols in NOT_NULL.items():
        parts.append(f"SELECT '{t}', 'id', 'pk', id::VARCHAR FROM {t} WHERE id IS NOT NULL GROUP BY id "
                     f"HAVING count(*) > 1")
        for c in cols:
            parts.append(f"SELECT '{t}', '{c}', 'not_null', id::VARCHAR FROM {t} WHERE {c} IS NULL")
    for t, c in UNIQUE:
        parts.append(f"SELECT '{t}', '{c}', 'unique', {c}::VARCHAR FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} "
                     f"HAVING count(DISTINCT id) > 1")
    for t, c, p in FOREIGN_KEYS:
        parts.append(f"SELECT '{t}', '{c}', 'fk', x.{c}::VARCHAR FROM {t} x WHERE x.{c} IS NOT NULL "
                     f"AND NOT EXISTS (SELECT 1 FROM {p} y WHERE y.id = x.{c})")
    body = "\nUNION\n".join(parts)
    return f"SELECT DISTINCT * FROM ({body}) v(table_name, column_name, kind, value)"


CHECK_CONSTRAINTS_SQL = _check_sql()
