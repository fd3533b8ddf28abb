"""Change-request jobs: each judges one kind of logged request against the
snapshot, writes the new version of every table it changes and returns the
outcome per request.

The tables go to ``dest`` as ``<table>.parquet``, or to a fresh folder under
the shared checkpoint folder if none is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worklens.operators import changes as C
from worklens.operators import users as accounts
from worklens.operators.quality import deletable_users
from worklens.plans.defaults import AS_OF, workspace
from worklens.sources.snapshot import write_versions
from worklens.sources.workspace import instant

# Departments every installation starts with, as (name, sort order).
SEED_DEPARTMENTS = [
    ("Руководство", 0),
    ("Управление цифровизации", 1),
    ("Управление государственных услуг", 2),
    ("Управление сопровождения ИС", 3),
]


def validate_task_create_requests(spark: SparkSession, root: str) -> DataFrame:
    return C.validate_task_create_requests(workspace(spark, root).api_requests)


def _written(spark: SparkSession, judged: C.Judged, dest: str | None) -> DataFrame:
    write_versions(spark, judged.tables, dest)
    return judged.outcomes


def create_tasks(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    ws = workspace(spark, root)
    return _written(spark, C.create_tasks(ws.api_requests, ws.users, ws.projects, ws.departments, ws.boards, ws.tasks,
                                          ws.notifications), dest)


def patch_tasks(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    ws = workspace(spark, root)
    return _written(spark, C.patch_tasks(ws.api_requests, ws.tasks, ws.users, ws.task_history, ws.notifications), dest)


def apply_comment_changes(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    ws = workspace(spark, root)
    return _written(spark, C.apply_comment_changes(ws.api_requests, ws.comments, ws.tasks, ws.users, ws.notifications), dest)


def append_checklist_items(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    ws = workspace(spark, root)
    return _written(spark, C.append_checklist_items(ws.api_requests, ws.checklist_items, ws.tasks, ws.users), dest)


def apply_checklist_changes(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    ws = workspace(spark, root)
    return _written(spark, C.apply_checklist_changes(ws.api_requests, ws.checklist_items, ws.tasks, ws.users), dest)


def apply_project_changes(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    ws = workspace(spark, root)
    return _written(spark, C.apply_project_changes(ws.api_requests, ws.projects, ws.boards, ws.tasks, ws.users), dest)


def apply_board_changes(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    ws = workspace(spark, root)
    return _written(spark, C.apply_board_changes(ws.api_requests, ws.boards, ws.projects, ws.tasks, ws.users), dest)


def delete_task_subtrees(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    ws = workspace(spark, root)
    return _written(spark, C.delete_task_subtrees(ws.api_requests, ws.tasks, ws.users, {
        name: ws.table(name) for name in ("comments", "attachments", "task_history", "checklist_items", "notifications")}), dest)


def delete_attachments(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    ws = workspace(spark, root)
    return _written(spark, C.delete_attachments(ws.api_requests, ws.attachments, ws.tasks, ws.users), dest)


def ingest_attachments(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    ws = workspace(spark, root)
    return _written(spark, C.ingest_attachments(ws.api_requests, ws.tasks, ws.users, ws.attachments), dest)


def apply_user_changes(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    ws = workspace(spark, root)
    return _written(spark, accounts.apply_user_changes(ws.api_requests, ws.users, ws.departments, ws.user_sessions), dest)


def delete_users(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    ws = workspace(spark, root)
    d = deletable_users(ws.users, ws.tasks, ws.comments, ws.attachments, ws.projects, ws.task_history)
    return _written(spark, C.delete_users(ws.api_requests, ws.users, d, {
        "user_sessions": ws.user_sessions, "notifications": ws.notifications}), dest)


def append_departments(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    ws = workspace(spark, root)
    return _written(spark, C.append_departments(ws.api_requests, ws.departments, ws.users), dest)


def delete_departments(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    ws = workspace(spark, root)
    return _written(spark, C.delete_departments(ws.api_requests, ws.departments, ws.users, ws.tasks), dest)


def mark_notifications_read(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    ws = workspace(spark, root)
    return _written(spark, C.mark_notifications_read(ws.api_requests, ws.notifications, ws.users), dest)


def seed_missing_departments(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    ws = workspace(spark, root)
    seed = spark.createDataFrame(SEED_DEPARTMENTS, "name string, sort_order int")
    missing = C.seed_missing_departments(ws.departments, seed)
    # Ids follow from the names, so a rerun gives the same ones.
    key = F.md5(F.col("name").cast("binary"))
    rows = missing.select(
        F.regexp_replace(key, "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$", "$1-$2-4$3-8$4-$5").alias("id"), "name", "sort_order",
        instant(AS_OF).alias("created_at"))
    write_versions(spark, {"departments": ws.departments.unionByName(rows)}, dest)
    return missing


SEED_MISSING_DEPARTMENTS_SQL = """
SELECT s.name, min(s.sort_order)::INT AS sort_order
FROM (VALUES ('Руководство', 0), ('Управление цифровизации', 1), ('Управление государственных услуг', 2),
             ('Управление сопровождения ИС', 3)) s(name, sort_order)
WHERE s.name NOT IN (SELECT name FROM departments) GROUP BY s.name
"""

_ACTOR = "LEFT JOIN users u ON u.id = r.actor_id"
_UUID_RE = "'^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$'"

DELETE_DEPARTMENTS_SQL = f"""
WITH r AS (SELECT DISTINCT request_id, actor_id, regexp_extract(split_part(path, '?', 1),
             '^/api/admin/departments/([^/]+)/?$', 1) AS dep
           FROM api_requests WHERE method = 'DELETE'
             AND regexp_matches(split_part(path, '?', 1), '^/api/admin/departments/[^/]+/?$'))
SELECT r.request_id, (CASE
  WHEN u.id IS NULL OR u.status <> 'active' THEN 401
  WHEN u.role <> 'admin' THEN 403
  WHEN NOT regexp_matches(r.dep, {_UUID_RE}) THEN 422
  WHEN NOT EXISTS (SELECT 1 FROM departments d WHERE d.id = r.dep)
    OR EXISTS (SELECT 1 FROM users x WHERE x.department_id = r.dep)
    OR EXISTS (SELECT 1 FROM tasks t WHERE t.department_id = r.dep) THEN 409
  ELSE 204 END)::INT AS code
FROM r {_ACTOR}
"""

MARK_NOTIFICATIONS_READ_SQL = """
WITH r AS (SELECT DISTINCT request_id, actor_id, received_at,
             TRY_CAST(regexp_extract(split_part(path, '?', 1), '^/api/notifications/([^/]+)/read/?$', 1) AS BIGINT) AS nid
           FROM api_requests WHERE method = 'PATCH'
             AND regexp_matches(split_part(path, '?', 1), '^/api/notifications/[^/]+/read/?$')),
ok AS (SELECT r.nid, min(r.received_at) AS first FROM r JOIN users u ON u.id = r.actor_id AND u.status = 'active'
       JOIN notifications n ON n.id = r.nid AND n.user_id = r.actor_id GROUP BY r.nid)
SELECT n.id AS notification_id, coalesce(n.read_at, ok.first) AS read_at
FROM notifications n LEFT JOIN ok ON ok.nid = n.id
"""


def validate_all_requests(spark: SparkSession, root: str) -> DataFrame:
    return C.validate_all_requests(workspace(spark, root).api_requests)
