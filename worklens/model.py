"""Schemas, value domains and rule tables of the task tracker."""

from __future__ import annotations

from pyspark.sql import types as T

# Task statuses in workflow order (stored values, Russian).
NEW = "Новая"
ASSIGNED = "Назначена"
WORKING = "В работе"
MGR_REVIEW = "На проверке руководителя"
DEP_REVIEW = "На согласовании заместителя"
DIR_REVIEW = "На утверждении директора"
DONE = "Выполнена"
CLOSED = "Закрыта"
STATUSES = [NEW, ASSIGNED, WORKING, MGR_REVIEW, DEP_REVIEW, DIR_REVIEW, DONE, CLOSED]
FINISHED = [DONE, CLOSED]
REVIEW = [MGR_REVIEW, DEP_REVIEW, DIR_REVIEW]

# Priorities, highest first.
PRIORITIES = ["Критический", "Высокий", "Средний", "Низкий"]

# Workflow stages: who currently holds the task.
STAGE_DIRECTOR = "Директор"
STAGE_DEPUTY = "Заместитель директора"
STAGE_MANAGER = "Руководитель управления"
STAGE_EXPERT = "Эксперт"
STAGE_CLOSED = "Закрыто"
STAGES = [STAGE_DIRECTOR, STAGE_DEPUTY, STAGE_MANAGER, STAGE_EXPERT, STAGE_CLOSED]

ROLES = ["admin", "director", "deputy", "manager", "expert"]
USER_STATUSES = ["active", "vacation", "disabled"]

# Statuses of older exports and the current status each one maps to.
LEGACY_STATUSES = {
    "Новые": NEW,
    "На согласовании": WORKING,
    "На проверке": MGR_REVIEW,
    "Выполнено": DONE,
}

# MIME types accepted for uploads, and the upload size limit in bytes.
UPLOAD_MIME_TYPES = [
    "application/pdf",
    "application/msword",
    "application/vnd.openxmlformats-officedocument.wordprocessingml.document",
    "application/vnd.ms-excel",
    "application/vnd.openxmlformats-officedocument.spreadsheetml.sheet",
    "image/png",
    "image/jpeg",
    "text/plain",
]
UPLOAD_MAX_BYTES = 50 * 1024 * 1024

DEFAULT_PROJECT_COLOR = "#246BCE"

_ts = T.TimestampType()
_s = T.StringType()
_l = T.LongType()
_i = T.IntegerType()
_b = T.BooleanType()


def _schema(*cols: tuple[str, T.DataType, bool]) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in cols])


# One explicit schema per exported table; the flag says whether NULL is allowed.
SCHEMAS: dict[str, T.StructType] = {
    "departments": _schema(
        ("id", _s, False), ("name", _s, False), ("sort_order", _i, True), ("created_at", _ts, False)
    ),
    "users": _schema(
        ("id", _s, False), ("username", _s, False), ("full_name", _s, False), ("position", _s, False),
        ("department_id", _s, True), ("role", _s, False), ("status", _s, True), ("email", _s, True),
        ("phone", _s, True), ("initials", _s, True), ("created_at", _ts, False), ("updated_at", _ts, False),
    ),
    "user_sessions": _schema(
        ("id", _s, False), ("user_id", _s, False), ("expires_at", _ts, False), ("revoked_at", _ts, True),
        ("created_at", _ts, False),
    ),
    "projects": _schema(
        ("id", _s, False), ("name", _s, False), ("color", _s, True), ("description", _s, True),
        ("created_by", _s, True), ("created_at", _ts, False),
    ),
    "boards": _schema(("id", _s, False), ("project_id", _s, False), ("name", _s, False), ("created_at", _ts, False)),
    "tasks": _schema(
        ("id", _l, False), ("parent_task_id", _l, True), ("board_id", _s, True), ("project_id", _s, False),
        ("department_id", _s, False), ("title", _s, False), ("description", _s, True), ("creator_id", _s, False),
        ("assignee_id", _s, True), ("priority", _s, False), ("status", _s, True), ("current_stage", _s, True),
        ("return_reason", _s, True), ("return_count", _i, True), ("stage_started_at", _ts, False),
        ("deadline", _ts, True), ("position", _i, True), ("version", _i, True), ("created_at", _ts, False),
        ("updated_at", _ts, False),
    ),
    "comments": _schema(
        ("id", _l, False), ("task_id", _l, False), ("author_id", _s, False), ("body", _s, False),
        ("created_at", _ts, False),
    ),
    "attachments": _schema(
        ("id", _s, False), ("task_id", _l, False), ("uploader_id", _s, False), ("original_name", _s, False),
        ("stored_name", _s, False), ("mime_type", _s, False), ("size_bytes", _l, False), ("created_at", _ts, False),
    ),
    "task_history": _schema(
        ("id", _l, False), ("task_id", _l, False), ("user_id", _s, True), ("action", _s, False),
        ("changes", _s, True), ("created_at", _ts, False),
    ),
    "checklist_items": _schema(
        ("id", _l, False), ("task_id", _l, False), ("title", _s, False), ("completed", _b, True),
        ("position", _i, True),
    ),
    "notifications": _schema(
        ("id", _l, False), ("user_id", _s, False), ("task_id", _l, True), ("type", _s, False),
        ("message", _s, False), ("read_at", _ts, True), ("created_at", _ts, False),
    ),
    "api_requests": _schema(
        ("request_id", _l, False), ("received_at", _ts, False), ("logged_at", _ts, False), ("ip", _s, False),
        ("session_id", _s, True), ("actor_id", _s, True), ("method", _s, False), ("path", _s, False),
        ("body", _s, True),
    ),
}

SNAPSHOT_TABLES = [
    "departments", "users", "user_sessions", "projects", "boards", "tasks", "comments",
    "attachments", "task_history", "checklist_items", "notifications",
]
ALL_TABLES = SNAPSHOT_TABLES + ["api_requests"]

# Column defaults declared by the schema, filled where a value is NULL.
DEFAULTS: dict[str, dict[str, object]] = {
    "departments": {"sort_order": 0},
    "users": {"status": "active"},
    "projects": {"color": DEFAULT_PROJECT_COLOR},
    "tasks": {
        "description": "", "status": NEW, "current_stage": STAGE_DIRECTOR, "return_count": 0,
        "position": 0, "version": 1,
    },
    "task_history": {"changes": "{}"},
    "checklist_items": {"completed": False, "position": 0},
}

# Tables whose rows may repeat: rows equal in the key are copies of one row.
REPEATING_TABLES = {"comments": "id", "task_history": "id", "api_requests": "request_id"}

# Columns the schema declares NOT NULL, per table.
NOT_NULL: dict[str, list[str]] = {
    "departments": ["id", "name", "sort_order", "created_at"],
    "users": ["id", "username", "full_name", "position", "role", "status", "created_at", "updated_at"],
    "user_sessions": ["id", "user_id", "expires_at", "created_at"],
    "projects": ["id", "name", "color", "created_at"],
    "boards": ["id", "project_id", "name", "created_at"],
    "tasks": ["id", "project_id", "department_id", "title", "description", "creator_id", "priority", "status",
              "current_stage", "return_count", "stage_started_at", "position", "version", "created_at",
              "updated_at"],
    "comments": ["id", "task_id", "author_id", "body", "created_at"],
    "attachments": ["id", "task_id", "uploader_id", "original_name", "stored_name", "mime_type", "size_bytes",
                    "created_at"],
    "task_history": ["id", "task_id", "action", "changes", "created_at"],
    "checklist_items": ["id", "task_id", "title", "completed", "position"],
    "notifications": ["id", "user_id", "type", "message", "created_at"],
}

# Unique columns besides the primary key (NULLs never collide).
UNIQUE: list[tuple[str, str]] = [
    ("departments", "name"), ("users", "username"), ("users", "email"), ("attachments", "stored_name"),
]

# Foreign keys as (table, column, parent table); parents are keyed by id.
FOREIGN_KEYS: list[tuple[str, str, str]] = [
    ("users", "department_id", "departments"),
    ("user_sessions", "user_id", "users"),
    ("projects", "created_by", "users"),
    ("boards", "project_id", "projects"),
    ("tasks", "parent_task_id", "tasks"),
    ("tasks", "board_id", "boards"),
    ("tasks", "project_id", "projects"),
    ("tasks", "department_id", "departments"),
    ("tasks", "creator_id", "users"),
    ("tasks", "assignee_id", "users"),
    ("comments", "task_id", "tasks"),
    ("comments", "author_id", "users"),
    ("attachments", "task_id", "tasks"),
    ("attachments", "uploader_id", "users"),
    ("task_history", "task_id", "tasks"),
    ("task_history", "user_id", "users"),
    ("checklist_items", "task_id", "tasks"),
    ("notifications", "user_id", "users"),
    ("notifications", "task_id", "tasks"),
]

# Notification texts; %s is the task title (or the return reason).
MESSAGES = {
    "task_created": "Назначена задача «%s»",
    "handed_over": "Вам передана задача «%s»",
    "returned": "Задача возвращена вам на доработку: %s",
    "closed": "Задача «%s» закрыта директором",
    "deadline_set": "Изменён дедлайн задачи «%s»",
    "deadline_cleared": "С задачи «%s» снят дедлайн",
    "comment": "Добавлен новый комментарий к задаче",
}
