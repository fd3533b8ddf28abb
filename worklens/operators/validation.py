"""Field rules of request bodies, as arrays of failing field names.

Each rule set turns a parsed body (a VARIANT column ``v``, NULL when the
body is not a JSON object) into ``array<string>`` of the fields that fail,
so a job can report every failure at once or reject on the first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from worklens.functions.columns import (
    is_iso_utc_instant, is_uuid, js_trim, json_bool, json_has, json_is_integer, json_is_null, json_kind,
    json_long, json_string, utf16_len,
)
from worklens.model import PRIORITIES, STATUSES



def sent(key: str) -> Column:
    """A string member as sent; only free text may be padded."""
    return json_string(F.col("v"), key)


def trimmed(key: str) -> Column:
    return js_trim(sent(key))


def text_between(key: str, lo: int, hi: int) -> Column:
    """The member is a string whose trimmed length is within [lo, hi]."""
    n = utf16_len(trimmed(key))
    return F.coalesce(n.between(lo, hi), F.lit(False))


def present(key: str) -> Column:
    return json_has(F.col("v"), key)


def uuid_member(key: str) -> Column:
    return is_uuid(sent(key))


def nullable_uuid(key: str) -> Column:
    """Absent, JSON null, or a UUID string."""
    return ~present(key) | json_is_null(F.col("v"), key) | uuid_member(key)


def one_of(key: str, values: list[str]) -> Column:
    return F.coalesce(sent(key).isin(*values), F.lit(False))


def failures(rules: list[tuple[str, Column]], body_required: bool = True) -> Column:
    """Names of failing fields; only 'body' when the body is not an object."""
    checks = F.array_compact(F.array(*[F.when(~ok, F.lit(name)) for name, ok in rules]))
    if not body_required:
        return F.when(F.col("v").isNull(), F.array().cast("array<string>")).otherwise(checks)
    return F.when(F.col("v").isNull(), F.array(F.lit("body"))).otherwise(checks)


def digits(c: Column) -> Column:
    return F.coalesce(c.rlike(r"^\d+$"), F.lit(False))


def task_create_rules() -> list[tuple[str, Column]]:
    return [
        ("title", text_between("title", 3, 300)),
        ("description", ~present("description") | text_between("description", 0, 20000)),
        ("projectId", uuid_member("projectId")),
        ("departmentId", uuid_member("departmentId")),
        ("assigneeId", nullable_uuid("assigneeId")),
        ("priority", one_of("priority", PRIORITIES)),
        ("deadline", ~present("deadline") | json_is_null(F.col("v"), "deadline")
         | F.coalesce(is_iso_utc_instant(sent("deadline")), F.lit(False))),
        ("boardId", nullable_uuid("boardId")),
    ]


PATCH_KEYS = ["title", "description", "priority", "status", "deadline", "assigneeId", "position"]


def task_patch_rules() -> list[tuple[str, Column]]:
    version = json_long(F.col("v"), "version")
    position = json_long(F.col("v"), "position")
    any_key = F.lit(False)
    for k in PATCH_KEYS:
        any_key = any_key | present(k)
    return [
        ("version", F.coalesce(version >= 1, F.lit(False))),
        ("body", any_key),
        ("title", ~present("title") | text_between("title", 3, 300)),
        ("description", ~present("description") | text_between("description", 0, 20000)),
        ("priority", ~present("priority") | one_of("priority", PRIORITIES)),
        ("status", ~present("status") | one_of("status", STATUSES)),
        ("deadline", ~present("deadline") | json_is_null(F.col("v"), "deadline")
         | F.coalesce(is_iso_utc_instant(sent("deadline")), F.lit(False))),
        ("position", ~present("position") | F.coalesce(json_is_integer(F.col("v"), "position") & (position >= 0), F.lit(False))),
        ("assigneeId", nullable_uuid("assigneeId")),
    ]


WORKFLOW_ACTIONS = ["assign", "submit", "return", "approve", "close"]


def workflow_rules() -> list[tuple[str, Column]]:
    return [
        ("action", F.coalesce(json_string(F.col("v"), "action").isin(*WORKFLOW_ACTIONS), F.lit(False))),
        ("targetAssigneeId", nullable_uuid("targetAssigneeId")),
        ("reason", ~present("reason") | text_between("reason", 3, 2000)),
    ]


def comment_rules() -> list[tuple[str, Column]]:
    return [("body", text_between("body", 1, 10000))]


def checklist_create_rules() -> list[tuple[str, Column]]:
    return [("title", text_between("title", 1, 500))]


def checklist_update_rules() -> list[tuple[str, Column]]:
    return [("completed", json_bool(F.col("v"), "completed").isNotNull())]


HEX_COLOR = r"^#[0-9a-fA-F]{6}$"


def project_rules(description_required: bool) -> list[tuple[str, Column]]:
    desc_ok = text_between("description", 0, 5000)
    return [
        ("name", text_between("name", 2, 200)),
        ("description", desc_ok if description_required else (~present("description") | desc_ok)),
        ("color", F.coalesce(json_string(F.col("v"), "color").rlike(HEX_COLOR), F.lit(False))),
    ]


def name_rules() -> list[tuple[str, Column]]:
    return [("name", text_between("name", 2, 200))]


USERNAME = r"^[a-zA-Z0-9._-]+$"
EMAIL = r"^[^\s@]+@[^\s@]+\.[^\s@]+$"


REDACTED = "***"
"""What the request log holds in place of a password."""


def password_ok() -> Column:
    """12 to 200 characters, or redacted: the log can't tell whether such a password was too short."""
    password = json_string(F.col("v"), "password")
    return F.coalesce((password == REDACTED) | utf16_len(password).between(12, 200), F.lit(False))


def user_rules(create: bool) -> list[tuple[str, Column]]:
    role = json_string(F.col("v"), "role")
    dept_null = ~present("departmentId") | json_is_null(F.col("v"), "departmentId")
    rules = [
        ("fullName", text_between("fullName", 3, 200)),
        ("position", text_between("position", 2, 200)),
        ("departmentId", (json_is_null(F.col("v"), "departmentId") | uuid_member("departmentId"))
         & ~(F.coalesce(role.isin("manager", "expert"), F.lit(False)) & dept_null)
         & ~(F.coalesce(role == "admin", F.lit(False)) & ~dept_null)),
        ("role", F.coalesce(role.isin("admin", "director", "deputy", "manager", "expert"), F.lit(False))),
        ("email", ~present("email") | json_is_null(F.col("v"), "email")
         | F.coalesce(json_string(F.col("v"), "email").rlike(EMAIL), F.lit(False))),
        ("phone", ~present("phone") | json_is_null(F.col("v"), "phone") | text_between("phone", 0, 40)),
        ("initials", text_between("initials", 1, 4)),
    ]
    if create:
        rules += [
            ("username", text_between("username", 3, 100)
             & F.coalesce(trimmed("username").rlike(USERNAME), F.lit(False))),
            ("password", password_ok()),
        ]
    else:
        rules.append(("status", F.coalesce(json_string(F.col("v"), "status").isin("active", "vacation", "disabled"),
                                           F.lit(False))))
    return rules


def upload_rules() -> list[tuple[str, Column]]:
    size_kind = json_kind(F.col("v"), "$.sizeBytes")
    return [
        ("originalName", json_string(F.col("v"), "originalName").isNotNull()),
        ("mimeType", json_string(F.col("v"), "mimeType").isNotNull()),
        ("sizeBytes", size_kind.isNotNull() & json_is_integer(F.col("v"), "sizeBytes")),
    ]
