"""Who may see what: the principal, row-level task scope and user visibility.

Scope is a plain column predicate built from the principal's role, so
Catalyst folds it to a constant or a single equality and pushes it into the
Parquet scan.  Jobs that judge many users at once use the same rule as an
equi-join on ``(scope_kind, scope_key)`` instead of pairing users with tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MANAGING_ROLES = ("director", "deputy", "manager")
TOP_ROLES = ("director", "deputy")


@dataclass(frozen=True)
class Principal:
    """The user a report is computed for."""

    id: str
    role: str
    department_id: str | None = None
    status: str = "active"


def load_principal(users: DataFrame, user_id: str) -> Principal:
    """Look one user up by id (a single-row read)."""
    rows = users.where(F.col("id") == user_id).select("id", "role", "department_id", "status").limit(1).collect()
    if not rows:
        raise LookupError(f"unknown user {user_id}")
    r = rows[0]
    return Principal(r["id"], r["role"], r["department_id"], r["status"] or "active")


def first_user_with_role(users: DataFrame, role: str, active_only: bool = True,
                         with_department: bool = False) -> Principal:
    """The user of a role with the smallest id: a repeatable default principal."""
    cond = F.col("role") == role
    if active_only:
        cond = cond & (F.coalesce(F.col("status"), F.lit("active")) == "active")
    if with_department:
        cond = cond & F.col("department_id").isNotNull()
    rows = (users.where(cond).select("id", "role", "department_id", "status")
            .orderBy("id").limit(1).collect())
    if not rows:
        raise LookupError(f"no user with role {role}")
    r = rows[0]
    return Principal(r["id"], r["role"], r["department_id"], r["status"] or "active")


def require_role(who: Principal, roles) -> None:
    if who.role not in roles:
        raise PermissionError(f"role {who.role} may not run this report")


def task_scope(who: Principal, prefix: str = "") -> Column:
    """Predicate over task columns: the tasks ``who`` may see.

    Director and deputy see everything, a manager their department, an expert
    their own assignments, an admin nothing.  Plain equality: NULL never matches.
    """
    if who.role in TOP_ROLES:
        return F.lit(True)
    if who.role == "manager":
        if who.department_id is None:
            return F.lit(False)
        return F.col(prefix + "department_id") == F.lit(who.department_id)
    if who.role == "expert":
        return F.col(prefix + "assignee_id") == F.lit(who.id)
    return F.lit(False)


def scope_tasks(tasks: DataFrame, who: Principal) -> DataFrame:
    return tasks.where(task_scope(who))


def user_visibility(who: Principal) -> Column:
    """Predicate over user columns: whom ``who`` may list."""
    role = F.coalesce(F.col("role"), F.lit(""))
    if who.role == "admin":
        return F.lit(True)
    if who.role in TOP_ROLES:
        return role != "admin"
    if who.role == "manager":
        if who.department_id is None:
            return F.lit(False)
        return (role != "admin") & (F.col("department_id") == F.lit(who.department_id))
    return F.col("id") == F.lit(who.id)


def with_scope_key(users: DataFrame, id_col: str = "id", role_col: str = "role",
                   dept_col: str = "department_id") -> DataFrame:
    """Add ``scope_kind`` ('all', 'department', 'assignee' or NULL for none)
    and ``scope_key`` to a table of users, for equi-joins against task
    aggregates grouped the same three ways."""
    role = F.col(role_col)
    kind = (F.when(role.isin(*TOP_ROLES), F.lit("all"))
            .when((role == "manager") & F.col(dept_col).isNotNull(), F.lit("department"))
            .when(role == "expert", F.lit("assignee")))
    key = (F.when(role.isin(*TOP_ROLES), F.lit(""))
           .when(role == "manager", F.col(dept_col))
           .when(role == "expert", F.col(id_col)))
    return users.withColumns({"scope_kind": kind, "scope_key": key})


def task_scope_keys(tasks: DataFrame) -> DataFrame:
    """Each task once per scope group that contains it: ('all', ''),
    ('department', department_id) and ('assignee', assignee_id) when assigned.
    Joining this to :func:`with_scope_key` gives (user, task) pairs without
    a cross join; aggregating it first gives per-group totals."""
    groups = F.array(
        F.struct(F.lit("all").alias("scope_kind"), F.lit("").alias("scope_key")),
        F.struct(F.lit("department").alias("scope_kind"), F.col("department_id").alias("scope_key")),
        F.struct(F.lit("assignee").alias("scope_kind"), F.col("assignee_id").alias("scope_key")),
    )
    return (tasks.withColumn("_g", F.explode(groups))
            .select("*", "_g.scope_kind", "_g.scope_key").drop("_g")
            .where(F.col("scope_key").isNotNull()))


def task_visible_to(task_prefix: str, user_prefix: str) -> Column:
    """Scope as a join condition between a task row and a user row (for
    judging many requests against the tasks they name)."""
    role = F.col(user_prefix + "role")
    return F.coalesce(
        role.isin(*TOP_ROLES)
        | ((role == "manager") & (F.col(task_prefix + "department_id") == F.col(user_prefix + "department_id")))
        | ((role == "expert") & (F.col(task_prefix + "assignee_id") == F.col(user_prefix + "id"))),
        F.lit(False),
    )
