"""Audit records derived from the request log, and the administrator's
audit feed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worklens.functions.frames import small_rank
from worklens.operators import changes as C
from worklens.operators.quality import deletable_users
from worklens.operators.requests import resolve_login_users
from worklens.operators.users import judge_user_changes
from worklens.sources.request_log import requests_for

AUDIT_COLUMNS = ["id", "actor_id", "action", "target_type", "target_id", "details", "ip", "created_at"]


def _rows(df: DataFrame, action: str, target_type: str, target, details=None, actor="actor_id") -> DataFrame:
    return df.select(F.col("request_id").alias("id"), F.col(actor).alias("actor_id"), F.lit(action).alias("action"),
                     F.lit(target_type).alias("target_type"), target.cast("string").alias("target_id"),
                     (details if details is not None else F.lit("{}")).alias("details"), "ip",
                     F.col("received_at").alias("created_at"))


def derive_audit_log(requests: DataFrame, users: DataFrame, departments: DataFrame, tasks: DataFrame,
                     comments: DataFrame, attachments: DataFrame, projects: DataFrame,
                     history: DataFrame) -> DataFrame:
    """Logins, logouts, user and department changes the API would record."""
    logins = requests_for(requests, "POST", "/api/auth/login")
    ok_logins = resolve_login_users(requests, users).where(F.col("eligible")).select("request_id", "user_id")
    parts = [_rows(logins.join(ok_logins, "request_id"), "auth.login", "user", F.col("user_id"), actor="user_id")]
    logouts = requests_for(requests, "POST", "/api/auth/logout").where(F.col("actor_id").isNotNull())
    parts.append(_rows(logouts, "auth.logout", "user", F.col("actor_id")))

    judged = judge_user_changes(requests, users, departments).where(F.col("code") < 300)
    parts.append(_rows(judged.where("kind = 'create'"), "user.created", "user", C.new_id("user"), F.to_json(F.struct("role"))))
    parts.append(_rows(judged.where("kind = 'replace'"), "user.updated", "user", F.col("user_id"), F.to_json(F.struct("role", "status"))))
    parts.append(_rows(judged.where("kind = 'reset'"), "user.password_reset", "user", F.col("user_id")))
    d = deletable_users(users, tasks, comments, attachments, projects, history)
    gone = C.delete_users(requests, users, d).outcomes.where(F.col("code") == 204).select("request_id")
    dels = requests_for(requests, "DELETE", "/api/users/{id}").join(gone, "request_id")
    parts.append(_rows(dels, "user.deleted", "user", F.col("entity_id")))
    new_depts = C.append_departments(requests, departments, users).outcomes
    dep_req = requests_for(requests, "POST", "/api/admin/departments").join(new_depts.select("request_id", "name"),
                                                                             "request_id")
    parts.append(_rows(dep_req, "department.created", "department",
                       C.new_id("department"),
                       F.to_json(F.struct(F.col("name").alias("name")))))
    dep_gone = C.delete_departments(requests, departments, users, tasks).outcomes.where(F.col("code") == 204)
    dep_del = requests_for(requests, "DELETE", "/api/admin/departments/{id}").join(
        dep_gone.select("request_id"), "request_id")
    parts.append(_rows(dep_del, "department.deleted", "department", F.col("entity_id")))
    return reduce(DataFrame.unionByName, parts)


def audit_feed(audit: DataFrame, users: DataFrame, limit: int = 100) -> DataFrame:
    """The newest ``limit`` (1 to 500) audit rows with the actor's name."""
    if not 1 <= limit <= 500:
        raise ValueError("limit must be between 1 and 500")
    order = [F.col("created_at").desc(), F.col("id").desc()]
    top = audit.orderBy(*order).limit(limit)
    names = users.select(F.col("id").alias("actor_id"), F.col("full_name").alias("actor_name"))
    return small_rank(top.join(names, "actor_id", "left"), order)
