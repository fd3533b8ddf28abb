"""People and organisation views: directory, search, org chart, department
list, sessions, hand-off candidates and notification inboxes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from worklens.functions.columns import ts
from worklens.functions.frames import global_rank, small_rank
from worklens.model import DEP_REVIEW, MGR_REVIEW
from worklens.operators.access import Principal, scope_tasks, user_visibility


def user_directory(users: DataFrame, departments: DataFrame, who: Principal) -> DataFrame:
    """Users ``who`` may list, with department name, by full name."""
    d = departments.select(F.col("id").alias("department_id"), F.col("name").alias("department"))
    u = users.where(user_visibility(who)).join(d, "department_id", "left").select(
        F.col("id").alias("user_id"), "username", "full_name", "position", "role", "status", "email", "phone",
        "initials", "department_id", "department")
    return global_rank(u, [F.col("full_name").asc(), F.col("user_id").asc()])


def people_search(directory: DataFrame, text: str | None) -> DataFrame:
    """Literal, case-insensitive search over name, position and department."""
    if not text:
        return directory
    hay = F.lower(F.concat_ws(" ", F.col("full_name"), F.col("position"), F.coalesce(F.col("department"), F.lit(""))))
    return directory.where(hay.contains(F.lit(text.lower())))


def org_structure(directory: DataFrame) -> DataFrame:
    """Members per department; departments numbered by their first member
    name.  Users without a department are left out."""
    members = (directory.where(F.col("department_id").isNotNull())
               .groupBy("department_id", "department")
               .agg(F.count(F.lit(1)).alias("members"),
                    F.sort_array(F.collect_list(F.struct("full_name", "user_id"))).alias("_m")))
    members = members.select("department_id", "department", "members",
                             F.col("_m")[0]["full_name"].alias("_first"), F.col("_m.user_id").alias("member_ids"))
    ranked = global_rank(members, [F.col("_first").asc(), F.col("department").asc(), F.col("department_id").asc()],
                         "dept_no")
    return ranked.select("department_id", "department", "dept_no", "members", "member_ids")


def department_list(departments: DataFrame) -> DataFrame:
    """Departments in display order."""
    d = departments.select(F.col("id").alias("department_id"), "name", "sort_order")
    return small_rank(d, [F.col("sort_order").asc_nulls_last(), F.col("name").asc(), F.col("department_id").asc()])


def valid_sessions(sessions: DataFrame, users: DataFrame, as_of) -> DataFrame:
    """Sessions usable at ``as_of`` with the owner's role and department."""
    live = sessions.where(F.col("revoked_at").isNull() & (F.col("expires_at") > ts(as_of)))
    owners = users.where(F.col("status") == "active").select(F.col("id").alias("user_id"), "role", "department_id")
    return live.join(owners, "user_id").select(F.col("id").alias("session_id"), "user_id", "role", "department_id",
                                               "expires_at")


def handoff_candidates(tasks: DataFrame, directory: DataFrame, who: Principal) -> DataFrame:
    """Users offered as the next holder of each task ``who`` sees, and the
    action that would hand it over.

    Each task states the role it wants next and either its department or ''
    (any department); each candidate is keyed both ways.  One equi-join on
    (role, key) then pairs them: no cross join, and a hot key is split by
    adaptive skew-join handling.
    """
    cands = directory.where(F.col("status") != "disabled").select(
        F.col("user_id").alias("candidate_id"), F.col("role").alias("want_role"),
        F.explode(F.array(F.lit(""), F.col("department_id"))).alias("want_key")).where(F.col("want_key").isNotNull())

    def want(role: str, action: str, by_department: bool):
        key = F.col("department_id") if by_department else F.lit("")
        return F.struct(F.lit(role).alias("want_role"), key.alias("want_key"), F.lit(action).alias("action"))

    status = F.col("status")
    if who.role == "director":
        wants = F.array(want("deputy", "assign", False), want("manager", "assign", False))
    elif who.role == "deputy":
        wants = F.when(status == DEP_REVIEW, F.array(want("director", "submit", False))) \
            .otherwise(F.array(want("manager", "assign", True)))
    elif who.role == "manager":
        wants = F.when(status == MGR_REVIEW, F.array(want("deputy", "approve", False))) \
            .otherwise(F.array(want("expert", "assign", True)))
    elif who.role == "expert":
        wants = F.array(want("manager", "submit", True))
    else:
        wants = F.array().cast("array<struct<want_role:string,want_key:string,action:string>>")
    t = (scope_tasks(tasks, who).select(F.col("id").alias("task_id"), F.explode(wants).alias("_w"))
         .select("task_id", "_w.want_role", "_w.want_key", "_w.action"))
    return t.join(cands, ["want_role", "want_key"]).select("task_id", "candidate_id", "action")


def notification_inbox(notifications: DataFrame, user_id: str | None = None, k: int = 50) -> DataFrame:
    """Each user's ``k`` newest notifications (a per-user limit that Spark
    applies before the shuffle)."""
    n = notifications if user_id is None else notifications.where(F.col("user_id") == F.lit(user_id))
    w = Window.partitionBy("user_id").orderBy(F.col("created_at").desc(), F.col("id").desc())
    return (n.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("user_id", F.col("id").alias("notification_id"), "task_id", "type", "message", "read_at",
                    "created_at", F.col("rank").cast("int")))


def unread_badges(inbox: DataFrame) -> DataFrame:
    """Unread count per user among the notifications the inbox shows."""
    return inbox.groupBy("user_id").agg(F.count_if(F.col("read_at").isNull()).cast("long").alias("unread"))
