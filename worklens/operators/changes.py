"""Bulk judging and application of change requests from the request log.

Every job takes the snapshot tables and the log, judges each distinct
request against the snapshot (first failure wins, as the API answered it),
and returns one outcome row per request with the new version of every table
that the accepted requests change.  New rows take ids derived from the
request id, so a rerun produces the same ids.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from worklens.functions.columns import (
    is_uuid, js_trim, json_bool, json_has, json_is_null, json_long, json_string,
)
from worklens.functions.frames import global_rank
from worklens.model import (
    MESSAGES, NEW, STAGE_DIRECTOR, UPLOAD_MAX_BYTES, UPLOAD_MIME_TYPES, WORKING,
)
from worklens.operators import validation as VR
from worklens.operators.access import MANAGING_ROLES, TOP_ROLES
from worklens.operators.hierarchy import task_descendants
from worklens.operators.workflow import submitted_fields
from worklens.session import cut_lineage
from worklens.sources.request_log import requests_for


@dataclass
class Judged:
    """Outcome per request, the new version of each changed table by its name, and whom the requests notify."""

    outcomes: DataFrame
    tables: dict[str, DataFrame]
    notes: DataFrame | None = None


def with_notifications(notifications: DataFrame, new: DataFrame) -> DataFrame:
    """Append unread notifications to the table.

    ``new`` has request_id, place (0 or 1, for the two people one request can notify), actor_id, user_id,
    task_id, type, message and created_at.  Nobody is notified of their own request.
    """
    base = notifications.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_base"))
    rows = (new.where(F.col("user_id").isNotNull() & ~F.col("user_id").eqNullSafe(F.col("actor_id")))
            .crossJoin(F.broadcast(base))
            .select((F.col("_base") + 2 * F.col("request_id") + F.col("place")).alias("id"), "user_id", "task_id", "type",
                    "message", F.lit(None).cast("timestamp").alias("read_at"), "created_at"))
    return notifications.unionByName(rows)


ID_GROUPS = {"board": "9000", "attachment": "a000", "department": "b000", "session": "d000", "user": "e000"}
"""Part of a new row's id that tells what it names."""


def new_id(kind: str) -> Column:
    """Id of the row that a request creates; the same in every run."""
    return F.format_string(f"00000000-0000-4000-{ID_GROUPS[kind]}-%012x", F.col("request_id"))


def with_actor(r: DataFrame, users: DataFrame) -> DataFrame:
    u = users.select(F.col("id").alias("actor_id"), F.col("role").alias("a_role"),
                     F.col("department_id").alias("a_dept"), F.col("status").alias("a_status"))
    return r.join(u, "actor_id", "left")


def _active() -> Column:
    return F.coalesce(F.col("a_status") == "active", F.lit(False))


def with_task(r: DataFrame, tasks: DataFrame, id_col: str = "entity_id") -> DataFrame:
    t = tasks.select(F.col("id").alias("t_id"), F.col("department_id").alias("t_dept"),
                     F.col("assignee_id").alias("t_assignee"), F.col("creator_id").alias("t_creator"),
                     F.col("version").alias("t_version"))
    r = r.withColumn("task_id", F.expr(f"try_cast({id_col} AS BIGINT)"))
    return r.join(t, r["task_id"] == t["t_id"], "left")


def in_scope() -> Column:
    """The joined task exists and the joined actor may see it."""
    role = F.col("a_role")
    vis = (role.isin(*TOP_ROLES) | ((role == "manager") & (F.col("t_dept") == F.col("a_dept")))
           | ((role == "expert") & (F.col("t_assignee") == F.col("actor_id"))))
    return F.coalesce(F.col("t_id").isNotNull() & vis, F.lit(False))


def _code(*arms: tuple[Column, int], otherwise: Column | int) -> Column:
    expr = None
    for cond, code in arms:
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    other = otherwise if isinstance(otherwise, Column) else F.lit(otherwise)
    return expr.otherwise(other).cast("int")


# ------------------------------------------------------------------ tasks

def validate_task_create_requests(requests: DataFrame) -> DataFrame:
    """(request_id, field) for every failing field of task-creation bodies."""
    r = requests_for(requests, "POST", "/api/tasks")
    bad = VR.failures(VR.task_create_rules())
    return r.select("request_id", F.explode(bad).alias("field"))


def create_tasks(requests: DataFrame, users: DataFrame, projects: DataFrame, departments: DataFrame,
                 boards: DataFrame, tasks: DataFrame, notifications: DataFrame) -> Judged:
    """Judge task creations; accepted ones become tasks NEW at stage Director."""
    r = with_actor(requests_for(requests, "POST", "/api/tasks"), users)
    r = r.withColumn("_bad", F.size(VR.failures(VR.task_create_rules())) > 0)
    r = r.withColumns({
        "dept": VR.trimmed("departmentId"), "proj": VR.trimmed("projectId"),
        "board": F.when(~json_is_null(F.col("v"), "boardId"), VR.trimmed("boardId")),
        "assignee": F.when(~json_is_null(F.col("v"), "assigneeId"), VR.trimmed("assigneeId")),
    })
    asg = users.select(F.col("id").alias("assignee"), F.col("role").alias("g_role"),
                       F.col("department_id").alias("g_dept"), F.col("status").alias("g_status"))
    r = r.join(asg, "assignee", "left")
    r = (r.join(projects.select(F.col("id").alias("proj"), F.lit(True).alias("_p")), "proj", "left")
         .join(departments.select(F.col("id").alias("dept"), F.lit(True).alias("_d")), "dept", "left")
         .join(boards.select(F.col("id").alias("board"), F.lit(True).alias("_b")), "board", "left"))
    pair_ok = (((F.col("a_role") == "director") & F.col("g_role").isin("deputy", "manager"))
               | ((F.col("a_role") == "deputy") & (F.col("g_role") == "manager"))
               | ((F.col("a_role") == "manager") & (F.col("g_role") == "expert")))
    has_asg = F.col("assignee").isNotNull()
    asg_bad = has_asg & (F.col("g_role").isNull() | (F.col("g_status") != "active")
                         | (~F.col("g_role").isin("deputy", "director")
                            & ~F.coalesce(F.col("g_dept") == F.col("dept"), F.lit(False))))
    code = _code(
        (~_active(), 401),
        (~F.col("a_role").isin(*MANAGING_ROLES), 403),
        (F.col("_bad"), 422),
        ((F.col("a_role") == "manager") & ~F.coalesce(F.col("a_dept") == F.col("dept"), F.lit(False)), 403),
        (asg_bad, 422),
        (has_asg & ~F.coalesce(pair_ok, F.lit(False)), 403),
        (F.col("_p").isNull() | F.col("_d").isNull() | (F.col("board").isNotNull() & F.col("_b").isNull()), 422),
        otherwise=201,
    )
    judged = cut_lineage(r.withColumn("code", code))
    base = tasks.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_base"))
    accepted = judged.where(F.col("code") == 201).crossJoin(F.broadcast(base))
    task_id = F.col("_base") + F.col("request_id")
    new = accepted.select(
        task_id.alias("id"), F.lit(None).cast("long").alias("parent_task_id"),
        F.col("board").alias("board_id"), F.col("proj").alias("project_id"), F.col("dept").alias("department_id"),
        VR.trimmed("title").alias("title"), F.coalesce(VR.trimmed("description"), F.lit("")).alias("description"),
        F.col("actor_id").alias("creator_id"), F.col("assignee").alias("assignee_id"),
        VR.trimmed("priority").alias("priority"), F.lit(NEW).alias("status"),
        F.lit(STAGE_DIRECTOR).alias("current_stage"), F.lit(None).cast("string").alias("return_reason"),
        F.lit(0).alias("return_count"), F.col("received_at").alias("stage_started_at"),
        F.to_timestamp(VR.trimmed("deadline")).alias("deadline"), F.lit(0).alias("position"),
        F.lit(1).alias("version"), F.col("received_at").alias("created_at"),
        F.col("received_at").alias("updated_at"))
    # The creator sent the request, so only the assignee is left to notify.
    notes = accepted.select(
        "request_id", F.lit(0).alias("place"), "actor_id", F.col("assignee").alias("user_id"), task_id.alias("task_id"),
        F.lit("assigned").alias("type"), F.format_string(MESSAGES["task_created"], VR.trimmed("title")).alias("message"),
        F.col("received_at").alias("created_at"))
    return Judged(judged.select("request_id", "code"),
                  {"tasks": tasks.unionByName(new), "notifications": with_notifications(notifications, notes)}, notes)


def patch_tasks(requests: DataFrame, tasks: DataFrame, users: DataFrame, history: DataFrame,
                notifications: DataFrame) -> Judged:
    """Judge partial task updates against the snapshot (each alone).

    Several accepted updates of one task name the same version, so the first received is the one applied.
    """
    r = with_actor(requests_for(requests, "PATCH", "/api/tasks/{id}"), users)
    r = with_task(r, tasks)
    bad = (~VR.digits(F.col("entity_id")) | (F.size(VR.failures(VR.task_patch_rules())) > 0))
    status = VR.trimmed("status")
    other_keys = F.lit(False)
    for k in ("title", "description", "priority", "deadline", "assigneeId"):
        other_keys = other_keys | json_has(F.col("v"), k)
    expert = F.col("a_role") == "expert"
    code = _code(
        (~_active(), 401),
        (F.col("a_role") == "admin", 403),
        (bad, 422),
        (json_has(F.col("v"), "assigneeId"), 403),
        (json_has(F.col("v"), "status") & ~expert & F.coalesce(status != "", F.lit(False)), 403),
        (json_has(F.col("v"), "status") & expert & F.coalesce(status != WORKING, F.lit(True)), 403),
        (expert & other_keys, 403),
        (F.col("t_id").isNull(), 404),
        (~in_scope(), 403),
        (F.coalesce(json_long(F.col("v"), "version") != F.col("t_version"), F.lit(True)), 409),
        otherwise=200,
    )
    judged = cut_lineage(r.withColumn("code", code))
    deadline = F.to_timestamp(VR.trimmed("deadline"))
    # A position that the column can't hold leaves the old one.
    values = {"title": VR.trimmed("title"), "description": VR.trimmed("description"), "priority": VR.trimmed("priority"),
              "status": VR.trimmed("status"), "deadline": deadline, "position": json_long(F.col("v"), "position").try_cast("int")}
    sent = F.array_compact(F.array(*[F.when(json_has(F.col("v"), key), F.lit(key)) for key in values]))
    first = (judged.where(F.col("code") == 200)
             .select("task_id", "request_id", "received_at", "actor_id", sent.alias("fields"),
                     *[value.alias(key) for key, value in values.items()])
             .groupBy("task_id").agg(F.min(F.struct("received_at", "request_id", "actor_id", "fields", *values)).alias("p")))
    joined = tasks.join(first.withColumnRenamed("task_id", "id"), "id", "left")
    changed = {key: F.coalesce(F.col(f"p.{key}"), F.col(key)) for key in values if key != "deadline"} | {
        "deadline": F.when(F.array_contains("p.fields", "deadline"), F.col("p.deadline")).otherwise(F.col("deadline")),
        "version": F.when(F.col("p").isNotNull(), F.col("version") + 1).otherwise(F.col("version")),
        "updated_at": F.coalesce("p.received_at", "updated_at")}
    new_tasks = joined.select(*[changed[name].alias(name) if name in changed else F.col(name) for name in tasks.columns])

    applied = joined.where(F.col("p").isNotNull()).select(
        "p.*", F.col("id").alias("task_id"), "assignee_id", F.col("title").alias("task_title"))
    base = history.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_base"))
    entries = applied.crossJoin(F.broadcast(base)).select(
        (F.col("_base") + F.col("request_id")).alias("id"), "task_id", F.col("actor_id").alias("user_id"),
        F.lit("updated").alias("action"), submitted_fields(F.col("fields")).alias("changes"),
        F.col("received_at").alias("created_at"))
    notes = applied.where(F.array_contains("fields", "deadline")).select(
        "request_id", F.lit(0).alias("place"), "actor_id", F.col("assignee_id").alias("user_id"), "task_id",
        F.lit("deadline").alias("type"),
        F.when(F.col("deadline").isNull(), F.format_string(MESSAGES["deadline_cleared"], F.col("task_title")))
        .otherwise(F.format_string(MESSAGES["deadline_set"], F.col("task_title"))).alias("message"),
        F.col("received_at").alias("created_at"))
    return Judged(judged.select("request_id", "code"), {
        "tasks": new_tasks, "task_history": history.unionByName(entries),
        "notifications": with_notifications(notifications, notes)})


# ------------------------------------------------------------------ comments and checklists

def apply_comment_changes(requests: DataFrame, comments: DataFrame, tasks: DataFrame, users: DataFrame,
                          notifications: DataFrame) -> Judged:
    """Judge comment additions, edits and deletions; assignee and creator of a task hear of new comments."""
    add = requests_for(requests, "POST", "/api/tasks/{id}/comments").withColumn("op", F.lit("add"))
    edit = requests_for(requests, "PATCH", "/api/tasks/{id}/comments/{commentId}").withColumn("op", F.lit("edit"))
    drop = requests_for(requests, "DELETE", "/api/tasks/{id}/comments/{commentId}").withColumn("op", F.lit("delete"))
    r = with_task(with_actor(add.unionByName(edit).unionByName(drop), users), tasks)
    cur = comments.dropDuplicates(["id"]).select(F.col("id").alias("c_id"), F.col("task_id").alias("c_task"),
                                                 F.col("author_id").alias("c_author"))
    r = r.withColumn("comment_id", F.expr("try_cast(sub_id AS BIGINT)"))
    r = r.join(cur, (r["comment_id"] == cur["c_id"]) & (r["task_id"] == cur["c_task"]), "left")
    body_ok = VR.text_between("body", 1, 10000)
    code = _code(
        (~_active(), 401),
        (F.col("a_role") == "admin", 403),
        (~VR.digits(F.col("entity_id")) | ((F.col("op") != "add") & ~VR.digits(F.col("sub_id"))), 422),
        ((F.col("op") != "delete") & ~body_ok, 422),
        (~in_scope(), 404),
        ((F.col("op") != "add") & (F.col("c_id").isNull()
                                   | ((F.col("a_role") == "expert") & (F.col("c_author") != F.col("actor_id")))), 404),
        otherwise=F.when(F.col("op") == "add", 201).when(F.col("op") == "edit", 200).otherwise(204),
    )
    judged = cut_lineage(r.withColumn("code", code))
    ok = judged.where(F.col("code") < 300)
    base = comments.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_base"))
    added = ok.where(F.col("op") == "add").crossJoin(F.broadcast(base)).select(
        (F.col("_base") + F.col("request_id")).alias("id"), "task_id", F.col("actor_id").alias("author_id"),
        VR.trimmed("body").alias("body"), F.col("received_at").alias("created_at"))
    last_edit = (ok.where(F.col("op") == "edit").groupBy("comment_id")
                 .agg(F.max_by(VR.trimmed("body"), F.struct("received_at", "request_id")).alias("_new_body")))
    deleted = ok.where(F.col("op") == "delete").select(F.col("comment_id").alias("id")).distinct()
    kept = (comments.dropDuplicates(["id"]).join(deleted, "id", "left_anti")
            .join(last_edit.withColumnRenamed("comment_id", "id"), "id", "left")
            .withColumn("body", F.coalesce(F.col("_new_body"), F.col("body"))).drop("_new_body"))
    new_comments = kept.unionByName(added)
    people = F.array_distinct(F.array_compact(F.array("t_assignee", "t_creator")))
    notes = ok.where(F.col("op") == "add").select(
        "request_id", "actor_id", "task_id", F.lit("comment").alias("type"), F.lit(MESSAGES["comment"]).alias("message"),
        F.col("received_at").alias("created_at"), F.posexplode(people).alias("place", "user_id"))
    return Judged(judged.select("request_id", "code"),
                  {"comments": new_comments, "notifications": with_notifications(notifications, notes)}, notes)


def append_checklist_items(requests: DataFrame, items: DataFrame, tasks: DataFrame, users: DataFrame) -> Judged:
    """Accepted new checklist items, placed after each task's highest position."""
    r = with_task(with_actor(requests_for(requests, "POST", "/api/tasks/{id}/checklist"), users), tasks)
    ok = r.where(_active() & (F.col("a_role") != "admin") & in_scope() & VR.text_between("title", 1, 500))
    top = items.groupBy("task_id").agg(F.max("position").alias("_m"))
    ok = ok.join(top, "task_id", "left")
    w = Window.partitionBy("task_id").orderBy(F.col("received_at").asc(), F.col("request_id").asc())
    out = ok.select("request_id", "task_id", VR.trimmed("title").alias("title"),
                    (F.coalesce(F.col("_m"), F.lit(-1)) + F.row_number().over(w)).cast("int").alias("position"))
    base = items.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_base"))
    new_rows = out.crossJoin(F.broadcast(base)).select(
        (F.col("_base") + F.col("request_id")).alias("id"), "task_id", "title", F.lit(False).alias("completed"),
        "position")
    return Judged(out, {"checklist_items": items.unionByName(new_rows)})


def apply_checklist_changes(requests: DataFrame, items: DataFrame, tasks: DataFrame, users: DataFrame) -> Judged:
    """Judge ticks, unticks and deletions of checklist items."""
    up = requests_for(requests, "PATCH", "/api/tasks/{id}/checklist/{itemId}").withColumn("op", F.lit("patch"))
    dl = requests_for(requests, "DELETE", "/api/tasks/{id}/checklist/{itemId}").withColumn("op", F.lit("delete"))
    r = with_task(with_actor(up.unionByName(dl), users), tasks)
    cur = items.select(F.col("id").alias("i_id"), F.col("task_id").alias("i_task"))
    r = r.withColumn("item_id", F.expr("try_cast(sub_id AS BIGINT)"))
    r = r.join(cur, (r["item_id"] == cur["i_id"]) & (r["task_id"] == cur["i_task"]), "left")
    code = _code(
        (~_active(), 401),
        (F.col("a_role") == "admin", 403),
        ((F.col("op") == "patch") & json_bool(F.col("v"), "completed").isNull(), 422),
        (~in_scope(), 404),
        (F.col("i_id").isNull(), 404),
        otherwise=F.when(F.col("op") == "patch", 200).otherwise(204),
    )
    judged = r.withColumn("code", code)
    ok = judged.where(F.col("code") < 300)
    last = (ok.where(F.col("op") == "patch").groupBy(F.col("item_id").alias("id"))
            .agg(F.max_by(json_bool(F.col("v"), "completed"), F.struct("received_at", "request_id")).alias("_c")))
    gone = ok.where(F.col("op") == "delete").select(F.col("item_id").alias("id")).distinct()
    new_items = (items.join(gone, "id", "left_anti").join(last, "id", "left")
                 .withColumn("completed", F.coalesce(F.col("_c"), F.col("completed"))).drop("_c"))
    return Judged(judged.select("request_id", "code"), {"checklist_items": new_items})


# ------------------------------------------------------------------ projects and boards

def apply_project_changes(requests: DataFrame, projects: DataFrame, boards: DataFrame, tasks: DataFrame,
                          users: DataFrame) -> Judged:
    """Judge project creation, replacement and deletion."""
    c = requests_for(requests, "POST", "/api/projects").withColumn("op", F.lit("create"))
    u = requests_for(requests, "PATCH", "/api/projects/{projectId}").withColumn("op", F.lit("replace"))
    d = requests_for(requests, "DELETE", "/api/projects/{projectId}").withColumn("op", F.lit("delete"))
    r = with_actor(c.unionByName(u).unionByName(d), users)
    known = projects.select(F.col("id").alias("entity_id"), F.lit(True).alias("_known"))
    used = tasks.select(F.col("project_id").alias("entity_id")).distinct().withColumn("_used", F.lit(True))
    r = r.join(known, "entity_id", "left").join(used, "entity_id", "left")
    create_bad = F.size(VR.failures(VR.project_rules(False))) > 0
    replace_bad = F.size(VR.failures(VR.project_rules(True))) > 0
    op = F.col("op")
    code = _code(
        (~_active(), 401),
        (~F.col("a_role").isin(*TOP_ROLES), 403),
        ((op != "create") & ~is_uuid(F.col("entity_id")), 422),
        (((op == "create") & create_bad) | ((op == "replace") & replace_bad), 422),
        ((op == "delete") & F.col("_used").isNotNull(), 409),
        ((op != "create") & F.col("_known").isNull(), 404),
        otherwise=F.when(op == "create", 201).when(op == "replace", 200).otherwise(204),
    )
    judged = r.withColumn("code", code)
    ok = judged.where(F.col("code") < 300)
    fields = [VR.trimmed("name").alias("name"), F.col("v").alias("_v")]
    created = ok.where(op == "create").select(F.col("request_id"), *fields, "actor_id", "received_at")
    created = created.select(
        F.format_string("00000000-0000-4000-8000-%012x", F.col("request_id")).alias("id"), "name",
        json_string(F.col("_v"), "color").alias("color"),
        F.coalesce(js_trim(json_string(F.col("_v"), "description")), F.lit("")).alias("description"),
        F.col("actor_id").alias("created_by"), F.col("received_at").alias("created_at"))
    last = (ok.where(op == "replace").groupBy(F.col("entity_id").alias("id"))
            .agg(F.max_by(F.struct(VR.trimmed("name").alias("n"), js_trim(json_string(F.col("v"), "description")).alias("d"),
                                   json_string(F.col("v"), "color").alias("c")),
                          F.struct("received_at", "request_id")).alias("_r")))
    gone = ok.where(op == "delete").select(F.col("entity_id").alias("id")).distinct()
    new_projects = (projects.join(gone, "id", "left_anti").join(last, "id", "left")
                    .select("id", F.coalesce("_r.n", "name").alias("name"), F.coalesce("_r.c", "color").alias("color"),
                            F.when(F.col("_r").isNotNull(), F.col("_r.d")).otherwise(F.col("description"))
                            .alias("description"), "created_by", "created_at")
                    .unionByName(created))
    gone_boards = boards.join(gone.withColumnRenamed("id", "project_id"), "project_id", "left_semi").select("id")
    new_boards = boards.join(gone.withColumnRenamed("id", "project_id"), "project_id", "left_anti")
    new_tasks = _clear_boards(tasks, gone_boards)
    return Judged(judged.select("request_id", "code"),
                  {"projects": new_projects, "boards": new_boards, "tasks": new_tasks})


def _clear_boards(tasks: DataFrame, gone_boards: DataFrame) -> DataFrame:
    g = gone_boards.select(F.col("id").alias("board_id"), F.lit(True).alias("_gone")).distinct()
    return (tasks.join(g, "board_id", "left")
            .withColumn("board_id", F.when(F.col("_gone").isNull(), F.col("board_id"))).drop("_gone")
            .select(*tasks.columns))


def apply_board_changes(requests: DataFrame, boards: DataFrame, projects: DataFrame, tasks: DataFrame,
                        users: DataFrame) -> Judged:
    """Judge board creation, renaming and deletion within projects."""
    c = requests_for(requests, "POST", "/api/projects/{projectId}/boards").withColumn("op", F.lit("create"))
    u = requests_for(requests, "PATCH", "/api/projects/{projectId}/boards/{boardId}").withColumn("op", F.lit("rename"))
    d = requests_for(requests, "DELETE", "/api/projects/{projectId}/boards/{boardId}").withColumn("op", F.lit("delete"))
    r = with_actor(c.unionByName(u).unionByName(d), users)
    known_p = projects.select(F.col("id").alias("entity_id"), F.lit(True).alias("_p"))
    known_b = boards.select(F.col("id").alias("sub_id"), F.col("project_id").alias("entity_id"), F.lit(True).alias("_b"))
    r = r.join(known_p, "entity_id", "left").join(known_b, ["entity_id", "sub_id"], "left")
    op = F.col("op")
    code = _code(
        (~_active(), 401),
        (~F.col("a_role").isin(*TOP_ROLES), 403),
        (~is_uuid(F.col("entity_id")) | ((op != "create") & ~is_uuid(F.col("sub_id"))), 422),
        ((op != "delete") & ~VR.text_between("name", 2, 200), 422),
        ((op == "create") & F.col("_p").isNull(), 422),
        ((op != "create") & F.col("_b").isNull(), 404),
        otherwise=F.when(op == "create", 201).when(op == "rename", 200).otherwise(204),
    )
    judged = r.withColumn("code", code)
    ok = judged.where(F.col("code") < 300)
    created = ok.where(op == "create").select(
        new_id("board").alias("id"),
        F.col("entity_id").alias("project_id"), VR.trimmed("name").alias("name"),
        F.col("received_at").alias("created_at"))
    last = (ok.where(op == "rename").groupBy(F.col("sub_id").alias("id"))
            .agg(F.max_by(VR.trimmed("name"), F.struct("received_at", "request_id")).alias("_n")))
    gone = ok.where(op == "delete").select(F.col("sub_id").alias("id")).distinct()
    new_boards = (boards.join(gone, "id", "left_anti").join(last, "id", "left")
                  .withColumn("name", F.coalesce("_n", "name")).drop("_n").unionByName(created))
    return Judged(judged.select("request_id", "code"), {"boards": new_boards, "tasks": _clear_boards(tasks, gone)})


# ------------------------------------------------------------------ deletions and files

def delete_task_subtrees(requests: DataFrame, tasks: DataFrame, users: DataFrame,
                         dependants: dict[str, DataFrame]) -> Judged:
    """Accepted task deletions remove whole subtrees; each removed task is
    attributed to the earliest accepted request whose subtree holds it.

    ``dependants`` are the tables with a task_id by name; rows of removed tasks leave them.  With attachments among
    them, the result also has removed_files, the stored names to erase.
    """
    r = with_task(with_actor(requests_for(requests, "DELETE", "/api/tasks/{id}"), users), tasks)
    r = r.withColumn("code", _code((~_active(), 401), (~F.col("a_role").isin(*MANAGING_ROLES), 403),
                                   (F.col("t_id").isNull(), 404), (~in_scope(), 403), otherwise=204))
    acc = r.where(F.col("code") == 204).select(F.col("task_id").alias("root_id"), "request_id", "received_at")
    under = task_descendants(tasks, acc.select("root_id"))
    removed = cut_lineage(under.join(acc, "root_id").groupBy("task_id")
                          .agg(F.min(F.struct("received_at", "request_id")).alias("_first"))
                          .select("task_id", F.col("_first.request_id").alias("request_id")))
    ids = removed.select("task_id")
    tables = {name: table.join(ids, "task_id", "left_anti").select(table.columns) for name, table in dependants.items()}
    tables["tasks"] = tasks.join(ids.withColumnRenamed("task_id", "id"), "id", "left_anti")
    if "attachments" in dependants:
        tables["removed_files"] = dependants["attachments"].join(ids, "task_id", "left_semi").select("stored_name")
    return Judged(removed, tables)


def delete_attachments(requests: DataFrame, attachments: DataFrame, tasks: DataFrame, users: DataFrame) -> Judged:
    """Judge file deletions; list the stored names to erase."""
    r = with_actor(requests_for(requests, "DELETE", "/api/files/{id}"), users)
    a = attachments.select(F.col("id").alias("entity_id"), F.col("task_id").alias("a_task"),
                           F.col("uploader_id").alias("a_uploader"), "stored_name")
    r = with_task(r.join(a, "entity_id", "left"), tasks, "a_task")
    code = _code(
        (~_active(), 401),
        (~is_uuid(F.col("entity_id")) | F.col("a_task").isNull() | ~in_scope(), 404),
        ((F.col("a_role") == "expert") & (F.col("a_uploader") != F.col("actor_id")), 403),
        otherwise=204,
    )
    judged = r.withColumn("code", code)
    out = judged.select("request_id", "code", F.when(F.col("code") == 204, F.col("stored_name")).alias("stored_name"))
    gone = out.where(F.col("code") == 204).select("stored_name").distinct()
    return Judged(out, {"attachments": attachments.join(gone, "stored_name", "left_anti")})


def safe_file_name(name: Column) -> Column:
    """The first 180 UTF-16 units of a name, with anything but plain letters, digits, dots and dashes as ``_``."""
    kept = F.regexp_replace(name, r"[^a-zA-Zа-яА-Я0-9._\x{10000}-\x{10FFFF}-]", "_")
    # Characters beyond the first plane take two units; the blank stands for the second until the name is cut.
    return F.replace(F.substring(F.regexp_replace(kept, r"[\x{10000}-\x{10FFFF}]", "_ "), 1, 180), F.lit(" "), F.lit(""))


def ingest_attachments(requests: DataFrame, tasks: DataFrame, users: DataFrame, attachments: DataFrame) -> Judged:
    """Judge uploads by declared type and size and by task access."""
    r = with_task(with_actor(requests_for(requests, "POST", "/api/files/tasks/{taskId}"), users), tasks)
    unusable = F.size(VR.failures(VR.upload_rules())) > 0
    mime = json_string(F.col("v"), "mimeType")
    size = json_long(F.col("v"), "sizeBytes")
    code = _code(
        (~_active(), 401),
        (unusable | ~F.coalesce(mime.isin(*UPLOAD_MIME_TYPES), F.lit(False)), 400),
        (size > UPLOAD_MAX_BYTES, 413),
        (~in_scope(), 404),
        otherwise=201,
    )
    name = json_string(F.col("v"), "originalName")
    safe = safe_file_name(name)
    judged = r.withColumn("code", code)
    out = judged.select("request_id", "code", F.when(F.col("code") == 201, safe).alias("safe_name"))
    rows = judged.where(F.col("code") == 201).select(
        new_id("attachment").alias("id"), "task_id",
        F.col("actor_id").alias("uploader_id"), name.alias("original_name"),
        F.concat(new_id("attachment"), F.lit("-"), safe)
        .alias("stored_name"), mime.alias("mime_type"), size.alias("size_bytes"),
        F.col("received_at").alias("created_at"))
    return Judged(out, {"attachments": attachments.unionByName(rows)})


# ------------------------------------------------------------------ users and departments

def delete_users(requests: DataFrame, users: DataFrame, deletable: DataFrame,
                 dependants: dict[str, DataFrame] | None = None) -> Judged:
    """Judge user deletions against the delete guard and blocking references.

    ``dependants`` are the tables with a user_id by name; rows of deleted users leave them.
    """
    r = with_actor(requests_for(requests, "DELETE", "/api/users/{id}"), users)
    d = deletable.select(F.col("user_id").alias("entity_id"), "guard_ok", "blocked_by_ref")
    r = r.join(d, "entity_id", "left")
    code = _code(
        (~_active(), 401),
        (F.col("a_role") != "admin", 403),
        (~is_uuid(F.col("entity_id")), 422),
        (F.col("entity_id") == F.col("actor_id"), 422),
        (F.col("guard_ok").isNull() | ~F.col("guard_ok"), 409),
        (F.col("blocked_by_ref"), 422),
        otherwise=204,
    )
    judged = r.withColumn("code", code)
    gone = judged.where(F.col("code") == 204).select(F.col("entity_id").alias("id")).distinct()
    owned = gone.withColumnRenamed("id", "user_id")
    return Judged(judged.select("request_id", "code"), {
        "users": users.join(gone, "id", "left_anti"),
        **{name: table.join(owned, "user_id", "left_anti") for name, table in (dependants or {}).items()}})


def append_departments(requests: DataFrame, departments: DataFrame, users: DataFrame) -> Judged:
    """Create departments from admin requests, refusing duplicate names."""
    r = with_actor(requests_for(requests, "POST", "/api/admin/departments"), users)
    r = r.where(_active() & (F.col("a_role") == "admin") & VR.text_between("name", 2, 200))
    r = r.withColumn("name", VR.trimmed("name"))
    r = r.join(departments.select("name"), "name", "left_anti")
    first = (r.groupBy("name").agg(F.min(F.struct("received_at", "request_id")).alias("_f"))
             .select(F.col("_f.received_at").alias("received_at"), F.col("_f.request_id").alias("request_id"), "name"))
    top = departments.agg(F.coalesce(F.max("sort_order"), F.lit(0)).alias("_m"))
    ranked = global_rank(first, [F.col("received_at").asc(), F.col("request_id").asc()], "_n").crossJoin(F.broadcast(top))
    out = ranked.select("request_id", "name", (F.col("_m") + F.col("_n")).cast("int").alias("sort_order"), "received_at")
    rows = out.select(new_id("department").alias("id"), "name", "sort_order",
                      F.col("received_at").alias("created_at"))
    return Judged(out.drop("received_at"), {"departments": departments.unionByName(rows)})


def delete_departments(requests: DataFrame, departments: DataFrame, users: DataFrame, tasks: DataFrame) -> Judged:
    """Judge department deletions: only unreferenced departments go."""
    from worklens.operators.quality import deletable_departments

    r = with_actor(requests_for(requests, "DELETE", "/api/admin/departments/{id}"), users)
    free = deletable_departments(departments, users, tasks).select(F.col("department_id").alias("entity_id"),
                                                                   F.lit(True).alias("_free"))
    r = r.join(free, "entity_id", "left")
    code = _code((~_active(), 401), (F.col("a_role") != "admin", 403), (~is_uuid(F.col("entity_id")), 422),
                 (F.col("_free").isNull(), 409), otherwise=204)
    judged = r.withColumn("code", code)
    gone = judged.where(F.col("code") == 204).select(F.col("entity_id").alias("id")).distinct()
    return Judged(judged.select("request_id", "code"), {"departments": departments.join(gone, "id", "left_anti")})


def mark_notifications_read(requests: DataFrame, notifications: DataFrame, users: DataFrame) -> Judged:
    """Apply read receipts; the first read time wins and reruns change nothing."""
    r = with_actor(requests_for(requests, "PATCH", "/api/notifications/{id}/read"), users).where(_active())
    r = r.withColumn("nid", F.expr("try_cast(entity_id AS BIGINT)"))
    n = notifications.select(F.col("id").alias("nid"), F.col("user_id").alias("n_user"))
    applied = r.join(n, (r["nid"] == n["nid"]) & (r["actor_id"] == n["n_user"]), "left_semi")
    first = applied.groupBy(F.col("nid").alias("id")).agg(F.min("received_at").alias("_first"))
    new = (notifications.join(first, "id", "left")
           .withColumn("read_at", F.coalesce(F.col("read_at"), F.col("_first"))).drop("_first"))
    return Judged(new.select(F.col("id").alias("notification_id"), "read_at"), {"notifications": new})


def seed_missing_departments(departments: DataFrame, seed: DataFrame) -> DataFrame:
    """Seed rows whose name no department has yet (one per name, smallest
    sort order); appending them and rerunning yields nothing."""
    return (seed.join(departments.select("name"), "name", "left_anti")
            .groupBy("name").agg(F.min("sort_order").cast("int").alias("sort_order")))


# ------------------------------------------------------------------ all request kinds

def _rule_sets() -> list[tuple[str, str, list, bool, list[str], list[str]]]:
    """(method, route, body rules, body required, numeric path ids, UUID path ids) per change route."""
    return [
        ("POST", "/api/tasks", VR.task_create_rules(), True, [], []),
        ("PATCH", "/api/tasks/{id}", VR.task_patch_rules(), True, ["entity_id"], []),
        ("DELETE", "/api/tasks/{id}", [], False, ["entity_id"], []),
        ("POST", "/api/tasks/{id}/workflow", VR.workflow_rules(), True, ["entity_id"], []),
        ("POST", "/api/tasks/{id}/comments", VR.comment_rules(), True, ["entity_id"], []),
        ("PATCH", "/api/tasks/{id}/comments/{commentId}", VR.comment_rules(), True, ["entity_id", "sub_id"], []),
        ("DELETE", "/api/tasks/{id}/comments/{commentId}", [], False, ["entity_id", "sub_id"], []),
        ("POST", "/api/tasks/{id}/checklist", VR.checklist_create_rules(), True, ["entity_id"], []),
        ("PATCH", "/api/tasks/{id}/checklist/{itemId}", VR.checklist_update_rules(), True, ["entity_id", "sub_id"], []),
        ("DELETE", "/api/tasks/{id}/checklist/{itemId}", [], False, ["entity_id", "sub_id"], []),
        ("POST", "/api/files/tasks/{taskId}", VR.upload_rules(), True, ["entity_id"], []),
        ("DELETE", "/api/files/{id}", [], False, [], ["entity_id"]),
        ("POST", "/api/projects", VR.project_rules(False), True, [], []),
        ("PATCH", "/api/projects/{projectId}", VR.project_rules(True), True, [], ["entity_id"]),
        ("DELETE", "/api/projects/{projectId}", [], False, [], ["entity_id"]),
        ("POST", "/api/projects/{projectId}/boards", VR.name_rules(), True, [], ["entity_id"]),
        ("PATCH", "/api/projects/{projectId}/boards/{boardId}", VR.name_rules(), True, [], ["entity_id", "sub_id"]),
        ("DELETE", "/api/projects/{projectId}/boards/{boardId}", [], False, [], ["entity_id", "sub_id"]),
        ("POST", "/api/users", VR.user_rules(True), True, [], []),
        ("PATCH", "/api/users/{id}", VR.user_rules(False), True, [], ["entity_id"]),
        ("DELETE", "/api/users/{id}", [], False, [], ["entity_id"]),
        ("POST", "/api/users/{id}/reset-password", [("password", VR.password_ok())], True, [], ["entity_id"]),
        ("POST", "/api/admin/departments", VR.name_rules(), True, [], []),
        ("DELETE", "/api/admin/departments/{id}", [], False, [], ["entity_id"]),
        ("PATCH", "/api/notifications/{id}/read", [], False, [], ["entity_id"]),
    ]


def validate_all_requests(requests: DataFrame) -> DataFrame:
    """(request_id, route, field) for every failing field or path id of
    every change request.  Path ids are reported as 'path.<name>'."""
    from worklens.functions.columns import is_json_object
    from worklens.sources.request_log import distinct_requests, route_of

    route, first, second = route_of(F.col("method"), F.col("path"))
    # One de-duplication shared by every branch (the same shuffle is reused).
    base = distinct_requests(requests.where(F.col("method").isin("POST", "PATCH", "DELETE"))).select(
        "request_id", route.alias("route"), first.alias("entity_id"), second.alias("sub_id"),
        F.when(is_json_object(F.col("body")), F.try_parse_json(F.col("body"))).alias("v"))
    found = F.array().cast("array<string>")
    for method, template, rules, body_required, numeric, uuids in reversed(_rule_sets()):
        names = [n.strip("{}") for n in template.split("/") if n.startswith("{")]
        path_checks = []
        for col, name in zip(["entity_id", "sub_id"], names):
            if col in numeric:
                path_checks.append((f"path.{name}", VR.digits(F.col(col))))
            if col in uuids:
                path_checks.append((f"path.{name}", is_uuid(F.col(col))))
        body = VR.failures(rules, body_required) if rules else F.array().cast("array<string>")
        paths = F.array_compact(F.array(*[F.when(~ok, F.lit(n)) for n, ok in path_checks])) if path_checks \
            else F.array().cast("array<string>")
        found = F.when(F.col("route") == f"{method} {template}", F.concat(paths, body)).otherwise(found)
    # One pass: every row evaluates only its own route's rules.
    return base.select("request_id", "route", F.explode(found).alias("field"))
