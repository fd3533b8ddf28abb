"""The approval workflow: judging hand-overs and edits of tasks, one at a
time per task, and deriving the history and notifications they produce.

Whether a command is legal depends on the state earlier accepted commands
left, so commands are shuffled by task id, ordered by (received_at,
request_id) and folded per task with ``mapInArrow``.  Everything that
does not depend on that order -- parsing bodies, validating fields, looking
up actors and targets -- is done beforehand with Spark joins, so the Python
step only walks the small rule table below.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from worklens.functions.columns import is_iso_utc_instant, json_has, json_is_null, json_long, json_string
from worklens.model import (
    ASSIGNED, CLOSED, DEP_REVIEW, DIR_REVIEW, DONE, MESSAGES, MGR_REVIEW, NEW, STAGE_CLOSED, STAGE_DEPUTY,
    STAGE_DIRECTOR, STAGE_EXPERT, STAGE_MANAGER, WORKING,
)
from worklens.operators import validation as VR
from worklens.session import ship_by_value
from worklens.sources.request_log import requests_for

ship_by_value(__name__)

STAGE_OF_ROLE = {"director": STAGE_DIRECTOR, "deputy": STAGE_DEPUTY, "manager": STAGE_MANAGER}

# Hand-over rules: (action, actor role) -> (statuses it applies to, target
# roles allowed, whether the target must share the task's department).
HANDOVER = {
    ("assign", "director"): ({NEW, ASSIGNED, WORKING}, {"deputy": False, "manager": True}),
    ("assign", "deputy"): ({NEW, ASSIGNED, WORKING}, {"manager": True}),
    ("assign", "manager"): ({NEW, ASSIGNED, WORKING}, {"expert": True}),
    ("submit", "expert"): ({WORKING}, {"manager": True}),
    ("submit", "manager"): ({MGR_REVIEW}, {"deputy": False}),
    ("submit", "deputy"): ({DEP_REVIEW}, {"director": False}),
    ("approve", "manager"): ({MGR_REVIEW}, {"deputy": False}),
    ("approve", "deputy"): ({DEP_REVIEW}, {"director": False}),
    ("return", "manager"): ({MGR_REVIEW}, {"expert": True}),
    ("return", "deputy"): ({DEP_REVIEW}, {"director": False}),
    ("return", "director"): ({DIR_REVIEW}, {"deputy": False}),
}

COMMAND_SCHEMA = (
    "request_id long, task_id long, received_at timestamp, kind string, code int, from_assignee string, "
    "assignee_id string, status string, current_stage string, reason string, return_reason string, return_count int, "
    "version int, title string, description string, priority string, deadline timestamp, deadline_set boolean, "
    "position int, fields array<string>, actor_id string, creator_id string, task_title string, target_id string"
)


def workflow_commands(requests: DataFrame, users: DataFrame, distinct: bool = True) -> DataFrame:
    """Workflow requests with actor and target looked up and fields checked."""
    r = requests_for(requests, "POST", "/api/tasks/{id}/workflow", distinct)
    actors = users.select(F.col("id").alias("actor_id"), F.col("role").alias("a_role"),
                          F.col("department_id").alias("a_dept"), F.col("status").alias("a_status"))
    targets = users.select(F.col("id").alias("target_id"), F.col("role").alias("g_role"),
                           F.col("department_id").alias("g_dept"), F.col("status").alias("g_status"))
    bad = ~VR.digits(F.col("entity_id")) | (F.size(VR.failures(VR.workflow_rules())) > 0)
    r = r.select("request_id", "received_at", "actor_id", F.expr("try_cast(entity_id AS BIGINT)").alias("task_id"),
                 F.lit("workflow").alias("kind"), bad.alias("invalid"),
                 json_string(F.col("v"), "action").alias("action"),
                 F.when(~json_is_null(F.col("v"), "targetAssigneeId"), VR.trimmed("targetAssigneeId")).alias("target_id"),
                 VR.trimmed("reason").alias("reason"))
    return r.join(actors, "actor_id", "left").join(targets, "target_id", "left")


def patch_commands(requests: DataFrame, users: DataFrame, distinct: bool = True) -> DataFrame:
    """Partial task updates with actor looked up and fields checked."""
    r = requests_for(requests, "PATCH", "/api/tasks/{id}", distinct)
    v = F.col("v")
    actors = users.select(F.col("id").alias("actor_id"), F.col("role").alias("a_role"),
                          F.col("department_id").alias("a_dept"), F.col("status").alias("a_status"))
    position = json_long(v, "position")
    bad = (~VR.digits(F.col("entity_id")) | (F.size(VR.failures(VR.task_patch_rules())) > 0)
           | F.coalesce(position != position.try_cast("int"), position.isNotNull()))
    keys = ["title", "description", "priority", "status", "deadline", "position", "assigneeId"]
    present = F.array_compact(F.array(*[F.when(json_has(v, k), F.lit(k)) for k in keys]))
    r = r.select(
        "request_id", "received_at", "actor_id", F.expr("try_cast(entity_id AS BIGINT)").alias("task_id"),
        F.lit("patch").alias("kind"), bad.alias("invalid"), present.alias("fields"),
        json_long(v, "version").alias("p_version"), VR.trimmed("title").alias("p_title"),
        VR.trimmed("description").alias("p_description"), VR.trimmed("priority").alias("p_priority"),
        VR.trimmed("status").alias("p_status"),
        F.when(is_iso_utc_instant(VR.trimmed("deadline")), F.to_timestamp(VR.trimmed("deadline"))).alias("p_deadline"),
        position.try_cast("int").alias("p_position"))
    return r.join(actors, "actor_id", "left")


def _visible(role, actor, actor_dept, state) -> bool:
    if role in ("director", "deputy"):
        return True
    if role == "manager":
        return actor_dept is not None and actor_dept == state["department_id"]
    if role == "expert":
        return state["assignee_id"] is not None and state["assignee_id"] == actor
    return False


def judge_workflow(state: dict, c: dict) -> tuple[int, dict | None]:
    """Code and new state for one hand-over against the current task state."""
    role = c["a_role"]
    if c["a_status"] != "active":
        return 401, None
    if role == "admin":
        return 403, None
    if c["invalid"]:
        return 422, None
    if state is None:
        return 404, None
    if not _visible(role, c["actor_id"], c["a_dept"], state):
        return 403, None
    target = c["target_id"]
    if target is not None and (c["g_role"] is None or c["g_status"] != "active"):
        return 422, None
    action, status = c["action"], state["status"]
    g_role = c["g_role"] if target is not None else None
    same = (c["g_dept"] if target is not None and c["g_dept"] is not None else state["department_id"]) \
        == state["department_id"]
    if action == "close":
        ok = role == "director" and status in (DIR_REVIEW, DONE)
    elif action == "approve" and role == "director":
        ok = status == DIR_REVIEW and target is None
    else:
        rule = HANDOVER.get((action, role))
        ok = rule is not None and status in rule[0] and g_role in rule[1] and (same or not rule[1][g_role])
        if action == "return" and not c["reason"]:
            ok = False
    if not ok:
        return 403, None
    if action == "close":
        new_status, stage, assignee = CLOSED, STAGE_CLOSED, state["assignee_id"]
    else:
        if action == "return":
            new_status = {"expert": WORKING, "deputy": DEP_REVIEW}.get(g_role, DIR_REVIEW)
        elif action == "submit":
            new_status = {"expert": MGR_REVIEW, "manager": DEP_REVIEW}.get(role, DIR_REVIEW)
        elif action == "approve":
            new_status = {"director": DONE, "manager": DEP_REVIEW}.get(role, DIR_REVIEW)
        else:
            new_status = ASSIGNED
        stage = STAGE_OF_ROLE.get(g_role, STAGE_EXPERT)
        assignee = target
    new = dict(state)
    new.update(assignee_id=assignee, status=new_status, current_stage=stage,
               return_reason=c["reason"] if action == "return" else None,
               return_count=state["return_count"] + (1 if action == "return" else 0),
               version=state["version"] + 1, updated_at=c["received_at"], stage_started_at=c["received_at"])
    return 200, new


def judge_patch(state: dict, c: dict) -> tuple[int, dict | None]:
    """Code and new state for one partial update against the current state."""
    role, fields = c["a_role"], list(c["fields"]) if c["fields"] is not None else []
    if c["a_status"] != "active":
        return 401, None
    if role == "admin":
        return 403, None
    if c["invalid"]:
        return 422, None
    if "assigneeId" in fields:
        return 403, None
    if "status" in fields and role != "expert" and c["p_status"]:
        return 403, None
    if "status" in fields and role == "expert" and c["p_status"] != WORKING:
        return 403, None
    if role == "expert" and any(f not in ("status", "position") for f in fields):
        return 403, None
    if state is None:
        return 404, None
    if not _visible(role, c["actor_id"], c["a_dept"], state):
        return 403, None
    if c["p_version"] != state["version"]:
        return 409, None
    new = dict(state)
    for f, col in (("title", "p_title"), ("description", "p_description"), ("priority", "p_priority"),
                   ("status", "p_status"), ("deadline", "p_deadline"), ("position", "p_position")):
        if f in fields:
            new[f] = c[col]
    new.update(version=state["version"] + 1, updated_at=c["received_at"])
    return 200, new


STATE_COLUMNS = ["assignee_id", "status", "current_stage", "return_reason", "return_count", "version",
                 "title", "description", "priority", "deadline", "position", "department_id", "creator_id"]


def fold_commands(rows: list[dict], state: dict | None, sequential: bool = True) -> tuple[list[dict], dict | None]:
    """Judge commands of one task in order; each sees the state left by the
    last accepted one (or, with ``sequential=False``, the snapshot)."""
    out = []
    start = state
    for c in rows:
        base = state if sequential else start
        code, new = (judge_workflow if c["kind"] == "workflow" else judge_patch)(base, c)
        rec = {"request_id": c["request_id"], "task_id": c["task_id"], "received_at": c["received_at"],
               "kind": c["kind"], "code": code, "actor_id": c["actor_id"], "reason": c["reason"],
               "from_assignee": base["assignee_id"] if base else None,
               "fields": [str(f) for f in c["fields"]] if c["kind"] == "patch" and c["fields"] is not None else None,
               "deadline_set": None, "creator_id": base["creator_id"] if base else None,
               "task_title": base["title"] if base else None, "target_id": c["target_id"]}
        if new is not None:
            rec.update({k: new[k] for k in ("assignee_id", "status", "current_stage", "return_reason",
                                             "return_count", "version", "title", "description", "priority",
                                             "deadline", "position")})
            rec["deadline_set"] = new["deadline"] is not None
            if sequential:
                state = new
        out.append(rec)
    return out, state


def initial_state(c: dict) -> dict | None:
    if not c["s_exists"]:
        return None
    state = {k: c["s_" + k] for k in STATE_COLUMNS}
    state["return_count"] = int(state["return_count"] or 0)
    state["version"] = int(state["version"] or 1)
    return state


# Instants travel as numbers and deadlines as text: the fold only passes them on.
FOLDED_SCHEMA = COMMAND_SCHEMA.replace("received_at timestamp", "received_at long").replace("deadline timestamp", "deadline string")
_ARROW_TYPES = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "boolean": pa.bool_(), "array<string>": pa.list_(pa.string())}


def _fold_partition(batches: Iterable[pa.RecordBatch], sequential: bool, copies: bool) -> Iterator[pa.RecordBatch]:
    """Fold a partition sorted by (task, received_at, request_id); a task's
    state is carried across Arrow batches of the same partition."""
    schema = pa.schema([(name, _ARROW_TYPES[kind]) for name, kind in (column.split(" ") for column in FOLDED_SCHEMA.split(", "))])
    key, state, last = object(), None, None
    for batch in batches:
        out = []
        for c in batch.to_pylist():
            if c["_key"] != key:
                key, state = c["_key"], initial_state(c)
            elif copies and c["request_id"] == last:
                continue
            last = c["request_id"]
            recs, new_state = fold_commands([c], state, True)
            if sequential:
                state = new_state
            out.extend(recs)
        yield pa.RecordBatch.from_pylist(out, schema)


def sent_commands(requests: DataFrame, users: DataFrame, include_patches: bool = True, distinct: bool = True) -> DataFrame:
    """Workflow (and patch) requests; ``_key`` names the task."""
    wf = workflow_commands(requests, users, distinct)
    if include_patches:
        cmds = wf.unionByName(patch_commands(requests, users, distinct), allowMissingColumns=True)
    else:
        cmds = wf.withColumns({"fields": F.lit(None).cast("array<string>"), "p_version": F.lit(None).cast("long"),
                               "p_title": F.lit(None).cast("string"), "p_description": F.lit(None).cast("string"),
                               "p_priority": F.lit(None).cast("string"), "p_status": F.lit(None).cast("string"),
                               "p_deadline": F.lit(None).cast("timestamp"), "p_position": F.lit(None).cast("int")})
    return cmds.withColumns({"_key": F.coalesce(F.col("task_id"), -F.col("request_id")), "p_deadline": F.col("p_deadline").cast("string")})


def with_tasks(commands: DataFrame, tasks: DataFrame) -> DataFrame:
    """Commands, each with the snapshot's state of its task."""
    snap = tasks.select(F.col("id").alias("task_id"), F.lit(True).alias("s_exists"),
                        *[F.col(c).alias("s_" + c) for c in STATE_COLUMNS])
    return commands.join(snap, "task_id", "left").withColumns({
        "s_exists": F.coalesce("s_exists", F.lit(False)), "s_deadline": F.col("s_deadline").cast("string")})


def judge_task_commands(requests: DataFrame, tasks: DataFrame, users: DataFrame, sequential: bool = True,
                        include_patches: bool = True) -> DataFrame:
    """One row per workflow (and patch) request with its code and, when
    accepted, the task state it leaves."""
    return fold_tasks(with_tasks(sent_commands(requests, users, include_patches), tasks), sequential)


def fold_tasks(commands: DataFrame, sequential: bool = True, copies: bool = False) -> DataFrame:
    """Judge the commands that :func:`with_tasks` gives.  With ``copies``, a request may come several times and is judged once."""
    # One shuffle by task; each partition is then folded in request order, in which copies follow each other.
    keyed = commands.withColumn("received_at", F.unix_micros("received_at"))
    ordered = keyed.repartition("_key").sortWithinPartitions("_key", "received_at", "request_id")
    folded = ordered.mapInArrow(lambda batches: _fold_partition(batches, sequential, copies), FOLDED_SCHEMA)
    return folded.withColumns({"received_at": F.timestamp_micros("received_at"), "deadline": F.col("deadline").cast("timestamp")})


def _json_literal(c):
    """A value as JSON text (null included)."""
    wrapped = F.to_json(F.struct(c.alias("x")), {"ignoreNullFields": "false"})
    return F.regexp_extract(wrapped, r'^\{"x":(.*)\}$', 1)


def submitted_fields(fields: Column) -> Column:
    """JSON object of the submitted task fields, with values from the columns of the same names."""
    values = {name: F.col(name) for name in ("title", "description", "priority", "status", "position")}
    values["deadline"] = F.date_format("deadline", "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")
    texts = F.create_map(*[x for name, value in values.items() for x in (F.lit(name), _json_literal(value))])
    known = F.filter(fields, lambda name: name.isin(*values))
    return F.concat(F.lit("{"), F.array_join(F.transform(
        known, lambda name: F.concat(F.lit('"'), name, F.lit('": '), texts[name])), ", "), F.lit("}"))


def derive_task_history(judged: DataFrame, history: DataFrame) -> DataFrame:
    """History rows of accepted commands: hand-overs hold from and to
    assignee, status, stage and the reason sent; updates hold the submitted
    fields.  Ids follow those of ``history``."""
    ok = judged.where(F.col("code") == 200)
    handover = ok.where(F.col("kind") == "workflow").select(
        F.col("request_id").alias("id"), "task_id", F.col("actor_id").alias("user_id"),
        F.to_json(F.struct(F.col("from_assignee").alias("fromAssigneeId"), F.col("assignee_id").alias("toAssigneeId"),
                           "status", F.col("current_stage").alias("stage"), "reason"),
                  {"ignoreNullFields": "false"}).alias("changes"),
        F.col("received_at").alias("created_at"),
        # Only a return leaves its reason on the task; other hand-overs clear it.
        F.when(F.col("return_reason").isNotNull(), "returned").otherwise("transferred").alias("action"))
    upd = ok.where(F.col("kind") == "patch")
    updated = upd.select(F.col("request_id").alias("id"), "task_id", F.col("actor_id").alias("user_id"),
                         F.lit("updated").alias("action"), submitted_fields(F.col("fields")).alias("changes"), F.col("received_at").alias("created_at"))
    base = history.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_base"))
    return (updated.unionByName(handover).crossJoin(F.broadcast(base))
            .withColumn("id", F.col("_base") + F.col("id")).drop("_base"))


def notified_by_commands(judged: DataFrame) -> DataFrame:
    """Whom accepted commands concern: whoever a hand-over or close names, the
    creator on close, the assignee on deadline edits; ``place`` tells the two
    people of one request apart."""
    ok = judged.where(F.col("code") == 200)
    wf = ok.where(F.col("kind") == "workflow")
    returned = F.col("return_reason").isNotNull() & (F.col("return_count") > 0)
    to_target = wf.where(F.col("target_id").isNotNull()).select(
        "request_id", "task_id", F.col("target_id").alias("user_id"),
        F.when(returned, "returned").otherwise("assigned").alias("type"),
        F.when(returned, F.format_string(MESSAGES["returned"], F.col("return_reason")))
        .otherwise(F.format_string(MESSAGES["handed_over"], F.col("task_title"))).alias("message"),
        F.col("received_at").alias("created_at"), "actor_id")
    closed = wf.where(F.col("status") == CLOSED).select(
        "request_id", "task_id", F.col("creator_id").alias("user_id"), F.lit("completed").alias("type"),
        F.format_string(MESSAGES["closed"], F.col("task_title")).alias("message"),
        F.col("received_at").alias("created_at"), "actor_id")
    dl = ok.where((F.col("kind") == "patch") & F.array_contains(F.col("fields"), "deadline")).select(
        "request_id", "task_id", F.col("assignee_id").alias("user_id"), F.lit("deadline").alias("type"),
        F.when(F.col("deadline_set"), F.format_string(MESSAGES["deadline_set"], F.col("task_title")))
        .otherwise(F.format_string(MESSAGES["deadline_cleared"], F.col("task_title"))).alias("message"),
        F.col("received_at").alias("created_at"), "actor_id")
    return to_target.unionByName(dl).withColumn("place", F.lit(0)).unionByName(closed.withColumn("place", F.lit(1)))


def derive_notifications(judged: DataFrame) -> DataFrame:
    """Notifications of accepted commands, never to the actor."""
    found = notified_by_commands(judged)
    return found.where(F.col("user_id").isNotNull() & (F.col("user_id") != F.col("actor_id"))).drop("actor_id", "place")


def task_versions(judged: DataFrame, tasks: DataFrame) -> DataFrame:
    """The tasks table after the last accepted command of each task."""
    ok = judged.where(F.col("code") == 200)
    last = (ok.groupBy("task_id").agg(F.max_by(F.struct(*[c for c in (
        "assignee_id", "status", "current_stage", "return_reason", "return_count", "version", "title",
        "description", "priority", "deadline", "position")], F.col("received_at").alias("updated_at")),
        F.struct("received_at", "request_id")).alias("_s")))
    j = tasks.join(last.withColumnRenamed("task_id", "id"), "id", "left")
    cols = []
    for c in tasks.columns:
        if c in ("assignee_id", "return_reason", "deadline"):
            cols.append(F.when(F.col("_s").isNotNull(), F.col("_s." + c)).otherwise(F.col(c)).alias(c))
        elif c in ("status", "current_stage", "return_count", "version", "title", "description", "priority",
                   "position", "updated_at"):
            cols.append(F.coalesce(F.col("_s." + c), F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return j.select(*cols)
