"""The task board: list, columns, facets, filters, deadline flags and the
calendar, all computed for one principal on the cluster instead of in a
browser."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from worklens.functions.columns import is_open, ts
from worklens.functions.frames import global_rank, rank_within
from worklens.model import STATUSES
from worklens.operators.access import Principal, scope_tasks, task_scope, task_scope_keys, with_scope_key

# Board order of tasks: position, then newest first, then id.
def list_order() -> list:
    return [F.col("position").asc(), F.col("created_at").desc(), F.col("task_id").asc()]


def comment_counts(comments: DataFrame) -> DataFrame:
    """Distinct comment ids per task (copies of a comment count once)."""
    return comments.groupBy("task_id").agg(F.count_distinct("id").alias("comment_count"))


def file_counts(attachments: DataFrame) -> DataFrame:
    return attachments.groupBy("task_id").agg(F.count(F.lit(1)).alias("file_count"))


def board_cards(tasks: DataFrame, projects: DataFrame, departments: DataFrame, users: DataFrame,
                comments: DataFrame, attachments: DataFrame, who: Principal, status: str | None = None,
                project_id: str | None = None, department_id: str | None = None,
                assignee_id: str | None = None) -> DataFrame:
    """Scoped, filtered tasks with names and activity counts (unranked).

    Keeps ``description``, ``position`` and ``created_at`` for filtering and
    ordering downstream.
    """
    if who.role == "admin":
        raise PermissionError("administrators have no task board")
    t = tasks.where(task_scope(who))
    for col, value in (("status", status), ("project_id", project_id), ("department_id", department_id),
                       ("assignee_id", assignee_id)):
        if value is not None:
            t = t.where(F.col(col) == F.lit(value))
    t = t.select(F.col("id").alias("task_id"), "title", "description", "status", "priority", "project_id",
                 "department_id", "assignee_id", "deadline", "position", "created_at")
    p = projects.select(F.col("id").alias("project_id"), F.col("name").alias("project"))
    d = departments.select(F.col("id").alias("department_id"), F.col("name").alias("department"))
    u = users.select(F.col("id").alias("assignee_id"), F.col("full_name").alias("assignee"),
                     F.col("initials").alias("assignee_initials"))
    cards = (t.join(p, "project_id").join(d, "department_id").join(u, "assignee_id", "left")
             .join(comment_counts(comments.select("task_id", "id")), "task_id", "left")
             .join(file_counts(attachments.select("task_id")), "task_id", "left"))
    return cards.withColumns({
        "comment_count": F.coalesce(F.col("comment_count"), F.lit(0)).cast("long"),
        "file_count": F.coalesce(F.col("file_count"), F.lit(0)).cast("long"),
    })


TASK_LIST_COLUMNS = ["task_id", "title", "status", "priority", "project", "department", "assignee",
                     "assignee_initials", "deadline", "comment_count", "file_count", "rank"]


def task_list(cards: DataFrame) -> DataFrame:
    """The board list in board order, with a ``rank`` column."""
    return global_rank(cards, list_order()).select(*TASK_LIST_COLUMNS)


def kanban_columns(cards: DataFrame) -> DataFrame:
    """Eight workflow columns in order with their card counts; empty ones kept."""
    spark = cards.sparkSession
    columns = spark.createDataFrame([(s, i) for i, s in enumerate(STATUSES)], "status string, status_order int")
    counts = cards.groupBy("status").agg(F.count(F.lit(1)).alias("cards"))
    return (F.broadcast(columns).join(counts, "status", "left")
            .select("status", "status_order", F.coalesce(F.col("cards"), F.lit(0)).cast("long").alias("cards")))


def board_facets(cards: DataFrame) -> DataFrame:
    """Filter values offered on the board: assignee names in first-appearance
    order, project and department names in UTF-16 order."""
    ordered = global_rank(cards.select("task_id", "position", "created_at", "assignee", "project", "department"),
                          list_order(), "_seen")
    assignees = (ordered.where(F.col("assignee").isNotNull() & (F.col("assignee") != ""))
                 .groupBy(F.col("assignee").alias("value")).agg(F.min("_seen").alias("_k"))
                 .select(F.lit("assignee").alias("facet"), "value", F.lit(None).cast("binary").alias("_k0"),
                         F.col("_k").alias("_k")))
    named = []
    for facet in ("project", "department"):
        named.append(cards.select(F.lit(facet).alias("facet"), F.col(facet).alias("value"))
                     .where(F.col("value").isNotNull()).distinct()
                     .select("facet", "value", F.encode("value", "UTF-16BE").alias("_k0"), F.lit(0).cast("long").alias("_k")))
    allf = assignees.unionByName(named[0]).unionByName(named[1])
    # Facet sizes are bounded by the number of users, projects and departments.
    ranked = rank_within(allf, ["facet"], [F.col("_k").asc(), F.col("_k0").asc()])
    return ranked.select("facet", "value", F.col("rank").cast("int"))


def deadline_flags(tasks: DataFrame, as_of) -> DataFrame:
    """Per task: overdue, due within a week, or without deadline."""
    now = ts(as_of)
    week = now + F.expr("INTERVAL 7 DAYS")
    dl = F.col("deadline")
    return tasks.select(
        F.col("id").alias("task_id"),
        F.coalesce(is_open(F.col("status")) & (dl < now), F.lit(False)).alias("overdue"),
        F.coalesce((dl >= now) & (dl <= week), F.lit(False)).alias("due_week"),
        dl.isNull().alias("no_deadline"),
    )


def board_filter(cards: DataFrame, as_of, text: str | None = None, priority: str | None = None,
                 assignee: str | None = None, project: str | None = None, department: str | None = None,
                 deadline: str | None = None) -> DataFrame:
    """Filter board cards the way the board's filter bar does (literal,
    case-insensitive text; exact names; one deadline flag)."""
    f = cards
    if text:
        hay = F.lower(F.concat_ws(" ", F.col("title"), F.col("description"), F.col("project"),
                                  F.coalesce(F.col("assignee"), F.lit(""))))
        f = f.where(hay.contains(F.lit(text.lower())))
    for col, value in (("priority", priority), ("assignee", assignee), ("project", project),
                       ("department", department)):
        if value:
            f = f.where(F.col(col) == F.lit(value))
    if deadline:
        now = ts(as_of)
        dl = F.col("deadline")
        cond = {
            "overdue": is_open(F.col("status")) & (dl < now),
            "week": (dl >= now) & (dl <= now + F.expr("INTERVAL 7 DAYS")),
            "none": dl.isNull(),
        }[deadline]
        f = f.where(F.coalesce(cond, F.lit(False)))
    return f


def calendar_window(tasks: DataFrame, users: DataFrame, who: Principal, as_of, start=None, end=None,
                    assignee_id: str | None = None) -> DataFrame:
    """Scoped tasks with a deadline in the closed range, in deadline order."""
    lo = ts(start if start is not None else as_of)
    hi = ts(end) if end is not None else ts(as_of) + F.expr("INTERVAL 31 DAYS")
    t = scope_tasks(tasks, who).where(F.col("deadline").between(lo, hi))
    if assignee_id is not None:
        t = t.where(F.col("assignee_id") == F.lit(assignee_id))
    u = users.select(F.col("id").alias("assignee_id"), F.col("full_name").alias("assignee"))
    rows = t.join(u, "assignee_id", "left").select(
        F.col("id").alias("task_id"), "title", "deadline", "status", "priority", "assignee")
    return global_rank(rows, [F.col("deadline").asc(), F.col("task_id").asc()])


def calendar_by_day(calendar: DataFrame, tz: str) -> DataFrame:
    """Calendar rows grouped by the deadline's local date in ``tz``."""
    local_day = F.to_date(F.from_utc_timestamp(F.col("deadline"), tz))
    return (calendar.groupBy(local_day.alias("day"))
            .agg(F.count(F.lit(1)).alias("tasks"),
                 F.sort_array(F.collect_list(F.struct("deadline", "task_id"))).alias("_items"))
            .select("day", "tasks", F.col("_items.task_id").alias("task_ids")))


def upcoming_deadlines(tasks: DataFrame, users: DataFrame, projects: DataFrame, departments: DataFrame,
                       k: int = 5) -> DataFrame:
    """For every non-admin user, the ``k`` earliest deadlines among open
    tasks of their board.  The top ``k`` is found once per scope group
    (everything, each department, each assignee) with a per-group limit that
    Spark applies before the shuffle; users then pick their group."""
    open_ = (tasks.where(is_open(F.col("status")) & F.col("deadline").isNotNull())
             .join(projects.select(F.col("id").alias("project_id")), "project_id", "left_semi")
             .join(departments.select(F.col("id").alias("department_id")), "department_id", "left_semi")
             .select(F.col("id").alias("task_id"), "deadline", "position", "created_at", "department_id",
                     "assignee_id"))
    keyed = task_scope_keys(open_)
    order = [F.col("deadline").asc()] + list_order()
    w = Window.partitionBy("scope_kind", "scope_key").orderBy(*order)
    top = keyed.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    people = with_scope_key(users.where(F.col("role") != "admin").select("id", "role", "department_id"))
    return (people.join(top, ["scope_kind", "scope_key"])
            .select(F.col("id").alias("user_id"), "task_id", "deadline", F.col("rank").cast("int")))
