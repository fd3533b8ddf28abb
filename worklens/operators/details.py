"""Task detail views: header, comments, files, history, subtasks,
checklists and activity counts, each for all tasks a principal sees."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from worklens.functions.columns import hours_between, json_string, json_value
from worklens.functions.frames import rank_within
from worklens.operators.access import Principal, scope_tasks


def _scoped_ids(tasks: DataFrame, who: Principal) -> DataFrame:
    return scope_tasks(tasks, who).select(F.col("id").alias("task_id"))


def task_headers(tasks: DataFrame, users: DataFrame, who: Principal) -> DataFrame:
    """Stage, return reason and count, stage start, creator and assignee names."""
    creators = users.select(F.col("id").alias("creator_id"), F.col("full_name").alias("creator"))
    assignees = users.select(F.col("id").alias("assignee_id"), F.col("full_name").alias("assignee"))
    return (scope_tasks(tasks, who).join(creators, "creator_id").join(assignees, "assignee_id", "left")
            .select(F.col("id").alias("task_id"), "current_stage", "return_reason", "return_count",
                    "stage_started_at", "creator", "assignee"))


def comment_threads(tasks: DataFrame, comments: DataFrame, users: DataFrame, who: Principal) -> DataFrame:
    """Comments of scoped tasks with author name and initials, oldest first."""
    c = (comments.dropDuplicates(["id"]).join(_scoped_ids(tasks, who), "task_id", "left_semi")
         .join(users.select(F.col("id").alias("author_id"), F.col("full_name").alias("author"),
                            F.col("initials").alias("author_initials")), "author_id"))
    c = c.select(F.col("id").alias("comment_id"), "task_id", "author", "author_initials", "body", "created_at")
    return rank_within(c, ["task_id"], [F.col("created_at").asc(), F.col("comment_id").asc()])


def task_attachment_list(tasks: DataFrame, attachments: DataFrame, who: Principal) -> DataFrame:
    """File metadata of scoped tasks, oldest first, size in KiB rounded up."""
    a = attachments.join(_scoped_ids(tasks, who), "task_id", "left_semi").select(
        F.col("id").alias("attachment_id"), "task_id", "original_name", "mime_type",
        F.ceil(F.col("size_bytes") / F.lit(1024)).cast("long").alias("size_kib"), "created_at")
    return rank_within(a, ["task_id"], [F.col("created_at").asc(), F.col("attachment_id").asc()])


def task_timeline(tasks: DataFrame, history: DataFrame, users: DataFrame, who: Principal) -> DataFrame:
    """History of scoped tasks with optional author name, newest first."""
    h = (history.dropDuplicates(["id"]).join(_scoped_ids(tasks, who), "task_id", "left_semi")
         .join(users.select(F.col("id").alias("user_id"), F.col("full_name").alias("author")), "user_id", "left"))
    h = h.select(F.col("id").alias("history_id"), "task_id", "action", "author", "changes", "created_at")
    return rank_within(h, ["task_id"], [F.col("created_at").desc(), F.col("history_id").desc()])


def stage_dwell_times(history: DataFrame) -> DataFrame:
    """How long each hand-over held its task before the next one; open-ended for the last.

    The stage is null where the entry's changes name none or are no JSON.
    """
    moves = history.where(F.col("action").isin("transferred", "returned")).dropDuplicates(["id"]).select(
        F.col("id").alias("history_id"), "task_id", json_string(json_value(F.col("changes")), "stage").alias("stage"),
        F.col("created_at").alias("entered_at"))
    following = Window.partitionBy("task_id").orderBy("entered_at", "history_id")
    return (moves.withColumn("left_at", F.lead("entered_at").over(following))
            .withColumn("hours", hours_between(F.col("entered_at"), F.col("left_at"))))


def subtasks(tasks: DataFrame, who: Principal) -> DataFrame:
    """Direct children of scoped tasks, by position then id (children are
    not scope-checked)."""
    parents = _scoped_ids(tasks, who).withColumnRenamed("task_id", "parent_id")
    children = tasks.where(F.col("parent_task_id").isNotNull()).select(
        F.col("parent_task_id").alias("parent_id"), F.col("id").alias("child_id"), "title", "status", "position")
    s = children.join(parents, "parent_id", "left_semi")
    return rank_within(s, ["parent_id"], [F.col("position").asc(), F.col("child_id").asc()]).drop("position")


def checklist_progress(tasks: DataFrame, items: DataFrame, who: Principal) -> DataFrame:
    """Checklist items of scoped tasks in order, with done and total per task."""
    from pyspark.sql import Window

    i = items.join(_scoped_ids(tasks, who), "task_id", "left_semi").select(
        F.col("id").alias("item_id"), "task_id", "title", "completed", "position")
    per_task = Window.partitionBy("task_id")
    i = rank_within(i, ["task_id"], [F.col("position").asc(), F.col("item_id").asc()])
    return i.select("item_id", "task_id", "title", "completed", "rank",
                    F.count_if(F.col("completed")).over(per_task).cast("long").alias("done"),
                    F.count(F.lit(1)).over(per_task).cast("long").alias("total"))


def task_activity_counts(tasks: DataFrame, comments: DataFrame, attachments: DataFrame) -> DataFrame:
    """Comments (distinct ids) and files per task, zero when none."""
    c = comments.groupBy("task_id").agg(F.count_distinct("id").alias("comments"))
    f = attachments.groupBy("task_id").agg(F.count(F.lit(1)).alias("files"))
    return (tasks.select(F.col("id").alias("task_id")).join(c, "task_id", "left").join(f, "task_id", "left")
            .select("task_id", F.coalesce("comments", F.lit(0)).cast("long").alias("comments"),
                    F.coalesce("files", F.lit(0)).cast("long").alias("files")))


def task_details(tasks: DataFrame, users: DataFrame, comments: DataFrame, attachments: DataFrame,
                 history: DataFrame, items: DataFrame, who: Principal) -> DataFrame:
    """One nested record per scoped task: the header plus arrays of comments,
    files, history, checklist items and subtasks (empty when none).

    Each child table is grouped by task first and joined afterwards, so every
    join is one-to-one on the task id.
    """
    head = task_headers(tasks, users, who)

    def nest(df: DataFrame, key: str, name: str, fields: list[str]) -> DataFrame:
        return (df.groupBy(F.col(key).alias("task_id"))
                .agg(F.sort_array(F.collect_list(F.struct("rank", *fields))).alias(name)))

    parts = [
        nest(comment_threads(tasks, comments, users, who), "task_id", "comments",
             ["comment_id", "author", "author_initials", "body", "created_at"]),
        nest(task_attachment_list(tasks, attachments, who), "task_id", "files",
             ["attachment_id", "original_name", "mime_type", "size_kib", "created_at"]),
        nest(task_timeline(tasks, history, users, who), "task_id", "history",
             ["history_id", "action", "author", "changes", "created_at"]),
        nest(checklist_progress(tasks, items, who), "task_id", "checklist", ["item_id", "title", "completed"]),
        nest(subtasks(tasks, who), "parent_id", "subtasks", ["child_id", "title", "status"]),
    ]
    out = head
    for p in parts:
        out = out.join(p, "task_id", "left")
    for name, dtype in ((n, out.schema[n].dataType) for n in ("comments", "files", "history", "checklist", "subtasks")):
        out = out.withColumn(name, F.coalesce(F.col(name), F.array().cast(dtype)))
    return out
