"""How work moved, rebuilt from the history of tasks: cumulative flow, the
routes through the approval stages, and who did the finished work."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from worklens.functions.columns import json_string
from worklens.model import FINISHED, MGR_REVIEW, NEW, STATUSES


def _entries(history: DataFrame) -> DataFrame:
    """Distinct history entries with their changes parsed."""
    return history.dropDuplicates(["id"]).withColumn("v", F.try_parse_json("changes"))


def _is_finished(status: Column) -> Column:
    return status.isin(*FINISHED)


def status_flow_by_day(tasks: DataFrame, history: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Tasks in each status at the end of every UTC day from ``start`` to ``end``.

    Every change of status takes a task out of one sum and adds it to another on the day it happened, and the sums run
    on from day to day, so no task is repeated for each day.
    """
    created = tasks.select(F.col("id").alias("task_id"), F.col("created_at").alias("born"))
    entries = _entries(history).select("task_id", "id", F.col("created_at").alias("at"), json_string(F.col("v"), "status").alias("status"))
    known = entries.where("status IS NOT NULL").join(created, "task_id")
    first = created.select("task_id", F.lit(None).cast("long").alias("id"), F.lit(None).cast("timestamp").alias("at"),
                           F.lit(NEW).alias("status"), "born")
    # A task has the status of an entry dated before its creation from its creation on.
    order = Window.partitionBy("task_id").orderBy(F.col("at").asc_nulls_first(), "id")
    day = F.to_date(F.greatest("born", "at"))
    moves = first.unionByName(known).select("status", day.alias("day"), F.lead(day).over(order).alias("left"))
    change = F.explode(F.array(F.struct(F.col("day"), F.lit(1).alias("change")), F.struct(F.col("left").alias("day"), F.lit(-1).alias("change"))))
    changes = (moves.where(F.col("status").isin(*STATUSES)).select("status", change.alias("moved"))
               .where(F.col("moved.day") <= F.lit(end))
               .groupBy("status", F.greatest("moved.day", F.lit(start)).alias("day")).agg(F.sum("moved.change").alias("change")))
    calendar = tasks.sparkSession.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day")).select(
        "day", F.explode(F.array(*map(F.lit, STATUSES))).alias("status"))
    # A few rows a day, whatever the number of tasks.
    so_far = Window.partitionBy("status").orderBy("day")
    return calendar.join(changes, ["day", "status"], "left").select(
        "day", "status", F.sum(F.coalesce("change", F.lit(0))).over(so_far).cast("long").alias("tasks"))


def workflow_paths(tasks: DataFrame, history: DataFrame) -> DataFrame:
    """Routes through the approval stages, with the tasks that took each and the mean days of finished ones."""
    entries = _entries(history.where(F.col("action").isin("transferred", "returned")))
    stages = entries.select("task_id", "created_at", "id", json_string(F.col("v"), "stage").alias("stage")).where("stage IS NOT NULL")
    order = Window.partitionBy("task_id").orderBy("created_at", "id")
    moves = stages.withColumn("before", F.lag("stage").over(order)).where("before IS NULL OR before <> stage")
    taken = moves.groupBy(F.col("task_id").alias("id")).agg(F.sort_array(F.collect_list(F.struct("created_at", "id", "stage"))).alias("moves"))
    path = F.coalesce(F.array_join(F.transform("moves", lambda move: move.stage), " > "), F.lit(""))
    days = (F.unix_micros("updated_at") - F.unix_micros("created_at")) / F.lit(86_400_000_000)
    finished = _is_finished(F.col("status"))
    return tasks.select("id", "status", "created_at", "updated_at").join(taken, "id", "left").groupBy(path.alias("path")).agg(
        F.count(F.lit(1)).alias("tasks"), F.count_if(finished).alias("finished"), F.avg(F.when(finished, days)).alias("average_days"))


def finished_work_credit(tasks: DataFrame, history: DataFrame) -> DataFrame:
    """Finished tasks by the user who last handed them in for review, since approval clears the assignee."""
    entries = _entries(history.where("action = 'transferred'")).where(json_string(F.col("v"), "status") == MGR_REVIEW)
    last = entries.groupBy(F.col("task_id").alias("id")).agg(F.max(F.struct("created_at", "id", "user_id")).alias("last"))
    finished = tasks.where(_is_finished(F.col("status"))).select("id", "updated_at", "deadline", "return_count")
    return finished.join(last, "id", "left").groupBy(F.col("last.user_id").alias("user_id")).agg(
        F.count(F.lit(1)).alias("finished"), F.count_if(F.col("updated_at") > F.col("deadline")).alias("late"),
        F.count_if(F.col("return_count") > 0).alias("returned"))
