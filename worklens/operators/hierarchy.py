"""Task trees: descendants of chosen roots, the top and depth of every task, and files under subtrees.

Parent links form a forest that may contain cycles.  Each round doubles the distance that a pointer spans, so a chain of
100,000 tasks takes 17 rounds and not one for each level.  Every round is written, so a lost executor only repeats the
round it was in.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worklens.sources.snapshot import scratch_root


def _written(frame: DataFrame) -> DataFrame:
    """``frame`` as a table in the shared folder.

    A checkpoint would hand on what the optimizer has inferred of each column, which doubles with every round.
    """
    path = scratch_root(frame.sparkSession)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _nearest_stops(tasks: DataFrame, stops: DataFrame) -> DataFrame:
    """(task_id, stop_id, depth): the first task of ``stops`` on the way up from each task, the task itself included.

    Tasks whose chain ends or runs in a circle without meeting one are left out.  Only pointers that have not arrived
    take part in the next round.  Where a round brings none to its end, all that are left run in circles: depths have no
    gaps, so a deeper task would need others that arrive now.
    """
    ids = tasks.select(F.col("id").alias("_known"))
    stops = stops.toDF("stop_id").distinct()
    start = (tasks.select(F.col("id").alias("task_id"), "parent_task_id")
             .join(stops, F.col("task_id") == F.col("stop_id"), "left")
             .join(ids, F.col("parent_task_id") == F.col("_known"), "left"))
    arrived = F.col("stop_id").isNotNull() | F.col("_known").isNull()
    start = _written(start.select(
        "task_id", F.when(arrived, F.col("stop_id")).otherwise(F.col("_known")).alias("up"),
        F.when(arrived, 0).otherwise(1).alias("depth"), arrived.alias("arrived")))
    settled, moving = [start.where("arrived")], start.where("NOT arrived")
    while True:
        known = reduce(DataFrame.unionByName, settled, moving).select(
            F.col("task_id").alias("up"), F.col("up").alias("next"), F.col("depth").alias("further"), F.col("arrived").alias("there"))
        moved = _written(moving.join(known, "up").select(
            "task_id", F.col("next").alias("up"), (F.col("depth") + F.col("further")).alias("depth"), F.col("there").alias("arrived")))
        if moved.where("arrived").isEmpty():
            break
        settled.append(moved.where("arrived"))
        moving = moved.where("NOT arrived")
    return (reduce(DataFrame.unionByName, settled).where(F.col("up").isNotNull())
            .select("task_id", F.col("up").alias("stop_id"), F.col("depth").cast("int").alias("depth")))


def _chains(links: DataFrame) -> DataFrame:
    """(root_id, task_id, depth) for each task of ``links`` (task_id, up, depth) and each one above it, by least depth.

    After k rounds all pairs up to 2^k links apart are known, and ``jumps`` spans exactly as many.  A round without new
    pairs is the last, also in circles.
    """
    pairs, jumps = links.select(F.col("up").alias("root_id"), "task_id", "depth"), links
    found = [pairs]
    while True:
        known = reduce(DataFrame.unionByName, found)
        above = known.select("root_id", F.col("task_id").alias("up"), F.col("depth").alias("further"))
        new = _written(
            jumps.join(above, "up").select("root_id", "task_id", (F.col("depth") + F.col("further")).alias("depth"))
            .groupBy("root_id", "task_id").agg(F.min("depth").alias("depth"))
            .join(known, ["root_id", "task_id"], "left_anti"))
        if new.isEmpty():
            return known
        found.append(new)
        on = jumps.select(F.col("task_id").alias("up"), F.col("up").alias("next"), F.col("depth").alias("further"))
        jumps = _written(jumps.join(on, "up").select(
            "task_id", F.col("next").alias("up"), (F.col("depth") + F.col("further")).alias("depth")))


def task_descendants(tasks: DataFrame, roots: DataFrame) -> DataFrame:
    """(root_id, task_id, depth) for every task below each root, roots included at depth 0.

    ``roots`` has a ``root_id`` column; ids that are not tasks are ignored.  Each task looks up its nearest root, and only
    the roots themselves are linked with all those above them, so the work grows with the tasks and the result.
    """
    nearest = _written(_nearest_stops(tasks, roots.select("root_id")))
    parents = tasks.select(F.col("id").alias("task_id"), F.col("parent_task_id").alias("parent"))
    links = (nearest.where("task_id = stop_id").select("task_id").join(parents, "task_id")
             .join(nearest.select(F.col("task_id").alias("parent"), F.col("stop_id").alias("up"), "depth"), "parent")
             .where(F.col("up") != F.col("task_id")).select("task_id", "up", (F.col("depth") + 1).alias("depth")))
    above = _chains(_written(links)).where("root_id <> task_id").select(
        "root_id", F.col("task_id").alias("stop_id"), F.col("depth").alias("further"))
    own = nearest.select(F.col("stop_id").alias("root_id"), "task_id", "depth")
    return own.unionByName(nearest.join(above, "stop_id").select(
        "root_id", "task_id", (F.col("depth") + F.col("further")).alias("depth")))


def task_forest_levels(tasks: DataFrame) -> DataFrame:
    """For every task: the top of its parent chain and its depth below it.
    A parent id that is not a task ends the chain.  Tasks whose chain never
    ends (a cycle, or a path into one) get ``in_cycle`` and no top."""
    ids = tasks.select(F.col("id").alias("_pid"))
    tops = tasks.join(ids, tasks["parent_task_id"] == ids["_pid"], "left_anti").select("id")
    levels = _nearest_stops(tasks, tops).withColumnRenamed("stop_id", "top_id")
    return (tasks.select(F.col("id").alias("task_id")).join(levels, "task_id", "left")
            .select("task_id", "top_id", "depth", F.col("top_id").isNull().alias("in_cycle")))


def subtree_attachments(tasks: DataFrame, attachments: DataFrame, roots: DataFrame) -> DataFrame:
    """Stored names of every file under each root's subtree."""
    under = task_descendants(tasks, roots).select("root_id", "task_id")
    files = attachments.select("task_id", F.col("id").alias("attachment_id"), "stored_name")
    return under.join(files, "task_id").select("root_id", "attachment_id", "stored_name")
