"""Dashboard tiles kept up to date while hand-overs and edits of tasks stream in.

A command that changes a task takes it out of the groups that it was counted in and adds it to its new ones.  So a batch
costs as much as it changes, not as much as there are tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worklens.operators import workflow as W
from worklens.operators.reports import group_tiles, tiles_of_users
from worklens.streaming.task_commands import add_commands
from worklens.streaming.totals import keep_totals


def stream_dashboard(spark: SparkSession, requests: DataFrame, tasks: DataFrame, users: DataFrame, as_of, output: str,
                     checkpoint: str) -> DataFrame:
    """Apply the commands that the stream holds now and return every user's tiles.

    ``requests`` is a stream of the log, ``tasks`` and ``users`` are the snapshot that it continues; deadlines are compared
    with ``as_of``, which must stay the same.  A later call with the same ``output`` and ``checkpoint`` goes on where this
    one stopped.  Late requests and copies are treated as in the batch replay, whatever the order of the log's files.
    """

    def changes(batch: DataFrame, number: int) -> DataFrame:
        """Each touched task as it was counted so far, with weight -1, and as it is now, with weight 1."""
        commands = add_commands(batch, number, tasks, users, f"{output}/commands")
        touched = tasks.join(commands.select(F.col("task_id").alias("id")).distinct(), "id", "left_semi")
        before, after = (W.task_versions(W.fold_tasks(known, copies=True), touched)
                         for known in (commands.where(F.col("batch") < number), commands))
        both = before.withColumn("weight", F.lit(-1)).unionByName(after.withColumn("weight", F.lit(1)))
        return group_tiles(both, as_of, "weight")

    tiles = keep_totals(requests, group_tiles(tasks, as_of), ["scope_kind", "scope_key"], changes, f"{output}/totals", checkpoint)
    return tiles_of_users(users, tiles)
