"""Hand-overs and edits of tasks, judged as they arrive.

The state of a task is the commands sent for it so far; every micro-batch adds those that it brings to files, and the task's
record in the snapshot joins them only when they are judged.  The log holds requests days after they were received, and a late one can change what
later ones were allowed to do.  So all commands of the tasks that a batch touches are judged again, in the order in which
they were received, and the last judgement of each counts.  At any time the results equal those of the batch replay over
the log read so far, whatever the order of its files, and copies of a request change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worklens.operators import workflow as W
from worklens.streaming.latest import last_judged, write_judged


def add_commands(batch: DataFrame, number: int, tasks: DataFrame, users: DataFrame, folder: str) -> DataFrame:
    """Add a micro-batch's commands to those in ``folder``; returns all commands so far of the tasks that it touches.

    Copies of a request are left in; ``batch`` tells when each came.
    """
    spark, commands = tasks.sparkSession, W.sent_commands(batch, users, distinct=False)
    commands.write.mode("overwrite").parquet(f"{folder}/batch={number}")
    known = spark.read.schema(f"{commands.schema.toDDL()}, batch int").parquet(folder).where(F.col("batch") <= number)
    touched = known.where(F.col("batch") == number).select("_key").distinct()
    return W.with_tasks(known.join(touched, "_key", "left_semi") if number else known, tasks)


def replay_stream(spark: SparkSession, requests: DataFrame, tasks: DataFrame, users: DataFrame, output: str, checkpoint: str) -> DataFrame:
    """Judge what the stream holds now and return the last judgement of every command so far.

    ``requests`` is a stream of the log, ``tasks`` and ``users`` are the snapshot that it continues.  A later call with
    the same ``output`` and ``checkpoint`` goes on where this one stopped.
    """

    def judge(batch: DataFrame, number: int) -> DataFrame:
        return W.fold_tasks(add_commands(batch, number, tasks, users, f"{output}/commands"), copies=True)

    write_judged(requests, f"{output}/judged", checkpoint, judge).awaitTermination()
    return last_judged(spark, f"{output}/judged", W.COMMAND_SCHEMA)
