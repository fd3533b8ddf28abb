"""Streams over the request log end with what the batch jobs compute, whatever the order of the log's files."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from worklens.operators import  workflow
from worklens.plans import workflow as jobs
from worklens.plans.defaults import AS_OF, workspace
from worklens.sources.workspace import table_path
from worklens.streaming import dashboard, task_commands
from worklens.streaming.request_volume import log_stream, not_counted, request_volume, stream_request_volume


@pytest.fixture
def shuffled_log(spark, scratch_dir):
    """Writes parts of the log, cut and ordered by chance, with some rows in two parts."""
    log = workspace(spark, data_dir()).api_requests
    part = F.pmod(F.xxhash64("request_id"), F.lit(4))

    def write(*parts):
        for number in parts:
            log.where((part == number) | ((part == (number + 1) % 4) & (F.col("request_id") % 10 == 0))).coalesce(1).write.parquet(
                f"{scratch_dir}/log/part={number}")

    return f"{scratch_dir}/log", write


def test_commands_judged_in_two_runs_equal_the_batch_replay(spark, scratch_dir, shuffled_log):
    ws = workspace(spark, data_dir())
    folder, write = shuffled_log
    for parts in ((2, 0), (3, 1)):
        write(*parts)
        found = task_commands.replay_stream(spark, log_stream(spark, folder).drop("part"), ws.tasks, ws.users,
                                            f"{scratch_dir}/judged", f"{scratch_dir}/checkpoint")
    wanted = workflow.judge_task_commands(ws.api_requests, ws.tasks, ws.users)
    assert wanted.where("code = 200").count() > 20
    assert found.select(wanted.columns).exceptAll(wanted).isEmpty() and found.count() == wanted.count()


def test_streamed_job_writes_the_same_tables(spark, scratch_dir):
    jobs.replay_task_commands(spark, data_dir(), f"{scratch_dir}/batch")
    jobs.stream_task_commands(spark, data_dir(), f"{scratch_dir}/stream")
    for name in ("tasks", "task_history", "notifications"):
        batch, stream = (spark.read.parquet(table_path(f"{scratch_dir}/{way}", name)) for way in ("batch", "stream"))
        assert batch.exceptAll(stream).isEmpty() and batch.count() == stream.count()
        assert not batch.exceptAll(workspace(spark, data_dir()).table(name)).isEmpty()


def test_one_hand_over_a_task_is_applied(spark, scratch_dir):
    judged = jobs.apply_workflow_steps(spark, data_dir(), f"{scratch_dir}/new")
    known = judged.where("task_id IS NOT NULL")
    assert known.count() == known.select("task_id").distinct().count()
    before, after = workspace(spark, data_dir()).tasks, spark.read.parquet(table_path(f"{scratch_dir}/new", "tasks"))
    moved = after.select("id", "version").exceptAll(before.select("id", "version"))
    assert sorted(moved.select("id").collect()) == sorted(judged.where("code = 200").select("task_id").collect())


def test_requests_of_any_age_are_counted_once(spark, scratch_dir, shuffled_log):
    """Each part spans the whole log, and neighbours share rows."""
    folder, write = shuffled_log
    for parts in ((2, 0), (3, 1), ()):
        write(*parts)
        found = stream_request_volume(spark, folder, f"{scratch_dir}/volume", f"{scratch_dir}/checkpoint")
        assert sorted(found.collect()) == sorted(request_volume(spark.read.parquet(folder)).collect())


def test_known_requests_are_not_sent_to_every_task(spark, capsys):
    few = spark.range(10).withColumnRenamed("id", "request_id")
    not_counted(few, few.where("request_id < 4")).explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert not_counted(few, few.where("request_id < 4")).count() == 6


def test_files_of_counted_requests_do_not_grow_with_days(spark, scratch_dir, shuffled_log):
    folder, write = shuffled_log
    write(0, 1)
    stream_request_volume(spark, folder, f"{scratch_dir}/volume", f"{scratch_dir}/checkpoint")
    seen = spark.read.parquet(f"{scratch_dir}/volume/seen")
    assert len(seen.inputFiles()) <= int(spark.conf.get("spark.sql.shuffle.partitions")) < seen.select("day").distinct().count()


def _batches(spark, folder):
    return spark.read.parquet(folder).select("batch").distinct().count()


def test_small_files_are_judged_together(spark, scratch_dir, shuffled_log):
    ws = workspace(spark, data_dir())
    folder, write = shuffled_log
    write(0, 1, 2)
    task_commands.replay_stream(spark, log_stream(spark, folder).drop("part"), ws.tasks, ws.users, f"{scratch_dir}/judged", f"{scratch_dir}/1")
    assert _batches(spark, f"{scratch_dir}/judged/judged") == 1


def test_kept_commands_leave_out_the_records_of_their_tasks(spark, scratch_dir, shuffled_log):
    """Else every batch would write, read and move the tasks' texts again with each command."""
    ws = workspace(spark, data_dir())
    folder, write = shuffled_log
    write(0)
    task_commands.replay_stream(spark, log_stream(spark, folder).drop("part"), ws.tasks, ws.users, f"{scratch_dir}/judged", f"{scratch_dir}/3")
    kept = spark.read.parquet(f"{scratch_dir}/judged/commands")
    assert not kept.isEmpty() and not [name for name in kept.columns if name.startswith("s_")]


def test_small_files_change_the_tiles_together(spark, scratch_dir, shuffled_log):
    ws = workspace(spark, data_dir())
    folder, write = shuffled_log
    write(0, 1, 2)
    dashboard.stream_dashboard(spark, log_stream(spark, folder).drop("part"), ws.tasks, ws.users, AS_OF, f"{scratch_dir}/tiles", f"{scratch_dir}/2")
    assert _batches(spark, f"{scratch_dir}/tiles/totals") == 1
