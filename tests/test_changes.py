"""The change jobs write table versions that hold what the accepted requests ask for."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from worklens.model import MESSAGES, NEW
from worklens.operators import changes, sessions
from worklens.operators.quality import check_constraints
from worklens.plans import changes as jobs
from worklens.plans import people, quality
from worklens.plans.defaults import workspace
from worklens.sources.workspace import table_path

SENT = dt.datetime(2025, 4, 2)


def _requests(ws, *sent):
    """Made-up log rows from (request_id, actor_id, method, path, body), a minute apart."""
    rows = [(number, SENT + dt.timedelta(minutes=i), SENT, "10.0.0.1", None, actor, method, path, body)
            for i, (number, actor, method, path, body) in enumerate(sent)]
    return ws.spark.createDataFrame(rows, ws.api_requests.schema)


def _violations(ws):
    return {tuple(row) for row in check_constraints(ws).collect()}


@pytest.fixture(scope="module")
def known_violations(spark):
    return _violations(workspace(spark, data_dir()))


@pytest.mark.parametrize("job, changed", [
    (jobs.create_tasks, "tasks notifications"),
    (jobs.patch_tasks, "tasks task_history notifications"),
    (jobs.apply_comment_changes, "comments notifications"),
    (jobs.append_checklist_items, "checklist_items"),
    (jobs.ingest_attachments, "attachments"),
    (jobs.append_departments, "departments"),
    (jobs.seed_missing_departments, "departments"),
    (jobs.delete_task_subtrees, "tasks comments attachments task_history checklist_items notifications"),
    (jobs.delete_users, "users user_sessions notifications"),
    (quality.migrate_legacy_tasks, "tasks"),
])
def test_written_tables_break_no_constraint(spark, scratch_dir, known_violations, job, changed):
    ws = workspace(spark, data_dir())
    dest = f"{scratch_dir}/new"
    job(spark, data_dir(), dest).count()
    written = {name: spark.read.parquet(table_path(dest, name)) for name in changed.split()}
    for name, table in written.items():
        assert set(table.columns) == set(ws.table(name).columns)
    assert _violations(ws.replace(**written)) <= known_violations


def test_created_task_and_its_notification(spark):
    ws = workspace(spark, data_dir())
    director = ws.users.where("role = 'director' AND status = 'active'").first()["id"]
    manager = ws.users.where("role = 'manager' AND status = 'active' AND department_id IS NOT NULL").first()
    project = ws.projects.first()["id"]
    body = ('{"title": "  Проверить насос ", "priority": "Высокий", "projectId": "%s", "departmentId": "%s", '
            '"assigneeId": "%s", "deadline": "2025-05-01T00:00:00.000Z"}') % (project, manager["department_id"], manager["id"])
    judged = changes.create_tasks(_requests(ws, (7, director, "POST", "/api/tasks", body)), ws.users, ws.projects,
                                  ws.departments, ws.boards, ws.tasks, ws.notifications)
    assert [tuple(r) for r in judged.outcomes.collect()] == [(7, 201)]
    top = ws.tasks.agg(F.max("id")).first()[0]
    task = judged.tables["tasks"].where(F.col("id") > top).collect()
    assert [(t["id"], t["title"], t["status"], t["version"], t["creator_id"]) for t in task] == [
        (top + 7, "Проверить насос", NEW, 1, director)]
    note = judged.tables["notifications"].where(F.col("task_id") == top + 7).collect()
    assert [(n["user_id"], n["type"], n["message"]) for n in note] == [
        (manager["id"], "assigned", MESSAGES["task_created"] % "Проверить насос")]


def test_first_of_two_updates_to_one_version_is_applied(spark):
    ws = workspace(spark, data_dir())
    director = ws.users.where("role = 'director' AND status = 'active'").first()["id"]
    task = ws.tasks.where(F.col("assignee_id").isNotNull() & (F.col("assignee_id") != director) & F.col("deadline").isNotNull()).first()
    path = f"/api/tasks/{task['id']}"
    requests = _requests(
        ws, (5, director, "PATCH", path, '{"version": %d, "title": "Новый \\"щит\\"", "deadline": null}' % task["version"]),
        (4, director, "PATCH", path, '{"version": %d, "title": "Поздно"}' % task["version"]))
    judged = changes.patch_tasks(requests, ws.tasks, ws.users, ws.task_history, ws.notifications)
    new = judged.tables["tasks"].where(F.col("id") == task["id"]).first()
    assert (new["title"], new["deadline"], new["version"], new["description"]) == (
        'Новый "щит"', None, task["version"] + 1, task["description"])
    assert judged.tables["tasks"].count() == ws.tasks.count()
    entries = judged.tables["task_history"].exceptAll(ws.task_history).collect()
    assert [(e["action"], e["changes"]) for e in entries] == [("updated", '{"title": "Новый \\"щит\\"", "deadline": null}')]
    notes = judged.tables["notifications"].exceptAll(ws.notifications).collect()
    assert [(n["user_id"], n["message"]) for n in notes] == [(task["assignee_id"], MESSAGES["deadline_cleared"] % task["title"])]


def test_comment_reaches_assignee_and_creator_but_not_its_author(spark):
    ws = workspace(spark, data_dir())
    director = ws.users.where("role = 'director' AND status = 'active'").first()["id"]
    task = ws.tasks.where(F.col("assignee_id").isNotNull()).first()
    requests = _requests(ws, (9, director, "POST", f"/api/tasks/{task['id']}/comments", '{"body": " Готово "}'))
    judged = changes.apply_comment_changes(requests, ws.comments, ws.tasks, ws.users, ws.notifications)
    notes = judged.tables["notifications"].exceptAll(ws.notifications).collect()
    assert {n["user_id"] for n in notes} == {task["assignee_id"], task["creator_id"]} - {director}
    assert len({n["id"] for n in notes}) == len(notes)


def test_file_names_are_cut_by_utf16_units(spark):
    names = {"отчёт 1.pdf": "отч_т_1.pdf", "a" * 179 + "😀b": "a" * 179 + "_", "😀" * 100: "_" * 90}
    found = spark.createDataFrame([(name,) for name in names], "name string").select("name", changes.safe_file_name(F.col("name")))
    assert dict(tuple(row) for row in found.collect()) == names


def test_session_job_keeps_the_live_sessions(spark):
    ws = workspace(spark, data_dir())
    last = ws.api_requests.agg(F.max("received_at")).first()[0]
    known = sessions.maintain_sessions(ws.api_requests, ws.user_sessions, ws.users, ws.departments)
    live = known.where(F.col("revoked_at").isNull() & (F.col("expires_at") > F.lit(last))).select("id")
    assert known.count() > ws.user_sessions.count()
    assert sorted(people.maintain_sessions(spark, data_dir()).select("id").collect()) == sorted(live.collect())
