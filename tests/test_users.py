"""Changes of accounts are judged in the order in which they were asked for."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from worklens.operators import audit
from worklens.operators.users import apply_user_changes, judge_user_changes
from worklens.plans.defaults import workspace

START = dt.datetime(2025, 4, 2)
DEPARTMENT = "10000000-0000-4000-8000-000000000001"
NOWHERE = "10000000-0000-4000-8000-00000000000f"


def account(number):
    return f"20000000-0000-4000-8000-{number:012d}"


def body(role="expert", status="active", department=DEPARTMENT, **more):
    """Made-up account fields."""
    values = {"fullName": " Иванов Иван ", "position": "Инженер", "role": role, "status": status, "initials": "ИИ",
              "departmentId": None if role == "admin" else department, **more}
    fields = ", ".join(f'"{key}": ' + ("null" if value is None else f'"{value}"') for key, value in values.items())
    return "{" + fields + "}"


@pytest.fixture(scope="module")
def known(spark):
    """Two administrators (1 and 2), a manager (3) and two experts (4 and 5), each with a session."""
    ws = workspace(spark, data_dir())
    roles = ["admin", "admin", "manager", "expert", "expert"]
    users = spark.createDataFrame(
        [(account(n), f"user{n}", "Имя", "Должность", None if role == "admin" else DEPARTMENT, role, "active", f"u{n}@example.org", None,
          "И", START, START) for n, role in enumerate(roles, 1)], ws.users.schema)
    sessions = spark.createDataFrame([(f"s{n}", account(n), START + dt.timedelta(days=9), None, START) for n in range(1, 6)],
                                     ws.user_sessions.schema)
    return users, spark.createDataFrame([(DEPARTMENT, "Отдел", 1, START)], ws.departments.schema), sessions


def asked(spark, *sent):
    """Log rows from (actor, method, path, body), a minute apart, the last one first."""
    rows = [(n, START + dt.timedelta(minutes=n), START, "10.0.0.1", None, actor and account(actor), method, path, text)
            for n, (actor, method, path, text) in enumerate(sent, 1)]
    return spark.createDataFrame(rows[::-1] + rows[:1], workspace(spark, data_dir()).api_requests.schema)


def replace(actor, number, **more):
    return actor, "PATCH", f"/api/users/{account(number)}", body(**more)


def test_each_answer(spark, known):
    users, departments, sessions = known
    new = {"username": "new.user", "password": "***"}
    sent = [
        (replace(3, 4), 403), (replace(None, 4), 401), (replace(1, 4, initials=""), 422),
        ((1, "PATCH", "/api/users/12", body()), 422), (replace(1, 99), 404), (replace(1, 4, department=NOWHERE), 422),
        (replace(1, 1, role="admin", status="vacation"), 422), (replace(1, 1, role="admin"), 200),
        (replace(1, 4, status="disabled"), 200), (replace(4, 5), 401), (replace(1, 4), 200), (replace(4, 5), 403),
        ((1, "POST", "/api/users", body(**new)), 201), ((1, "POST", "/api/users", body(**new)), 409),
        ((1, "POST", "/api/users", body(username="user3", password="***", department=NOWHERE)), 409),
        ((1, "POST", "/api/users", body(username="other", password="***", department=NOWHERE)), 422),
        ((1, "POST", f"/api/users/{account(5)}/reset-password", '{"password": "***"}'), 204),
        ((1, "POST", f"/api/users/{account(99)}/reset-password", '{"password": "***"}'), 404),
        ((1, "POST", f"/api/users/{account(5)}/reset-password", '{"password": "short"}'), 422),
        (replace(1, 5, email="u3@example.org"), 409), (replace(1, 5, email="free@example.org"), 200),
    ]
    judged = apply_user_changes(asked(spark, *[request for request, _ in sent]), users, departments, sessions)
    codes = dict(map(tuple, judged.outcomes.collect()))
    assert codes == {n: code for n, (_, code) in enumerate(sent, 1)}
    table = {row.id: row for row in judged.tables["users"].collect()}
    assert len(table) == 6 and table[account(4)].full_name == "Иванов Иван" and table[account(4)].status == "active"
    assert table[account(5)].email == "free@example.org" and table[account(3)].updated_at == START
    ended = {row.id: row.revoked_at for row in judged.tables["user_sessions"].where("revoked_at IS NOT NULL").collect()}
    assert ended == {"s4": START + dt.timedelta(minutes=9), "s5": START + dt.timedelta(minutes=17)}


def test_one_active_administrator_remains(spark, known):
    """Each request is judged by what the accepted ones before it left."""
    users, departments, _ = known
    sent = [
        (replace(1, 2, role="expert"), 200), (replace(2, 1, role="expert"), 403), (replace(1, 3, role="admin"), 200),
        (replace(3, 1, role="admin", status="disabled"), 200), (replace(1, 3), 401), (replace(1, 4), 401),
        (replace(3, 1, role="expert"), 409), (replace(3, 4, role="expert"), 200),
        ((3, "POST", "/api/users", body(role="admin", username="second", password="***")), 201), (replace(3, 1, role="expert"), 200),
    ]
    requests = asked(spark, *[request for request, _ in sent])
    found = {row.request_id: row.code for row in judge_user_changes(requests, users, departments).collect()}
    assert found == {n: code for n, (_, code) in enumerate(sent, 1)}


def test_audit_log_names_the_rows_that_requests_changed(spark, known):
    users, departments, _ = known
    ws = workspace(spark, data_dir())
    requests = asked(spark, replace(1, 1, role="admin"), replace(1, 1, role="expert"), (2, "POST", "/api/admin/departments", '{"name": "Новый отдел"}'),
                     (2, "POST", "/api/users", body(username="new.user", password="***")))
    log = audit.derive_audit_log(requests, users, departments, ws.tasks, ws.comments, ws.attachments, ws.projects, ws.task_history)
    found = {row.id: (row.action, row.target_id) for row in log.collect()}
    assert found == {1: ("user.updated", account(1)), 3: ("department.created", "00000000-0000-4000-b000-000000000003"),
                     4: ("user.created", "00000000-0000-4000-e000-000000000004")}


def test_no_requests_change_nothing(spark, known):
    users, departments, sessions = known
    judged = apply_user_changes(asked(spark, replace(1, 4)).limit(0), users, departments, sessions)
    assert judged.outcomes.isEmpty()
    assert judged.tables["users"].exceptAll(users).isEmpty() and judged.tables["user_sessions"].where(F.col("revoked_at").isNotNull()).isEmpty()
