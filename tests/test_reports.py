"""Reports on five made-up tasks, with results worked out by hand."""

import datetime as dt

import pytest

from worklens.model import CLOSED, DONE, MGR_REVIEW, NEW, SCHEMAS, STATUSES, WORKING
from worklens.operators import board, details, search
from worklens.operators.access import Principal

AS_OF = "2025-04-01T00:00:00Z"
DIRECTOR, MANAGER, EXPERT = Principal("u1", "director"), Principal("u2", "manager", "a"), Principal("u3", "expert", "a")


def day(month, number, hour=0):
    return dt.datetime(2025, month, number, hour)


@pytest.fixture(scope="module")
def known(spark):
    def table(name, *rows, **common):
        filled = [common | row for row in rows]
        return spark.createDataFrame([tuple(row.get(column) for column in SCHEMAS[name].names) for row in filled], SCHEMAS[name])

    start = {"created_at": day(3, 1), "updated_at": day(3, 1)}
    people = [("u1", "Олег Рогов", "director", None), ("u2", "Ирина Лис", "manager", "a"), ("u3", "Яна Ли", "expert", "a"),
              ("u4", "Анна Ким Старшая", "expert", "b"), ("u5", "Админ", "admin", None)]
    tasks = [
        dict(id=1, department_id="a", project_id="p", assignee_id="u3", status=WORKING, deadline=day(3, 31), title="Годовой Отчёт"),
        dict(id=2, department_id="a", project_id="p", status=DONE, deadline=day(3, 2), updated_at=day(3, 3, 12), title="План 100%"),
        dict(id=3, department_id="b", project_id="q", assignee_id="u4", status=MGR_REVIEW, deadline=day(4, 1), title="Смета"),
        dict(id=4, department_id="b", project_id="q", assignee_id="u4", status=CLOSED, updated_at=day(3, 2), title="Архив"),
        dict(id=5, department_id="a", project_id="q", assignee_id="u3", status=NEW, deadline=day(4, 8), parent_task_id=1, title="Приложение"),
    ]
    return {
        "departments": table("departments", dict(id="a", name="Альфа", sort_order=2), dict(id="b", name="Бета", sort_order=1),
                             dict(id="c", name="Вега", sort_order=1), **start),
        "users": table("users", *[dict(id=key, username=key, full_name=name, role=role, department_id=department, initials=name[0])
                                  for key, name, role, department in people], position="Инженер", status="active", **start),
        "projects": table("projects", dict(id="p", name="Стройка"), dict(id="q", name="Аудит", description="отчёты"), **start),
        "tasks": table("tasks", *[task | {"position": task["id"]} for task in tasks], description="", creator_id="u1", priority="Низкий",
                       current_stage="Эксперт", return_count=0, version=1, stage_started_at=day(3, 1), **start),
        # The second comment is there twice.
        "comments": table("comments", *[dict(id=n, task_id=1, author_id="u1", body=f"отчёт {n}") for n in (1, 2, 2)],
                          dict(id=3, task_id=3, author_id="u4", body="ОТЧЁТ готов"), **start),
        "attachments": table("attachments", dict(id="f", task_id=1, uploader_id="u3", original_name="a.txt", stored_name="s",
                                                 mime_type="text/plain", size_bytes=2048), **start),
        "history": table("task_history", dict(id=1, task_id=1, user_id="u1", action="created", changes="{}"), **start),
        "items": table("checklist_items", dict(id=1, task_id=1, title="Собрать", completed=True, position=0)),
    }


def cards(known, who):
    return board.board_cards(*[known[name] for name in ("tasks", "projects", "departments", "users", "comments", "attachments")], who)


def test_board(known):
    found = {row.status: row.cards for row in board.kanban_columns(cards(known, MANAGER)).collect()}
    assert found == dict.fromkeys(STATUSES, 0) | {WORKING: 1, DONE: 1, NEW: 1}
    facets = board.board_facets(cards(known, DIRECTOR)).orderBy("facet", "rank").collect()
    assert [(row.facet, row.value) for row in facets] == [
        ("assignee", "Яна Ли"), ("assignee", "Анна Ким Старшая"), ("department", "Альфа"), ("department", "Бета"),
        ("project", "Аудит"), ("project", "Стройка")]


@pytest.mark.parametrize(("chosen", "ids"), [
    ({"text": "ОТЧЁТ"}, {1}), ({"text": "100%"}, {2}), ({"text": "ким"}, {3, 4}), ({"deadline": "overdue"}, {1}), ({"deadline": "week"}, {3, 5}),
    ({"deadline": "none"}, {4}), ({"project": "Аудит", "department": "Альфа"}, {5}), ({"assignee": "Яна Ли", "priority": "Высокий"}, set()),
])
def test_board_filter(known, chosen, ids):
    assert {row.task_id for row in board.board_filter(cards(known, DIRECTOR), AS_OF, **chosen).collect()} == ids


def test_search(known):
    def hits(who, text, k=30):
        found = search.global_search(*[known[name] for name in ("tasks", "comments", "projects", "users")], who, text, k)
        return [(row.type, row.id) for row in found.orderBy("rank").collect()]

    assert hits(DIRECTOR, "отчёт") == [("task", "1"), ("comment", "1"), ("comment", "2"), ("comment", "3"), ("project", "q")]
    assert hits(DIRECTOR, "отчёт", 2) == [("task", "1"), ("comment", "1")]
    assert hits(EXPERT, " инженер ") == [("user", "u3")] and hits(MANAGER, "инженер") == [("user", "u2"), ("user", "u3")]
    assert hits(MANAGER, "смета") == []


def test_task_details(known):
    found = details.task_details(*[known[name] for name in ("tasks", "users", "comments", "attachments", "history", "items")], EXPERT)
    first, last = found.orderBy("task_id").collect()
    assert [comment.body for comment in first.comments] == ["отчёт 1", "отчёт 2"] and first.comments[0].author == "Олег Рогов"
    assert [(file.original_name, file.size_kib) for file in first.files] == [("a.txt", 2)]
    assert [entry.action for entry in first.history] == ["created"] and [item.title for item in first.checklist] == ["Собрать"]
    assert [child.child_id for child in first.subtasks] == [5]
    assert (last.task_id, last.comments, last.files, last.history, last.checklist, last.subtasks) == (5, [], [], [], [], [])
