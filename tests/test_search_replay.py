"""Searches answered together equal those answered one by one."""

import datetime as dt
from urllib.parse import quote

import numpy as np
from pyspark.sql import functions as F

from tests.conftest import data_dir
from worklens.operators.access import load_principal
from worklens.operators.search import global_search
from worklens.operators.search_replay import group_codes, patterns, replay_searches
from worklens.plans.defaults import workspace

SENT = dt.datetime(2025, 4, 2)


def test_hits_equal_those_of_single_searches(spark):
    """Made-up searches with wildcards and escapes, by users of every role."""
    ws = workspace(spark, data_dir())
    people = [ws.users.where(rule).orderBy("id").first()["id"] for rule in (
        "role = 'director'", "role = 'manager' AND status = 'active' AND department_id IS NOT NULL",
        "role = 'expert' AND status = 'active'", "role = 'admin' AND status = 'active'")]
    texts = ["ОТЧЁТ", "а_ч", "о%т", "50\\%", "%%", "ст", "нет такого текста", "a\\", "\\о\\т"]
    asked = [(who, text) for text in texts[:4] for who in people] + [(people[0], text) for text in texts[4:]]
    rows = [(n, SENT, SENT, "10.0.0.1", None, who, "GET", f"/api/search?x=1&q=%20{quote(text)}", None) for n, (who, text) in enumerate(asked)]
    odd = [(900, people[0], "q=50%"), (901, people[0], "q=x"), (902, None, "q=" + quote("отчёт")), (903, people[0], "")]
    rows += [(n, SENT, SENT, "10.0.0.1", None, who, "GET", f"/api/search?{query}", None) for n, who, query in odd]
    found = replay_searches(spark.createDataFrame(rows + rows[:2], ws.api_requests.schema), ws.tasks, ws.comments, ws.projects, ws.users)
    hits = {}
    for row in found.orderBy("request_id", "rank").collect():
        hits.setdefault(row.request_id, []).append(tuple(row)[1:])
    wanted = {}
    for n, (who, text) in [*enumerate(asked), (900, (people[0], "50%"))]:
        answer = global_search(ws.tasks, ws.comments, ws.projects, ws.users, load_principal(ws.users, who), text).orderBy("rank")
        if one := [tuple(row) for row in answer.select("type", "id", "label", "context", "rank").collect()]:
            wanted[n] = one
    assert hits == wanted and len(wanted) > 10


def test_parts_that_matches_must_hold(spark):
    texts = {"Отчёт": ["отч", "тчё", "чёт"], "аб%в": ["аб"], "а_б%": ["а", "б"], "%_": [""], "5\\%0": ["5%0"], "abc\\": [""], "\\\\%ab": ["ab"]}
    found = patterns(spark.createDataFrame([(text,) for text in texts], "q string")).select("q", F.sort_array("groups")).collect()
    assert {row[0]: row[1] for row in found} == {text: sorted(parts) for text, parts in texts.items()}


def test_rows_name_only_the_groups_that_are_looked_for():
    wanted = group_codes(["чёт", "нет"], [3])
    assert len(group_codes(["отчёт", "чётный"], [3])) == 6
    assert group_codes(["отчёт", "чётный", ""], [3], wanted).tolist() == group_codes(["чёт"], [3]).tolist()
    assert group_codes([""], [0, 2]).tolist() == [0] and group_codes(["аб"], [3], np.array([-1])).tolist() == []
