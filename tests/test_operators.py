"""Operator tests on small tables built here, including odd rows."""

import datetime as dt
from random import Random

import pytest
from pyspark.sql import functions as F

from worklens.functions.frames import global_rank
from worklens.model import DEP_REVIEW, DIR_REVIEW, DONE, MGR_REVIEW, NEW, WORKING
from worklens.operators import hierarchy as H
from worklens.operators import workflow as W
from worklens.operators.search import like_pattern

T0 = dt.datetime(2025, 4, 1, tzinfo=dt.timezone.utc)


def test_like_pattern_keeps_wildcards_and_escapes():
    assert like_pattern("a_c") == "%a_c%"
    assert like_pattern(r"50\%") == r"%50\%%"
    assert like_pattern(r"\q") == "%q%"


def test_global_rank_matches_row_number(spark):
    df = spark.range(0, 5000, numPartitions=7).select((F.col("id") * 7919 % 5000).alias("k"))
    ranked = global_rank(df, [F.col("k").asc()]).collect()
    assert sorted((r["k"], r["rank"]) for r in ranked) == [(i, i + 1) for i in range(5000)]


def _brute_throttle(attempts):
    out, by_ip = {}, {}
    for rid, ip, t in sorted(attempts, key=lambda a: (a[1], a[2], a[0])):
        by_ip.setdefault(ip, []).append((t, rid))
    for ip, rows in by_ip.items():
        start, n = None, 0
        for t, rid in rows:
            if start is None or t >= start + dt.timedelta(minutes=15):
                start, n = t, 0
            n += 1
            out[rid] = (start, n, n > 10)
    return out


def test_descendants_stop_at_cycles(spark):
    tasks = spark.createDataFrame(
        [(1, None), (2, 1), (3, 2), (4, 5), (5, 4), (6, 99)], "id long, parent_task_id long")
    roots = spark.createDataFrame([(1,), (4,), (42,)], "root_id long")
    got = sorted(tuple(r) for r in H.task_descendants(tasks, roots).collect())
    assert got == [(1, 1, 0), (1, 2, 1), (1, 3, 2), (4, 4, 0), (4, 5, 1)]
    levels = {r["task_id"]: (r["top_id"], r["depth"], r["in_cycle"]) for r in H.task_forest_levels(tasks).collect()}
    assert levels[3] == (1, 2, False)
    assert levels[4] == (None, None, True)
    assert levels[6] == (6, 0, False)


def _state(**kw):
    base = dict(assignee_id=None, status=NEW, current_stage="Директор", return_reason=None, return_count=0,
                version=1, title="t", description="", priority="Низкий", deadline=None, position=0,
                department_id="D", creator_id="c", updated_at=None, stage_started_at=None)
    base.update(kw)
    return base


def _cmd(role, action, target_role=None, target_dept="D", reason=None, actor="a", dept="D"):
    return dict(request_id=1, task_id=1, received_at=T0, kind="workflow", actor_id=actor, a_role=role,
                a_dept=dept, a_status="active", invalid=False, action=action,
                target_id="g" if target_role else None, g_role=target_role, g_dept=target_dept,
                g_status="active", reason=reason)


@pytest.mark.parametrize("state,cmd,code,status", [
    (_state(), _cmd("director", "assign", "deputy", None), 200, "Назначена"),
    (_state(), _cmd("director", "assign", "manager", "OTHER"), 403, None),
    (_state(status=WORKING, assignee_id="a"), _cmd("expert", "submit", "manager"), 200, MGR_REVIEW),
    (_state(status=MGR_REVIEW), _cmd("manager", "return", "expert"), 403, None),
    (_state(status=MGR_REVIEW), _cmd("manager", "return", "expert", reason="fix"), 200, WORKING),
    (_state(status=DEP_REVIEW), _cmd("deputy", "return", "director", reason="why"), 200, DIR_REVIEW),
    (_state(status=DIR_REVIEW), _cmd("director", "approve"), 200, DONE),
    (_state(status=DIR_REVIEW), _cmd("director", "approve", "deputy"), 403, None),
    (_state(status=DONE), _cmd("director", "close"), 200, "Закрыта"),
    (_state(), _cmd("admin", "assign", "deputy"), 403, None),
    (None, _cmd("director", "assign", "deputy"), 404, None),
    (_state(department_id="X"), _cmd("manager", "assign", "expert", "X", dept="D"), 403, None),
])
def test_workflow_rules(state, cmd, code, status):
    got, new = W.judge_workflow(state, cmd)
    assert got == code
    if status:
        assert new["status"] == status
        assert new["version"] == state["version"] + 1


def test_replay_sees_earlier_commands():
    state = _state(status=DIR_REVIEW)
    first = _cmd("director", "approve")
    second = dict(_cmd("director", "close"), request_id=2)
    out, final = W.fold_commands([first, second], state)
    assert [r["code"] for r in out] == [200, 200]
    assert final["status"] == "Закрыта" and final["version"] == 3
    out, _ = W.fold_commands([second, first], state, sequential=False)
    assert [r["code"] for r in out] == [200, 200]


def _climb(parents, task):
    """Each task on the way up from ``task`` with its distance, until the way ends or repeats."""
    seen = {}
    while task in parents and task not in seen:
        seen[task] = len(seen)
        task = parents[task]
    return seen, task in seen


def test_trees_equal_a_walk_up_from_each_task(spark):
    random = Random(5)
    parents = {n: random.choice([None, 999, *range(max(0, n - 4), n), random.randrange(150)]) for n in range(150)}
    parents |= {n: n - 1 for n in range(1001, 1300)} | {1000: None}
    parents |= {n: 2000 + (n + 1) % 37 for n in range(2000, 2037)} | {2050: 2050, 2051: 2050}
    tasks = spark.createDataFrame(list(parents.items()), "id long, parent_task_id long").repartition(4)
    chosen = [*random.sample(range(150), 40), 1000, 1100, 1299, 2003, 2020, 2050, 5000]
    roots = spark.createDataFrame([(n,) for n in chosen * 2], "root_id long")
    above = {task: _climb(parents, task) for task in parents}
    want = sorted((root, task, ups[root]) for task, (ups, _) in above.items() for root in set(chosen) & set(ups))
    assert sorted(map(tuple, H.task_descendants(tasks, roots).collect())) == want
    levels = {task: (None, None, True) if circle else (max(ups, key=ups.get), len(ups) - 1, False) for task, (ups, circle) in above.items()}
    assert {row.task_id: tuple(row)[1:] for row in H.task_forest_levels(tasks).collect()} == levels
    assert H.task_forest_levels(tasks.limit(0)).isEmpty() and H.task_descendants(tasks.limit(0), roots).isEmpty()


def test_a_deep_chain_takes_few_rounds(spark, monkeypatch):
    rounds = []
    written = H._written
    monkeypatch.setattr(H, "_written", lambda frame: rounds.append(1) or written(frame))
    chain = spark.range(100_000).select("id", F.when(F.col("id") > 0, F.col("id") - 1).alias("parent_task_id"))
    top, depth = H.task_forest_levels(chain).agg(F.max("top_id"), F.max("depth")).first()
    assert (top, depth) == (0, 99_999) and len(rounds) < 22
