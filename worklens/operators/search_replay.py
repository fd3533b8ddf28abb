"""Answers to all logged searches at once.

Every different search text is a pattern.  A text that matches it holds all its literal parts, so rows are joined to
patterns by the rarest three characters of each pattern (fewer where it has no longer literal part) and only those are
tested against it.  Who may see a row depends on the searcher's role, department or id, of which each row names the few
that apply; the first hits are taken once for every pattern and such scope, not for every request.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from worklens.functions.columns import js_trim
from worklens.operators.access import TOP_ROLES
from worklens.operators.search import TYPE_ORDER
from worklens.session import cut_lineage, ship_by_value
from worklens.sources.request_log import requests_for

ship_by_value(__name__)

MOST_HITS = 30
GRAM = 3
BROADCAST_PATTERNS = 100_000
"""Up to so many patterns are sent to every task; more are joined by shuffle."""


def search_requests(requests: DataFrame, users: DataFrame) -> DataFrame:
    """request_id, search text q and scope of each valid search by an active user."""
    sent = F.replace(F.regexp_extract("query", r"(?:^|&)q=([^&]*)", 1), F.lit("+"), F.lit(" "))
    asked = requests_for(requests, "GET", "/api/search").select(
        "request_id", "actor_id", js_trim(F.coalesce(F.try_url_decode(F.replace(sent, F.lit(" "), F.lit("+"))), sent)).alias("q"))
    role, department = F.col("role"), F.col("department_id")
    scope = (F.when(role.isin(*TOP_ROLES), "all").when((role == "manager") & department.isNotNull(), F.concat(F.lit("department "), department))
             .when(role == "expert", F.concat(F.lit("expert "), "id")).otherwise(F.concat(F.lit("self "), "id")))
    actors = users.where("status = 'active'").select(F.col("id").alias("actor_id"), scope.alias("scope"))
    return asked.where(F.length("q").between(2, 200)).join(actors, "actor_id").select("request_id", "q", "scope")


def _overlapping(text: Column, size: int) -> Column:
    return F.regexp_extract_all(text, F.lit(f"(?s)(?=({'.' * size}))"), F.lit(1))


def group_codes(texts: list[str], sizes: list[int], wanted: np.ndarray | None = None) -> np.ndarray:
    """The distinct groups of so many characters in several texts, each as one number; every text holds the group of none, 0."""
    found = [np.zeros(int(0 in sizes), np.int64)]
    for text in texts:
        # 21 bits hold any character, so three fit into a number.
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64) + 1
        for size in sizes:
            if 0 < size <= len(points):
                codes = np.zeros(len(points) - size + 1, np.int64)
                for at in range(size):
                    codes = codes << 21 | points[at:at + len(codes)]
                found.append(codes)
    codes = np.concatenate(found)
    if wanted is not None:
        codes = codes[wanted[np.searchsorted(wanted[:-1], codes)] == codes]
    return np.unique(codes)


def _held(texts: Column, sizes: list[int], wanted: np.ndarray | None = None) -> Column:
    """Codes of the groups of so many characters in several texts; ``wanted`` names those of interest, sorted, unless it's all."""

    def held(rows: pa.Array) -> pa.Array:
        codes = [group_codes(row, sizes, wanted) for row in rows.to_pylist()]
        ends = np.cumsum([0] + [len(found) for found in codes])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(codes) if codes else [], pa.int64()))

    return F.arrow_udf(held, "array<long>")(texts)


def patterns(texts: DataFrame) -> DataFrame:
    """q, its LIKE pattern, and the character groups that every match holds; % and _ are wildcards, a backslash makes
    the next character literal."""
    pattern = F.regexp_replace("q", r"(?s)(\\[%_\\])|\\(.)", "$1$2")
    # Escaped characters are marked, the wildcards left become breaks, and then the marks go.
    marked = F.regexp_replace(F.lower(pattern), r"\\([%_\\])", "\x01$1")
    parts = F.split(F.replace(F.regexp_replace(marked, "(?<!\x01)[%_]", "\x02"), F.lit("\x01"), F.lit("")), "\x02")
    groups = F.array(F.lit(""))
    for size in range(1, GRAM + 1):
        found = F.array_distinct(F.flatten(F.transform(parts, lambda part: _overlapping(part, size))))
        groups = F.when(F.size(found) > 0, found).otherwise(groups)
    # A single backslash at the end makes the closing wildcard literal.
    groups = F.when(F.col("q").rlike(r"(?s)^(?:[^\\]|\\.)*\\$"), F.array(F.lit(""))).otherwise(groups)
    return texts.select("q", F.concat(F.lit("%"), pattern, F.lit("%")).alias("pattern"), groups.alias("groups"))


def _searched(tasks: DataFrame, comments: DataFrame, projects: DataFrame, users: DataFrame) -> DataFrame:
    """type, id, the texts that are searched and the scopes that see the row; projects get theirs from their tasks."""
    of_task = F.array_compact(F.array(F.lit("all"), F.concat(F.lit("department "), "department_id"), F.concat(F.lit("expert "), "assignee_id")))
    of_user = F.array_compact(F.array(F.lit("all"), F.concat(F.lit("department "), "department_id"), F.concat(F.lit("expert "), "id"),
                                      F.concat(F.lit("self "), "id")))
    scopes = tasks.select(F.col("id").alias("task_id"), of_task.alias("scopes"))
    found = [("task", tasks, ["title", "description"], of_task), ("project", projects, ["name", "description"], F.array(F.lit("all"))),
             ("comment", comments.dropDuplicates(["id"]).join(scopes, "task_id"), ["body"], F.col("scopes")),
             ("user", users, ["full_name", "position"], of_user)]
    rows = None
    for kind, table, names, seen_by in found:
        part = table.select(F.lit(kind).alias("type"), F.col("id").cast("string").alias("id"), F.array(*names).alias("texts"), seen_by.alias("scopes"))
        rows = part if rows is None else rows.unionByName(part)
    return rows


def _matches(rows: DataFrame, asked: DataFrame) -> DataFrame:
    """q, type, id and scopes of every row that a pattern matches."""
    sizes = [row[0] for row in asked.select(F.explode("groups").alias("part")).select(F.length("part")).distinct().collect()]
    lowered = F.transform("texts", lambda text: F.coalesce(F.lower(text), F.lit("")))

    def holding(frame: DataFrame) -> tuple[DataFrame, Column]:
        """``frame`` with parts to look for, and those that each row holds.  If they are few, rows name no others."""
        parts = frame.select("part").distinct()
        if frame.count() > BROADCAST_PATTERNS:
            return frame, _held(lowered, sizes)
        return F.broadcast(frame), _held(lowered, sizes, np.array(sorted(row.part for row in parts.collect()) or [-1], np.int64))

    # A group's own code is the largest of those that it holds.
    parts = asked.select("q", "pattern", F.explode("groups").alias("part"))
    parts = cut_lineage(parts.withColumn("part", F.array_max(_held(F.array("part"), list(range(GRAM + 1))))))
    every, held = holding(cut_lineage(parts.select("part").distinct()))
    counts = rows.select(F.explode(held).alias("part")).join(every, "part", "left_semi").groupBy("part").agg(F.count(F.lit(1)).alias("held"))
    rarest = parts.join(counts, "part", "left").groupBy("q", "pattern").agg(F.min_by("part", F.struct(F.coalesce("held", F.lit(0)), "part")).alias("part"))
    rarest, held = holding(cut_lineage(rarest))
    return (rows.withColumn("part", F.explode(held)).join(rarest, "part")
            .where("exists(texts, text -> text ILIKE pattern)").select("q", "type", "id", "scopes"))


def replay_searches(requests: DataFrame, tasks: DataFrame, comments: DataFrame, projects: DataFrame, users: DataFrame) -> DataFrame:
    """request_id, type, id, label, context and rank of the hits that each logged search would give on these tables."""
    asked = cut_lineage(search_requests(requests, users))
    wanted = asked.select("q").distinct()
    found = cut_lineage(_matches(_searched(tasks, comments, projects, users), patterns(wanted)))
    seen = found.select("q", "type", "id", F.explode("scopes").alias("scope"))
    own = F.explode(F.array_compact(F.array(F.concat(F.lit("department "), "department_id"), F.concat(F.lit("expert "), "assignee_id"))))
    through_tasks = tasks.select(F.col("project_id").alias("id"), own.alias("scope")).distinct()
    seen = seen.unionByName(found.where("type = 'project'").select("q", "type", "id").join(through_tasks, "id"))
    seen = seen.join(asked.select("q", "scope").distinct(), ["q", "scope"], "left_semi")
    place = F.element_at(F.create_map(*[F.lit(x) for pair in TYPE_ORDER.items() for x in pair]), F.col("type"))
    rank = F.row_number().over(Window.partitionBy("q", "scope").orderBy(place, "id"))
    first = cut_lineage(seen.withColumn("rank", rank).where(F.col("rank") <= MOST_HITS))

    titles = tasks.select(F.col("id").alias("task_id"), F.col("title").alias("context"))
    shown = [("task", tasks, "title", "description"), ("comment", comments.dropDuplicates(["id"]).join(titles, "task_id"), "body", "context"),
             ("project", projects, "name", "description"), ("user", users, "full_name", "position")]
    labelled = None
    for kind, table, label, context in shown:
        label = F.substring(label, 1, 120) if kind == "comment" else F.col(label)
        part = table.select(F.col("id").cast("string").alias("id"), label.alias("label"), F.col(context).alias("context"))
        part = first.where(F.col("type") == kind).join(part, "id")
        labelled = part if labelled is None else labelled.unionByName(part)
    return asked.join(labelled, ["q", "scope"]).select("request_id", "type", "id", "label", "context", "rank")
