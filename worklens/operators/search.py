"""Global search over tasks, comments, projects and users, each with its own
visibility rule, returning a bounded number of typed hits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from worklens.functions.frames import small_rank
from worklens.operators.access import TOP_ROLES, Principal, scope_tasks

TYPE_ORDER = {"task": 0, "comment": 1, "project": 2, "user": 3}


def like_pattern(q: str) -> str:
    """'%q%' for a case-insensitive LIKE: % and _ in q stay wildcards, and a
    backslash makes the next character literal."""
    out = []
    i = 0
    while i < len(q):
        ch = q[i]
        if ch == "\\" and i + 1 == len(q):
            return "%" + "".join(out) + "\\%"  # it makes the closing wildcard literal
        if ch == "\\":
            nxt = q[i + 1]
            out.append("\\" + nxt if nxt in "%_\\" else nxt)
            i += 2
            continue
        out.append(ch)
        i += 1
    return "%" + "".join(out) + "%"


def _hits(df: DataFrame, kind: str, id_col: Column, label: Column, context: Column) -> DataFrame:
    return df.select(F.lit(kind).alias("type"), id_col.cast("string").alias("id"), label.alias("label"),
                     context.alias("context"), F.lit(TYPE_ORDER[kind]).alias("_t"))


def global_search(tasks: DataFrame, comments: DataFrame, projects: DataFrame, users: DataFrame,
                  who: Principal, q: str, k: int = 30) -> DataFrame:
    """At most ``k`` hits ordered by type (task, comment, project, user),
    then id as text."""
    text = q.strip()
    if not 2 <= len(text) <= 200:
        raise ValueError("search text must have 2 to 200 characters")
    pat = like_pattern(text)

    def m(c: str) -> Column:
        return F.coalesce(F.col(c).ilike(pat), F.lit(False))

    scoped = scope_tasks(tasks, who)
    task_hits = _hits(scoped.where(m("title") | m("description")), "task", F.col("id"), F.col("title"),
                      F.col("description"))
    titles = scoped.select(F.col("id").alias("task_id"), F.col("title").alias("_task_title"))
    comment_hits = _hits(comments.where(m("body")).dropDuplicates(["id"]).join(titles, "task_id"), "comment",
                         F.col("id"), F.substring(F.col("body"), 1, 120), F.col("_task_title"))
    p = projects.where(m("name") | m("description"))
    if who.role not in TOP_ROLES:
        p = p.join(scoped.select(F.col("project_id").alias("id")).distinct(), "id", "left_semi")
    project_hits = _hits(p, "project", F.col("id"), F.col("name"), F.col("description"))
    u = users.where(m("full_name") | m("position"))
    if who.role not in TOP_ROLES:
        mine = F.col("id") == F.lit(who.id)
        if who.role == "manager" and who.department_id is not None:
            mine = mine | (F.col("department_id") == F.lit(who.department_id))
        u = u.where(mine)
    user_hits = _hits(u, "user", F.col("id"), F.col("full_name"), F.col("position"))
    order = [F.col("_t").asc(), F.col("id").asc()]
    top = task_hits.unionByName(comment_hits).unionByName(project_hits).unionByName(user_hits).orderBy(*order).limit(k)
    return small_rank(top, order).drop("_t")
