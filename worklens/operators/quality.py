"""Data quality and integrity: constraint checks, legacy migration and
which rows may be deleted without breaking references."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from worklens.model import FOREIGN_KEYS, LEGACY_STATUSES, NOT_NULL, STAGE_DIRECTOR, UNIQUE
from worklens.sources.workspace import Workspace

def _entry(space: str, value: Column, row: Column | None = None, rule: str | None = None) -> Column:
    """A value seen in ``space``: as the key of a row, or else by a rule that looks for it there."""
    return F.struct(F.lit(space).alias("space"), value.cast("string").alias("value"),
                    (F.lit(None) if row is None else row).cast("string").alias("row"), F.lit(rule).cast("string").alias("rule"))


def check_constraints(ws: Workspace, tables: list[str] | None = None) -> DataFrame:
    """Primary-key, unique, not-null and foreign-key violations, one row per
    (table, column, kind, offending value).

    Each table is read once.  Its rows send their keys, unique values, references and the columns they lack to one
    aggregation, where keys meet the references to them.  Equal values are merged before the shuffle, so a key that
    most rows refer to costs no more than others.
    """
    names = tables or list(NOT_NULL)
    parents = {parent for table, _, parent in FOREIGN_KEYS if table in names}
    seen = []
    for table in [*names, *sorted(parents - set(names))]:
        key = F.col("id")
        entries = [F.when(key.isNotNull(), _entry(table, key, key))]
        if table in names:
            entries += [F.when(F.col(column).isNull(), _entry("", key, None, f"{table}.{column}.not_null")) for column in NOT_NULL[table]]
            entries += [F.when(F.col(column).isNotNull(), _entry(f"{table}.{column}", F.col(column), key))
                        for holder, column in UNIQUE if holder == table]
            entries += [F.when(F.col(column).isNotNull(), _entry(parent, F.col(column), None, f"{table}.{column}.fk"))
                        for holder, column, parent in FOREIGN_KEYS if holder == table]
        seen.append(ws.table(table).select(F.explode(F.array_compact(F.array(*entries))).alias("entry")).select("entry.*"))
    values = reduce(DataFrame.unionByName, seen).groupBy("space", "value").agg(
        F.count("row").alias("rows"), F.min("row").alias("first"), F.max("row").alias("last"), F.collect_set("rule").alias("rules"))
    unique = F.col("space").contains(".")
    broken = (F.when(F.col("rows") == 0, F.col("rules"))
              .when(unique & (F.col("first") != F.col("last")), F.array(F.concat("space", F.lit(".unique"))))
              .when(~unique & (F.col("rows") > 1) & F.col("space").isin(names), F.array(F.concat("space", F.lit(".id.pk")))))
    part = F.split("rule", r"\.")
    return values.select("value", F.explode(broken).alias("rule")).select(
        part[0].alias("table_name"), part[1].alias("column_name"), part[2].alias("kind"), "value")


def migrate_legacy_tasks(tasks: DataFrame) -> DataFrame:
    """Map legacy statuses to the current set and fill NULL workflow columns.
    Idempotent: the mapped values are not legacy values."""
    mapping = F.create_map(*[F.lit(x) for kv in LEGACY_STATUSES.items() for x in kv])
    return tasks.withColumns({
        "status": F.coalesce(mapping[F.col("status")], F.col("status")),
        "current_stage": F.coalesce(F.col("current_stage"), F.lit(STAGE_DIRECTOR)),
        "return_count": F.coalesce(F.col("return_count"), F.lit(0)),
        "version": F.coalesce(F.col("version"), F.lit(1)),
        "stage_started_at": F.coalesce(F.col("stage_started_at"), F.col("created_at")),
    })


def deletable_departments(departments: DataFrame, users: DataFrame, tasks: DataFrame) -> DataFrame:
    """Departments no user and no task points at."""
    used = (users.select(F.col("department_id").alias("id"))
            .unionByName(tasks.select(F.col("department_id").alias("id"))).where(F.col("id").isNotNull()).distinct())
    return departments.join(used, "id", "left_anti").select(F.col("id").alias("department_id"), "name")


def deletable_projects(projects: DataFrame, tasks: DataFrame) -> DataFrame:
    """Projects no task uses, whatever anyone's scope."""
    used = tasks.select(F.col("project_id").alias("id")).distinct()
    return projects.join(used, "id", "left_anti").select(F.col("id").alias("project_id"), "name")


def deletable_users(users: DataFrame, tasks: DataFrame, comments: DataFrame, attachments: DataFrame,
                    projects: DataFrame, history: DataFrame) -> DataFrame:
    """Per user: does the delete guard allow it, does another reference
    block it, and so may it be deleted.  The referencing ids are unioned and
    de-duplicated once instead of joining on an OR."""
    guard_refs = reduce(DataFrame.unionByName, [
        tasks.select(F.col("creator_id").alias("user_id")), tasks.select(F.col("assignee_id").alias("user_id")),
        comments.select(F.col("author_id").alias("user_id")),
        attachments.select(F.col("uploader_id").alias("user_id")),
    ]).where(F.col("user_id").isNotNull()).distinct().withColumn("_g", F.lit(True))
    block_refs = (projects.select(F.col("created_by").alias("user_id"))
                  .unionByName(history.select(F.col("user_id")))
                  .where(F.col("user_id").isNotNull()).distinct().withColumn("_b", F.lit(True)))
    out = (users.select(F.col("id").alias("user_id")).join(guard_refs, "user_id", "left")
           .join(block_refs, "user_id", "left"))
    guard_ok = F.col("_g").isNull()
    blocked = F.col("_b").isNotNull()
    return out.select("user_id", guard_ok.alias("guard_ok"), blocked.alias("blocked_by_ref"),
                      (guard_ok & ~blocked).alias("deletable"))
