"""Snapshot jobs.  They write under a fresh folder in the cluster's shared
checkpoint folder and return per-table row counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worklens.sources import snapshot as S
from worklens.plans.defaults import workspace


def load_workspace(spark: SparkSession, root: str) -> DataFrame:
    workspace(spark, root)
    return S.load_workspace(spark, root, S.scratch_root(spark))


def export_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return S.export_snapshot(workspace(spark, root), S.scratch_root(spark))


def restore_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Export the tables, then verify and load them back; the counts are
    those of the loaded tables."""
    dest = S.scratch_root(spark)
    S.export_snapshot(workspace(spark, root), dest)
    ws, _ = S.restore_snapshot(spark, dest)
    parts = [ws.table(n).select(F.lit(n).alias("table_name")) for n in S.ALL_TABLES]
    df = parts[0]
    for p in parts[1:]:
        df = df.unionByName(p)
    return df.groupBy("table_name").agg(F.count(F.lit(1)).alias("rows"))


_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, count(*) AS rows FROM {n}" for n in S.ALL_TABLES)
LOAD_WORKSPACE_SQL = _COUNTS_SQL
EXPORT_SNAPSHOT_SQL = _COUNTS_SQL
RESTORE_SNAPSHOT_SQL = _COUNTS_SQL
