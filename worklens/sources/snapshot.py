"""Typed snapshots of the workspace: load with defaults, export with
SHA-256 checksums and a manifest written last, and verified restore."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worklens.model import ALL_TABLES, SCHEMAS
from worklens.session import checkpoint_dir, cut_lineage
from worklens.sources.workspace import Workspace, fill_defaults, read_table, table_path

MANIFEST = "_manifest"


class SnapshotMismatch(RuntimeError):
    """A snapshot file is missing, unexpected or differs from its checksum."""


def scratch_root(spark: SparkSession) -> str:
    """A fresh folder for job output under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/worklens-{uuid.uuid4().hex}"


def _count_written(spark: SparkSession, dest: str, names: list[str]) -> DataFrame:
    """One row per table, also for empty ones."""
    counts = [spark.read.parquet(table_path(dest, n)).agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(n).alias("table_name"), "rows") for n in names]
    return reduce(DataFrame.unionByName, counts)


def load_workspace(spark: SparkSession, source: str, dest: str, fmt: str = "parquet",
                   tables: list[str] | None = None) -> DataFrame:
    """Read every table with its declared schema, fill column defaults and
    write the typed snapshot, one dataset per table.  Returns rows written."""
    names = tables or ALL_TABLES
    for n in names:
        fill_defaults(read_table(spark, source, n, fmt), n).write.mode("errorifexists").parquet(table_path(dest, n))
    return _count_written(spark, dest, names)


def write_versions(spark: SparkSession, tables: dict[str, DataFrame], dest: str | None = None) -> str:
    """Write new table versions, by default to a fresh shared folder, and return the folder."""
    dest = dest or scratch_root(spark)
    for name, table in tables.items():
        table.write.mode("errorifexists").parquet(table_path(dest, name))
    return dest


def _checksums(spark: SparkSession, dest: str) -> DataFrame:
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load(dest).where(~F.col("path").contains(f"/{MANIFEST}/") & ~F.col("path").rlike(r"/[_.][^/]*$")))
    rel = F.regexp_extract(F.col("path"), r"([^/]+/[^/]+)$", 1)
    return files.select(rel.alias("file"), F.sha2(F.col("content"), 256).alias("sha256"))


def export_snapshot(ws: Workspace, dest: str, tables: list[str] | None = None) -> DataFrame:
    """Write a complete copy of the tables with a SHA-256 per data file.
    The manifest is written last, so a reader who finds it finds every
    listed file complete."""
    spark = ws.spark
    names = tables or ALL_TABLES
    for n in names:
        ws.table(n).write.mode("errorifexists").parquet(table_path(dest, n))
    counts = _count_written(spark, dest, names)
    # Hashed where the files are; only the short list of names and sums is gathered into one file.
    sums = cut_lineage(_checksums(spark, dest)).withColumn("table_name", F.regexp_extract("file", r"^([^/]+)\.parquet/", 1))
    manifest = counts.join(sums, "table_name", "left")
    manifest.coalesce(1).write.mode("errorifexists").json(f"{dest.rstrip('/')}/{MANIFEST}")
    return spark.read.json(f"{dest.rstrip('/')}/{MANIFEST}").select("table_name", "rows").distinct()


def restore_snapshot(spark: SparkSession, source: str) -> tuple[Workspace, DataFrame]:
    """Verify every checksum against the manifest, then load the tables.
    Any missing, extra or changed file refuses the whole restore."""
    manifest = spark.read.schema("table_name string, file string, sha256 string, rows long").json(
        f"{source.rstrip('/')}/{MANIFEST}")
    actual = _checksums(spark, source).withColumnRenamed("sha256", "actual")
    try:
        diff = (manifest.join(actual, "file", "full_outer")
                .where(F.col("sha256").isNull() | F.col("actual").isNull() | (F.col("sha256") != F.col("actual")))
                .select("file"))
        bad = diff.count()
    except Exception as err:  # a damaged file can fail the storage layer's own check first
        raise SnapshotMismatch(f"snapshot files cannot be read: {str(err).splitlines()[0]}") from err
    if bad:
        report = f"{scratch_root(spark)}/mismatches"
        diff.write.parquet(report)
        named = ", ".join(r["file"] for r in diff.orderBy("file").limit(20).collect())
        raise SnapshotMismatch(f"{bad} snapshot files do not match the manifest (all listed in {report}): {named}")
    names = [r["table_name"] for r in manifest.select("table_name").distinct().collect()]
    tables = {n: spark.read.schema(SCHEMAS[n]).parquet(table_path(source, n)) for n in names}
    ws = Workspace(spark, None, tables=tables)
    counts = manifest.select("table_name", "rows").distinct()
    return ws, counts
