"""Typed reads of the exported tables (one dataset per table)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from worklens.model import DEFAULTS, REPEATING_TABLES, SCHEMAS


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    return f"{root.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one table with its declared schema; nothing is inferred."""
    reader = spark.read.schema(SCHEMAS[name]).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true")
    return reader.load(table_path(root, name, fmt))


def fill_defaults(df: DataFrame, name: str) -> DataFrame:
    """Replace NULLs by the column defaults the schema declares."""
    defaults = DEFAULTS.get(name, {})
    if not defaults:
        return df
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def distinct_rows(df: DataFrame, name: str) -> DataFrame:
    """Drop repeated copies of a row in tables whose rows may repeat."""
    key = REPEATING_TABLES.get(name)
    return df.dropDuplicates([key]) if key else df


class Workspace:
    """The twelve tables of one export, read lazily with explicit schemas.

    Attribute access (``ws.tasks``) returns the typed DataFrame.  Tables can
    be replaced with :meth:`replace` to evaluate an operator against derived
    table versions.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, fmt: str = "parquet",
                 tables: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self.fmt = fmt
        self._tables: dict[str, DataFrame] = dict(tables or {})

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            if self.root is None:
                raise KeyError(f"table {name} is not in this workspace")
            self._tables[name] = read_table(self.spark, self.root, name, self.fmt)
        return self._tables[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self.table(name)

    def replace(self, **tables: DataFrame) -> "Workspace":
        merged = dict(self._tables)
        merged.update(tables)
        return Workspace(self.spark, self.root, self.fmt, merged)


def instant(value: str) -> Column:
    """A UTC timestamp literal from ISO text such as ``2025-04-01T00:00:00Z``."""
    return F.to_timestamp(F.lit(value.replace("Z", "+00:00")))
