"""DataFrame-level helpers that keep ordering and de-duplication distributed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from worklens.session import cut_lineage

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def global_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Number all rows 1..n in ``order`` without funnelling them into one task.

    The rows are range-partitioned and sorted by Spark, and written once, so
    that counting and numbering see the same partitions; each partition's row
    index comes from ``monotonically_increasing_id`` (partition id in the high
    bits, position in the low bits); partition sizes (one row per partition)
    give each partition's offset.  ``order`` must be a total order.
    """
    sorted_ = cut_lineage(df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()))
    sorted_ = sorted_.withColumns({
        "_pid": F.shiftright(F.col("_mid"), _LOCAL_BITS),
        "_pos": F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)),
    })
    sizes = sorted_.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    # One row per partition: a bounded broadcast.
    return (sorted_.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_pos") + 1).cast("int"))
            .drop("_mid", "_pid", "_pos", "_off"))


def rank_within(df: DataFrame, by: list[str], order: list[Column], name: str = "rank") -> DataFrame:
    """row_number() per group, starting at 1."""
    return df.withColumn(name, F.row_number().over(Window.partitionBy(*by).orderBy(*order)))


def small_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """row_number() over a result known to be small (a top-k or a fixed table)."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))
