"""Joins against sides whose size is known."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 200_000
"""Up to so many rows of a few numbers are sent to every task; beyond, Spark joins by shuffle."""


def sized(frame: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(frame) if rows <= BROADCAST_ROWS else frame
