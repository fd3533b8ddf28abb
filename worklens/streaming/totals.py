"""Running totals of a stream: each micro-batch adds its changes to what the one before it left.

Every version has a folder of its own, so a batch that runs twice starts from the same totals and writes the same ones.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_totals(stream: DataFrame, start: DataFrame, keys: list[str], changes: Callable[[DataFrame, int], DataFrame],
                output: str, checkpoint: str) -> DataFrame:
    """Add up all that the source holds now, from where the last run with this checkpoint stopped.

    ``changes`` turns a micro-batch and its number into rows like those of ``start``, which holds the totals before the
    first one.  All columns but ``keys`` are summed.  Returns the totals so far.
    """
    spark, sums = start.sparkSession, [name for name in start.columns if name not in keys]

    def version(number: int) -> DataFrame:
        return start if number < 0 else spark.read.schema(start.schema).parquet(f"{output}/batch={number}")

    def publish(batch: DataFrame, number: int) -> None:
        both = version(number - 1).unionByName(changes(batch, number).select(start.columns))
        (both.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in sums])
         .write.mode("overwrite").parquet(f"{output}/batch={number}"))

    query = (stream.writeStream.outputMode("update").foreachBatch(publish)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return version(_last_version(start, output))


def _last_version(start: DataFrame, output: str) -> int:
    folder = start.sparkSession._jvm.org.apache.hadoop.fs.Path(output)
    files = folder.getFileSystem(start.sparkSession._jsc.hadoopConfiguration())
    found = files.listStatus(folder) if files.exists(folder) else []
    return max((int(entry.getPath().getName().partition("=")[2]) for entry in found), default=-1)
