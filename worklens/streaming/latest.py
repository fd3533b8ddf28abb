"""Results of a stream that may judge a row again when an earlier one arrives late.

Every micro-batch writes what it judged to a folder of its own, so a batch that runs twice leaves the same files.  The
last judgement of each row counts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def write_judged(judged: DataFrame, output: str, checkpoint: str,
                 judge: Callable[[DataFrame, int], DataFrame] = lambda batch, _: batch) -> StreamingQuery:
    """Judge all that the source holds now, from where the last run with this checkpoint stopped.

    ``judge`` turns a micro-batch and its number into judgements, if the stream doesn't hold them already.
    """

    def publish(batch: DataFrame, number: int) -> None:
        judge(batch, number).write.mode("overwrite").parquet(f"{output}/batch={number}")

    return (judged.writeStream.outputMode("update").foreachBatch(publish)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def last_judged(spark: SparkSession, output: str, schema: str) -> DataFrame:
    """The last judgement of each request."""
    found = spark.read.schema(f"{schema}, batch long").option("basePath", output).parquet(output)
    rest = [F.col(name) for name in found.columns if name not in ("request_id", "batch")]
    last = found.groupBy("request_id").agg(F.max_by(F.struct(*rest), "batch").alias("last"))
    return last.select("request_id", "last.*")
