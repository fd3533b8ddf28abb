"""Requests per API area in fifteen-minute windows, counted by a streaming
query over the request log.

The ids of counted requests are kept with their day.  Copies of a request
were received at the same time, so a batch only looks for its requests in
the days that it holds itself, however late it comes.  Days have no folders
of their own, since listing these would cost more than reading the ids.  Each batch adds its new
requests to the counts that the one before it left, so a restart from the
checkpoint neither loses nor double-counts a request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worklens.functions.columns import path_without_query, utc_date
from worklens.model import SCHEMAS
from worklens.streaming.totals import keep_totals

WINDOW_MICROS = 15 * 60 * 1_000_000
BATCH_BYTES = 256 * 1024 * 1024
"""Log files read together; every micro-batch has a cost of its own, so many small files make few of them."""


def area(path) -> F.Column:
    """The path segment after /api/ (query string removed)."""
    return F.regexp_extract(path_without_query(path), r"^/api/([^/]+)", 1)


def window_start(ts) -> F.Column:
    """The instant floored to a fifteen-minute boundary from the epoch."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(WINDOW_MICROS)))


def log_stream(spark: SparkSession, log_path: str, bytes_per_trigger: int = BATCH_BYTES) -> DataFrame:
    """The request log as a stream.  ``log_path`` is a folder of Parquet
    files, or a single file (then its folder is watched for that name)."""
    reader = spark.readStream.schema(SCHEMAS["api_requests"]).option("maxBytesPerTrigger", bytes_per_trigger)
    if log_path.endswith(".parquet") and "/" in log_path:
        folder, name = log_path.rsplit("/", 1)
        jvm_path = spark._jvm.org.apache.hadoop.fs.Path(log_path)
        fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
        if fs.isFile(jvm_path):
            return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(log_path)


def _places(requests: DataFrame) -> DataFrame:
    """Each distinct request with its area and window."""
    return requests.dropDuplicates(["request_id"]).select(
        "request_id", area(F.col("path")).alias("area"), window_start(F.col("received_at")).alias("window_start"))


def request_volume(requests: DataFrame) -> DataFrame:
    """Batch form: distinct requests per (area, window_start)."""
    return _places(requests).groupBy("area", "window_start").agg(F.count(F.lit(1)).alias("requests"))


def not_counted(new: DataFrame, known: DataFrame) -> DataFrame:
    """New requests without the known ones, which stay on the executors however few they seem."""
    return new.join(known.select("request_id").hint("merge"), "request_id", "left_anti")


def stream_request_volume(spark: SparkSession, log_path: str, output: str, checkpoint: str, bytes_per_trigger: int = BATCH_BYTES) -> DataFrame:
    """Count the log files as a stream until they are all read and return the counts.

    The files may come in any order.  A later call with the same ``output`` and ``checkpoint`` adds the files that are new.
    """
    source = log_stream(spark, log_path, bytes_per_trigger).select("request_id", "path", "received_at")
    seen = "request_id long, day date, batch int"

    def changes(batch: DataFrame, number: int) -> DataFrame:
        new = _places(batch).withColumn("day", utc_date(F.col("window_start")))
        new.write.mode("overwrite").parquet(f"{output}/seen/batch={number}")
        new = spark.read.schema(new.schema).parquet(f"{output}/seen/batch={number}")
        # One value for each day that the files hold.
        days = [row.day for row in new.select("day").distinct().collect()]
        known = spark.read.schema(seen).parquet(f"{output}/seen").where((F.col("batch") < number) & F.col("day").isin(days))
        return not_counted(new, known).groupBy("area", "window_start").agg(F.count(F.lit(1)).alias("requests"))

    nothing = spark.createDataFrame([], "area string, window_start timestamp, requests long")
    return keep_totals(source, nothing, ["area", "window_start"], changes, f"{output}/counts", checkpoint)
