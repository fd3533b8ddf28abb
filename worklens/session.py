"""Spark session settings the library relies on, and checkpoint handling."""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings every job expects: UTC instants, adaptive execution with skew
# splitting, and Arrow for the few pandas-backed steps.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "worklens",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names.  A session on one
    machine that names none gets a temporary one; a cluster must name it."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir()
    if not re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="worklens-checkpoints-"))
    return spark.sparkContext.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Iterative jobs call this every round so that a lost executor only costs
    the current round.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def cut_history(df: DataFrame) -> DataFrame:
    """Like ``cut_lineage``, for tables that a loop joins with themselves again and again.

    A checkpoint hands on the size that Spark estimated for its plan.  A join multiplies the sizes of both sides, so each
    round would multiply the digits of that number, until it fills the driver's memory.  Here the size becomes unknown.
    """
    session, kept = df.sparkSession, cut_lineage(df)._jdf
    return DataFrame(session._jsparkSession.createDataFrame(kept.toJavaRDD(), kept.schema()), session)


def ship_by_value(module_name: str) -> None:
    """Send the Python functions of a module to executors by value.

    Executors then need no installed copy of this package to run the few
    pandas-backed steps (they still need numpy, pandas and pyarrow).
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])
