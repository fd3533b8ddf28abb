import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from worklens.functions.frames import global_rank
from worklens.plans import board


@pytest.mark.parametrize("partitions", [3, 40])
def test_ranks_are_complete_when_few_columns_are_read(spark, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        wide = spark.range(0, 20_000, numPartitions=7).select(
            (F.col("id") * 7919 % 20_000).alias("k"), F.repeat(F.lit("x"), (F.col("id") % 300).cast("int")).alias("text"))
        ranked = global_rank(wide, [F.col("k").desc()])
        assert sorted(r["rank"] for r in ranked.select("rank").collect()) == list(range(1, 20_001))
        assert all(r["rank"] == 20_000 - r["k"] for r in ranked.collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_task_list_ranks_every_task(spark):
    tasks = spark.read.parquet(f"{data_dir()}/tasks.parquet")
    listed = board.task_list(spark, data_dir()).collect()
    assert len(listed) == tasks.count()
    assert sorted(r["rank"] for r in listed) == list(range(1, len(listed) + 1))
