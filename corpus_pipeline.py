"""Prepare a text corpus for training: five stages, each written as Parquet and read by the next.

Documents without a letter go and missing languages are filled in, near copies shrink to one document, leaked benchmark questions go,
secrets are masked, and the rest is mixed to the wanted share of each domain, language and source.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worklens.llm import benchmarks, credentials, language_id, mixing, near_duplicates
from worklens.session import checkpoint_dir


DOCUMENT = ["doc_id", "text", "lang", "source", "n_chars"]


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a letter, and give those without a language the one that their text is in.

    If no document has a language there is nothing to learn from, and it stays unknown.
    """
    model = language_id.learn(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}")).select(*DOCUMENT)
    found = language_id.identify(docs, model, docs.columns)
    return (found.where(found.lang_pred != language_id.UNDETERMINED)
            .withColumn("lang", F.coalesce("lang", "lang_pred")).select(*DOCUMENT))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    return near_duplicates.first_of_each_group(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark question."""
    return benchmarks.remove_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials in the texts."""
    return credentials.mask_secrets(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pick documents so that each source has its share of tokens."""
    weights = spark.createDataFrame(mixing.WEIGHTS, "level string, branch string, weight double")
    return mixing.mix_sources(mixing.with_domain(docs, spark.read.parquet(f"{sf_dir}/source_domains.parquet")), weights)


STAGES = [
    ("language", known_language),
    ("near copies", without_near_copies),
    ("benchmarks", without_benchmarks),
    ("secrets", without_secrets),
    ("mixture", mixed),
]


def _finished(spark: SparkSession, path: str) -> bool:
    """Spark writes this file once all others are complete."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker)


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``.

    What each stage keeps is written to ``folder``, by default a new one in the checkpoint folder.  A run that broke off
    goes on with the first unfinished stage when it is given the same folder again.
    """
    folder = folder or f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        if not _finished(spark, path):
            stage(spark, docs, sf_dir).write.mode("overwrite").parquet(path)
        docs = spark.read.parquet(path)
    return docs
