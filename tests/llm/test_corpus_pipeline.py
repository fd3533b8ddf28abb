import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import data_dir


def test_missing_languages_are_filled_in(spark):
    words = {"en": "the and with that from which", "de": "und der nicht mit eine über"}
    rows = [(i, " ".join(words[lang].split()[(i + k) % 6] for k in range(5)), lang if i else None, "s", 9) for i in range(30) for lang in words]
    docs = spark.createDataFrame(rows + [(99, "123 !", "en", "s", 5)], "doc_id long, text string, lang string, source string, n_chars long")
    found = corpus_pipeline.known_language(spark, docs, "").collect()
    assert sorted(r.lang for r in found) == ["de"] * 30 + ["en"] * 30
    unlabelled = corpus_pipeline.known_language(spark, docs.withColumn("lang", F.lit(None).cast("string")), "").collect()
    assert len(unlabelled) == 60 and {r.lang for r in unlabelled} == {None}


def test_a_run_that_broke_off_goes_on(spark, scratch_dir, monkeypatch):
    source, folder, stages = data_dir(), f"{scratch_dir}/corpus", []

    def broken(*_):
        raise RuntimeError("made up for the test")

    def counted(name, stage):
        return name, lambda *given: stages.append(name) or stage(*given)

    counting = [counted(*stage) for stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", [*counting[:3], ("secrets", broken), counting[4]])
    with pytest.raises(RuntimeError):
        corpus_pipeline.run(spark, source, folder)
    monkeypatch.setattr(corpus_pipeline, "STAGES", counting)
    mixed = corpus_pipeline.run(spark, source, folder)
    assert stages == [name for name, _ in counting]
    documents = spark.read.parquet(f"{source}/documents.parquet")
    assert 0 < mixed.select("doc_id").distinct().count() < documents.count()
    assert mixed.join(documents, "doc_id", "left_anti").isEmpty()
