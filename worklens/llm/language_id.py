"""Language of texts by error-correcting output codes.

Every language has a codeword.  One binary classifier over letter trigrams predicts each bit of it.  A text
gets the language whose codeword costs least, where a bit counts by how well its classifier tells the
languages apart; close runners-up are flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SAMPLE = 1500
"""Texts learned from for each language, about; so many reach the driver at most twice."""
BUCKETS = 1 << 16
UNDETERMINED = "und"
AMBIGUOUS = 0.2
"""Texts whose two best languages differ by less than this in score are flagged."""
SCHEMA = "lang_pred string, score double, ambiguous boolean"


class Model(NamedTuple):
    languages: list[str]
    codes: np.ndarray  # languages x bits, -1 or 1
    weights: np.ndarray  # buckets x bits: what a trigram says for a bit
    trust: np.ndarray  # for each bit, from 0 to 1


def codewords(count: int, seed: int = 11) -> np.ndarray:
    """A codeword of -1 and 1 for each class: all ways to split up to seven classes in two, drawn ones beyond."""
    if count <= 7:
        splits = np.arange(2 ** max(count - 1, 1) - 1)
        return np.array([[1] * len(splits)] + [[1 if (s >> k) & 1 else -1 for s in splits] for k in range(count - 1)])[:count]
    drawn = np.random.default_rng(seed).choice([-1, 1], (200, count, int(12 * np.log2(count))))
    apart = [min(np.sum(code[a] != code[b]) for a in range(count) for b in range(a)) for code in drawn]
    return drawn[int(np.argmax(apart))]


def trigrams(text: str) -> np.ndarray:
    """Bucket of every run of three bytes of the lower-cased text."""
    data = np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    return ((data[:-2] * 961 + data[1:-1] * 31 + data[2:]) * np.uint32(2654435761)) >> np.uint32(16)


def fit(samples: pa.Table) -> Model:
    """Learn from columns text and lang, reading one text at a time."""
    labels = samples.column("lang").to_pylist()
    languages = sorted(set(labels))
    codes = codewords(len(languages))
    labels = np.searchsorted(languages, labels)
    counts = np.zeros((len(languages), BUCKETS))

    def texts() -> Iterator[np.ndarray]:
        return (trigrams(text.as_py()) for text in samples.column("text"))

    for grams, label in zip(texts(), labels):
        # Each text counts the same, whatever its length.
        counts[label] += np.bincount(grams, minlength=BUCKETS) / len(grams)
    shares = (counts + 1e-7) / (counts + 1e-7).sum(axis=1, keepdims=True)
    weights = np.stack([np.log(shares[bit > 0].mean(axis=0)) - np.log(shares[bit < 0].mean(axis=0))
                        if (bit > 0).any() and (bit < 0).any() else np.zeros(BUCKETS) for bit in codes.T], axis=1)
    margins = np.array([weights[grams].mean(axis=0) for grams in texts()])
    right = np.mean(np.sign(margins) == codes[labels], axis=0) if len(labels) else np.zeros(codes.shape[1])
    return Model(languages, codes, weights.astype(np.float32), np.clip(2 * right - 1, 0.01, 1))


def predict(model: Model, text: str | None) -> tuple[str, float, bool]:
    """Language, score from 0 to 1, and whether another language is close."""
    if not text or not any(map(str.isalpha, text)) or not model.languages:
        return UNDETERMINED, 0.0, False
    grams = trigrams(text)
    margins = model.weights[grams].sum(axis=0) / np.sqrt(len(grams))
    losses = (np.logaddexp(0, -model.codes * margins) * model.trust).sum(axis=1)
    odds = np.exp(losses.min() - losses)
    odds /= odds.sum()
    best = int(odds.argmax())
    runner_up = np.partition(odds, -2)[-2] if len(odds) > 1 else 0.0
    return model.languages[best], float(odds[best]), bool(odds[best] - runner_up < AMBIGUOUS)


def learn(docs: DataFrame, sample: int = SAMPLE) -> Model:
    """Learn from about ``sample`` texts for each language in ``docs`` (doc_id, text, lang).

    The texts are chosen by a hash of doc_id.  Rows without language or letters teach nothing.
    """
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("doc_id", "text", "lang")
    counts = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not counts:
        return Model([], np.zeros((0, 1)), np.zeros((BUCKETS, 1), np.float32), np.ones(1))
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, sample / n))])
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < F.element_at(share, F.col("lang")) * (1 << 20)
    return fit(labelled.where(drawn).limit(2 * sample * len(counts)).select("text", "lang").toArrow())


def _predictor(model: Model) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [predict(model, text.as_py()) for text in batch.column("_read")]
            columns = [batch.column(i) for i, name in enumerate(batch.schema.names) if name != "_read"]
            names = [name for name in batch.schema.names if name != "_read"]
            kinds = (pa.string(), pa.float64(), pa.bool_())
            yield pa.RecordBatch.from_arrays(
                columns + [pa.array([row[i] for row in found], kind) for i, kind in enumerate(kinds)],
                names + ["lang_pred", "score", "ambiguous"])
    return run


def identify(docs: DataFrame, model: Model, keep: list[str]) -> DataFrame:
    """Columns ``keep`` of ``docs``, and the language of ``text``: lang_pred, score and ambiguous.

    Texts that are null or hold no letter are ``und`` with score 0.  Only the text decides.  Columns of ``keep``
    named like the three new ones are left out.
    """
    keep = [name for name in keep if name not in ("lang_pred", "score", "ambiguous")]
    kept = docs.select(*keep)
    fields = ", ".join(f"`{name}` {kind}" for name, kind in kept.dtypes)
    return docs.select(*keep, F.col("text").alias("_read")).mapInArrow(_predictor(model), f"{fields}, {SCHEMA}")


def held_out() -> Column:
    """Whether a document is kept from learning, to measure accuracy on."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from the labelled ones that aren't held out."""
    docs = spark.read.parquet(f"{root}/documents.parquet").withColumn("held_out", F.coalesce(held_out(), F.lit(False)))
    return identify(docs, learn(docs.where("NOT held_out")), ["doc_id", "held_out"])
