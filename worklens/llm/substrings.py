"""Passages that repeat across documents, found by anchors at the places of a difference cover.

Windows of ``length`` words are compared.  Hashing all of them would ship every word once.  Instead, shorter
anchors are hashed, and only where the word's place modulo a period lies in a difference cover: for any two
places there is a step below the period that takes both into the cover.  So two equal windows always share an
anchor at the same step.  Only windows around shared anchors are then hashed in full and compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worklens.llm import words

LENGTH = 13
FOUND = "doc_id long, place int"
ASKED = "part int, settled boolean, docs array<long>, places array<int>, keys array<long>"


def difference_cover(period: int) -> list[int]:
    """Places below ``period`` whose differences, modulo it, give every number."""
    cover, open_steps = [0], set(range(1, period))
    while open_steps:
        def closed(place: int) -> set[int]:
            return {(place - c) % period for c in cover} | {(c - place) % period for c in cover}
        best = max(range(period), key=lambda place: len(open_steps & closed(place)))
        open_steps -= closed(best)
        cover.append(best)
    return sorted(cover)


def _first_holders(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row, the smallest document with its key, and whether several documents have the key."""
    order = np.lexsort((docs, keys))
    sorted_keys, sorted_docs = keys[order], docs[order]
    starts = np.flatnonzero(np.concatenate([[True], sorted_keys[1:] != sorted_keys[:-1]])) if len(keys) else np.zeros(0, int)
    sizes = np.diff(np.append(starts, len(keys)))
    first, several = np.empty_like(docs), np.empty(len(docs), bool)
    first[order] = np.repeat(sorted_docs[starts], sizes)
    several[order] = np.repeat(sorted_docs[starts] != sorted_docs[starts + sizes - 1], sizes)
    return first, several


def _lists(values: np.ndarray, ends: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(values, kind))


def _ask(parts: int, keys: np.ndarray, docs: np.ndarray, places: np.ndarray, earlier: bool) -> Iterator[pa.RecordBatch]:
    """Rows that ask, for each key, which documents hold it.

    Of the documents here only the smallest asks, so a key that everyone has is asked about once for each batch.
    The others already know the answer; it travels along as settled.
    """
    first, several = _first_holders(keys, docs)
    known = docs != first if earlier else several
    target = (keys >> np.uint64(40)).astype(np.int64) % parts
    for settled, chosen in ((False, docs == first), (True, known)):
        rows = np.flatnonzero(chosen)
        # What is settled goes to any part, the rest to the part of its key.
        goal = docs[rows] % parts if settled else target[rows]
        order = np.argsort(goal, kind="stable")
        rows, goal = rows[order], goal[order]
        used, counts = np.unique(goal, return_counts=True)
        if len(used):
            ends = np.cumsum(counts)
            sent = np.zeros(0, np.int64) if settled else keys[rows].view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(used, pa.int32()), pa.array([settled] * len(used)), _lists(docs[rows], ends, pa.int64()),
                 _lists(places[rows], ends, pa.int32()), _lists(sent, np.zeros_like(ends) if settled else ends, pa.int64())],
                ["part", "settled", "docs", "places", "keys"])


def _found(docs: np.ndarray, places: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(docs, pa.int64()), pa.array(places, pa.int32())], ["doc_id", "place"])


def _answer(earlier: bool) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """All keys of a part come together here; places whose key is shared come out."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked: list[tuple[np.ndarray, ...]] = []
        for batch in batches:
            for settled in (True, False):
                rows = batch.filter(pc.equal(batch.column("settled"), settled))
                docs, places, keys = (rows.column(name).flatten().to_numpy(zero_copy_only=False) for name in ("docs", "places", "keys"))
                if settled and len(docs):
                    yield _found(docs, places)
                elif len(docs):
                    asked.append((docs, places, keys))
        if asked:
            docs, places, keys = (np.concatenate(column) for column in zip(*asked))
            first, several = _first_holders(keys, docs)
            chosen = docs != first if earlier else several
            if chosen.any():
                yield _found(docs[chosen], places[chosen])
    return run


def _shared(asked: DataFrame, parts: int, earlier: bool) -> DataFrame:
    """doc_id and the places whose key other documents (``earlier``: smaller ones) hold too."""
    answers = asked.repartitionById(parts, F.col("part")).mapInArrow(_answer(earlier), FOUND)
    return answers.groupBy("doc_id").agg(F.collect_list("place").alias("places"))


def _anchors(length: int, parts: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    period = length // 2 + 1
    anchor, cover = length - period + 1, np.isin(np.arange(period), difference_cover(period))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in words.slices(batches):
            hashes, bounds = words.word_hashes(part.column("text"))
            keys, left = words.window_hashes(hashes, anchor), words.places_left(bounds)[:max(0, len(hashes) - anchor + 1)]
            places = np.arange(len(keys)) - np.repeat(bounds[:-1], np.diff(bounds))[:len(keys)]
            chosen = (left >= anchor) & cover[places % period]
            docs = np.repeat(part.column("doc_id").to_numpy(), np.diff(bounds))[:len(keys)]
            # Half of each hash is enough to find candidates, and takes half the room.
            yield from _ask(parts, keys[chosen] & np.uint64(0xFFFFFFFF00000000), docs[chosen], places[chosen], False)
    return run


def _windows(length: int, parts: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    period = length // 2 + 1

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in words.slices(batch.filter(pc.is_valid(batch.column("places"))) for batch in batches):
            hashes, bounds = words.word_hashes(part.column("text"))
            keys = words.window_hashes(hashes, length)
            left = words.places_left(bounds)[:len(keys)]
            # A window is a candidate if a shared anchor begins in its first ``period`` words.
            shared = np.concatenate([[0], np.cumsum(_marked(part.column("places"), bounds))])
            here = np.arange(len(keys))
            chosen = (left >= length) & (shared[here + period] > shared[here])
            places = here - np.repeat(bounds[:-1], np.diff(bounds))[:len(keys)]
            docs = np.repeat(part.column("doc_id").to_numpy(), np.diff(bounds))[:len(keys)]
            yield from _ask(parts, keys[chosen], docs[chosen], places[chosen], True)
    return run


def _marked(places: pa.Array, bounds: np.ndarray) -> np.ndarray:
    """Which words of all texts are at the places listed for their text."""
    marked = np.zeros(bounds[-1], bool)
    sizes = pc.fill_null(pc.list_value_length(places), 0).to_numpy(zero_copy_only=False)
    marked[places.flatten().to_numpy(zero_copy_only=False) + np.repeat(bounds[:-1], sizes)] = True
    return marked


def _remove(length: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in words.slices(batches):
            texts = [(text.as_py() or "").encode("utf-8", "replace").split() for text in part.column("text")]
            bounds = np.concatenate([[0], np.cumsum([len(text) for text in texts])]).astype(int)
            starts = np.cumsum(_marked(part.column("places"), bounds))
            covered = starts > np.concatenate([np.zeros(length, int), starts])[:len(starts)]
            kept = [b" ".join([word for word, gone in zip(text, covered[a:b]) if not gone] if covered[a:b].any() else text)
                    for text, a, b in zip(texts, bounds, bounds[1:])]
            removed = [int(covered[a:b].sum()) for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.diff(bounds), pa.int64()), pa.array(removed, pa.int64()),
                 pa.array([text.decode() for text in kept], pa.string())], ["doc_id", "n_words", "n_removed", "text"])
    return run


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Remove every word that lies in a window of ``length`` words also found in a document of smaller id.

    Returns doc_id, n_words, n_removed and text (the words kept, joined by spaces) for each row of ``docs``
    (doc_id, text).  Words are compared as they are written.  Texts that are null or shorter than a window
    lose nothing.  Rows without doc_id neither lose words nor count as earlier ones; rows that share a doc_id
    count as one document.  Other columns are not read.
    """
    if length < 2:
        raise ValueError("length must be at least 2")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select("doc_id", "text")
    anchors = docs.where("doc_id IS NOT NULL").mapInArrow(_anchors(length, parts), ASKED)
    near = docs.join(_shared(anchors, parts, False), "doc_id", "left")
    # Both joins read the same shuffled texts; a filter here would make Spark shuffle them twice.
    windows = near.mapInArrow(_windows(length, parts), ASKED)
    repeats = docs.join(_shared(windows, parts, True), "doc_id", "left")
    return repeats.mapInArrow(_remove(length), "doc_id long, n_words long, n_removed long, text string")


def kept_text_digests(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its number of words, how many repeat earlier documents, and a digest of the rest."""
    kept = remove_repeats(spark.read.parquet(f"{root}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
