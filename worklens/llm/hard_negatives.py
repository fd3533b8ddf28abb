"""Hard negatives for contrastive training, found by a threshold algorithm over lists sorted by component.

For an anchor, the rows that belong with it (positives) are the most similar ones of its own label; the negatives of a
positive are the most similar rows of other labels that score a little below it, within a window.  Vectors become
whole numbers, so scores are exact.

The rows are cut into segments, each with one list of its rows for every component, sorted by value.  An anchor reads
each list from the end that its sign favours, and every row that it meets is scored in full.  No row that it hasn't met
can score more than the values reached give, so it stops once that threshold is below what its windows still need.
The best rows of all segments are then ranked together.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from worklens.session import cut_lineage

POSITIVES = 5
NEGATIVES = 5
LEAST, MOST = 80, 100
"""Per cent of the positive's score that a negative may have."""
SCALE = 256
LARGEST = 1 << 17
"""Components from here on would overflow the scores of long vectors."""
SEGMENT = 1 << 20
"""Components of all rows of a segment, which a task holds at once."""
BLOCK = 4096
"""Anchors, about, that are compared with all rows in one pass."""
LOWEST, HIGHEST = -(1 << 62), 1 << 62


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id, label and the vector in whole numbers, of the rows that can be compared; one for each vec_id."""
    fit = "vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND abs(x) < {})"
    row = F.struct(F.col("label").cast("long").alias("label"),
                   F.transform("embedding", lambda x: F.floor(SCALE * x.cast("double")).cast("int")).alias("vector"))
    return vectors.where(fit.format(LARGEST)).groupBy("vec_id").agg(F.min(row).alias("row")).select("vec_id", "row.*")


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of one matrix; shorter ones are filled up with zeros."""
    ends = vectors.offsets.to_numpy()
    sizes = np.diff(ends)
    held = np.zeros((len(vectors), width), np.int64)
    held[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
    return held


def _segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    held, size = [], 0
    for batch in filter(len, batches):
        held, size = [*held, batch], size + len(batch.column("vector").flatten())
        if size >= SEGMENT:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


class _Lists:
    """The rows of one segment, and for each component all of them in order of its value."""

    def __init__(self, segment: pa.Table, width: int):
        self.ids, self.labels = segment.column("vec_id").to_numpy(), segment.column("label").to_numpy()
        vectors = segment.column("vector").combine_chunks()
        self.rows = _matrix(vectors, max(width, int(np.diff(vectors.offsets.to_numpy()).max()), 1))
        self.order = np.argsort(self.rows.T, axis=1, kind="stable")
        self.values = np.take_along_axis(self.rows.T, self.order, axis=1)

    def best(self, anchor: np.ndarray, allowed: np.ndarray, windows: list[tuple[int, int]], count: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each window of scores, ids and scores of the first ``count`` allowed rows in it."""
        anchor = np.pad(anchor, (0, self.rows.shape[1] - len(anchor)))
        up, size = anchor >= 0, len(self.ids)
        met, scores, before, depth = np.zeros(size, bool), np.full(size, LOWEST), 0, max(16, size // 8)
        while True:
            depth = min(depth, size)
            fresh = np.zeros(size, bool)
            fresh[self.order[up, size - depth:size - before]] = True
            fresh[self.order[~up, before:depth]] = True
            fresh = np.flatnonzero(fresh & ~met)
            met[fresh] = True
            scores[fresh] = np.where(allowed[fresh], self.rows[fresh] @ anchor, LOWEST)
            threshold = anchor[up] @ self.values[up, size - depth] + anchor[~up] @ self.values[~up, depth - 1]
            if depth == size or all(threshold < self._needed(scores, window, count) for window in windows):
                break
            before, depth = depth, depth * 2
        for low, high in windows:
            inside = np.flatnonzero((scores >= low) & (scores <= high) & (scores > LOWEST))
            inside = inside[np.lexsort((self.ids[inside], -scores[inside]))][:count]
            yield self.ids[inside], scores[inside]

    @staticmethod
    def _needed(scores: np.ndarray, window: tuple[int, int], count: int) -> int:
        """The least score of a row that would still change the window."""
        if window[0] > window[1]:
            return HIGHEST
        inside = scores[(scores >= window[0]) & (scores <= window[1])]
        return int(np.partition(inside, -count)[-count]) if len(inside) >= count else window[0]


def _positives(anchors: pa.Table, count: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ids, labels, vectors = _anchors(anchors)
    for segment in _segments(batches):
        lists, found = _Lists(segment, vectors.shape[1]), []
        for anchor, label, vector in zip(ids, labels, vectors):
            allowed = (lists.labels == label) & (lists.ids != anchor)
            for others, scores in lists.best(vector, allowed, [(LOWEST + 1, HIGHEST)], count):
                found.append((np.full(len(others), anchor), others, scores))
        yield _batch(found, ["anchor_id", "positive_id", "positive_score"])


def _negatives(anchors: pa.Table, count: int, least: int, most: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ids, labels, vectors = _anchors(anchors)
    positives = anchors.column("positives").to_pylist()
    for segment in _segments(batches):
        lists, found = _Lists(segment, vectors.shape[1]), []
        for anchor, label, vector, near in zip(ids, labels, vectors, positives):
            # Whole scores from least to most per cent of the positive's, both included.
            windows = [(-(-least * one["positive_score"] // 100), most * one["positive_score"] // 100) for one in near]
            for one, (others, scores) in zip(near, lists.best(vector, lists.labels != label, windows, count)):
                same = np.ones(len(others), np.int64)
                found.append((same * anchor, same * one["positive_id"], others, same * one["positive_score"], scores))
        yield _batch(found, ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])


def _anchors(anchors: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    vectors = anchors.column("vector").combine_chunks()
    width = int(np.diff(vectors.offsets.to_numpy()).max())
    return anchors.column("vec_id").to_numpy(), anchors.column("label").to_numpy(), _matrix(vectors, width)


def _batch(found: list[tuple[np.ndarray, ...]], names: list[str]) -> pa.RecordBatch:
    columns = [np.concatenate(column) for column in zip(*found)] if found else [np.zeros(0, np.int64)] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns], names)


def _first(found: DataFrame, by: list[str], score: str, row: str, count: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(F.desc(score), row))
    return found.withColumn("rank", rank).where(F.col("rank") <= count)


def mine_hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES,
                        least: int = LEAST, most: int = MOST) -> DataFrame:
    """Negatives for each anchor (vec_id) and each of its positives among ``vectors`` (vec_id, label, embedding).

    Returns anchor_id, positive_id, rank, negative_id, positive_score and negative_score: the most similar rows of
    other labels that score ``least`` to ``most`` per cent of the positive, ties by smaller vec_id.

    Rows with a null vec_id, label or vector, or with a component that is null, not finite or beyond +-131,072, take no
    part.  Of rows that share a vec_id the one with the smallest label, then vector, counts.  Shorter vectors are filled
    up with zeros.  Anchors that aren't among the rows, or have no positive or no negative, give no rows; empty tables
    give an empty result.  Other columns are not read.
    """
    rows = cut_lineage(whole_vectors(vectors.select("vec_id", "label", "embedding")))
    chosen = cut_lineage(rows.join(anchors.select("vec_id").distinct(), "vec_id", "left_semi"))
    blocks, mined = math.ceil(chosen.count() / BLOCK), None
    for block in range(blocks):
        part = chosen.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block)
        asked = part.toArrow()
        if not asked.num_rows:
            continue
        near = rows.mapInArrow(partial(_positives, asked, positives), "anchor_id long, positive_id long, positive_score long")
        near = (_first(near, ["anchor_id"], "positive_score", "positive_id", positives).groupBy(F.col("anchor_id").alias("vec_id"))
                .agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")))
        asked = part.join(near, "vec_id").toArrow()
        if asked.num_rows:
            far = rows.mapInArrow(partial(_negatives, asked, negatives, least, most),
                                  "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
            mined = far if mined is None else mined.union(far)
    if mined is None:
        mined = rows.sparkSession.createDataFrame([], "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    return (_first(mined, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
