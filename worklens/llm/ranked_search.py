"""Ranked search of a whole corpus, by reading impact-sorted lists without random access.

The documents are cut into segments.  In each, every asked term has a list of the documents that hold it, by
descending impact (what the term adds to their score).  An item's lists are read in step, deeper each time.  What has
been read of a document is the least that it can score; the last impact read of each list it wasn't met in bounds what
may still come.  Reading ends when no document that could still reach the best ones has anything open, so that the
members, their order and their scores are all final.  The segments' best documents are then ranked together.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from worklens.llm import words
from worklens.session import cut_lineage

BEST = 10
DEPTH = 256
"""Entries of each list that are read at first; each further step reads four times as many."""
SEGMENT = 2_000_000
"""Entries of all lists of a segment, which a task holds at once."""
BLOCK = 200_000
"""Terms of all items that are searched for in one pass over the documents."""
TERM_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in words.LOWER_ASCII)
"""Terms are runs of ASCII letters, digits and any characters beyond ASCII; only A-Z are lower-cased."""


def _item_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in words.slices(batches):
        terms, owners = words.word_places(words.translated(part.column("text"), TERM_BYTES))
        yield pa.RecordBatch.from_arrays([part.column("item_id").take(pa.array(owners)), terms.cast(pa.string())], ["item_id", "term"])


def _count_terms(vocabulary: pa.Array, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of terms of each document, and which terms of the vocabulary it holds how often."""
    for part in words.slices(batches):
        terms, owners = words.word_places(words.translated(part.column("text"), TERM_BYTES))
        codes = pc.fill_null(pc.index_in(terms, vocabulary), -1).to_numpy(zero_copy_only=False)
        held, counts = np.unique((owners * len(vocabulary) + codes)[codes >= 0], return_counts=True)
        ends = np.searchsorted(held, np.arange(part.num_rows + 1) * len(vocabulary)).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array(np.bincount(owners, minlength=part.num_rows)),
             pa.ListArray.from_arrays(ends, (held % len(vocabulary)).astype(np.int32)),
             pa.ListArray.from_arrays(ends, counts.astype(np.int32))], ["doc_id", "n_terms", "terms", "counts"])


def _segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    held, size = [], 0
    for batch in filter(len, batches):
        held, size = [*held, batch], size + len(batch.column("terms").flatten())
        if size >= SEGMENT:
            yield pa.Table.from_batches(held).combine_chunks()
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _read_lists(docs: np.ndarray, impacts: np.ndarray, starts: np.ndarray, ends: np.ndarray, size: int, best: int) -> np.ndarray:
    """Scores of all documents of a segment; final for those that reach the best ones."""
    depth = DEPTH
    while True:
        stops = np.minimum(starts + depth, ends)
        read = np.concatenate([np.arange(start, stop) for start, stop in zip(starts, stops)])
        unread = np.where(stops < ends, impacts[stops - 1], 0)
        scores = np.bincount(docs[read], impacts[read], size)
        still = unread.sum() - np.bincount(docs[read], np.repeat(unread, stops - starts), size)
        last = np.partition(scores, -best)[-best] if size > best else 0
        if not ((still > 0) & (scores + still >= last)).any():
            return scores
        depth *= 4


def _search(weights: np.ndarray, items: list, asked: list, n_docs: int, n_terms: int, best: int,
            batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Best documents of each item in each segment."""
    for segment in _segments(batches):
        ids, lengths = segment.column("doc_id").to_numpy(), segment.column("n_terms").to_numpy()
        lists = segment.column("terms").combine_chunks()
        terms, docs = lists.flatten().to_numpy(), np.repeat(np.arange(len(ids)), np.diff(lists.offsets.to_numpy()))
        counts = segment.column("counts").combine_chunks().flatten().to_numpy().astype(np.int64)
        spread = 10 + 90 * lengths * n_docs // n_terms
        impacts = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * spread[docs]))
        order = np.lexsort((-impacts, terms))
        order = order[impacts[order] > 0]
        terms, docs, impacts = terms[order], docs[order], impacts[order]
        found = []
        for item, wanted in zip(items, asked):
            starts, ends = np.searchsorted(terms, wanted), np.searchsorted(terms, wanted, side="right")
            filled = starts < ends
            if filled.any():
                scores = _read_lists(docs, impacts, starts[filled], ends[filled], len(ids), best)
                top = np.flatnonzero(scores >= max(1, np.partition(scores, -best)[-best] if len(ids) > best else 1))
                top = top[np.lexsort((ids[top], -scores[top]))][:best]
                found.append((np.full(len(top), item), ids[top], scores[top].astype(np.int64)))
        if found:
            item_ids, doc_ids, scores = (np.concatenate(column) for column in zip(*found))
            yield pa.RecordBatch.from_arrays([pa.array(item_ids), pa.array(doc_ids), pa.array(scores)], ["number", "doc_id", "score"])


def _search_block(docs: DataFrame, asked: pa.Table, best: int) -> DataFrame:
    """Best documents for the (item_id, term) rows of ``asked``."""
    spark = docs.sparkSession
    vocabulary = pc.unique(asked.column("term"))
    items = pc.unique(asked.column("item_id"))
    counted = cut_lineage(docs.mapInArrow(partial(_count_terms, vocabulary), "doc_id long, n_terms long, terms array<int>, counts array<int>")
                          .where("n_terms > 0"))
    n_docs, n_terms = counted.agg(F.count(F.lit(1)), F.sum("n_terms")).first()
    holders = np.zeros(len(vocabulary), np.int64)
    for term, held in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[term] = held
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(held) + 1))) for held in holders], np.int64)
    pairs = np.stack([pc.index_in(asked.column("item_id"), items).to_numpy(), pc.index_in(asked.column("term"), vocabulary).to_numpy()])
    pairs = pairs[:, np.argsort(pairs[0], kind="stable")]
    lists = np.split(pairs[1], np.flatnonzero(np.diff(pairs[0])) + 1)
    found = counted.mapInArrow(partial(_search, weights, list(range(len(items))), lists, n_docs, n_terms or 1, best),
                               "number long, doc_id long, score long")
    names = spark.createDataFrame(list(enumerate(items.to_pylist())), "number long, item_id long")
    return found.join(F.broadcast(names), "number").select("item_id", "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """item_id, rank, doc_id and score of the ``best`` documents (doc_id, text) for each item (item_id, text).

    A term's weight falls with the number of documents that hold it, and its share in a document's score grows with
    its occurrences there, less so in long documents.  All sums are whole numbers, so equal scores are exactly equal;
    they rank by ascending doc_id.  Documents that share no weighty term with an item aren't returned.

    Null and empty texts have no terms.  Rows that share an item_id are one item with the terms of all of them; a
    repeated document row is ranked as often as it occurs.  Documents without an id aren't searched.  Empty tables
    give an empty result.  Other columns are not read.
    """
    docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    asked = cut_lineage(items.select("item_id", "text").mapInArrow(_item_terms, "item_id long, term string").distinct())
    blocks, found = math.ceil(asked.count() / BLOCK), None
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow()
        if part.num_rows:
            ranked = _search_block(docs, part, best)
            found = ranked if found is None else found.union(ranked)
    if found is None:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).select("item_id", "rank", "doc_id", "score")


def benchmark_sources(spark: SparkSession, root: str) -> DataFrame:
    """The documents of the corpus that each benchmark item's words lead to first."""
    return rank_documents(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
