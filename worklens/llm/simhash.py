"""SimHash fingerprints of texts, and search for fingerprints within a Hamming radius.

Every pair of neighbouring words votes, once for each time it occurs, on the 256 bits of the fingerprint with
the bits of its own hash.  To find close fingerprints, these are cut into blocks, one more than the radius:
within the radius, at least one block is equal.  Each block has a table that is keyed by it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from worklens.llm import words
from worklens.session import cut_lineage

PARTS = 4
BITS = 64 * PARTS
RADIUS = 15
"""One changed word moves about ten bits in a text of 240 words, and more in shorter ones."""
LANES, LANE = np.uint64(0x0001000100010001), 16
MOST = (1 << LANE) - 1
CHUNK = 2048
"""Fingerprints of one key are compared in chunks of so many, so that no task has to hold all of them."""


def _bit_votes(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each run of hashes, how many have each of the 64 bits set."""
    votes = np.zeros((len(starts), 64), np.int64)
    for shift in range(LANE):
        # Four counters of 16 bits share a word; callers keep runs short enough for them.
        sums = np.add.reduceat((hashes >> np.uint64(shift)) & LANES, starts)
        for lane in range(64 // LANE):
            votes[:, shift + lane * LANE] = (sums >> np.uint64(lane * LANE)) & np.uint64(MOST)
    return votes


def fingerprints(texts: pa.Array) -> np.ndarray:
    """One row of bytes for each text; texts without words have all bits unset."""
    hashes, bounds = words.word_hashes(texts)
    sizes = np.diff(bounds)
    found = np.zeros((len(texts), BITS // 8), np.uint8)
    if not len(hashes):
        return found
    before = np.concatenate([[np.uint64(0)], hashes[:-1]])
    before[bounds[:-1][sizes > 0]] = 0
    terms = words.mixed(before * words.GOLDEN + hashes)
    runs = np.concatenate([np.arange(start, stop, MOST) for start, stop in zip(bounds, bounds[1:])])
    owner = np.searchsorted(bounds, runs, side="right") - 1
    for part in range(PARTS):
        votes = np.zeros((len(texts), 64), np.int64)
        np.add.at(votes, owner, _bit_votes(words.mixed(terms + np.uint64(part) * words.GOLDEN), runs))
        found[:, part * 8:part * 8 + 8] = np.packbits(2 * votes > sizes[:, None], axis=1)
    return found


def _add_fingerprints(columns: dict[str, str]):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices([batch], next(iter(columns))):
                arrays = {name: part.column(name) for name in part.schema.names if name not in columns}
                for column, name in columns.items():
                    arrays[name] = pa.array([row.tobytes().hex() for row in fingerprints(part.column(column))], pa.string())
                yield pa.RecordBatch.from_pydict(arrays)
    return run


def add_fingerprints(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Replace each text column by its fingerprint, 64 hex digits, under the name given for it.

    Null and empty texts share the fingerprint of zeros.
    """
    kept = [f"`{name}` {kind}" for name, kind in docs.dtypes if name not in columns]
    return docs.mapInArrow(_add_fingerprints(columns), ", ".join(kept + [f"`{name}` string" for name in columns.values()]))


def _likeness(left: str, right: str) -> Column:
    """Share of bits that are equal."""
    apart = sum((F.bit_count(F.conv(F.substring(left, i, 8), 16, 10).cast("long").bitwiseXOR(
        F.conv(F.substring(right, i, 8), 16, 10).cast("long"))) for i in range(1, BITS // 4, 8)), F.lit(0))
    return 1 - apart / F.lit(float(BITS))


def find_near(prints: DataFrame, queries: DataFrame, radius: int = RADIUS) -> DataFrame:
    """For each fingerprint of ``queries``, how many rows of ``prints`` lie within ``radius`` bits.

    Both have a column ``fingerprint``.  Returns one row for each distinct query: fingerprint and n_near, which
    counts the query itself where it is among ``prints``.  Null fingerprints match nothing.
    """
    blocks = radius + 1
    if (BITS // 8) % blocks:
        raise ValueError(f"{radius + 1} blocks don't divide {BITS // 8} bytes")
    width = BITS // 8 // blocks
    keys = F.posexplode(F.array(*[F.substring("fingerprint", 1 + b * width, width) for b in range(blocks)]))
    tables = []
    for frame in (prints, queries):
        # Bytes take half the room of hex digits in every block's table.
        distinct = frame.where("fingerprint IS NOT NULL").groupBy(F.unhex("fingerprint").alias("fingerprint")).agg(F.count(F.lit(1)).alias("n"))
        chunk = F.pmod(F.xxhash64("fingerprint"), F.greatest(F.lit(1), F.col("held") / CHUNK).cast("int"))
        rows = distinct.select("fingerprint", "n", keys.alias("block", "key"))
        held = rows.groupBy("block", "key").agg(F.count(F.lit(1)).alias("held"))
        tables.append(rows.join(held, ["block", "key"]).groupBy("block", "key", chunk.alias("chunk"))
                      .agg(F.collect_list("fingerprint").alias("prints"), F.collect_list("n").alias("counts")))
    stored, asked = tables
    pairs = asked.select("block", "key", F.col("prints").alias("asked")).join(
        stored.select("block", "key", "prints", "counts"), ["block", "key"])
    return (pairs.select("block", "asked", "prints", "counts")
            .mapInArrow(_count_near(radius, width), "fingerprint string, n_near long")
            .groupBy("fingerprint").agg(F.sum("n_near").alias("n_near")))


def _count_near(radius: int, width: int):
    def bits(prints: list[bytes]) -> np.ndarray:
        return np.frombuffer(b"".join(prints), np.uint64).reshape(len(prints), PARTS)

    def cut(prints: list[bytes]) -> np.ndarray:
        return np.frombuffer(b"".join(prints), f"V{width}").reshape(len(prints), -1)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                stored, blocks, counts = bits(row["prints"]), cut(row["prints"]), np.array(row["counts"])
                totals = []
                for query, own in zip(bits(row["asked"]), cut(row["asked"])):
                    near = np.bitwise_count(stored ^ query).sum(axis=1) <= radius
                    # A pair with several equal blocks counts in the first one's table only.
                    near &= ~(blocks[:, :row["block"]] == own[:row["block"]]).any(axis=1)
                    totals.append(int(counts[near].sum()))
                yield pa.RecordBatch.from_pydict({"fingerprint": pa.array([found.hex() for found in row["asked"]], pa.string()),
                                                  "n_near": pa.array(totals, pa.int64())})
    return run


def compare_edits(pairs: DataFrame, query_step: int = 20) -> DataFrame:
    """Fingerprint texts and their edits (doc_id, text, edited, next_id) and say how alike they are.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next (likeness
    to the edited text and to document next_id, from 0 to 1), and for ids divisible by ``query_step`` n_near: how
    many documents have a fingerprint within ``RADIUS`` bits.  Null texts count as empty.
    """
    prints = cut_lineage(add_fingerprints(
        pairs.select("doc_id", "next_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("edited", F.lit("")).alias("edited"))
        .withColumn("n_chars", F.length("text").cast("long"))
        .withColumn("edited_sha256", F.sha2(F.col("edited").cast("binary"), 256)),
        {"text": "fingerprint", "edited": "edited_fingerprint"}))
    following = prints.groupBy(F.col("doc_id").alias("next_id")).agg(F.min("fingerprint").alias("next_fingerprint"))
    asked = F.col("doc_id") % query_step == 0
    near = find_near(prints, prints.where(asked)).select(F.col("fingerprint"), "n_near")
    return (prints.join(following, "next_id", "left").join(near, "fingerprint", "left")
            .select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                    _likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
                    _likeness("fingerprint", "next_fingerprint").alias("near_next"),
                    F.when(asked, F.col("n_near")).alias("n_near")))
