"""Words of text columns as flat hash arrays, for the steps that run inside Arrow batches.

A word is a run of characters other than the six ASCII white-space characters.  Equal words have equal
hashes in every process; null texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

LOWER_ASCII = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each part holds at most ``limit`` bytes of text, or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(sizes), 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def translated(texts: pa.Array, table: bytes) -> pa.Array:
    """Texts with every byte replaced by ``table``, which has to leave bytes beyond ASCII as they are."""
    texts = pa.concat_arrays([texts.cast(pa.large_string())])
    valid, offsets, data = texts.buffers()
    changed = pa.py_buffer((data.to_pybytes() if data else b"").translate(table))
    return pa.Array.from_buffers(pa.large_string(), len(texts), [valid, offsets, changed], offset=texts.offset)


def lower_ascii(texts: pa.Array) -> pa.Array:
    """Lower-case A-Z and leave every other character as it is."""
    return translated(texts, LOWER_ASCII)


def word_places(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of all texts, and for each the number of its text; null texts have none."""
    parts = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words, bounds = parts.flatten(), parts.offsets.to_numpy()
    filled = pc.greater(pc.binary_length(words), 0)
    owners = np.repeat(np.arange(len(texts)), np.diff(bounds))
    return words.filter(filled), owners[filled.to_numpy(zero_copy_only=False)]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and where each text's words start (one more entry than texts)."""
    parts = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words, bounds = parts.flatten(), parts.offsets.to_numpy()
    filled = pc.greater(pc.binary_length(words), 0).to_numpy(zero_copy_only=False)
    before = np.concatenate([[0], np.cumsum(filled)])
    coded = words.dictionary_encode()
    known = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False).astype(object), categorize=False)
    hashes = known[coded.indices.to_numpy()[filled]] if len(known) else np.zeros(0, np.uint64)
    return hashes, before[bounds - bounds[0]]


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each place on; windows may run over the end of a text."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for k in range(length):
        total = total * GOLDEN + hashes[k:k + count]
    return mixed(total)


def places_left(bounds: np.ndarray) -> np.ndarray:
    """For each word, how many words its text has from there on."""
    return np.repeat(bounds[1:], np.diff(bounds)) - np.arange(bounds[-1])
