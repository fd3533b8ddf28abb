"""Quality rules from how well public tokenizers' vocabularies fit a text.

Tokenizers spend few tokens on ordinary prose.  Random strings, broken encodings and boilerplate stand out by few
characters a token, many characters spelled out in bytes, or tokens that are more or less varied than usual.  What is
usual differs between languages and scripts, so each gets bands of its own, set around the middle half of all its
texts.  Plain counts of words, symbols, repeated lines and repeated phrases reject the worst texts beforehand.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worklens.llm import words
from worklens.llm.joins import sized
from worklens.session import cut_lineage

PIECES = "piece_bpe_32k.model"
"""Vocabulary that spells unknown characters in bytes."""
MANY_LANGUAGES = "byte_bpe_multi_50k.tiktoken"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
"""How the second vocabulary parts a text before it merges bytes."""
STRETCH = 50
"""Tokens in which variety is measured; texts are cut into stretches of 50 to 99, so that long ones compare with short ones."""
LEAST_WORDS = 50
MOST_REPEATED = 50
"""Per cent of the words that may belong to repeated phrases."""
PHRASE = 3
MARGIN = 6.0
"""Bands reach so many times the middle half's width beyond it."""
MEASURES = ["chars_per_piece", "chars_per_token", "byte_share", "token_variety"]
SCRIPTS = {"Latin": (0x41, 0x5A, 0x61, 0x7A, 0xC3, 0xCA), "Greek": (0xCD, 0xCF), "Cyrillic": (0xD0, 0xD4), "Hebrew": (0xD6, 0xD7),
           "Arabic": (0xD8, 0xDB), "Indic": (0xE0, 0xE1), "East Asian": (0xE3, 0xED)}
"""First bytes of the letters of each script in UTF-8, as ranges."""
COUNTS = "doc_id long, lang string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, script string"
SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
FIRST_BYTES = (np.arange(256) & 0xC0) != 0x80


def _per_text(texts: pa.Array, chosen: np.ndarray) -> np.ndarray:
    """How many of the chosen bytes each text has."""
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    held = np.concatenate([[0], np.cumsum(chosen[np.frombuffer(data or b"", np.uint8)])])
    return np.diff(held[ends])


def _script(texts: pa.Array) -> pa.Array:
    """The script that most letters of each text belong to."""
    places, counts = np.arange(256), []
    for ranges in SCRIPTS.values():
        inside = [(places >= low) & (places <= high) for low, high in zip(ranges[::2], ranges[1::2])]
        counts.append(_per_text(texts, np.any(inside, axis=0)))
    return pa.array(np.array(list(SCRIPTS))[np.argmax(counts, axis=0)])


def _repeated_lines(texts: pa.Array) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text."""
    parts = pc.split_pattern(texts, "\n")
    lines, owners = parts.flatten(), np.repeat(np.arange(len(texts)), np.diff(parts.offsets.to_numpy()))
    filled = pc.greater(pc.binary_length(pc.ascii_trim_whitespace(lines)), 0)
    owners, lines = owners[filled.to_numpy(zero_copy_only=False)], lines.filter(filled).dictionary_encode()
    kinds = np.unique(owners * max(1, len(lines.dictionary)) + lines.indices.to_numpy()) // max(1, len(lines.dictionary))
    return np.bincount(owners, minlength=len(texts)) - np.bincount(kinds, minlength=len(texts))


def _repeated_words(codes: np.ndarray, owners: np.ndarray, count: int) -> np.ndarray:
    """Words of each text that lie in a phrase found twice or more in it."""
    if len(codes) < PHRASE:
        return np.zeros(count, np.int64)
    # Phrases are named by pairs of names, so different ones never share a name.
    names = np.unique(owners * (codes.max() + 1) + codes, return_inverse=True)[1]
    first, size = names, len(names)
    for step in range(1, PHRASE):
        first = np.unique(first[:size - step] * size + names[step:], return_inverse=True)[1]
    whole = owners[:len(first)] == owners[PHRASE - 1:]
    repeated = whole & (np.bincount(first[whole], minlength=size)[first] > 1)
    covered = np.zeros(size, bool)
    for step in range(PHRASE):
        covered[step:step + len(first)] |= repeated
    return np.bincount(owners[covered], minlength=count)


def _variety(tokens: np.ndarray, owners: np.ndarray, count: int) -> np.ndarray:
    """Mean entropy of the tokens in stretches of each text, as a share of the most possible."""
    sizes = np.bincount(owners, minlength=count)
    places = np.arange(len(owners)) - (np.cumsum(sizes) - sizes)[owners]
    parts = np.maximum(1, sizes // STRETCH)
    stretch = (np.cumsum(parts) - parts)[owners] + places * parts[owners] // np.maximum(1, sizes[owners])
    span, total = int(tokens.max(initial=0)) + 1, int(parts.sum())
    kinds, held = np.unique(stretch * span + tokens, return_counts=True)
    long = np.maximum(2, np.bincount(stretch, minlength=total))
    entropy = np.log2(long) - np.bincount(kinds // span, held * np.log2(held), total) / long
    return np.bincount(np.repeat(np.arange(count), parts), entropy / np.log2(long), count) / parts


def _vocabularies(folder: str):
    """Functions that turn a list of words into lists of tokens, and which tokens of the first stand for a byte."""
    import sentencepiece
    import tiktoken

    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECES))
    in_bytes = np.array([pieces.is_byte(token) for token in range(pieces.get_piece_size())])
    with open(os.path.join(folder, MANY_LANGUAGES), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    merges = tiktoken.Encoding("many languages", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    return (lambda found: pieces.encode(found, num_threads=1)), in_bytes, (lambda found: [merges.encode_ordinary(" " + word) for word in found])


def _measure(folder: str, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pieces, in_bytes, merges = _vocabularies(folder)
    for part in words.slices(batches):
        texts, count = pa.concat_arrays([pc.fill_null(part.column("text"), "").cast(pa.large_string())]), part.num_rows
        found, owners = words.word_places(texts)
        coded = found.dictionary_encode()
        codes, known = coded.indices.to_numpy().astype(np.int64), coded.dictionary.to_pylist()
        n_words, word_chars = np.bincount(owners, minlength=count), _per_text(texts, FIRST_BYTES & ~SPACE)
        # Tokens never reach over white space, so each different word is cut once.
        lists = pieces(known)
        sizes, flat = np.array([len(one) for one in lists], np.int64), np.fromiter(chain.from_iterable(lists), np.int64)
        held = sizes[codes]
        tokens = flat[np.repeat((np.cumsum(sizes) - sizes)[codes] - (np.cumsum(held) - held), held) + np.arange(held.sum())]
        token_owners = np.repeat(owners, held)
        n_pieces = np.maximum(1, np.bincount(token_owners, minlength=count))
        n_tokens = np.maximum(1, np.bincount(owners, np.array([len(one) for one in merges(known)], np.int64)[codes], count))
        yield pa.RecordBatch.from_arrays([
            part.column("doc_id"), part.column("lang"), pa.array(n_words), pa.array(word_chars), pa.array(_per_text(texts, SYMBOLS)),
            pa.array(_repeated_lines(texts)), pa.array(_repeated_words(codes, owners, count)), _script(texts),
            pa.array(word_chars / n_pieces), pa.array(word_chars / n_tokens),
            pa.array(np.bincount(token_owners, in_bytes[tokens], count) / n_pieces), pa.array(_variety(tokens, token_owners, count)),
        ], [column.split()[0] for column in COUNTS.split(", ")] + MEASURES)


def bands(measured: DataFrame, margin: float = MARGIN) -> DataFrame:
    """Lowest and highest usual value of each measure for each group, from all texts that pass the plain counts."""
    quarters = [F.percentile_approx(name, [0.25, 0.75], 1000).alias(name) for name in MEASURES]
    found = measured.where("NOT base_failed").groupBy("usual_for").agg(*quarters)
    reach = {name: margin * F.greatest(F.get(name, 1) - F.get(name, 0), F.lit(0.02)) for name in MEASURES}
    return found.select("usual_for", *[F.struct((F.get(name, 0) - reach[name]).alias("low"), (F.get(name, 1) + reach[name]).alias("high"))
                                       .alias(f"{name}_band") for name in MEASURES])


def judge_quality(docs: DataFrame, folder: str, margin: float = MARGIN) -> DataFrame:
    """Counts, measures and verdict for each row of ``docs`` (doc_id, text, lang); ``folder`` holds the vocabularies.

    ``base_failed`` marks texts of under 50 words, or with more than half of them in phrases of three words that occur
    again in the text.  Other texts are kept unless a measure lies outside the band of their language, or of their
    script where the language is null.

    Null and empty texts have no words and fail.  Repeated rows are judged, and count for the bands, each by itself; rows
    without doc_id are judged like others.  An empty table gives an empty result.  Other columns are not read.
    """
    measured = docs.select("doc_id", "text", F.col("lang").cast("string").alias("lang")).mapInArrow(
        partial(_measure, folder), COUNTS + "".join(f", {name} double" for name in MEASURES))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    measured = cut_lineage(measured.withColumns({"base_failed": failed, "usual_for": F.coalesce("lang", "script")}).drop("lang", "script"))
    usual = cut_lineage(bands(measured, margin))
    fits = [F.col(name).between(F.col(f"{name}_band.low"), F.col(f"{name}_band.high")) for name in MEASURES]
    odd = F.array_compact(F.array(*[F.when(~fit, F.lit(name)) for name, fit in zip(MEASURES, fits)]))
    return (measured.join(sized(usual, usual.count()), "usual_for", "left")
            .withColumn("unusual", F.when(F.col("base_failed"), F.array().cast("array<string>")).otherwise(odd))
            .withColumn("kept", ~F.col("base_failed") & (F.size("unusual") == 0))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                    "usual_for", *MEASURES, "unusual"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document of the corpus, by the vocabularies in the folder that TOKENIZER_DIR names."""
    return judge_quality(spark.read.parquet(f"{root}/documents.parquet"), os.environ["TOKENIZER_DIR"])
