import re

import pytest

from worklens.llm import substrings

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def removed_by_hand(rows, length):
    texts = {doc: WORD.findall(text or "") for doc, text in rows}
    first = {}
    for doc in sorted(texts, reverse=True):
        for i in range(len(texts[doc]) - length + 1):
            first[tuple(texts[doc][i:i + length])] = doc
    out = {}
    for doc, words in texts.items():
        gone = set()
        for i in range(len(words) - length + 1):
            if first[tuple(words[i:i + length])] < doc:
                gone.update(range(i, i + length))
        out[doc] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    return out


@pytest.mark.parametrize("length", [13, 4])
def test_removes_what_smaller_documents_hold(docs, rows, length):
    found = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in substrings.remove_repeats(docs, length).collect()}
    assert found == removed_by_hand([row[:2] for row in rows], length)


@pytest.mark.parametrize("period", range(2, 20))
def test_any_two_places_can_step_into_the_cover(period):
    cover = substrings.difference_cover(period)
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_odd_rows(spark, no_docs):
    text = "a b c d e f g h i j k l m n"
    odd = spark.createDataFrame([(None, text), (2, text), (2, text), (3, text + " x"), (4, None)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.n_removed) for r in substrings.remove_repeats(odd).collect()) == [(0, 0), (2, 0), (2, 0), (3, 14), (4, 0)]
    assert substrings.remove_repeats(no_docs).count() == 0
