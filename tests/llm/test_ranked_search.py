import math
import re
from collections import Counter

from worklens.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda letter: letter[0].lower(), text or ""))


def ranked_one_by_one(docs, items, best):
    """Score every document for every item."""
    held = [(doc_id, Counter(terms(text))) for doc_id, text in docs if terms(text)]
    length = sum(sum(counts.values()) for _, counts in held)
    holders = Counter(term for _, counts in held for term in counts)
    found = []
    for item in sorted({item for item, _ in items}):
        asked, scored = {term for one, text in items if one == item for term in terms(text)}, []
        for doc_id, counts in held:
            spread = 10 + 90 * sum(counts.values()) * len(held) // length
            scored.append((-sum(math.floor(1000 * math.log((2 * len(held) + 2) / (2 * holders[term] + 1)))
                                * (1_000_000_000 * counts[term] // (1000 * counts[term] + 8 * spread)) for term in asked), doc_id))
        found += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:best], 1) if score]
    return found


def test_ranks_equal_those_from_scoring_every_document(spark, docs, rows, monkeypatch):
    items = [(n, " ".join((rows[n * 7][1] or "").split()[:12 + n])) for n in range(12)]
    items += [(20, None), (21, "nowhere"), (22, "SAME one, two!"), (23, "w1 w2"), (23, "w3"), (24, "ÄÖÜ äöü ß x")]
    asked = spark.createDataFrame([(*item, 1.0) for item in items], "item_id long, text string, score double")
    wanted = ranked_one_by_one([(row[0], row[1]) for row in rows], items, 10)
    for depth, segment, block in ((256, 2_000_000, 200_000), (1, 500, 40)):
        for name, value in (("DEPTH", depth), ("SEGMENT", segment), ("BLOCK", block)):
            monkeypatch.setattr(ranked_search, name, value)
        assert sorted(map(tuple, ranked_search.rank_documents(docs, asked).collect())) == wanted


def test_empty_tables_and_repeated_rows(spark, no_docs):
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    twice = spark.createDataFrame([(5, "a"), (5, "a"), (6, "c"), (7, "c d"), (8, "e"), (None, "a")], "doc_id long, text string")
    assert ranked_search.rank_documents(no_docs, items).collect() == []
    assert ranked_search.rank_documents(twice, items.limit(0)).collect() == []
    assert [(row.rank, row.doc_id) for row in ranked_search.rank_documents(twice, items).orderBy("rank").collect()] == [(1, 5), (2, 5)]
