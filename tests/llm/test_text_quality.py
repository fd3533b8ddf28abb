import os
import random
import re

from worklens.llm import text_quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counted_one_by_one(text):
    found = WORD.findall(text or "")
    phrases = [tuple(found[at:at + 3]) for at in range(len(found) - 2)]
    repeated = {at + step for at, phrase in enumerate(phrases) if phrases.count(phrase) > 1 for step in range(3)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (len(found), sum(map(len, found)), sum(text.count(symbol) for symbol in "#*$%&|<>") if text else 0,
            len(lines) - len(set(lines)), len(repeated), len(found) < 50 or 100 * len(repeated) > 50 * len(found))


def test_counts_equal_those_of_a_plain_loop(spark, docs, rows):
    more = [(9001, "a b c\n a b c\na b c\n\n \n \na b c d", None), (9002, "#<x> & é|\r\n%", "en"), (9003, "a a a a", "en")]
    long = {row[0] for row in rows if row[1] and len(row[1]) > 50_000}
    frame = docs.select("doc_id", "text", "lang", "n_chars").unionByName(
        spark.createDataFrame(more, "doc_id long, text string, lang string"), allowMissingColumns=True)
    found = {row.doc_id: tuple(row)[1:7] for row in text_quality.judge_quality(frame, os.environ["TOKENIZER_DIR"]).collect()}
    assert len(found) == len(rows) + len(more)
    for doc_id, text, *_ in rows + more:
        if doc_id not in long:
            assert found[doc_id] == counted_one_by_one(text), doc_id


def test_odd_texts_fail_and_ordinary_ones_stay(spark, no_docs):
    rng = random.Random(8)
    said = {"en": "the people of this small town often walk along river to meet their friends before work and talk about weather news".split(),
            None: "город люди часто ходят вдоль реки чтобы встретить друзей перед работой говорят погода новости утром вечером дома".split()}
    rows = [(n, " ".join(rng.choice(said[lang]) for _ in range(rng.randrange(60, 300))), lang) for n, lang in enumerate(["en", None] * 60)]
    # Made-up junk: random strings, one word over and over in different places, and characters that no vocabulary has.
    rows += [(500, " ".join("".join(rng.choices("qxzjkvw0189#", k=14)) for _ in range(90)), "en"),
             (501, " ".join("".join(chr(rng.randrange(0x13000, 0x13400)) for _ in range(4)) for _ in range(90)), "en")]
    found = text_quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string"), os.environ["TOKENIZER_DIR"])
    assert {row.doc_id for row in found.where("NOT kept").collect()} == {500, 501}
    assert text_quality.judge_quality(no_docs, os.environ["TOKENIZER_DIR"]).collect() == []
