import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Columns that the operators use inside; input tables may have them too.
CLASHING = ["places", "kept", "component_id", "secrets", "tokens", "epoch", "node", "template", "fingerprint", "score"]


def invented_words(rng: random.Random, count: int, known: int = 4000) -> list[str]:
    return [f"w{rng.randrange(known)}" for _ in range(count)]


def invented_documents() -> list[tuple]:
    """Made-up documents: plain ones, copies, near copies, shared passages and odd ones."""
    rng = random.Random(5)
    passage = invented_words(rng, 40)
    rows, base = [], [invented_words(rng, rng.randrange(3, 160)) for _ in range(60)]
    texts = [" ".join(words) for words in base]
    for words in base[:25]:
        edited = list(words)
        for _ in range(rng.randrange(0, 4)):
            edited[rng.randrange(len(edited))] = "changed"
        texts.append(" ".join(edited))
    for words in base[30:50]:
        at = rng.randrange(len(words))
        texts.append(" ".join(words[:at] + passage + words[at:]))
    texts += [" ".join(base[0])] * 12 + ["", " \t\n", None, None, "one", "one", "äöü \x0b ß\u00a0x \U0001f600", "Two Words", "two words",
                                      "same " * 30, "same " * 31, " ".join(invented_words(rng, 30_000))]
    rng.shuffle(texts)
    for i, text in enumerate(texts):
        rows.append((i * 3 + 1, text, None if i % 11 == 0 else "en", None if i % 13 == 0 else f"src{i % 4}", len(text or "")))
    return rows


@pytest.fixture(scope="session")
def rows():
    return invented_documents()


@pytest.fixture(scope="session")
def docs(spark, rows):
    frame = spark.createDataFrame(rows, SCHEMA).repartition(5)
    for name in CLASHING:
        frame = frame.withColumn(name, frame.doc_id.cast("string"))
    return frame


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
