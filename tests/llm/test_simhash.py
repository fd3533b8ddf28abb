import pyarrow as pa

from worklens.llm import simhash


def test_texts_of_ordinary_length_are_found_after_a_small_edit(spark):
    said = [f"w{i * i % 997}" for i in range(240)]
    texts = [" ".join(said)] + [" ".join(said[:at] + ["other"] + said[at + 1:]) for at in range(20, 240, 20)]
    prints = [row.tobytes().hex() for row in simhash.fingerprints(pa.array(texts))]
    frame = spark.createDataFrame([(p,) for p in prints], "fingerprint string")
    found = simhash.find_near(frame, frame.where(frame.fingerprint == prints[0])).first()
    assert found.n_near >= 11
