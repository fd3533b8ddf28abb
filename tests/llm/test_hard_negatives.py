import math
import random

import pytest

from worklens.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def mined_one_by_one(rows, anchors):
    """Score all rows for every anchor."""
    fit = [(vec_id, [math.floor(256 * x) for x in vector], label) for vec_id, vector, label in rows
           if None not in (vector, label) and all(x is not None and math.isfinite(x) for x in vector)]
    found = []
    for anchor, own, label in fit:
        if anchor in anchors:
            scored = sorted((-sum(a * b for a, b in zip(own, vector)), vec_id, other) for vec_id, vector, other in fit)
            near = [(-score, vec_id) for score, vec_id, other in scored if other == label and vec_id != anchor][:5]
            for positive_score, positive in near:
                far = [(vec_id, -score) for score, vec_id, other in scored
                       if other != label and 80 * positive_score <= -100 * score <= 100 * positive_score][:5]
                found += [(anchor, positive, rank, vec_id, positive_score, score) for rank, (vec_id, score) in enumerate(far, 1)]
    return sorted(found)


@pytest.mark.parametrize("spread", [1.0, 0.02])
def test_negatives_equal_those_from_scoring_all_rows(spark, monkeypatch, spread):
    rng = random.Random(3)
    # Eighths have exact products, so that many rows tie when the spread is small.
    rows = [(n, [round(rng.gauss(0, spread) * 8) / 8 + (n % 3 == 0) for _ in range(12)], rng.randrange(4)) for n in range(400)]
    rows += [(500 + n, list(rows[n][1]), rng.randrange(4)) for n in range(0, 60)]
    rows += [(700, None, 1), (701, [1.0] * 12, None), (702, [None] + [1.0] * 11, 1), (703, [float("nan")] * 12, 1),
             (704, [float("inf")] * 12, 1), (705, [0.0] * 12, 2), (706, [-1.0] * 12, 3), (707, [0.5] * 9, 3), (708, [], 2)]
    vectors = spark.createDataFrame([(*row, "x") for row in rows], SCHEMA).repartition(3)
    anchors = {n for n in range(0, 720, 9)} | {700, 705, 706, 708}
    asked = spark.createDataFrame([(n,) for n in anchors] + [(0,)], "vec_id long")
    wanted = mined_one_by_one(rows, anchors)
    assert len(wanted) > 300
    for segment, block in ((1 << 20, 4096), (600, 20)):
        monkeypatch.setattr(hard_negatives, "SEGMENT", segment)
        monkeypatch.setattr(hard_negatives, "BLOCK", block)
        assert sorted(map(tuple, hard_negatives.mine_hard_negatives(vectors, asked).collect())) == wanted


def test_empty_tables_and_repeated_ids(spark):
    rows = spark.createDataFrame([(1, [1.0], 0, "x"), (1, [1.0], 0, "x"), (2, [1.0], 0, "x"), (3, [0.9], 1, "x")], SCHEMA)
    assert hard_negatives.mine_hard_negatives(rows.limit(0), rows).collect() == []
    assert hard_negatives.mine_hard_negatives(rows, rows.limit(0)).collect() == []
    assert [row.negative_id for row in hard_negatives.mine_hard_negatives(rows, rows.where("vec_id = 1")).collect()] == [3]
