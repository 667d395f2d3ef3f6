"""Hard negatives against a plain search over all rows. The vectors are made up for the test."""

import math

import numpy as np
from pyspark.sql import functions as F

from chronoline.llm import hard_negatives as hn


def brute_force(rows, is_anchor):
    usable = {}
    for vec_id, vector, label in rows:
        if None in (vec_id, label) or vector is None or any(x is None or not math.isfinite(x) for x in vector):
            continue
        usable[vec_id] = min(usable.get(vec_id, (label, vector)), (label, vector))
    scaled = {i: (label, [math.floor(256 * x) for x in vector]) for i, (label, vector) in usable.items()}
    found = set()
    for a, (label, vector) in scaled.items():
        if not is_anchor(a):
            continue
        scores = {i: sum(x * y for x, y in zip(vector, v)) for i, (_, v) in scaled.items()}
        order = sorted(scores, key=lambda i: (-scores[i], i))
        for p in [i for i in order if i != a and scaled[i][0] == label][:5]:
            fits = [i for i in order if scaled[i][0] != label and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]]
            found |= {(a, p, rank, i, scores[p], scores[i]) for rank, i in enumerate(fits[:5], 1)}
    return found


def made_up_rows():
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(4, 6))
    rows = [(i, (centres[i % 3] + rng.normal(size=6) * 0.4).tolist(), int(rng.integers(0, 3))) for i in range(400)]
    rows += [(400 + i, [0.25, -0.5, 0.0, 0.0, 0.0, 0.0], i % 3) for i in range(40)]  # many equal scores
    rows += [(500, None, 1), (510, [0.1] * 6, None), (520, [math.nan] * 6, 1), (530, [math.inf] * 6, 1)]
    rows += [(540, [None] * 6, 1), (550, [], 1), (560, [0.5], 2), (570, [0.0] * 6, 0), (None, [0.3] * 6, 0)]
    return rows + [(10, [1.0] * 6, 0), (10, [1.0] * 6, 0), (580, [1e9] * 6, 1), (590, [9e8] * 6, 2)]


SCHEMA = "vec_id long, embedding array<double>, label int"


def test_hard_negatives_match_a_full_search(spark, monkeypatch):
    monkeypatch.setattr(hn, "BLOCK_ROWS", 150)
    monkeypatch.setattr(hn, "BLOCK_ANCHORS", 20)
    rows = made_up_rows()
    df = spark.createDataFrame(rows, SCHEMA).withColumn("vector", F.lit("clash")).withColumn("rank", F.lit("clash"))
    found = hn.hard_negatives(df, F.col("vec_id") % 10 == 0).collect()
    wanted = brute_force(rows, lambda i: i % 10 == 0)
    assert len(found) == len(wanted) > 100
    assert {tuple(r) for r in found} == wanted


def test_no_rows_and_no_anchors(spark):
    df = spark.createDataFrame(made_up_rows(), SCHEMA)
    assert hn.hard_negatives(df.limit(0), F.lit(True)).count() == 0
    assert hn.hard_negatives(df, F.lit(None).cast("boolean")).count() == 0


def test_search_stops_before_all_rows_are_met():
    # One long vector stands out, so its lists end the search early.
    vectors = np.zeros((5000, 3))
    vectors[:, 0] = np.arange(5000)
    block = hn.make_block(np.arange(5000), np.zeros(5000), vectors)
    found, scores = hn.threshold_search(block, np.array([2.0, 0.0, 0.0]), np.ones(5000, bool), [(-math.inf, math.inf)], 3)
    assert found[0].tolist() == [4999, 4998, 4997]
    assert np.count_nonzero(scores) < 100
