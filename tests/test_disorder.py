"""Inversion counts and boundary descents, against brute force."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from chronoline.operators.disorder import boundary_descents, count_inversions, grouped_inversions, inversion_stats


def brute(values):
    return sum(1 for i in range(len(values)) for j in range(i + 1, len(values)) if values[i] > values[j])


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(-5, 5), max_size=60))
def test_count_inversions(values):
    assert count_inversions(np.array(values, dtype=np.int64)) == brute(values)


def test_grouped_inversions_keep_groups_apart():
    rng = np.random.default_rng(3)
    gid = np.sort(rng.integers(0, 25, 400))
    gid = np.unique(gid, return_inverse=True)[1]
    vals = rng.integers(0, 40, 400)
    got = grouped_inversions(gid, vals)
    for g in range(gid.max() + 1):
        assert got[g] == brute(list(vals[gid == g]))


def test_inversion_stats_with_copies(spark):
    # Events made up for the test; the two copies of seq 3 never pair with each other.
    rows = [("a", 0, 1, 30), ("a", 0, 2, 10), ("a", 0, 3, 20), ("a", 0, 3, 20), ("b", 0, 1, 5), ("c", 5, 1, 1), ("c", 5, 2, 2)]
    df = spark.createDataFrame(rows, "id string, w long, seq long, ts_ms long")
    got = {(r.id, r.w): (r.n_events, r.n_inversions, r.out_of_order) for r in inversion_stats(df, ["id", "w"]).collect()}
    assert got == {("a", 0): (4, 3, True), ("b", 0): (1, 0, False), ("c", 5): (2, 0, False)}


def test_boundary_descents(spark):
    rows = [("a", 0, 5), ("a", 0, 9), ("a", 1000, 7), ("a", 2000, 8), ("b", 0, 1)]
    df = spark.createDataFrame(rows, "id string, window_start_ms long, ts_ms long")
    got = {r.id: (r.n_events, r.n_descents, r.residual) for r in boundary_descents(df).collect()}
    assert got == {"a": (4, 1, True), "b": (1, 0, False)}
