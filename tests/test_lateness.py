"""Window closing, late and pending events: a hand-built feed and brute force."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chronoline.operators.lateness import classify, delay_needed, delay_sweep, window_close
from chronoline.plans.reorder import reorder_processing_time_rows, replay_rows

# A feed made up for the test: seq, id, operation, ts_ms, arrival_ms, then the
# expected arrival-window pos, replay status and replay pos.
FEED = [
    (0, "a", "update1", 1010, 1100, 1, "emitted", 1),
    (1, "a", "create", 1000, 1101, 0, "emitted", 0),
    (2, "a", "update2", 1020, 1102, 2, "emitted", 2),
    (3, "b", "update1", 1980, 1999, 0, "emitted", 1),
    (4, "b", "create", 1970, 2000, 0, "emitted", 0),
    (5, "b", "update2", 1990, 2001, 1, "emitted", 2),
    (6, "c", "z_first", 3000, 3100, 0, "emitted", 0),
    (7, "c", "a_second", 3000, 3101, 1, "emitted", 1),
    (8, "c", "a_second", 3000, 3102, 2, "emitted", 2),
    (9, "a", "next", 5000, 5100, 1, "pending", None),
    (10, "a", "edge", 4999, 5101, 0, "emitted", 4),
    (11, "b", "almost", 5999, 6050, 0, "pending", None),
    (12, "a", "behind", 2000, 6060, 0, "emitted", 3),
    (13, "b", "closer", 6000, 6100, 1, "pending", None),
    (14, "a", "too_late", 3000, 7000, 0, "late", None),
]


def feed(spark):
    return spark.createDataFrame(
        [r[:5] for r in FEED], "seq long, id string, operation string, ts_ms long, arrival_ms long"
    )


def test_statuses_of_the_feed(spark):
    got = {r.seq: r.status for r in classify(feed(spark)).collect()}
    assert got == {r[0]: r[6] for r in FEED}


def test_replay_positions(spark):
    got = {r.seq: r.pos for r in replay_rows(feed(spark)).collect()}
    assert got == {r[0]: r[7] for r in FEED if r[6] == "emitted"}


def test_arrival_window_positions(spark):
    got = {r.seq: r.pos for r in reorder_processing_time_rows(feed(spark)).collect()}
    assert got == {r[0]: r[5] for r in FEED}


def brute_close(events, size, delay):
    starts = {t - t % size for _, t in events}
    return {s: min((q for q, t in events if t >= s + size + delay), default=None) for s in starts}


@settings(max_examples=15, deadline=None)
@given(
    events=st.lists(st.tuples(st.integers(0, 10**6), st.integers(-20000, 60000)), min_size=1, max_size=30, unique_by=lambda e: e[0]),
    delay=st.sampled_from([0, 1000, 7000]),
)
def test_window_close_matches_brute_force(spark, events, delay):
    df = spark.createDataFrame(events, "seq long, ts_ms long")
    got = {r.window_start_ms: r.close_key for r in window_close(df, delays_ms=(delay,)).collect()}
    assert got == brute_close(events, 5000, delay)


def test_sweep_counts_late_never_rise(spark):
    df = feed(spark)
    rows = {r.delay_ms: r for r in delay_sweep(df, [0, 1000, 5000]).collect()}
    assert rows[1000].n_late == 1 and rows[1000].n_pending == 3
    assert rows[0].n_late >= rows[1000].n_late >= rows[5000].n_late
    for r in rows.values():
        assert r.n_emitted + r.n_late + r.n_pending == len(FEED)


def test_struct_arrival_keys_close_windows(spark):
    df = feed(spark).withColumn("k", F.struct(F.col("arrival_ms"), F.col("seq")))
    got = {r.seq: r.status for r in classify(df, order="k").collect()}
    assert got == {r[0]: r[6] for r in FEED}


def test_delay_needed_keeps_each_late_event_and_no_less(spark):
    got = {r.seq: r.delay_needed_ms for r in delay_needed(feed(spark)).collect()}
    # seq 14 (ts 3000, window 0 .. 5000) arrived after seq 13 (ts 6000).
    assert got == {14: 1001}


@settings(max_examples=10, deadline=None)
@given(
    events=st.lists(st.tuples(st.integers(0, 10**6), st.integers(0, 40000)), min_size=2, max_size=25, unique_by=lambda e: e[0])
)
def test_delay_needed_is_the_least_delay_that_keeps_the_event(spark, events):
    df = spark.createDataFrame(events, "seq long, ts_ms long")
    for r in delay_needed(df).collect():
        end = r.window_start_ms + 5000
        earlier = [t for s, t in events if s < r.seq]
        need = max(0, max(earlier) - end + 1)
        assert r.delay_needed_ms == need and need > 1000
