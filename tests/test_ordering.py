"""Positions within groups, lists and partial merges, against brute force on built rows."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chronoline.operators.latest import latest_per_key, merge_latest
from chronoline.operators.ordering import merge_lists, positions, positions_single_pass, rows_before, sort_items, sorted_parts, unpack_items, unpack_parts


def brute_positions(rows):
    """rows: (g, ts, seq, payload) -> {(g, ts, seq, payload): sorted list of positions}."""
    out = {}
    for g in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2], r[3]))
        for i, r in enumerate(ordered):
            out.setdefault(r, []).append(i)
    return out


def spark_positions(spark, rows, fn):
    df = spark.createDataFrame(rows, "g string, ts long, seq long, payload string")
    got = {}
    for r in fn(df).collect():
        got.setdefault((r.g, r.ts, r.seq, r.payload), []).append(r.pos)
    return {k: sorted(v) for k, v in got.items()}


rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "A", " a", ""]), st.integers(-3, 3), st.integers(0, 4), st.sampled_from(["x", "y"])),
    min_size=1,
    max_size=40,
)


@settings(max_examples=15, deadline=None)
@given(rows=rows_strategy)
def test_positions_match_brute_force(spark, rows):
    want = brute_positions(rows)
    split = spark_positions(spark, rows, lambda df: positions(df, ["g"], F.col("ts"), ["seq", "payload"]))
    single = spark_positions(spark, rows, lambda df: positions_single_pass(df, ["g"], ["ts", "seq", "payload"]))
    assert split == want
    assert single == want


def test_hot_group_spread_over_many_buckets(spark):
    rng = random.Random(7)
    # Rows made up for the test: one hot group holding most rows, a few small ones, and copies.
    rows = [("hot", rng.randint(0, 999), rng.randint(0, 10**6), "op") for _ in range(3000)]
    rows += [(f"k{i}", rng.randint(0, 5), i, "op") for i in range(50)]
    rows += rows[:20]
    got = spark_positions(spark, rows, lambda df: positions(df, ["g"], F.col("ts"), ["seq", "payload"]))
    assert got == brute_positions(rows)


def test_positions_keep_null_tiebreaks_first(spark):
    rows = [("g", 1, None, "b"), ("g", 1, 2, None), ("g", 1, 2, "a"), ("g", 0, 9, "z")]
    df = spark.createDataFrame(rows, "g string, ts long, seq long, payload string")
    out = positions(df, ["g"], F.col("ts"), ["seq", "payload"]).orderBy("pos").collect()
    assert [(r.ts, r.seq, r.payload) for r in out] == [(0, 9, "z"), (1, None, "b"), (1, 2, None), (1, 2, "a")]


def test_merge_then_sort_equals_unpack_then_position(spark):
    items = "array<struct<ts_ms:bigint,seq:bigint,operation:string>>"
    parts = spark.createDataFrame(
        [
            (1, "e", 0, [(3, 1, "c"), (1, 2, "a")]),
            (2, "e", 0, []),
            (3, "e", 0, [(1, 2, "a"), (2, 5, None)]),
            (4, "f", 0, [(9, 9, "z")]),
        ],
        f"partial_id long, id string, window_start_ms long, items {items}",
    )
    merged = merge_lists(parts, ["id", "window_start_ms"]).withColumn("items", sort_items("items"))
    lists = {r.id: [tuple(x) for x in r["items"]] for r in merged.collect()}
    assert lists["e"] == [(1, 2, "a"), (1, 2, "a"), (2, 5, None), (3, 1, "c")]
    flat = unpack_items(parts, ["id", "window_start_ms"]).drop("idx")
    ranked = positions(flat, ["id", "window_start_ms"], F.col("ts_ms"), ["seq", "operation"])
    by_pos = [tuple(r[1:]) for r in ranked.where("id = 'e'").select("pos", "ts_ms", "seq", "operation").orderBy("pos").collect()]
    assert by_pos == lists["e"]


def test_latest_per_entity_is_the_same_merged_in_any_order(spark):
    rows = [("a", 5, 1, "x"), ("a", 5, 2, "y"), ("a", 3, 9, "z"), ("b", 1, 1, "p"), ("b", 1, 1, "p"), ("c", 7, 3, None)]
    df = spark.createDataFrame(rows, "id string, ts_ms long, seq long, operation string")
    whole = sorted(map(tuple, latest_per_key(df).collect()))
    parts = [spark.createDataFrame(rows[:2], df.schema), spark.createDataFrame(rows[2:], df.schema)]
    forward = merge_latest(latest_per_key(parts[0]), latest_per_key(parts[1]))
    backward = merge_latest(latest_per_key(parts[1]), latest_per_key(parts[0]))
    assert sorted(map(tuple, forward.collect())) == whole == sorted(map(tuple, backward.collect()))
    assert whole == [("a", 5, 2, "y", 3), ("b", 1, 1, "p", 2), ("c", 7, 3, None, 1)]


def test_positions_over_a_long_history_add_up_block_by_block(spark):
    # Times of one busy entity, from year 1 to 9999 and dense in places.
    times = [-62135596800000, -1, 0, 1, 253402300799999, *range(65_530, 65_545), *(k * 86_400_000 for k in range(300))]
    rows = [("hot", t, f"op{k}") for t in times for k in range(2)] + [("other", 5, "op")]
    df = spark.createDataFrame(rows, "id string, ts_ms long, operation string").repartition(5)
    ranked = positions(df, ["id"], F.col("ts_ms"), ["operation"], spans=(2**16, 2**32))
    found = [(r.ts_ms, r.operation) for r in ranked.where("id = 'hot'").orderBy("pos").collect()]
    assert found == sorted((t, op) for i, t, op in rows if i == "hot")
    assert sorted(r.pos for r in ranked.collect()) == sorted([0, *range(len(found))])


def test_no_window_holds_a_whole_history(spark):
    counts = spark.range(200_000).select(F.lit("hot").alias("id"), (F.col("id") * 3_000).alias("_bucket"), F.lit(1).alias("_n"))
    before = rows_before(counts, ["id"], (2**16, 2**32))
    assert before.where("_first != _bucket / 3000").count() == 0
    blocks = F.col("_bucket") - F.pmod("_bucket", F.lit(2**16))
    # Rows that share a task: buckets of a block, blocks of a large one, and the large ones.
    largest = counts.groupBy("id", blocks.alias("block")).count().agg(F.max("count")).first()[0]
    assert largest <= 22
    plan = before._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Window [") == 3 and plan.count("Window [sum") >= 3


def test_long_lists_are_stored_and_unpacked_in_parts(spark):
    rows = [("hot", (k * 7) % 40, k, f"op{k}") for k in range(103)] + [("cold", 1, 0, "op")]
    df = spark.createDataFrame(rows, "id string, ts_ms long, seq long, operation string")
    parts = sorted_parts(df, ["id"], part_items=10)
    sizes = sorted((r.part, r.n_items) for r in parts.where("id = 'hot'").collect())
    assert sizes == [(k, 10) for k in range(10)] + [(10, 3)]
    found = sorted((r.id, r.idx, r.ts_ms, r.seq) for r in unpack_parts(parts, ["id"], 10).collect())
    expected = [("hot", k, t, s) for k, (t, s) in enumerate(sorted((t, s) for i, t, s, _ in rows if i == "hot"))]
    assert found == [("cold", 0, 1, 0)] + expected
