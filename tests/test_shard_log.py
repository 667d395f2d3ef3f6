"""The shard log as a stream: order over many micro-batches, restarts, late landings and lagging shards."""

import os

import pytest
from pyspark.sql import functions as F

from chronoline.plans.reorder import REORDER_PROCESSING_TIME_SQL
from chronoline.sources.records import read_stream_records
from chronoline.sources.shard_log import planned_positions, read_shard_log, write_shard_log
from chronoline.streaming.reorder import REORDER_PROCESSING_TIME_STREAM_SQL, run_by_slowest_shard, run_processing_time_stream
from tests.support import assert_same_rows, data_dir

BASE = 1_700_000_000_000


def records(spark, rows):
    """Made-up records: ``(seq, shard, arrival in ms after BASE, payload)``."""
    df = spark.createDataFrame(
        [(seq, shard, "k", BASE + at, line.encode()) for seq, shard, at, line in rows],
        "seq long, shard_id string, partition_key string, at long, data binary",
    )
    return df.select("seq", "shard_id", "partition_key", F.timestamp_millis("at").alias("arrival_ts"), "data")


def batches(spark, checkpoint):
    return len([f for f in os.listdir(f"{checkpoint}/commits") if f.isdigit()])


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_many_batches_and_a_restart_give_the_rows_of_the_batch_job(spark, scratch_dir, scale):
    tables = data_dir(scale)
    stored = read_stream_records(spark, f"{tables}/stream_records.parquet")
    middle = stored.agg(F.percentile_approx("seq", 0.6)).first()[0]
    log, out, checkpoint = (f"{scratch_dir}/{name}" for name in ("log", "out", "checkpoint"))
    write_shard_log(stored.where(F.col("seq") <= middle), log, 1, rows_per_slice=300)
    run_processing_time_stream(spark, log, out, checkpoint, rows_per_batch=400)
    before = batches(spark, checkpoint)
    write_shard_log(stored.where(F.col("seq") > middle), log, 2, rows_per_slice=300)
    rows = run_processing_time_stream(spark, log, out, checkpoint, rows_per_batch=400)
    assert before >= 3 and batches(spark, checkpoint) >= before + 2
    assert assert_same_rows(rows, REORDER_PROCESSING_TIME_STREAM_SQL, tables) > 100


def test_a_copy_that_lands_late_joins_the_open_window(spark, scratch_dir):
    log, out, checkpoint = (f"{scratch_dir}/{name}" for name in ("log", "out", "checkpoint"))
    write_shard_log(records(spark, [(1, "s0", 100, "a,first,5"), (2, "s1", 5_100, "a,second,4")]), log, 1)
    run_processing_time_stream(spark, log, out, checkpoint)
    late = [(1, "s0", 100, "a,first,5"), (3, "s0", 5_200, "a,third,3"), (4, "s1", 9_000, "b,last,1")]
    write_shard_log(records(spark, late), log, 2)
    rows = run_processing_time_stream(spark, log, out, checkpoint)
    found = sorted((r.window_start_ms - BASE, r.pos, r.operation) for r in rows.collect())
    assert found == [(0, 0, "first"), (5_000, 0, "third"), (5_000, 1, "second"), (5_000, 2, "first")]


def test_latest_start_reads_only_new_landings(spark, scratch_dir):
    log, out, checkpoint = (f"{scratch_dir}/{name}" for name in ("log", "out", "checkpoint"))
    write_shard_log(records(spark, [(1, "s0", 100, "a,old,5"), (2, "s0", 3_000, "a,old,6")]), log, 1)
    run_processing_time_stream(spark, log, out, checkpoint, starting="latest")
    write_shard_log(records(spark, [(3, "s0", 4_000, "a,new,7"), (4, "s0", 6_000, "a,newer,8")]), log, 2)
    rows = run_processing_time_stream(spark, log, out, checkpoint, starting="latest")
    assert [r.operation for r in rows.collect()] == ["new"]


def test_windows_wait_for_the_slowest_shard(spark, scratch_dir):
    log, out, checkpoint = (f"{scratch_dir}/{name}" for name in ("log", "out", "checkpoint"))
    # The first shard runs far ahead; events of the second would be late by its clock.
    ahead = [(k, "s0", k, f"a,ahead,{k * 1_000}") for k in range(20)]
    write_shard_log(records(spark, ahead + [(20, "s1", 20, "b,behind,500")]), log, 1)
    rows = run_by_slowest_shard(spark, log, out, checkpoint, ["s0", "s1"])
    assert rows.count() == 0
    write_shard_log(records(spark, [(21, "s1", 30, "b,behind,400"), (22, "s1", 31, "b,behind,11000")]), log, 2)
    write_shard_log(records(spark, [(23, "s1", 32, "b,behind,11001"), (24, "s0", 33, "a,ahead,20000")]), log, 3)
    rows = run_by_slowest_shard(spark, log, out, checkpoint, ["s0", "s1"])
    found = sorted((r.id, r.window_start_ms, r.pos, r.ts_ms) for r in rows.collect())
    expected = [("a", k // 5 * 5_000, k % 5, k * 1_000) for k in range(10)]
    assert found == expected + [("b", 0, 0, 400), ("b", 0, 1, 500)]
    assert len(planned_positions(spark, checkpoint)) == 2
