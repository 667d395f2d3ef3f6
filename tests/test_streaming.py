"""Streaming jobs over micro-batches built here, including stops and restarts."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from chronoline.functions import render_text
from chronoline.sources.records import STREAM_RECORDS_SCHEMA, read_stream_records_stream
from chronoline.sources.sinks import console_stream
from chronoline.streaming.dedupe import start_dedupe
from chronoline.streaming.common import finish, run_once, stream_mutations
from chronoline.streaming.ingest import QUARANTINE_COLUMNS, VALID_COLUMNS, read_batches, start_ingest
from chronoline.streaming.reorder import (
    reorder_event_time_rows_stream,
    run_event_time_stream,
    run_sliced_event_time_stream,
    start_reorder,
)
from chronoline.streaming.upsert import read_keyed_table, start_latest_upsert

BASE = 1_700_000_000_000


def land(spark, folder, batch, rows):
    """Write one micro-batch of made-up records as its own file, in arrival order."""
    data = [(seq, "shardId-000000000000", "k", BASE + seq, payload) for seq, payload in rows]
    df = spark.createDataFrame(data, "seq long, shard_id string, partition_key string, arr long, data binary")
    df = df.select("seq", "shard_id", "partition_key", F.timestamp_millis("arr").alias("arrival_ts"), "data")
    df.coalesce(1).write.parquet(os.path.join(folder, f"batch-{batch:03d}"))


def line(i, t):
    return f"{i},op,{t}".encode()


def test_event_time_stream_micro_batches_and_restart(spark, scratch_dir):
    src, out, ckpt = (os.path.join(scratch_dir, p) for p in ("src", "out", "ckpt"))
    batches = [
        [(0, line("a", 1010)), (1, line("a", 1000)), (2, line("a", 1020))],
        [(3, line("b", 5999))],
        [(4, line("b", 6000))],
        [(5, line("a", 2000))],
    ]
    for i, b in enumerate(batches):
        land(spark, src, i, b)
    first = run_event_time_stream(spark, src + "/*", out, ckpt, max_files_per_trigger=1)
    rows = sorted((r.id, r.window_start_ms, r.pos, r.ts_ms) for r in first.collect())
    assert rows == [("a", 0, 0, 1000), ("a", 0, 1, 1010), ("a", 0, 2, 1020), ("a", 0, 3, 2000)]
    # Resume from the checkpoint with more input: nothing is emitted twice.
    land(spark, src, 4, [(6, line("b", 9000))])
    land(spark, src, 5, [(7, line("b", 12000))])
    again = run_event_time_stream(spark, src + "/*", out, ckpt, max_files_per_trigger=1)
    got = sorted((r.id, r.window_start_ms, r.pos, r.ts_ms) for r in again.collect())
    assert got == rows + [("b", 5000, 0, 5999), ("b", 5000, 1, 6000), ("b", 5000, 2, 9000)]


def test_a_busy_window_is_held_in_slices(spark, scratch_dir):
    src, out, ckpt = (os.path.join(scratch_dir, p) for p in ("src", "out", "ckpt"))
    # Made-up events of one busy entity, many at the same time and in mixed order.
    busy = [(k, line("busy", (k * 37) % 6000)) for k in range(500)] + [(500 + k, line("busy", 1000)) for k in range(20)]
    land(spark, src, 0, busy[:200])
    land(spark, src, 1, busy[200:])
    first = run_sliced_event_time_stream(spark, src + "/*", out, ckpt, max_files_per_trigger=1)
    assert first.count() == 0
    land(spark, src, 2, [(900, line("z", 90_000))])
    found = run_sliced_event_time_stream(spark, src + "/*", out, ckpt, max_files_per_trigger=1)
    plain = run_event_time_stream(spark, src + "/*", out + "-plain", ckpt + "-plain", max_files_per_trigger=1)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, plain.select(*found.columns).collect()))
    assert found.where("id = 'busy'").count() == 520


def test_ingest_restart_lands_every_record_once(spark, scratch_dir):
    src, valid, bad, ckpt = (os.path.join(scratch_dir, p) for p in ("src", "valid", "bad", "ckpt"))
    land(spark, src, 0, [(0, line("a", 1)), (1, b"junk"), (2, None)])
    run_once(start_ingest(spark, src + "/*", valid, bad, ckpt, max_files_per_trigger=1))
    land(spark, src, 1, [(3, line("b", 2)), (4, b"\xff,x,1")])
    run_once(start_ingest(spark, src + "/*", valid, bad, ckpt, max_files_per_trigger=1))
    v = sorted(r.seq for r in read_batches(spark, valid, VALID_COLUMNS).collect())
    q = sorted(r.seq for r in read_batches(spark, bad, QUARANTINE_COLUMNS).collect())
    assert v == [0, 3, 4] and q == [1, 2]


def test_dedupe_drops_late_copies_across_restart(spark, scratch_dir):
    src, out, ckpt = (os.path.join(scratch_dir, p) for p in ("src", "out", "ckpt"))
    land(spark, src, 0, [(0, line("a", 1)), (1, line("b", 2))])
    run_once(start_dedupe(spark, src + "/*", out, ckpt, max_files_per_trigger=1))
    land(spark, src, 1, [(0, line("a", 1)), (2, line("c", 3)), (2, line("c", 3))])
    run_once(start_dedupe(spark, src + "/*", out, ckpt, max_files_per_trigger=1))
    seqs = sorted(r.seq for r in spark.read.schema(STREAM_RECORDS_SCHEMA).parquet(out).collect())
    assert seqs == [0, 1, 2]


def test_latest_start_skips_stored_records(spark, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    land(spark, src, 0, [(0, line("a", 1)), (1, line("b", 2))])
    stream = read_stream_records_stream(spark, src + "/*", starting="latest")
    query = stream.writeStream.format("memory").queryName("latest_start").trigger(availableNow=True).start()
    query.awaitTermination(120)
    assert query.exception() is None
    assert spark.table("latest_start").count() == 0


def test_console_stream_prints_rendered_mutations(spark, scratch_dir, capsys):
    src = os.path.join(scratch_dir, "src")
    land(spark, src, 0, [(0, line("a", 1)), (1, b"bad")])
    muts = stream_mutations(spark, src + "/*")
    text = muts.select(render_text(F.col("id"), F.col("operation"), F.col("ts_ms")).alias("text"))
    finish(console_stream(text, os.path.join(scratch_dir, "ckpt")))
    assert capsys.readouterr().out == "Mutation{id='a', operation='op', timeStamp=1}\n"


def test_latest_upsert_survives_restart_and_ignores_stragglers(spark, scratch_dir):
    src, table, ckpt = (os.path.join(scratch_dir, p) for p in ("src", "table", "ckpt"))
    land(spark, src, 0, [(0, line("a", 100)), (1, line("b", 50))])
    run_once(start_latest_upsert(spark, src + "/*", table, ckpt, max_files_per_trigger=1))
    # A straggler with an older time arrives after the restart and must not win.
    land(spark, src, 1, [(2, line("a", 90)), (3, line("b", 60)), (3, line("b", 60))])
    run_once(start_latest_upsert(spark, src + "/*", table, ckpt, max_files_per_trigger=1))
    got = sorted((r.id, r.ts_ms, r.seq, r.n_events) for r in read_keyed_table(spark, table).collect())
    assert got == [("a", 100, 0, 2), ("b", 60, 3, 3)]


def test_latest_start_outlasts_a_restart(spark, scratch_dir):
    src, checkpoint = os.path.join(scratch_dir, "src"), os.path.join(scratch_dir, "ckpt")
    land(spark, src, 0, [(0, line("a", 1))])

    def run():
        stream = read_stream_records_stream(spark, src + "/*", starting="latest", checkpoint=checkpoint)
        writer = stream.writeStream.format("parquet").option("path", scratch_dir + "/out")
        run_once(writer.option("checkpointLocation", checkpoint))

    run()
    # This record arrives while the query is stopped.
    now = datetime.datetime.now(datetime.timezone.utc)
    missed = spark.createDataFrame([(7, "s", "k", now, line("b", 2))], STREAM_RECORDS_SCHEMA)
    missed.write.parquet(os.path.join(src, "missed"))
    run()
    assert [r.seq for r in spark.read.schema(STREAM_RECORDS_SCHEMA).parquet(scratch_dir + "/out").collect()] == [7]


def test_stream_windows_align_with_the_epoch_at_any_size(spark, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    land(spark, src, 0, [(0, line("a", 6999)), (1, line("a", 7000)), (2, line("z", 90_000))])
    land(spark, src, 1, [(3, line("z", 91_000))])
    rows = reorder_event_time_rows_stream(stream_mutations(spark, src + "/*", max_files_per_trigger=1), size_ms=7000)
    run_once(start_reorder(rows, scratch_dir + "/out", scratch_dir + "/ckpt"))
    found = spark.read.parquet(scratch_dir + "/out").where("id = 'a'").collect()
    assert sorted((r.ts_ms, r.window_start_ms) for r in found) == [(6999, 0), (7000, 7000)]
