"""Wall-clock windows: flushed by their timers, in order, each event once."""

import os

import pandas as pd
from pyspark.sql import functions as F

from chronoline.sources.records import STREAM_RECORDS_SCHEMA
from chronoline.streaming.live import WindowBuffer, run_live


def test_live_windows_flush_every_event_once_and_in_order(spark, scratch_dir):
    # Made-up events of two entities, the busy one with equal times.
    lines = [(k, f"busy,op{k},{(k * 7) % 50}") for k in range(300)] + [(300, "quiet,op,5"), (301, "not an event")]
    rows = spark.createDataFrame(lines, "seq long, line string").select(
        "seq", F.lit("s").alias("shard_id"), F.lit("k").alias("partition_key"), F.current_timestamp().alias("arrival_ts"),
        F.encode("line", "UTF-8").alias("data"),
    )
    rows.select(*STREAM_RECORDS_SCHEMA.fieldNames()).write.parquet(f"{scratch_dir}/source")
    out = run_live(spark, f"{scratch_dir}/source", f"{scratch_dir}/out", f"{scratch_dir}/checkpoint", timeout_s=240)
    found = out.orderBy("id", "window_start_ms", "pos").collect()
    assert sorted(r.seq for r in found) == list(range(301))
    for window in {(r.id, r.window_start_ms) for r in found}:
        mine = [r for r in found if (r.id, r.window_start_ms) == window]
        assert [r.pos for r in mine] == list(range(len(mine)))
        assert [(r.ts_ms, r.seq) for r in mine] == sorted((r.ts_ms, r.seq) for r in mine)
        assert all(r.window_end_ms == window[1] + 1000 for r in mine)
    assert os.path.isdir(f"{scratch_dir}/checkpoint/state")


class Memory:
    """State of one key, held in a list."""

    def __init__(self):
        self.values = []

    def getListState(self, name, schema):
        return self

    def appendValue(self, value):
        self.values.append(value)

    def get(self):
        return iter(self.values)

    def clear(self):
        self.values = []

    def registerTimer(self, time_ms):
        self.timer = time_ms

    def getCurrentProcessingTimeInMs(self):
        return 0


def test_many_entities_share_one_entry_of_state():
    # Made-up events: three of each of 5,000 entities, the latest first.
    events = [(f"id{k}", 10 * n, n, f"op{n}") for n in (2, 1, 0) for k in range(5000)]
    state, buffer = Memory(), WindowBuffer()
    buffer.init(state)
    batch = pd.DataFrame(events, columns=["id", "ts_ms", "seq", "operation"])
    list(buffer.handleInputRows((3000, 1), iter([batch]), state))
    assert len(state.values) == 1 and state.timer == 4000
    found = pd.concat(buffer.handleExpiredTimer((3000, 1), state, None))
    assert len(found) == 15_000 and not state.values
    assert set(zip(found["pos"], found["ts_ms"], found["operation"])) == {(0, 0, "op0"), (1, 10, "op1"), (2, 20, "op2")}
    assert (found.groupby("id")["pos"].apply(list).map(tuple) == (0, 1, 2)).all()
