"""Reorder by the wall clock at processing time, flushing windows when input goes quiet.

An event belongs to the 1 s window of the processing clock in which its
micro-batch runs.  Entities are dealt to groups by hash, and each group and
window has a state of its own: a list that blocks of events are appended to,
and a timer at the window's end.  When it fires, the group's events are sorted
by ``(id, ts_ms, seq)``, emitted and forgotten.  A call therefore writes only
its new events, however many are held, and a busy entity cannot postpone its
flush.  The number of calls depends on the groups, not on how many entities
there are.  Event time only orders events inside a window; disorder across
windows survives, as in the batch arrival-time job.
"""

from __future__ import annotations

import math
import time
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from chronoline.functions import epoch_ms, window_start
from chronoline.plans.reorder import ORDERED_COLUMNS
from chronoline.settings import ARRIVAL_WINDOW_MS, fresh_path, table_path
from chronoline.shipping import ship_by_value
from chronoline.streaming.common import keep_state_on_disk, stream_mutations
from chronoline.streaming.reorder import ORDERED_SCHEMA

ship_by_value(__name__)

EVENT = pa.schema({"id": pa.string(), "ts_ms": pa.int64(), "seq": pa.int64(), "operation": pa.string()})
EMITTED_ROWS = 10_000  # rows of a window handed over at once
GROUPS = 1024  # of entities; one task holds the events of one group and window at a time


class WindowBuffer(StatefulProcessor):
    """The events of one group of entities in one window, held until the window ends."""

    def __init__(self, size_ms: int = ARRIVAL_WINDOW_MS) -> None:
        self.size_ms = size_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.blocks = handle.getListState("blocks", "events binary")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        for batch in rows:
            events = pa.RecordBatch.from_pandas(batch[EVENT.names], EVENT, preserve_index=False)
            self.blocks.appendValue((events.serialize().to_pybytes(),))
        # A window that ended while its batch was waiting is flushed by the next one.
        self.handle.registerTimer(max(key[0] + self.size_ms, timerValues.getCurrentProcessingTimeInMs() + 1))
        yield pd.DataFrame(columns=ORDERED_COLUMNS)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        blocks = [pa.ipc.read_record_batch(pa.py_buffer(block), EVENT) for (block,) in self.blocks.get()]
        self.blocks.clear()
        held = pa.Table.from_batches(blocks, EVENT).sort_by([(name, "ascending") for name in ("id", "ts_ms", "seq")])
        rows = held.to_pandas()
        rows["window_start_ms"], rows["window_end_ms"] = key[0], key[0] + self.size_ms
        rows["pos"] = rows.groupby("id", sort=False).cumcount()
        for first in range(0, len(rows), EMITTED_ROWS):
            yield rows[ORDERED_COLUMNS].iloc[first : first + EMITTED_ROWS]


def live_reorder_rows(mutations: DataFrame, size_ms: int = ARRIVAL_WINDOW_MS, groups: int = GROUPS) -> DataFrame:
    """Streaming rows reordered per entity and wall-clock window (append mode)."""
    window = window_start(epoch_ms(F.current_timestamp()), size_ms).alias("window_start_ms")
    keyed = mutations.select(window, F.pmod(F.xxhash64("id"), F.lit(groups)).alias("entity_group"), *EVENT.names)
    return keyed.groupBy("window_start_ms", "entity_group").transformWithStateInPandas(
        WindowBuffer(size_ms), ORDERED_SCHEMA, "Append", "ProcessingTime"
    )


def run_live(
    spark: SparkSession,
    source: str,
    out_path: str,
    checkpoint: str,
    trigger_ms: int = 500,
    quiet_batches: int = 3,
    timeout_s: float | None = None,
) -> DataFrame:
    """Run the live reorder until the source is drained and every window flushed.

    The query keeps running on a processing-time trigger after input stops;
    it is stopped once ``quiet_batches`` consecutive batches saw no input and
    no buffered events are left.
    """
    rows = live_reorder_rows(stream_mutations(spark, source))
    with keep_state_on_disk(spark):
        query = (
            rows.writeStream.format("parquet")
            .option("path", out_path)
            .option("checkpointLocation", checkpoint)
            .outputMode("append")
            .trigger(processingTime=f"{trigger_ms} milliseconds")
            .start()
        )
    deadline = math.inf if timeout_s is None else time.monotonic() + timeout_s
    try:
        quiet, seen = 0, None
        while time.monotonic() < deadline:
            if query.exception() is not None:
                raise query.exception()
            progress = query.lastProgress
            if progress and progress["batchId"] != seen:
                seen = progress["batchId"]
                held = sum(op.get("numRowsTotal", 0) for op in progress.get("stateOperators", []))
                quiet = quiet + 1 if progress["numInputRows"] == 0 and held == 0 else 0
                if quiet >= quiet_batches:
                    break
            time.sleep(trigger_ms / 1000)
        else:
            raise TimeoutError(f"live reorder did not drain in {timeout_s} s")
    finally:
        query.stop()
    return spark.read.schema(ORDERED_SCHEMA).parquet(out_path)


def reorder_processing_time_live(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The change stream reordered per entity within 1 s windows of the processing clock."""
    run = fresh_path(spark, "reorder_processing_time_live")
    return run_live(spark, table_path(tables_dir, "stream_records"), run + "/rows", run + "/checkpoint")
