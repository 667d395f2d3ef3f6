"""The reordering jobs as watermarked streams, appending each window once it closes.

Events are buffered per (id, window) in the aggregate's state; when the
watermark passes a window's end the window is sorted by ``(ts_ms, seq)`` and
emitted with positions.  Streams cannot sort across rows, so the sort runs
inside the aggregate (``sort_array`` of the buffered list) and ``pos`` comes
from ``posexplode``.  A window's buffered list lives in one task's state.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chronoline.functions import render_text, window_start
from chronoline.operators.ordering import item_struct
from chronoline.operators.parsing import valid_mutations
from chronoline.plans.records import DROP_MALFORMED_SQL
from chronoline.plans.reorder import ORDERED_COLUMNS, REORDER_EVENT_TIME_SQL, REORDER_PROCESSING_TIME_SQL
from chronoline.settings import (
    ARRIVAL_WINDOW_MS,
    EVENT_WINDOW_MS,
    MIN_TS_MS,
    WATERMARK_DELAY_MS,
    fresh_path,
    table_path,
)
from chronoline.sources.records import read_stream_records, scan_records
from chronoline.sources.shard_log import ROWS_PER_BATCH, read_shard_log, write_shard_log
from chronoline.sources.sinks import print_in_entity_order
from chronoline.streaming.ingest import batch_folder
from chronoline.streaming.common import event_clock_window, run_once, run_until_drained, stream_mutations, timed_stream

ORDERED_SCHEMA = (
    "id string, window_start_ms bigint, window_end_ms bigint, pos bigint, operation string, ts_ms bigint, seq bigint"
)
SLICE_MS = 250  # event time of a busy window that one task holds


def _ordered_windows(watermarked: DataFrame, clock: str, size_ms: int, offset_ms: int) -> DataFrame:
    lists = watermarked.groupBy("id", event_clock_window(size_ms, clock, offset_ms).alias("_w")).agg(
        F.sort_array(F.collect_list(item_struct())).alias("_items")
    )
    start = (F.unix_millis(F.col("_w.start")) + F.lit(offset_ms)).alias("window_start_ms")
    rows = lists.select("id", start, F.posexplode("_items").alias("pos", "_item"))
    return rows.select(
        "id",
        "window_start_ms",
        (F.col("window_start_ms") + F.lit(size_ms)).alias("window_end_ms"),
        F.col("pos").cast("bigint").alias("pos"),
        "_item.operation",
        "_item.ts_ms",
        "_item.seq",
    ).select(*ORDERED_COLUMNS)


def reorder_event_time_rows_stream(
    mutations: DataFrame, size_ms: int = EVENT_WINDOW_MS, delay_ms: int = WATERMARK_DELAY_MS
) -> DataFrame:
    """Streaming event-time reorder of a stream of valid mutations (append mode)."""
    watermarked = timed_stream(mutations).withWatermark("_event_clock", f"{delay_ms} milliseconds")
    return _ordered_windows(watermarked, "_event_clock", size_ms, MIN_TS_MS)


def reorder_by_slowest_rows_stream(
    inputs: list[DataFrame], size_ms: int = EVENT_WINDOW_MS, delay_ms: int = WATERMARK_DELAY_MS
) -> DataFrame:
    """Streaming event-time reorder of several inputs, each with a watermark of its own.

    Spark goes by the least of them (``spark.sql.streaming.multipleWatermarkPolicy``
    is ``min`` by default), so a window closes once every input has passed it
    and one that lags loses no events.  After a restart, every input has to
    deliver an event before windows close again.
    """
    delay = f"{delay_ms} milliseconds"
    merged = reduce(DataFrame.unionByName, [timed_stream(one).withWatermark("_event_clock", delay) for one in inputs])
    return _ordered_windows(merged, "_event_clock", size_ms, MIN_TS_MS)


def reorder_processing_time_rows_stream(
    mutations: DataFrame, size_ms: int = ARRIVAL_WINDOW_MS, clock_ms: str = "clock_ms"
) -> DataFrame:
    """Streaming arrival-time reorder: ``clock_ms``, which never runs back from batch to batch, is the clock; zero delay."""
    keyed = mutations.withColumn("_arrival_clock", F.timestamp_millis(clock_ms)).withWatermark("_arrival_clock", "0 seconds")
    return _ordered_windows(keyed, "_arrival_clock", size_ms, 0)


def start_reorder(
    rows: DataFrame, out_path: str, checkpoint: str, name: str | None = None
):
    """Writer appending closed windows' rows to a Parquet folder (exactly-once file sink)."""
    writer = (
        rows.writeStream.format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return writer.queryName(name) if name else writer


def run_event_time_stream(
    spark: SparkSession,
    source: str,
    out_path: str,
    checkpoint: str,
    starting: str = "earliest",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the event-time stream over what ``source`` holds now; return everything emitted so far."""
    rows = reorder_event_time_rows_stream(stream_mutations(spark, source, starting, max_files_per_trigger, checkpoint))
    run_once(start_reorder(rows, out_path, checkpoint))
    return spark.read.schema(rows.schema).parquet(out_path)


def _number_slices(slices: DataFrame, size_ms: int) -> DataFrame:
    """Ordered rows of whole windows, each given as lists by slice of event time.

    Only the sizes of a window's slices meet in one task; its events stay spread.
    """
    earlier = Window.partitionBy("id", "_w").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    before = slices.select(
        "id", "_w", "_slice", F.coalesce(F.sum(F.size("_items")).over(earlier), F.lit(0)).alias("_before")
    )
    start = (F.unix_millis(F.col("_w.start")) + F.lit(MIN_TS_MS)).alias("window_start_ms")
    rows = slices.join(before, ["id", "_w", "_slice"]).select("id", start, "_before", F.posexplode("_items").alias("_at", "_item"))
    return rows.select(
        "id", "window_start_ms", (F.col("window_start_ms") + F.lit(size_ms)).alias("window_end_ms"),
        (F.col("_before") + F.col("_at")).cast("bigint").alias("pos"), "_item.operation", "_item.ts_ms", "_item.seq",
    )


def run_sliced_event_time_stream(
    spark: SparkSession,
    source: str,
    out_path: str,
    checkpoint: str,
    slice_ms: int = SLICE_MS,
    size_ms: int = EVENT_WINDOW_MS,
    delay_ms: int = WATERMARK_DELAY_MS,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The event-time stream for windows that are too large for one task; returns everything emitted so far.

    State holds a window's events in slices of ``slice_ms`` of event time, which
    are spread over tasks.  All slices of a window close in one micro-batch, where
    the events get their positions.  A repeated batch replaces its own rows.
    """
    watermarked = timed_stream(stream_mutations(spark, source, max_files_per_trigger=max_files_per_trigger, checkpoint=checkpoint))
    slices = (
        watermarked.withWatermark("_event_clock", f"{delay_ms} milliseconds")
        .groupBy("id", event_clock_window(size_ms).alias("_w"), window_start(F.col("ts_ms"), slice_ms).alias("_slice"))
        .agg(F.sort_array(F.collect_list(item_struct())).alias("_items"))
    )

    def write(batch: DataFrame, number: int) -> None:
        closed = batch.persist()
        try:
            _number_slices(closed, size_ms).write.mode("overwrite").parquet(batch_folder(out_path, number))
        finally:
            closed.unpersist()

    run_once(slices.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint))
    return spark.read.schema(ORDERED_SCHEMA).parquet(out_path).select(*ORDERED_COLUMNS)


def log_mutations(records: DataFrame) -> DataFrame:
    """Valid mutations of a shard log's records, with ``clock_ms``."""
    return valid_mutations(scan_records(records, ["clock_ms"]), keep=["seq", "arrival_ms", "clock_ms"])


def run_processing_time_stream(
    spark: SparkSession,
    log: str,
    out_path: str,
    checkpoint: str,
    starting: str = "earliest",
    rows_per_batch: int = ROWS_PER_BATCH,
) -> DataFrame:
    """Run the arrival-time stream over what a shard log holds now; return everything emitted so far.

    No valid event is dropped: one that lands late joins the window that is open by then.
    """
    (records,) = read_shard_log(spark, log, checkpoint, rows_per_batch, starting)
    rows = reorder_processing_time_rows_stream(log_mutations(records))
    run_until_drained(start_reorder(rows, out_path, checkpoint))
    return spark.read.schema(rows.schema).parquet(out_path)


def run_by_slowest_shard(
    spark: SparkSession,
    log: str,
    out_path: str,
    checkpoint: str,
    shards: list[str],
    rows_per_batch: int = ROWS_PER_BATCH,
) -> DataFrame:
    """Run the event-time stream with one reader for each of ``shards``; return everything emitted so far."""
    readers = read_shard_log(spark, log, checkpoint, rows_per_batch, shards=shards)
    rows = reorder_by_slowest_rows_stream([log_mutations(records) for records in readers])
    run_until_drained(start_reorder(rows, out_path, checkpoint))
    return spark.read.schema(rows.schema).parquet(out_path)


def reorder_event_time_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The change stream reordered per entity and 5 s event-time window, 1 s watermark."""
    run = fresh_path(spark, "reorder_event_time_stream")
    return run_event_time_stream(
        spark, table_path(tables_dir, "stream_records"), run + "/rows", run + "/checkpoint"
    )


def reorder_processing_time_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The change stream reordered per entity and 1 s arrival window, arrival time as clock."""
    run = fresh_path(spark, "reorder_processing_time_stream")
    write_shard_log(read_stream_records(spark, table_path(tables_dir, "stream_records")), run + "/log")
    return run_processing_time_stream(spark, run + "/log", run + "/rows", run + "/checkpoint")


def print_reordered_streams(spark: SparkSession, tables_dir: str, echo: bool = True) -> DataFrame:
    """Everything the arrival-time and the event-time stream emit, printed per entity in order.

    Both orders of one change stream can be compared line by line.  Returns
    the printed records; ``echo=False`` leaves out the printing.
    """
    jobs = {"processing_time": reorder_processing_time_stream, "event_time": reorder_event_time_stream}
    text = render_text(F.col("id"), F.col("operation"), F.col("ts_ms")).alias("text")
    processing, event = (
        run(spark, tables_dir).select(F.lit(job).alias("job"), "id", "window_start_ms", "pos", text)
        for job, run in jobs.items()
    )
    printed = processing.union(event)
    if echo:
        print_in_entity_order(printed, order=("job", "window_start_ms", "pos"))
    return printed


# Check SQL (DuckDB over the same tables), used by tests: the whole table
# read as one micro-batch emits exactly the closed windows of the batch jobs.
REORDER_EVENT_TIME_STREAM_SQL = (
    "WITH r AS (" + REORDER_EVENT_TIME_SQL + ")\n"
    "SELECT * FROM r WHERE window_end_ms + 1000 <= (SELECT max(ts_ms) FROM r)"
)

REORDER_PROCESSING_TIME_STREAM_SQL = (
    "WITH r AS (" + REORDER_PROCESSING_TIME_SQL + "),\nm AS (" + DROP_MALFORMED_SQL + ")\n"
    "SELECT * FROM r WHERE window_end_ms <= (SELECT max(arrival_ms) FROM m)"
)

PRINT_REORDERED_STREAMS_SQL = (
    "WITH e AS (SELECT 'processing_time' AS job, * FROM (" + REORDER_PROCESSING_TIME_STREAM_SQL + ")\n"
    "UNION ALL SELECT 'event_time', * FROM (" + REORDER_EVENT_TIME_STREAM_SQL + "))\n"
    "SELECT job, id, window_start_ms, pos, 'Mutation{id=''' || id || ''', operation=''' || operation"
    " || ''', timeStamp=' || ts_ms || '}' AS text FROM e"
)
