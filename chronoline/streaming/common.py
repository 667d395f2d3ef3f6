"""Starting, finishing and reading back streaming queries."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from chronoline.functions import in_event_time_range
from chronoline.operators.parsing import valid_mutations
from chronoline.settings import MIN_TS_MS
from chronoline.sources.records import read_stream_records_stream, scan_records

def finish(query: StreamingQuery, timeout_s: float | None = None) -> StreamingQuery:
    """Wait for an ``availableNow`` query to end, however long it takes unless ``timeout_s`` is given."""
    if timeout_s is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout_s):
        query.stop()
        raise TimeoutError(f"streaming query {query.name or query.id} did not finish in {timeout_s} s")
    if query.exception() is not None:
        raise query.exception()
    return query


def run_once(writer: DataStreamWriter, timeout_s: float | None = None) -> StreamingQuery:
    """Process everything available now (then one idle batch) and stop."""
    return finish(writer.trigger(availableNow=True).start(), timeout_s)


STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Queries started inside run with this setting."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def keep_state_on_disk(spark: SparkSession) -> AbstractContextManager[None]:
    """Queries started inside keep their state in RocksDB on the executors' disks, not on the JVM heap."""
    return _setting(spark, STATE_PROVIDER, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def split_state(spark: SparkSession, tasks: int) -> AbstractContextManager[None]:
    """New queries started inside spread their state over ``tasks`` tasks.

    Each of them saves its part in every micro-batch, however little has changed.
    """
    return _setting(spark, "spark.sql.shuffle.partitions", str(tasks))


def run_until_drained(writer: DataStreamWriter) -> StreamingQuery:
    """Process batch after batch until the source has nothing new and no window is left to close, then stop.

    For sources that cut their input into batches themselves, which ``availableNow`` would end after the first.
    """
    query = writer.trigger(processingTime="0 seconds").start()
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return query


def stream_mutations(
    spark: SparkSession,
    source: str,
    starting: str = "earliest",
    max_files_per_trigger: int | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Valid mutations of a record stream: ``id, operation, ts_ms, seq, arrival_ms``."""
    records = read_stream_records_stream(spark, source, starting, max_files_per_trigger, checkpoint=checkpoint)
    return valid_mutations(scan_records(records))


def timed_stream(mutations: DataFrame) -> DataFrame:
    """Mutations with an in-range time, plus ``_event_clock`` for watermarking.

    A watermark starts at the epoch, so events before 1970 would count as
    late in the first batch.  The clock therefore measures time from year 1
    (``ts_ms - MIN_TS_MS``); ``event_clock_window`` cuts it at the same times
    as epoch-aligned windows of any size.
    """
    return mutations.where(in_event_time_range(F.col("ts_ms"))).withColumn(
        "_event_clock", F.timestamp_millis(F.col("ts_ms") - F.lit(MIN_TS_MS))
    )


def event_clock_window(size_ms: int, clock: str = "_event_clock", offset_ms: int = MIN_TS_MS):
    """Tumbling window of a clock that runs ``-offset_ms`` ahead of the epoch, cut at multiples of ``size_ms``."""
    return F.window(clock, f"{size_ms} milliseconds", startTime=f"{-offset_ms % size_ms} milliseconds")
