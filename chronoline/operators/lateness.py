"""When event-time windows close under a bounded-disorder watermark, and who is late.

The watermark trails the greatest event time seen by ``delay_ms``; a window
``[s, s + size)`` closes at the first arrival (of any entity) whose event time
is at least ``s + size + delay``.  An event is *late* when its window closed
before it arrived, *pending* when its window never closed, else *emitted*.

The closing arrival of every window is a suffix minimum over window starts:
an event with time ``t`` closes every window up to ``start(t - size - delay)``,
so the first closer of window ``s`` is the least arrival key among events
whose newest closed window is at or after ``s``.  Events are first reduced to
the first arrival per distinct millisecond (map-side partial aggregation),
and the minimum is taken in two levels, within blocks of windows and then
across blocks, so no task holds every window and no running maximum over
all events is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chronoline.functions import window_start
from chronoline.settings import EVENT_WINDOW_MS, WATERMARK_DELAY_MS, checkpoint_root

BLOCK_WINDOWS = 4096  # windows per block of the two-level suffix minimum
STATUSES = ("emitted", "late", "pending")

# Window tables of up to so many rows (a few numbers each) are sent to every task.
BROADCAST_WINDOWS = 500_000


def window_close(
    events: DataFrame,
    order: str = "seq",
    ts: str = "ts_ms",
    size_ms: int = EVENT_WINDOW_MS,
    delays_ms: Sequence[int] = (WATERMARK_DELAY_MS,),
) -> DataFrame:
    """One row per occupied window and delay: ``delay_ms, window_start_ms, n_events, close_key``.

    ``close_key`` is the least ``order`` value among events with
    ``ts >= window_end + delay``, or null when no event closes the window.
    ``order`` may be a struct column (compared field by field).
    """
    per_ms = events.groupBy(F.col(ts).alias("_ts")).agg(
        F.count(F.lit(1)).alias("_n"), F.min(order).alias("_first")
    )
    # Each distinct millisecond counts toward its own window and offers its
    # first arrival to the newest window it closes, for every delay; one
    # aggregate builds the whole (small) window table from one scan.
    entries = []
    for d in delays_ms:
        d = int(d)
        entries.append(F.struct(
            F.lit(d).alias("delay_ms"), window_start(F.col("_ts"), size_ms).alias("window_start_ms"),
            F.col("_n").alias("_n"), F.lit(None).cast(per_ms.schema["_first"].dataType).alias("_first"),
        ))
        entries.append(F.struct(
            F.lit(d).alias("delay_ms"), window_start(F.col("_ts") - F.lit(size_ms + d), size_ms).alias("window_start_ms"),
            F.lit(None).cast("bigint").alias("_n"), F.col("_first").alias("_first"),
        ))
    windows = (
        per_ms.select(F.inline(F.array(*entries)))
        .groupBy("delay_ms", "window_start_ms")
        .agg(F.sum("_n").alias("n_events"), F.min("_first").alias("_first"))
        .withColumn("_block", window_start(F.col("window_start_ms"), size_ms * BLOCK_WINDOWS))
    )
    return _first_closers(windows, "delay_ms").where(F.col("n_events").isNotNull()).select(
        "delay_ms", "window_start_ms", "n_events", "close_key"
    )


def _first_closers(windows: DataFrame, of: str) -> DataFrame:
    """Add ``close_key``: the least ``_first`` among a window and all later ones, for each value of ``of``."""
    # One row per window and value: stored once in the checkpoint folder so the
    # two uses below do not each rescan the events.
    checkpoint_root(windows.sparkSession)
    windows = windows.checkpoint()
    newest_first = (
        Window.partitionBy(of, "_block")
        .orderBy(F.desc("window_start_ms"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    in_block = windows.withColumn("_local", F.min("_first").over(newest_first))
    later_blocks = (
        windows.groupBy(of, "_block")
        .agg(F.min("_first").alias("_block_first"))
        .withColumn(
            "_later",
            F.min("_block_first").over(
                Window.partitionBy(of)
                .orderBy(F.desc("_block"))
                .rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .select(of, "_block", "_later")
    )
    return in_block.join(later_blocks, [of, "_block"]).withColumn("close_key", F.least("_local", "_later"))


def slowest_close(
    events: DataFrame,
    shard: str = "shard_id",
    order: str = "seq",
    ts: str = "ts_ms",
    size_ms: int = EVENT_WINDOW_MS,
    delay_ms: int = WATERMARK_DELAY_MS,
    shards: Sequence[str] | None = None,
) -> DataFrame:
    """One row per occupied window: ``window_start_ms, close_key`` when event time has passed it in every shard.

    Each shard closes a window at its own first arrival with ``ts >= window_end +
    delay``; the last of these arrivals counts.  ``close_key`` is null if some
    shard has none.  ``shards`` names all shards that take part, also those
    without events; by default they are taken from ``events``.
    """
    names = [row[0] for row in events.select(shard).distinct().collect()] if shards is None else list(shards)
    closers = events.groupBy(
        F.col(shard).alias("_shard"), window_start(F.col(ts) - F.lit(size_ms + delay_ms), size_ms).alias("window_start_ms")
    ).agg(F.min(order).alias("_first"))
    nothing = F.lit(None).cast(closers.schema["_first"].dataType)
    occupied = events.select(window_start(F.col(ts), size_ms).alias("window_start_ms")).distinct()
    # Every occupied window is looked up in every shard; shards are few.
    asked = occupied.select(F.explode(F.array(*map(F.lit, names))).alias("_shard"), "window_start_ms", nothing.alias("_first"), F.lit(1).alias("_asked"))
    windows = (
        closers.withColumn("_asked", F.lit(0)).union(asked)
        .groupBy("_shard", "window_start_ms").agg(F.min("_first").alias("_first"), F.max("_asked").alias("_asked"))
        .withColumn("_block", window_start(F.col("window_start_ms"), size_ms * BLOCK_WINDOWS))
    )
    found = _first_closers(windows, "_shard").where("_asked = 1")
    return found.groupBy("window_start_ms").agg(
        F.when(F.count("close_key") == F.count(F.lit(1)), F.max("close_key")).alias("close_key")
    )


def status_of(order: str, close: str) -> F.Column:
    return (
        F.when(F.col(close).isNull(), "pending")
        .when(F.col(order) > F.col(close), "late")
        .otherwise("emitted")
    )


def _small_enough(windows: DataFrame) -> DataFrame:
    """Mark the window table for broadcast if it has few rows, so that events need no shuffle to meet it."""
    return F.broadcast(windows) if windows.count() <= BROADCAST_WINDOWS else windows


def classify(
    events: DataFrame,
    order: str = "seq",
    ts: str = "ts_ms",
    size_ms: int = EVENT_WINDOW_MS,
    delay_ms: int = WATERMARK_DELAY_MS,
    closes: DataFrame | None = None,
) -> DataFrame:
    """Add ``window_start_ms`` and ``status`` (emitted, late or pending) to each event.

    ``closes`` (``window_start_ms, close_key``) says when windows close, by
    default as ``window_close`` does.
    """
    closes = window_close(events, order, ts, size_ms, (delay_ms,)) if closes is None else closes
    closes = closes.select("window_start_ms", F.col("close_key").alias("_close"))
    keyed = events.withColumn("window_start_ms", window_start(F.col(ts), size_ms))
    return keyed.join(_small_enough(closes), "window_start_ms").withColumn("status", status_of(order, "_close")).drop("_close")


def status_counts(classified: DataFrame, groups: Sequence[str]) -> DataFrame:
    """``n_emitted, n_late, n_pending`` per group, from ``classify`` output."""
    return classified.groupBy(*groups).agg(
        *[F.count(F.when(F.col("status") == s, 1)).alias(f"n_{s}") for s in STATUSES]
    )


def delay_sweep(
    events: DataFrame,
    delays_ms: Sequence[int],
    order: str = "seq",
    ts: str = "ts_ms",
    size_ms: int = EVENT_WINDOW_MS,
) -> DataFrame:
    """Emitted, late and pending counts for each watermark delay, in one pass.

    Closing keys for all delays are pivoted into one row per window, so the
    events are joined to the windows once rather than once per delay.
    """
    closes = window_close(events, order, ts, size_ms, delays_ms)
    wide = closes.groupBy("window_start_ms").pivot("delay_ms", [int(d) for d in delays_ms]).agg(
        F.first("close_key")
    )
    wide = wide.select("window_start_ms", *[F.col(str(int(d))).alias(f"_c{int(d)}") for d in delays_ms])
    keyed = events.select(order, window_start(F.col(ts), size_ms).alias("window_start_ms"))
    joined = keyed.join(_small_enough(wide), "window_start_ms")
    sums = []
    for d in delays_ms:
        st = status_of(order, f"_c{int(d)}")
        sums += [F.count(F.when(st == s, 1)).alias(f"{s}_{int(d)}") for s in STATUSES]
    totals = joined.agg(*sums)
    rows = F.array(
        *[
            F.struct(
                F.lit(int(d)).cast("bigint").alias("delay_ms"),
                *[F.col(f"{s}_{int(d)}").alias(f"n_{s}") for s in STATUSES],
            )
            for d in delays_ms
        ]
    )
    out = totals.select(F.inline(rows))
    total = F.col("n_emitted") + F.col("n_late") + F.col("n_pending")
    return out.withColumn("late_fraction", F.col("n_late") / total)


def max_time_before(events: DataFrame, order: str = "seq", ts: str = "ts_ms") -> DataFrame:
    """Add ``_max_before``: the greatest event time among events earlier in ``order``.

    Events are cut into ranges of ``order`` that hold about as many events each.
    The maximum is taken within each range, then across earlier ranges (one row
    per range), so no task scans the whole stream.
    """
    ranges = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_root(events.sparkSession)
    # Stored, so that an event's range stays the same whenever it is read.
    keyed = events.repartitionByRange(ranges, order).withColumn("_block", F.spark_partition_id()).checkpoint()
    within = F.max(ts).over(
        Window.partitionBy("_block").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    )
    blocks = keyed.groupBy("_block").agg(F.max(ts).alias("_bmax"))
    earlier = blocks.select(
        "_block",
        F.max("_bmax").over(Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)).alias("_earlier"),
    )
    return (
        keyed.withColumn("_within", within)
        .join(earlier, "_block")
        .withColumn("_max_before", F.greatest("_within", "_earlier"))
        .drop("_block", "_within", "_earlier")
    )


def delay_needed(
    events: DataFrame,
    size_ms: int = EVENT_WINDOW_MS,
    delay_ms: int = WATERMARK_DELAY_MS,
    order: str = "seq",
    ts: str = "ts_ms",
) -> DataFrame:
    """Late events under ``delay_ms`` with ``delay_needed_ms``, the least delay that keeps each.

    An event is kept when no earlier arrival reached its window's end plus
    the delay, so the least such delay is one more than the greatest earlier
    event time minus the window end.
    """
    # The running maximum needs every event, so it is taken before keeping the late ones.
    ranked = max_time_before(events, order, ts)
    late = classify(ranked, order, ts, size_ms, delay_ms).where(F.col("status") == "late")
    window_end = F.col("window_start_ms") + F.lit(size_ms)
    return late.withColumn(
        "delay_needed_ms", F.greatest(F.lit(0).cast("bigint"), F.col("_max_before") - window_end + F.lit(1))
    ).drop("_max_before", "status")
