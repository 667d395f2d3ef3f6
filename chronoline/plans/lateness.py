"""What the event-time job's 1 s watermark does to each event and window.

Replay semantics: the stream is fed one record at a time in ``seq`` order,
so a window closes at the first record (any entity) whose event time reaches
``window_end + delay``; later records for that window are late and dropped,
and windows never closed are still pending when the input ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chronoline.operators.lateness import classify, delay_needed, delay_sweep, status_counts, window_close
from chronoline.plans import inputs
from chronoline.plans.inputs import WITH_CLASSIFIED, WITH_TIMED
from chronoline.operators.parsing import parse_mutations, timed_events
from chronoline.functions import in_event_time_range, window_start
from chronoline.plans.reorder import ORDERED_COLUMNS, order_in_windows, reorder_event_time_replay, reorder_processing_time_rows
from chronoline.settings import EVENT_WINDOW_MS, WATERMARK_DELAY_MS, checkpoint_root
from chronoline.sources.sinks import write_table

# Watermark delays compared by watermark_delay_sweep, in ms.
SWEEP_DELAYS_MS = [0, 250, 500, 1000, 2000, 5000, 10000, 30000]


def labelled_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Timed events with ``window_start_ms`` and ``status``."""
    events = inputs.timed(spark, tables_dir).select("seq", "id", "ts_ms")
    return classify(events)


def watermark_window_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per occupied 5 s window: its event count and the seq of the record that closed it."""
    closes = window_close(inputs.timed(spark, tables_dir).select("seq", "ts_ms"))
    return closes.select(
        "window_start_ms",
        (F.col("window_start_ms") + F.lit(EVENT_WINDOW_MS)).alias("window_end_ms"),
        "n_events",
        F.col("close_key").alias("close_seq"),
    )


def late_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every timed event labelled emitted, late or pending.

    Stored partitioned by status, so the ``status=late`` folder is the side
    table of dropped events.
    """
    labelled = labelled_events(spark, tables_dir).select("seq", "id", "ts_ms", "window_start_ms", "status")
    return write_table(labelled, "late_events", partition_by=["status"]).select(
        "seq", "id", "ts_ms", "window_start_ms", "status"
    )


def late_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emitted, late and pending events per 5 s window, all entities together."""
    return status_counts(labelled_events(spark, tables_dir), ["window_start_ms"])


def entity_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emitted, late and pending events per entity."""
    counts = status_counts(labelled_events(spark, tables_dir), ["id"])
    return counts.select(
        "id", (F.col("n_emitted") + F.col("n_late") + F.col("n_pending")).alias("n_events"),
        "n_emitted", "n_late", "n_pending",
    )


def open_windows_at_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entity windows still held in state when the input ends."""
    pending = labelled_events(spark, tables_dir).where(F.col("status") == "pending")
    return pending.groupBy("id", "window_start_ms").agg(
        F.count(F.lit(1)).alias("n_events"), F.max("ts_ms").alias("max_ts_ms")
    ).select(
        "id",
        "window_start_ms",
        (F.col("window_start_ms") + F.lit(EVENT_WINDOW_MS)).alias("window_end_ms"),
        "n_events",
        "max_ts_ms",
    )


def watermark_delay_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emitted, late and pending counts for a range of watermark delays."""
    events = inputs.timed(spark, tables_dir).select("seq", "ts_ms")
    return delay_sweep(events, SWEEP_DELAYS_MS)


def late_event_delay_needed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event dropped as late under the 1 s watermark: the least delay that would keep it."""
    events = inputs.timed(spark, tables_dir).select("seq", "id", "ts_ms")
    late = delay_needed(events)
    return late.select("seq", "id", "ts_ms", "window_start_ms", "delay_needed_ms")


def compare_reorder_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct record: its place in the arrival-time job beside its place and fate in the event-time job.

    Each side is reduced to one row per ``seq`` by an aggregate, so the joins
    on ``seq`` meet co-partitioned inputs.
    """
    # Parsed once and stored: every branch below reads these columns instead
    # of decoding and parsing the raw payloads again.
    checkpoint_root(spark)
    muts = inputs.mutations(spark, tables_dir).checkpoint()
    timed = timed_events(muts)
    arrival = reorder_processing_time_rows(muts).groupBy("seq").agg(
        F.first("id").alias("id"),
        F.first("ts_ms").alias("ts_ms"),
        F.count(F.lit(1)).alias("copies"),
        F.first("window_start_ms").alias("arrival_window_ms"),
        F.min("pos").alias("arrival_pos"),
    )
    labelled = classify(timed.select("id", "operation", "ts_ms", "seq"))
    emitted = labelled.where(F.col("status") == "emitted").withColumn(
        "window_end_ms", F.col("window_start_ms") + F.lit(EVENT_WINDOW_MS)
    )
    replay = order_in_windows(emitted).groupBy("seq").agg(
        F.first("window_start_ms").alias("event_window_ms"), F.min("pos").alias("event_pos")
    )
    status = labelled.groupBy("seq").agg(F.first("status").alias("status"))
    return (
        arrival.join(replay, "seq", "left")
        .join(status, "seq", "left")
        .select(
            "seq", "id", "ts_ms", "copies", "arrival_window_ms", "arrival_pos",
            "event_window_ms", "event_pos",
            F.coalesce(F.col("status"), F.lit("out_of_range")).alias("status"),
        )
    )


def window_state_size(
    spark: SparkSession, tables_dir: str, batch_ms: int = 10_000, delay_ms: int = WATERMARK_DELAY_MS
) -> DataFrame:
    """Events and entity windows that the event-time stream holds after each micro-batch.

    Records are cut into micro-batches by arrival time.  An event is held from
    its own batch until the batch that closes its window, so both numbers are
    running totals of what each batch adds and releases.  Only that last step
    sees all batches at once, with one row for each.
    """
    batch = window_start(F.col("arrival_ms"), batch_ms)
    events = inputs.timed(spark, tables_dir).select("id", "ts_ms", batch.alias("_batch"))
    closes = window_close(events, "_batch", delays_ms=(delay_ms,)).select("window_start_ms", F.col("close_key").alias("_close"))
    cells = events.groupBy("id", window_start(F.col("ts_ms"), EVENT_WINDOW_MS).alias("window_start_ms"), "_batch").agg(
        F.count(F.lit(1)).alias("_n")
    )
    first = F.min("_batch").over(Window.partitionBy("id", "window_start_ms"))
    held = (
        cells.withColumn("_opens", (F.col("_batch") == first).cast("bigint"))
        .join(closes, "window_start_ms")
        .where(F.col("_close").isNull() | (F.col("_batch") < F.col("_close")))
    )
    steps = held.select(F.inline(F.array(
        F.struct(F.col("_batch").alias("batch_start_ms"), F.col("_n").alias("_events"), F.col("_opens").alias("_windows")),
        F.struct(F.col("_close").alias("batch_start_ms"), (-F.col("_n")).alias("_events"), (-F.col("_opens")).alias("_windows")),
    ))).where(F.col("batch_start_ms").isNotNull())
    zero = F.lit(0).cast("bigint")
    batches = (
        inputs.stream_lines(spark, tables_dir).where(F.col("arrival_ms").isNotNull())
        .select(batch.alias("batch_start_ms")).distinct()
        .select("batch_start_ms", zero.alias("_events"), zero.alias("_windows"))
    )
    per_batch = steps.union(batches).groupBy("batch_start_ms").agg(
        F.sum("_events").alias("_events"), F.sum("_windows").alias("_windows")
    )
    so_far = Window.orderBy("batch_start_ms").rowsBetween(Window.unboundedPreceding, 0)
    return per_batch.select(
        "batch_start_ms", F.sum("_events").over(so_far).alias("n_events"), F.sum("_windows").over(so_far).alias("n_windows")
    )


def account_stream_batches(
    spark: SparkSession, tables_dir: str, batch_ms: int = 10_000, delay_ms: int = WATERMARK_DELAY_MS
) -> DataFrame:
    """What became of every record in each micro-batch of the event-time stream.

    Records are cut into micro-batches by arrival time.  Each is malformed, out
    of the range of timestamps, late (its window had closed before its batch)
    or kept; ``n_emitted`` counts kept events whose window closed with the batch.
    """
    batch = window_start(F.col("arrival_ms"), batch_ms).alias("_batch")
    lines = inputs.stream_lines(spark, tables_dir).where(F.col("arrival_ms").isNotNull())
    checkpoint_root(spark)
    # Parsed once and reduced to what is counted; read again to find the closing batches.
    parsed = parse_mutations(lines.select("value", batch), keep=["_batch"]).select("_batch", "valid", "ts_ms").checkpoint()
    timed = in_event_time_range(F.col("ts_ms"))
    closes = window_close(parsed.where(timed), "_batch", delays_ms=(delay_ms,)).select(
        "window_start_ms", F.col("close_key").alias("_close")
    )
    fate = (
        F.when(~F.col("valid"), "malformed").when(F.col("window_start_ms").isNull(), "out_of_range")
        .when(F.col("_close") < F.col("_batch"), "late").otherwise("kept")
    )
    cells = (
        parsed.withColumn("window_start_ms", F.when(timed, window_start(F.col("ts_ms"), EVENT_WINDOW_MS)))
        .groupBy("_batch", "valid", "window_start_ms").agg(F.count(F.lit(1)).alias("_n"))
        .join(closes, "window_start_ms", "left").withColumn("_fate", fate)
    )
    counted = F.struct(F.col("_batch").alias("batch_start_ms"), "_fate", "_n")
    emitted = F.struct(F.col("_close").alias("batch_start_ms"), F.lit("emitted").alias("_fate"), "_n")
    both = F.when((F.col("_fate") == "kept") & F.col("_close").isNotNull(), F.array(counted, emitted)).otherwise(F.array(counted))
    total = lambda *fates: F.coalesce(F.sum(F.when(F.col("_fate").isin(*fates), F.col("_n"))), F.lit(0))
    fates = ["malformed", "out_of_range", "late", "kept"]
    return cells.select(F.inline(both)).groupBy("batch_start_ms").agg(
        total(*fates).alias("n_records"), *[total(f).alias(f"n_{f}") for f in [*fates, "emitted"]]
    )


def replace_windows(published: DataFrame, repaired: DataFrame) -> DataFrame:
    """``published`` with the rows of each (id, window) in ``repaired`` replaced; other windows stay as they are."""
    keys = repaired.select("id", "window_start_ms").distinct()
    kept = published.join(keys, ["id", "window_start_ms"], "left_anti")
    return kept.select(*ORDERED_COLUMNS).union(repaired.select(*ORDERED_COLUMNS))


def repair_late_windows(spark: SparkSession, tables_dir: str, repaired_table: str | None = None) -> DataFrame:
    """Every entity window that lost late events, complete and in order.

    The published output of the event-time job, with these windows replaced,
    is written to ``repaired_table`` (a fresh folder by default).
    """
    events = inputs.timed(spark, tables_dir).select("id", "operation", "ts_ms", "seq")
    labelled = write_table(classify(events), "labelled_events")
    broken = labelled.where(F.col("status") == "late").select("id", "window_start_ms").distinct()
    whole = labelled.join(broken, ["id", "window_start_ms"], "left_semi").select(
        "id", "window_start_ms", (F.col("window_start_ms") + F.lit(EVENT_WINDOW_MS)).alias("window_end_ms"),
        "operation", "ts_ms", "seq", (F.col("status") == "late").alias("was_late"),
    )
    repaired = write_table(order_in_windows(whole).select(*ORDERED_COLUMNS, "was_late"), "repaired_windows")
    write_table(replace_windows(reorder_event_time_replay(spark, tables_dir), repaired), "published_windows", repaired_table)
    return repaired


# Check SQL (DuckDB over the same tables), used by tests.
WATERMARK_WINDOW_CLOSE_SQL = WITH_CLASSIFIED + """
SELECT window_start_ms, window_start_ms + 5000 AS window_end_ms, count(*) AS n_events,
       any_value(close_seq) AS close_seq
FROM timed JOIN closes USING (window_start_ms) GROUP BY window_start_ms"""

LATE_EVENTS_SQL = WITH_CLASSIFIED + "\nSELECT seq, id, ts_ms, window_start_ms, status FROM classified"

LATE_EVENT_COUNTS_SQL = WITH_CLASSIFIED + """
SELECT window_start_ms, count(*) FILTER (WHERE status = 'emitted') AS n_emitted,
       count(*) FILTER (WHERE status = 'late') AS n_late,
       count(*) FILTER (WHERE status = 'pending') AS n_pending
FROM classified GROUP BY window_start_ms"""

ENTITY_LATENESS_SQL = WITH_CLASSIFIED + """
SELECT id, count(*) AS n_events, count(*) FILTER (WHERE status = 'emitted') AS n_emitted,
       count(*) FILTER (WHERE status = 'late') AS n_late,
       count(*) FILTER (WHERE status = 'pending') AS n_pending
FROM classified GROUP BY id"""

OPEN_WINDOWS_AT_END_SQL = WITH_CLASSIFIED + """
SELECT id, window_start_ms, window_start_ms + 5000 AS window_end_ms, count(*) AS n_events,
       max(ts_ms) AS max_ts_ms
FROM classified WHERE status = 'pending' GROUP BY id, window_start_ms"""

WATERMARK_DELAY_SWEEP_SQL = WITH_TIMED + """,
delays AS (SELECT unnest([0, 250, 500, 1000, 2000, 5000, 10000, 30000])::BIGINT AS delay_ms),
wins AS (SELECT DISTINCT window_start_ms FROM timed),
closes AS (
  SELECT d.delay_ms, w.window_start_ms,
         (SELECT min(seq) FROM timed t WHERE t.ts_ms >= w.window_start_ms + 5000 + d.delay_ms) AS close_seq
  FROM delays d, wins w),
classified AS (
  SELECT c.delay_ms, CASE WHEN c.close_seq IS NULL THEN 'pending'
                          WHEN t.seq > c.close_seq THEN 'late' ELSE 'emitted' END AS status
  FROM timed t JOIN closes c USING (window_start_ms))
SELECT delay_ms, count(*) FILTER (WHERE status = 'emitted') AS n_emitted,
       count(*) FILTER (WHERE status = 'late') AS n_late,
       count(*) FILTER (WHERE status = 'pending') AS n_pending,
       count(*) FILTER (WHERE status = 'late') / count(*) AS late_fraction
FROM classified GROUP BY delay_ms"""

COMPARE_REORDER_JOBS_SQL = WITH_CLASSIFIED + """,
pt AS (
  SELECT seq, id, ts_ms, window_start_ms,
         row_number() OVER (PARTITION BY id, window_start_ms ORDER BY ts_ms, seq) - 1 AS pos
  FROM (SELECT *, arrival_ms - ((arrival_ms % 1000) + 1000) % 1000 AS window_start_ms FROM mutations)),
rp AS (
  SELECT seq, window_start_ms,
         row_number() OVER (PARTITION BY id, window_start_ms ORDER BY ts_ms, seq) - 1 AS pos
  FROM classified WHERE status = 'emitted'),
a AS (SELECT seq, any_value(id) AS id, any_value(ts_ms) AS ts_ms, count(*) AS copies,
             any_value(window_start_ms) AS arrival_window_ms, min(pos) AS arrival_pos
      FROM pt GROUP BY seq),
b AS (SELECT seq, any_value(window_start_ms) AS event_window_ms, min(pos) AS event_pos FROM rp GROUP BY seq),
c AS (SELECT seq, any_value(status) AS status FROM classified GROUP BY seq)
SELECT a.seq, id, ts_ms, copies, arrival_window_ms, arrival_pos, event_window_ms, event_pos,
       coalesce(status, 'out_of_range') AS status
FROM a LEFT JOIN b USING (seq) LEFT JOIN c USING (seq)"""

LATE_EVENT_DELAY_NEEDED_SQL = WITH_CLASSIFIED + """
SELECT seq, id, ts_ms, window_start_ms, greatest(0, max_before - (window_start_ms + 5000) + 1) AS delay_needed_ms
FROM (SELECT *, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before
      FROM classified)
WHERE status = 'late'"""

WINDOW_STATE_SIZE_SQL = WITH_TIMED + """,
b AS (SELECT DISTINCT epoch_us(arrival_ts) // 10000000 * 10000 AS batch_start_ms FROM stream_records),
t AS (SELECT *, arrival_ms // 10000 * 10000 AS batch FROM timed),
m AS (SELECT batch_start_ms, (SELECT max(ts_ms) FROM t WHERE batch <= batch_start_ms) AS top FROM b)
SELECT batch_start_ms, count(t.ts_ms) AS n_events,
       count(DISTINCT CASE WHEN t.ts_ms IS NOT NULL THEN (t.id, t.window_start_ms) END) AS n_windows
FROM m LEFT JOIN t ON t.batch <= m.batch_start_ms AND t.window_start_ms + 6000 > m.top
GROUP BY batch_start_ms"""

ACCOUNT_STREAM_BATCHES_SQL = WITH_TIMED + """,
p AS (SELECT arrival_ms // 10000 * 10000 AS batch_start_ms, valid,
             CASE WHEN valid THEN CAST(string_split(value, ',')[3] AS BIGINT) END AS ts_ms FROM parsed),
t AS (SELECT *, ts_ms - ((ts_ms % 5000) + 5000) % 5000 + 6000 AS closes_at FROM p
      WHERE ts_ms BETWEEN -62135596800000 AND 253402300799999),
b AS (SELECT batch_start_ms, count(*) AS n_records, count(*) FILTER (WHERE NOT valid) AS n_malformed FROM p GROUP BY ALL),
m AS (SELECT b.*, (SELECT max(ts_ms) FROM t WHERE t.batch_start_ms <= b.batch_start_ms) AS top,
             (SELECT max(ts_ms) FROM t WHERE t.batch_start_ms < b.batch_start_ms) AS top_before FROM b),
k AS (SELECT t.*, coalesce(closes_at <= top_before, false) AS late FROM t JOIN m USING (batch_start_ms)),
c AS (SELECT batch_start_ms, count(*) AS n_timed, count(*) FILTER (WHERE late) AS n_late FROM k GROUP BY ALL),
e AS (SELECT m.batch_start_ms, count(*) AS n_emitted FROM m JOIN k
        ON NOT k.late AND k.batch_start_ms <= m.batch_start_ms AND k.closes_at <= m.top
        AND (m.top_before IS NULL OR k.closes_at > m.top_before) GROUP BY ALL)
SELECT batch_start_ms, n_records, n_malformed, n_records - n_malformed - coalesce(n_timed, 0) AS n_out_of_range,
       coalesce(n_late, 0) AS n_late, coalesce(n_timed - n_late, 0) AS n_kept, coalesce(n_emitted, 0) AS n_emitted
FROM m LEFT JOIN c USING (batch_start_ms) LEFT JOIN e USING (batch_start_ms)"""

REPAIR_LATE_WINDOWS_SQL = WITH_CLASSIFIED + """
SELECT id, window_start_ms, window_start_ms + 5000 AS window_end_ms,
       row_number() OVER (PARTITION BY id, window_start_ms ORDER BY ts_ms, seq) - 1 AS pos,
       operation, ts_ms, seq, status = 'late' AS was_late
FROM classified SEMI JOIN (SELECT id, window_start_ms FROM classified WHERE status = 'late') l
  USING (id, window_start_ms)"""
