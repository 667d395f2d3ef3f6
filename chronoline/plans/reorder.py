"""The two reordering jobs and the list and console forms of their output.

* Event-time job: events of one entity are grouped into 5 s windows of
  their own time and emitted in ``(ts_ms, seq)`` order.  Backfill mode keeps
  every event; replay mode drops late events and holds open windows exactly
  as a record-at-a-time run in ``seq`` order would.
* Processing-time job: events are grouped into 1 s windows of their arrival
  time, so disorder that spans an arrival window survives.

Output rows are ``id, window_start_ms, window_end_ms, pos, operation, ts_ms,
seq``; ``pos`` counts from 0 within (id, window).  Ids match exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chronoline.functions import render_text, window_start, wire_line
from chronoline.operators.lateness import classify, slowest_close
from chronoline.operators.ordering import PART_ITEMS, collect_items, item_struct, positions, sort_items, sorted_parts
from chronoline.operators.parsing import timed_events, valid_mutations
from chronoline.plans import inputs
from chronoline.plans.inputs import WITH_CLASSIFIED, WITH_MUTATIONS, WITH_TIMED
from chronoline.settings import ARRIVAL_WINDOW_MS, EVENT_WINDOW_MS, WATERMARK_DELAY_MS, checkpoint_root
from chronoline.sources.sinks import print_in_entity_order, print_lines, write_table

ORDERED_COLUMNS = ["id", "window_start_ms", "window_end_ms", "pos", "operation", "ts_ms", "seq"]
LARGEST_WINDOWS = 20  # windows listed by largest_windows


def with_window(df: DataFrame, on: str, size_ms: int) -> DataFrame:
    """Add ``window_start_ms`` / ``window_end_ms`` of the tumbling window holding ``on``."""
    return df.withColumn("window_start_ms", window_start(F.col(on), size_ms)).withColumn(
        "window_end_ms", F.col("window_start_ms") + F.lit(size_ms)
    )


def order_in_windows(events: DataFrame, ts: str = "ts_ms", seq: str = "seq") -> DataFrame:
    """Positions within (id, window) by event time, ties by arrival ``seq``."""
    return positions(events, ["id", "window_start_ms"], F.col(ts), [seq])


def reorder_event_time_rows(events: DataFrame, size_ms: int = EVENT_WINDOW_MS) -> DataFrame:
    """Backfill-mode event-time reorder of timed events (every event kept)."""
    windowed = with_window(events.select("id", "operation", "ts_ms", "seq"), "ts_ms", size_ms)
    return order_in_windows(windowed).select(*ORDERED_COLUMNS)


def replay_rows(
    events: DataFrame, size_ms: int = EVENT_WINDOW_MS, delay_ms: int = WATERMARK_DELAY_MS
) -> DataFrame:
    """Replay-mode event-time reorder: only emitted events, late ones dropped."""
    base = events.select("id", "operation", "ts_ms", "seq")
    emitted = classify(base, "seq", "ts_ms", size_ms, delay_ms).where(F.col("status") == "emitted")
    windowed = emitted.withColumn("window_end_ms", F.col("window_start_ms") + F.lit(size_ms))
    return order_in_windows(windowed).select(*ORDERED_COLUMNS)


def reorder_processing_time_rows(mutations: DataFrame, size_ms: int = ARRIVAL_WINDOW_MS) -> DataFrame:
    """Processing-time reorder: (id, arrival window) groups ordered by event time."""
    windowed = with_window(
        mutations.select("id", "operation", "ts_ms", "seq", "arrival_ms"), "arrival_ms", size_ms
    )
    return order_in_windows(windowed).select(*ORDERED_COLUMNS)


def reorder_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each entity's events in time order per 5 s event-time window, every event kept.

    Written as a table of ordered rows.
    """
    return write_table(reorder_event_time_rows(inputs.timed(spark, tables_dir)), "reorder_event_time")


def reorder_event_time_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the event-time job emits fed one record at a time in ``seq`` order."""
    return write_table(replay_rows(inputs.timed(spark, tables_dir)), "reorder_event_time_replay")


def reorder_event_time_per_shard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same, but a window closes only once event time has passed it in every shard.

    So it goes when one reader for each shard feeds the job: shards that lag lose fewer events.
    """
    lines = inputs.stream_lines(spark, tables_dir)
    parsed = timed_events(valid_mutations(lines, keep=["seq", "shard_id"])).select("id", "operation", "ts_ms", "seq", "shard_id")
    shards = [row[0] for row in lines.select("shard_id").distinct().collect()]
    checkpoint_root(spark)
    events = parsed.checkpoint()
    labelled = classify(events.drop("shard_id"), closes=slowest_close(events, shards=shards))
    emitted = with_window(labelled.where(F.col("status") == "emitted").drop("status"), "ts_ms", EVENT_WINDOW_MS)
    return write_table(order_in_windows(emitted).select(*ORDERED_COLUMNS), "reorder_event_time_per_shard")


def reorder_processing_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each entity's events in time order per 1 s arrival window, every valid event kept."""
    rows = reorder_processing_time_rows(inputs.mutations(spark, tables_dir))
    return write_table(rows, "reorder_processing_time")


def collect_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (id, 5 s window): every event as a list in arrival order, before sorting."""
    windowed = with_window(inputs.timed(spark, tables_dir), "ts_ms", EVENT_WINDOW_MS)
    lists = collect_items(windowed, ["id", "window_start_ms", "window_end_ms"])
    return lists.select("id", "window_start_ms", "window_end_ms", "n_items", "items")


def sort_window_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (id, 5 s window): the events as one list sorted by time, then seq."""
    windowed = with_window(inputs.timed(spark, tables_dir), "ts_ms", EVENT_WINDOW_MS)
    lists = windowed.groupBy("id", "window_start_ms", "window_end_ms").agg(
        F.count(F.lit(1)).alias("n_items"), sort_items(F.collect_list(item_struct())).alias("items")
    )
    return lists


def sort_window_parts(spark: SparkSession, tables_dir: str, part_items: int = PART_ITEMS) -> DataFrame:
    """``sort_window_list`` for windows of any size: each list is stored in numbered parts of bounded length."""
    windowed = with_window(inputs.timed(spark, tables_dir).drop("event_time"), "ts_ms", EVENT_WINDOW_MS)
    return write_table(sorted_parts(windowed, ["id", "window_start_ms", "window_end_ms"], part_items), "sorted_window_parts")


def tied_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(id, ts_ms) pairs holding several events, with their operations in seq order.

    Pairs are counted first with map-side partial aggregation; only the tied
    pairs (a semi-join) have their operations collected.
    """
    events = inputs.timed(spark, tables_dir).select("id", "ts_ms", "seq", "operation")
    ties = events.groupBy("id", "ts_ms").agg(F.count(F.lit(1)).alias("n_events")).where("n_events >= 2")
    tied = events.join(ties, ["id", "ts_ms"], "left_semi")
    lists = tied.groupBy("id", "ts_ms").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.sort_array(F.collect_list(F.struct("seq", "operation"))).alias("_ops"),
    )
    return lists.select("id", "ts_ms", "n_events", F.col("_ops.operation").alias("operations"))


def window_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Timed events per (id, 5 s window)."""
    windowed = inputs.timed(spark, tables_dir).select(
        "id", window_start(F.col("ts_ms"), EVENT_WINDOW_MS).alias("window_start_ms")
    )
    return windowed.groupBy("id", "window_start_ms").agg(F.count(F.lit(1)).alias("n_events"))


def largest_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 (id, window) groups with most events; a distributed top-k, no global sort."""
    top = (
        window_sizes(spark, tables_dir)
        .orderBy(F.desc("n_events"), F.asc("id"), F.asc("window_start_ms"))
        .limit(LARGEST_WINDOWS)
    )
    # The window runs over the 20 rows that survive the limit.
    rank = F.row_number().over(Window.orderBy(F.desc("n_events"), F.asc("id"), F.asc("window_start_ms")))
    return top.select(rank.cast("bigint").alias("rank"), "id", "window_start_ms", "n_events")


def window_size_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many (id, window) groups hold each number of events."""
    sizes = window_sizes(spark, tables_dir)
    return sizes.groupBy("n_events").agg(F.count(F.lit(1)).alias("n_windows")).withColumn(
        "n_events_total", F.col("n_events") * F.col("n_windows")
    )


def render_mutations(spark: SparkSession, tables_dir: str, echo: bool = True) -> DataFrame:
    """Every valid mutation in console text form, printed by the executors."""
    muts = inputs.mutations(spark, tables_dir)
    text = muts.select("seq", render_text(F.col("id"), F.col("operation"), F.col("ts_ms")).alias("text"))
    if echo:
        print_lines(text, "text")
    return text


def render_reordered(spark: SparkSession, tables_dir: str, echo: bool = True) -> DataFrame:
    """The replay job's output as console text, printed in per-entity order."""
    rows = reorder_event_time_replay(spark, tables_dir)
    text = rows.select(
        "id",
        "window_start_ms",
        "pos",
        render_text(F.col("id"), F.col("operation"), F.col("ts_ms")).alias("text"),
    )
    if echo:
        print_in_entity_order(text)
    return text


def export_reordered_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reordered events as wire lines keyed by entity, written in per-entity order.

    A global sort on ``(id, window_start_ms, pos)`` range-partitions the
    output, so each file holds a contiguous, ordered run and a hot entity is
    spread over several files that read back in order.
    """
    rows = reorder_event_time(spark, tables_dir)
    line = wire_line(F.col("id"), F.col("operation"), F.col("ts_ms"))
    lines = rows.select(
        "id", "window_start_ms", "pos", line.alias("line"), F.encode(line, "UTF-8").alias("payload")
    )
    return write_table(lines.orderBy("id", "window_start_ms", "pos"), "reordered_lines")


# Check SQL (DuckDB over the same tables), used by tests.
REORDER_EVENT_TIME_SQL = WITH_TIMED + """
SELECT id, window_start_ms, window_start_ms + 5000 AS window_end_ms,
       row_number() OVER (PARTITION BY id, window_start_ms ORDER BY ts_ms, seq) - 1 AS pos,
       operation, ts_ms, seq
FROM timed"""

REORDER_EVENT_TIME_REPLAY_SQL = WITH_CLASSIFIED + """
SELECT id, window_start_ms, window_start_ms + 5000 AS window_end_ms,
       row_number() OVER (PARTITION BY id, window_start_ms ORDER BY ts_ms, seq) - 1 AS pos,
       operation, ts_ms, seq
FROM classified WHERE status = 'emitted'"""

REORDER_EVENT_TIME_PER_SHARD_SQL = WITH_TIMED + """,
sharded AS (SELECT t.*, r.shard_id FROM timed t JOIN (SELECT DISTINCT seq, shard_id FROM stream_records) r USING (seq)),
closes AS (
  SELECT window_start_ms, CASE WHEN count(first_seq) = count(*) THEN max(first_seq) END AS close_seq
  FROM (SELECT w.window_start_ms, s.shard_id,
               (SELECT min(seq) FROM sharded e WHERE e.shard_id = s.shard_id AND e.ts_ms >= w.window_start_ms + 6000) AS first_seq
        FROM (SELECT DISTINCT window_start_ms FROM timed) w, (SELECT DISTINCT shard_id FROM stream_records) s)
  GROUP BY window_start_ms)
SELECT id, window_start_ms, window_start_ms + 5000 AS window_end_ms,
       row_number() OVER (PARTITION BY id, window_start_ms ORDER BY ts_ms, seq) - 1 AS pos, operation, ts_ms, seq
FROM timed JOIN closes USING (window_start_ms) WHERE seq <= close_seq"""

REORDER_PROCESSING_TIME_SQL = WITH_MUTATIONS + """
SELECT id, window_start_ms, window_start_ms + 1000 AS window_end_ms,
       row_number() OVER (PARTITION BY id, window_start_ms ORDER BY ts_ms, seq) - 1 AS pos,
       operation, ts_ms, seq
FROM (SELECT *, arrival_ms - ((arrival_ms % 1000) + 1000) % 1000 AS window_start_ms FROM mutations)"""

SORT_WINDOW_LIST_SQL = WITH_TIMED + """
SELECT id, window_start_ms, window_start_ms + 5000 AS window_end_ms, count(*) AS n_items,
       list({'ts_ms': ts_ms, 'seq': seq, 'operation': operation} ORDER BY ts_ms, seq, operation) AS items
FROM timed GROUP BY id, window_start_ms"""

SORT_WINDOW_PARTS_SQL = WITH_TIMED + """,
n AS (SELECT *, (row_number() OVER (PARTITION BY id, window_start_ms ORDER BY ts_ms, seq, operation) - 1) // 100000 AS part
      FROM timed)
SELECT id, window_start_ms, window_start_ms + 5000 AS window_end_ms, part, count(*) AS n_items,
       list({'ts_ms': ts_ms, 'seq': seq, 'operation': operation} ORDER BY ts_ms, seq, operation) AS items
FROM n GROUP BY id, window_start_ms, part"""

TIED_EVENTS_SQL = WITH_TIMED + """
SELECT id, ts_ms, count(*) AS n_events, list(operation ORDER BY seq, operation) AS operations
FROM timed GROUP BY id, ts_ms HAVING count(*) >= 2"""

LARGEST_WINDOWS_SQL = WITH_TIMED + """
SELECT row_number() OVER (ORDER BY n_events DESC, id, window_start_ms) AS rank, id, window_start_ms, n_events
FROM (SELECT id, window_start_ms, count(*) AS n_events FROM timed GROUP BY ALL)
ORDER BY rank LIMIT 20"""

WINDOW_SIZE_HISTOGRAM_SQL = WITH_TIMED + """
SELECT n_events, count(*) AS n_windows, n_events * count(*) AS n_events_total
FROM (SELECT id, window_start_ms, count(*) AS n_events FROM timed GROUP BY ALL) GROUP BY n_events"""

RENDER_MUTATIONS_SQL = WITH_MUTATIONS + """
SELECT seq, 'Mutation{id=''' || id || ''', operation=''' || operation || ''', timeStamp=' || ts_ms || '}' AS text
FROM mutations"""

RENDER_REORDERED_SQL = "WITH replay AS (" + REORDER_EVENT_TIME_REPLAY_SQL + """)
SELECT id, window_start_ms, pos,
       'Mutation{id=''' || id || ''', operation=''' || operation || ''', timeStamp=' || ts_ms || '}' AS text
FROM replay"""

EXPORT_REORDERED_LINES_SQL = "WITH ordered AS (" + REORDER_EVENT_TIME_SQL + """)
SELECT id, window_start_ms, pos, id || ',' || operation || ',' || ts_ms AS line,
       encode(id || ',' || operation || ',' || ts_ms) AS payload
FROM ordered"""

COLLECT_WINDOW_SQL = WITH_TIMED + """
SELECT id, window_start_ms, window_start_ms + 5000 AS window_end_ms, count(*) AS n_items,
       list({'ts_ms': ts_ms, 'seq': seq, 'operation': operation} ORDER BY seq, ts_ms, operation) AS items
FROM timed GROUP BY id, window_start_ms"""
