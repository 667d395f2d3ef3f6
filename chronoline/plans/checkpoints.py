"""Saved read positions of stream consumers: where a restart resumes, how far behind it is.

A consumer saves, per shard, the last ``seq`` it processed.  On restart it
reads from its latest save; a shard with no save, or whose latest save is
empty, starts at the newest record, as a consumer positioned at LATEST does.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoline.functions import window_start
from chronoline.operators.parsing import timed_events, valid_mutations
from chronoline.plans import inputs
from chronoline.plans.inputs import STREAM_LINES_SQL, WITH_TIMED
from chronoline.settings import EVENT_WINDOW_MS, WATERMARK_DELAY_MS, fresh_path
from chronoline.sources.sinks import write_table
from chronoline.sources.tables import SHARD_CHECKPOINTS_SCHEMA

DEFAULT_CONSUMER = "reorder-by-event-time"
RECORDS_PER_SAVE = 10_000_000
# Positions are one row per consumer and shard; beyond this many rows the
# join falls back from broadcast to a shuffle join.
BROADCAST_POSITIONS_LIMIT = 100_000


def latest_positions(checkpoints: DataFrame) -> DataFrame:
    """Current position per (consumer, shard): the row with the greatest ``saved_at``."""
    last = checkpoints.groupBy("consumer", "shard_id").agg(
        F.max(F.struct("saved_at", "resume_after_seq")).alias("_last")
    )
    return last.select("consumer", "shard_id", "_last.saved_at", "_last.resume_after_seq")


def _small(df: DataFrame) -> DataFrame:
    """Broadcast ``df`` when it is proven small, else leave the join to the planner."""
    return F.broadcast(df) if df.count() <= BROADCAST_POSITIONS_LIMIT else df


def resume_records(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Records after each shard's saved position; shards without one contribute none."""
    pos = _small(positions.where(F.col("resume_after_seq").isNotNull()).select("shard_id", "resume_after_seq"))
    return records.join(pos, "shard_id").where(F.col("seq") > F.col("resume_after_seq")).drop("resume_after_seq")


def save_positions(processed: DataFrame, consumer: str, saved_at: dt.datetime | None = None) -> DataFrame:
    """New checkpoint rows: per shard, the greatest ``seq`` processed, saved now."""
    when = saved_at or dt.datetime.now(dt.timezone.utc)
    return processed.groupBy("shard_id").agg(F.max("seq").alias("resume_after_seq")).select(
        F.lit(consumer).alias("consumer"),
        "shard_id",
        F.lit(when).cast("timestamp").alias("saved_at"),
        "resume_after_seq",
    )


def _exists(spark: SparkSession, path: str) -> bool:
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def resume_and_save(
    spark: SparkSession,
    tables_dir: str,
    consumer: str = DEFAULT_CONSUMER,
    records_path: str | None = None,
    positions_path: str | None = None,
    records_per_save: int = RECORDS_PER_SAVE,
) -> tuple[DataFrame, DataFrame]:
    """Select the records to process after a restart, then save the positions reached.

    Positions are read before the records.  These are processed in ranges of
    ``seq`` of about ``records_per_save`` records.  Each range is written first
    and its positions (one row per shard, the greatest ``seq`` written) are saved
    only after it, so a save never gets ahead of the data and a run that breaks
    off loses one range at most.  Returns the records as written and the
    positions saved by this run.

    Positions that earlier runs saved in ``positions_path`` count as well, so
    the next run with the same folder goes on where this one stopped.
    """
    saves = inputs.shard_checkpoints(spark, tables_dir)
    if positions_path and _exists(spark, positions_path):
        saves = saves.unionByName(spark.read.schema(SHARD_CHECKPOINTS_SCHEMA).parquet(positions_path))
    positions = latest_positions(saves.where(F.col("consumer") == consumer))
    todo = resume_records(inputs.stream_lines(spark, tables_dir), positions).select(
        "seq", "shard_id", "arrival_ms", "value"
    )
    records_path = records_path or fresh_path(spark, "resumed_records")
    positions_path = positions_path or fresh_path(spark, "saved_positions")
    started = dt.datetime.now(dt.timezone.utc)
    ranges = max(1, math.ceil(todo.count() / records_per_save))
    cuts = todo.agg(F.percentile_approx("seq", [k / ranges for k in range(1, ranges)] or [0.5])).first()[0] or []
    ends = sorted(set(cuts))[: ranges - 1]
    names = [field.name for field in SHARD_CHECKPOINTS_SCHEMA.fields]
    for low, high in zip([None, *ends], [*ends, None]):
        above = F.lit(True) if low is None else F.col("seq") > low
        below = F.lit(True) if high is None else F.col("seq") <= high
        done = write_table(todo.where(above & below), "resumed_records", f"{records_path}/up_to={'end' if high is None else high}")
        save_positions(done, consumer).select(*names).write.mode("append").parquet(positions_path)
    saved = spark.read.schema(SHARD_CHECKPOINTS_SCHEMA).parquet(positions_path).where(F.col("saved_at") >= F.lit(started))
    return spark.read.schema(todo.schema).parquet(records_path).select(*todo.columns), saved


def resume_from_checkpoints(
    spark: SparkSession, tables_dir: str, consumer: str = DEFAULT_CONSUMER
) -> DataFrame:
    """Records a restarted consumer must process, read from its latest saved positions.

    The records are written as a table and the positions reached are saved
    beside them (see ``resume_and_save`` to choose both paths).
    """
    return resume_and_save(spark, tables_dir, consumer)[0]


def restore_open_windows(
    spark: SparkSession,
    tables_dir: str,
    consumer: str = DEFAULT_CONSUMER,
    size_ms: int = EVENT_WINDOW_MS,
    delay_ms: int = WATERMARK_DELAY_MS,
) -> DataFrame:
    """Events that a stopped event-time job had read at its saved positions but not emitted yet.

    A restart from these positions alone would lose them.  Event time has
    passed a window once it has in every shard with a position, so the slowest
    one decides which windows were still open.
    """
    positions = latest_positions(inputs.shard_checkpoints(spark, tables_dir).where(F.col("consumer") == consumer))
    known = _small(positions.where(F.col("resume_after_seq").isNotNull()).select("shard_id", "resume_after_seq"))
    lines = inputs.stream_lines(spark, tables_dir).join(known, "shard_id").where(F.col("seq") <= F.col("resume_after_seq"))
    read = timed_events(valid_mutations(lines, keep=["seq", "shard_id"])).drop("event_time")
    reached = known.join(read.groupBy("shard_id").agg(F.max("ts_ms").alias("top")), "shard_id", "left")
    slowest = reached.agg(F.when(F.count("top") == F.count(F.lit(1)), F.min("top"))).first()[0]
    start = window_start(F.col("ts_ms"), size_ms)
    held = read if slowest is None else read.where(start + F.lit(size_ms + delay_ms) > F.lit(slowest))
    return held.select("id", start.alias("window_start_ms"), "ts_ms", "seq", "operation")


def consumer_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per consumer and shard: stored records after the latest position, and the oldest one's age."""
    positions = latest_positions(inputs.shard_checkpoints(spark, tables_dir))
    lines = inputs.stream_lines(spark, tables_dir).select("shard_id", "seq", "arrival_ms")
    behind = (
        lines.join(_small(positions.where(F.col("resume_after_seq").isNotNull())), "shard_id")
        .where(F.col("seq") > F.col("resume_after_seq"))
        .groupBy("consumer", "shard_id")
        .agg(F.count(F.lit(1)).alias("n_behind"), F.min("arrival_ms").alias("oldest_behind_ms"))
    )
    return positions.join(behind, ["consumer", "shard_id"], "left").select(
        "consumer",
        "shard_id",
        "saved_at",
        "resume_after_seq",
        F.coalesce(F.col("n_behind"), F.lit(0)).cast("bigint").alias("n_behind"),
        "oldest_behind_ms",
    )


# Check SQL (DuckDB over the same tables), used by tests.
_LATEST_SQL = """latest AS (
  SELECT consumer, shard_id, max(saved_at) AS saved_at,
         arg_max(resume_after_seq, saved_at) AS resume_after_seq
  FROM shard_checkpoints GROUP BY consumer, shard_id)"""

RESUME_FROM_CHECKPOINTS_SQL = "WITH " + STREAM_LINES_SQL + ",\n" + _LATEST_SQL + """
SELECT l.seq, l.shard_id, l.arrival_ms, l.value
FROM lines l JOIN latest p ON p.shard_id = l.shard_id
WHERE p.consumer = 'reorder-by-event-time' AND p.resume_after_seq IS NOT NULL AND l.seq > p.resume_after_seq"""

RESTORE_OPEN_WINDOWS_SQL = WITH_TIMED + ",\n" + _LATEST_SQL + """,
positions AS (SELECT shard_id, resume_after_seq FROM latest
              WHERE consumer = 'reorder-by-event-time' AND resume_after_seq IS NOT NULL),
read AS (SELECT t.*, s.shard_id FROM timed t JOIN (SELECT DISTINCT seq, shard_id FROM stream_records) s USING (seq)
         JOIN positions p ON p.shard_id = s.shard_id AND t.seq <= p.resume_after_seq),
tops AS (SELECT shard_id, max(ts_ms) AS top FROM positions LEFT JOIN read USING (shard_id) GROUP BY shard_id)
SELECT id, window_start_ms, ts_ms, seq, operation FROM read
WHERE (SELECT count(*) > count(top) FROM tops) OR window_start_ms + 6000 > (SELECT min(top) FROM tops)"""

CONSUMER_BACKLOG_SQL = "WITH " + _LATEST_SQL + """
SELECT p.consumer, p.shard_id, p.saved_at, p.resume_after_seq,
       count(r.seq) AS n_behind, min(epoch_us(r.arrival_ts) // 1000) AS oldest_behind_ms
FROM latest p LEFT JOIN stream_records r
  ON r.shard_id = p.shard_id AND p.resume_after_seq IS NOT NULL AND r.seq > p.resume_after_seq
GROUP BY p.consumer, p.shard_id, p.saved_at, p.resume_after_seq"""
