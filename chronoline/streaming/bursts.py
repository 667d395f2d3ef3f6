"""One change for each burst of an entity's changes, published as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoline.plans.inputs import WITH_TIMED
from chronoline.settings import WATERMARK_DELAY_MS, fresh_path, table_path
from chronoline.streaming.common import keep_state_on_disk, run_once, stream_mutations, timed_stream
from chronoline.streaming.reorder import start_reorder

BURST_GAP_MS = 5000


def burst_rows_stream(mutations: DataFrame, gap_ms: int = BURST_GAP_MS, delay_ms: int = WATERMARK_DELAY_MS) -> DataFrame:
    """The latest event of each burst, with the burst's span and size, once the watermark has passed it.

    Neighbours in event time that are at most ``gap_ms`` apart belong to one
    burst.  State holds one row per open burst, not its events.
    """
    watermarked = timed_stream(mutations).withWatermark("_event_clock", f"{delay_ms} milliseconds")
    bursts = watermarked.groupBy("id", F.session_window("_event_clock", f"{gap_ms} milliseconds")).agg(
        F.min("ts_ms").alias("first_ms"), F.max("ts_ms").alias("last_ms"), F.count(F.lit(1)).alias("n_events"),
        F.max(F.struct("ts_ms", "seq", "operation")).alias("latest"),
    )
    return bursts.select("id", "first_ms", "last_ms", "n_events", "latest.seq", "latest.operation")


def run_burst_stream(
    spark: SparkSession, source: str, out_path: str, checkpoint: str, gap_ms: int = BURST_GAP_MS, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Publish the bursts that have ended by what ``source`` holds now; return all published so far."""
    rows = burst_rows_stream(stream_mutations(spark, source, max_files_per_trigger=max_files_per_trigger, checkpoint=checkpoint), gap_ms)
    with keep_state_on_disk(spark):
        run_once(start_reorder(rows, out_path, checkpoint))
    return spark.read.schema(rows.schema).parquet(out_path)


def coalesce_change_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One change per burst of an entity's changes, so that consumers needn't apply every intermediate one."""
    run = fresh_path(spark, "coalesce_change_bursts")
    return run_burst_stream(spark, table_path(tables_dir, "stream_records"), run + "/bursts", run + "/checkpoint")


# Check SQL (DuckDB over the same tables), used by tests.
COALESCE_CHANGE_BURSTS_SQL = WITH_TIMED + """,
g AS (SELECT *, CASE WHEN ts_ms - lag(ts_ms) OVER w <= 5000 THEN 0 ELSE 1 END AS fresh
      FROM timed WINDOW w AS (PARTITION BY id ORDER BY ts_ms, seq)),
b AS (SELECT *, sum(fresh) OVER (PARTITION BY id ORDER BY ts_ms, seq ROWS UNBOUNDED PRECEDING) AS burst FROM g),
r AS (SELECT id, min(ts_ms) AS first_ms, max(ts_ms) AS last_ms, count(*) AS n_events, max(seq) FILTER (WHERE ts_ms = top) AS seq,
             arg_max(operation, (ts_ms, seq)) AS operation
      FROM (SELECT *, max(ts_ms) OVER (PARTITION BY id, burst) AS top FROM b) GROUP BY id, burst)
SELECT * FROM r WHERE last_ms + 6000 <= (SELECT max(ts_ms) FROM timed)"""
