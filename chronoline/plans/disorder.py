"""How much disorder each job faces, and how much the arrival-time job leaves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoline.functions import window_start
from chronoline.operators.disorder import boundary_descents, inversion_stats
from chronoline.plans import inputs
from chronoline.plans.inputs import WITH_MUTATIONS, WITH_TIMED
from chronoline.settings import ARRIVAL_WINDOW_MS, EVENT_WINDOW_MS


def window_disorder_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inverted pairs per (id, 5 s event-time window): the disorder the event-time job repairs."""
    events = inputs.timed(spark, tables_dir).select(
        "id", window_start(F.col("ts_ms"), EVENT_WINDOW_MS).alias("window_start_ms"), "seq", "ts_ms"
    )
    return inversion_stats(events, ["id", "window_start_ms"])


def arrival_window_disorder_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inverted pairs per (id, 1 s arrival window): the disorder the arrival-time job repairs."""
    events = inputs.mutations(spark, tables_dir).select(
        "id", window_start(F.col("arrival_ms"), ARRIVAL_WINDOW_MS).alias("window_start_ms"), "seq", "ts_ms"
    )
    return inversion_stats(events, ["id", "window_start_ms"])


def processing_time_residual_disorder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per entity: time descents left in the arrival-time job's output, read in output order."""
    rows = inputs.mutations(spark, tables_dir).select(
        "id", window_start(F.col("arrival_ms"), ARRIVAL_WINDOW_MS).alias("window_start_ms"), "ts_ms"
    )
    return boundary_descents(rows)


# Check SQL (DuckDB over the same tables), used by tests.  Pairs are
# enumerated here only because the test tables are small.
WINDOW_DISORDER_STATS_SQL = WITH_TIMED + """,
g AS (SELECT id, window_start_ms, seq, ts_ms FROM timed),
p AS (SELECT a.id, a.window_start_ms, count(*) AS n_inv FROM g a JOIN g b
        ON a.id = b.id AND a.window_start_ms = b.window_start_ms AND a.seq < b.seq AND a.ts_ms > b.ts_ms
      GROUP BY ALL)
SELECT id, window_start_ms, count(*) AS n_events, coalesce(any_value(n_inv), 0) AS n_inversions,
       coalesce(any_value(n_inv), 0) > 0 AS out_of_order
FROM g LEFT JOIN p USING (id, window_start_ms) GROUP BY id, window_start_ms"""

ARRIVAL_WINDOW_DISORDER_STATS_SQL = WITH_MUTATIONS + """,
g AS (SELECT id, arrival_ms - ((arrival_ms % 1000) + 1000) % 1000 AS window_start_ms, seq, ts_ms FROM mutations),
p AS (SELECT a.id, a.window_start_ms, count(*) AS n_inv FROM g a JOIN g b
        ON a.id = b.id AND a.window_start_ms = b.window_start_ms AND a.seq < b.seq AND a.ts_ms > b.ts_ms
      GROUP BY ALL)
SELECT id, window_start_ms, count(*) AS n_events, coalesce(any_value(n_inv), 0) AS n_inversions,
       coalesce(any_value(n_inv), 0) > 0 AS out_of_order
FROM g LEFT JOIN p USING (id, window_start_ms) GROUP BY id, window_start_ms"""

PROCESSING_TIME_RESIDUAL_DISORDER_SQL = WITH_MUTATIONS + """,
o AS (
  SELECT id, window_start_ms, ts_ms,
         row_number() OVER (PARTITION BY id, window_start_ms ORDER BY ts_ms, seq) AS pos
  FROM (SELECT *, arrival_ms - ((arrival_ms % 1000) + 1000) % 1000 AS window_start_ms FROM mutations)),
d AS (SELECT id, ts_ms < lag(ts_ms) OVER (PARTITION BY id ORDER BY window_start_ms, pos) AS descent FROM o)
SELECT id, count(*) AS n_events, count(*) FILTER (WHERE descent) AS n_descents,
       count(*) FILTER (WHERE descent) > 0 AS residual
FROM d GROUP BY id"""
