"""Latest event per entity as a mergeable aggregate.

The state per id is ``max(struct(ts_ms, seq, operation))`` plus a count.  Both
merge associatively, so the table is the same whether built at once, per
micro-batch, or from partial results in any order, and a hot id reduces
map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(events: DataFrame, key: str = "id") -> DataFrame:
    """``id, ts_ms, seq, operation, n_events`` from events with those columns."""
    agg = events.groupBy(key).agg(
        F.max(F.struct("ts_ms", "seq", "operation")).alias("_last"),
        F.count(F.lit(1)).alias("n_events"),
    )
    return agg.select(key, "_last.ts_ms", "_last.seq", "_last.operation", "n_events")


def merge_latest(current: DataFrame, update: DataFrame, key: str = "id") -> DataFrame:
    """Combine two latest-per-key tables: the newer event wins, counts add up."""
    both = current.unionByName(update)
    agg = both.groupBy(key).agg(
        F.max(F.struct("ts_ms", "seq", "operation")).alias("_last"),
        F.sum("n_events").cast("bigint").alias("n_events"),
    )
    return agg.select(key, "_last.ts_ms", "_last.seq", "_last.operation", "n_events")
