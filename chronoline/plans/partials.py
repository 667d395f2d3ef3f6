"""Stored partial window lists from upstream tasks: inspect, merge and finish them.

A partial is one task's list of events for one entity and 5 s window.  The
final result of a window merges every partial of it, sorts by event time and
emits ordered rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoline.operators.ordering import merge_lists, positions, unpack_items
from chronoline.plans import inputs
from chronoline.sources.sinks import write_table

# Sentinel bucket for items without a time: sorts before every real time.
NULL_TIME_BUCKET = -(2**63)


def merge_partials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One list per (id, window) concatenating its partials in ``partial_id`` order; nothing removed or fixed."""
    parts = inputs.window_partials(spark, tables_dir)
    end = F.max("window_end_ms").alias("window_end_ms")
    return merge_lists(parts, ["id", "window_start_ms"], also=[end]).select(
        "id", "window_start_ms", "window_end_ms", "n_partials", "n_items", "items"
    )


def unpack_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per stored list element, with its 0-based index in the list."""
    parts = inputs.window_partials(spark, tables_dir)
    return unpack_items(parts, ["partial_id"]).select("partial_id", "idx", "ts_ms", "seq", "operation")


def misfiled_partial_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items whose time is missing or outside the window their partial claims."""
    parts = inputs.window_partials(spark, tables_dir)
    items = unpack_items(parts, ["partial_id", "id", "window_start_ms", "window_end_ms"])
    bad = (
        F.col("ts_ms").isNull()
        | (F.col("ts_ms") < F.col("window_start_ms"))
        | (F.col("ts_ms") >= F.col("window_end_ms"))
    )
    return items.where(bad).select("partial_id", "idx", "id", "window_start_ms", "ts_ms", "seq")


def duplicate_partials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partials stored more than once: same task, id, window and items as a multiset.

    The sorted list is the multiset's canonical form.  The smallest id per
    canonical partial comes from an aggregate (copies collapse map-side) and
    is joined back, so no window over a group of copies is needed.
    """
    parts = inputs.window_partials(spark, tables_dir).select(
        "partial_id", "task_id", "id", "window_start_ms", F.sort_array("items").alias("_canon"), F.size("items").alias("n_items")
    )
    keys = ["task_id", "id", "window_start_ms", "_canon"]
    first = parts.groupBy(*keys).agg(F.min("partial_id").alias("same_as"), F.count(F.lit(1)).alias("_n"))
    dup_keys = first.where(F.col("_n") > 1)
    return (
        parts.join(dup_keys, keys)
        .where(F.col("partial_id") > F.col("same_as"))
        .select("partial_id", "same_as", F.col("n_items").cast("bigint").alias("n_items"))
    )


def finish_partials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge, sort and emit: one ordered row per stored item, written as a table."""
    parts = inputs.window_partials(spark, tables_dir)
    items = unpack_items(parts, ["id", "window_start_ms", "window_end_ms"]).drop("idx")
    bucket = F.coalesce(F.col("ts_ms"), F.lit(NULL_TIME_BUCKET))
    ordered = positions(
        items,
        ["id", "window_start_ms"],
        bucket,
        ["ts_ms", "seq", "operation"],
    )
    # A window's end is stored on each partial; all partials of a window agree.
    rows = ordered.select("id", "window_start_ms", "window_end_ms", "pos", "ts_ms", "seq", "operation")
    return write_table(rows, "finished_partials")


# Check SQL (DuckDB over the same tables), used by tests.
MERGE_PARTIALS_SQL = """
SELECT id, window_start_ms, max(window_end_ms) AS window_end_ms, count(*) AS n_partials,
       sum(len(items)) AS n_items, flatten(list(items ORDER BY partial_id)) AS items
FROM window_partials GROUP BY id, window_start_ms"""

UNPACK_WINDOW_SQL = """
SELECT partial_id, (i - 1)::BIGINT AS idx, items[i].ts_ms AS ts_ms, items[i].seq AS seq,
       items[i].operation AS operation
FROM window_partials, range(1, len(items) + 1) AS r(i)"""

MISFILED_PARTIAL_ITEMS_SQL = """
SELECT partial_id, idx, id, window_start_ms, ts_ms, seq FROM (
  SELECT partial_id, (i - 1)::BIGINT AS idx, id, window_start_ms, window_end_ms,
         items[i].ts_ms AS ts_ms, items[i].seq AS seq
  FROM window_partials, range(1, len(items) + 1) AS r(i))
WHERE ts_ms IS NULL OR ts_ms < window_start_ms OR ts_ms >= window_end_ms"""

DUPLICATE_PARTIALS_SQL = """
WITH c AS (SELECT partial_id, task_id, id, window_start_ms, list_sort(items) AS canon, len(items) AS n_items
           FROM window_partials)
SELECT a.partial_id, min(b.partial_id) AS same_as, any_value(a.n_items)::BIGINT AS n_items
FROM c a JOIN c b ON a.task_id = b.task_id AND a.id = b.id AND a.window_start_ms = b.window_start_ms
                 AND a.canon IS NOT DISTINCT FROM b.canon AND b.partial_id < a.partial_id
GROUP BY a.partial_id"""

FINISH_PARTIALS_SQL = """
WITH items AS (
  SELECT id, window_start_ms, window_end_ms, items[i].ts_ms AS ts_ms, items[i].seq AS seq,
         items[i].operation AS operation
  FROM window_partials, range(1, len(items) + 1) AS r(i))
SELECT id, window_start_ms, window_end_ms,
       row_number() OVER (PARTITION BY id, window_start_ms
                          ORDER BY ts_ms NULLS FIRST, seq NULLS FIRST, operation NULLS FIRST) - 1 AS pos,
       ts_ms, seq, operation
FROM items"""
