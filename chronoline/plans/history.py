"""One version history per entity, merged from every feed of change events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoline.functions import in_event_time_range
from chronoline.operators.ordering import positions
from chronoline.plans import inputs
from chronoline.plans.inputs import WITH_TIMED
from chronoline.plans.landed import landed_events
from chronoline.sources.sinks import write_table

CHANGE = ["id", "ts_ms", "operation"]

# An entity's times are added up in blocks of about a minute, then of 50 days, so that
# no task gets more than 65,536 of its times or blocks, nor 73,000 of the largest ones.
HISTORY_SPANS_MS = (2**16, 2**32)


def versions(events: DataFrame) -> DataFrame:
    """``id, version, ts_ms, operation, n_stored, valid_to_ms`` per distinct change of ``events``.

    A change is current from its time until the next version's; the last one
    has no end.  Versions are numbered without sending an entity's whole
    history to one task, and each finds its successor by number.
    """
    changes = events.groupBy(*CHANGE).agg(F.count(F.lit(1)).alias("n_stored"))
    numbered = positions(changes, ["id"], F.col("ts_ms"), ["operation"], "version", HISTORY_SPANS_MS)
    stored = write_table(numbered.withColumn("version", F.col("version") + 1), "entity_versions")
    following = stored.select("id", (F.col("version") - 1).alias("version"), F.col("ts_ms").alias("valid_to_ms"))
    return stored.join(following, ["id", "version"], "left").select(
        "id", "version", "ts_ms", "operation", "n_stored", "valid_to_ms"
    )


def build_entity_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From when until when each change of an entity was the current one, over all three feeds; written as a table."""
    rows = inputs.change_rows(spark, tables_dir).where(F.col("id").isNotNull() & in_event_time_range(F.col("ts_ms")))
    events = (
        inputs.timed(spark, tables_dir).select(*CHANGE)
        .union(landed_events(inputs.landed_lines(spark, tables_dir)).select(*CHANGE))
        .union(rows.select(*CHANGE))
    )
    return write_table(versions(events), "entity_history")


# Check SQL (DuckDB over the same tables), used by tests.
BUILD_ENTITY_HISTORY_SQL = WITH_TIMED + """,
landed AS (SELECT string_split(value, ',') AS f FROM landed_lines
           WHERE regexp_full_match(value, '([^,]*),([^,]*),([+-]?[0-9]+),*')),
feeds AS (
  SELECT id, ts_ms, operation FROM timed
  UNION ALL SELECT f[1], try_cast(f[3] AS BIGINT), f[2] FROM landed
  UNION ALL SELECT id, ts_ms, operation FROM change_rows WHERE id IS NOT NULL),
changes AS (
  SELECT id, ts_ms, operation, count(*) AS n_stored FROM feeds
  WHERE ts_ms BETWEEN -62135596800000 AND 253402300799999 GROUP BY ALL)
SELECT id, row_number() OVER w AS version, ts_ms, operation, n_stored, lead(ts_ms) OVER w AS valid_to_ms
FROM changes WINDOW w AS (PARTITION BY id ORDER BY ts_ms, operation NULLS FIRST)"""
