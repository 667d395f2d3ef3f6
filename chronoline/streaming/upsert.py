"""Each entity's latest change, kept current from the stream in a keyed table.

The stream aggregates per id (``max`` of ``(ts_ms, seq, operation)`` and a
count) in update mode, so Spark's state holds one row per id and an older
event never replaces a newer one.  Each micro-batch's changed ids are
upserted into the keyed table: the batch's rows are written under a folder
named by batch id (a replayed batch overwrites its own folder), and a
reader resolves each id to the row from its newest batch.  ``compact``
rewrites the table as one snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoline.operators.latest import latest_per_key
from chronoline.plans.records import LATEST_EVENT_PER_ENTITY_SQL
from chronoline.settings import fresh_path, table_path
from chronoline.streaming.common import run_once, stream_mutations, timed_stream
from chronoline.streaming.ingest import batch_folder

LATEST_COLUMNS = ["id", "ts_ms", "seq", "operation", "n_events"]


def _upsert_batch(table_root: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select(*LATEST_COLUMNS).write.mode("overwrite").parquet(batch_folder(table_root, batch_id))

    return write


def start_latest_upsert(
    spark: SparkSession,
    source: str,
    table_root: str,
    checkpoint: str,
    starting: str = "earliest",
    max_files_per_trigger: int | None = None,
):
    events = timed_stream(stream_mutations(spark, source, starting, max_files_per_trigger, checkpoint))
    latest = latest_per_key(events)
    return (
        latest.writeStream.outputMode("update")
        .foreachBatch(_upsert_batch(table_root))
        .option("checkpointLocation", checkpoint)
    )


def read_keyed_table(spark: SparkSession, table_root: str) -> DataFrame:
    """The keyed table's current rows: per id, the row written by the newest batch."""
    rows = spark.read.parquet(table_root)
    newest = rows.groupBy("id").agg(F.max(F.struct("batch_id", *LATEST_COLUMNS[1:])).alias("_r"))
    return newest.select("id", *[F.col("_r." + c).alias(c) for c in LATEST_COLUMNS[1:]])


def compact(spark: SparkSession, table_root: str, snapshot_path: str) -> DataFrame:
    """Write the keyed table's current rows as one snapshot and return it."""
    read_keyed_table(spark, table_root).write.mode("errorifexists").parquet(snapshot_path)
    return spark.read.parquet(snapshot_path)


def latest_event_stream_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest change per entity, upserted from every micro-batch of the change stream."""
    run = fresh_path(spark, "latest_event_upsert")
    run_once(start_latest_upsert(spark, table_path(tables_dir, "stream_records"), run + "/table", run + "/checkpoint"))
    return read_keyed_table(spark, run + "/table")


# Check SQL (DuckDB over the same tables), used by tests: once the whole
# table has been read, the stream's table equals the batch job's result.
LATEST_EVENT_STREAM_UPSERT_SQL = LATEST_EVENT_PER_ENTITY_SQL
