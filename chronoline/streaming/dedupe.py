"""Continuous removal of redelivered records, keyed by sequence number.

The stream keeps every ``seq`` it has written in state, so a copy is dropped
however late it arrives.  That state grows with the number of distinct
records; the job keeps it in RocksDB on the executors' disks.  A query started
with ``start_dedupe`` does so inside ``streaming.common.keep_state_on_disk``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chronoline.plans.records import DEDUPE_STREAM_RECORDS_SQL
from chronoline.settings import fresh_path, table_path
from chronoline.sources.records import STREAM_RECORDS_SCHEMA, read_stream_records_stream
from chronoline.streaming.common import keep_state_on_disk, run_once


def start_dedupe(
    spark: SparkSession,
    source: str,
    out_path: str,
    checkpoint: str,
    starting: str = "earliest",
    max_files_per_trigger: int | None = None,
):
    records = read_stream_records_stream(spark, source, starting, max_files_per_trigger, checkpoint=checkpoint)
    return (
        records.dropDuplicates(["seq"])
        .writeStream.format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )


def dedupe_stream_continuous(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First copies of each stream record, written once per ``seq``."""
    run = fresh_path(spark, "dedupe_stream")
    with keep_state_on_disk(spark):
        run_once(start_dedupe(spark, table_path(tables_dir, "stream_records"), run + "/records", run + "/checkpoint"))
    return spark.read.schema(STREAM_RECORDS_SCHEMA).parquet(run + "/records")


# Check SQL (DuckDB over the same tables), used by tests: once the whole
# table has been read, the stream's table equals the batch job's result.
DEDUPE_STREAM_CONTINUOUS_SQL = DEDUPE_STREAM_RECORDS_SQL
