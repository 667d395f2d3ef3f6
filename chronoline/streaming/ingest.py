"""Continuous ingest: valid mutations to one table, rejects to a quarantine table.

Each micro-batch is parsed once and written to both tables under folders
named by batch id; a batch replayed after a failure overwrites its own
folders, so every record lands in exactly one table exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoline.functions import parse_line
from chronoline.plans.records import DROP_MALFORMED_SQL
from chronoline.settings import fresh_path, table_path
from chronoline.sources.records import read_stream_records_stream, scan_records
from chronoline.streaming.common import run_once

VALID_COLUMNS = ["id", "operation", "ts_ms", "seq", "arrival_ms"]
QUARANTINE_COLUMNS = ["seq", "shard_id", "arrival_ms", "value"]


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def read_batches(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    """All committed batch folders of a table written by batch id."""
    return spark.read.parquet(root).select(*columns)


def _ingest_batch(valid_root: str, quarantine_root: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = batch.withColumn("_m", parse_line(F.col("value"))).persist()
        try:
            valid = parsed.where(F.col("_m").isNotNull()).select(
                "_m.id", "_m.operation", "_m.ts_ms", "seq", "arrival_ms"
            )
            rejects = parsed.where(F.col("_m").isNull()).select(*QUARANTINE_COLUMNS)
            valid.write.mode("overwrite").parquet(batch_folder(valid_root, batch_id))
            rejects.write.mode("overwrite").parquet(batch_folder(quarantine_root, batch_id))
        finally:
            parsed.unpersist()

    return write


def start_ingest(
    spark: SparkSession,
    source: str,
    valid_root: str,
    quarantine_root: str,
    checkpoint: str,
    starting: str = "earliest",
    max_files_per_trigger: int | None = None,
):
    """Writer for the ingest query; call ``.start()`` or pass to ``run_once``."""
    lines = scan_records(read_stream_records_stream(spark, source, starting, max_files_per_trigger, checkpoint=checkpoint))
    return (
        lines.writeStream.foreachBatch(_ingest_batch(valid_root, quarantine_root))
        .option("checkpointLocation", checkpoint)
    )


def ingest_stream_continuous(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the change stream; return the valid-mutations table (quarantine beside it)."""
    run = fresh_path(spark, "ingest_stream")
    run_once(
        start_ingest(
            spark, table_path(tables_dir, "stream_records"), run + "/valid", run + "/quarantine", run + "/checkpoint"
        )
    )
    return read_batches(spark, run + "/valid", VALID_COLUMNS)


# Check SQL (DuckDB over the same tables), used by tests: once the whole
# table has been read, the stream's table equals the batch job's result.
INGEST_STREAM_CONTINUOUS_SQL = DROP_MALFORMED_SQL
