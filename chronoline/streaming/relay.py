"""From one message topic to another: each entity's events in event-time order.

Messages have a broker's columns: ``key, value, partition, offset,
timestamp``.  Offsets repeat across partitions, so messages arrive in the
order of ``(timestamp, partition, offset)``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from chronoline.functions import decode_payload, epoch_ms, wire_line
from chronoline.operators.parsing import valid_mutations
from chronoline.settings import path_exists
from chronoline.sources.records import FILE_FORMATS
from chronoline.streaming.common import run_once
from chronoline.streaming.ingest import batch_folder
from chronoline.streaming.reorder import reorder_event_time_rows_stream

MESSAGE_SCHEMA = StructType(
    [
        StructField("key", StringType()),
        StructField("value", BinaryType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
    ]
)
PUBLISHED = "key string, window_start_ms bigint, pos bigint, value binary"


def read_messages(spark: SparkSession, fmt: str, options: dict[str, str]) -> DataFrame:
    """A stream of messages from a broker (``fmt="kafka"``) or from a folder of stored ones (``path`` in ``options``)."""
    reader = spark.readStream.format(fmt)
    if fmt in FILE_FORMATS:
        # By default, files a week older than the newest one would be ignored silently.
        reader = reader.schema(MESSAGE_SCHEMA).option("maxFileAge", "36500d")
    return reader.options(**options).load()


def message_mutations(messages: DataFrame) -> DataFrame:
    """Valid mutations of messages; ``seq`` is a struct that sorts by arrival."""
    lines = messages.select(
        F.struct("timestamp", "partition", "offset").alias("seq"),
        decode_payload(F.col("value").cast("binary")).alias("value"),
        epoch_ms(F.col("timestamp")).alias("arrival_ms"),
    )
    return valid_mutations(lines)


def read_topic(spark: SparkSession, options: dict[str, str], since_ms: int) -> DataFrame:
    """``key, value`` of the messages that a Kafka topic got from a point in time on."""
    source = {("subscribe" if name == "topic" else name): value for name, value in options.items()}
    return spark.read.format("kafka").options(**source, startingTimestamp=str(since_ms)).load().select("key", "value")


def unpublished(messages: DataFrame, published: DataFrame) -> DataFrame:
    """``messages`` without those in ``published``; of equal ones, as many go as were published."""
    done = published.groupBy(F.col("key").cast("binary").alias("_key"), F.col("value").cast("binary").alias("_value")).agg(
        F.count(F.lit(1)).alias("_done")
    )
    nth = F.row_number().over(Window.partitionBy("key", "value").orderBy("window_start_ms", "pos"))
    same = (F.col("key").cast("binary") == F.col("_key")) & (F.col("value") == F.col("_value"))
    left = messages.withColumn("_nth", nth).join(done, same, "left").where(F.col("_nth") > F.coalesce("_done", F.lit(0)))
    return left.select(*messages.columns)


def relay_reordered(
    spark: SparkSession,
    source_options: dict[str, str],
    target_options: dict[str, str],
    checkpoint: str,
    source_format: str = "kafka",
    target_format: str = "kafka",
    read_back: Callable[[SparkSession, dict[str, str], int], DataFrame] = read_topic,
) -> None:
    """Reorder the messages waiting at the source and publish them, keyed by entity.

    One task publishes all messages of an entity, in order, and each message is
    published once.  A file target (``path`` in ``target_options``) gets one
    folder per micro-batch, which a repeated batch replaces.  For a broker, each
    batch is first written to a ledger beside the checkpoint.  A batch that
    failed half-way is taken from there, and what the target has got since
    (``read_back``) is left out.  A failed write fails the job.
    """
    def pending(batch: DataFrame, number: int) -> DataFrame:
        entry = batch_folder(f"{checkpoint}-ledger", number)
        if path_exists(spark, f"{entry}/_SUCCESS"):
            messages = spark.read.parquet(entry)
            # Spark wants the batch itself computed again as well, for the windows that it holds.
            batch.write.format("noop").mode("overwrite").save()
            begun = messages.agg(F.min("begun_ms")).first()[0]
            left = messages.drop("begun_ms")
            return left if begun is None else unpublished(left, read_back(spark, target_options, begun))
        batch.withColumn("begun_ms", F.unix_millis(F.current_timestamp())).write.mode("append").parquet(entry)
        return spark.read.parquet(entry).drop("begun_ms")

    def publish(batch: DataFrame, number: int) -> None:
        messages = batch if target_format in FILE_FORMATS else pending(batch, number)
        ordered = messages.repartition("key").sortWithinPartitions("key", "window_start_ms", "pos")
        if target_format in FILE_FORMATS:
            folder = batch_folder(target_options["path"], number)
            rest = {name: value for name, value in target_options.items() if name != "path"}
            ordered.write.format(target_format).options(**rest).mode("overwrite").save(folder)
        else:
            ordered.select("key", "value").write.format(target_format).options(**target_options).mode("append").save()

    rows = reorder_event_time_rows_stream(message_mutations(read_messages(spark, source_format, source_options)))
    line = F.encode(wire_line(F.col("id"), F.col("operation"), F.col("ts_ms")), "UTF-8")
    messages = rows.select(F.col("id").alias("key"), "window_start_ms", "pos", line.alias("value"))
    run_once(messages.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint))
