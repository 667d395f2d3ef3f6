"""The change stream: raw records as stored, read as a table or as a stream.

A record carries a sequence number (``seq``, never smaller for a later
arrival), the shard that carried it, the producer's random partition key,
the arrival time stamped by the stream and the payload bytes.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from chronoline.functions import decode_payload, epoch_ms

STREAM_RECORDS_SCHEMA = StructType(
    [
        StructField("seq", LongType()),
        StructField("shard_id", StringType()),
        StructField("partition_key", StringType()),
        StructField("arrival_ts", TimestampType()),
        StructField("data", BinaryType()),
    ]
)

STARTING_POSITIONS = ("earliest", "latest")
FILE_FORMATS = ("parquet", "json", "csv", "text", "orc")


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path a file stream source can watch.

    File stream sources watch a folder or a glob pattern.  A table stored as
    a single file is watched through a glob that matches exactly that file.
    """
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_stream_records(spark: SparkSession, path: str) -> DataFrame:
    """Stored records as a batch table, with the declared schema."""
    return spark.read.schema(STREAM_RECORDS_SCHEMA).parquet(path)


def _first_start(spark: SparkSession, checkpoint: str | None) -> datetime.datetime:
    """When the query with this checkpoint was first started: now, unless an earlier start is on record."""
    now = datetime.datetime.now(datetime.timezone.utc)
    if checkpoint is None:
        return now
    path = f"{checkpoint.rstrip('/')}-first-start"
    spark.createDataFrame([(now,)], "started timestamp").coalesce(1).write.mode("append").parquet(path)
    first = spark.read.parquet(path).agg(F.min(F.unix_micros("started"))).first()[0]
    return datetime.datetime.fromtimestamp(0, datetime.timezone.utc) + datetime.timedelta(microseconds=first)


def read_stream_records_stream(
    spark: SparkSession,
    path: str,
    starting: str = "earliest",
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Records as a streaming DataFrame with the declared schema.

    ``starting`` picks the first records read: ``earliest`` reads what is
    already stored, ``latest`` only records that arrive after the query
    starts.  For Kafka-like sources ``latest`` becomes ``startingOffsets``;
    file sources have no such option, so records stamped before the start
    are filtered out (existing files are read once and contribute nothing;
    land new data in a fresh folder to skip that read).  ``fmt`` and
    ``options`` pass through to the source.  With the query's ``checkpoint``
    folder given, the start time is kept beside it, so a restarted query goes
    on from its first start and misses nothing that arrived in between.
    """
    if starting not in STARTING_POSITIONS:
        raise ValueError(f"starting must be one of {STARTING_POSITIONS}, got {starting!r}")
    reader = spark.readStream.format(fmt).options(**(options or {}))
    is_files = fmt in FILE_FORMATS
    if is_files:
        # By default, files a week older than the newest one would be ignored silently.
        reader = reader.schema(STREAM_RECORDS_SCHEMA).option("maxFileAge", "36500d")
    else:
        reader = reader.option("startingOffsets", starting)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    records = reader.load(stream_source_path(spark, path) if is_files else path)
    if is_files and starting == "latest":
        started = _first_start(spark, checkpoint)
        records = records.where(F.col("arrival_ts") >= F.lit(started))
    return records


def scan_records(records: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Records as text lines: ``seq, shard_id, value, arrival_ms`` and the columns in ``also``.

    ``value`` is the payload decoded as UTF-8 with invalid byte runs replaced,
    ``arrival_ms`` the arrival time in epoch milliseconds, rounded down.
    Works on batch and streaming DataFrames alike.
    """
    return records.select(
        "seq",
        "shard_id",
        decode_payload(F.col("data")).alias("value"),
        epoch_ms(F.col("arrival_ts")).alias("arrival_ms"),
        *also,
    )
