"""Declared schemas and readers for the other tables the jobs use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# CSV change files landed in a folder, one row per line, as a file reader sees them.
LANDED_LINES_SCHEMA = StructType(
    [
        StructField("file_path", StringType()),
        StructField("line_no", LongType()),
        StructField("value", StringType()),
        StructField("file_mtime", TimestampType()),
    ]
)

# Typed change events waiting to be published to the stream.
CHANGE_ROWS_SCHEMA = StructType(
    [
        StructField("change_id", LongType()),
        StructField("id", StringType()),
        StructField("operation", StringType()),
        StructField("ts_ms", LongType()),
    ]
)

ITEM_TYPE = StructType(
    [
        StructField("ts_ms", LongType()),
        StructField("seq", LongType()),
        StructField("operation", StringType()),
    ]
)

# Partial window lists built by upstream tasks, one list per task, entity and window.
WINDOW_PARTIALS_SCHEMA = StructType(
    [
        StructField("partial_id", LongType()),
        StructField("task_id", IntegerType()),
        StructField("id", StringType()),
        StructField("window_start_ms", LongType()),
        StructField("window_end_ms", LongType()),
        StructField("items", ArrayType(ITEM_TYPE)),
    ]
)

# Saved read positions of stream consumers, one row per save.
SHARD_CHECKPOINTS_SCHEMA = StructType(
    [
        StructField("consumer", StringType()),
        StructField("shard_id", StringType()),
        StructField("saved_at", TimestampType()),
        StructField("resume_after_seq", LongType()),
    ]
)


def read_landed_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LANDED_LINES_SCHEMA).parquet(path)


def read_change_rows(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CHANGE_ROWS_SCHEMA).parquet(path)


def read_window_partials(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(WINDOW_PARTIALS_SCHEMA).parquet(path)


def read_shard_checkpoints(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SHARD_CHECKPOINTS_SCHEMA).parquet(path)
