"""Where job output goes: tables, the console, keyed record folders."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chronoline.settings import fresh_path
from chronoline.shipping import ship_by_value

# Printing runs in Python workers; send this module with the tasks.
ship_by_value(__name__)

PIPE_BYTES = 4096  # written to a pipe at once, they stay together


def write_table(
    df: DataFrame,
    name: str,
    path: str | None = None,
    sort_within: Sequence[str] | None = None,
    partition_by: Sequence[str] | None = None,
) -> DataFrame:
    """Write ``df`` as a Parquet table and return the table read back.

    Without ``path`` the table goes to a fresh folder below the job output
    root.  Reading the written table back cuts the lineage, so later stages
    restart from stored files rather than recomputing after a lost executor.
    """
    spark = df.sparkSession
    target = path or fresh_path(spark, name)
    out = df.sortWithinPartitions(*sort_within) if sort_within else df
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    if partition_by:
        # With its schema given, a table without rows can be read back as well.
        kept = [field for field in df.schema if field.name not in partition_by]
        return spark.read.schema(StructType(kept + [df.schema[name] for name in partition_by])).parquet(target)
    return spark.read.schema(df.schema).parquet(target)


def _print_batches(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    out = sys.stdout
    for batch in batches:
        lines = batch.iloc[:, 0]
        # Tasks share the output, so lines are written whole, as many at once as a pipe takes in one piece.
        waiting, size = [], 0
        for line in lines.astype(str):
            length = len(line.encode("utf-8", "replace")) + 1
            if size + length > PIPE_BYTES and waiting:
                out.write("".join(waiting))
                out.flush()
                waiting, size = [], 0
            waiting.append(line + "\n")
            size += length
        out.write("".join(waiting))
        out.flush()
        yield pd.DataFrame({"n": [len(lines)]})


def print_lines(df: DataFrame, text: str = "text") -> int:
    """Print one column on the executors, one line per row.

    Each task prints its own partition; rows travel to Python in Arrow batches
    and only the number of printed lines comes back to the driver.  Spark sends
    what Python workers print to the executor's standard error.  Order holds
    within a partition, and a task that is tried again prints again.
    """
    printed = df.select(text).mapInPandas(_print_batches, "n long").agg(F.sum("n").alias("n")).first()
    return int(printed.n or 0)


def print_here(df: DataFrame, text: str = "text") -> int:
    """Print one column to this program's standard output, each line once.

    For output that someone reads.  Rows arrive partition by partition, and only
    from tasks that ended well, so a task that is tried again doesn't repeat lines.
    """
    printed = 0
    for row in df.select(text).toLocalIterator():
        sys.stdout.write(f"{row[0]}\n")
        printed += 1
    sys.stdout.flush()
    return printed


def print_in_entity_order(
    df: DataFrame, key: str = "id", order: Sequence[str] = ("window_start_ms", "pos"), text: str = "text"
) -> None:
    """Print rows so each entity's lines come out in ``order``.

    One task prints all lines of an entity: tasks run at once, so lines spread
    over several would mix.  Rows stream through after a sort that can spill.
    """
    ordered = df.repartition(key).sortWithinPartitions(key, *order)
    print_lines(ordered, text)


def console_stream(df: DataFrame, checkpoint: str, trigger_available_now: bool = True, text: str | None = None):
    """Start a streaming query that prints every row of each micro-batch to this program's standard output.

    ``text`` is the column to print, by default the first one.
    """
    column = text or df.columns[0]
    writer = df.writeStream.foreachBatch(lambda batch, _: print_here(batch, column) and None)
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger_available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def with_random_keys(payloads: DataFrame, value: str = "payload") -> DataFrame:
    """Records ``key, value``: each payload under a fresh random UUID (version 4).

    The key says nothing about the entity, like a producer picking a random
    partition key; ``uuid()`` is seeded per task, so a retried task writes the
    same keys again.
    """
    return payloads.select(F.expr("uuid()").alias("key"), F.col(value).alias("value"))
