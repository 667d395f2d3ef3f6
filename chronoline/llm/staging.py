"""Tables written between steps, and joins that survive frequent keys."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoline.settings import fresh_path, table_path

# A key is frequent when it holds more than this share of all rows, so there
# are never more frequent keys than its inverse.
FREQUENT_SHARE = 0.001

BATCH_ROWS = 1000

MAP_SLOTS = 1 << 20  # words of 64 bits in a map of hashes


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def use_small_batches(spark: SparkSession) -> None:
    """Hand Python workers ``BATCH_ROWS`` rows at a time, unless the session has a number of its own.

    Spark's 10,000 rows of long texts take hundreds of megabytes on both sides.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if spark.conf.get(name) == "10000":
        spark.conf.set(name, str(BATCH_ROWS))


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back, which cuts its lineage."""
    spark = df.sparkSession
    use_small_batches(spark)
    path = fresh_path(spark, f"llm/{name}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_row_key(df: DataFrame, name: str) -> DataFrame:
    """``row_key, row``: the rows of ``df``, stored whole, each with a unique number; ids may be null or repeat."""
    return staged(df.select(F.monotonically_increasing_id().alias("row_key"), F.struct("*").alias("row")), name)


def map_frames(rows: DataFrame, function: Callable, schema: str, ids: Sequence[str]) -> DataFrame:
    """``mapInPandas`` that hands the 64-bit numbers in ``ids`` through as text.

    In pandas, a column of numbers with nulls turns into floating point, which
    changes large ones.  ``ids`` are columns of ``rows`` and of the result.
    """
    use_small_batches(rows.sparkSession)
    as_text = {name: F.col(name).cast("string") for name in ids}
    for name in ids:
        schema = schema.replace(f"{name} long", f"{name} string")
    return rows.withColumns(as_text).mapInPandas(function, schema).withColumns({name: F.col(name).cast("long") for name in ids})


def attach_groups(rows: DataFrame, groups: DataFrame, keys: list[str], size: str) -> DataFrame:
    """Inner-join ``rows`` to the one row of their key in ``groups``.

    ``groups`` holds each key once, with the number of ``rows`` that have it in
    column ``size``.  The few frequent keys (at most ``1 / FREQUENT_SHARE``,
    whatever the data) are broadcast, so their rows stay where they are; all
    other keys are shuffled, and none of them is large.  Both inputs are read
    twice and should be stored tables.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    frequent = F.col(size) > F.lit(total * FREQUENT_SHARE)
    heavy = groups.filter(frequent)
    here = rows.join(F.broadcast(heavy), keys)
    moved = rows.join(F.broadcast(heavy.select(*keys)), keys, "left_anti").join(groups.filter(~frequent), keys)
    return here.unionByName(moved)


def possible_matches(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """``rows`` without most of those whose 64-bit hash ``key`` is not in ``wanted``, before they have to be moved.

    The wanted hashes set bits in a map of at most ``MAP_SLOTS`` words, which is
    small enough for every task whatever the data.  A full map lets more rows
    through, so an exact join has to follow.
    """
    slot = F.pmod(F.col(key), F.lit(MAP_SLOTS))
    bit = F.expr(f"shiftleft(1L, cast(pmod(shiftright(`{key}`, 32), 64) AS int))")
    words = wanted.groupBy(slot.alias("map_slot")).agg(F.bit_or(bit).alias("map_bits"))
    marked = rows.withColumn("map_slot", slot).join(F.broadcast(words), "map_slot")
    return marked.filter(F.col("map_bits").bitwiseAND(bit) != 0).drop("map_slot", "map_bits")


def text_chunks(texts: Iterable, limit: int = 1 << 20) -> Iterator[list[str]]:
    """Cut texts into lists of about ``limit`` characters, so that work arrays stay small.

    Anything but a string (a null) counts as an empty text.
    """
    chunk: list[str] = []
    held = 0
    for text in texts:
        text = text if isinstance(text, str) else ""
        chunk.append(text)
        held += len(text)
        if held >= limit:
            yield chunk
            chunk, held = [], 0
    if chunk:
        yield chunk
