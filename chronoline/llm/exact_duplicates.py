"""Exact duplicates: a stream of documents against keyed state that never expires.

The state holds, per text digest, the stable id of the document that stays, the
place of its row and the number of copies.  It lives in RocksDB on executors'
disks and in the checkpoint folder, so a later run over new documents continues
where the last one stopped.  Documents whose digest was seen more than once are
compared byte for byte.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chronoline.llm.staging import attach_groups, read_table, staged
from chronoline.settings import fresh_path

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
BROADCAST_DIGESTS = 100_000  # repeated digests that may be broadcast; with more, all texts are compared


# What ranks the copies of a text: the largest id, then the earliest run (``since`` falls from run to run), then the row.
KEEPER = ["id", "since", "place"]


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _follow(spark: SparkSession, source: str, schema: StructType, state_dir: str) -> DataFrame:
    """Feed stored documents to the keyed state; return each digest's latest entry.

    ``source`` is a folder of Parquet files with ``digest`` and ``KEEPER``.  Files
    that an earlier run with the same ``state_dir`` has read are skipped.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    session.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    # With many small stores, files allocated ahead would take more disk than the state.
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")
    changes = f"{state_dir}/changes"
    state = (
        session.readStream.schema(schema)
        .option("maxFileAge", "36500d")
        .parquet(source)
        .groupBy("digest")
        .agg(F.max(F.struct(*KEEPER)).alias("keeper"), F.count(F.lit(1)).alias("group_size"))
    )

    def save(batch: DataFrame, number: int) -> None:
        # Named by its number, so a repeated batch replaces its first try.
        batch.write.mode("overwrite").parquet(f"{changes}/batch={number}")

    query = (
        state.writeStream.outputMode("update")
        .foreachBatch(save)
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    # A digest's entry only ever grows, so its largest values are its latest.
    log = spark.read.parquet(changes)
    return log.groupBy("digest").agg(F.max("keeper").alias("keeper"), F.max("group_size").alias("group_size"))


def find_copies(docs: DataFrame, digest: Callable[[Column], Column] = sha256, state_dir: str | None = None) -> DataFrame:
    """Every row of ``docs`` with the copies of its text.

    Returns ``doc`` (the row, whole), ``digest``, ``keep_id`` (largest doc_id
    among equal texts), ``group_size`` and ``kept``.  Texts are equal when all
    their bytes are; a null text equals an empty one.  Exactly one row per text
    is kept: of rows that share the largest doc_id as well, an arbitrary one.  A
    null doc_id ranks below all others.

    ``digest`` only has to be equal for equal texts; different texts with one
    digest are told apart.  The state is written to ``state_dir``, a fresh
    shared folder by default.  Later runs with the same state count the texts of
    earlier ones, compare with them in full, and keep none that an earlier run
    kept under the same id or a larger one.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    # Runs with one state share a source folder, from which the stream takes new files only.
    state_dir = state_dir or fresh_path(spark, "llm/exact-duplicate-state")
    source = f"{state_dir}/rows"
    mine = f"{source}/run={uuid.uuid4().hex}"
    marked = docs.select(
        F.struct("*").alias("doc"), F.col("doc_id").cast("long").alias("id"), digest(text).alias("digest"),
        F.lit(-time.time_ns()).alias("since"), F.monotonically_increasing_id().alias("place"),
    )
    marked.write.parquet(mine)
    rows = spark.read.schema(marked.schema).parquet(mine)
    every_run = spark.read.schema(marked.select(F.struct("doc.text").alias("doc"), "digest", *KEEPER).schema).parquet(source)
    schema = rows.select("digest", *KEEPER).schema
    groups = staged(_follow(spark, source, schema, state_dir), "exact-groups")
    text = F.coalesce(F.col("doc.text"), F.lit(""))

    # Compare whole texts where a digest was hit again.
    repeated = groups.filter("group_size > 1").select("digest")
    suspects = every_run.select("digest", text.alias("text"))
    if repeated.count() <= BROADCAST_DIGESTS:
        suspects = suspects.join(F.broadcast(repeated), "digest", "left_semi")
    clashes = staged(
        suspects.groupBy("digest", "text").agg(F.lit(1).alias("one")).groupBy("digest").count().filter("count > 1"),
        "exact-duplicate-clashes",
    ).select("digest")

    result = ["doc", "digest", "keep_id", "group_size", "kept"]
    verdict = [F.col("keeper.id").alias("keep_id"), F.struct(*KEEPER).eqNullSafe(F.col("keeper")).alias("kept")]
    if clashes.isEmpty():
        return attach_groups(rows, groups, ["digest"], "group_size").select("*", *verdict).select(*result)
    # Different texts share a digest: group those by the texts themselves.
    apart = rows.join(clashes, "digest", "left_semi").withColumn("text", text)
    by_text = every_run.join(clashes, "digest", "left_semi").withColumn("text", text).groupBy("digest", "text").agg(
        F.max(F.struct(*KEEPER)).alias("keeper"), F.count(F.lit(1)).alias("group_size")
    )
    clear = rows.join(clashes, "digest", "left_anti")
    clear = attach_groups(clear, groups.join(clashes, "digest", "left_anti"), ["digest"], "group_size")
    split = attach_groups(apart, staged(by_text, "exact-duplicate-texts"), ["digest", "text"], "group_size")
    return clear.select("*", *verdict).select(*result).union(split.select("*", *verdict).select(*result))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every row of ``documents``: its text's digest, copies, and which of them stays."""
    found = find_copies(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select(
        F.col("doc.doc_id").alias("doc_id"), "keep_id", "group_size", "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def without_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row per text: the one with the largest doc_id."""
    return find_copies(docs).filter("kept").select("doc.*")
