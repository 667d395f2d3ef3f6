"""Landed CSV change files: read a folder of text files as numbered lines.

Lines keep their bytes as text: a byte-order mark or a trailing ``\\r`` stays
in ``value``.  Arrival order of landed lines is ``(file_mtime, file_path,
line_no)``: files are read oldest first, each file top to bottom.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_landed_folder(spark: SparkSession, folder: str, glob: str = "*.csv") -> DataFrame:
    """Lines of every file under ``folder``: ``file_path, line_no, value, file_mtime``.

    Each file is read whole and split on ``\\n`` (a final newline ends the
    last line rather than starting an empty one), so line numbers are exact;
    one file is one task's unit of work.  ``file_path`` is relative to
    ``folder``.
    """
    files = (
        spark.read.format("text")
        .option("wholetext", "true")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .load(folder)
        .select(
            F.col("value").alias("_text"),
            F.col("_metadata.file_path").alias("_full"),
            F.col("_metadata.file_modification_time").alias("file_mtime"),
        )
    )
    root = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    root_path = fs.makeQualified(root).toUri().getPath().rstrip("/") + "/"
    body = F.regexp_replace("_text", r"\n\z", "")
    lines = files.select(
        F.regexp_replace("_full", "^[^/]*/*" + _regex_quote(root_path.lstrip("/")), "").alias("file_path"),
        "file_mtime",
        F.posexplode(F.split(body, "\n", -1)).alias("_i", "value"),
        F.length("_text").alias("_len"),
    )
    return lines.where(F.col("_len") > 0).select(
        "file_path", (F.col("_i") + 1).cast("bigint").alias("line_no"), "value", "file_mtime"
    )


def _regex_quote(text: str) -> str:
    return "".join("\\" + c if c in r"\.^$|?*+()[]{}" else c for c in text)


def arrival_key() -> F.Column:
    """Arrival order of a landed line as one comparable struct."""
    return F.struct("file_mtime", "file_path", "line_no")


def arrival_ranks(lines: DataFrame, block: str = "hour") -> DataFrame:
    """Add ``arrival_rank``: 1, 2, ... over all lines in arrival order.

    Files are counted per (mtime, path), each file's first rank comes from a
    running total in two levels (within blocks of files by mtime ``block``,
    then across blocks), and lines are numbered within their file.  No task
    sees more than one block of files or one file of lines.
    """
    file_key = ["file_mtime", "file_path"]
    files = lines.groupBy(*file_key).agg(F.count(F.lit(1)).alias("_n")).withColumn(
        "_block", F.date_trunc(block, "file_mtime")
    )
    before_in_block = F.sum("_n").over(
        Window.partitionBy("_block").orderBy(*file_key).rowsBetween(Window.unboundedPreceding, -1)
    )
    blocks = files.groupBy("_block").agg(F.sum("_n").alias("_bn"))
    before_block = F.sum("_bn").over(Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1))
    block_offsets = blocks.select("_block", F.coalesce(before_block, F.lit(0)).alias("_boff"))
    offsets = (
        files.withColumn("_foff", F.coalesce(before_in_block, F.lit(0)))
        .join(block_offsets, "_block")
        .select(*file_key, (F.col("_boff") + F.col("_foff")).alias("_off"))
    )
    in_file = F.row_number().over(Window.partitionBy(*file_key).orderBy("line_no"))
    return (
        lines.join(offsets, file_key)
        .withColumn("arrival_rank", (F.col("_off") + in_file).cast("bigint"))
        .drop("_off")
    )
