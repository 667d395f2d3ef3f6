"""A log of the change stream by shard, and a stream that reads it in sequence order.

``write_shard_log`` lands records as Parquet files, each with the records of
one shard in ascending ``seq``.  The source ``shard_log`` reads them as a
stream with a position for every shard.  A micro-batch takes whole files, the
lowest sequence numbers of all shards first, so records of different shards
arrive in the order in which the stream received them.

A later landing may hold records with old sequence numbers, such as copies that
were redelivered.  They are read too, and their ``clock_ms`` says when: it is
the arrival time, but never less than that of any record in an earlier
micro-batch.  Windows over ``clock_ms`` therefore lose no record.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Mapping
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from chronoline.shipping import ship_by_value

ship_by_value(__name__)

LOG_SCHEMA = "seq bigint, shard_id string, partition_key string, arrival_ts timestamp, data binary, clock_ms bigint"
ROWS_PER_BATCH = 10_000_000  # every micro-batch takes seconds of its own, whatever it holds
ROWS_PER_SLICE = 250_000
BATCH_ROWS = 10_000  # rows handed to Spark at once
NO_CLOCK = -(2**63)


class LogFile(NamedTuple):
    path: str
    shard: str
    landing: int
    least: int
    greatest: int
    rows: int
    last_arrival_us: int

    def after(self, position: dict) -> bool:
        """Whether a reader at ``position`` still has to read this file."""
        reached = position["shards"].get(self.shard)
        return reached is None or (self.landing, self.greatest) > (reached["landing"], reached["seq"])


class FilePartition(InputPartition):
    def __init__(self, file: LogFile, clock_ms: int) -> None:
        self.file = file
        self.clock_ms = clock_ms


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri)


class ShardLogReader(DataSourceStreamReader):
    """Plans on the driver from the files' footers alone; tasks read the files."""

    def __init__(self, options: Mapping[str, str]) -> None:
        self.log = options["path"].rstrip("/")
        self.rows_per_batch = int(options.get("rowsPerBatch", ROWS_PER_BATCH))
        self.shard = options.get("shard")
        self.latest = options.get("startingOffsets", "earliest") == "latest"
        self.position = json.loads(options["position"]) if options.get("position") else None
        self.first: dict | None = None
        self.known: dict[str, LogFile] = {}

    def _files(self) -> list[LogFile]:
        """All files of the log in reading order; footers of new files are read once."""
        system, root = _open(self.log)
        for found in system.get_file_info(fs.FileSelector(root, recursive=True, allow_not_found=True)):
            keys = dict(part.split("=", 1) for part in found.path.split("/") if "=" in part)
            if not found.path.endswith(".parquet") or found.path in self.known or "/_temporary/" in found.path:
                continue
            shard = unquote(keys["shard_id"])
            if self.shard is not None and shard != self.shard:
                continue
            with system.open_input_file(found.path) as data:
                footer = pq.read_metadata(data)
            columns = {footer.schema.column(k).name: k for k in range(footer.num_columns)}
            groups = [footer.row_group(k) for k in range(footer.num_row_groups)]
            if footer.num_rows:
                seqs = [group.column(columns["seq"]).statistics for group in groups]
                arrivals = [group.column(columns["arrival_us"]).statistics for group in groups]
                self.known[found.path] = LogFile(
                    found.path, shard, int(keys["landing"]), min(s.min for s in seqs), max(s.max for s in seqs),
                    footer.num_rows, max(s.max for s in arrivals),
                )
        return sorted(self.known.values(), key=lambda f: (f.landing, f.least, f.greatest, f.shard))

    def _advanced(self, position: dict, files: list[LogFile]) -> dict:
        shards = dict(position["shards"])
        for file in files:
            shards[file.shard] = {"landing": file.landing, "seq": file.greatest}
        return {"clock_ms": max([position["clock_ms"], *(f.last_arrival_us // 1000 for f in files)]), "shards": shards}

    def initialOffset(self) -> dict:
        # Spark may ask for the newest position first; a new query starts from one place all the same.
        if self.first is None:
            start = {"clock_ms": NO_CLOCK, "shards": {}}
            self.first = self._advanced(start, self._files()) if self.latest else start
        return self.first

    def latestOffset(self) -> dict:
        self.position = self.position or self.initialOffset()
        waiting = [file for file in self._files() if file.after(self.position)]
        taken: list[LogFile] = []
        rows, reach = 0, None
        for file in waiting:
            # Files whose numbers overlap belong together, or their records would arrive out of order.
            if rows >= self.rows_per_batch and (file.landing, file.least) > reach:
                break
            taken.append(file)
            rows += file.rows
            reach = max(reach or (file.landing, file.greatest), (file.landing, file.greatest))
        self.position = self._advanced(self.position, taken)
        return self.position

    def partitions(self, start: dict, end: dict) -> list[FilePartition]:
        self.position = end
        return [FilePartition(f, start["clock_ms"]) for f in self._files() if f.after(start) and not f.after(end)]

    def read(self, partition: FilePartition) -> Iterator[pa.RecordBatch]:
        file = partition.file
        system, _ = _open(self.log)
        with system.open_input_file(file.path) as data:
            for batch in pq.ParquetFile(data).iter_batches(BATCH_ROWS, columns=["seq", "partition_key", "arrival_us", "data"]):
                arrival = batch.column("arrival_us")
                clock = pc.max_element_wise(pc.floor(pc.divide(arrival.cast(pa.float64()), 1000.0)).cast(pa.int64()), partition.clock_ms)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("seq"), pa.repeat(file.shard, len(batch)), batch.column("partition_key"),
                     arrival.cast(pa.timestamp("us")).cast(pa.timestamp("us", "UTC")), batch.column("data"), clock],
                    names=["seq", "shard_id", "partition_key", "arrival_ts", "data", "clock_ms"],
                )


class ShardLogSource(DataSource):
    """``spark.readStream.format("shard_log").load(path)``; options ``rowsPerBatch``, ``shard``, ``startingOffsets``."""

    @classmethod
    def name(cls) -> str:
        return "shard_log"

    def schema(self) -> str:
        return LOG_SCHEMA

    def streamReader(self, schema) -> ShardLogReader:
        return ShardLogReader(self.options)


def write_shard_log(records: DataFrame, log: str, landing: int = 0, rows_per_slice: int = ROWS_PER_SLICE) -> None:
    """Add ``records`` to the log as its landing number ``landing``, which has to be a new and greater one.

    They are cut into ranges of ``seq`` of about ``rows_per_slice`` records;
    each becomes one file per shard.  Copies of a record stay together.
    """
    slices = max(1, math.ceil(records.count() / rows_per_slice))
    stored = records.select(
        "seq", "shard_id", "partition_key", F.unix_micros("arrival_ts").alias("arrival_us"), "data"
    )
    (
        stored.repartitionByRange(slices, "seq")
        .sortWithinPartitions("shard_id", "seq")
        .write.partitionBy("shard_id").parquet(f"{log}/landing={landing:06d}")
    )


def planned_positions(spark: SparkSession, checkpoint: str) -> list[str]:
    """Where the last planned micro-batch of a query ends, one position for each of its sources; none for a new query.

    Spark keeps these positions in the query's checkpoint and hands them to a
    source only when it reads a batch again, but a reader that cuts its input
    into batches has to know them from the start.
    """
    hadoop = spark._jvm.org.apache.hadoop.fs
    folder = hadoop.Path(f"{checkpoint}/offsets")
    system = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not system.exists(folder):
        return []
    batches = [int(name) for name in (f.getPath().getName() for f in system.listStatus(folder)) if name.isdigit()]
    if not batches:
        return []
    # A version, what the batch was run with, then one line for each source.
    lines = spark.read.text(f"{checkpoint}/offsets/{max(batches)}", wholetext=True).first()[0].splitlines()
    return lines[2:]


def read_shard_log(
    spark: SparkSession,
    log: str,
    checkpoint: str,
    rows_per_batch: int = ROWS_PER_BATCH,
    starting: str = "earliest",
    shards: list[str] | None = None,
) -> list[DataFrame]:
    """The log as a stream of records with ``clock_ms``, or one stream for each of ``shards``.

    ``checkpoint`` is that of the query to be started; with it, a restarted
    query goes on where it stopped.
    """
    spark.dataSource.register(ShardLogSource)
    planned = planned_positions(spark, checkpoint)
    streams = []
    for k, shard in enumerate(shards or [None]):
        options = {"rowsPerBatch": str(rows_per_batch), "startingOffsets": starting}
        if shard is not None:
            options["shard"] = shard
        if planned:
            options["position"] = planned[k]
        streams.append(spark.readStream.format("shard_log").options(**options).load(log))
    return streams
