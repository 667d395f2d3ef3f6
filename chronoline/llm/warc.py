"""Web archives: write pages as WARC, and give every record its own gzip member.

Many archives are one gzip stream from end to end, so nothing inside can be
reached without inflating all before it.  The normaliser inflates such a file
once, writes each record as a member of its own, and lists the members in an
index beside the archive.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoline.llm.staging import attach_groups, read_table, staged
from chronoline.settings import fresh_path
from chronoline.shipping import ship_by_value

ship_by_value(__name__)

LEAST_REVISIT_BYTES = 100  # shorter payloads are always stored again
BREAK = b"\r\n\r\n"

RECORD = "warc_type string, page_id long, refers_to long, target_uri string, payload_bytes long, payload_digest string, payload binary"


def archive_pages(pages: DataFrame, path: str) -> None:
    """Write one WARC record per row of ``pages`` (``page_id, url, html``) to gzip files below ``path``.

    Of the rows with equal html of at least ``LEAST_REVISIT_BYTES`` bytes, the one
    with the smallest page_id is a ``response``; the others are ``revisit``
    records, which name it and hold no payload.  Null html and urls count as
    empty; rows without a page_id are never revisits and never revisited.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]+", " ").alias("url"),
        html.alias("html"), F.octet_length(html).cast("long").alias("size"), F.sha2(html, 256).alias("digest"),
    )
    copies = staged(
        rows.filter(F.col("page_id").isNotNull() & (F.col("size") >= LEAST_REVISIT_BYTES))
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
        .filter("copies > 1"),
        "page-copies",
    )
    # A page that occurs with several payloads revisits only where the payload is the same.
    keys = rows.select("page_id", "digest").filter("page_id IS NOT NULL")
    revisits = staged(
        attach_groups(keys, copies, ["digest"], "copies").filter("page_id > first_id")
        .select("page_id", "digest", "first_id").distinct(),
        "page-revisits",
    )
    rows = rows.join(revisits, ["page_id", "digest"], "left")
    revisit = F.col("first_id").isNotNull()
    body = F.when(revisit, F.lit("")).otherwise(F.col("html"))

    def header(name: str, value) -> object:
        return F.concat(F.lit(f"\r\n{name}: "), value.cast("string"))

    record = F.concat(
        F.lit("WARC/1.1"),
        header("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        F.coalesce(header("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.col("page_id"), F.lit(">"))), F.lit("")),
        F.coalesce(header("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("first_id"), F.lit(">"))), F.lit("")),
        header("WARC-Target-URI", F.col("url")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        header("WARC-Payload-Length", F.col("size")),
        header("Content-Length", F.octet_length(body)),
        F.lit(BREAK.decode()), body,
    )
    # The text writer ends each row with the two line breaks that end a record.
    rows.select(record).write.option("compression", "gzip").text(path, lineSep=BREAK.decode())


def _headers(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _records(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[str, bytes]]:
    """Put records together again from text cut at double line breaks, in file order.

    Payloads may hold such breaks too, so records are told apart by their lengths.
    """
    file, buffer, size = None, bytearray(), 0
    for frame in frames:
        for path, text in zip(frame["file"], frame["value"]):
            if path != file:
                if buffer.strip():
                    raise ValueError(f"last record of {file} is cut short")
                file, buffer = path, bytearray()
            buffer += text
            buffer += BREAK
            while len(buffer) >= size:
                if size:
                    yield file, bytes(buffer[:size])
                    del buffer[:size]
                    size = 0
                while buffer[:2] == b"\r\n":
                    del buffer[:2]
                end = buffer.find(BREAK)
                if end < 0:
                    break
                size = end + len(BREAK) + int(_headers(buffer[:end])["content-length"]) + len(BREAK)
    if buffer.strip():
        raise ValueError(f"last record of {file} is cut short")


def _members(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each record as a gzip member for the archive, and a line for the index."""
    offset = number = 0
    out: list[tuple] = []
    held = 0
    for _, record in _records(frames):
        packer = zlib.compressobj(6, zlib.DEFLATED, 31)
        member = packer.compress(record) + packer.flush()
        if member[-1]:  # only for records of 16 MiB and more: an empty member ends with a zero byte
            packer = zlib.compressobj(6, zlib.DEFLATED, 31)
            member += packer.flush()
        out.append(("archive", number, member[:-1]))
        out.append(("index", number, b"%d %d" % (offset, len(member))))
        offset += len(member)
        number += 1
        held += len(member)
        if held > 1 << 22:
            yield pd.DataFrame(out, columns=["part", "number", "value"])
            out, held = [], 0
    yield pd.DataFrame(out, columns=["part", "number", "value"])


def normalise_archives(spark: SparkSession, source: str, path: str) -> None:
    """Rewrite the gzip WARC files below ``source`` so that every record is its own gzip member.

    Each file is inflated once, as a stream.  ``path`` receives ``part=archive``
    and ``part=index``: files of the same name, the second listing offset and
    length of each member of the first, as text entries ended by a zero byte.
    """
    # A gzip member ends with the top byte of its size, zero below 16 MiB; the writer's row end supplies it.
    text = spark.read.text(source, lineSep=BREAK.decode()).select(
        F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("value")
    )
    (
        text.mapInPandas(_members, "part string, number long, value binary")
        .sortWithinPartitions("part", "number")
        .select(F.col("value").cast("string").alias("value"), "part")
        .write.partitionBy("part")
        .text(path, lineSep="\0")
    )


def _read_members(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [field.split()[0] for field in RECORD.split(", ")]
    for frame in frames:
        for content, entries in zip(frame["content"], frame["entries"]):
            rows, held = [], 0
            for entry in entries.split(b"\0")[:-1]:
                offset, length = map(int, entry.split())
                head, _, rest = zlib.decompress(content[offset : offset + length], 31).partition(BREAK)
                told = _headers(head)
                body = rest[: int(told["content-length"])]
                revisit = told["warc-type"] == "revisit"
                digest = told["warc-payload-digest"].removeprefix("sha256:")
                if not revisit and hashlib.sha256(body).hexdigest() != digest:
                    raise ValueError(f"payload of {told.get('warc-record-id')} does not match its digest")
                page, first = (
                    int(told[name].strip("<>").rpartition(":")[2]) if name in told else None
                    for name in ("warc-record-id", "warc-refers-to")
                )
                size = int(told["warc-payload-length"]) if revisit else len(body)
                rows.append((told["warc-type"], page, first, told.get("warc-target-uri"), size, digest, None if revisit else body))
                held += len(body)
                if held > 1 << 22:
                    yield pd.DataFrame(rows, columns=names)
                    rows, held = [], 0
            yield pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records of archives written by ``normalise_archives``, each found through the index.

    Returns ``warc_type, page_id, refers_to, target_uri, payload_bytes,
    payload_digest`` (of the full payload, for revisits too) and ``payload``.
    """
    name = F.element_at(F.split("path", "/"), -1).alias("name")
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    index = files.filter(F.col("path").contains("/part=index/")).select(name, F.col("content").alias("entries"))
    archives = files.filter(F.col("path").contains("/part=archive/")).select(name, "content")
    return archives.join(index, "name").mapInPandas(_read_members, RECORD)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All of ``pages`` written as WARC, normalised to one gzip member per record, and read back."""
    path = fresh_path(spark, "llm/archives")
    archive_pages(read_table(spark, tables_dir, "pages"), f"{path}/whole")
    normalise_archives(spark, f"{path}/whole", f"{path}/records")
    return read_archives(spark, f"{path}/records").select(
        "page_id", "payload_bytes", "payload_digest", F.col("warc_type").alias("record_type"), "refers_to"
    )
