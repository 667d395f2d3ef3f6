"""Token-id files in Simple-8b coding.

Every 64-bit word holds as many ids as fit: its top four bits select how many
there are and how wide each is.  Ids too wide for any word are kept beside the
words, which hold an escape in their place.  Blocks of ids start on a new word,
and each record lists where its blocks start, so any part can be decoded alone.

A file is a series of records, each ended by a zero byte:

    magic 'TOK8' | documents | ids | blocks | words | escapes      (6 x uint64)
    doc_id, ids per document                                       (int64 each)
    first word and first escape of each block                      (uint64 each)
    words                                                          (uint64 each)
    escaped ids                                                    (uint64 each)
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoline.llm.staging import read_table, staged, text_chunks
from chronoline.llm.token_ids import tokenizer_file, worker_encoder
from chronoline.settings import fresh_path
from chronoline.shipping import ship_by_value

ship_by_value(__name__)

BLOCK = 256  # ids per block
END_ID = 2
MAGIC = int.from_bytes(b"TOK8", "little")

# Selector -> ids per word and bits per id; selector 15 is an escape.
IDS_PER_WORD = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 1, 1])
BITS_PER_ID = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60, 60, 0])
ESCAPE = 15


def encode_ids(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words, first word of each block, escaped ids and first escape of each block."""
    ids = ids.astype(np.uint64)
    n = len(ids)
    # For each place, the narrowest selector that its widest id allows, over ever longer runs of ids.
    widest = np.zeros(n, np.uint8)
    for bits in BITS_PER_ID[:14]:
        widest += ids >= np.uint64(1 << bits)
    room = np.minimum(BLOCK - np.arange(n) % BLOCK, n - np.arange(n)).astype(np.int16)
    fitting = np.zeros(n, np.uint8)  # selectors that fit; with one, all less dense ones do
    longest = 1
    for code in range(13, -1, -1):
        count = int(IDS_PER_WORD[code])
        if count > n:
            break
        if count > longest:
            # Counts at most double from one selector to the next, so two shorter runs cover the longer one.
            widest = np.maximum(widest[: longest - count], widest[count - longest :])
            longest = count
        # A word never crosses a block.
        fits = (widest <= code) & (room[: n + 1 - count] >= count)
        if not fits.any():
            break  # and no denser word fits anywhere either
        fitting[: n + 1 - count] += fits
    selector = np.where(fitting, 14 - fitting.astype(np.int8), ESCAPE).astype(np.int8)
    # All blocks are walked at once, one word per step.
    starts = np.arange(0, n, BLOCK)
    is_head, cursor = np.zeros(n, bool), starts
    while len(cursor):
        is_head[cursor] = True
        cursor = cursor + IDS_PER_WORD[selector[cursor]]
        cursor = cursor[(cursor < n) & (cursor % BLOCK != 0)]
    head = np.flatnonzero(is_head)
    chosen = selector[head]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for code in np.flatnonzero(np.bincount(chosen, minlength=16)[:ESCAPE]):
        mine = np.flatnonzero(chosen == code)
        first, held = head[mine], words[mine]
        for k in range(IDS_PER_WORD[code]):
            held |= ids[first + k] << np.uint64(k * BITS_PER_ID[code])
        words[mine] = held
    escaped = ids[head[chosen == ESCAPE]]
    first_word = np.searchsorted(head, starts)
    first_escape = np.concatenate(([0], np.cumsum(chosen == ESCAPE)))[first_word]
    return words, first_word.astype(np.uint64), escaped, first_escape.astype(np.uint64)


def decode_ids(words: np.ndarray, escaped: np.ndarray) -> np.ndarray:
    """Ids of a run of words; ``escaped`` starts with the first escaped id among them."""
    selector = (words >> np.uint64(60)).astype(np.int8)
    ends = np.cumsum(IDS_PER_WORD[selector])
    ids = np.zeros(ends[-1] if len(ends) else 0, np.uint64)
    for code in np.flatnonzero(np.bincount(selector, minlength=16)[:ESCAPE]):
        mine = np.flatnonzero(selector == code)
        first, held = ends[mine] - IDS_PER_WORD[code], words[mine]
        for k in range(IDS_PER_WORD[code]):
            ids[first + k] = (held >> np.uint64(k * BITS_PER_ID[code])) & np.uint64((1 << int(BITS_PER_ID[code])) - 1)
    escapes = ends[selector == ESCAPE] - 1
    ids[escapes] = escaped[: len(escapes)]
    return ids


def pack_record(doc_ids: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> bytes:
    words, first_word, escaped, first_escape = encode_ids(ids)
    head = np.array([MAGIC, len(doc_ids), len(ids), len(first_word), len(words), len(escaped)], "<u8")
    parts = [head, doc_ids.astype("<i8"), counts.astype("<i8"), first_word, first_escape, words, escaped]
    return b"".join(part.tobytes() for part in parts)


def read_records(data: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per record of a file: doc_ids, ids per document, and all their ids."""
    at = 0
    while at < len(data):
        magic, docs, _, blocks, words, escapes = np.frombuffer(data, "<u8", 6, at).tolist()
        if magic != MAGIC:
            raise ValueError(f"no token record at byte {at}")
        at += 48
        parts = []
        for kind, count in (("<i8", docs), ("<i8", docs), ("<u8", 2 * blocks), ("<u8", words), ("<u8", escapes)):
            parts.append(np.frombuffer(data, kind, count, at))
            at += 8 * count
        at += 1  # the zero byte
        yield parts[0], parts[1], decode_ids(parts[3], parts[4])


def _write(frames: Iterator[pd.DataFrame], tokenizer_json: str, end_id: int) -> Iterator[pd.DataFrame]:
    encoder = worker_encoder(tokenizer_json)
    end = np.array([end_id], "<u4").tobytes()
    for frame in frames:
        done = 0
        for chunk in text_chunks(frame["text"]):
            doc_ids = frame["doc_id"].iloc[done : done + len(chunk)].to_numpy(np.int64)
            done += len(chunk)
            found = [ids + end for ids in encoder.encode(chunk)]
            counts = np.array([len(ids) // 4 for ids in found])
            yield pd.DataFrame({"record": [pack_record(doc_ids, counts, np.frombuffer(b"".join(found), "<u4"))]})


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int = END_ID) -> None:
    """Write the token ids of ``docs`` (``doc_id, text``) to files below ``path``, in ascending doc_id order.

    The order holds within files and from file to file by name.  ``end_id`` ends
    each document; a null text counts as empty.  Rows without a doc_id come
    first, under the smallest 64-bit number.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)).cast("long"))
    (
        docs.select(doc_id.alias("doc_id"), "text")
        .repartitionByRange(parts, "doc_id")
        .sortWithinPartitions("doc_id")
        .mapInPandas(lambda frames: _write(frames, tokenizer_json, end_id), "record binary")
        .select(F.col("record").cast("string"))
        .write.text(path, lineSep="\0")
    )


def _read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for path, data in zip(frame["path"], frame["content"]):
            before = 0
            for doc_ids, counts, ids in read_records(data):
                ids = ids.astype("<u4")
                ends = np.cumsum(counts)
                yield pd.DataFrame(
                    {
                        "file": path, "doc_id": doc_ids, "start": before + ends - counts, "n_tokens": counts,
                        "ids": [ids[a:b].tobytes() for a, b in zip(ends - counts, ends)],
                    }
                )
                before += int(counts.sum())


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``file, doc_id, start, n_tokens, ids`` per document; ``start`` counts the file's ids before it."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content")
    return files.mapInPandas(_read, "file string, doc_id long, start long, n_tokens long, ids binary")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All of ``documents`` written as token files and read back: place, number and checksum of each one's ids."""
    path = fresh_path(spark, "llm/token-files")
    write_token_files(read_table(spark, tables_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    found = staged(read_token_files(spark, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "token-places")
    # One number per file gives the ids of all files before it.
    sizes = sorted(found.groupBy("file").agg(F.sum("n_tokens")).collect())
    before = np.concatenate(([0], np.cumsum([size for _, size in sizes], dtype=np.int64)))[:-1]
    offsets = spark.createDataFrame(
        [(name, int(n)) for (name, _), n in zip(sizes, before)], "file string, before long"
    )
    doc_id = F.when(F.col("doc_id") > -(1 << 63), F.col("doc_id")).alias("doc_id")
    return found.join(F.broadcast(offsets), "file").select(
        doc_id, (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"
    )
