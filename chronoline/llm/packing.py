"""Packing documents into training sequences with minimum bin slack.

Documents longer than a sequence fill whole sequences; what is left of them and
all shorter documents are packed by length.  For each sequence, a subset-sum
table kept as bits of one integer tells which total lengths can be reached, and
the multiset of lengths closest to the capacity is read back from it.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoline.llm.staging import map_frames, read_table, text_chunks
from chronoline.llm.token_ids import tokenizer_file, worker_encoder
from chronoline.shipping import ship_by_value

ship_by_value(__name__)

CAPACITY = 4096
END_ID = 2
POOL_TOKENS = 2_000_000  # tokens held by a task to choose from

PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def fill_window(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """The multiset of available lengths whose sum is closest to ``capacity`` from below.

    ``counts`` says how many pieces of each length there are.  The longest piece
    that fits is always taken, so that no piece waits for ever; the rest is
    chosen by dynamic programming over all reachable sums.
    """
    longest = max(n for n in counts if n <= capacity)
    left = dict(counts)
    left[longest] -= 1
    room = capacity - longest
    everything = (1 << (room + 1)) - 1
    reached = 1
    steps: list[tuple[int, int, int]] = []  # length, pieces taken at once, sums reachable before
    for length in sorted((n for n, c in left.items() if c and n <= room), reverse=True):
        count, batch = min(left[length], room // length), 1
        # Counts are split into powers of two, so each length costs few shifts.
        while count:
            batch = min(batch, count)
            steps.append((length, batch, reached))
            reached |= (reached << (length * batch)) & everything
            count -= batch
            batch *= 2
        if reached >> room & 1:
            break
    total = reached.bit_length() - 1
    taken = defaultdict(int, {longest: 1})
    for length, batch, before in reversed(steps):
        if not before >> total & 1:
            taken[length] += batch
            total -= length * batch
    return dict(taken)


class _Packer:
    """Holds pieces of one task and emits them as full sequences."""

    def __init__(self, capacity: int, first_sequence: int) -> None:
        self.capacity = capacity
        self.sequence = first_sequence
        self.pool: dict[int, list[tuple]] = defaultdict(list)
        self.held = 0
        self.out: list[tuple] = []

    def add(self, doc_id: object, ids: bytes) -> None:
        tokens = len(ids) // 4
        for start in range(0, tokens, self.capacity):
            part = ids[4 * start : 4 * (start + self.capacity)]
            piece = (doc_id, start, len(part) // 4, tokens, part)
            if piece[2] == self.capacity:
                self._place([piece])
            else:
                self.pool[piece[2]].append(piece)
                self.held += piece[2]

    def _place(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, length, tokens, part in pieces:
            self.out.append((doc_id, start, length, tokens, self.sequence, offset, part))
            offset += length
        self.sequence += 1

    def pack(self, keep: int) -> None:
        """Fill sequences until at most ``keep`` tokens are left to choose from."""
        while self.held > keep:
            counts = {length: len(pieces) for length, pieces in self.pool.items()}
            chosen = []
            for length, number in fill_window(counts, self.capacity).items():
                held = self.pool[length]
                chosen += [held.pop() for _ in range(number)]
                if not held:
                    del self.pool[length]
            self.held -= sum(piece[2] for piece in chosen)
            self._place(chosen)

    def rows(self) -> pd.DataFrame:
        names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
        rows, self.out = pd.DataFrame(self.out, columns=names), []
        return rows


def _pack(frames: Iterator[pd.DataFrame], tokenizer_json: str, capacity: int, end_id: int) -> Iterator[pd.DataFrame]:
    encoder = worker_encoder(tokenizer_json)
    end = np.array([end_id], "<u4").tobytes()
    packer = None
    for frame in frames:
        if not len(frame):
            continue
        if packer is None:
            # Task numbers keep sequences of different tasks apart.
            packer = _Packer(capacity, int(frame["task"].iloc[0]) << 40)
        done = 0
        for chunk in text_chunks(frame["text"]):
            ids = frame["doc_id"].iloc[done : done + len(chunk)]
            done += len(chunk)
            for doc_id, found in zip(ids, encoder.encode(chunk)):
                packer.add(doc_id, found + end)
            packer.pack(POOL_TOKENS)
            yield packer.rows()
    if packer is not None:
        packer.pack(0)
        yield packer.rows()


def pack_documents(
    docs: DataFrame, tokenizer_json: str, capacity: int = CAPACITY, end_id: int = END_ID
) -> DataFrame:
    """Token ids of every row of ``docs`` (``doc_id, text``), placed in sequences of at most ``capacity``.

    Returns one row per piece of a document: ``doc_id``, ``start`` (ids of the
    document before the piece), ``length``, ``doc_tokens`` (ids of the whole
    document), ``sequence_id``, ``offset`` (place in the sequence) and ``ids``
    (little-endian unsigned 32-bit).  ``end_id`` ends each document, so a null
    or empty text gives one id.  Only documents over ``capacity`` are cut.

    Each task packs the documents it reads, so nothing is shuffled; only the
    last few sequences of a task may be far from full.
    """
    return map_frames(
        docs.select("doc_id", "text", F.spark_partition_id().alias("task")),
        lambda frames: _pack(frames, tokenizer_json, capacity, end_id), PIECES, ["doc_id"],
    )


def with_checksum(pieces: DataFrame) -> DataFrame:
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All of ``documents`` packed into sequences of 4096 token ids, with a checksum per piece."""
    pieces = pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return with_checksum(pieces).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )
