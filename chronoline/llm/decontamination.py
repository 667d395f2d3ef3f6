"""Benchmark decontamination: find benchmark passages in documents.

All benchmark windows are searched at once by the Wu-Manber method, with words
as symbols: a table of word pairs says how far the search may jump, a pair that
ends a window selects the windows to test, and those are compared word by word.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoline.llm.staging import map_frames, read_table, staged, text_chunks, with_row_key
from chronoline.llm.words import mix, split_words
from chronoline.shipping import ship_by_value

ship_by_value(__name__)

WINDOW = 10  # consecutive benchmark words that make a document contaminated
BENCHMARK_CHARS = 20_000_000  # benchmark text searched for in one pass and sent to every task
SEGMENT = 512  # words that one cursor walks over
_TABLE_BITS = 20

FOUND = (
    "doc_id long, row_key long, n_words long, spans array<struct<start: long, stop: long>>, items array<string>"
)


class Patterns(NamedTuple):
    """All distinct windows of one length, sorted by the pair of words that ends them."""

    length: int
    jumps: np.ndarray  # pair bucket -> words the search may move on
    pairs: np.ndarray  # code of each window's last pair, ascending
    windows: np.ndarray  # word codes, one row per window
    owners: np.ndarray  # item numbers, window by window
    owner_bounds: np.ndarray


def _pair_codes(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return mix(before * np.uint64(3) + after)


def _last_pairs(codes: np.ndarray, length: int) -> np.ndarray:
    """Code of the pair of words that ends at each word; of the single word for windows of one."""
    if length == 1:
        return mix(codes)
    return _pair_codes(np.concatenate((codes[:1], codes[:-1])), codes)


def build_patterns(texts: list[str], window: int) -> list[Patterns]:
    """Search tables for the windows of benchmark items: one per window length.

    An item of fewer than ``window`` words, but not none, is a window itself.
    """
    words = split_words(texts)
    counts = np.diff(words.bounds)
    built = []
    for length in range(1, window + 1):
        items = np.flatnonzero(counts >= window if length == window else counts == length)
        starts = [np.arange(words.bounds[i], words.bounds[i + 1] - length + 1) for i in items]
        if not len(items):
            continue
        owner = np.repeat(items, [len(s) for s in starts])
        rows = words.codes[np.concatenate(starts)[:, None] + np.arange(length)]
        rows, which = np.unique(rows, axis=0, return_inverse=True)
        links = np.unique(np.stack((which.ravel(), owner), axis=1), axis=0)
        jumps = np.full(1 << _TABLE_BITS, max(length - 1, 1), np.int64)
        for end in range(min(length, 2), length + 1):
            pair = mix(rows[:, 0]) if length == 1 else _pair_codes(rows[:, end - 2], rows[:, end - 1])
            np.minimum.at(jumps, (pair >> np.uint64(64 - _TABLE_BITS)).astype(np.int64), length - end)
        order = np.argsort(pair, kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        links[:, 0] = place[links[:, 0]]
        links = links[np.argsort(links[:, 0], kind="stable")]
        bounds = np.searchsorted(links[:, 0], np.arange(len(order) + 1))
        built.append(Patterns(length, jumps, pair[order], rows[order], links[:, 1], bounds))
    return built


def _expand(low: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ranges low[i]:low[i]+counts[i]: the range each element is from, and the element."""
    owner = np.repeat(np.arange(len(low)), counts)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts) + low[owner]


def find_windows(codes: np.ndarray, bounds: np.ndarray, patterns: Patterns) -> tuple[np.ndarray, np.ndarray]:
    """Every occurrence of a window: the position of its last word, and the window's number.

    ``codes`` holds the words of several texts, cut at ``bounds``; no window
    crosses a cut.  Many cursors walk at once, each over a segment of one text.
    """
    length = patterns.length
    first, stop = bounds[:-1] + length - 1, bounds[1:]
    owner, part = _expand(np.zeros(len(first), np.int64), np.maximum(-(-(stop - first) // SEGMENT), 0))
    at = first[owner] + part * SEGMENT
    limit = np.minimum(at + SEGMENT, stop[owner])
    pairs = _last_pairs(codes, length)
    jump = patterns.jumps[(pairs >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)]
    stops = []
    while len(at):
        step = jump[at]
        stops.append(at[step == 0])
        at = at + np.maximum(step, 1)
        going = at < limit
        at, limit = at[going], limit[going]
    ends = np.concatenate(stops) if stops else np.zeros(0, np.int64)
    low = np.searchsorted(patterns.pairs, pairs[ends], "left")
    counts = np.searchsorted(patterns.pairs, pairs[ends], "right") - low
    found_ends, found_windows = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    # A frequent pair may end many windows, so candidates are tested in slices.
    cuts = np.searchsorted(np.cumsum(counts), np.arange(0, counts.sum() + 200_000, 200_000), "left")
    for a, b in zip(cuts[:-1], np.append(cuts[1:-1], len(ends))):
        which, window = _expand(low[a:b], counts[a:b])
        end = ends[a:b][which]
        for back in range(length - 1, -1, -1):
            same = codes[end - back] == patterns.windows[window, length - 1 - back]
            end, window = end[same], window[same]
        found_ends.append(end)
        found_windows.append(window)
    return np.concatenate(found_ends), np.concatenate(found_windows)


def _search(frames: Iterator[pd.DataFrame], tables: list[Patterns], names: list[str]) -> Iterator[pd.DataFrame]:
    named = np.array(names, object)
    for frame in frames:
        done = 0
        for chunk in text_chunks(frame["text"]):
            ids = frame[["doc_id", "row_key"]].iloc[done : done + len(chunk)].reset_index(drop=True)
            done += len(chunk)
            words = split_words(chunk)
            change = np.zeros(len(words.codes) + 1, np.int64)
            met = [np.zeros((0, 2), np.int64)]
            for patterns in tables:
                ends, windows = find_windows(words.codes, words.bounds, patterns)
                np.add.at(change, ends - patterns.length + 1, 1)
                np.add.at(change, ends + 1, -1)
                doc = np.searchsorted(words.bounds, ends, "right") - 1
                low = patterns.owner_bounds[windows]
                which, place = _expand(low, patterns.owner_bounds[windows + 1] - low)
                met.append(np.unique(np.stack((doc[which], patterns.owners[place]), axis=1), axis=0))
            hit = np.concatenate(([False], np.cumsum(change[:-1]) > 0, [False]))
            # A span ends where a text does, even if the next one starts with a hit.
            edge = hit[1:] != hit[:-1]
            inner = words.bounds[1:-1]
            both = inner[hit[inner] & hit[inner + 1]] if len(words.codes) else inner[:0]
            starts = np.sort(np.concatenate((np.flatnonzero(edge & hit[1:]), both)))
            stops = np.sort(np.concatenate((np.flatnonzero(edge & hit[:-1]), both)))
            starts, stops = starts[starts < stops], stops[starts < stops]
            spans: list[list[dict]] = [[] for _ in chunk]
            for doc, a, b in zip(np.searchsorted(words.bounds, starts, "right") - 1, starts, stops):
                offset = words.bounds[doc]
                spans[doc].append({"start": int(a - offset), "stop": int(b - offset)})
            items: list[list[str]] = [[] for _ in chunk]
            for doc, item in np.unique(np.concatenate(met), axis=0):
                items[doc].append(named[item])
            yield ids.assign(n_words=np.diff(words.bounds), spans=spans, items=items)


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Where each row of ``docs`` (``doc_id, text``) repeats ``window`` words of ``benchmark`` (``item_id, text``).

    Returns ``doc_id, n_words``, ``spans`` (word ranges covered by benchmark
    windows, merged, ``stop`` exclusive) and ``items`` (ids, as distinct sorted
    strings, of the items whose windows occur).  A null text has no words; an
    item without words is never found; items without an id are found but not
    named.  A benchmark of more than ``BENCHMARK_CHARS`` characters is searched
    for in several passes, whose results are merged row by row.
    """
    return _find_passages(docs.withColumn("row_key", F.lit(0).cast("long")), benchmark, window, keyed=False).drop("row_key")


def _find_passages(docs: DataFrame, benchmark: DataFrame, window: int, keyed: bool) -> DataFrame:
    """``find_benchmark_passages`` with the ``row_key`` of each row, which is stored and unique if ``keyed``."""
    size = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = max(1, math.ceil(size / BENCHMARK_CHARS))
    docs = docs.select("doc_id", "row_key", "text")
    if passes > 1 and not keyed:
        docs = with_row_key(docs.drop("row_key"), "benchmark-documents").select("row_key", "row.*")
    found = None
    for number in range(passes):
        part = benchmark.select("item_id", "text").filter(F.pmod(F.xxhash64("text"), F.lit(passes)) == number)
        rows = part.filter("text IS NOT NULL").withColumn("item_id", F.col("item_id").cast("string")).collect()
        tables = build_patterns([r.text for r in rows], window)
        names = [r.item_id for r in rows]
        more = map_frames(
            docs.select("doc_id", "row_key", "text"),
            lambda frames, tables=tables, names=names: _search(frames, tables, names), FOUND, ["doc_id"],
        )
        found = more if found is None else found.union(more)
    if passes > 1:
        covered = F.flatten(F.collect_list(F.transform("spans", lambda s: F.sequence(s.start, s.stop - 1))))
        found = staged(found, "benchmark-passages").groupBy("row_key").agg(
            F.max("doc_id").alias("doc_id"),
            F.max("n_words").alias("n_words"),
            F.array_distinct(F.flatten(covered)).alias("covered"),
            F.flatten(F.collect_list("items")).alias("items"),
        )
        found = found.select(
            "doc_id", "row_key", "n_words",
            F.transform("covered", lambda w: F.struct(w.alias("start"), (w + 1).alias("stop"))).alias("spans"), "items",
        )
    named = F.filter("items", lambda i: i.isNotNull())
    return found.withColumn("items", F.array_sort(F.array_distinct(named)))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every row of ``documents``: words inside benchmark passages, and which items they are from."""
    found = find_benchmark_passages(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    )
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s.stop - s.start)
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (hit > 0).alias("contaminated"),
    )


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold a benchmark passage."""
    rows = with_row_key(docs, "decontamination-documents")
    hit = _find_passages(rows.select("row_key", "row.doc_id", "row.text"), benchmark, WINDOW, keyed=True).filter(F.size("spans") > 0)
    return rows.join(staged(hit.select("row_key"), "contaminated"), "row_key", "left_anti").select("row.*")
