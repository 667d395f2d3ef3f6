"""Near-duplicate documents: a self-join on the Jaccard similarity of word n-grams.

MinHash signatures are cut into bands, and documents that agree on a whole band
are candidates.  Candidates that hang together are brought into blocks of
bounded size, where every pair is checked on the full n-gram sets.  Only links
per document leave a block, never pairs, so a large group of copies costs no
more rows than its documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoline.llm.components import components
from chronoline.llm.staging import attach_groups, read_table, staged, text_chunks, with_row_key
from chronoline.llm.words import WORD_BYTES, mix, ngram_codes, split_words
from chronoline.shipping import ship_by_value

ship_by_value(__name__)

NGRAM = 5  # words per n-gram
THRESHOLD = 0.8  # least Jaccard similarity of a link
ROWS_PER_BAND = 6
RECALL = 0.995  # share of pairs at exactly the threshold that must become candidates
BLOCK_NGRAMS = 200_000  # n-grams compared with each other in one task


def bands_for(threshold: float, rows: int, recall: float) -> int:
    """Fewest bands of ``rows`` hashes that catch a pair at ``threshold`` with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - threshold**rows))


def ngram_sets(texts: list[str], n: int, inside: np.ndarray = WORD_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct n-gram codes of each text, one after another, and where each text's begin.

    A text of fewer than ``n`` words, but not none, has one n-gram: all its words.
    """
    words = split_words(texts, inside)
    grams = ngram_codes(words.codes, n)
    counts = np.diff(words.bounds)
    full = np.maximum(counts - n + 1, 0)
    owner = np.repeat(np.arange(len(texts)), full)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(full) - full, full)
    codes = grams[words.bounds[owner] + within] if len(owner) else np.zeros(0, np.uint64)
    short = np.flatnonzero((counts > 0) & (counts < n))
    whole = [ngram_codes(words.codes[words.bounds[i] : words.bounds[i + 1]], int(counts[i]))[0] for i in short]
    owner = np.concatenate((owner, short))
    codes = np.concatenate((codes, np.array(whole, np.uint64)))
    order = np.lexsort((codes, owner))
    owner, codes = owner[order], codes[order]
    first = np.ones(len(codes), bool)
    first[1:] = (codes[1:] != codes[:-1]) | (owner[1:] != owner[:-1])
    return codes[first], np.searchsorted(owner[first], np.arange(len(texts) + 1))


def _signatures(frames: Iterator[pd.DataFrame], n: int, rows: int, bands: int) -> Iterator[pd.DataFrame]:
    seeds = mix(np.arange(1, rows * bands + 1, dtype=np.uint64)) | np.uint64(1)
    for frame in frames:
        done = 0
        for chunk in text_chunks(frame["text"]):
            ids = frame["doc_id"].iloc[done : done + len(chunk)]
            done += len(chunk)
            codes, bounds = ngram_sets(chunk, n)
            held = np.flatnonzero(np.diff(bounds))
            out = pd.DataFrame({"doc_id": ids.to_numpy(), "n_grams": np.diff(bounds), "set_a": 0, "set_b": 0})
            out["bands"] = [[]] * len(out)
            if len(held):
                starts = bounds[held]
                band = np.zeros((bands, len(held)), np.uint64)
                with np.errstate(over="ignore"):
                    for k, seed in enumerate(seeds):
                        least = np.minimum.reduceat(mix_light(codes, seed), starts)
                        band[k // rows] = mix(band[k // rows] * np.uint64(31) + least + np.uint64(k // rows + 1))
                    for name, salt in (("set_a", 1), ("set_b", 2)):
                        sums = np.add.reduceat(mix(codes + np.uint64(salt)), starts)
                        out.loc[held, name] = mix(sums).view(np.int64)
                signed = band.view(np.int64).T
                kept = out["bands"].to_numpy().copy()
                for place, row in zip(held, signed):
                    kept[place] = row
                out["bands"] = kept
            yield out


def mix_light(codes: np.ndarray, seed: np.uint64) -> np.ndarray:
    """One of many cheap orderings of codes that are already well mixed."""
    return (codes ^ (seed >> np.uint64(7))) * seed


def _links_in_block(frame: pd.DataFrame, n: int, threshold: float) -> pd.DataFrame:
    """Per document: weight of the documents it links to here, and the least of those joined to it.

    A block pair holds one or two sides; with two, only pairs across them are
    checked, since each side is also a block of its own.
    """
    frame = frame.drop_duplicates(["side", "rep"]).sort_values(["side", "rep"], ignore_index=True)
    parts = [ngram_sets(chunk, n) for chunk in text_chunks(frame["text"])]
    codes = np.concatenate([c for c, _ in parts])
    sizes = np.concatenate([np.diff(b) for _, b in parts])
    bounds = np.concatenate(([0], np.cumsum(sizes)))
    side = frame["side"].to_numpy()
    weight = frame["copies"].to_numpy()
    crossing = frame["a"].iloc[0] != frame["b"].iloc[0]
    if crossing and side[0] == side[-1]:
        return pd.DataFrame({"node": [], "root": [], "links": []}, dtype=np.int64)
    split = int(np.searchsorted(side, side[-1])) if crossing else len(frame)
    # The n-grams of the first side, sorted, with their documents.
    left = bounds[split]
    order = np.argsort(codes[:left], kind="stable")
    sorted_codes = codes[:left][order]
    owners = np.repeat(np.arange(split), sizes[:split])[order]
    root = np.arange(len(frame))
    links = np.zeros(len(frame), np.int64)

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for i in range(split if crossing else 1, len(frame)):
        mine = codes[bounds[i] : bounds[i + 1]]
        low = np.searchsorted(sorted_codes, mine, "left")
        runs = np.searchsorted(sorted_codes, mine, "right") - low
        places = np.repeat(low - np.cumsum(runs) + runs, runs) + np.arange(runs.sum())
        shared = np.bincount(owners[places], minlength=split)[: split if crossing else i]
        near = np.flatnonzero(shared >= threshold * (sizes[: len(shared)] + sizes[i] - shared) - 1e-9)
        if len(near):
            links[i] += weight[near].sum()
            links[near] += weight[i]
            for top in {find(j) for j in np.unique(root[near])} | {find(i)}:
                a, b = sorted((top, find(i)))
                root[b] = a
    held = np.flatnonzero(links)
    reps = frame["rep"].to_numpy()
    tops = np.array([find(i) for i in held], np.int64)
    return pd.DataFrame({"node": reps[held], "root": reps[tops], "links": links[held]})


def _blocks(classes: DataFrame, candidates: DataFrame, block_ngrams: int) -> DataFrame:
    """``rep, copies, a, b, side``: the block pairs in which each candidate is compared.

    Small components are packed together.  A component of more than
    ``block_ngrams`` n-grams is split, and its parts meet pairwise.
    """
    roots = candidates.select("root").distinct().select(F.col("root").alias("node"), "root")
    members = staged(
        candidates.union(roots).join(classes.select("rep", "copies", "n_grams"), F.col("node") == F.col("rep")),
        "near-duplicate-members",
    )
    groups = staged(
        members.groupBy("root").agg(F.count(F.lit(1)).alias("docs"), F.sum("n_grams").alias("weight")),
        "near-duplicate-groups",
    )
    small = groups.filter(F.col("weight") <= block_ngrams).agg(F.sum("weight")).first()[0] or 0
    packs = max(1, math.ceil(small / block_ngrams))
    parts = F.ceil(F.col("weight") / block_ngrams).cast("long")
    mine = F.pmod(F.xxhash64("rep"), "parts")
    placed = attach_groups(members, groups.withColumn("parts", parts), ["root"], "docs")
    alone = placed.filter("parts = 1").select(
        "rep", "copies", F.lit(-1).cast("long").alias("family"), F.pmod(F.xxhash64("root"), F.lit(packs)).alias("a"),
        F.pmod(F.xxhash64("root"), F.lit(packs)).alias("b"), F.lit(0).cast("long").alias("side"),
    )
    apart = (
        placed.filter("parts > 1")
        .withColumn("mine", mine)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        .select(
            "rep", "copies", F.col("root").alias("family"), F.least("mine", "other").alias("a"),
            F.greatest("mine", "other").alias("b"), F.col("mine").alias("side"),
        )
    )
    return alone.union(apart)


def _row_classes(
    docs: DataFrame,
    ngram: int = NGRAM,
    threshold: float = THRESHOLD,
    rows_per_band: int = ROWS_PER_BAND,
    recall: float = RECALL,
    block_ngrams: int = BLOCK_NGRAMS,
) -> DataFrame:
    """``near_duplicates`` for rows whose ``doc_id`` is unique and not null."""
    bands = bands_for(threshold, rows_per_band, recall)
    signed = staged(
        docs.select("doc_id", "text").mapInPandas(
            lambda frames: _signatures(frames, ngram, rows_per_band, bands),
            "doc_id long, n_grams long, set_a long, set_b long, bands array<long>",
        ),
        "near-duplicate-signatures",
    )
    worded = signed.filter("n_grams > 0")
    # Equal n-gram sets are one class from here on.
    classes = staged(
        worded.groupBy("set_a", "set_b")
        .agg(F.min("doc_id").alias("rep"), F.count(F.lit(1)).alias("copies"), F.max("n_grams").alias("n_grams"),
             F.first("bands").alias("bands")),
        "near-duplicate-classes",
    )
    hashes = staged(classes.select("rep", F.explode("bands").alias("band")), "near-duplicate-bands")
    buckets = staged(
        hashes.groupBy("band").agg(F.min("rep").alias("root"), F.count(F.lit(1)).alias("docs")).filter("docs > 1"),
        "near-duplicate-buckets",
    )
    stars = attach_groups(hashes, buckets, ["band"], "docs").select(F.col("rep").alias("node"), "root")
    blocks = _blocks(classes, components(stars), block_ngrams)
    # One text per class is enough.
    sources = docs.select(F.col("doc_id").alias("rep"), "text")
    checked = staged(
        sources.join(blocks, "rep")
        .groupBy("family", "a", "b")
        .applyInPandas(lambda frame: _links_in_block(frame, ngram, threshold), "node long, root long, links long"),
        "near-duplicate-links",
    )
    counts = checked.groupBy("node").agg(F.sum("links").alias("links"))
    joined = components(checked.select("node", "root"))
    named = (
        classes.select("set_a", "set_b", "rep", "copies")
        .join(counts, F.col("rep") == counts["node"], "left")
        .drop("node")
        .join(joined, F.col("rep") == joined["node"], "left")
        .select(
            "set_a", "set_b", "copies", F.coalesce("root", "rep").alias("class_id"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    found = attach_groups(worded.select("doc_id", "set_a", "set_b"), staged(named, "near-duplicate-named"),
                          ["set_a", "set_b"], "copies")
    wordless = signed.filter("n_grams = 0")
    return found.select("doc_id", "class_id", "n_links").union(
        wordless.select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long"))
    )


def near_duplicates(
    docs: DataFrame,
    ngram: int = NGRAM,
    threshold: float = THRESHOLD,
    rows_per_band: int = ROWS_PER_BAND,
    recall: float = RECALL,
    block_ngrams: int = BLOCK_NGRAMS,
) -> DataFrame:
    """``doc_id, class_id, n_links`` for every row of ``docs`` (``doc_id``, ``text``; others are ignored).

    Two documents are linked when the Jaccard similarity of their sets of
    ``ngram``-word sequences is at least ``threshold``.  ``class_id`` is the
    least doc_id that can be reached over links, ``n_links`` the number of
    documents linked directly, exact copies included.

    Texts without words (null, empty, only punctuation) have no links and are
    their own class.  Each row counts on its own, also if ids repeat.  A row
    with a null doc_id keeps it; where no row of a class has an id, neither has
    the class.
    """
    rows = with_row_key(docs.select("doc_id", "text"), "near-duplicate-documents")
    found = _row_classes(
        rows.select(F.col("row_key").alias("doc_id"), "row.text"), ngram, threshold, rows_per_band, recall, block_ngrams
    )
    named = staged(
        found.withColumnRenamed("doc_id", "row_key").join(rows.select("row_key", "row.doc_id"), "row_key"), "near-duplicate-rows"
    )
    least = staged(
        named.groupBy("class_id").agg(F.min("doc_id").alias("least_id"), F.count(F.lit(1)).alias("members")),
        "near-duplicate-ids",
    )
    return attach_groups(named, least, ["class_id"], "members").select("doc_id", F.col("least_id").alias("class_id"), "n_links")


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class and number of links of every row of ``documents``."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))


def one_per_class(docs: DataFrame) -> DataFrame:
    """``docs`` without the near duplicates of a document that stays: the one with the least doc_id.

    A null doc_id ranks above all others; of rows that share the least one, an arbitrary one stays.
    """
    rows = with_row_key(docs, "near-duplicate-documents")
    classes = _row_classes(rows.select(F.col("row_key").alias("doc_id"), "row.text")).filter("n_links > 0")
    members = staged(
        classes.select(F.col("doc_id").alias("row_key"), "class_id").join(rows.select("row_key", "row.doc_id"), "row_key"),
        "near-duplicate-rows",
    )
    kept = members.groupBy("class_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("least"))
    dropped = members.join(kept.select(F.col("least.row_key").alias("row_key")), "row_key", "left_anti").select("row_key")
    return rows.join(staged(dropped, "near-duplicates-dropped"), "row_key", "left_anti").select("row.*")
