"""Near-duplicate documents found with odd sketches: MinHash samples folded into parity bitmaps.

Each sample of a document's MinHash signature flips one bit of its sketch.
Samples that two documents share cancel out, so the number of bits in which
two sketches differ tells how many samples differ, most precisely for similar
documents.  Documents that agree on a whole band of samples are candidates;
those whose sketches are close enough are compared on their full sets.

Most documents of a group resemble one of them, its hub.  They are compared
with the hub first.  Only bands that still hold several groups afterwards are
searched in full, and only for links between those groups, so a large group
of copies takes few comparisons.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoline.llm.components import components
from chronoline.llm.near_duplicates import bands_for, mix_light, ngram_sets
from chronoline.llm.staging import attach_groups, possible_matches, read_table, staged, text_chunks
from chronoline.llm.words import SPACED_BYTES, mix
from chronoline.shipping import ship_by_value

ship_by_value(__name__)

SHINGLE = 4  # words per shingle
THRESHOLD = 0.8  # least Jaccard similarity of a link
ROWS_PER_BAND = 6
RECALL = 0.9999  # share of pairs at exactly the threshold that must become candidates
SKETCH_BITS = 512
SLACK = 3.5  # standard deviations by which an estimate may fall short of the threshold
BLOCK_SHINGLES = 200_000  # shingles, and
BLOCK_DOCS = 500  # documents compared with each other in one block
PACK_SHINGLES = 1_000_000  # shingles of all blocks that are handled in one task

SIGNED = pa.schema([
    ("doc_id", pa.int64()), ("text_key", pa.int64()), ("n_shingles", pa.int64()), ("set_a", pa.int64()),
    ("set_b", pa.int64()), ("bands", pa.list_(pa.int64())), ("sketch", pa.list_(pa.int64())),
])


def most_different(threshold: float, samples: int, bits: int = SKETCH_BITS, slack: float = SLACK) -> int:
    """Differing bits of two sketches up to which a pair at ``threshold`` may still be a link.

    The number of differing samples varies as a binomial count; each flips two
    bits, and bits that are hit twice are clear again.
    """
    differing = samples * (1 - threshold) + slack * math.sqrt(samples * threshold * (1 - threshold))
    expected = bits / 2 * (1 - math.exp(-4 * differing / bits))
    return math.ceil(expected + slack * math.sqrt(bits) / 8)


def fold(samples: np.ndarray, bits: int) -> np.ndarray:
    """Odd sketches of signatures (one column per document) as rows of 64-bit words."""
    documents = samples.shape[1]
    odd = np.zeros((documents, bits), np.uint8)
    everyone = np.arange(documents)
    for k, values in enumerate(samples):
        odd[everyone, mix(values + np.uint64(k)) % np.uint64(bits)] ^= 1
    return np.packbits(odd, axis=1).view(np.int64)


def _signatures(batches: Iterator[pa.RecordBatch], shingle: int, rows: int, bands: int) -> Iterator[pa.RecordBatch]:
    seeds = mix(np.arange(1, rows * bands + 1, dtype=np.uint64)) | np.uint64(1)
    for batch in batches:
        done = 0
        for chunk in text_chunks(batch.column("text").to_pylist()):
            given = batch.slice(done, len(chunk))
            done += len(chunk)
            codes, bounds = ngram_sets(chunk, shingle, SPACED_BYTES)
            sizes = np.diff(bounds)
            held = np.flatnonzero(sizes)
            identity = np.zeros((2, len(chunk)), np.int64)
            signed: list = [[]] * len(chunk)
            sketches: list = [[]] * len(chunk)
            if len(held):
                starts = bounds[held]
                with np.errstate(over="ignore"):
                    samples = np.array([np.minimum.reduceat(mix_light(codes, seed), starts) for seed in seeds])
                    band = np.zeros((bands, len(held)), np.uint64)
                    for k, least in enumerate(samples):
                        band[k // rows] = mix(band[k // rows] * np.uint64(31) + least + np.uint64(k // rows + 1))
                    for salt in (0, 1):
                        identity[salt, held] = mix(np.add.reduceat(mix(codes + np.uint64(salt + 1)), starts)).view(np.int64)
                    folded = fold(samples, SKETCH_BITS)
                for place, mine, sketch in zip(held, band.view(np.int64).T, folded):
                    signed[place], sketches[place] = mine, sketch
            yield pa.RecordBatch.from_arrays(
                [given.column("doc_id"), given.column("text_key"), pa.array(sizes, pa.int64()), pa.array(identity[0]),
                 pa.array(identity[1]), pa.array(signed, pa.list_(pa.int64())), pa.array(sketches, pa.list_(pa.int64()))],
                schema=SIGNED,
            )


def _links(frame: pd.DataFrame, shingle: int, threshold: float, most: int) -> pd.DataFrame:
    """Links between documents of each block that were not joined yet, as few as join them.

    Pairs with the closest sketches are compared first; pairs that hang
    together by then need no comparison.
    """
    frame = frame.drop_duplicates(["block", "node"]).sort_values(["block", "node"], ignore_index=True)
    nodes, groups = frame["node"].to_numpy(), frame["joined"].to_numpy()
    sketches = np.stack(frame["sketch"].to_numpy()).view(np.uint64)
    # A document's set is built once, however many blocks it is in.
    single = frame.drop_duplicates("node")
    codes: list[np.ndarray] = []
    for chunk in text_chunks(single["text"]):
        found, bounds = ngram_sets(chunk, shingle, SPACED_BYTES)
        codes += np.split(found, bounds[1:-1])
    place = dict(zip(single["node"].tolist(), range(len(single))))
    mine = np.array([place[node] for node in nodes.tolist()])
    sizes = np.array([len(found) for found in codes])[mine]
    sets: dict[int, set] = {}
    unlike: set[tuple[int, int]] = set()
    links: list[tuple[int, int]] = []

    def shingles(document: int) -> set:
        if document not in sets:
            sets[document] = set(codes[document].tolist())
        return sets[document]

    block = frame["block"].to_numpy()
    edges = [0, *(np.flatnonzero(block[1:] != block[:-1]) + 1).tolist(), len(frame)]
    for first, last in zip(edges[:-1], edges[1:]):
        pairs = []
        for row in range(first + 1, last):
            others = slice(first, row)
            apart = np.bitwise_count(sketches[others] ^ sketches[row]).sum(axis=1)
            # Sets whose sizes differ too much can't be similar enough.
            alike = np.minimum(sizes[others], sizes[row]) >= threshold * np.maximum(sizes[others], sizes[row]) - 1e-9
            near = np.flatnonzero((apart <= most) & alike & (groups[others] != groups[row]))
            pairs.append(np.stack((apart[near], near + first, np.full(len(near), row)), axis=1, dtype=np.int64, casting="unsafe"))
        close = np.concatenate(pairs) if pairs else np.zeros((0, 3), np.int64)
        top = {group: group for group in groups[first:last].tolist()}

        def find(group: int) -> int:
            while top[group] != group:
                top[group] = top[top[group]]
                group = top[group]
            return group

        for _, one, other in close[np.argsort(close[:, 0], kind="stable")].tolist():
            a, b = find(int(groups[one])), find(int(groups[other]))
            pair = int(mine[one]), int(mine[other])
            if a == b or pair in unlike:
                continue
            left, right = shingles(pair[0]), shingles(pair[1])
            shared = len(left & right)
            if shared >= threshold * (len(left) + len(right) - shared) - 1e-9:
                top[b] = a
                links.append((nodes[one], nodes[other]))
            else:
                unlike.add(pair)
    return pd.DataFrame(links, columns=["node", "root"], dtype=np.int64)


def _apart(one: str, other: str) -> Column:
    """Bits in which two sketches differ."""
    words = range(SKETCH_BITS // 64)
    return sum((F.bit_count(F.get(one, k).bitwiseXOR(F.get(other, k))) for k in words), F.lit(0))


def _parts() -> Column:
    """Parts into which a group of ``docs`` documents and ``weight`` shingles is cut."""
    return F.ceil(F.greatest(F.col("weight") / BLOCK_SHINGLES, F.col("docs") / BLOCK_DOCS)).cast("long")


def _joined(edges: DataFrame, name: str) -> DataFrame:
    """``node, joined``: the least node that each linked one hangs together with."""
    found = components(edges)
    roots = found.select("root").distinct().select(F.col("root").alias("node"), F.col("root").alias("joined"))
    return staged(found.select("node", F.col("root").alias("joined")).union(roots), name)


def odd_sketch_duplicates(
    docs: DataFrame,
    shingle: int = SHINGLE,
    threshold: float = THRESHOLD,
    rows_per_band: int = ROWS_PER_BAND,
    recall: float = RECALL,
) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs`` (``doc_id``, ``text``; others are ignored).

    A document's set holds its distinct runs of ``shingle`` words; with fewer
    words, all of them are one run.  Words are parted by ASCII white space and
    compare with A-Z in lower case.  Documents are linked if the Jaccard
    similarity of their sets is at least ``threshold``; ``component_id`` is the
    least doc_id that can be reached over links, and the document that has it
    is ``kept``.

    Texts without words (null, empty, white space) have an empty set and are
    linked with nothing.  Each row counts on its own, also if ids repeat: all
    rows with the least id of their component are kept.  A row with a null id
    gets the least id that it can reach; where there is none, the component's
    id is null and all its rows are kept.
    """
    bands = bands_for(threshold, rows_per_band, recall)
    most = most_different(threshold, bands * rows_per_band)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text", "doc_id").alias("text_key"))
    signed = staged(
        texts.mapInArrow(
            lambda batches: _signatures(batches, shingle, rows_per_band, bands),
            "doc_id long, text_key long, n_shingles long, set_a long, set_b long, bands array<long>, sketch array<long>",
        ),
        "odd-sketch-signatures",
    )
    # Rows with equal sets are one node from here on, and one of their texts stands for them.
    sets = ["set_a", "set_b"]
    classes = staged(
        signed.filter("n_shingles > 0").groupBy(*sets).agg(
            F.min("doc_id").alias("least_id"), F.count(F.lit(1)).alias("copies"), F.first("n_shingles").alias("n_shingles"),
            F.min(F.struct("text_key", "doc_id")).alias("source"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch"),
        ).withColumn("node", F.monotonically_increasing_id()),
        "odd-sketch-classes",
    )
    hashes = staged(classes.select("node", F.explode("bands").alias("band")), "odd-sketch-bands")
    buckets = staged(
        hashes.groupBy("band").agg(F.count(F.lit(1)).alias("docs")).filter("docs > 1"), "odd-sketch-buckets"
    )
    shared = staged(attach_groups(hashes, buckets, ["band"], "docs"), "odd-sketch-shared")
    # How many documents share bands with each one; the hub of a group has the most.
    sharing = shared.groupBy("node").agg(F.sum("docs").alias("company"))
    nodes = staged(
        classes.join(sharing, "node").select("node", "company", "n_shingles", "source", "sketch"), "odd-sketch-nodes"
    )
    wanted = nodes.select("node", "source.text_key", F.col("source.doc_id").alias("source_id"))
    found = possible_matches(texts, wanted.select("text_key"), "text_key").join(wanted, "text_key")
    sources = staged(
        found.filter(F.col("doc_id").eqNullSafe(F.col("source_id"))).groupBy("node").agg(F.first("text").alias("text")),
        "odd-sketch-texts",
    )
    members = staged(
        shared.select("band", "node").join(nodes.select("node", "company", "n_shingles", "sketch"), "node"),
        "odd-sketch-members",
    )

    def compared(blocks: DataFrame, crowds: DataFrame, name: str) -> DataFrame:
        # A group in several parts is in the blocks of all pairs of them.
        packs = max(1, math.ceil((crowds.agg(F.sum(F.col("weight") * F.col("parts"))).first()[0] or 0) / PACK_SHINGLES))
        return staged(
            blocks.join(sources, "node").groupBy(F.pmod("block", F.lit(packs))).applyInPandas(
                lambda frame: _links(frame, shingle, threshold, most), "node long, root long"
            ),
            name,
        )

    # First, every document with the closest hub of its bands.
    hubs = staged(
        members.groupBy("band").agg(
            F.max(F.struct("company", (-F.col("node")).alias("least"), "sketch")).alias("hub"), F.count(F.lit(1)).alias("docs")
        ).select("band", "docs", (-F.col("hub.least")).alias("hub"), F.col("hub.sketch").alias("hub_sketch")),
        "odd-sketch-hubs",
    )
    near = attach_groups(members, hubs, ["band"], "docs").filter("node != hub").withColumn("apart", _apart("sketch", "hub_sketch"))
    around = staged(
        near.filter(F.col("apart") <= most).groupBy("node").agg(
            F.min(F.struct("apart", "hub")).alias("best"), F.first("n_shingles").alias("n_shingles"),
            F.first("sketch").alias("sketch"),
        ).select("node", F.col("best.hub").alias("hub"), "n_shingles", "sketch"),
        "odd-sketch-around",
    )
    stars = staged(
        around.groupBy("hub").agg(F.count(F.lit(1)).alias("docs"), F.sum("n_shingles").alias("weight")).withColumn("parts", _parts()),
        "odd-sketch-stars",
    )
    centres = stars.join(nodes.select(F.col("node").alias("hub"), "sketch"), "hub").select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), "hub", F.col("hub").alias("node"), "sketch"
    )
    rays = attach_groups(around.drop("n_shingles"), stars, ["hub"], "docs").select(
        F.pmod(F.xxhash64("node"), "parts").alias("part"), "hub", "node", "sketch"
    )
    blocks = rays.unionByName(centres).select(
        F.xxhash64("hub", "part").alias("block"), "node", F.col("node").alias("joined"), "sketch"
    )
    links = compared(blocks, stars, "odd-sketch-hub-links")
    # Then, within bands that hold several groups, all documents that may link two of them.
    joined = _joined(links, "odd-sketch-groups")
    grouped = staged(
        members.drop("company").join(joined, "node", "left").withColumn("joined", F.coalesce("joined", "node")),
        "odd-sketch-grouped",
    )
    mixed = grouped.groupBy("band").agg(
        F.min("joined").alias("low"), F.max("joined").alias("high"), F.count(F.lit(1)).alias("docs")
    ).filter("low < high")
    open_rows = staged(
        attach_groups(grouped, staged(mixed.select("band", "docs"), "odd-sketch-mixed"), ["band"], "docs").drop("docs"),
        "odd-sketch-open",
    )
    others = open_rows.select(F.col("band").alias("other_band"), F.col("joined").alias("other"), F.col("sketch").alias("other_sketch"))
    rest = staged(
        open_rows.join(
            others,
            (F.col("band") == F.col("other_band")) & (F.col("joined") != F.col("other")) & (_apart("sketch", "other_sketch") <= most),
            "left_semi",
        ),
        "odd-sketch-rest",
    )
    crowds = staged(
        rest.groupBy("band").agg(F.count(F.lit(1)).alias("docs"), F.sum("n_shingles").alias("weight")).withColumn("parts", _parts()),
        "odd-sketch-crowds",
    )
    placed = (
        attach_groups(rest.drop("n_shingles"), crowds, ["band"], "docs")
        .withColumn("mine", F.pmod(F.xxhash64("node"), "parts"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    )
    crossing = placed.select(
        F.xxhash64("band", F.least("mine", "other"), F.greatest("mine", "other")).alias("block"), "node", "joined", "sketch"
    )
    more = compared(crossing, crowds, "odd-sketch-more-links")
    roots = _joined(links.union(more), "odd-sketch-components")
    named = classes.select(*sets, "node", "least_id", "copies").join(roots, "node", "left").withColumn(
        "joined", F.coalesce("joined", "node")
    )
    least = named.groupBy("joined").agg(F.min("least_id").alias("component_id"))
    found = attach_groups(
        signed.filter("n_shingles > 0").select("doc_id", "n_shingles", *sets),
        staged(named.join(least, "joined").select(*sets, "copies", "component_id"), "odd-sketch-named"),
        sets, "copies",
    )
    wordless = signed.filter("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    kept = F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()).alias("kept")
    return found.select("doc_id", "n_shingles", "component_id").union(wordless).select(
        "doc_id", "n_shingles", "component_id", kept
    )


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of the set, component and fate of every row of ``documents``."""
    return odd_sketch_duplicates(read_table(spark, tables_dir, "documents"))
