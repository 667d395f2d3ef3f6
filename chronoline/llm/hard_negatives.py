"""Hard negatives for contrastive training: rows of another label that score almost as well as a positive.

Vectors are compared by the inner product of their components, scaled to whole
numbers.  Rows are cut into blocks that hold, for each dimension, the rows in
order of that component.  An anchor walks the lists from the end that its own
sign favours, scores every row it meets in full, and stops once no row below
the point it has reached can enter its result (Fagin's threshold algorithm).
The best of each block are merged afterwards.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronoline.llm.staging import staged
from chronoline.shipping import ship_by_value

ship_by_value(__name__)

SCALE = 256  # a component x becomes floor(SCALE * x)
POSITIVES = 5  # rows of its own label taken for each anchor
NEGATIVES = 5  # rows of other labels taken for each positive
LEAST_PERCENT = 80  # least score of a negative, in percent of its positive's
BLOCK_ROWS = 8192  # rows whose lists are searched together
BLOCK_ANCHORS = 8192  # anchors that search them in one task
FIRST_DEPTH = 16  # rows read from each list before the first test for stopping

EXACT = 2**53  # whole numbers below this are exact as doubles
LONGEST = 2**63 - 1


class Block(NamedTuple):
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray  # one row each, scaled
    rising: np.ndarray  # per dimension, the rows from the least component to the greatest
    falling: np.ndarray


def _vectors(table: pa.Table) -> np.ndarray:
    """The scaled vectors of a table; a shorter vector is continued with zeros."""
    lists = table["vector"].combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(sizes), int(sizes.max(initial=0))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = np.floor(lists.flatten().to_numpy(zero_copy_only=False) * SCALE)
    return out


def make_block(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> Block:
    rising = np.argsort(vectors, axis=0, kind="stable").T
    return Block(ids, labels, vectors, rising, rising[:, ::-1])


def _first(scores: np.ndarray, ids: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` first of ``rows`` by falling score, ties by rising id."""
    if len(rows) > count:
        least = np.partition(scores[rows], len(rows) - count)[len(rows) - count]
        rows = rows[scores[rows] >= least]
    return rows[np.lexsort((ids[rows], -scores[rows]))][:count]


def threshold_search(
    block: Block, vector: np.ndarray, allowed: np.ndarray, windows: list[tuple[float, float]], count: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """The first ``count`` allowed rows whose score lies in each window, and the scores.

    Rows not met yet score at most the sum of the anchor's products with the
    last component read from each list.  The search ends when that sum is
    below every window, or strictly below the last row taken for it, so equal
    scores are still found.  Once half of the rows are met, the others are
    scored as well, which costs less than reading on in the lists.
    """
    size = len(block.ids)
    used = np.flatnonzero(vector)
    favoured = (vector[used] > 0)[:, None]
    seen = np.zeros(size, bool)
    scores = np.zeros(size, vector.dtype)
    depth, reach = 0, FIRST_DEPTH
    while True:
        bound = None
        if reach < size and len(used) and 2 * np.count_nonzero(seen) < size:
            heads = np.where(favoured, block.falling[used, depth:reach], block.rising[used, depth:reach])
            fresh = np.unique(heads[~seen[heads]])
            bound = (block.vectors[heads[:, -1], used] * vector[used]).sum()
        else:
            fresh = np.flatnonzero(~seen)
        seen[fresh] = True
        scores[fresh] = block.vectors[fresh] @ vector
        met = np.flatnonzero(seen & allowed)
        found = [
            _first(scores, block.ids, met[(scores[met] >= low) & (scores[met] <= high)], count) for low, high in windows
        ]
        if bound is None or all(
            bound < low or (len(rows) == count and scores[rows[-1]] > bound) for rows, (low, _) in zip(found, windows)
        ):
            return found, scores
        depth, reach = reach, 4 * reach


def _search_block(rows: pa.Table, anchors: pa.Table, least_percent: int | None, count: int) -> pa.Table:
    """Positives of the anchors in a block of rows, or with ``least_percent`` the negatives of their positives."""
    out: dict[str, list[int]] = {"anchor_id": [], "window": [], "found_id": [], "score": []}
    if len(rows) and len(anchors):
        vectors, queries = _vectors(rows), _vectors(anchors)
        width = max(vectors.shape[1], queries.shape[1])
        vectors, queries = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (vectors, queries))
        if np.abs(vectors).max(initial=0) * np.abs(queries).max(initial=0) * width >= EXACT:
            # Whole numbers of any size; slower, and never needed for vectors of common length.
            whole = np.vectorize(int, otypes=[object])
            vectors, queries = whole(vectors), whole(queries)
        block = make_block(rows["vec_id"].to_numpy(), rows["label"].to_numpy(), vectors)
        labels, ids = anchors["label"].to_numpy(), anchors["vec_id"].to_numpy()
        wanted = anchors["positive_scores"].to_pylist()
        for query, label, anchor, tops in zip(queries, labels, ids, wanted):
            if least_percent is None:
                windows = [(-math.inf, math.inf)]
                allowed = (block.labels == label) & (block.ids != anchor)
            else:
                windows = [(-(-least_percent * top // 100), top) for top in tops]
                allowed = block.labels != label
            found, scores = threshold_search(block, query, allowed, windows, count)
            for (_, high), picked in zip(windows, found):
                out["anchor_id"] += [anchor] * len(picked)
                out["window"] += [None if least_percent is None else high] * len(picked)
                out["found_id"] += block.ids[picked].tolist()
                out["score"] += [max(-LONGEST, min(LONGEST, int(s))) for s in scores[picked]]
    return pa.table({name: pa.array(values, pa.int64()) for name, values in out.items()})


def _search(rows: DataFrame, anchors: DataFrame, sizes: tuple[int, int], least_percent: int | None, count: int) -> DataFrame:
    """Let every block of anchors search every block of rows; keep the first ``count`` for each anchor and window."""
    row_blocks, anchor_blocks = (max(1, math.ceil(n / most)) for n, most in zip(sizes, (BLOCK_ROWS, BLOCK_ANCHORS)))
    mine = lambda blocks: F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    searched = rows.withColumn("row_block", mine(row_blocks)).withColumn("anchor_block", every(anchor_blocks))
    asking = anchors.withColumn("anchor_block", mine(anchor_blocks)).withColumn("row_block", every(row_blocks))
    keys = ["row_block", "anchor_block"]
    best = (
        searched.groupBy(*keys)
        .cogroup(asking.groupBy(*keys))
        .applyInArrow(
            lambda block, queries: _search_block(block, queries, least_percent, count),
            "anchor_id long, window long, found_id long, score long",
        )
    )
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "found_id")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)


def hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    least_percent: int = LEAST_PERCENT,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` of every anchor.

    ``rows`` has ``vec_id, embedding, label``; other columns are ignored except
    by ``is_anchor``, which marks the anchors.  An anchor's positives are the
    ``positives`` best other rows of its label; each gets the ``negatives``
    best rows of other labels that score no more than the positive and at least
    ``least_percent`` of it.  Higher scores come first, ties by smaller vec_id.

    Rows take no part if their id, label or vector is null or a component is
    null or not finite.  Of rows that share an id, the one with the least label
    and vector counts.  Vectors of unequal length are compared as if zeros
    followed the shorter one.  A positive with a negative score has no
    negatives, and anchors without any have no row.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf))
    usable = rows.select(
        "vec_id", F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    ).filter("vec_id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL").filter(F.forall("vector", finite))
    single = usable.groupBy("vec_id").agg(F.min(F.struct("label", "vector", "is_anchor")).alias("row"))
    stored = staged(single.select("vec_id", "row.*"), "hard-negative-rows")
    sizes = stored.agg(F.count(F.lit(1)), F.count_if("is_anchor")).first()
    vectors = stored.select("vec_id", "label", "vector")
    anchors = staged(stored.filter("is_anchor").select("vec_id", "label", "vector"), "hard-negative-anchors")
    asked = anchors.withColumn("positive_scores", F.lit(None).cast("array<long>"))
    near = staged(
        _search(vectors, asked, sizes, None, positives).select(
            "anchor_id", F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score")
        ),
        "hard-negative-positives",
    )
    tops = near.filter("positive_score >= 0").groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_set("positive_score").alias("positive_scores")
    )
    found = _search(vectors, anchors.join(tops, "vec_id"), sizes, least_percent, negatives)
    hard = found.select(
        "anchor_id", F.col("window").alias("positive_score"), "rank", F.col("found_id").alias("negative_id"),
        F.col("score").alias("negative_score"),
    )
    return near.join(hard, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
