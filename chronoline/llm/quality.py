"""Text quality: a generalised additive model with pairwise interactions.

Boosting visits the features in turn and fits a shallow tree on one feature (or
one pair) to what the others left unexplained.  The trees of a feature add up to
a lookup table over its bins, so a score is a sum of table entries, and each
table shows what its feature contributes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoline.llm.staging import map_frames, read_table, staged, text_chunks
from chronoline.llm.words import utf8_buffer, words_in
from chronoline.shipping import ship_by_value

ship_by_value(__name__)

TRAINING_ROWS = 20_000  # most labelled documents the model is fitted on
FOLDS, HELD_OUT = 3, 1  # documents of this fold are never learned from

FEATURES = (
    "log_bytes", "log_words", "word_bytes", "upper_share", "digit_share", "space_share", "newline_share",
    "sentence_mark_share", "comma_share", "symbol_share", "distinct_word_share", "repeated_word_share",
    "short_word_share", "long_word_share",
)


class Model(NamedTuple):
    base: float
    edges: list[np.ndarray]  # upper bin edges per feature
    tables: np.ndarray  # feature x bin
    pairs: list[tuple[int, int]]
    pair_tables: np.ndarray  # pair x coarse bin x coarse bin


BINS, COARSE = 32, 8


def _byte_class(chars: bytes) -> np.ndarray:
    table = np.zeros(256, np.int64)
    table[list(chars)] = 1
    return table


_CLASSES = {
    "upper_share": _byte_class(bytes(range(0x41, 0x5B))),
    "digit_share": _byte_class(b"0123456789"),
    "space_share": _byte_class(b" \t"),
    "newline_share": _byte_class(b"\n\r"),
    "sentence_mark_share": _byte_class(b".?!:;"),
    "comma_share": _byte_class(b","),
    "symbol_share": _byte_class(b"#$%&*+/<=>@[\\]^_`{|}~"),
}


def text_features(texts: list[str]) -> np.ndarray:
    """One row of ``FEATURES`` per text; all zero for an empty one."""
    buffer, starts = utf8_buffer(texts)
    words = words_in(buffer, starts)
    size = np.diff(starts) - 1  # without the newline that ends each text
    count = np.diff(words.bounds)
    per_byte, per_word = np.maximum(size, 1), np.maximum(count, 1)
    owner = np.repeat(np.arange(len(texts)), count)

    def share(flags: np.ndarray) -> np.ndarray:
        return np.bincount(owner, flags, len(texts)) / per_word

    out = {"log_bytes": np.log1p(size), "log_words": np.log1p(count), "word_bytes": share(words.lengths)}
    for name, table in _CLASSES.items():
        total = np.add.reduceat(table[buffer], starts[:-1]) - table[0x0A]
        out[name] = total / per_byte
    order = np.lexsort((words.codes, owner))
    same = np.zeros(len(order))
    same[1:] = (words.codes[order[1:]] == words.codes[order[:-1]]) & (owner[order[1:]] == owner[order[:-1]])
    again = np.zeros(len(order))
    again[1:] = (words.codes[1:] == words.codes[:-1]) & (owner[1:] == owner[:-1])
    out["distinct_word_share"] = (count > 0) - np.bincount(owner[order], same, len(texts)) / per_word
    out["repeated_word_share"] = share(again)
    out["short_word_share"] = share(words.lengths <= 2)
    out["long_word_share"] = share(words.lengths >= 12)
    return np.stack([out[name] for name in FEATURES], axis=1)


def _bins(values: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    return np.stack([np.searchsorted(e, values[:, i], "left") for i, e in enumerate(edges)], axis=1)


def _shallow_tree(gradient: np.ndarray, weight: np.ndarray, leaves: int = 3) -> np.ndarray:
    """Best-first tree over ordered bins, as the value it gives each bin."""
    g, w = np.concatenate(([0.0], np.cumsum(gradient))), np.concatenate(([0.0], np.cumsum(weight)))

    def split(a: int, b: int) -> tuple[float, int]:
        cut = np.arange(a + 1, b)
        if not len(cut):
            return 0.0, a
        left = (g[cut] - g[a]) ** 2 / (w[cut] - w[a] + 1)
        right = (g[b] - g[cut]) ** 2 / (w[b] - w[cut] + 1)
        gain = left + right - (g[b] - g[a]) ** 2 / (w[b] - w[a] + 1)
        best = int(np.argmax(gain))
        return float(gain[best]), int(cut[best])

    parts = [(0, len(gradient))]
    while len(parts) < leaves:
        gains = [split(a, b) for a, b in parts]
        best = max(range(len(parts)), key=lambda i: gains[i][0])
        if gains[best][0] <= 1e-9:
            break
        a, b = parts[best]
        parts[best : best + 1] = [(a, gains[best][1]), (gains[best][1], b)]
    out = np.zeros(len(gradient))
    for a, b in parts:
        out[a:b] = (g[b] - g[a]) / (w[b] - w[a] + 1)
    return out


def _shallow_grid(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The best pair of cuts of a coarse grid: one on each feature, four leaves."""
    g = np.pad(gradient.cumsum(0).cumsum(1), ((1, 0), (1, 0)))
    w = np.pad(weight.cumsum(0).cumsum(1), ((1, 0), (1, 0)))
    best, out = -1.0, np.zeros_like(gradient)
    for i in range(1, len(gradient)):
        for j in range(1, len(gradient)):
            cells = [(0, i, 0, j), (0, i, j, COARSE), (i, COARSE, 0, j), (i, COARSE, j, COARSE)]
            sums = [(g[b, d] - g[a, d] - g[b, c] + g[a, c], w[b, d] - w[a, d] - w[b, c] + w[a, c]) for a, b, c, d in cells]
            gain = sum(x * x / (y + 1) for x, y in sums)
            if gain > best:
                best = gain
                for (a, b, c, d), (x, y) in zip(cells, sums):
                    out[a:b, c:d] = x / (y + 1)
    return out


def fit(values: np.ndarray, labels: np.ndarray, rounds: int = 150, rate: float = 0.3, pairs: int = 6) -> Model:
    """Fit the model: first every feature alone, then the pairs that explain most of the rest."""
    n = values.shape[1]
    share = np.clip(labels.mean() if len(labels) else 0.5, 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    edges = [np.unique(np.quantile(values[:, i], np.arange(1, BINS) / BINS)) if len(values) else np.zeros(0) for i in range(n)]
    tables, chosen, pair_tables = np.zeros((n, BINS)), [], np.zeros((0, COARSE, COARSE))
    if len(np.unique(labels)) < 2:
        return Model(base, edges, tables, chosen, pair_tables)
    bins = _bins(values, edges)
    coarse = bins * COARSE // BINS
    score = np.full(len(labels), base)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-score))
        return labels - p, p * (1 - p)

    for _ in range(rounds):
        for i in range(n):
            gradient, weight = slopes()
            tree = rate * _shallow_tree(np.bincount(bins[:, i], gradient, BINS), np.bincount(bins[:, i], weight, BINS))
            tables[i] += tree
            score += tree[bins[:, i]]

    def grid(i: int, j: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        gradient, weight = slopes()
        cell = coarse[:, i] * COARSE + coarse[:, j]
        shape = (COARSE, COARSE)
        return cell, np.bincount(cell, gradient, COARSE**2).reshape(shape), np.bincount(cell, weight, COARSE**2).reshape(shape)

    gains = {}
    for i in range(n):
        for j in range(i):
            _, gradient, weight = grid(i, j)
            gains[i, j] = float((gradient**2 / (weight + 1)).sum())
    chosen = sorted(gains, key=gains.get, reverse=True)[:pairs]
    pair_tables = np.zeros((len(chosen), COARSE, COARSE))
    for _ in range(rounds // 5):
        for k, (i, j) in enumerate(chosen):
            cell, gradient, weight = grid(i, j)
            tree = rate * _shallow_grid(gradient, weight)
            pair_tables[k] += tree
            score += tree.ravel()[cell]
    return Model(base, edges, tables, chosen, pair_tables)


def predict(model: Model, values: np.ndarray) -> np.ndarray:
    """Probability of label 1: the sum of each feature's and pair's table entry."""
    bins = _bins(values, model.edges)
    coarse = bins * COARSE // BINS
    score = np.full(len(values), model.base)
    for i, table in enumerate(model.tables):
        score += table[bins[:, i]]
    for (i, j), table in zip(model.pairs, model.pair_tables):
        score += table[coarse[:, i], coarse[:, j]]
    return 1 / (1 + np.exp(-score))


def _features(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        parts = [text_features(chunk) for chunk in text_chunks(frame["text"])]
        if parts:
            yield pd.DataFrame({"label": frame["label"].to_numpy(), "features": list(np.concatenate(parts))})


def _scores(frames: Iterator[pd.DataFrame], model: Model) -> Iterator[pd.DataFrame]:
    for frame in frames:
        parts = [predict(model, text_features(chunk)) for chunk in text_chunks(frame["text"])]
        yield pd.DataFrame({"doc_id": frame["doc_id"], "score": np.concatenate(parts) if parts else []})


def held_out(doc_id: str = "doc_id"):
    """Whether a document is in the fold kept for testing, from its id alone."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % FOLDS == HELD_OUT, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> Model:
    """Fit the model on ``labels.quality`` of documents outside the held-out fold.

    At most ``training_rows`` labelled documents are used, picked by a hash of
    their ids.  Null labels are ignored.  Without both labels present, every text
    gets the share of label 1 (one half if there are no labels) as its score.
    """
    picked = (
        labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)")
        .filter(~held_out())
        .select("doc_id", F.col("quality").cast("double").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "label")
        .limit(training_rows)
    )
    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(picked), "doc_id")
        .mapInPandas(_features, "label double, features array<double>")
        .toPandas()
    )
    values = np.stack(rows["features"].to_list()) if len(rows) else np.zeros((0, len(FEATURES)))
    return fit(values, rows["label"].to_numpy(float))


def score_quality(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, score`` for every row: the probability, from the text alone, that its quality label is 1."""
    return map_frames(docs.select("doc_id", "text"), lambda frames: _scores(frames, model), "doc_id long, score double", ["doc_id"])


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every row of ``documents``, learned from ``labels`` outside the held-out fold."""
    docs = read_table(spark, tables_dir, "documents")
    model = train(docs, read_table(spark, tables_dir, "labels"))
    return score_quality(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def without_low_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``docs`` without those that score below ``threshold``."""
    model = train(docs, labels)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text")).to_pylist()
            parts = [predict(model, text_features(chunk)) >= threshold for chunk in text_chunks(texts)]
            if parts:
                yield batch.filter(pa.array(np.concatenate(parts)))

    return docs.mapInArrow(keep, docs.schema)
