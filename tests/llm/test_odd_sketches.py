"""Near copies found with odd sketches, against a comparison of all pairs. The texts are made up for the test."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from chronoline.llm import odd_sketches


def shingles_of(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set()


def made_up_texts():
    rng = np.random.default_rng(8)
    vocabulary = np.array([f"W{i}," for i in range(3000)])
    texts = [None, "", " \t\n", "one two", "One\x0btwo", "one two", "a\x00b c", "x " * 30_000]
    for _ in range(8):
        base = rng.choice(vocabulary, 150)
        # Around four changes the similarity of two copies crosses the threshold.
        for changes in (0, 0, 1, 2, 3, 3, 4, 4, 5, 5, 6, 20):
            copy = base.copy()
            copy[rng.integers(0, 150, changes)] = rng.choice(vocabulary, changes)
            texts.append(" ".join(copy))
    return texts


@pytest.mark.parametrize("block_docs", [odd_sketches.BLOCK_DOCS, 4])  # small blocks split the groups
def test_components_match_a_comparison_of_all_pairs(spark, monkeypatch, block_docs):
    monkeypatch.setattr(odd_sketches, "BLOCK_DOCS", block_docs)
    texts = made_up_texts()
    sets = [shingles_of(text) for text in texts]
    root = list(range(len(texts)))
    pairs = [
        (a, b) for a in range(len(texts)) for b in range(a)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]
    for _ in texts:
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in odd_sketches.odd_sketch_duplicates(docs.withColumn("node", F.lit("clash"))).collect()}
    assert [found[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert [found[i].component_id for i in range(len(texts))] == root
    assert all(r.kept == (r.doc_id == r.component_id) for r in found.values())


def test_missing_repeated_and_large_ids(spark):
    text, large = "five words and some more", 2**60 + 1
    rows = [(None, text), (large, text), (large, "quite another text than that"), (None, "alone here"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(tuple(r) for r in odd_sketches.odd_sketch_duplicates(docs).select(
        F.coalesce("doc_id", F.lit(-1)), "n_shingles", F.coalesce("component_id", F.lit(-1)), "kept"
    ).collect())
    assert found == [(-1, 0, -1, True), (-1, 1, -1, True), (-1, 2, large, False), (large, 2, large, True), (large, 2, large, True)]
    assert odd_sketches.odd_sketch_duplicates(docs.limit(0)).count() == 0


def test_sketches_tell_similar_signatures_apart():
    rng = np.random.default_rng(9)
    first = rng.integers(0, 2**63, (186, 400)).astype(np.uint64)
    for similarity in (0.95, 0.8, 0.4):
        other = np.where(rng.random(first.shape) < similarity, first, first + np.uint64(1))
        one, two = (odd_sketches.fold(x, 512).view(np.uint64) for x in (first, other))
        apart = np.bitwise_count(one ^ two).sum(axis=1)
        assert np.mean(apart <= odd_sketches.most_different(0.8, 186)) == pytest.approx(float(similarity > 0.5), abs=0.01)
