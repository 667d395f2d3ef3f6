"""Exact and near duplicates against brute force. All texts here are made up for the tests."""

import numpy as np
from pyspark.sql import functions as F

from chronoline.llm import exact_duplicates, near_duplicates
from chronoline.llm.components import components
from tests.llm.test_text_operators import words_of

ROWS = [(1, "a"), (2, "b"), (3, "a"), (3, "a"), (None, "b"), (5, None), (6, ""), (7, "cc"), (8, "long " * 50_000)]


def check_copies(rows, found):
    assert len(found) == len(rows)
    for text in {text or "" for _, text in rows}:
        ids = [i for i, t in rows if (t or "") == text]
        mine = [r for r in found if (r.doc.text or "") == text]
        largest = max((i for i in ids if i is not None), default=None)
        assert {(r.keep_id, r.group_size) for r in mine} == {(largest, len(ids))}
        assert [r.doc.doc_id for r in mine if r.kept] == [largest]


def test_copies(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").withColumn("kept", F.lit("clash"))
    check_copies(ROWS, exact_duplicates.find_copies(docs).collect())
    # A digest that different texts share must not merge them.
    weak = exact_duplicates.find_copies(docs, digest=lambda text: F.length(text).cast("string").cast("binary"))
    check_copies(ROWS, weak.collect())
    assert exact_duplicates.without_copies(docs).columns == docs.columns
    assert exact_duplicates.without_copies(docs.limit(0)).count() == 0


def test_copies_of_an_earlier_run(spark, scratch_dir):
    run = lambda rows: exact_duplicates.find_copies(
        spark.createDataFrame(rows, "doc_id long, text string"), state_dir=f"{scratch_dir}/state"
    ).collect()
    run([(1, "a"), (9, "b")])
    later = {r.doc.text: r for r in run([(2, "a"), (3, "b"), (4, "c")])}
    assert (later["a"].keep_id, later["a"].group_size, later["a"].kept) == (2, 2, True)
    assert (later["b"].keep_id, later["b"].kept) == (9, False)
    assert later["c"].group_size == 1


def test_a_second_run_over_the_same_rows_keeps_none(spark, scratch_dir):
    docs = spark.createDataFrame([(1, "a"), (2, "bb"), (None, "ccc")], "doc_id long, text string")
    for digest in (exact_duplicates.sha256, lambda text: F.lit(b"one digest for all")):
        state = f"{scratch_dir}/{id(digest)}"
        assert exact_duplicates.find_copies(docs, digest, state).filter("kept").count() == 3
        again = exact_duplicates.find_copies(docs, digest, state).collect()
        assert [(r.kept, r.group_size) for r in again] == [(False, 2)] * 3


def test_components(spark):
    rng = np.random.default_rng(5)
    edges = [(int(a), int(b)) for a, b in rng.integers(0, 300, (220, 2))] + [(i, i + 1) for i in range(1000, 1040)]
    root = {n: n for e in edges for n in e}
    for _ in range(len(root)):
        for a, b in edges:
            root[a] = root[b] = min(root[a], root[b])
    found = {r.node: r.root for r in components(spark.createDataFrame(edges, "node long, root long")).collect()}
    assert found == {n: r for n, r in root.items() if n != r}


def test_near_duplicates(spark):
    rng = np.random.default_rng(6)
    vocabulary = np.array([f"w{i}" for i in range(3000)])
    texts = [None, "", "...", "one two", "One two!", "x " * 30_000]
    for _ in range(12):
        base = rng.choice(vocabulary, 150)
        for changes in (0, 0, 1, 2, 3, 6, 20):
            copy = base.copy()
            copy[rng.integers(0, 150, changes)] = rng.choice(vocabulary, changes)
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        words = words_of(text)
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    links, root = [0] * len(texts), list(range(len(texts)))
    pairs = [
        (a, b) for a in range(len(texts)) for b in range(a)
        if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])
    ]
    for a, b in pairs:
        links[a] += 1
        links[b] += 1
    for _ in texts:
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for block in (near_duplicates.BLOCK_NGRAMS, 300):  # small blocks split the groups
        found = {r.doc_id: r for r in near_duplicates.near_duplicates(docs, recall=0.999999, block_ngrams=block).collect()}
        assert [found[i].class_id for i in range(len(texts))] == root
        assert [found[i].n_links for i in range(len(texts))] == links
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0
