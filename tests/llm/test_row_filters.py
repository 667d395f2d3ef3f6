"""Filters drop the very rows they reject, whether ids are null, repeat or neither. All texts are made up."""

import numpy as np

from chronoline.llm import decontamination, near_duplicates, quality


def table(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string")


def left(df):
    return sorted((r.doc_id or 0, r.text) for r in df.collect())


def test_benchmark_texts_go_alone(spark):
    passage = "one two three four five six seven eight nine ten"
    docs = table(spark, [(None, passage), (None, "clean"), (5, passage), (5, "also clean")])
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    assert left(decontamination.without_benchmark(docs, benchmark)) == [(0, "clean"), (5, "also clean")]


def test_low_quality_texts_go_alone(spark, monkeypatch):
    monkeypatch.setattr(quality, "train", lambda docs, labels: None)
    monkeypatch.setattr(quality, "text_features", lambda texts: texts)
    monkeypatch.setattr(quality, "predict", lambda model, texts: np.array([float(text != "bad") for text in texts]))
    docs = table(spark, [(None, "bad"), (None, "good"), (5, "bad"), (5, "fine"), (2**60 + 1, "good")])
    assert left(quality.without_low_quality(docs, None)) == [(0, "good"), (5, "fine"), (2**60 + 1, "good")]


def test_near_duplicates_go_alone(spark):
    text = " ".join(f"word{i}" for i in range(100))
    docs = table(spark, [(None, text), (None, text + " a"), (5, text + " b"), (5, "another text"), (4, text + " c"), (None, "x")])
    assert left(near_duplicates.one_per_class(docs)) == [(0, "x"), (4, text + " c"), (5, "another text")]
