"""Large, missing and repeated ids come back as they were given. All rows are made up for the test."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from chronoline.llm import chat, decontamination, main_text, near_duplicates, packing, quality, warc
from chronoline.llm.token_ids import tokenizer_file

LARGE = 2**60 + 1
TEXTS = [(None, "one text of a few words"), (LARGE, "another text, also of a few words"), (LARGE + 2, None)]


def no_words(spark):
    return spark.createDataFrame([("i", "words that no document has")], "item_id string, text string")


OPERATORS = {
    "near_duplicates": lambda spark, docs: near_duplicates.near_duplicates(docs),
    "decontamination": lambda spark, docs: decontamination.find_benchmark_passages(docs, no_words(spark)),
    "packing": lambda spark, docs: packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json")),
    "quality": lambda spark, docs: quality.score_quality(docs, quality.fit(np.zeros((0, len(quality.FEATURES))), np.zeros(0))),
    "main_text": lambda spark, docs: main_text.extract_main_text(
        docs.select(F.col("doc_id").alias("page_id"), F.lit("u").alias("url"), F.col("text").alias("html"))
    ).withColumnRenamed("page_id", "doc_id"),
    "chat": lambda spark, docs: chat.repair_roles(
        docs.select(F.col("doc_id").alias("conv_id"), F.lit(1).alias("turn"), F.lit("user").alias("role"), "text")
    ).withColumnRenamed("conv_id", "doc_id"),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_large_ids_beside_missing_ones_stay_exact(spark, name):
    docs = spark.createDataFrame(TEXTS, "doc_id long, text string").coalesce(1)
    found = [r.doc_id for r in OPERATORS[name](spark, docs).select("doc_id").collect()]
    assert sorted(found, key=lambda i: i or 0) == [None, LARGE, LARGE + 2]


def test_columns_named_like_a_row_key_keep_their_values(spark):
    docs = spark.createDataFrame([(1, "some words of a text", "mine")], "doc_id long, text string, row_key string")
    assert decontamination.without_benchmark(docs, no_words(spark)).collect() == docs.collect()
    assert near_duplicates.one_per_class(docs).collect() == docs.collect()


def test_texts_that_share_an_id_keep_their_own_links(spark):
    text, other = "a text of seven words to copy", "something else altogether that nobody ever copied"
    docs = spark.createDataFrame([(1, other), (1, text), (2, text), (3, text)], "doc_id long, text string")
    found = sorted(tuple(r) for r in near_duplicates.near_duplicates(docs).collect())
    assert found == [(1, 1, 0), (1, 1, 2), (2, 1, 2), (3, 1, 2)]


def test_a_page_stored_with_two_payloads_keeps_both(spark, scratch_dir):
    first, second = "A" * 200, "B" * 200
    pages = spark.createDataFrame([(3, "u", first), (5, "u", first), (5, "u", second)], "page_id long, url string, html string")
    warc.archive_pages(pages, f"{scratch_dir}/whole")
    warc.normalise_archives(spark, f"{scratch_dir}/whole", f"{scratch_dir}/records")
    found = warc.read_archives(spark, f"{scratch_dir}/records").collect()
    stored = sorted((r.page_id, r.warc_type, bytes(r.payload or b"")[:1]) for r in found)
    assert stored == [(3, "response", b"A"), (5, "response", b"B"), (5, "revisit", b"")]
