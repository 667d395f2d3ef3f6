"""From raw documents to packed training sequences, one stored stage after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chronoline.llm.decontamination import without_benchmark
from chronoline.llm.exact_duplicates import without_copies
from chronoline.llm.near_duplicates import one_per_class
from chronoline.llm.packing import pack_documents, with_checksum
from chronoline.llm.quality import without_low_quality
from chronoline.llm.staging import read_table, staged
from chronoline.llm.token_ids import tokenizer_file


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model, learned from ``labels``, doesn't reject."""
    return without_low_quality(docs, read_table(spark, sf_dir, "labels"))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return without_copies(docs)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return one_per_class(docs)


def clean_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of ``benchmark``."""
    return without_benchmark(docs, read_table(spark, sf_dir, "benchmark"))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents in training sequences, with their token ids."""
    return with_checksum(pack_documents(docs, tokenizer_file("word_bpe_49k.json")))


STAGES = [
    ("quality", good_documents),
    ("exact_duplicates", distinct_documents),
    ("near_duplicates", dissimilar_documents),
    ("decontamination", clean_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` below ``sf_dir``; each result is stored before the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
