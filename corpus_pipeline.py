"""Turns raw documents into packed training sequences.

Every stage takes the documents that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quay.llm.decontamination import overlaps, remove_overlaps
from quay.llm.exact_dedup import drop_exact_duplicates
from quay.llm.packing import pack
from quay.llm.scratch import Scratch
from quay.llm.similarity import drop_near_duplicates
from quay.llm.token_ids import tokenizer_file
from quay.llm.toxicity import fit_on_labels, toxicity
from quay.session import read_table

TOXIC = 0.3
#: Documents with a larger share of their words in test items have little text of their own.
MOST_BENCHMARK = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity of ``TOXIC`` or more."""
    weights = fit_on_labels(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity(F.col("text"), weights)["score"] < TOXIC)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group linked by a similarity of 0.8 in runs of five words."""
    return drop_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of test items out of all documents.

    A passage is ten or more consecutive words of an item, or all words of a shorter
    one.  Documents with more than ``MOST_BENCHMARK`` of their words in passages go whole.
    """
    found = overlaps(docs, read_table(spark, sf_dir, "benchmark"), "item_id", "text")
    kept = found.where(F.col("overlap.n_hit") <= MOST_BENCHMARK * F.col("overlap.n_words"))
    cut = remove_overlaps(kept, 0, 0.0)
    n_chars = F.when(F.col("overlap.n_hit") > 0, F.char_length("text")).otherwise(F.col("n_chars"))
    return cut.withColumn("n_chars", n_chars.cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, with their places in sequences of 1024."""
    return pack(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_text),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each one's result is written and read again."""
    scratch = Scratch(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
