"""Prepares a folder's documents for training: filters, removes copies, packs.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is written
as Parquet and read again as the next stage's documents. All stages but the
last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.llm import packing, quality_rules, simhash, stream_dedup, suffix_dedup
from vidpulse.llm.batches import written
from vidpulse.llm.queries import tokenizer_definition
from vidpulse.sources.tables import table_path


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that fail the quality rules of their language and source."""
    return quality_rules.keep_good(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each set of equal texts."""
    return stream_dedup.keep_one_of_equal(docs)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return simhash.keep_one_of_each(docs)


def new_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts out long passages that an earlier document holds too."""
    return suffix_dedup.without_repeats(docs).withColumn("n_chars", F.length("text").cast("long"))


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs the tokens of what is left into sequences."""
    return packing.pack(docs, tokenizer_definition())


STAGES = [
    ("quality rules", good_documents),
    ("exact dedup", distinct_documents),
    ("near dedup", dissimilar_documents),
    ("passage dedup", new_passages),
    ("packing", training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's ``documents``."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
