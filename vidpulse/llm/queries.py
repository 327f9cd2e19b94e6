"""The corpus operators applied to the tables of an input folder.

Every function takes (spark, folder) and returns its operator's whole result.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.llm import (
    clustering,
    divergence,
    language,
    licenses,
    mixing,
    packing,
    pieces,
    quality_model,
    quality_rules,
    simhash,
    stream_dedup,
    suffix_dedup,
    url_filter,
)
from vidpulse.sources.tables import table_path


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, table))


def _fold(id_col: str, folds: int) -> Column:
    """The fold of a row: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learnt from four of five folds."""
    docs = _read(spark, folder, "documents")
    model = language.fit(docs.where(_fold("doc_id", 5) != 0).select("doc_id", "text", "lang"))
    return language.identify(docs, model).select(
        "doc_id", (_fold("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score"
    )


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The quality counts of every document and whether the rules keep it."""
    return quality_rules.judge(_read(spark, folder, "documents"))


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, learnt from labels of three of four folds."""
    docs = _read(spark, folder, "documents")
    labels = _read(spark, folder, "labels").where(_fold("doc_id", 4) != 2).select("doc_id", F.col("quality").alias("label"))
    weights = quality_model.fit(docs.select("doc_id", "text").join(labels, "doc_id"))
    return quality_model.score(docs, weights).select(
        "doc_id", (_fold("doc_id", 4) == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and its group of near copies."""
    return simhash.group_near_copies(_read(spark, folder, "documents"))


def document_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that occur earlier."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    return suffix_dedup.remove_repeats(docs).select(
        "row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which row of its exact copies stays."""
    return stream_dedup.find_copies(_read(spark, folder, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


#: Sections of the crawl that are wanted or not, by host and path.
SITE_RULES = [
    url_filter.Rule("net", "/", "block"),
    url_filter.Rule("example.net", "/en/", "allow"),
    url_filter.Rule("example.com", "/de/", "block"),
    url_filter.Rule("org", "/fr/", "allow"),
]


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, by site rules and a list.

    Listed are the pages whose title is a row of table cells: their text holds
    no sentences, so other copies of the same page aren't wanted either."""
    pages = _read(spark, folder, "pages")
    listed = pages.where(F.regexp_extract("html", r"<title>([^<]*)", 1).contains(" | ")).select("url")
    return url_filter.judge(pages, SITE_RULES, listed)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document."""
    return licenses.scan(_read(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents' tokens packed into sequences of 2,048."""
    return packing.pack(_read(spark, folder, "documents"), tokenizer_definition())


def tokenizer_definition(folder: str | None = None) -> str:
    """The byte-level tokenizer in ``folder``, by default $TOKENIZER_DIR."""
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json").read_text("utf-8")


def piece_model(folder: str | None = None) -> bytes:
    """The SentencePiece model in ``folder``, by default $TOKENIZER_DIR."""
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model").read_bytes()


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """A sampled segmentation of every document, and the digest of the text that
    decoding it gives, by which readers can tell that nothing was lost."""
    model = piece_model()
    found = pieces.decode(pieces.encode(_read(spark, folder, "documents"), model), model)
    return found.select("doc_id", F.size("ids").alias("n_pieces"), "ids", F.sha2("text", 256).alias("decoded_sha256"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How each source's words differ from its language's other sources, and the
    terms by which it stands out from the language."""
    return divergence.audit(_read(spark, folder, "documents"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's cluster, distance and centroid."""
    return clustering.cluster(_read(spark, folder, "embeddings"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the training mix takes from every document."""
    return mixing.copies(_read(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )
