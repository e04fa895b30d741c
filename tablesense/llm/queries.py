"""The operators applied to whole stored tables, with their production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesense.llm.line_rules import line_quality
from tablesense.llm.main_text import learn_nodes, main_text
from tablesense.llm.near_dup import near_duplicates, with_text_groups
from tablesense.llm.near_vectors import near_vectors
from tablesense.llm.ngram_lm import score_texts
from tablesense.llm.packing import pack
from tablesense.llm.pieces import round_trip
from tablesense.llm.private_data import personal_data
from tablesense.llm.quality_fm import learn_quality, quality
from tablesense.llm.slack_packing import pack_tokens
from tablesense.llm.toxicity import learn_lexicon, toxicity


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of equal and similar documents, one row per document."""
    return near_duplicates(_table(spark, base_dir, "documents"))


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and positions of personal data in every document.

    ``base_sha256`` is the digest of the fixed forms' spans, written ``kind:start:end`` and
    joined by commas; ``spans`` lists these and the learned ones in the same way.
    """
    found = personal_data(_table(spark, base_dir, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    return found.select("doc_id", count("email"), count("ip"), count("card"), count("phone"),
                        F.sha2(written(F.filter("spans", lambda s: s.known)), 256).alias("base_sha256"),
                        written(F.col("spans")).alias("spans"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """A quality score for every document, learned from labelled ones."""
    docs = _table(spark, base_dir, "documents")
    return quality(docs, learn_quality(docs, _table(spark, base_dir, "labels")))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into training sequences, equal and similar ones apart."""
    return pack(with_text_groups(_table(spark, base_dir, "documents")), cluster=F.col("text_group"))


def page_main_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = _table(spark, base_dir, "pages")
    return main_text(pages, learn_nodes(pages))


def document_pieces(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded.

    ``model_path`` names a SentencePiece model that the driver can read; by default the
    merge-type model in the folder that TOKENIZER_DIR names.
    """
    with open(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return round_trip(_table(spark, base_dir, "documents"), f.read())


def document_likelihood(spark: SparkSession, base_dir: str) -> DataFrame:
    """The log probability of every document under a model of the corpus."""
    return score_texts(_table(spark, base_dir, "documents"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """A toxicity score for every document, from a lexicon learned from labelled ones."""
    docs = _table(spark, base_dir, "documents")
    return toxicity(docs, learn_lexicon(docs, _table(spark, base_dir, "labels")))


def near_duplicate_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and components of all embeddings with a cosine of 0.9 or more."""
    return near_vectors(_table(spark, base_dir, "embeddings"))


def document_line_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repetition within every document, and the verdict on lines common on its host."""
    return line_quality(_table(spark, base_dir, "documents")).drop("common")


def packed_tokens(spark: SparkSession, base_dir: str, ranks_path: str | None = None) -> DataFrame:
    """All documents as tokens in sequences of 1,024, with hardly any room left.

    ``ranks_path`` names a file of byte-level BPE ranks that the driver can read; by default
    the one in the folder that TOKENIZER_DIR names.
    """
    with open(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return pack_tokens(_table(spark, base_dir, "documents"), f.read())
