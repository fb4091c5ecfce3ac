"""The corpus jobs over stored tables: each takes ``(spark, root)`` and reads ``<root>/<table>.parquet``."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (exact_dedup, language_id, line_dedup, passage_dedup, phrases, quality_rules, sentence_pieces, simhash,
               source_mixing, token_alignment, token_counts, toxicity, vector_search)

VOCABULARY = "piece_bpe_32k.model"
BYTE_VOCABULARY = "byte_bpe_50k.json"


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def reference_sql(name: str) -> str:
    """The SQL file that states the result of the job ``name`` over the stored tables."""
    return (Path(__file__).parent / f"{name}.sql").read_text()


def piece_model(folder: str | None = None) -> bytes:
    """The vocabulary file's bytes, which tasks receive from here (about 0.5 MB)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        return file.read()


def byte_vocabulary(folder: str | None = None) -> str:
    """The text of the byte-level vocabulary file, which tasks receive from here (about 2 MB)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], BYTE_VOCABULARY), encoding="utf-8") as file:
        return file.read()


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4,096 tokens."""
    return token_counts.count_tokens(read(spark, root, "documents"), piece_model())


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of every document, checked by decoding them."""
    return sentence_pieces.encode_pieces(read(spark, root, "documents"), piece_model())


def document_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents with nearly equal text."""
    return simhash.near_duplicates(read(spark, root, "documents"))


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of every document before and after removing those that many documents share."""
    found = line_dedup.drop_frequent_lines(read(spark, root, "documents"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents with equal text, and which document of each stays."""
    found = exact_dedup.exact_duplicates(read(spark, root, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents, with small sources repeated and large ones thinned, in random order."""
    return source_mixing.mix_sources(read(spark, root, "documents"))


def held_out(parts: int, part: int) -> Column:
    """Whether a document belongs to the share that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them."""
    docs = read(spark, root, "documents")
    model = language_id.train(docs.where(~held_out(4, 2)))
    return (language_id.predict_languages(docs, model)
            .select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    docs = read(spark, root, "documents")
    model = toxicity.train(docs, read(spark, root, "labels").where(~held_out(5, 0)).select("doc_id", "toxic"))
    return (toxicity.score_toxicity(docs, model)
            .select("doc_id", held_out(5, 0).alias("held_out"), "score", "predicted"))


def vector_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    return vector_search.nearest_vectors(read(spark, root, "embeddings"))


def document_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document before and after removing passages that occurred earlier."""
    return passage_dedup.remove_repeated_passages(read(spark, root, "documents"))


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of each language whose words stand together far more often than apart."""
    return phrases.collocations(read(spark, root, "documents"))


def document_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document."""
    found = token_alignment.align_tokens(read(spark, root, "documents"), byte_vocabulary(), piece_model())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measurements and failed quality rules of every document, and whether the latest policy keeps it."""
    ledger = quality_rules.apply_policy(quality_rules.rule_ledger(read(spark, root, "documents")))
    base = quality_rules.POLICIES[quality_rules.BASE]
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         quality_rules.failed(base).alias("base_failed"), "kept", "failures", "policy")
