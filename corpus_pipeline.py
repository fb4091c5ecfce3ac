"""From raw documents to a shuffled, deduplicated mixture of token ids.

Each stage takes ``(spark, docs, sf_dir)``; its result is stored as Parquet and read again as
the ``docs`` of the next one. All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm import exact_dedup, language_id, sentence_pieces, simhash, source_mixing
from tidepool.llm.queries import piece_model, read
from tidepool.llm.shared import saved


def _one_each(docs: DataFrame, choose: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Rows of ``docs`` whose ``doc_id`` is in ``choose(rows)``, where each of ``rows`` has a ``doc_id`` of its own.

    It orders rows as ``docs`` does, nulls last, and tells repeated rows apart by a number. The
    numbered rows are stored, so that every read finds the same numbers.
    """
    # Under names of their own, so that columns of ``docs`` may have any name.
    names = [c if c == "text" else f"_{i}" for i, c in enumerate(docs.columns)]
    given = F.col(names[docs.columns.index("doc_id")])
    own = F.struct(F.isnull(given).alias("unnamed"), given.alias("id"), F.monotonically_increasing_id().alias("number"))
    rows = saved(docs.toDF(*names).withColumn("doc_id", own), "numbered-documents")
    wanted = choose(rows.select("doc_id", "text")).select("doc_id").hint("merge")
    return rows.join(wanted, "doc_id", "left_semi").select(*names).toDF(*docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that can be told; those without any letter go. Fills in a missing ``lang``."""
    model = language_id.train(docs)
    carried = tuple(docs.columns)
    # Under names of their own, so that columns of ``docs`` may be called as the predictions are.
    inner = docs.toDF(*[c if c in ("doc_id", "text", "lang") else f"_{i}" for i, c in enumerate(carried)])
    found = language_id.predict_languages(inner.where(language_id.letters(F.col("text"))), model, tuple(inner.columns))
    lang = F.coalesce("lang", F.when(F.col("lang_pred") != "und", F.col("lang_pred")))
    return found.withColumn("lang", lang).select(*inner.columns).toDF(*carried)


def without_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with equal text."""
    return _one_each(docs, lambda rows: exact_dedup.exact_duplicates(rows).where("kept"))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near copies."""
    return _one_each(docs, lambda rows: simhash.near_duplicates(rows).where("doc_id = component_id"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their target weights, in random order."""
    return source_mixing.mix_sources(docs).select(*docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document of the mixture."""
    return sentence_pieces.encode_pieces(docs, piece_model())


STAGES = [
    ("language", known_language),
    ("exact copies", without_exact_copies),
    ("near copies", without_near_copies),
    ("mixing", mixed_sources),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` under ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
