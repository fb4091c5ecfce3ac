"""Removal of lines that recur in many documents, such as navigation, notices and signatures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .shared import saved

BLANKS = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lines_of(text: Column) -> Column:
    """Lines of a text; null and empty texts have one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_key(line: Column) -> Column:
    """What makes two lines equal: blanks at both ends do not count, nor does the case of A-Z."""
    bare = F.btrim(line, F.lit(BLANKS))
    return F.when(F.octet_length(bare) == F.length(bare), F.lower(bare)).otherwise(F.translate(bare, UPPER, LOWER))


def drop_frequent_lines(docs: DataFrame, min_length: int = 20, min_docs: int = 3) -> DataFrame:
    """``doc_id, n_lines, n_dropped, kept_text`` of every row of ``docs``.

    A line whose key has at least ``min_length`` characters and occurs in at least ``min_docs``
    documents is dropped everywhere except in the largest ``doc_id`` that has it. Other lines
    keep their order. Null counts as empty. ``doc_id`` identifies a document: repeated rows
    count once and get the same result; a row without ``doc_id`` keeps all its lines and counts for no
    other. An empty table gives an empty result; other columns are ignored.

    Only hashes of lines are exchanged to count them, with one row per line and task for a
    very frequent line. The text itself moves once, to meet the positions of its dropped lines.
    """
    lines = docs.select("doc_id", F.posexplode(lines_of(F.col("text"))).alias("position", "line"))
    keys = (lines.select("doc_id", "position", line_key(F.col("line")).alias("key"))
            .where(F.length("key") >= min_length)
            .select("doc_id", "position", F.unhex(F.md5("key")).alias("digest")))
    keys = saved(keys, "line-keys")
    frequent = (keys.select("digest", "doc_id").distinct().groupBy("digest")
                .agg(F.count("doc_id").alias("n_docs"), F.max("doc_id").alias("last_doc"))
                .where(F.col("n_docs") >= min_docs).select("digest", "last_doc"))
    dropped = (keys.join(frequent, "digest").where(F.col("doc_id") != F.col("last_doc"))
               .groupBy("doc_id").agg(F.collect_set("position").alias("dropped")).hint("merge"))
    joined = (docs.select("doc_id", "text").join(dropped, "doc_id", "left")
              .select("doc_id", lines_of(F.col("text")).alias("lines"),
                      F.coalesce("dropped", F.array().cast("array<int>")).alias("dropped")))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("dropped"))
    # One struct holds both arrays, so that the text is split once and not for every position.
    both = F.array(F.struct(F.col("lines").alias("lines"), kept.alias("kept")))
    text = F.transform(both, lambda x: F.array_join(F.transform(x["kept"], lambda i: x["lines"][i]), "\n"))[0]
    return joined.select("doc_id", F.size("lines").cast("long").alias("n_lines"),
                         F.size("dropped").cast("long").alias("n_dropped"), text.alias("kept_text"))
