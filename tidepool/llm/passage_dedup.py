"""Removal of passages that documents share, word for word.

Each document hands in short phrases picked so that every window of words holds one of them,
and equal windows hold the same one. Phrases that occur again are compiled into Aho-Corasick automata,
one per shard of documents and with the phrases of that shard only; each document runs
once through its shard's automaton, which finds every place where a window may recur. Only
those windows are then compared between documents.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .shared import byte_slices, free_shuffles, ranges, saved

PHRASE = 5  # words in a phrase
SHARDS = 4  # shards per shuffle partition
FACTOR = np.uint64(0x9E3779B97F4A7C15)


class Words:
    """Words of a text between ASCII white space, and its text with one space around each."""

    def __init__(self, text: str | None):
        self.words = (text or "").encode().split()
        self.joined = b" " + b" ".join(self.words) + b" "
        # Place of the space after each word.
        self.ends = np.flatnonzero(np.frombuffer(self.joined, np.uint8) == ord(" "))[1:len(self.words) + 1]

    def __len__(self) -> int:
        return len(self.words)

    def hashes(self, size: int) -> np.ndarray:
        """A hash of every run of ``size`` words."""
        one = np.fromiter(map(xxhash.xxh64_intdigest, self.words), np.uint64, len(self.words))
        out = np.zeros(max(0, len(one) - size + 1), np.uint64)
        for i in range(size):
            out *= FACTOR
            out += one[i:i + len(out)]
        return (out ^ out >> np.uint64(29)) * FACTOR

    def phrases(self, window: int) -> list[bytes]:
        """Phrases such that every window holds one, picked by smallest hash within the window."""
        if len(self) < window:
            return []
        marks = self.hashes(PHRASE)
        width = window - PHRASE + 1
        best = np.lib.stride_tricks.sliding_window_view(marks, width).argmin(axis=1) + np.arange(len(self) - window + 1)
        first = best[np.append(True, best[1:] != best[:-1])]
        starts = self.ends[first] - [len(self.words[i]) + 1 for i in first.tolist()]
        return [self.joined[a:b + 1] for a, b in zip(starts.tolist(), self.ends[first + PHRASE - 1].tolist())]


def _phrases(window: int):
    """Distinct phrases of each shard and batch with their number of occurrences."""
    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(batch, "text", 4 << 20):
                found: Counter = Counter()
                for shard, text in zip(part.column("shard").to_pylist(), part.column("text")):
                    found.update((shard, phrase) for phrase in Words(text.as_py()).phrases(window))
                yield pa.record_batch([pa.array([s for s, _ in found], pa.int32()), pa.array([p for _, p in found], pa.binary()),
                                       pa.array(found.values(), pa.int64())], ["shard", "phrase", "n"])
    return pick


def _runs(mask: np.ndarray) -> np.ndarray:
    """Start and length of each run of true values, one after another."""
    edge = np.flatnonzero(np.diff(np.concatenate([[0], mask.astype(np.int8), [0]])))
    return np.stack([edge[::2], edge[1::2] - edge[::2]], axis=1).ravel()


def _digest(words: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(words)).hexdigest()


def _search(window: int):
    """Runs each shard's documents, which follow its phrases, through the automaton of the phrases."""
    def candidates(words: Words, automaton) -> np.ndarray:
        """Whether each window holds a recurring phrase."""
        count = len(words) - window + 1
        if count <= 0 or not len(automaton):
            return np.zeros(max(count, 0), bool)
        ends = np.fromiter((end for end, _ in automaton.iter(words.joined.decode("latin-1"))), np.int64)
        last = np.searchsorted(words.ends, ends)  # number of the phrase's last word
        change = np.zeros(count + 1, np.int64)
        np.add.at(change, np.clip(last - window + 1, 0, count), 1)
        np.add.at(change, np.clip(last - PHRASE + 2, 0, count), -1)
        return np.cumsum(change[:-1]) > 0

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, automaton, ready = None, None, False
        for batch in batches:
            for part in byte_slices(batch, "text"):
                rows = []
                for at, is_doc, doc_id, text in zip(*(part.column(c).to_pylist() for c in ("shard", "is_doc", "doc_id", "text"))):
                    if at != shard:
                        shard, automaton, ready = at, ahocorasick.Automaton(), False
                    if not is_doc:
                        automaton.add_word(text.decode("latin-1"), 0)
                        continue
                    if not ready and len(automaton):
                        automaton.make_automaton()
                    ready = True
                    text = None if text is None else text.decode()
                    words = Words(text)
                    found = candidates(words, automaton)
                    if found.any():
                        rows.append((doc_id, len(words), None, text, _runs(found), np.unique(words.hashes(window)[found]).view(np.int64)))
                    else:
                        rows.append((doc_id, len(words), _digest(words.words), None, None, None))
                if rows:
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), (
                        part.schema.field("doc_id").type, pa.int64(), pa.string(), pa.string(), pa.list_(pa.int32()), pa.list_(pa.int64())))],
                        ["doc_id", "n_words", "sha256", "text", "runs", "hashes"])
    return search


def _remove(window: int):
    """Words left in documents with recurring windows, given the windows that occur there first."""
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(batch, "text"):
                sizes, removed, digests = [], [], []
                for text, runs, first in zip(*(part.column(c) for c in ("text", "runs", "first"))):
                    words = Words(text.as_py())
                    runs = runs.values.to_numpy().astype(np.int64)
                    places = ranges(runs[::2], runs[1::2])
                    hashes = words.hashes(window)[places].view(np.int64)
                    own = first.values.to_numpy() if first.is_valid else np.zeros(0, np.int64)
                    again = np.ones(len(places), bool)
                    again[np.unique(hashes, return_index=True)[1]] = False  # first place in this document
                    again |= ~np.isin(hashes, own)
                    change = np.zeros(len(words) + 1, np.int64)
                    np.add.at(change, places[again], 1)
                    np.add.at(change, places[again] + window, -1)
                    covered = np.cumsum(change[:-1]) > 0
                    sizes.append(len(words))
                    removed.append(int(covered.sum()))
                    digests.append(_digest([w for w, gone in zip(words.words, covered.tolist()) if not gone]))
                yield pa.record_batch([part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
                                       pa.array(digests, pa.string())], ["doc_id", "n_words", "n_removed", "kept_sha256"])
    return remove


def _recurring_windows(docs: DataFrame, window: int) -> DataFrame:
    """Every document with either its digest, or its text and its windows that hold a recurring phrase.

    ``runs`` has the places of those windows and ``hashes`` their distinct hashes; ``number`` tells rows apart.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    # Documents without an identifier are dealt out by their text.
    unnamed_text = F.when(F.isnull("doc_id"), F.col("text"))
    shard = F.pmod(F.xxhash64("doc_id", unnamed_text), F.lit(partitions * SHARDS)).cast("int")
    texts = docs.select(shard.alias("shard"), "doc_id", "text")
    phrases = texts.select("shard", "text").mapInArrow(_phrases(window), "shard int, phrase binary, n long")
    recurring = (phrases.withColumn("total", F.sum("n").over(Window.partitionBy("phrase"))).where("total > 1")
                 .select("shard", F.lit(False).alias("is_doc"), F.lit(None).cast(kind).alias("doc_id"), F.col("phrase").alias("text")))
    sharded = (recurring.union(texts.select("shard", F.lit(True), "doc_id", F.col("text").cast("binary")))
               .repartition(partitions, "shard").sortWithinPartitions("shard", "is_doc"))
    found = sharded.mapInArrow(_search(window), f"doc_id {kind}, n_words long, sha256 string, text string, "
                                                "runs array<int>, hashes array<long>")
    return saved(found.withColumn("number", F.monotonically_increasing_id()), "recurring-windows")


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_sha256`` of every row of ``docs``.

    Words lie between ASCII white space. A word goes if a run of ``window`` words that covers
    it also starts earlier: in a document with a smaller ``doc_id``, or earlier in the same
    one. ``kept_sha256`` is the digest of the words that stay, joined by single spaces. Null and blank texts have
    no words. ``doc_id`` identifies a document; repeated rows get equal results and do not
    count as repeats of each other. Each row without ``doc_id`` is a document of its own; these come after all others,
    in an order that depends on their texts. An empty table gives an empty result; other columns are ignored.

    Windows are compared by 64-bit hashes.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    found = _recurring_windows(docs, window)
    free_shuffles(docs.sparkSession)
    key = "doc_id"
    if not found.where(F.isnull("doc_id")).isEmpty():
        # Only then, since a single column is cheaper to compare.
        key, unnamed = "key", F.isnull("doc_id")
        own = F.when(unnamed, F.struct(F.xxhash64("text").alias("text_hash"), "number"))
        found = found.withColumn(key, F.struct(unnamed.alias("unnamed"), "doc_id", own.alias("own")))
    first = (found.select(key, F.explode("hashes").alias("hash")).groupBy("hash").agg(F.min(key).alias(key))
             .groupBy(key).agg(F.collect_list("hash").alias("first")))
    changed = (found.where(F.col("text").isNotNull()).select(*dict.fromkeys([key, "doc_id", "text", "runs"]))
               .join(first, key, "left").select("doc_id", "text", "runs", "first")
               .mapInArrow(_remove(window), f"doc_id {kind}, n_words long, n_removed long, kept_sha256 string"))
    same = found.where(F.col("text").isNull()).select("doc_id", "n_words", F.lit(0).cast("long"), "sha256")
    return changed.union(same)
