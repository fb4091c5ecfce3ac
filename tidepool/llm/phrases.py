"""Phrases of each language whose words stand together more often than their parts would suggest.

Every word starts a suffix of its piece of text, cut after ``longest`` words. The tree of all
suffixes has the number of occurrences of every phrase, but fits no task. It is therefore divided by
the words that suffixes start with: prefixes with more suffixes than a task may hold
are extended by another word, and prefixes are packed into groups of that size. Each group
builds its own subtree and reads the counts of phrases from the totals of its leaves. Phrases above an
extended prefix have leaves in several groups, whose totals are added up.
"""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .shared import first_of_groups, free_shuffles, saved

PIECE = re.compile(rb"[^.,;:!?\x0a-\x0d]+")
WORDS = 1 << 19  # words whose suffixes a task adds up before it hands them on
REPORTED = 8  # suffixes that a prefix needs among ``WORDS`` words for its size to be handed on
BUDGET = 500_000  # suffixes of a group, which its task holds in memory
PASSES = 4  # shares of the groups that are exchanged one after another, to use less disk at a time
SHARES = 12  # of the first words, which any number of passes up to ``PASSES`` divides
GROUPS_PER_PASS = 32  # at least, so that small corpora take one pass
COLLECTED = "lang string, suffix string, n long, share int"


class _Suffixes:
    """Suffixes of up to ``longest`` words with their counts, collected until there are ``WORDS``."""

    def __init__(self, longest: int):
        self.longest = longest
        self.clear()

    def clear(self) -> None:
        self.ids: defaultdict = defaultdict(dict)  # word numbers of each language
        self.runs: defaultdict = defaultdict(list)  # word numbers, with a zero after each piece
        self.size = 0

    def add(self, lang: str, piece: bytes) -> None:
        words = piece.replace(b"\t", b" ").split(b" ")
        ids = self.ids[lang]
        run = [ids.setdefault(word, len(ids) + 1) for word in words if word]
        self.runs[lang] += run
        self.runs[lang].append(0)
        self.size += len(run)

    def batches(self) -> Iterator[pa.RecordBatch]:
        for lang, run in self.runs.items():
            run = np.array(run + [0] * self.longest, np.int64)
            starts = np.flatnonzero(run)
            if not len(starts):
                continue
            columns, ended = [run[starts]], np.zeros(len(starts), bool)
            for i in range(1, self.longest):
                following = run[starts + i]
                ended |= following == 0
                columns.append(np.where(ended, 0, following))
            code, width = columns[0], len(self.ids[lang]) + 1
            for column in columns[1:]:
                if int(code.max()) > (1 << 62) // width:  # numbered anew before they outgrow an integer
                    code = np.unique(code, return_inverse=True)[1]
                code = code * width + column
            _, first, counts = np.unique(code, return_index=True, return_counts=True)
            words = pa.array([None, *self.ids[lang]], pa.binary())
            parts = [words.take(pa.array(column[first])) for column in columns]
            suffix = pc.binary_join_element_wise(*parts, b" ", null_handling="skip")
            seed = zlib.crc32(lang.encode())
            shares = np.array([0, *(zlib.crc32(word, seed) % SHARES for word in self.ids[lang])], np.int32)
            yield _collected(lang, suffix, counts, pa.array(shares[columns[0][first]]))
            # Suffixes are in the order of their words, so those of a prefix stand together.
            new = np.arange(len(first)) == 0
            for depth in range(1, self.longest):
                last = columns[depth - 1][first]
                new[1:] |= last[1:] != last[:-1]
                starts = np.flatnonzero(new)
                sizes = np.diff(starts, append=len(first))
                often = (sizes >= REPORTED) & (last[starts] > 0)
                where = pa.array(starts[often])
                prefix = pc.binary_join_element_wise(*(part.take(where) for part in parts[:depth]), b" ")
                yield _collected(lang, prefix, sizes[often], pa.nulls(len(where), pa.int32()))
        self.clear()


def _collected(lang: str, suffix: pa.Array, n: np.ndarray, share: pa.Array) -> pa.RecordBatch:
    langs = pa.repeat(pa.scalar(lang, pa.string()), len(suffix))
    return pa.record_batch([langs, suffix.cast(pa.string()), pa.array(n, pa.int64()), share], ["lang", "suffix", "n", "share"])


def _collect(longest: int):
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = _Suffixes(longest)
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                # ``lower`` of bytes changes A-Z only.
                for piece in PIECE.finditer((text.as_py() or "").encode().lower()):
                    found.add(lang, piece.group())
                    if found.size >= WORDS:
                        yield from found.batches()
        yield from found.batches()
    return collect


def _subtree(longest: int, least: int):
    """Counts of the phrases that start with the prefixes of one group.

    The tree grows by one word a level: a node is a parent and a word, and its count is the
    total of the leaves below it. Levels above a row's own prefix are shared with other groups, so their
    counts are not ``whole``.
    """
    def subtree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        rows = pa.Table.from_batches(batches).combine_chunks()
        words = pc.split_pattern(rows["suffix"], " ").combine_chunks()
        offsets = words.offsets.to_numpy().astype(np.int64)
        ids = words.flatten().dictionary_encode().indices.to_numpy().astype(np.int64)
        node = rows["lang"].combine_chunks().dictionary_encode().indices.to_numpy().astype(np.int64)
        counts, depth = rows["n"].to_numpy(), rows["depth"].to_numpy()
        at = np.arange(len(node))
        for level in range(1, longest + 1):
            deep = offsets[at + 1] - offsets[at] >= level
            at, node = at[deep], node[deep]
            if not len(at):
                break
            _, first, node = np.unique(node * (ids.max() + 1) + ids[offsets[at] + level - 1],
                                       return_index=True, return_inverse=True)
            total = np.bincount(node, counts[at], len(first)).astype(np.int64)
            whole = depth[at[first]] <= level
            kept = (total >= least) | ~whole
            where = pa.array(at[first[kept]])
            phrase = pc.binary_join(pc.list_slice(words.take(where), 0, level), " ")
            yield pa.record_batch([rows["lang"].combine_chunks().take(where), phrase, pa.array(np.full(len(where), level, np.int32)),
                                   pa.array(total[kept]), pa.array(whole[kept])], ["lang", "phrase", "words", "n", "whole"])
    return subtree


def _first_words(text: str, number: int) -> Column:
    return F.substring_index(F.col(text), " ", number)


def phrase_counts(suffixes: DataFrame, longest: int, least: int, budget: int = BUDGET) -> DataFrame:
    """``lang, phrase, words, n`` of all phrases of up to ``longest`` words that occur ``least`` times.

    ``suffixes`` is a stored table of ``lang, suffix, n, share``, in which suffixes may recur. Rows without a ``share``
    hold a prefix and the number of its suffixes in a part of the corpus.
    """
    # At most longest * total / budget prefixes.
    large = saved(suffixes.where("share IS NULL").groupBy("lang", F.col("suffix").alias("prefix"))
                  .agg(F.sum("n").alias("size")).where(F.col("size") > budget).select("lang", "prefix"), "large-prefixes")
    total = suffixes.where("share IS NOT NULL").count()
    # Prefixes fill half of the budget on average, so a group with a large one still fits.
    groups = 1 + 2 * total // budget
    passes = min(PASSES, -(-groups // GROUPS_PER_PASS))
    found = []
    for i in range(passes):
        if passes > 1:
            free_shuffles(suffixes.sparkSession)
        rows = (suffixes.where(F.col("share") % passes == i)
                .select("lang", "suffix", "n", _first_words("suffix", 1).alias("prefix"), F.lit(1).alias("depth")))
        for depth in range(1, longest):
            marked = rows.join(F.broadcast(large.withColumn("large", F.lit(True))), ["lang", "prefix"], "left")
            extended = F.col("large") & (F.col("depth") == depth)
            rows = marked.select("lang", "suffix", "n",
                                 F.when(extended, _first_words("suffix", depth + 1)).otherwise(F.col("prefix")).alias("prefix"),
                                 F.when(extended, depth + 1).otherwise(F.col("depth")).alias("depth"))
        # A partition is a group, so its rows need no sorting.
        grouped = rows.repartition(-(-groups // passes), "lang", "prefix").select("lang", "suffix", "n", "depth")
        found.append(saved(grouped.mapInArrow(
            _subtree(longest, least), "lang string, phrase string, words int, n long, whole boolean"), "phrase-counts"))
    counts = reduce(DataFrame.union, found)
    shared = counts.where("NOT whole").groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    return counts.where("whole").drop("whole").union(shared)


# In decimals, since the products may pass 64 bits.
SCORE = """(CAST(a AS DECIMAL(19, 0)) * CAST(a AS DECIMAL(19, 0)) * 1000000)
           DIV (CAST(l AS DECIMAL(19, 0)) * CAST(r AS DECIMAL(19, 0)))"""


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, inside: int = 50, top: int = 2000,
                 budget: int = BUDGET) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score`` of the ``top`` phrases of each language.

    Texts are lower-cased (A-Z) and cut into pieces at ``.,;:!?`` and line ends, pieces into words at
    spaces and tabs. A phrase has two to ``longest`` words and occurs ``a >= least`` times. Cut in two, its parts
    occur ``l`` and ``r`` times and it scores ``a * a / (l * r)`` in millionths; the lowest cut
    counts. A phrase goes if a longer one holds it in at least ``inside`` percent of its occurrences. ``n`` is the
    number of words of the language.

    A null ``lang`` counts as ``und``; null and empty texts have no words; repeated rows count each; ties
    go to the more frequent, then to the smaller phrase. An empty table gives an empty result;
    other columns are ignored.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    suffixes = saved(texts.mapInArrow(_collect(longest), COLLECTED), "suffixes")
    counts = phrase_counts(suffixes, longest, least, budget)
    phrases = counts.where("words > 1").withColumnRenamed("n", "a")
    cuts = (phrases.select("lang", "phrase", "a", "words", F.explode(F.expr("sequence(1, words - 1)")).alias("k"))
            .select("lang", "phrase", "a", "k", F.expr("substring_index(phrase, ' ', k)").alias("left"),
                    F.expr("substring_index(phrase, ' ', k - words)").alias("right")))
    part = lambda side, name: counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name))
    lowest = (cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
              .groupBy("lang", "phrase", "a")
              .agg(F.min(F.struct(F.expr(SCORE).alias("score"), "k", "l", "r")).alias("cut")))
    longer = (phrases.where("words > 2")
              .select("lang", F.split("phrase", " ").alias("all"), "a", "words", F.explode(F.expr("sequence(2, words - 1)")).alias("size"))
              .select("lang", "all", "a", "size", F.explode(F.expr("sequence(1, words - size + 1)")).alias("start"))
              .groupBy("lang", F.array_join(F.slice("all", F.col("start"), F.col("size")), " ").alias("phrase"))
              .agg(F.max("a").alias("longer")))
    kept = (lowest.join(longer, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (100 * F.col("longer") < inside * F.col("a")))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    total = suffixes.where("share IS NOT NULL").groupBy("lang").agg(F.sum("n").alias("n"))
    return (first_of_groups(kept, ["lang"], order, top).join(total, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
