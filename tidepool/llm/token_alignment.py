"""Alignment of the tokens that two tokenizers cut from the same texts.

Both tokenizations of a document cover the same bytes. Tokens of the two sides that overlap are
linked, and where a token of each side ends at the same byte, the texts are cut into groups. The
documents of a batch are merged in lockstep: one array holds the place of every document on either
side, each step links the two current tokens everywhere and moves on those that end first, and
finished documents leave the array. Long documents take several places in it.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from .shared import WordPool, byte_slices, ranges, saved

SPACE = "▁"
# No token of either side reaches across a single space between other characters.
_BOUNDARY = re.compile(rf"(?<=[^\s{SPACE}]) (?=[^\s{SPACE}])")
_OTHER_SPACES = re.compile(rf"\s\s|{SPACE}")
LANE = 256  # tokens after which a long document takes another place in the state array
TOKENS = 1 << 16  # tokens of one side that are merged together
RUN = 256  # words that are encoded together
PAIRS = 1 << 19  # pairs that a task collects before it adds them up
FREQUENT = 1 << 21  # pairs whose counts every task receives; 17 bytes each


def byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in byte-level vocabularies: printable ones for themselves."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


def words_of(text: str | None) -> list[str]:
    """Parts of a text that either side encodes apart from each other, less the space before each."""
    if not text:
        return []
    if _OTHER_SPACES.search(text) or text[0].isspace() or text[-1].isspace():
        return _BOUNDARY.split(text)
    return text.split(" ")


class Side:
    """One tokenizer: the bytes of its tokens, and a function that encodes words with a space before each.

    With ``joins``, it encodes many words faster as one text than one by one.
    """

    def __init__(self, surfaces: list[bytes], encode, joins: bool = False):
        self.surfaces, self.encode, self.joins = surfaces, encode, joins
        self.sizes = np.array([len(s) for s in surfaces], np.int64)

    def ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, and the number of ids of each.

        A word whose tokens do not hold exactly its bytes gets the single id -1.
        """
        if not self.joins:
            return self._apart(words)
        runs = [words[i:i + RUN] for i in range(0, len(words), RUN)]
        found = [self._together(run) or self._apart(run) for run in runs]
        return np.concatenate([ids for ids, _ in found]), np.concatenate([counts for _, counts in found])

    def _text(self, ids) -> bytes:
        return b"".join(map(self.surfaces.__getitem__, ids))

    def _together(self, words: list[str]) -> tuple[np.ndarray, np.ndarray] | None:
        """The ids of words encoded as one text, or none if they have to be encoded apart."""
        text = f" {' '.join(words)} "
        if _OTHER_SPACES.search(text):
            return None
        ids, = self.encode([text[1:-1]])
        text = text.encode()
        if self._text(ids) != text[:-1]:
            return None
        ids = np.array(ids, np.int32)
        sizes = self.sizes[ids]
        token_ends = np.cumsum(sizes)
        word_ends = np.flatnonzero(np.frombuffer(text, np.uint8) == ord(" "))[1:]
        last = np.searchsorted(token_ends, word_ends)
        if len(last) != len(words) or not sizes.all() or (token_ends[last] != word_ends).any():
            return None
        return ids, np.diff(last, prepend=-1)

    def _apart(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = self.encode(words)
        if self._text(chain.from_iterable(found)) != "".join(f" {word}" for word in words).encode():
            found = [ids if self._text(ids) == f" {word}".encode() else [-1] for word, ids in zip(words, found)]
        counts = np.fromiter(map(len, found), np.int64, len(found))
        return np.array(list(chain.from_iterable(found)), np.int32), counts


class BothSides:
    """Ids of words on both sides. Each word is encoded once and kept as its number of ids on side A and all ids."""

    def __init__(self, a: Side, b: Side):
        self.a, self.b = a, b
        self.pool = WordPool(self._new, limit=250_000)

    def _new(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        (a, count_a), (b, count_b) = self.a.ids(words), self.b.ids(words)
        sizes = 1 + count_a + count_b
        starts = np.cumsum(sizes) - sizes
        rows = np.empty(int(sizes.sum()), np.int32)
        rows[starts] = count_a
        rows[ranges(starts + 1, count_a)] = a
        rows[ranges(starts + 1 + count_a, count_b)] = b
        return rows, sizes

    def ids(self, words: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For either side, the ids of all words and the number of ids of each."""
        at = self.pool.find(words)
        if not len(at):
            return [(np.zeros(0, np.int32), np.zeros(0, np.int64))] * 2
        starts = self.pool.starts[at]
        count_a = self.pool.rows[starts].astype(np.int64)
        count_b = self.pool.lengths[at] - 1 - count_a
        return [(self.pool.rows[ranges(starts + 1, count_a)], count_a),
                (self.pool.rows[ranges(starts + 1 + count_a, count_b)], count_b)]


@lru_cache(maxsize=2)
def byte_side(vocabulary: str) -> Side:
    """The side of a byte-level tokenizer, given as the text of its JSON file."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker per core
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.encode_special_tokens = True
    letters = byte_letters()
    names = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]
    surfaces = [bytes(letters[c] for c in name) if all(c in letters for c in name) else b"" for name in names]
    return Side(surfaces, lambda words: [found.ids for found in tokenizer.encode_batch_fast(
        [f" {word}" for word in words], add_special_tokens=False)], joins=True)


@lru_cache(maxsize=2)
def piece_side(model: bytes) -> Side:
    """The side of a SentencePiece model that puts a space before texts, given as the bytes of its file."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    surfaces = [bytes([int(piece[3:5], 16)]) if processor.is_byte(i) else piece.replace(SPACE, " ").encode()
                for i, piece in enumerate(map(processor.id_to_piece, range(processor.get_piece_size())))]
    return Side(surfaces, lambda words: processor.encode(words, num_threads=1))


@lru_cache(maxsize=1)
def both_sides(vocabulary: str, model: bytes) -> BothSides:
    """Both tokenizers, built once per worker."""
    return BothSides(byte_side(vocabulary), piece_side(model))


class Merged(NamedTuple):
    """Links and cuts of several documents: places of linked tokens, and whether a group ends with a token."""

    a: np.ndarray
    b: np.ndarray
    cut_a: np.ndarray
    cut_b: np.ndarray


def merge(size_a: np.ndarray, size_b: np.ndarray, count_a: np.ndarray) -> Merged:
    """Merge the tokens of documents in lockstep.

    ``size_a`` and ``size_b`` hold the bytes of all tokens, document after document, of which
    ``count_a`` tokens of the first side belong to each. Both sides of a document have equally many bytes.
    """
    end_a, end_b = np.cumsum(size_a), np.cumsum(size_b)
    lanes = -(-count_a // LANE)
    a = np.repeat(np.cumsum(count_a) - count_a, lanes) + ranges(np.zeros(len(lanes), np.int64), lanes) * LANE
    stop = np.append(a[1:], len(end_a))
    b = np.searchsorted(end_b, end_a[a] - size_a[a], "right")
    cut_a, cut_b = np.zeros(len(end_a), bool), np.zeros(len(end_b), bool)
    links_a, links_b = [a[:0]], [b[:0]]
    while len(a):
        links_a.append(a)
        links_b.append(b)
        to_a, to_b = end_a[a], end_b[b]
        both = to_a == to_b
        cut_a[a[both]] = True
        cut_b[b[both]] = True
        a, b = a + (to_a <= to_b), b + (to_b <= to_a)
        going = a < stop
        if not going.all():
            a, b, stop = a[going], b[going], stop[going]
    return Merged(np.concatenate(links_a), np.concatenate(links_b), cut_a, cut_b)


def _slices(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Slices of encoded documents with ids and their number per document, for either side."""
    sizes = np.diff(batch.column("a_ids").offsets.to_numpy())
    group = np.cumsum(sizes, dtype=np.int64) // TOKENS
    starts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
    for start, end in zip(starts, starts[1:]):
        if end > start:
            part = batch.slice(start, end - start)
            columns = [part.column(name) for name in ("a_ids", "b_ids")]
            yield part, [x for c in columns for x in (c.flatten().to_numpy(), np.diff(c.offsets.to_numpy()).astype(np.int64))]


def _sum_pairs(codes: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes and the sums of their counts."""
    distinct, back = np.unique(np.concatenate(codes), return_inverse=True)
    return distinct, np.bincount(back, np.concatenate(counts), len(distinct)).astype(np.int64)


def _codes(a: np.ndarray, b: np.ndarray, merged: Merged) -> np.ndarray:
    """The linked ids of both sides in one number each."""
    return a[merged.a].astype(np.int64) << 32 | b[merged.b]


class _Encoded:
    """Token ids of either side for a slice of texts, with their number in each text."""

    def __init__(self, sides: BothSides, texts: list[str | None]):
        split = [words_of(t) for t in texts]
        owner = np.repeat(np.arange(len(split)), [len(one) for one in split])
        words = [word for one in split for word in one]
        found = [(ids, np.repeat(owner, counts)) for ids, counts in sides.ids(words)]
        # A document with a word that either side does not keep has no tokens.
        broken = np.zeros(len(split), bool)
        for ids, whose in found:
            broken[whose[ids < 0]] = True
        self.ids = [ids[~broken[whose]] for ids, whose in found]
        self.counts = [np.bincount(whose[~broken[whose]], minlength=len(split)) for _, whose in found]

    def columns(self) -> list[pa.Array]:
        return [pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pa.array(ids, pa.int32()))
                for ids, counts in zip(self.ids, self.counts)]


def _encode(vocabulary: str, model: bytes, kind: pa.DataType):
    """Encoded documents, and between them rows with the links that the task has counted per pair of ids."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = both_sides(vocabulary, model)
        names = ["doc_id", "a_ids", "b_ids", "pair", "n"]
        ids, number = pa.list_(pa.int32()), pa.int64()
        codes, counts = [], []

        def counted(found: tuple[np.ndarray, np.ndarray]) -> pa.RecordBatch:
            size = len(found[0])
            return pa.record_batch([pa.nulls(size, kind), pa.nulls(size, ids), pa.nulls(size, ids), *map(pa.array, found)], names)

        for batch in batches:
            for part in byte_slices(batch, "text"):
                texts = _Encoded(sides, part.column("text").to_pylist())
                a, b = texts.ids
                merged = merge(sides.a.sizes[a], sides.b.sizes[b], texts.counts[0])
                for values, into in zip(np.unique(_codes(a, b, merged), return_counts=True), (codes, counts)):
                    into.append(values)
                yield pa.record_batch([part.column("doc_id"), *texts.columns(), pa.nulls(len(part), number), pa.nulls(len(part), number)], names)
                if sum(map(len, codes)) > PAIRS:
                    found = _sum_pairs(codes, counts)
                    codes, counts = [found[0]], [found[1]]
                    if len(found[0]) > PAIRS // 2:
                        yield counted(found)
                        codes, counts = [], []
        if codes:
            yield counted(_sum_pairs(codes, counts))
    return encode


def _digits(limit: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Numbers below ``limit`` as text with a comma each: all bytes, where each starts, and its length."""
    text = [f"{i},".encode() for i in range(limit)]
    lengths = np.array([len(t) for t in text], np.int64)
    return np.frombuffer(b"".join(text), np.uint8), np.cumsum(lengths) - lengths, lengths


def _group_texts(a, count_a, b, count_b, merged: Merged, digits) -> list[bytes]:
    """Groups of each document: ids of a group as ``a1,a2|b1``, groups joined by semicolons."""
    data, starts, lengths = digits
    last_a = np.concatenate([[0], np.flatnonzero(merged.cut_a) + 1])
    last_b = np.concatenate([[0], np.flatnonzero(merged.cut_b) + 1])
    # In the text, a token follows all tokens of earlier groups, and tokens of side A those of side B.
    place_a = np.arange(len(a)) + last_b[np.cumsum(merged.cut_a) - merged.cut_a]
    place_b = np.arange(len(b)) + last_a[np.cumsum(merged.cut_b) - merged.cut_b + 1]
    ids = np.empty(len(a) + len(b), np.int64)
    mark = np.full(len(ids), ord(","), np.uint8)
    ids[place_a], ids[place_b] = a, b
    mark[place_a[merged.cut_a]] = ord("|")
    mark[place_b[merged.cut_b]] = ord(";")
    text = data[ranges(starts[ids], lengths[ids])]
    ends = np.cumsum(lengths[ids])
    text[ends - 1] = mark
    text = text.tobytes()
    stops = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(count_a + count_b)])].tolist()
    return [text[start:max(start, stop - 1)] for start, stop in zip(stops, stops[1:])]


def _measure(size_a: np.ndarray, size_b: np.ndarray, pairs: np.ndarray, counts: np.ndarray, best: np.ndarray):
    """Measures of each document; links of pairs that are not in ``pairs`` are handed on."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digits = _digits(max(len(size_a), len(size_b)))
        for batch in batches:
            for part, (a, count_a, b, count_b) in _slices(batch):
                merged = merge(size_a[a], size_b[b], count_a)
                size = len(count_a)
                owner = np.repeat(np.arange(size), count_a)
                whose = owner[merged.a]
                code = _codes(a, b, merged)
                at = np.minimum(np.searchsorted(pairs, code), len(pairs) - 1) if len(pairs) else np.zeros(len(code), np.int64)
                known = pairs[at] == code if len(pairs) else np.zeros(len(code), bool)
                count_sum = np.zeros(size, np.int64)
                np.add.at(count_sum, whose[known], counts[at[known]])
                n_best = np.bincount(whose[known], best[at[known]], size) if known.any() else np.zeros(size)
                order = np.argsort(whose[~known], kind="stable")
                rest = np.concatenate([[0], np.cumsum(np.bincount(whose[~known], minlength=size))])
                yield pa.record_batch([
                    part.column("doc_id"), pa.array(count_a), pa.array(count_b),
                    pa.array(np.bincount(owner[merged.cut_a], minlength=size).astype(np.int64)),
                    pa.array(np.bincount(whose, minlength=size).astype(np.int64)),
                    pa.array(n_best.astype(np.int64)), pa.array(count_sum),
                    pa.array(_group_texts(a, count_a, b, count_b, merged, digits), pa.binary()).cast(pa.string()),
                    pa.ListArray.from_arrays(pa.array(rest, pa.int32()), pa.array(code[~known][order]))],
                    ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups", "rest"])
    return measure


def pair_counts(counted: DataFrame) -> DataFrame:
    """``pair, n, best`` of every linked pair of ids, from the counts of all tasks.

    ``pair`` is ``a << 32 | b``, ``n`` its number of links and ``best`` whether no other pair with
    the same ``b`` has more. A ``b`` has at most as many pairs as the first side has ids.
    """
    counts = counted.groupBy("pair").agg(F.sum("n").alias("n"))
    same = Window.partitionBy(F.col("pair").bitwiseAND(F.lit((1 << 32) - 1)))
    return counts.select("pair", "n", (F.col("n") == F.max("n").over(same)).alias("best"))


def _least_frequent(counts: DataFrame, limit: int) -> int:
    """The smallest power of two such that at most ``limit`` pairs have at least as many links."""
    sizes = counts.groupBy(F.floor(F.log2("n")).cast("int").alias("size")).count().collect()
    total, least = 0, 64
    for size, number in sorted(map(tuple, sizes), reverse=True):
        total += number
        if total > limit:
            break
        least = size
    return 1 << min(least, 62)


def align_tokens(docs: DataFrame, vocabulary: str, model: bytes, frequent: int = FREQUENT) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups`` of every row of ``docs``.

    Side A is a byte-level tokenizer that reads a space and the text, side B a SentencePiece model that
    puts the space there itself. ``n_best`` counts the links whose pair of ids has the most links of
    all pairs with that id of side B, and ``count_sum`` adds up the links of the pairs of all links.
    ``groups`` has the ids of each group as ``a1,a2|b1``, joined by semicolons.

    Null and empty texts, and texts that either side does not give back byte by byte, have no tokens
    and no links. Repeated rows and rows without ``doc_id`` count each. An empty table gives
    an empty result; other columns are ignored.

    Texts are encoded once and their ids stored, with the counts of their links. The counts of the ``frequent`` most linked pairs
    are sent to all tasks; links of other pairs meet their counts in a join.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    size_a, size_b = byte_side(vocabulary).sizes, piece_side(model).sizes
    stored = saved(docs.select("doc_id", "text").mapInArrow(
        _encode(vocabulary, model, to_arrow_type(docs.schema["doc_id"].dataType)),
        f"doc_id {kind}, a_ids array<int>, b_ids array<int>, pair long, n long"), "encoded-documents")
    encoded = stored.where("pair IS NULL").select("doc_id", "a_ids", "b_ids")
    counts = saved(pair_counts(stored.where("pair IS NOT NULL").select("pair", "n")), "pair-counts")
    least = _least_frequent(counts, frequent)
    known = counts.where(F.col("n") >= least).toPandas().sort_values("pair")
    measures = "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"
    found = encoded.mapInArrow(_measure(size_a, size_b, *(known[c].to_numpy() for c in ("pair", "n", "best"))),
                               f"doc_id {kind}, {measures}, rest array<long>")
    others = counts.where(F.col("n") < least)
    if others.isEmpty():
        return found.drop("rest")
    found = saved(found.withColumn("row", F.monotonically_increasing_id()), "aligned-documents")
    sums = (found.select("row", F.explode("rest").alias("pair")).groupBy("row", "pair").agg(F.count("*").alias("times"))
            .join(others, "pair").groupBy("row")
            .agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best"),
                 F.sum(F.col("times") * F.col("n")).alias("more_sum")))
    return (found.join(sums, "row", "left")
            .withColumn("n_best", F.col("n_best") + F.coalesce("more_best", F.lit(0)))
            .withColumn("count_sum", F.col("count_sum") + F.coalesce("more_sum", F.lit(0)))
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"))
