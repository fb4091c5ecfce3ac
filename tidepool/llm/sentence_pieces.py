"""SentencePiece encoding and decoding with a batched Viterbi search in numpy.

Words of equal length advance together, one character at a time. Hashes of all their
substrings are probed in the sorted hashes of the model's pieces, and the best way to reach
each position is kept as a backpointer.

A unigram model's best path has the largest sum of piece scores. A byte-pair model
instead merges neighbours by rank; its result is the only path on which every pair of
neighbouring pieces would also stay apart when merged alone. The same search finds it by
admitting only such pairs. Both give the ids of the SentencePiece library.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2 as format_pb2

from .shared import WordPool, byte_slices, ranges
from .token_counts import SPACE, parts

BASE = np.uint64(0x9E3779B97F4A7C15)
UNKNOWN_PENALTY = 10.0  # score of an unknown character below the lowest piece score
CELLS = 1 << 17  # words times length that advance together
SLOT_BITS = 20  # size of the table of neighbour checks
NO_PIECE = "\uffff"  # fills up shorter words; a noncharacter that no piece holds


def _codes(words: list[str]) -> np.ndarray:
    """Code points of equally long words, one row per word."""
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(words), -1)


def _prefix_hashes(codes: np.ndarray) -> np.ndarray:
    out = np.zeros((len(codes), codes.shape[1] + 1), np.uint64)
    for i in range(codes.shape[1]):
        out[:, i + 1] = out[:, i] * BASE + codes[:, i] + np.uint64(1)
    return out


class PieceCodec:
    """Encoder and decoder of one SentencePiece model, given as the bytes of its file.

    The model must keep text as it is (identity normalisation, no removal of spaces) and
    hold spaces only at the start of pieces.
    """

    def __init__(self, model: bytes):
        proto = format_pb2.ModelProto()
        proto.ParseFromString(model)
        rules = proto.normalizer_spec
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix:
            raise ValueError("only models that keep text as it is are supported")
        kinds = format_pb2.ModelProto.SentencePiece
        self.merges = proto.trainer_spec.model_type == format_pb2.TrainerSpec.BPE
        self.pieces = [p.piece for p in proto.pieces]
        text = [i for i, p in enumerate(proto.pieces) if p.type == kinds.NORMAL]
        if any(SPACE in self.pieces[i].lstrip(SPACE) for i in text):
            raise ValueError("only models with spaces at the start of pieces are supported")
        self.scores = np.array([p.score for p in proto.pieces], np.float64)
        self.unknown_score = self.scores[text].min() - UNKNOWN_PENALTY
        self.longest = max(len(self.pieces[i]) for i in text)
        hashes = np.array([_prefix_hashes(_codes([self.pieces[i]]))[0, -1] for i in text])
        order = np.argsort(hashes)
        self.keys, self.ids = hashes[order], np.array(text, np.int64)[order]
        self.powers = np.cumprod(np.full(self.longest + 1, BASE, np.uint64))
        self.byte_ids = np.zeros(256, np.int64)
        for i, p in enumerate(proto.pieces):
            if p.type == kinds.BYTE:
                self.byte_ids[int(p.piece[3:5], 16)] = i
        self.has_bytes = proto.trainer_spec.byte_fallback
        self.unknown = next(i for i, p in enumerate(proto.pieces) if p.type == kinds.UNKNOWN)
        surface = [bytes([int(p.piece[3:5], 16)]) if p.type == kinds.BYTE
                   else p.piece.replace(SPACE, " ").encode() if p.type == kinds.NORMAL
                   else proto.trainer_spec.unk_surface.encode() if p.type == kinds.UNKNOWN else b""
                   for p in proto.pieces]
        self.surface = np.frombuffer(b"".join(surface), np.uint8)
        self.surface_length = np.array([len(s) for s in surface], np.int64)
        self.surface_start = np.cumsum(self.surface_length) - self.surface_length
        self.slot_keys = np.full(1 << SLOT_BITS, np.iinfo(np.int64).min)
        self.slot_apart = np.zeros(1 << SLOT_BITS, bool)
        self.pool = WordPool(self._encode_new, limit=400_000)

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """Piece ids of substring hashes, -1 where there is no such piece."""
        at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        return np.where(self.keys[at] == hashes, self.ids[at], -1)

    def _merged(self, words: list[str]) -> np.ndarray:
        """Merge neighbours by rank in equally long words; marks the positions where pieces start."""
        codes = _codes(words)
        n, length = codes.shape
        prefix = _prefix_hashes(codes)
        starts = np.ones((n, length), bool)
        while True:
            rows, cols = np.nonzero(starts)
            # Each piece and the next one of the same word: where the second one ends.
            ends = np.append(cols[1:], length)
            ends[np.append(rows[1:] != rows[:-1], True)] = length
            pair = np.flatnonzero(np.append(rows[1:] == rows[:-1], False))
            row, left, middle, right = rows[pair], cols[pair], cols[pair + 1], ends[pair + 1]
            fits = right - left <= self.longest
            row, left, middle, right = row[fits], left[fits], middle[fits], right[fits]
            piece = self._find(prefix[row, right] - prefix[row, left] * self.powers[right - left - 1])
            known = piece >= 0
            if not known.any():
                return starts
            row, left, middle, score = row[known], left[known], middle[known], self.scores[piece[known]]
            order = np.lexsort((left, -score, row))
            first = order[np.append(True, row[order][1:] != row[order][:-1])]
            starts[row[first], middle[first]] = False

    def _stay_apart(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Whether merging the text of two neighbouring pieces alone gives the same two pieces.

        Ids below -1 stand for unknown characters, ``before == -1`` for the start of a word.
        Answers are kept in a table with one slot per hash; a newer pair replaces an older one.
        """
        keys = (before << 32) + (after & 0xFFFFFFFF)
        slots = ((keys.view(np.uint64) * BASE) >> np.uint64(64 - SLOT_BITS)).view(np.int64)
        apart = self.slot_apart[slots]
        missed = np.flatnonzero(self.slot_keys[slots] != keys)
        if len(missed):
            new, back = np.unique(keys[missed], return_inverse=True)
            pairs = [("" if k >> 32 == -1 else self._text(k >> 32),
                      self._text((k & 0xFFFFFFFF) - ((k & 0x80000000) << 1))) for k in new.tolist()]
            width = max(len(a) + len(b) for a, b in pairs)
            starts = self._merged([(a + b).ljust(width, NO_PIECE) for a, b in pairs])
            cut = np.array([len(a) for a, _ in pairs])
            end = np.array([len(a) + len(b) for a, b in pairs])
            column = np.arange(width)
            want = (column == 0) | (column == cut[:, None]) | (column >= end[:, None])
            apart[missed] = (starts == want).all(axis=1)[back]
            self.slot_keys[slots[missed]] = keys[missed]
            # Several new pairs may share a slot: keep the answer of the pair that stayed.
            stayed = missed[self.slot_keys[slots[missed]] == keys[missed]]
            self.slot_apart[slots[stayed]] = apart[stayed]
        return apart

    def _text(self, piece: int) -> str:
        return self.pieces[piece] if piece >= 0 else chr(-2 - piece)

    def _search(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Best pieces of equally long words: ids (row-wise, unknown characters negative), counts."""
        codes = _codes(words)
        n, length = codes.shape
        prefix = _prefix_hashes(codes)
        best = np.full((length + 1, n), -np.inf)
        best[0] = 0
        last = np.full((length + 1, n), -1, np.int64)  # id of the piece that ends here
        came = np.zeros((length + 1, n), np.int64)  # backpointer: where that piece starts
        for end in range(1, length + 1):
            # Every piece that may end here: rows (words), start positions and ids.
            start = np.arange(max(0, end - self.longest), end)
            piece = self._find(prefix[:, end, None] - prefix[:, start] * self.powers[end - start - 1])
            missing = piece[:, -1] < 0
            piece[missing, -1] = -2 - codes[missing, end - 1].astype(np.int64)
            row, at = np.nonzero((piece != -1) & (best[start] > -np.inf).T)
            piece, at = piece[row, at], start[at]
            if self.merges:
                apart = self._stay_apart(last[at, row], piece)
                row, piece, at = row[apart], piece[apart], at[apart]
            total = best[at, row] + np.where(piece < 0, self.unknown_score, self.scores[piece])
            order = np.lexsort((total, row))
            top = order[np.append(row[order][1:] != row[order][:-1], True)]
            best[end, row[top]], last[end, row[top]], came[end, row[top]] = total[top], piece[top], at[top]
        path = np.full((n, length), np.iinfo(np.int64).min)
        at, row = np.full(n, length), np.arange(n)
        while len(row):
            path[row, came[at[row], row]] = last[at[row], row]
            at[row] = came[at[row], row]
            row = row[at[row] > 0]
        used = path != np.iinfo(np.int64).min
        return path[used], used.sum(axis=1)

    def _encode_new(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids and their number for each word, which gets the leading space."""
        marked = [SPACE + w.replace(" ", SPACE) for w in words]
        order = sorted(range(len(words)), key=lambda i: len(marked[i]))
        sizes = np.array([len(marked[i]) for i in order])
        ids, counts, at = [], [], 0
        while at < len(order):
            size = int(sizes[at])
            end = min(int(np.searchsorted(sizes, size, "right")), at + max(1, CELLS // size))
            found, number = self._search([marked[i] for i in order[at:end]])
            ids.append(found)
            counts.append(number)
            at = end
        ids, counts = np.concatenate(ids), np.concatenate(counts)
        ids, counts = self._spell_unknown(ids, counts)
        starts = np.cumsum(counts) - counts
        back = np.argsort(np.array(order))
        return ids[ranges(starts[back], counts[back])].astype(np.int32), counts[back]

    def _spell_unknown(self, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace unknown characters by the pieces of their bytes, or by the unknown piece."""
        missing = np.flatnonzero(ids < 0)
        if not len(missing):
            return ids, counts
        if not self.has_bytes:
            ids[missing] = self.unknown
            return ids, counts
        spelled = [self.byte_ids[list(chr(-2 - i).encode("utf-8", "replace"))] for i in ids[missing].tolist()]
        width = np.ones(len(ids), np.int64)
        width[missing] = [len(s) for s in spelled]
        word = np.repeat(np.arange(len(counts)), counts)
        out = np.repeat(ids, width)
        out[np.repeat(ids < 0, width)] = np.concatenate(spelled)
        return out, np.bincount(word, weights=width, minlength=len(counts)).astype(np.int64)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in one array, and their number for each text."""
        split = [parts(t) if t else [] for t in texts]
        found = self.pool.find([p for one in split for p in one])
        if not len(found):
            return np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
        lengths = self.pool.lengths[found]
        ids = self.pool.rows[ranges(self.pool.starts[found], lengths)]
        total = np.concatenate([[0], np.cumsum(lengths)])
        ends = np.cumsum([len(one) for one in split])
        return ids, np.diff(total[np.concatenate([[0], ends])])

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[bytes]:
        """UTF-8 bytes of each run of ``counts`` token ids, without the leading space."""
        lengths = self.surface_length[ids]
        text = self.surface[ranges(self.surface_start[ids], lengths)].tobytes()
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(counts)])].tolist()
        return [text[a + 1:b] for a, b in zip(ends, ends[1:])]


@lru_cache(maxsize=2)
def codec(model: bytes) -> PieceCodec:
    """The codec of a model, built once per worker."""
    return PieceCodec(model)


def encode_pieces(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id, token_ids, n_tokens, restored`` of every row of ``docs``.

    ``restored`` tells whether decoding the ids gives the text back byte by byte; it is
    false only for texts that hold the character U+2581, which the model reads as a space.
    Null and empty texts have no tokens and count as restored; repeated rows are encoded
    each; an empty table gives an empty result; other columns are ignored.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = codec(model)
        for batch in batches:
            for part in byte_slices(batch, "text"):
                texts = part.column("text").to_pylist()
                ids, counts = pieces.encode(texts)
                same = [a == (t or "").encode() for a, t in zip(pieces.decode(ids, counts), texts)]
                offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
                yield pa.record_batch(
                    [part.column("doc_id"), pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32())),
                     pa.array(counts, pa.int64()), pa.array(same)],
                    ["doc_id", "token_ids", "n_tokens", "restored"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {kind}, token_ids array<int>, n_tokens long, restored boolean")
