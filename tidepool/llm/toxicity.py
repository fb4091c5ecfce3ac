"""Toxicity of whole documents from a recurrent network with attention over words.

Each word enters the network as the sum of a value of its own and the mean of values of its
character triples, so that unseen spellings still resemble known ones. A bidirectional gated
recurrent network reads all overlapping windows of a document, attention weighs its words,
and the document takes the score of its worst window.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import recurrent
from .shared import WordPool, byte_slices, picked, ranges

WINDOW = 32  # words in a window; windows start every WINDOW / 2 words
HIDDEN = 6
BUCKETS = 1 << 13  # hashed values of words, and again of character triples
BATCH = 2048
MIN_TEXTS = 3  # texts in which a word must occur to get a value of its own
STEPS = 15  # learning steps of a training round at least
_WORD = re.compile(r"\w+")


def training_texts(docs: DataFrame, labels: DataFrame, per_label: int, longest: int) -> list[tuple[int, str]]:
    """Whole texts of ``per_label`` documents for each label, without those of more than ``longest`` characters.

    Documents are picked by their identifiers; only then are their texts looked up. This bounds what moves
    and what reaches the driver. A repeated identifier counts once.
    """
    ids = labels.toDF("doc_id", "label").where("doc_id IS NOT NULL AND label IN (0, 1)").distinct()
    texts = (docs.select("doc_id", "text").where(F.length("text") <= longest)
             .join(F.broadcast(picked(ids, "label", per_label)), "doc_id")
             .groupBy("doc_id", "label").agg(F.min("text").alias("text")))
    return sorted((int(r.label), r.text) for r in texts.select("label", "text").collect())


class Features:
    """Hashed features of a list of words: one of the word itself, and its character triples.

    All words outside ``known`` share one value, or a model could learn its texts by their rare words.
    """

    def __init__(self, words: list[str], known: frozenset[str]):
        marked = [f"<{word}>".encode() for word in words]
        self.own = np.array([1 + crc32(bare) % (BUCKETS - 1) if word in known else 0
                             for word, bare in zip(words, marked)], np.int64)
        data = np.frombuffer(b"".join(marked), np.uint8).astype(np.uint32)
        lengths = np.array([len(word) for word in marked], np.int64)
        at = ranges(np.cumsum(lengths) - lengths, lengths - 2)
        code = data[at] | data[at + 1] << np.uint32(8) | data[at + 2] << np.uint32(16)
        self.triples = BUCKETS + (code * np.uint32(0x9E3779B1) >> np.uint32(8)).astype(np.int64) % BUCKETS
        self.sizes = lengths - 2
        self.starts = np.cumsum(self.sizes) - self.sizes

    def rows(self, values: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Gate inputs of the words with these numbers: own value plus the mean of the triples."""
        sizes = self.sizes[words]
        triples = self.triples[ranges(self.starts[words], sizes)]
        starts = np.cumsum(sizes) - sizes
        return np.stack([row[self.own[words]] + np.add.reduceat(row[triples], starts) / sizes.astype(np.float32)
                         for row in values])

    def spread(self, grads: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Gradient of ``values`` from the gradient of ``rows``."""
        sizes = self.sizes[words]
        triples = self.triples[ranges(self.starts[words], sizes)]
        return np.stack([np.bincount(self.own[words], row, 2 * BUCKETS)
                         + np.bincount(triples, np.repeat(row / sizes, sizes), 2 * BUCKETS)
                         for row in grads]).astype(np.float32)


def windows(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping windows of texts with ``counts`` words: text, first word, number of words.

    A text without words has no window. Words are numbered through all texts.
    """
    half = WINDOW // 2
    number = np.where(counts > 0, np.maximum(1, -(-counts // half) - 1), 0)
    owner = np.repeat(np.arange(len(counts)), number)
    inside = ranges(np.zeros(len(number), np.int64), number) * half
    base = np.cumsum(counts) - counts
    return owner, base[owner] + inside, np.minimum(WINDOW, counts[owner] - inside)


class ToxicityModel:
    """Learns from whole labelled texts; the worst window of each text carries its label.

    Training alternates between scoring all windows of the texts and learning from the worst. Without texts of both labels every text scores the share of label 1.
    """

    def __init__(self, rows: list[tuple[int, str]], rounds: int = 8, batch: int = 256, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.base = float(np.mean([label for label, _ in rows])) if rows else 0.0
        self.trained = 0 < self.base < 1
        self.params = {
            "values": (rng.standard_normal((6 * HIDDEN, 2 * BUCKETS)) * 0.1).astype(np.float32),
            "weights": recurrent.new_weights(HIDDEN, rng),
            "focus": np.zeros((2 * HIDDEN, 1), np.float32),
            "out": (rng.standard_normal((2 * HIDDEN, 1)) * 0.3).astype(np.float32),
            "bias": np.zeros((1, 1), np.float32),
        }
        if not self.trained:
            return
        texts = [_WORD.findall(text.lower()) for _, text in rows]
        vocabulary = {w: i for i, w in enumerate(sorted({w for words in texts for w in words}))}
        words = np.array([vocabulary[w] for one in texts for w in one])
        owner, first, count = windows(np.array([len(one) for one in texts]))
        label = np.array([label for label, _ in rows], np.float32)
        self.known = frozenset(word for word, n in Counter(w for one in texts for w in set(one)).items()
                               if n >= MIN_TEXTS)
        self._features = Features(list(vocabulary), self.known)
        adam = recurrent.Adam(self.params, 0.01)
        for turn in range(rounds):
            # Any window in the first round; afterwards the worst window of each text, and of
            # texts with label 0 the next ones too.
            picked = rng.permutation(len(owner))[:4 * len(rows)]
            if turn:
                table = self._table(np.arange(len(vocabulary)))
                score = self._score_windows(table, words, first, count)
                order = np.lexsort((score, owner))
                size = np.bincount(owner, minlength=len(texts))
                below = size.cumsum()[owner[order]] - 1 - np.arange(len(order))
                picked = order[below < np.where(label[owner[order]] > 0, 1, 4)]
                picked = rng.permutation(picked)
            for step in range(max(STEPS, -(-len(picked) // batch))):
                pick = np.take(picked, np.arange(step * batch, (step + 1) * batch), mode="wrap")
                adam.step(self._gradients(words, first[pick], count[pick], label[owner[pick]]))
        del self._features

    def _table(self, words: np.ndarray) -> np.ndarray:
        """Gate inputs ``(2, 3 * HIDDEN, word)`` of vocabulary words."""
        return self._features.rows(self.params["values"], words).reshape(2, 3 * HIDDEN, -1)

    def _pool(self, states: np.ndarray, alive: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Attention weights, pooled states and the score of each window."""
        steps, _, _, count = states.shape
        flat = states.reshape(steps, 2 * HIDDEN, count)
        focus = np.matmul(self.params["focus"].T, flat)[:, 0]
        focus = np.where(alive > 0, focus, -np.inf)
        focus = np.exp(focus - focus.max(axis=0))
        focus /= focus.sum(axis=0)
        pooled = (flat * focus[:, None]).sum(axis=0)
        raw = (self.params["out"].T @ pooled + self.params["bias"])[0]
        return flat, focus, pooled, 1 / (1 + np.exp(-np.clip(raw, -30, 30)))

    def _gradients(self, words, first, count, label) -> dict[str, np.ndarray]:
        steps = np.arange(int(count.max()))[:, None]
        alive = (steps < count).astype(np.float32)
        used, symbols = np.unique(words[np.minimum(first + steps, len(words) - 1)], return_inverse=True)
        trace: list = []
        p = self.params
        table = self._table(used)
        states = recurrent.run(table, p["weights"], symbols.reshape(alive.shape), alive, trace)
        flat, focus, pooled, score = self._pool(states, alive)
        error = ((score - label) / len(label)).astype(np.float32)
        to_pooled = p["out"] * error
        to_focus = (flat * to_pooled).sum(axis=1)
        to_focus = focus * (to_focus - (focus * to_focus).sum(axis=0))
        outer = focus[:, None] * to_pooled + p["focus"] * to_focus[:, None]
        to_gates, to_weights = recurrent.gradients(p["weights"], trace, alive, outer.reshape(states.shape))
        rows = to_gates.transpose(1, 2, 0, 3).reshape(6 * HIDDEN, -1)
        rows = np.stack([np.bincount(symbols.ravel(), row, len(used)) for row in rows])
        return {"values": self._features.spread(rows, used), "weights": to_weights,
                "focus": np.einsum("tfn,tn->f", flat, to_focus)[:, None],
                "out": (pooled @ error)[:, None], "bias": error.sum(keepdims=True)[:, None]}

    def _score_windows(self, table, words, first, count) -> np.ndarray:
        score = np.zeros(len(first))
        order = np.argsort(-count, kind="stable")
        for at in range(0, len(first), BATCH):
            pick = order[at:at + BATCH]
            steps = np.arange(int(count[pick].max()))[:, None]
            alive = (steps < count[pick]).astype(np.float32)
            symbols = words[np.minimum(first[pick] + steps, len(words) - 1)]
            score[pick] = self._pool(recurrent.run(table, self.params["weights"], symbols, alive), alive)[3]
        return score

    def _rows(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        rows = Features(words, self.known).rows(self.params["values"], np.arange(len(words)))
        return np.ascontiguousarray(rows.T), np.ones(len(words), np.int64)

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Score of each text: its worst window; a text without words scores 0."""
        if not self.trained:
            return np.full(len(texts), self.base)
        if not hasattr(self, "pool"):
            self.pool = WordPool(self._rows, limit=100_000)
        split = [_WORD.findall(t.lower()) if t else [] for t in texts]
        out = np.zeros(len(texts))
        counts = np.array([len(one) for one in split], np.int64)
        if counts.sum():
            found = self.pool.find([w for one in split for w in one])
            used, words = np.unique(found, return_inverse=True)
            table = np.ascontiguousarray(self.pool.rows[used].T).reshape(2, 3 * HIDDEN, -1)
            owner, first, count = windows(counts)
            np.maximum.at(out, owner, self._score_windows(table, words, first, count))
        return out


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score, predicted`` of every row of ``docs``, from its whole text.

    A text without words (null, empty, only signs) scores 0. Equal texts get equal scores;
    other columns are ignored; an empty table gives an empty result.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(batch, "text"):
                found = model.score(part.column("text").to_pylist())
                yield pa.record_batch([part.column("doc_id"), pa.array(found), pa.array((found >= 0.5).astype(np.int32))],
                                      ["doc_id", "score", "predicted"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double, predicted int")


def train(docs: DataFrame, labels: DataFrame, per_label: int = 2000, longest: int = 8000) -> ToxicityModel:
    """A model learned from ``per_label`` documents of up to ``longest`` characters per label.

    ``labels`` has two columns: the identifier of a document, and its label 0 or 1.
    """
    return ToxicityModel(training_texts(docs, labels, per_label, longest))
