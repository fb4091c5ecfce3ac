"""Language of whole documents from a recurrent network over bytes.

A bidirectional gated recurrent network reads a text in windows of bytes and gives every
byte a probability for each language. A document's probabilities are the means over all
its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import recurrent
from .shared import byte_slices, picked, ranges

WINDOW = 64  # bytes that the network reads in one piece
HIDDEN = 8
BATCH = 2048  # windows that advance together


def letters(text: Column) -> Column:
    """Whether a text has any letter."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def training_windows(docs: DataFrame, per_language: int) -> list[tuple[str, bytes]]:
    """One window from each of ``per_language`` documents of every language, picked by hash.

    At most ``per_language`` rows of at most 4 * ``WINDOW`` bytes reach the driver for each of the 200 most
    frequent languages; rarer ones are not learned.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.greatest(F.lit(1), F.length("text") - WINDOW + 1)) + 1
    rows = (docs.where(F.col("lang").isNotNull() & letters(F.col("text")))
            .select("doc_id", "lang", F.encode(F.substr("text", place.cast("int"), F.lit(WINDOW)), "UTF-8").alias("piece")))
    return sorted((r.lang, bytes(r.piece)[:WINDOW]) for r in picked(rows, "lang", per_language).collect())


class LanguageModel:
    """Byte network with one output per language; without training rows it knows none."""

    def __init__(self, rows: list[tuple[str, bytes]], steps: int = 300, batch: int = 256, seed: int = 7):
        self.languages = sorted({lang for lang, _ in rows})
        rng = np.random.default_rng(seed)
        kinds = len(self.languages)
        self.params = {
            "table": (rng.standard_normal((2, 3 * HIDDEN, 256)) * 0.3).astype(np.float32),
            "weights": recurrent.new_weights(HIDDEN, rng),
            "out": (rng.standard_normal((2, kinds, HIDDEN)) * 0.3).astype(np.float32),
            "bias": np.zeros((kinds, 1), np.float32),
        }
        if kinds < 2:
            return
        symbols = np.zeros((WINDOW, len(rows)), np.int64)
        alive = np.zeros((WINDOW, len(rows)), np.float32)
        for i, (_, piece) in enumerate(rows):
            symbols[:len(piece), i] = list(piece)
            alive[:len(piece), i] = 1
        target = np.array([self.languages.index(lang) for lang, _ in rows])
        adam = recurrent.Adam(self.params, 0.02)
        turns = -(-len(rows) // batch)  # batches that see every row once
        for step in range(steps):
            if step % turns == 0:
                order = rng.permutation(len(rows))
            adam.rate = 0.02 * (1 - step / steps) + 0.001
            pick = order[step % turns * batch:(step % turns + 1) * batch]
            adam.step(self._gradients(symbols[:, pick], alive[:, pick], target[pick]))

    def _gradients(self, symbols, alive, target) -> dict[str, np.ndarray]:
        trace: list = []
        p = self.params
        states = recurrent.run(p["table"], p["weights"], symbols, alive, trace)
        chance = self._chances(states)
        chance[:, target, np.arange(len(target))] -= 1
        chance *= alive[:, None] / alive.sum()
        outer = np.einsum("dkh,tkn->tdhn", p["out"], chance, optimize=True)
        to_gates, to_weights = recurrent.gradients(p["weights"], trace, alive, outer)
        flat = to_gates.transpose(1, 2, 0, 3).reshape(6 * HIDDEN, -1)
        table = np.stack([np.bincount(symbols.ravel(), row, 256) for row in flat])
        return {"table": table.reshape(2, 3 * HIDDEN, 256).astype(np.float32), "weights": to_weights,
                "out": np.einsum("tkn,tdhn->dkh", chance, states, optimize=True),
                "bias": chance.sum((0, 2))[:, None]}

    def _chances(self, states: np.ndarray) -> np.ndarray:
        """Language probabilities ``(step, language, sequence)`` at every position."""
        steps, _, _, count = states.shape
        out = np.concatenate(list(self.params["out"]), axis=1)
        score = np.matmul(out, states.reshape(steps, 2 * HIDDEN, count))
        score += self.params["bias"]
        score -= score.max(axis=1, keepdims=True)
        np.exp(score, out=score)
        score /= score.sum(axis=1, keepdims=True)
        return score

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Mean probabilities ``(text, language)`` of texts given as bytes and their offsets."""
        lengths = np.diff(offsets)
        total = np.zeros((len(lengths), len(self.languages)))
        if len(self.languages) < 2:
            return total + 1
        windows = -(-lengths // WINDOW)
        owner = np.repeat(np.arange(len(lengths)), windows)
        first = np.repeat(offsets[:-1], windows) + ranges(np.zeros(len(windows), np.int64), windows) * WINDOW
        last = offsets[1:][owner]
        # Windows of equal length next to each other, so that only few batches need masks.
        order = np.argsort(-np.minimum(last - first, WINDOW), kind="stable")
        owner, first, last = owner[order], first[order], last[order]
        for at in range(0, len(first), BATCH):
            start, stop = first[at:at + BATCH], last[at:at + BATCH]
            steps = int(min(WINDOW, (stop - start).max()))
            place = start + np.arange(steps)[:, None]
            alive = (place < stop).astype(np.float32)
            symbols = data[np.minimum(place, len(data) - 1)].astype(np.int64)
            chance = self._chances(recurrent.run(self.params["table"], self.params["weights"], symbols, alive))
            sums = np.matmul(chance.transpose(2, 1, 0), alive.T[:, :, None])[:, :, 0]
            np.add.at(total, owner[at:at + BATCH], sums)
        return total / np.maximum(lengths, 1)[:, None]


def predict_languages(docs: DataFrame, model: LanguageModel, carried: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``doc_id, lang_pred, score`` of every row of ``docs``, from its whole text.

    ``carried`` names the columns of ``docs`` that the result keeps.

    ``lang_pred`` is a language the model has learned, or ``und`` with score 0 for a text
    that is null or has no letter, and for every text when the model knows no language.
    Equal texts get equal results; other columns are ignored; an empty table gives an empty result.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, "und"], object)
        for batch in batches:
            for part in byte_slices(batch, "text"):
                text = pa.array([(t.as_py() or "").encode() for t in part.column("text")], pa.binary())
                offsets = np.frombuffer(text.buffers()[1], np.int32, len(text) + 1).astype(np.int64)
                data = np.frombuffer(text.buffers()[2] or b"", np.uint8)
                known = part.column("has_letter").to_numpy(zero_copy_only=False) & bool(model.languages)
                chance = np.zeros((len(text), len(names)))
                if known.any():
                    chance[:, :-1] = model.score(data, offsets)
                best = np.where(known, chance.argmax(axis=1), len(names) - 1)
                yield pa.record_batch(
                    [*(part.column(c) for c in carried), pa.array(names[best], pa.string()),
                     pa.array(np.clip(np.where(known, chance.max(axis=1), 0.0), 0, 1))],
                    [*carried, "lang_pred", "score"])

    schema = (docs.select(*carried).schema.add("lang_pred", "string").add("score", "double"))
    return (docs.select(*dict.fromkeys([*carried, "text"]), letters(F.col("text")).alias("has_letter"))
            .mapInArrow(predict, schema))


def train(docs: DataFrame, per_language: int = 3000) -> LanguageModel:
    """A model learned from ``per_language`` windows of each value of ``lang``."""
    return LanguageModel(training_windows(docs, per_language))
