"""Token counts of whole texts with a SentencePiece model.

Texts are encoded in batches inside Arrow functions that return lengths only. A text is
first cut where no piece can reach across: before a space that follows another character.
Equal parts are encoded once, so a long text costs no more memory than a short one and
frequent words are not encoded again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from .shared import WordPool, byte_slices

SPACE = "▁"
_BOUNDARY = re.compile(f"(?<=[^ {SPACE}]) (?=.)", re.DOTALL)


def parts(text: str) -> list[str]:
    """Parts of ``text`` whose tokens, one part after another, are the tokens of the text.

    Each cut removes one space; the encoder puts it back as the prefix of the next part.
    """
    if "  " in text or SPACE in text or text[-1:] == " " or text[:1] == " ":
        return _BOUNDARY.split(text)
    return text.split(" ") if text else []


def cuts_at_spaces(processor: sentencepiece.SentencePieceProcessor) -> bool:
    """Whether ``parts`` is safe: spaces are kept, and stand only at the start of pieces."""
    pieces = (processor.id_to_piece(i) for i in range(processor.get_piece_size()))
    kept = processor.decode(processor.encode(" a  b ")) == " a  b "
    return kept and not any(SPACE in piece.lstrip(SPACE) for piece in pieces)


@lru_cache(maxsize=2)
def _pool(model: bytes) -> tuple[WordPool, bool]:
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)

    def lengths(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        counts = [len(ids) for ids in processor.encode(texts, num_threads=1)]
        return np.array(counts, np.int64), np.ones(len(texts), np.int64)

    return WordPool(lengths, limit=500_000), cuts_at_spaces(processor)


def token_lengths(texts: list[str | None], model: bytes) -> np.ndarray:
    """Number of tokens of each text; null counts as empty."""
    pool, cut = _pool(model)
    split = [(parts(t) if cut else [t]) if t else [] for t in texts]
    found = pool.find([part for one in split for part in one])
    total = np.concatenate([[0], np.cumsum(pool.rows[found])]) if len(found) else np.zeros(1, np.int64)
    ends = np.cumsum([len(one) for one in split])
    return total[ends] - total[np.concatenate([[0], ends[:-1]])]


def count_tokens(docs: DataFrame, model: bytes, limit: int = 4096) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` of every row of ``docs``.

    Counts are those of the SentencePiece library for the whole text without begin and end
    tokens. Null and empty texts have zero bytes and tokens; repeated rows are counted each;
    an empty table gives an empty result; columns other than ``doc_id`` and ``text`` are ignored.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(batch, "text"):
                text = part.column("text")
                tokens = token_lengths(text.to_pylist(), model)
                size = pc.fill_null(pc.binary_length(text), 0).cast(pa.int64())
                yield pa.record_batch([part.column("doc_id"), size, pa.array(tokens), pa.array(tokens > limit)],
                                      ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        count, f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean")
