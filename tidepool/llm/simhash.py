"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits, each set where most of the document's word shingles have it set.
Two fingerprints that differ in at most three bits differ in at most one bit in one of their
halves. So each distinct fingerprint is stored under its two halves, and looks itself up
under both halves and under every half one bit away; only matches are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import components
from .shared import byte_slices, saved

HALF = 32
SMALL_BUCKET = 64  # up to this size all pairs of a bucket are compared at once


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of one text: A-Z lower-cased, words between ASCII white space."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    ones, total = np.zeros(64, np.int64), len(words) - size + 1
    for first in range(0, total, 1 << 15):
        last = min(first + (1 << 15), total)
        hashes = np.fromiter((digest(joined[a:b], 42) for a, b in
                              zip(starts[first:last].tolist(), ends[first + size - 1:last + size - 1].tolist())),
                             np.uint64, last - first)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(ones * 2 > total, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id, print`` (the fingerprint as a signed long) of every row."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(batch, "text"):
                bits = np.array([fingerprint(t.as_py(), shingle) for t in part.column("text")], np.uint64)
                yield pa.record_batch([part.column("doc_id"), pa.array(bits.view(np.int64))], ["doc_id", "print"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(compute, f"doc_id {kind}, print long")


def _lookups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bucket rows of distinct fingerprints: ``bucket`` (which half and its value), ``print``.

    Of two halves one bit apart, one has an even number of set bits; only that one looks
    under the values one bit away, so every close pair meets in exactly one of the ways.
    """
    flips = np.concatenate([[0], 1 << np.arange(HALF, dtype=np.int64)])
    for batch in batches:
        for at in range(0, batch.num_rows, 20_000):
            bits = batch.column("print").slice(at, 20_000).to_numpy().view(np.uint64)
            for side in range(2):
                half = (bits >> np.uint64(HALF * side) & np.uint64(0xFFFFFFFF)).astype(np.int64)
                even = np.bitwise_count(half) % 2 == 0
                keys = np.concatenate([half, (half[even, None] ^ flips[1:]).ravel()]) + (side << HALF)
                owner = np.concatenate([bits, np.repeat(bits[even], HALF)])
                yield pa.record_batch([pa.array(keys), pa.array(owner.view(np.int64))], ["bucket", "print"])


def bucket_links(prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all members of one bucket that are within ``distance`` bits in steps.

    A search from member to member: each reached member is compared with those not reached
    yet, and each new one is linked to it. This gives fewer links than members, and in a
    dense group of near copies most members are reached in the first steps.
    """
    rest, a, b = prints, [], []
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            here = queue.pop()
            close = np.bitwise_count(rest ^ here) <= distance
            found, rest = rest[close], rest[~close]
            queue.extend(found)
            a.append(np.full(len(found), here))
            b.append(found)
    none = np.zeros(0, np.uint64)
    return np.concatenate([none, *a]), np.concatenate([none, *b])


def _compare(distance: int):
    """Full comparison of fingerprints that share a bucket, over rows sorted by bucket."""
    def links(keys: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        size = np.diff(np.append(first, len(keys)))
        a, b = [], []
        small = np.repeat(np.where(size <= SMALL_BUCKET, size, 0), size)
        for step in range(1, min(SMALL_BUCKET, int(size.max())) ):
            # Rows and those ``step`` places further on in the same small bucket.
            left = np.flatnonzero((small[:-step] > step) & (keys[:-step] == keys[step:]))
            if not len(left):
                break
            left = left[np.bitwise_count(prints[left] ^ prints[left + step]) <= distance]
            a.append(prints[left])
            b.append(prints[left + step])
        for at, n in zip(first[size > SMALL_BUCKET].tolist(), size[size > SMALL_BUCKET].tolist()):
            found = bucket_links(np.unique(prints[at:at + n]), distance)
            a.append(found[0])
            b.append(found[1])
        none = np.zeros(0, np.uint64)
        return np.concatenate([none, *a]), np.concatenate([none, *b])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []  # the last bucket may go on in the next batch

        def emit(keys, prints):
            a, b = links(keys, prints)
            return pa.record_batch([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            last = batch.column("bucket")[-1]
            if held and held[0].column("bucket")[0] == last:
                held.append(batch)
                continue
            cut = pc.index(batch.column("bucket"), last).as_py()
            whole = pa.Table.from_batches([*held, batch.slice(0, cut)])
            if whole.num_rows:
                yield emit(whole.column("bucket").to_numpy(), whole.column("print").to_numpy().view(np.uint64))
            held = [batch.slice(cut)]
        if held:
            whole = pa.Table.from_batches(held)
            yield emit(whole.column("bucket").to_numpy(), whole.column("print").to_numpy().view(np.uint64))

    return compare


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every row of ``docs``.

    Documents are linked when their fingerprints differ in at most ``distance`` (0 to 3)
    bits; ``component_id`` is the smallest ``doc_id`` reachable over links, itself included.
    Texts without words (null, empty, blank) have fingerprint zero and are linked like any
    other. Equal texts have equal fingerprints, which are compared once. A row without ``doc_id``
    joins the group of documents with its very fingerprint, if there are any, and else has no
    group; it links no other documents. An empty table gives an empty result; other columns are ignored.
    """
    if not 0 <= distance <= 3:
        raise ValueError("halves find distances up to 3")
    prints = saved(fingerprints(docs, shingle), "fingerprints")
    groups = saved(prints.groupBy("print").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    buckets = groups.select("print").mapInArrow(_lookups, "bucket long, print long")
    links = (buckets.repartition("bucket").sortWithinPartitions("bucket")
             .mapInArrow(_compare(distance), "a long, b long").distinct())
    ids = groups.select(F.col("print").alias("a"), F.col("first_id").alias("id_a"))
    links = (links.join(ids, "a").join(ids.toDF("b", "id_b"), "b")
             .select(F.col("id_a").alias("a"), F.col("id_b").alias("b")))
    found = components(links).withColumnRenamed("node", "first_id")
    classes = (groups.join(found, "first_id", "left")
               .select("print", F.coalesce("component", "first_id").alias("component_id")))
    return (prints.join(classes, "print")
            .select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"))
