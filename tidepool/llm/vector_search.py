"""Nearest neighbours by one-bit codes of randomly rotated vectors.

A vector is centred, rotated at random and kept as the signs of its coordinates, with two
correction scalars: its length and how well the signs fit its direction. Inner products with a query
are estimated from the packed signs, with a bound on the error; only vectors that could
still be among the nearest by that bound are compared exactly.

Queries and vectors meet in blocks: every pair of a query block and a vector block is one
group of bounded size, whatever the data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.ranking import top_n
from .shared import saved

VECTOR_BLOCK = 4096
QUERY_BLOCK = 4096
PAIRS = 1 << 15  # exact comparisons at a time
ERROR = 3.0  # error bound in standard deviations of the estimate


def rotation(size: int, seed: int = 5) -> np.ndarray:
    """A random orthogonal matrix."""
    return np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))[0]


def encode(vectors: np.ndarray, center: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs, lengths and fits (cosine of each vector to its signs) of centred vectors."""
    turned = (vectors - center) @ turn
    length = np.linalg.norm(turned, axis=1)
    fit = np.abs(turned).sum(axis=1) / np.maximum(length, 1e-300) / np.sqrt(turned.shape[1])
    return np.packbits(turned > 0, axis=1), length, np.where(length > 0, fit, 1.0)


def estimate(codes: np.ndarray, length: np.ndarray, fit: np.ndarray,
             queries: np.ndarray, center: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated squared distances ``(query, vector)`` and how far each may be off."""
    size = turn.shape[0]
    turned = (queries - center) @ turn
    far = np.linalg.norm(turned, axis=1)
    signs = np.unpackbits(codes, axis=1, count=size).astype(np.float32) * 2 - 1
    cosine = (turned / np.maximum(far, 1e-300)[:, None]).astype(np.float32) @ signs.T / (np.sqrt(size) * fit)
    slack = ERROR * np.sqrt(np.maximum(1 - fit ** 2, 0) / fit ** 2 / max(size - 1, 1)) + 1e-5
    scale = 2 * far[:, None] * length
    return far[:, None] ** 2 + length ** 2 - scale * cosine, scale * slack


def nearest_in_block(ids, vectors, codes, length, fit, query_ids, queries, center, turn, k: int):
    """The ``k`` nearest vectors of one block for each query: query ids, vector ids, distances."""
    near, slack = estimate(codes, length, fit, queries, center, turn)
    near[query_ids[:, None] == ids] = np.inf
    first = np.argpartition(near, min(k, len(ids)) - 1, axis=1)[:, :k]
    exact = np.linalg.norm(vectors[first] - queries[:, None], axis=2)
    # The true k-th distance is at most the largest among the k best by estimate.
    exact = np.where(np.isfinite(np.take_along_axis(near, first, 1)), exact, np.inf)
    limit = exact.max(axis=1) if len(ids) > k else np.full(len(queries), np.inf)
    query, vector = np.nonzero((near - slack <= (limit ** 2 * (1 + 1e-9) + 1e-12)[:, None]) & np.isfinite(near))
    distance = np.concatenate([np.zeros(0), *(
        np.sqrt(((vectors[vector[at:at + PAIRS]] - queries[query[at:at + PAIRS]]) ** 2).sum(axis=1))
        for at in range(0, len(query), PAIRS))])
    order = np.lexsort((ids[vector], distance, query))
    query, vector, distance = query[order], vector[order], distance[order]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    best = place < k
    return query_ids[query[best]], ids[vector[best]], distance[best]


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size).astype(np.float64)


def nearest_vectors(vectors: DataFrame, every: int = 100, k: int = 10) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` vectors nearest to each query.

    Queries are the rows whose ``vec_id`` is divisible by ``every``; candidates are all other
    rows. ``score`` is the Euclidean distance of the original vectors in double precision; ties go
    to the smaller ``vec_id``. Rows take no part if their id is null, if their vector is null, zero
    or holds a null or non-finite component, or if its length differs from that of most vectors.
    A repeated row counts as one row each time as a candidate and once as a query. With fewer
    candidates than ``k`` all are returned; an empty table gives an empty result; other columns
    are ignored.
    """
    whole = (F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()
             & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
             & F.exists("embedding", lambda x: x != 0))
    rows = vectors.select("vec_id", "embedding").where(whole)
    kind = vectors.schema["vec_id"].dataType.simpleString()
    sizes = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size, count = (sizes["size"], sizes["count"]) if sizes else (1, 0)
    rows = rows.where(F.size("embedding") == size)
    means = rows.agg(*[F.avg(F.col("embedding")[i]).alias(f"m{i}") for i in range(size)]).first()
    center, turn = np.array([m or 0.0 for m in means]), rotation(size)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                bits, length, fit = encode(_matrix(batch.column("embedding"), size), center, turn)
                yield pa.record_batch([*batch.columns, pa.array([b.tobytes() for b in bits]), pa.array(length), pa.array(fit)],
                                      [*batch.schema.names, "code", "length", "fit"])

    element = vectors.schema["embedding"].dataType.simpleString()
    coded = saved(rows.mapInArrow(code, f"vec_id {kind}, embedding {element}, code binary, length double, fit double"), "codes")
    vector_blocks = max(1, -(-count // VECTOR_BLOCK))
    asked = coded.where(F.col("vec_id") % every == 0).dropDuplicates(["vec_id"])
    query_blocks = max(1, -(-asked.count() // QUERY_BLOCK))

    def cells(df: DataFrame, own: int, other: int, is_query: bool) -> DataFrame:
        """Each row once for every block of the other side; repeated rows spread by their number."""
        number = F.monotonically_increasing_id() if not is_query else F.col("vec_id")
        block = F.pmod(F.xxhash64(number), F.lit(own))
        against = F.explode(F.sequence(F.lit(0), F.lit(other - 1))).alias("against")
        df = df.select("*", block.alias("block"), against)
        cell = (F.col("against") * query_blocks + F.col("block") if is_query
                else F.col("block") * query_blocks + F.col("against"))
        return df.select(cell.cast("long").alias("cell"), F.lit(not is_query).alias("is_vector"), *coded.columns)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def answer(held: list[pa.RecordBatch]) -> pa.RecordBatch:
            table = pa.Table.from_batches(held).combine_chunks()
            sides = []
            for wanted in (True, False):
                side = table.filter(pc.equal(table["is_vector"], wanted)).combine_chunks()
                sides.append((side["vec_id"].to_numpy(), _matrix(side["embedding"].combine_chunks(), size), side))
            (ids, near, side), (query_ids, queries, _) = sides
            found = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
            if len(ids) and len(query_ids):
                codes = np.frombuffer(b"".join(side["code"].to_pylist()), np.uint8).reshape(len(ids), -1)
                parts = [nearest_in_block(ids, near, codes, side["length"].to_numpy(), side["fit"].to_numpy(),
                                          query_ids[at:at + 256], queries[at:at + 256], center, turn, k)
                         for at in range(0, len(query_ids), 256)]
                found = [np.concatenate(column) for column in zip(*parts)]
            return pa.record_batch([pa.array(c) for c in found], ["query_id", "vec_id", "score"])

        held: list[pa.RecordBatch] = []
        for batch in batches:
            cell = batch.column("cell").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(cell)) + 1).tolist(), len(cell)]
            for start, end in zip(cuts, cuts[1:]):
                if start == end:
                    continue
                if held and held[0].column("cell")[0].as_py() != cell[start]:
                    yield answer(held)
                    held = []
                held.append(batch.slice(start, end - start))
        if held:
            yield answer(held)

    met = cells(coded, vector_blocks, query_blocks, False).union(cells(asked, query_blocks, vector_blocks, True))
    found = (met.repartition("cell").sortWithinPartitions("cell")
             .mapInArrow(search, "query_id long, vec_id long, score double"))
    return (top_n(found, ["query_id"], [F.col("score"), F.col("vec_id")], k, "rank")
            .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score"))
