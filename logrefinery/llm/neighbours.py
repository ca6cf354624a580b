"""Nearest neighbours by cosine, as a matrix product of tiles with bounded quantisation error."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of one tile: with 32-bit estimates, a tile's matrix takes 32 MB.
TILE_QUERIES, TILE_ROWS = 1024, 8192


def _quantised(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit codes of unit vectors, their scale, and the length of what rounding left out."""
    scale = np.abs(unit).max(1) / 127
    codes = np.rint(unit / scale[:, None]).astype(np.int8)
    return codes, scale, np.linalg.norm(unit - codes * scale[:, None], axis=1)


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact product of 8-bit tiles: sums of up to 1,024 terms are whole numbers below 2**24, which floats hold."""
    parts = [a[:, i : i + 1024].astype(np.float32) @ b[:, i : i + 1024].astype(np.float32).T for i in range(0, a.shape[1], 1024)]
    return parts[0] if len(parts) == 1 else sum(p.astype(np.float64) for p in parts)


def _rows(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors in double precision, ordered by id; a repeated id counts once."""
    ids = table.column("id").to_numpy()
    vectors = table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    vectors = vectors.reshape(len(ids), -1).astype(np.float64)
    ids, first = np.unique(ids, return_index=True)
    return ids, vectors[first]


def tile_neighbours(queries: tuple, rows: tuple, k: int) -> list[tuple[int, int, float]]:
    """``query, id, cosine`` of each query's ``k`` nearest rows in one tile.

    The product of the codes is off by at most the rounding left out of both
    vectors.  Only pairs whose upper bound reaches the query's k-th largest
    lower bound are computed again from the original vectors.
    """
    (q_ids, q), (ids, v) = queries, rows
    q_norm, v_norm = np.sqrt((q * q).sum(1)), np.sqrt((v * v).sum(1))
    (q_codes, q_scale, q_rest), (codes, scale, rest) = _quantised(q / q_norm[:, None]), _quantised(v / v_norm[:, None])
    near = _product(q_codes, codes) * q_scale[:, None] * scale
    slack = (1 + q_rest)[:, None] * rest + q_rest[:, None] + 1e-5
    low = near - slack
    low[q_ids[:, None] == ids] = -np.inf
    at = max(0, low.shape[1] - k)
    least = np.partition(low, at, axis=1)[:, at]
    out = []
    for i in range(len(q_ids)):
        rows = np.flatnonzero((near[i] + slack[i] >= least[i]) & (ids != q_ids[i]))
        cosine = (v[rows] * q[i]).sum(1) / (v_norm[rows] * q_norm[i])
        best = heapq.nsmallest(k, zip((-cosine).tolist(), ids[rows].tolist()))
        out += [(int(q_ids[i]), key, -score) for score, key in best]
    return out


def _usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """Ids and vectors without null, non-finite or only zero components."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    some = F.exists(vector, lambda x: x != 0)
    kept = vectors.where(F.col(key).isNotNull() & fine & some)
    return kept.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"), F.size(vector).alias("dim"))


def nearest_neighbours(
    queries: DataFrame, vectors: DataFrame, k: int = 5, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` rows of ``vectors`` with the largest cosine to each query.

    The result is exact, nearest first, ties to the smaller id.  A query's own
    id is no candidate.  Vectors that are null, zero, or hold null or
    non-finite components take no part, and only vectors of equal length meet.
    An id that occurs again counts once.  Other columns are ignored.

    Queries and rows are dealt by a hash of their id into tiles of bounded
    size; every pair of tiles is one matrix product in one task.
    """
    q, v = _usable(queries, key, vector), _usable(vectors, key, vector)
    down = max(1, -(-queries.count() // TILE_QUERIES))
    across = max(1, -(-vectors.count() // TILE_ROWS))
    every = lambda n, name: F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)
    q = q.select("*", F.pmod(F.xxhash64("id"), F.lit(down)).cast("int").alias("row"), every(across, "column"))
    v = v.select("*", F.pmod(F.xxhash64("id"), F.lit(across)).cast("int").alias("column"), every(down, "row"))

    def tile(left: pa.Table, right: pa.Table) -> pa.Table:
        found = tile_neighbours(_rows(left), _rows(right), k) if left.num_rows and right.num_rows else []
        query, key, score = zip(*found) if found else ((), (), ())
        return pa.table({"query_id": pa.array(query, pa.int64()), "vec_id": pa.array(key, pa.int64()), "score": pa.array(score, pa.float64())})

    keys = ["dim", "row", "column"]
    found = q.groupBy(*keys).cogroup(v.groupBy(*keys)).applyInArrow(tile, "query_id bigint, vec_id bigint, score double")

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps: dict[int, list] = {}
        for batch in batches:
            for query, key, score in zip(*(batch.column(c).to_pylist() for c in ("query_id", "vec_id", "score"))):
                heap = heaps.setdefault(query, [])
                (heapq.heappush if len(heap) < k else heapq.heappushpop)(heap, (score, -key))
        rows = [(q, r, -key, s) for q, heap in heaps.items() for r, (s, key) in enumerate(sorted(heap, reverse=True), 1)]
        types = {"query_id": pa.int64(), "rank": pa.int32(), "vec_id": pa.int64(), "score": pa.float64()}
        columns = zip(*rows) if rows else ((), (), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types.values())], names=list(types))

    return found.repartition("query_id").mapInArrow(merge, "query_id bigint, rank int, vec_id bigint, score double")
