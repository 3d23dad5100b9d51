"""Nearest neighbours by a block matrix join over int8 vectors.

Vectors are rounded to int8 with a scale of their own, and a product of int8
tiles gives approximate distances. The rounding error of each vector bounds
how far off they are. Only pairs whose lower bound is within the k-th smallest
upper bound, and within the limit that the query came with, are computed again
from the original vectors, so that the result is exact. Heaps keep each query's nearest from tile to tile.
"""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

from pitchlens.llm.blocks import best_matches, is_complete

#: Queries and rows in a product tile.
TILE = 2048


def quantised(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """int8 vectors, their scales, and the length of what rounding left out."""
    scale = np.abs(x).max(axis=1) / 127
    small = np.rint(x / scale[:, None]).astype(np.int8)
    return small, scale, np.sqrt(((x - small * scale[:, None]) ** 2).sum(axis=1))


def nearest_in_block(query_ids: np.ndarray, q: np.ndarray, limits: np.ndarray, ids: np.ndarray, x: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's k nearest rows in a block."""
    parts = [_nearest(query_ids[a:a + TILE], q[a:a + TILE], limits[a:a + TILE], ids, x, k) for a in range(0, len(q), TILE)]
    return tuple(np.concatenate(c) for c in zip(*((n + TILE * p, i, d) for p, (n, i, d) in enumerate(parts))))


def _nearest(query_ids: np.ndarray, q: np.ndarray, limits: np.ndarray, ids: np.ndarray, x: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    # Sums of products of int8 are exact in float32 up to 2**24, in float64 beyond.
    exact = np.float32 if q.shape[1] * 127 * 127 < 1 << 24 else np.float64
    q8, q_scale, q_error = quantised(q)
    q_length = np.sqrt((q8.astype(np.float64) ** 2).sum(axis=1)) * q_scale
    heaps: list[list[tuple[float, int]]] = [[] for _ in q]  # farthest first: (-distance, -id)
    for start in range(0, len(x), TILE):
        tile, own = x[start:start + TILE], ids[start:start + TILE]
        x8, x_scale, x_error = quantised(tile)
        x_length = np.sqrt((x8.astype(np.float64) ** 2).sum(axis=1)) * x_scale
        product = (q8.astype(exact) @ x8.astype(exact).T).astype(np.float64) * q_scale[:, None] * x_scale
        about = np.sqrt(np.maximum(q_length[:, None] ** 2 + x_length ** 2 - 2 * product, 0))
        off = q_error[:, None] + x_error + 1e-7 * (q_length[:, None] + x_length)
        upper = np.where(query_ids[:, None] == own, np.inf, about + off)
        kth = np.partition(upper, k - 1, axis=1)[:, k - 1] if len(own) >= k else np.full(len(q), np.inf)
        kth = np.fmin(np.minimum(kth, [-h[0][0] if len(h) == k else np.inf for h in heaps]), limits)
        near = ~(about - off > kth[:, None]) & (query_ids[:, None] != own)
        for n in range(len(q)):
            rows = np.flatnonzero(near[n])
            distances = np.sqrt(((tile[rows] - q[n]) ** 2).sum(axis=1))
            for entry in zip((-distances).tolist(), (-own[rows]).tolist()):
                if len(heaps[n]) < k:
                    heapq.heappush(heaps[n], entry)
                else:
                    heapq.heappushpop(heaps[n], entry)
    found = [(n, -i, -d) for n, heap in enumerate(heaps) for d, i in heap]
    columns = list(zip(*found)) or [(), (), ()]
    return np.array(columns[0], np.int64), np.array(columns[1], np.int64), np.array(columns[2], np.float64)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The k nearest rows of each query by Euclidean distance: query_id, rank, vec_id, score.

    `vectors` has vec_id and embedding. Rows without an id and vectors that are
    null, empty, zero or not finite take no part.
    """
    usable = vectors.select("vec_id", "embedding").where(
        F.col("vec_id").isNotNull() & is_complete(F.col("embedding")) & F.exists("embedding", lambda x: x != 0))
    return best_matches(usable, is_query, nearest_in_block, k, "double", highest=False)
