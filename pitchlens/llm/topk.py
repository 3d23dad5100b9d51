"""Exact top-k search by inner product with block-at-a-time pruning.

Rows are integer vectors, and a component is a term's weight. Similar rows are
laid side by side and cut into ranges, and each range has the highest and lowest
weight of every term. These give an upper bound of the range's scores for a
query. A query visits the ranges in order of their bounds, scores their rows from
the range's forward index, and stops when the next bound is below its k-th score
or the limit it came with.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

from pitchlens.llm.blocks import best_matches, is_complete

#: Rows in a range, and most centres that similar rows gather around.
RANGE, MOST_CENTRES = 32, 512

#: Components are kept as floor(SCALE * x).
SCALE = 1024


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact integer product: in float64 where it holds every sum, else in int64."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[-1]
    if largest < 1 << 53:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b


def _side_by_side(x: np.ndarray) -> np.ndarray:
    """An order of the rows in which similar ones lie together: each joins the most similar of some rows taken as centres."""
    step = max(RANGE, len(x) // MOST_CENTRES)
    centres = x[::step].astype(np.float32)
    centres /= np.maximum(np.sqrt((centres ** 2).sum(axis=1, keepdims=True)), 1)
    nearest = np.concatenate([(x[k:k + 8192].astype(np.float32) @ centres.T).argmax(axis=1) for k in range(0, len(x), 8192)])
    return np.argsort(nearest, kind="stable")


def highest_in_block(query_ids: np.ndarray, q: np.ndarray, limits: np.ndarray, ids: np.ndarray, x: np.ndarray, k: int,
                     scored: list[int] | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's k rows of highest score in a block. How many rows each query scored is added to `scored`."""
    x = np.floor(SCALE * x).astype(np.int64)
    order = _side_by_side(x)
    ids, x = ids[order], x[order]
    q = np.floor(SCALE * q).astype(np.int64)
    starts = np.arange(0, len(x), RANGE)
    most, least = np.maximum.reduceat(x, starts), np.minimum.reduceat(x, starts)
    out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for n, own in enumerate(q):
        bound = _product(np.maximum(own, 0), most.T) + _product(np.minimum(own, 0), least.T)
        visit = np.argsort(-bound, kind="stable")
        best_ids, best = np.empty(0, np.int64), np.empty(0, np.int64)
        limit = -np.inf if np.isnan(limits[n]) else np.nextafter(limits[n], -np.inf)  # a double may lie above the score it stands for
        at, width, seen = 0, 1, 0
        while at < len(visit):
            ranges = visit[at:at + width]
            ranges = ranges[bound[ranges] >= max(limit, best[-1] if len(best) == k else -np.inf)]
            if not len(ranges):
                break
            rows = (starts[ranges, None] + np.arange(RANGE)).ravel()
            rows = rows[rows < len(ids)]
            seen += len(rows)
            rows = rows[ids[rows] != query_ids[n]]
            best_ids, best = np.concatenate([best_ids, ids[rows]]), np.concatenate([best, _product(x[rows], own)])
            top = np.lexsort((best_ids, -best))[:k]
            best_ids, best = best_ids[top], best[top]
            at, width = at + width, 2 * width
        out.append((np.full(len(best), n), best_ids, best))
        if scored is not None:
            scored.append(seen)
    return tuple(np.concatenate(c) for c in zip(*out))


def top_scores(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The k rows of highest inner product with each query: query_id, rank, vec_id, score.

    `vectors` has vec_id and embedding. Rows without an id and vectors that are
    null, empty or not finite take no part.
    """
    usable = vectors.select("vec_id", "embedding").where(F.col("vec_id").isNotNull() & is_complete(F.col("embedding")))
    return best_matches(usable, is_query, highest_in_block, k, "long", highest=True)
