"""Comparing a stated set of query vectors with all vectors, block by block.

Queries and rows are dealt into blocks of bounded size and each pair of blocks
meets in one task, which keeps the best rows of each query. Their merge then
gives the result. Memory is bounded by two blocks, whatever the tables' sizes.
Where there are several blocks of rows, one is searched first: what its k-th best
row scores is a limit that all other blocks start with.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window as W, functions as F

from pitchlens.session import materialised

#: Components in a block of vectors, and the fewest vectors in a block of rows. Rows travel once for each block of queries, so blocks are large.
BLOCK_SIZE, LEAST_ROWS = 1 << 22, 4096

#: Takes query ids, vectors and limits (NaN for none), row ids and vectors, and k; gives positions of queries, ids of rows and scores.
#: Rows that score worse than a query's limit may be left out.
Kernel = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, int], tuple[np.ndarray, np.ndarray, np.ndarray]]


def is_complete(vector: Column) -> Column:
    """Whether a vector has components and all are finite numbers."""
    return vector.isNotNull() & (F.size(vector) > 0) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def best_matches(vectors: DataFrame, is_query: Column, kernel: Kernel, k: int, score: str, highest: bool) -> DataFrame:
    """For each query its k best rows: query_id, rank (from 1), vec_id and score.

    `vectors` has vec_id and embedding, without nulls. Only vectors of the
    same length are compared. Equal scores go to the smaller id. A query is
    never matched with rows of its own id; if several rows have it, the
    smallest vector is searched. Other rows that repeat an id are candidates
    of their own.
    """
    vectors = vectors.withColumn("dim", F.size("embedding"))
    queries = vectors.where(is_query).groupBy("vec_id", "dim").agg(F.min("embedding").alias("embedding"))
    n_rows, n_queries, dim = vectors.agg(F.count("*"), F.count_if(is_query), F.max("dim")).first()
    most = max(1, BLOCK_SIZE // (dim or 1))
    row_block = min(most, max(LEAST_ROWS, n_rows // (2 * vectors.sparkSession.sparkContext.defaultParallelism)))
    row_blocks, query_blocks = -(-n_rows // row_block) or 1, -(-n_queries // most) or 1
    dealt = lambda n: F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<bigint>"))
    rows = vectors.withColumn("r", dealt(row_blocks))
    queries = queries.withColumn("limit", F.lit(None).cast("double"))
    kind = "long" if score == "long" else "double"

    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        flat = table["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        return table["vec_id"].to_numpy(), flat.reshape(table.num_rows, -1).astype(np.float64)

    def meet(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            found = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
            ids = np.empty(0, np.int64)
        else:
            ids, q = matrix(left)
            own, x = matrix(right)
            found = kernel(ids, q, left["limit"].to_numpy().astype(np.float64), own, x, k)
        return pa.table({"query_id": pa.array(ids[found[0]], pa.int64()), "vec_id": pa.array(found[1], pa.int64()),
                         "score": pa.array(found[2].astype(np.int64 if kind == "long" else np.float64))})

    cell = ["q", "r", "dim"]
    order = F.col("score").desc() if highest else F.col("score").asc()
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(order, "vec_id"))

    def search(queries: DataFrame, blocks: Column, rows: DataFrame) -> DataFrame:
        left = queries.withColumn("q", dealt(query_blocks)).withColumn("r", F.explode(blocks))
        right = rows.withColumn("q", every(query_blocks))
        return left.groupBy(*cell).cogroup(right.groupBy(*cell)).applyInArrow(meet, f"query_id long, vec_id long, score {kind}")

    number = lambda a, b: F.sequence(F.lit(a), F.lit(b)).cast("array<bigint>")
    found = search(queries, number(0, 0), rows.where("r = 0"))
    if row_blocks > 1:
        found = materialised(found, "first-block")
        worst = F.min("score") if highest else F.max("score")
        # Vectors of different lengths may share an id, and a limit holds for one length only.
        limits = found.groupBy("query_id").agg(F.when(F.count("*") == k, worst).cast("double").alias("limit"))
        alone = F.count("*").over(W.partitionBy("vec_id")) == 1
        limited = queries.drop("limit").withColumn("alone", alone).join(limits.withColumnRenamed("query_id", "vec_id"), "vec_id", "left")
        limited = materialised(limited.withColumn("limit", F.when(F.col("alone"), F.col("limit"))).drop("alone"), "search-limits")
        found = found.unionByName(search(limited, number(1, row_blocks - 1), rows.where("r > 0")))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
