"""Nearest neighbours by inner product with a quantised block matrix join.

In each tile of queries and candidates, vectors are rounded to 8-bit numbers
with one scale each.  One product of the two small matrices gives all inner
products up to an error that the rounding residues bound.  Pairs that could
still be among a query's best are computed again from the original vectors.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlens.llm.vectors import best_matches, top


def nearest(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """``vectors(vec_id, vector)`` -> ``query_id, rank, vec_id, score``.

    Each query's ``k`` other vectors with the largest inner product, in
    double precision, ties to the smaller id, or all if there are fewer.  No
    neighbour is missed.  Zero vectors take no part; see ``best_matches`` for
    the others that don't.
    """
    some = vectors.filter(F.exists("vector", lambda x: x != 0)).select(
        "vec_id", F.col("vector").cast("array<double>").alias("vector"))
    return best_matches(some, is_query, k, quantised_search, "double")


def _quantised(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """8-bit rows, their scales, and the norms of what they stand for and of
    what rounding took away."""
    scale = np.abs(matrix).max(axis=1) / 127
    small = np.rint(matrix / scale[:, None]).astype(np.int8)
    stands_for = small * scale[:, None]
    return small, scale, np.linalg.norm(stands_for, axis=1), np.linalg.norm(matrix - stands_for, axis=1)


def quantised_search(query_ids, queries, ids, matrix, k):
    """The best candidates of each query in one tile."""
    small_q, scale_q, norm_q, lost_q = _quantised(queries)
    small_c, scale_c, _, lost_c = _quantised(matrix)
    # Whole numbers below 2**24 are exact in 32-bit floats, whose product is fast.
    kind = np.float32 if matrix.shape[1] * 127 ** 2 < 1 << 24 else np.float64
    product = small_q.astype(kind) @ small_c.T.astype(kind)
    norm_c = np.linalg.norm(matrix, axis=1)
    out = []
    for i, query_id in enumerate(query_ids):
        about = product[i] * (scale_q[i] * scale_c)
        error = (lost_q[i] * norm_c + norm_q[i] * lost_c) * (1 + 1e-6) + 1e-12 * norm_q[i] * norm_c
        low, high = about - error, about + error
        own = ids == query_id
        low[own] = high[own] = -np.inf
        kth = np.partition(low, len(low) - k)[len(low) - k] if len(low) > k else -np.inf
        rows = np.flatnonzero((high >= kth) & ~own)
        score = (matrix[rows] * queries[i]).sum(axis=1)
        best = top(score, ids[rows], k)
        out.append((np.full(len(best), query_id), ids[rows[best]], score[best]))
    return tuple(np.concatenate(c) for c in zip(*out))
