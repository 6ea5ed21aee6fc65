"""Exact top-k search by inner product with block-at-a-time pruning.

Vectors become integer term weights.  Candidates are cut into blocks, ranges
of ids, each with the largest and smallest weight of every term.  From these a
query gets an upper bound for every block.  It scores blocks through their
forward indexes, best bound first, and stops when the next bound is below its
k-th score.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlens.llm.vectors import best_matches, top

BLOCK = 128


def exact_top(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64) -> DataFrame:
    """``vectors(vec_id, vector)`` -> ``query_id, rank, vec_id, score``.

    Each component x counts as floor(scale * x); the score is the inner
    product of these whole numbers.  Every query gets its ``k`` highest
    scores among all other vectors, ties to the smaller id, or all if there
    are fewer.  See ``best_matches`` for vectors that take no part.
    """
    weights = F.transform("vector", lambda x: F.floor(x.cast("double") * scale))
    finite = vectors.filter(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    return best_matches(finite.select("vec_id", weights.cast("array<double>").alias("vector")), is_query, k,
                        block_search, "long")


def block_search(query_ids, queries, ids, matrix, k):
    """The best candidates of each query; ``ids`` are sorted."""
    start = np.arange(0, len(ids), BLOCK)
    most, least = np.maximum.reduceat(matrix, start), np.minimum.reduceat(matrix, start)
    bounds = np.maximum(queries, 0) @ most.T + np.minimum(queries, 0) @ least.T
    out = []
    for query_id, query, bound in zip(query_ids, queries, bounds):
        score, place, kth = np.zeros(0), np.zeros(0, np.int64), -np.inf
        for block in np.argsort(-bound, kind="stable"):
            if bound[block] < kth:
                break
            rows = np.arange(start[block], min(start[block] + BLOCK, len(ids)))
            rows = rows[ids[rows] != query_id]
            value = matrix[rows] @ query
            good = value >= kth
            score, place = np.append(score, value[good]), np.append(place, rows[good])
            best = top(score, ids[place], k)
            score, place = score[best], place[best]
            kth = score[-1] if len(score) == k else -np.inf
        out.append((np.full(len(place), query_id), ids[place], score.astype(np.int64)))
    return tuple(np.concatenate(c) for c in zip(*out))
