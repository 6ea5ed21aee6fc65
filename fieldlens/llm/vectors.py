"""Compare a stated set of query vectors with all vectors, tile by tile.

Queries and candidates are cut into groups of bounded size, and each pair of
groups meets in one task as two matrices.  A task returns each query's best
candidates of the tile only; these few rows are merged with a heap per query.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlens.llm.tables import arrow_map, by_key

QUERIES = 1024               # queries in a tile
CANDIDATES = 8192            # candidates in a tile

#: (query ids, query matrix, candidate ids, candidate matrix, k) -> query id, vec_id, score
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int], tuple[np.ndarray, np.ndarray, np.ndarray]]


def best_matches(vectors: DataFrame, is_query: Column, k: int, search: Search, score_type: str) -> DataFrame:
    """``vectors(vec_id, vector)`` -> ``query_id, rank, vec_id, score``.

    ``search`` finds the ``k`` best candidates of each query in one tile.
    Candidates are all vectors with another id.  Null ids and null vectors,
    and those with a null or non-finite component, take no part.  Only
    vectors of equal length are compared.  An id on several rows counts once,
    with the smallest of its vectors (components compared in order).
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    once = vectors.filter(F.col("vec_id").isNotNull() & finite).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    vectors = once.select(
        "vec_id", "vector", is_query.alias("is_query"), F.size("vector").alias("size"))
    total, queries = vectors.agg(F.count(F.lit(1)), F.count_if("is_query")).first()
    rows, columns = -(-queries // QUERIES), -(-total // CANDIDATES)
    spread = F.xxhash64("vec_id")

    def placed(part: DataFrame, row: Column, column: Column, query: bool) -> DataFrame:
        place = part.select("vec_id", "vector", "size", row.alias("row"), column.alias("column"))
        if query:
            place = place.withColumn("column", F.explode("column"))
        else:
            place = place.withColumn("row", F.explode("row"))
        return place.select(F.xxhash64("size", "row", "column").alias("tile"), F.lit(query).alias("is_query"),
                            "vec_id", "vector")

    every = lambda n: F.sequence(F.lit(0), F.lit(max(0, n - 1)))
    tiles = placed(vectors.filter("is_query"), F.pmod(spread, F.lit(max(1, rows))).cast("int"), every(columns), True) \
        .unionByName(placed(vectors, every(rows), F.pmod(spread, F.lit(max(1, columns))).cast("int"), False))

    def find(batches):
        for tile in by_key(batches, "tile"):
            ids = tile["vec_id"].to_numpy()
            asks = tile["is_query"].to_numpy()
            values = tile["vector"].combine_chunks()
            matrix = values.flatten().to_numpy().astype(np.float64).reshape(len(ids), -1)
            order = np.lexsort((ids, asks))
            ids, matrix, asks = ids[order], matrix[order], asks[order]
            if asks.any() and not asks.all():
                query, other, score = search(ids[asks], matrix[asks], ids[~asks], matrix[~asks], k)
                yield {"query_id": query, "vec_id": other, "score": score}

    def merge(batches):
        for part in by_key(batches, "query_id"):
            rows = zip((-part["score"].to_numpy()).tolist(), part["vec_id"].to_pylist())
            best = heapq.nsmallest(k, rows)
            yield {"query_id": part["query_id"][:len(best)], "rank": range(1, len(best) + 1),
                   "vec_id": [b[1] for b in best], "score": [-b[0] for b in best]}

    schema = f"query_id long, vec_id long, score {score_type}"
    found = arrow_map(tiles.repartition("tile").sortWithinPartitions("tile"), find, schema)
    return arrow_map(found.repartition("query_id").sortWithinPartitions("query_id"), merge,
                     f"query_id long, rank int, vec_id long, score {score_type}")


def top(score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties to the smaller id."""
    if len(score) > k:
        least = np.partition(score, len(score) - k)[len(score) - k]
        near = np.flatnonzero(score >= least)
    else:
        near = np.arange(len(score))
    return near[np.lexsort((ids[near], -score[near]))[:k]]
