"""Whiten embeddings: uncorrelated components of variance one.

Vectors are first rounded down to a grid.  Whole numbers make equal vectors
comparable and their sums exact, so results do not depend on how rows are spread
over tasks.  Sums and products are added up in the tasks; only one matrix with a
row and a column for each dimension reaches the Spark driver, which finds its
leading eigenvectors by spectrum slicing.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlens.llm.spectrum import leading
from fieldlens.llm.tables import arrow_map
from fieldlens.session import stored

_LONG = 2 ** 63


@dataclass
class Whitening:
    """What ``fit_whitening`` learns from distinct grid vectors."""
    n: int                       # distinct vectors
    sums: np.ndarray             # of each dimension
    values: np.ndarray           # variances along the components, falling
    directions: np.ndarray       # components as columns
    trace: float                 # variance in all dimensions together
    identity_error: float = 0.0  # largest fault of the whitened vectors' covariance

    def __call__(self, grid: np.ndarray) -> np.ndarray:
        return (grid - self.sums / self.n) @ (self.directions / np.sqrt(self.values))

    def deviations(self, grid: np.ndarray) -> list[int | None]:
        """Sums over dimensions of (n*x - sum)**2, exact; None beyond a long."""
        reach = self.n * float(np.abs(grid).max(initial=0)) + float(np.abs(self.sums).max(initial=0))
        kind = np.int64 if reach ** 2 * len(self.sums) < _LONG else object
        off = grid.astype(np.int64).astype(kind) * self.n - np.array([int(s) for s in self.sums], kind)
        return [d if d < _LONG else None for d in (off * off).sum(axis=1).tolist()]


def on_grid(vectors: DataFrame, steps: int) -> DataFrame:
    """``vectors(vec_id, vector)`` -> ``vec_id, grid`` with ``steps`` steps a unit.
    Null vectors and those with a null or non-finite component are left out; so
    are vectors whose length is not the commonest one (of equally common ones,
    the greatest)."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    grid = vectors.filter(finite & (F.size("vector") > 0)).select(
        "vec_id", F.transform("vector", lambda x: F.floor(x.cast("double") * steps)).alias("grid"))
    size = grid.groupBy(F.size("grid").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return grid.filter(F.size("grid") == (size["size"] if size else 0))


def fit_whitening(grid: DataFrame, components: int) -> Whitening | None:
    """Learn from the distinct vectors of ``grid``; None if there are none."""
    fit = stored(grid.select("grid").distinct(), "distinct-vectors")
    n = fit.count()
    if not n:
        return None
    sums = _totals(fit, lambda x: x.sum(axis=0, keepdims=True))[0]
    near = np.round(sums / n)                        # centred on whole numbers, products stay exact
    products = _totals(fit, lambda x: (x - near).T @ (x - near))
    rest = sums / n - near
    covariance = products / n - np.outer(rest, rest)
    values, directions = leading(covariance, components)
    model = Whitening(n, sums, values, directions, float(np.trace(covariance)))
    if len(values):
        with_one = _totals(fit, lambda x: _products(np.column_stack([np.ones(len(x)), model(x)]))) / n
        mean = with_one[0, 1:]
        off = with_one[1:, 1:] - np.outer(mean, mean) - np.eye(len(values))
        model.identity_error = float(np.abs(off).max())
    return model


def whiten(vectors: DataFrame, components: int = 16, steps: int = 64) -> tuple[DataFrame, Whitening | None]:
    """``vectors(vec_id, vector)`` -> ``vec_id, whitened, deviation``, and the
    model that was learned.

    ``whitened`` holds a vector's place along the ``components`` directions of
    greatest variance, in standard deviations; fewer if the vectors do not vary in
    so many.  ``deviation`` is its squared distance from the mean in grid steps,
    times the squared number of distinct vectors, exact (null if no long holds it).
    See ``on_grid`` for the vectors that take no part.  Repeated rows and null ids
    give a row each; repeated vectors count once in what is learned."""
    grid = on_grid(vectors, steps)
    model = fit_whitening(grid, components)
    if model is None:
        return grid.select("vec_id", F.array().cast("array<double>").alias("whitened"),
                           F.lit(None).cast("long").alias("deviation")), None

    def place(batches):
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column("grid"))
                found = model(x)
                ends = np.arange(len(x) + 1, dtype=np.int32) * found.shape[1]
                yield {"vec_id": batch.column("vec_id"), "deviation": model.deviations(x),
                       "whitened": pa.ListArray.from_arrays(pa.array(ends), pa.array(found.ravel()))}

    return arrow_map(grid.select(F.col("vec_id").cast("long"), "grid"), place,
                     "vec_id long, whitened array<double>, deviation long"), model


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def _products(x: np.ndarray) -> np.ndarray:
    return x.T @ x


def _totals(fit: DataFrame, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all rows of a matrix that ``part`` makes from some rows."""
    def add(batches):
        total = None
        for batch in batches:
            if batch.num_rows:
                found = part(_matrix(batch.column("grid")))
                total = found if total is None else total + found
        if total is not None:
            row, column = np.indices(total.shape)
            yield {"row": row.ravel(), "column": column.ravel(), "value": total.ravel()}

    rows = arrow_map(fit, add, "row int, column int, value double").groupBy("row", "column") \
        .agg(F.sum("value").alias("value")).orderBy("row", "column").collect()
    return np.array([r["value"] for r in rows]).reshape(rows[-1]["row"] + 1, -1)
