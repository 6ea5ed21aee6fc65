"""Bounded samples of labelled rows and small logistic models for the classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters of one text that a training sample holds; longer texts give excerpts
#: of this length together, spread evenly over the whole text.
SAMPLE_CHARS = 40_000
EXCERPTS = 20


def fold(parts: int, column: str = "doc_id") -> Column:
    """The part, 0 to parts-1, that a document id belongs to."""
    return F.crc32(F.col(column).cast("string")) % parts


def sample_texts(docs: DataFrame, labels: DataFrame, rows: int) -> tuple[list[str], list]:
    """Texts and labels of at most ``rows`` rows of ``labels(doc_id, label)``.

    The rows with the smallest hashed ids are taken, so reruns agree, and the
    sample is small enough to be broadcast and collected: ``rows`` texts of
    up to about SAMPLE_CHARS characters.  An id that stands on several texts
    gives the one with the smallest hash.
    """
    order = F.xxhash64("doc_id", F.lit(17))
    some = labels.filter("doc_id is not null and label is not null").orderBy(order, "label").limit(rows)
    size = SAMPLE_CHARS // EXCERPTS
    spread = F.transform(F.sequence(F.lit(0), F.lit(EXCERPTS - 1)), lambda i: F.substring(
        "text", (i * (F.length("text") - size) / (EXCERPTS - 1)).cast("int") + 1, F.lit(size)))
    text = F.when(F.length("text") <= SAMPLE_CHARS, F.col("text")).otherwise(F.array_join(spread, " "))
    found = docs.filter("text is not null").select("doc_id", "text").join(F.broadcast(some), "doc_id") \
        .select("doc_id", "label", text.alias("text")).groupBy("doc_id", "label") \
        .agg(F.min_by("text", F.struct(F.xxhash64("text"), "text")).alias("text")).collect()
    found.sort(key=lambda r: (r["doc_id"], r["label"]))
    return [r["text"] for r in found], [r["label"] for r in found]


class Logistic:
    """Ridge logistic regression on standardised features."""

    def __init__(self, x: np.ndarray, y: np.ndarray, ridge: float = 0.01):
        self.mean, self.scale = x.mean(axis=0), x.std(axis=0) + 1e-9
        z = self._design(x)
        self.weights = np.zeros(z.shape[1])
        self.shift = 0.0
        for _ in range(25):
            p = _sigmoid(z @ self.weights)
            curve = (z.T * (p * (1 - p))) @ z + ridge * len(y) ** 0.5 * np.eye(z.shape[1])
            self.weights -= np.linalg.solve(curve, z.T @ (p - y) + ridge * len(y) ** 0.5 * self.weights)

    def _design(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.ones(len(x)), (x - self.mean) / self.scale])

    def centre_on_best_f1(self, x: np.ndarray, y: np.ndarray) -> None:
        """Shift the scores so that 0.5 is the cut with the best F1 on (x, y)."""
        logit = self._design(x) @ self.weights
        order = np.argsort(-logit, kind="stable")
        hits = np.cumsum(y[order])
        best = int(np.argmax(2 * hits / (np.arange(1, len(y) + 1) + y.sum())))
        after = logit[order[min(best + 1, len(y) - 1)]]
        self.shift = -(logit[order[best]] + after) / 2

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return _sigmoid(self._design(x) @ self.weights + self.shift)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))
