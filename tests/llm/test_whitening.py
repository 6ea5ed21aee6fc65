import numpy as np
import pytest

from fieldlens.llm.spectrum import count_above, leading, tridiagonal
from fieldlens.llm.whitening import whiten


@pytest.mark.parametrize("values", [
    [9, 4, 1, .25, 0, 0], [3] * 7, [5, 5, 5, 2, 2, 1, 0], [10, 10 - 1e-9, 1, 1e-3], [1e6, 1, 1e-6], [2], [0, 0]])
def test_leading_eigenvalues(values):
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal((len(values), len(values))))[0]
    matrix = turn @ np.diag(np.array(values, float)) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = leading(matrix, 5)
    expected = [v for v in sorted(values, reverse=True) if v > 0][:5]
    assert found == pytest.approx(expected, abs=1e-13 * sum(values))
    assert vectors.T @ vectors == pytest.approx(np.eye(len(found)), abs=1e-12)
    assert matrix @ vectors == pytest.approx(vectors * found, abs=1e-12 * sum(values))


def test_counts_of_eigenvalues():
    rng = np.random.default_rng(2)
    for _ in range(200):
        matrix = rng.integers(-2, 3, (6, 6)).astype(float)
        matrix += matrix.T
        shift = rng.uniform(-5, 5)
        assert count_above(tridiagonal(matrix), shift) == (np.linalg.eigvalsh(matrix) > shift).sum()


def vectors_of(spark, rows):
    return spark.createDataFrame([(i, v, "x") for i, v in rows],
                                 "vec_id long, vector array<float>, whitened string").repartition(3)


def test_whitened_vectors_equal_a_dense_solution(spark):
    rng = np.random.default_rng(3)
    rows = [(i, v.tolist()) for i, v in enumerate((rng.standard_normal((300, 9)) * np.arange(1, 10)).astype("f4"))]
    repeated = [(7, rows[7][1]), (None, rows[8][1]), (900, rows[9][1])] + [(1000 + i, rows[0][1]) for i in range(200)]
    odd = [(2000, None), (2001, [None] * 9), (2002, [float("nan")] * 9), (2003, [float("inf")] * 9), (2004, [1.0]), (2005, [])]
    found, model = whiten(vectors_of(spark, rows + repeated + odd), components=4)
    found = found.collect()
    assert len(found) == len(rows) + len(repeated)
    grid = np.floor(np.array([v for _, v in rows], float) * 64)
    distinct = np.unique(grid, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(distinct.T, bias=True))
    values, directions = values[::-1][:4], directions[:, ::-1][:, :4]
    expected = np.abs((grid - sums / n) @ directions / np.sqrt(values))
    assert model.n == n and model.identity_error < 1e-10
    assert model.values == pytest.approx(values, rel=1e-12)
    for row in found:
        if row["vec_id"] is not None and row["vec_id"] < len(rows):
            i = row["vec_id"]
            assert np.abs(row["whitened"]) == pytest.approx(expected[i], abs=1e-9)
            assert row["deviation"] == sum((n * int(x) - int(s)) ** 2 for x, s in zip(grid[i], sums))


def test_vectors_that_do_not_vary(spark):
    found, model = whiten(vectors_of(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])]))
    assert model.n == 1 and [r["whitened"] for r in found.collect()] == [[], []]
    found, model = whiten(vectors_of(spark, [(1, [1e30, 0.0]), (2, [0.0, 0.0])]))       # no long holds the deviation
    assert [r["deviation"] for r in found.collect()] == [None, None]
    found, model = whiten(vectors_of(spark, []))
    assert model is None and found.collect() == []
