"""Leading eigenvalues and eigenvectors of a symmetric matrix by spectrum slicing.

The signs of the pivots of a shifted matrix tell how many of its eigenvalues lie
above the shift.  Bisecting with these counts isolates each eigenvalue, Rayleigh
quotient iteration then triples its correct digits in every step, and two
counts beside the result prove which eigenvalue it is.
"""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(float).eps


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and side diagonal of a tridiagonal matrix that has the
    eigenvalues of ``matrix``, made by Householder reflections."""
    a = np.array(matrix, float)
    side = np.zeros(max(0, len(a) - 1))
    for k in range(len(side)):
        mirror = a[k + 1:, k].copy()
        side[k] = -np.copysign(np.linalg.norm(mirror), mirror[0])
        mirror[0] -= side[k]
        length = np.linalg.norm(mirror)
        if length:
            mirror /= length
            rest = a[k + 1:, k + 1:]
            image = rest @ mirror
            image -= (mirror @ image) * mirror
            rest -= 2 * (np.outer(mirror, image) + np.outer(image, mirror))
    return np.diag(a).copy(), side


def count_above(reduced: tuple[np.ndarray, np.ndarray], shift: float) -> int:
    """How many eigenvalues of a ``tridiagonal`` matrix exceed ``shift``: the
    positive pivots of the LDL' factors of the shifted matrix."""
    diagonal, side = reduced
    above, pivot = 0, 1.0
    for entry, square in zip((diagonal - shift).tolist(), [0.0, *(side * side).tolist()]):
        pivot = entry - square / pivot
        if abs(pivot) < 1e-290:                      # a zero pivot counts as just below
            pivot = -1e-290
        above += pivot > 0
    return above


def leading(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest eigenvalues of a positive semidefinite ``matrix``,
    falling, and their unit eigenvectors as columns.

    Eigenvalues that are zero up to rounding are left out.  Equal eigenvalues
    get vectors at right angles.  Each vector's largest entry is positive."""
    size, reduced = len(matrix), tridiagonal(matrix)
    scale = float(np.trace(matrix)) if size else 0.0
    least = 4 * size * _EPS * scale
    values: list[float] = []
    vectors = np.zeros((size, 0))
    counts: dict[float, int] = {scale * (1 + 4 * size * _EPS): 0}
    if scale > 0:
        counts[least] = count_above(reduced, least)
    for number in range(1, min(most, counts.get(least, 0)) + 1):
        low = max(s for s, n in counts.items() if n >= number)
        high = min(s for s, n in counts.items() if n < number)
        value = None
        while value is None:
            middle = (low + high) / 2
            alone = counts[low] - counts[high] == 1
            close = high - low <= 8 * _EPS * scale
            if alone or close:
                value, vector = _iterate(matrix, middle, vectors, number)
                beside = 64 * size * _EPS * scale
                if not close and not (low < value < high and count_above(reduced, value - beside) >= number
                                      > count_above(reduced, value + beside)):
                    value = None                     # it went to another eigenvalue: start nearer
            if value is None:
                counts[middle] = count_above(reduced, middle)
                low, high = (middle, high) if counts[middle] >= number else (low, middle)
        values.append(value)
        vectors = np.column_stack([vectors, vector])
    order = np.argsort(-np.array(values), kind="stable")
    vectors = vectors[:, order]
    signs = np.sign(vectors[np.argmax(np.abs(vectors), axis=0), np.arange(len(order))]) if len(order) else 1
    return np.array(values)[order], vectors * signs


def _iterate(matrix: np.ndarray, shift: float, found: np.ndarray, seed: int) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from ``shift``, at right angles to ``found``."""
    size, scale = len(matrix), float(np.trace(matrix))

    def unit(v: np.ndarray) -> np.ndarray:
        for _ in range(2):
            v = v - found @ (found.T @ v)
            v = v / np.linalg.norm(v)
        return v

    vector = unit(np.random.default_rng(seed).standard_normal(size))
    best = np.inf
    for step in range(60):
        nudge = 0.0
        while True:
            try:
                vector = unit(np.linalg.solve(matrix - (shift + nudge) * np.eye(size), vector))
                break
            except np.linalg.LinAlgError:            # the shift is an eigenvalue to the last digit
                nudge = 2 * nudge or _EPS * scale
        value = float(vector @ matrix @ vector)
        error = float(np.linalg.norm(matrix @ vector - value * vector))
        if step >= 2:                                # the first steps turn the vector the right way
            shift = value
            if error >= best / 2 and error <= 64 * size * _EPS * scale:
                break
            best = min(best, error)
    return value, vector
