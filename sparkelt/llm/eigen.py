"""Leading eigenvalues and eigenvectors of a symmetric matrix.

The matrix is brought to tridiagonal form by Householder reflections. The number
of sign changes in its Sturm sequence tells how many eigenvalues lie below a
value, so bisection closes in on the leading ones alone. Inverse iteration gives
their vectors; those of close eigenvalues are kept orthogonal to each other.
"""

from __future__ import annotations

import numpy as np

# Eigenvalues closer than this share of the matrix norm form a cluster.
CLUSTER = 1e-3
_EPS = np.finfo(np.float64).eps


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, off-diagonal and Q with ``matrix`` = Q T Q'."""
    a = np.array(matrix, np.float64)
    n = len(a)
    q = np.eye(n)
    for k in range(n - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        if length == 0:
            continue
        v /= length
        a[k + 1 :, k:] -= 2 * np.outer(v, v @ a[k + 1 :, k:])
        a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ v, v)
        q[:, k + 1 :] -= 2 * np.outer(q[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), q


def count_below(diagonal: np.ndarray, off: np.ndarray, values: np.ndarray) -> np.ndarray:
    """How many eigenvalues of the tridiagonal matrix lie below each value."""
    tiny = _EPS * max(np.abs(off).max(initial=0.0), np.abs(diagonal).max(), np.finfo(np.float64).tiny / _EPS)
    ratio = diagonal[0] - values
    count = (ratio < 0).astype(int)
    for d, e in zip(diagonal[1:], off):
        ratio = np.where(np.abs(ratio) < tiny, -tiny, ratio)
        ratio = d - values - e * e / ratio
        count += ratio < 0
    return count


def leading_values(diagonal: np.ndarray, off: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` greatest eigenvalues, falling, each by bisection."""
    n = len(diagonal)
    reach = np.abs(np.append(off, 0)) + np.abs(np.append(0, off))
    low = np.full(k, (diagonal - reach).min())
    high = np.full(k, (diagonal + reach).max())
    high += _EPS * np.abs(high) + np.finfo(np.float64).tiny
    wanted = n - 1 - np.arange(k)  # so many eigenvalues are smaller
    while True:
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        above = count_below(diagonal, off, middle) <= wanted
        low, high = np.where(above, middle, low), np.where(above, high, middle)


def _solve(diagonal: np.ndarray, off: np.ndarray, value: float, right: np.ndarray, tiny: float) -> np.ndarray:
    """Solve (T - value) x = right by elimination with row exchanges."""
    n = len(diagonal)
    # Each row holds its entries on the diagonal and the two places after it.
    rows = np.zeros((n, 3))
    rows[:, 0] = diagonal - value
    rows[:-1, 1] = off
    x = right.copy()
    for i in range(n - 1):
        below = np.array([off[i], rows[i + 1, 0], rows[i + 1, 1]])
        if abs(below[0]) > abs(rows[i, 0]):
            rows[i], below = below, rows[i].copy()
            x[i], x[i + 1] = x[i + 1], x[i]
        if rows[i, 0] == 0:
            rows[i, 0] = tiny
        factor = below[0] / rows[i, 0]
        rows[i + 1] = below[1] - factor * rows[i, 1], below[2] - factor * rows[i, 2], 0
        x[i + 1] -= factor * x[i]
    if abs(rows[-1, 0]) < tiny:
        rows[-1, 0] = tiny
    for i in range(n - 1, -1, -1):
        after = x[i + 1 : i + 3]
        x[i] = (x[i] - rows[i, 1 : 1 + len(after)] @ after) / rows[i, 0]
    return x


def leading_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` greatest eigenvalues, falling, and their unit eigenvectors as rows."""
    scale = np.abs(matrix).max(initial=0.0)
    n = len(matrix)
    k = min(k, n)
    if scale == 0:
        return np.zeros(k), np.eye(n)[:k]
    diagonal, off, q = tridiagonal(matrix / scale)
    values = leading_values(diagonal, off, k)
    norm = max(np.abs(diagonal).max(), np.abs(off).max(initial=0.0))
    draw = np.random.default_rng(0)
    vectors = np.zeros((k, n))
    first = 0  # where the current cluster begins
    for i in range(k):
        if i and values[i - 1] - values[i] > CLUSTER * norm:
            first = i
        # Equal eigenvalues are moved apart a little, to start from different solutions.
        value = values[i] - (i - first) * 2 * _EPS * norm
        x = draw.standard_normal(n)
        for _ in range(5):
            x = _solve(diagonal, off, value, x / np.linalg.norm(x), _EPS * norm)
            for _ in range(2):
                x -= vectors[first:i].T @ (vectors[first:i] @ x)
        vectors[i] = x / np.linalg.norm(x)
    return values * scale, vectors @ q.T
