"""Eigenpairs and whitened embeddings against numpy's own."""

from __future__ import annotations

import numpy as np
import pytest

from made_texts import session
from sparkelt.llm.eigen import leading_eigenpairs
from sparkelt.llm.whitening import whitened_embeddings


def _matrices():
    rng = np.random.default_rng(5)
    turn = lambda n: np.linalg.qr(rng.standard_normal((n, n)))[0]
    for values in (
        rng.random(40),
        np.repeat([5.0, 3.0, 1.0], 8),  # equal eigenvalues
        1 + 1e-9 * rng.random(30),  # one tight cluster
        np.r_[1e8, 1e-3 * np.arange(1, 20)],
        np.zeros(6), np.ones(1), np.array([2.0, 1.0]), np.r_[np.ones(3), np.zeros(9)],
    ):
        q = turn(len(values))
        yield (q * values) @ q.T
    yield np.diag([3.0, 1.0, 2.0])


@pytest.mark.parametrize("matrix", list(_matrices()), ids=str)
def test_eigenpairs(matrix):
    matrix = (matrix + matrix.T) / 2
    k = min(16, len(matrix))
    values, vectors = leading_eigenpairs(matrix, 16)
    size = max(np.abs(matrix).max(), 1e-300)
    assert np.abs(values - np.linalg.eigvalsh(matrix)[::-1][:k]).max() <= 1e-13 * size * len(matrix)
    assert np.abs(vectors @ vectors.T - np.eye(k)).max() <= 1e-12
    assert np.abs(matrix @ vectors.T - vectors.T * values).max() <= 1e-13 * size * len(matrix)


def test_whitened_rows_equal_numpy(session):
    rng = np.random.default_rng(6)
    made = rng.standard_normal((300, 24)) @ rng.standard_normal((24, 24)) * 3
    vectors = [v.tolist() for v in made] + [made[0].tolist()] * 50
    odd = [None, [], [None] + [1.0] * 23, [float("nan")] * 24, [float("inf")] + [0.0] * 23, [1e30] * 24, [1.0, 2.0]]
    rows = [(i, v, "c") for i, v in enumerate(vectors + odd)] + [(None, vectors[1], "c"), (1, vectors[1], "c")]
    got = whitened_embeddings(session.createDataFrame(rows, "vec_id long, embedding array<double>, component string")).collect()

    x = np.floor(np.array(vectors) * 64).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    values, axes = np.linalg.eigh(np.cov((fit - sums / n).T, bias=True))
    values, axes = values[::-1][:16], axes.T[::-1][:16]
    white = (x - sums / n) @ axes.T / np.sqrt(values)
    assert len(got) == (len(vectors) + 2) * 16
    assert {r.n for r in got} == {n} and max(r.identity_error for r in got) < 1e-9
    for r in got:
        at = 1 if r.vec_id is None else r.vec_id
        assert r.deviation == sum(int(d) ** 2 for d in n * x[at] - sums)
        assert abs(r.whitened) == pytest.approx(abs(white[at, r.component - 1]), abs=1e-8)
        assert r.explained == pytest.approx(values[r.component - 1] / np.trace(np.cov(fit.T, bias=True)))
    # The sign of a component is the same for all rows.
    signs = {(r.component, r.whitened * white[r.vec_id, r.component - 1] > 0) for r in got if r.vec_id is not None}
    assert len(signs) == 16


def test_nothing_to_whiten(session):
    table = lambda rows: session.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert whitened_embeddings(table([])).collect() == []
    assert whitened_embeddings(table([(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, None)])).collect() == []
    assert len(whitened_embeddings(table([(1, [1.0, 2.0]), (2, [1.0, 3.0])])).collect()) == 2
