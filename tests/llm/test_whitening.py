"""Whitened embeddings against a dense eigenvalue solver."""

from __future__ import annotations

import numpy as np
import pytest

from equisample.llm.whitening import bidiagonalise, whiten


def table(spark, rows, kind="long"):
    return spark.createDataFrame(rows, f"vec_id long, embedding array<{kind}>, component int")


def check(found, x, count):
    """``found`` holds the whitened rows of ``x``, whose ids are their row numbers, in ``count`` components."""
    n, centred = len(x), x - x.mean(axis=0)
    e, u = np.linalg.eigh(centred.T @ centred / n)
    e, u = e[::-1][:count], u[:, ::-1][:, :count]
    assert len(found) == n * count and set(found.n) == {n}
    found = found.sort_values(["vec_id", "component"])
    assert found.component.tolist() == list(range(1, count + 1)) * n
    z, want = found.whitened.to_numpy().reshape(n, count), centred @ u / np.sqrt(e)
    assert np.allclose(z * np.sign((z * want).sum(axis=0)), want, atol=1e-8)
    assert np.allclose(found.explained.to_numpy()[:count], e / np.square(centred).sum() * n)
    assert np.allclose(found.deviation.to_numpy()[::count], np.square(n * centred).sum(axis=1))
    assert found.identity_error.max() < 1e-8


def test_whole_numbers_far_from_zero(spark):
    x = np.random.default_rng(1).integers(-30, 30, (200, 6)) * np.arange(1, 7) + 1_000_000
    found = whiten(table(spark, [(i, v, 1) for i, v in enumerate(x.tolist())]), 4).toPandas()
    check(found, x, 4)
    exact = [sum((200 * int(c) - int(s)) ** 2 for c, s in zip(v, x.sum(axis=0))) for v in x]
    assert found.sort_values(["vec_id", "component"]).deviation.tolist()[::4] == exact


def test_odd_rows_and_flat_directions(spark):
    """Unusable vectors take no part, and directions without deviation have no component."""
    x = np.random.default_rng(2).standard_normal((50, 3)) * [3, 2, 1]
    x = np.column_stack((x, np.ones(50), x[:, 0] + x[:, 1]))
    odd = [None, [], [1.0], [1.0, None, 1.0, 1.0, 1.0], [float("nan")] * 5, [1.0, 1.0, float("inf"), 1.0, 1.0]]
    rows = [(i, v, 1) for i, v in enumerate(x.tolist())] + [(99, v, None) for v in odd]
    check(whiten(table(spark, rows, "double")).toPandas(), x, 3)


@pytest.mark.parametrize("rows", [[], [None, [None]], [[1, 2]], [[1, 2]] * 3])
def test_nothing_to_whiten(spark, rows):
    assert whiten(table(spark, [(i, v, 1) for i, v in enumerate(rows)])).count() == 0


def test_repeated_rows(spark):
    found = whiten(table(spark, [(1, [1, 0], 1), (1, [1, 0], 1), (None, [-1, 0], 1)])).toPandas()
    assert len(found) == 3 and found.vec_id.isna().sum() == 1 and found.deviation.max() == 16


def test_deviation_beyond_a_long_is_null(spark):
    found = whiten(table(spark, [(1, [3_000_000_000], 1), (2, [-3_000_000_000], 1)])).toPandas()
    assert found.deviation.isna().all() and np.allclose(np.abs(found.whitened), 1)


@pytest.mark.parametrize("values", [[5.0, 5.0, 5.0, 1.0], [3.0, 0.0, 0.0, 0.0], [1e3, 1.0, 1e-3, 1e-4]])
def test_repeated_and_zero_singular_values(values):
    rng = np.random.default_rng(3)
    u, v = (np.linalg.qr(rng.standard_normal((n, 4)))[0] for n in (30, 4))
    x = u * values @ v.T
    found, right = bidiagonalise(lambda w: np.append(x.T @ (x @ w), np.square(x @ w).sum()), 4, np.linalg.norm(x))
    assert np.allclose(found, values, atol=1e-9) and np.allclose(right.T @ right, np.eye(4), atol=1e-12)
    assert np.allclose(np.linalg.norm(x @ right, axis=0), values, atol=1e-9)
