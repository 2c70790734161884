"""Moment-matrix least squares against NumPy on small data the test builds."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from halyard.operators.linear import (
    _lasso_active_set, backward_aic, cell_regression, elastic_net, information_criteria, moments, ols, ridge,
    sse_from_moments,
)


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.default_rng(7)
    n = 400
    x1 = rng.normal(size=n)
    x2 = rng.normal(size=n) * 3 + 10
    x3 = 2 * x1 - x2          # aliased with x1 and x2
    y = 1.5 + 2.0 * x1 - 0.5 * x2 + rng.normal(scale=0.1, size=n)
    rows = [tuple(map(float, r)) for r in zip(x1, x2, x3, y)]
    rows.append((None, 1.0, 1.0, 1.0))   # an incomplete row, dropped below
    df = spark.createDataFrame(rows, "x1 double, x2 double, x3 double, y double").dropna()
    return df, np.column_stack([x1, x2, x3]), y


def test_ols_matches_numpy_and_drops_aliased(planted):
    df, x, y = planted
    m = moments(df, {c: F.col(c) for c in ["x1", "x2", "x3", "y"]})
    fit = ols(m, ["x1", "x2", "x3"], "y")
    assert fit.features == ["x1", "x2"] and fit.dropped == ["x3"]
    design = np.column_stack([np.ones(len(y)), x[:, :2]])
    coef, *_ = np.linalg.lstsq(design, y, rcond=None)
    assert np.allclose([fit.intercept, *fit.coef], coef, rtol=1e-8, atol=1e-8)
    rss = float(((y - design @ coef) ** 2).sum())
    assert np.isclose(fit.rss, rss, rtol=1e-6)
    aic, bic = information_criteria(fit)
    n = len(y)
    assert np.isclose(aic, n * np.log(2 * np.pi * rss / n) + n + 2 * 4, rtol=1e-9)
    assert np.isclose(bic, n * np.log(2 * np.pi * rss / n) + n + np.log(n) * 4, rtol=1e-9)


def test_ridge_and_sse_from_moments(planted):
    df, x, y = planted
    m = moments(df, {c: F.col(c) for c in ["x1", "x2", "y"]})
    fit = ridge(m, ["x1", "x2"], "y", alpha=5.0)
    xs = (x[:, :2] - x[:, :2].mean(0)) / x[:, :2].std(0)
    w = np.linalg.solve(xs.T @ xs + 5.0 * np.eye(2), xs.T @ (y - y.mean()))
    assert np.allclose(fit.coef, w / x[:, :2].std(0), rtol=1e-8)
    pred = fit.intercept + x[:, :2] @ fit.coef
    assert np.isclose(sse_from_moments(m, fit, "y"), ((y - pred) ** 2).sum(), rtol=1e-8)


def test_lasso_active_set_is_optimal():
    rng = np.random.default_rng(0)
    for _ in range(50):
        k = int(rng.integers(1, 8))
        x = rng.normal(size=(60, k))
        a, b = x.T @ x / 60, x.T @ rng.normal(size=60) / 60
        l1 = float(10 ** rng.uniform(-4, 0))
        w = _lasso_active_set(a, b, l1, 0.0)
        g = b - a @ w
        # Optimality: |g_j| <= l1 off the support, g_j = l1 * sign(w_j) on it.
        assert np.all(np.abs(g) <= l1 + 1e-9)
        on = w != 0
        assert np.allclose(g[on], l1 * np.sign(w[on]), atol=1e-9)


def test_lasso_zero_penalty_is_ols(planted):
    df, x, y = planted
    m = moments(df, {c: F.col(c) for c in ["x1", "x2", "y"]})
    a = ols(m, ["x1", "x2"], "y")
    b = elastic_net(m, ["x1", "x2"], "y", alpha=0.0)
    assert np.allclose(a.coef, b.coef, rtol=1e-9)


def test_cell_regression_one_factor_is_between_share():
    # Two levels: r2 is the between-group share of the total sum of squares.
    cells = [(("a",), 2, 3.0, 5.0), (("b",), 2, 7.0, 25.0)]   # values 1,2 and 3,4
    n, p, r2, adj = cell_regression(cells, 1)
    assert (n, p) == (4, 1)
    assert np.isclose(r2, 4.0 / 5.0)


def test_numpy_moments_equal_aggregate_moments(spark, monkeypatch):
    from halyard.operators import linear
    rng = np.random.default_rng(11)
    rows = [(int(g), *map(float, rng.normal(size=4))) for g in rng.integers(0, 3, size=300)]
    rows.append((None, 1.0, 2.0, None, 4.0))   # a null group and a null value
    df = spark.createDataFrame(rows, "g int, a double, b double, c double, d double")
    cols = {c: F.col(c) for c in "abcd"}
    want = moments(df, cols, by=F.col("g"))
    monkeypatch.setattr(linear, "JVM_MOMENT_COLUMNS", 0)
    got = moments(df, cols, by=F.col("g"))
    assert set(got) == set(want) == {0, 1, 2, None}
    for g in want:
        assert got[g].n == want[g].n
        np.testing.assert_allclose(got[g].s1, want[g].s1, rtol=1e-9, atol=1e-9)
        np.testing.assert_allclose(got[g].s2, want[g].s2, rtol=1e-9, atol=1e-9)
    whole = moments(df, cols)
    assert whole.n == 301


def test_backward_aic_matches_fits_from_the_rows(spark):
    """Eleven predictors, some without effect; one repeats another in the second run."""
    rng = np.random.default_rng(3)
    x = rng.normal(size=(400, 11))
    y = x @ np.array([2, 0, 1, 0, 0.2, 0, 0.1, 0, 0, 0.05, 0]) + rng.normal(size=400)
    for aliased in (False, True):
        if aliased:
            x[:, 7] = 3 * x[:, 2]
        names = [f"x{i}" for i in range(11)]
        df = spark.createDataFrame(pd.DataFrame(np.column_stack([x, y]), columns=[*names, "y"]))

        def aic(left):
            design = np.column_stack([np.ones(400), *[x[:, names.index(f)] for f in left]])
            rss = ((y - design @ np.linalg.lstsq(design, y, rcond=None)[0]) ** 2).sum()
            return 400 * np.log(2 * np.pi * rss / 400) + 400 + 2 * (np.linalg.matrix_rank(design) + 1)

        left, want = list(names), [(0, None, aic(names), 11)]
        while left:
            after = {f: aic([g for g in left if g != f]) for f in left}
            best = min(after, key=after.get)
            if after[best] >= want[-1][2] - 1e-7:
                break
            left.remove(best)
            want.append((len(want), best, after[best], len(left)))
        got = backward_aic(moments(df, {c: F.col(c) for c in df.columns}), names, "y")
        assert [g[:2] + g[3:] for g in got] == [w[:2] + w[3:] for w in want]
        assert [g[2] for g in got] == pytest.approx([w[2] for w in want])
