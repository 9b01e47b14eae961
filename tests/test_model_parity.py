"""MLlib fold fits against small NumPy solvers of the same objectives.

The solvers live only in the tests: Newton's method for L2 logistic
regression with an unpenalised intercept, coordinate descent for the elastic
net, and least squares through a pseudo-inverse.
"""

from __future__ import annotations

import numpy as np
import pytest

from tests.conftest import data_dir
from tipoff.operators import folds as fold_ops
from tipoff.operators import models
from tipoff.operators.pairs import FEATURES
from tipoff.plans.backtest import training_rows


def logistic_newton(x: np.ndarray, y: np.ndarray, c: float) -> tuple[float, np.ndarray]:
    """Minimise 0.5 |w|^2 + c * sum(logloss) with a free intercept."""
    n, k = x.shape
    a = np.hstack([np.ones((n, 1)), x])
    beta = np.zeros(k + 1)
    penalty = np.eye(k + 1) / c
    penalty[0, 0] = 0.0
    for _ in range(100):
        p = 1.0 / (1.0 + np.exp(-a @ beta))
        grad = a.T @ (p - y) + penalty @ beta
        hess = a.T @ (a * (p * (1 - p))[:, None]) + penalty
        step = np.linalg.solve(hess, grad)
        beta -= step
        if np.max(np.abs(step)) < 1e-13:
            break
    return beta[0], beta[1:]


def elastic_net_cd(x: np.ndarray, y: np.ndarray, alpha: float, rho: float) -> tuple[float, np.ndarray]:
    """Minimise |y - Xw - b|^2 / (2n) + alpha rho |w|_1 + 0.5 alpha (1 - rho) |w|^2."""
    n, k = x.shape
    xm, ym = x.mean(axis=0), y.mean()
    xc, yc = x - xm, y - ym
    w = np.zeros(k)
    sq = (xc ** 2).sum(axis=0) / n
    for _ in range(100000):
        largest = 0.0
        for j in range(k):
            r = yc - xc @ w + xc[:, j] * w[j]
            z = xc[:, j] @ r / n
            new = np.sign(z) * max(abs(z) - alpha * rho, 0.0) / (sq[j] + alpha * (1 - rho))
            largest = max(largest, abs(new - w[j]))
            w[j] = new
        if largest < 1e-14:
            break
    return ym - xm @ w, w


@pytest.fixture(scope="module")
def fold_data(spark):
    rows = training_rows(spark, data_dir("sf0.01"))
    folds = fold_ops.compute_folds(rows)
    data = []
    for fold in folds[-2:]:
        train = fold_ops.scale_rows(fold_ops.train_rows(rows, fold), fold).toPandas()
        val = fold_ops.scale_rows(fold_ops.validation_rows(rows, fold), fold).toPandas()
        data.append((fold, train, val))
    return rows, data


def _predict(model: models.FoldModel, frame) -> np.ndarray:
    z = model.intercept + frame[list(model.features)].to_numpy(float) @ np.array(model.coefficients)
    return 1.0 / (1.0 + np.exp(-z)) if model.kind == models.LOGISTIC else z


def test_logistic_matches_newton(fold_data):
    rows, data = fold_data
    for fold, train, val in data:
        fitted = models.fit_logistic(rows, fold, FEATURES, 1.0)
        b, w = logistic_newton(train[list(FEATURES)].to_numpy(float), train["win_a"].to_numpy(float), 1.0)
        expected = 1.0 / (1.0 + np.exp(-(b + val[list(FEATURES)].to_numpy(float) @ w)))
        assert np.max(np.abs(_predict(fitted, val) - expected)) < 1e-5
        assert np.max(np.abs(np.array(fitted.coefficients) - w)) < 1e-3


def test_elastic_net_matches_coordinate_descent(fold_data):
    rows, data = fold_data
    for fold, train, val in data:
        fitted = models.fit_elastic_net(rows, fold, FEATURES, 1.0, 0.5)
        b, w = elastic_net_cd(train[list(FEATURES)].to_numpy(float),
                              train["score_diff"].to_numpy(float), 1.0, 0.5)
        expected = b + val[list(FEATURES)].to_numpy(float) @ w
        assert np.max(np.abs(_predict(fitted, val) - expected)) < 1e-3


def test_least_squares_predictions_match(fold_data):
    rows, data = fold_data
    for fold, train, val in data:
        fitted = models.fit_least_squares(rows, fold, FEATURES)
        x = np.hstack([np.ones((len(train), 1)), train[list(FEATURES)].to_numpy(float)])
        beta = np.linalg.pinv(x) @ train["score_diff"].to_numpy(float)
        xv = np.hstack([np.ones((len(val), 1)), val[list(FEATURES)].to_numpy(float)])
        assert np.max(np.abs(_predict(fitted, val) - xv @ beta)) < 1e-3
