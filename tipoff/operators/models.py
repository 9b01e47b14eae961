"""Per-fold model fits with MLlib, and their predictions as column expressions.

Fits run as distributed MLlib jobs on the fold's training rows. The fitted
weights (a few numbers per fold) come back to the driver, and predictions are
then written as plain column expressions over the scaled features, so that
scoring the validation rows or every pair to forecast is a single projection
inside whole-stage code generation, with no join and no shuffle.

Penalties follow the conventions of the usual single-machine estimators and
are converted to MLlib's parameterisation here:

* logistic: minimise ``0.5 * |w|^2 + C * sum(logloss)`` with an unpenalised
  intercept. MLlib minimises ``mean(logloss) + 0.5 * regParam * |w|^2``, so
  ``regParam = 1 / (C * n)`` with ``standardization=False``.
* elastic net: minimise ``|y - Xw - b|^2 / (2n) + alpha * rho * |w|_1
  + 0.5 * alpha * (1 - rho) * |w|^2``. MLlib's normal-equation solver
  standardises the label internally, which divides the L2 part by the label's
  population standard deviation ``sigma``; so ``regParam = alpha * rho +
  alpha * (1 - rho) * sigma`` and ``elasticNetParam = alpha * rho / regParam``.
* least squares: no penalty. With linearly dependent features the weights are
  not unique but the predictions are; the solver falls back from Cholesky to
  a quasi-Newton method on the normal equations.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tipoff.functions import sigmoid
from tipoff.operators.folds import Fold, scale_rows, scaled, train_rows

LOGISTIC = "logistic"
LINEAR = "linear"

# Rows per partition of a fit's input. Each optimiser step is one pass over the
# cached rows; a few wide partitions avoid paying per-task overhead on small
# folds while large folds still spread over many tasks.
ROWS_PER_FIT_PARTITION = 1_000_000

# Model fits of one query that run at the same time.
FITS_AT_ONCE = 8


@dataclass(frozen=True)
class FoldModel:
    """A fitted fold model: weights on the fold-scaled features plus intercept."""

    fold: Fold
    kind: str
    features: tuple[str, ...]
    intercept: float
    coefficients: tuple[float, ...]

    def margin(self) -> Column:
        """Linear predictor on the raw feature columns, scaled with the fold's ranges."""
        expr = F.lit(self.intercept)
        for name, w in zip(self.features, self.coefficients):
            expr = expr + F.lit(w) * scaled(name, self.fold.ranges[name])
        return expr

    def prediction(self) -> Column:
        """Probability that A wins (logistic) or predicted margin (linear)."""
        return sigmoid(self.margin()) if self.kind == LOGISTIC else self.margin()


def _assembled(rows: DataFrame, features: tuple[str, ...], label: str, n_rows: int) -> DataFrame:
    """Feature vectors and label, in about one partition per million rows."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="features",
                                handleInvalid="error")
    out = assembler.transform(rows).select("features", F.col(label).cast("double").alias("label"))
    wanted = max(1, -(-n_rows // ROWS_PER_FIT_PARTITION))
    if out.rdd.getNumPartitions() > wanted:
        out = out.coalesce(wanted)
    return out


def fit_logistic(rows: DataFrame, fold: Fold, features: tuple[str, ...], c: float = 1.0,
                 label: str = "win_a") -> FoldModel:
    """L2 logistic regression with inverse penalty strength ``c`` on the fold's training rows."""
    train = _assembled(scale_rows(train_rows(rows, fold), fold, features), features, label,
                       fold.n_train)
    est = LogisticRegression(
        featuresCol="features", labelCol="label", family="binomial", fitIntercept=True,
        regParam=1.0 / (c * fold.n_train), elasticNetParam=0.0, standardization=False,
        tol=1e-10, maxIter=500,
    )
    model = est.fit(train)
    return FoldModel(fold, LOGISTIC, tuple(features), float(model.intercept),
                     tuple(float(w) for w in model.coefficients))


def fit_elastic_net(rows: DataFrame, fold: Fold, features: tuple[str, ...], alpha: float = 1.0,
                    l1_ratio: float = 0.5, label: str = "score_diff") -> FoldModel:
    """Elastic-net regression of the margin (``alpha``, ``l1_ratio``) on the fold's training rows."""
    train = _assembled(scale_rows(train_rows(rows, fold), fold, features), features, label,
                       fold.n_train)
    reg = alpha * l1_ratio + alpha * (1.0 - l1_ratio) * fold.label_std
    mix = alpha * l1_ratio / reg if reg > 0 else 0.0
    est = LinearRegression(
        featuresCol="features", labelCol="label", fitIntercept=True, solver="normal",
        regParam=reg, elasticNetParam=mix, standardization=False, tol=1e-12, maxIter=1000,
    )
    model = est.fit(train)
    return FoldModel(fold, LINEAR, tuple(features), float(model.intercept),
                     tuple(float(w) for w in model.coefficients))


def fit_least_squares(rows: DataFrame, fold: Fold, features: tuple[str, ...],
                      label: str = "score_diff") -> FoldModel:
    """Unpenalised least squares of the margin on the fold's training rows."""
    train = _assembled(scale_rows(train_rows(rows, fold), fold, features), features, label,
                       fold.n_train)
    est = LinearRegression(
        featuresCol="features", labelCol="label", fitIntercept=True, solver="normal",
        regParam=0.0, elasticNetParam=0.0, standardization=False, tol=1e-12, maxIter=1000,
    )
    model = est.fit(train)
    return FoldModel(fold, LINEAR, tuple(features), float(model.intercept),
                     tuple(float(w) for w in model.coefficients))


def fit_folds(fit, folds: list[Fold], parallelism: int = FITS_AT_ONCE,
              pool: ThreadPoolExecutor | None = None) -> list[FoldModel]:
    """Fit one model per fold, up to ``parallelism`` fits at a time.

    Each fit is its own set of distributed Spark jobs; running a few at once
    keeps the cluster busy while one fit's driver-side optimiser steps. The
    largest folds (the latest seasons, which train on all earlier ones) are
    started first so that they do not finish last. Models come back in fold
    order. Several calls that run at once share a ``pool``, so that together
    they keep no more fits, each with its cached rows, than one call would.
    """
    if pool is None:
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as own:
            return fit_folds(fit, folds, pool=own)
    order = sorted(range(len(folds)), key=lambda i: -folds[i].n_train)
    futures = {i: pool.submit(fit, folds[i]) for i in order}
    return [futures[i].result() for i in range(len(folds))]


def by_season(models: list[FoldModel], season_col: str = "season") -> Column:
    """Each row's prediction from the model whose fold is the row's season (null elsewhere)."""
    expr = None
    for m in models:
        cond = F.col(season_col) == m.fold.season
        expr = F.when(cond, m.prediction()) if expr is None else expr.when(cond, m.prediction())
    return expr


def coefficient_table(models: list[FoldModel], spark) -> DataFrame:
    """One row per (fold_season, feature) plus one per fold named 'intercept'."""
    data = []
    for m in models:
        data += [(m.fold.season, name, float(w)) for name, w in zip(m.features, m.coefficients)]
        data.append((m.fold.season, "intercept", m.intercept))
    return spark.createDataFrame(data, "fold_season int, feature string, coefficient double")
