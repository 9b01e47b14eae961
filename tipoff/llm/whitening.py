"""Whitens vectors: projects them on uncorrelated directions of equal spread.

The centred scatter of all vectors is factored by a Cholesky decomposition with
pivoting, and one-sided Jacobi rotations make the factor's columns orthogonal.
Their squared lengths are the eigenvalues and their directions the components,
accurate also for directions of little spread.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tipoff.llm.vectors import as_matrix, summed

# Columns whose cosine is below this count as orthogonal.
ORTHOGONAL = 1e-15

_SWEEPS = 60


@dataclass
class Whitening:
    """``origin + total / count`` is the mean; a component is a column of ``components``."""

    count: int
    origin: np.ndarray
    total: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    trace: float

    def apply(self, vectors: np.ndarray, components: int) -> np.ndarray:
        centred = (vectors - self.origin) - self.total / self.count
        return centred @ (self.components[:, :components] / np.sqrt(self.eigenvalues[:components]))


def pivoted_factor(scatter: np.ndarray) -> np.ndarray:
    """``g`` with ``g @ g.T == scatter`` and as many columns as the scatter has rank.

    With its rows in the order of the pivots, ``g`` is lower triangular.
    """
    rest, columns = scatter.astype(float), []
    least = np.finfo(float).eps * len(rest) * max(rest.diagonal().max(initial=0), 0)
    left = np.ones(len(rest), bool)
    while left.any():
        pivot = int(np.where(left, rest.diagonal(), -np.inf).argmax())
        if rest[pivot, pivot] <= least:
            break
        column = np.where(left, rest[:, pivot], 0) / np.sqrt(rest[pivot, pivot])
        columns.append(column)
        rest = rest - np.outer(column, column)
        left[pivot] = False
    return np.array(columns).reshape(-1, len(scatter)).T


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """The factor with its columns rotated in pairs until all are orthogonal, longest first.

    A sweep meets every pair once, in turns of pairs that share no column, so that
    each turn's rotations are one step.
    """
    g = factor.copy()
    n = g.shape[1]
    places = np.arange(n + n % 2)  # an odd column sits out where its partner is n
    for _ in range(_SWEEPS):
        worst = 0.0
        for _ in range(len(places) - 1):
            pairs = np.stack([places[:len(places) // 2], places[len(places) // 2:][::-1]])
            p, q = pairs[:, (pairs < n).all(axis=0)]
            a, b = g[:, p], g[:, q]
            aa, bb, ab = (a * a).sum(axis=0), (b * b).sum(axis=0), (a * b).sum(axis=0)
            cosine = np.abs(ab) / np.sqrt(aa * bb)
            worst = max(worst, cosine.max(initial=0))
            turn = cosine > ORTHOGONAL
            slope = np.where(turn, (bb - aa) / (2 * np.where(turn, ab, 1)), 0)
            tangent = np.where(turn, np.where(slope < 0, -1, 1) / (np.abs(slope) + np.hypot(1, slope)), 0)
            cos = 1 / np.hypot(1, tangent)
            g[:, p], g[:, q] = cos * (a - tangent * b), cos * (b + tangent * a)
            places = np.concatenate([places[:1], places[-1:], places[1:-1]])
        if worst <= ORTHOGONAL * len(g):
            break
    return g[:, np.argsort(-(g * g).sum(axis=0), kind="stable")]


def scatter(rows: DataFrame, origin: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Sum of ``vector - origin`` over all rows, and the scatter of the vectors around their mean."""
    rows = rows.select("vector")
    total = summed(rows, lambda column: (as_matrix(column) - origin).sum(axis=0), "double")
    centre = total / count

    def products(column: pa.Array) -> np.ndarray:
        centred = (as_matrix(column) - origin) - centre
        return (centred.T @ centred).ravel()

    return total, summed(rows, products, "double").reshape(len(origin), -1)


def fit_whitening(rows: DataFrame, count: int) -> Whitening | None:
    """Mean, components and eigenvalues over ``count`` usable vectors; None without any.

    Vectors are taken from ``vector``. Directions without spread have no component,
    so equal vectors have none at all. Of vectors of whole numbers, ``total`` is exact.
    """
    first = rows.select("vector").first()
    if first is None:
        return None
    origin = np.array(first["vector"])
    total, around = scatter(rows, origin, count)
    covariance = around / count
    columns = orthogonal_columns(pivoted_factor(covariance))
    eigenvalues = (columns * columns).sum(axis=0)
    return Whitening(count, origin, total, columns / np.sqrt(eigenvalues), eigenvalues, float(covariance.trace()))


def whiten(rows: DataFrame, model: Whitening, components: int) -> DataFrame:
    """The rows of ``usable_vectors`` with ``vector`` projected on the first ``components``
    components, each divided by its spread."""
    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = model.apply(as_matrix(batch.column("vector")), components) if batch.num_rows else np.zeros((0, 0))
            bounds = np.arange(batch.num_rows + 1, dtype=np.int32) * found.shape[1]
            vectors = pa.ListArray.from_arrays(pa.array(bounds), pa.array(found.ravel()))
            others = [n for n in batch.schema.names if n != "vector"]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in others), vectors], names=[*others, "vector"])

    others = [c for c in rows.columns if c != "vector"]
    return rows.select(*others, "vector").mapInArrow(project, rows.select(*others, "vector").schema)


def identity_error(whitened: DataFrame, count: int, components: int) -> float:
    """The largest entry, in size, of the whitened vectors' covariance less the identity."""
    if not components:
        return 0.0
    around = scatter(whitened, np.zeros(components), count)[1]
    return float(np.abs(around / count - np.eye(components)).max())
