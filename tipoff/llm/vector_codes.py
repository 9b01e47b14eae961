"""Compresses vectors to one byte-sized code per part, by codebooks learnt from all of them.

Vectors lie on a grid of whole numbers and are cut into equal parts. Each part's
nearest codebook entry is found by a tree of the entries: split points know how
near and how far the entries of every branch lie, which rules out whole branches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipoff.llm.vectors import as_matrix, on_grid, summed

# Split points of a branch, and entries below which a branch isn't split again.
SPLITS = 6

# Distances are held a little too near or too far, so that rounding never rules out an entry.
_SLACK = 1e-9


@dataclass
class _Branch:
    """Entries ``splits`` with a branch each, and the range of distances from every
    split point (row) to the entries of every branch (column)."""

    splits: np.ndarray
    branches: list[_Branch | None]
    nearest: np.ndarray
    farthest: np.ndarray


def squared_distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact, as all are whole numbers."""
    return ((parts[:, None, :] - entries[None, :, :]) ** 2).sum(axis=2)


def entry_tree(book: np.ndarray, members: np.ndarray | None = None) -> _Branch | None:
    """A tree over the codebook's entries, or over some of them."""
    members = np.arange(len(book)) if members is None else members
    if not len(members):
        return None
    between = squared_distances(book[members], book[members])
    chosen = [0]  # each further split point is the entry farthest from those before it
    while len(chosen) < min(SPLITS, len(members)):
        gap = between[chosen].min(axis=0)
        gap[chosen] = -1
        chosen.append(int(gap.argmax()))
    owner = between[chosen].argmin(axis=0)
    owner[chosen] = np.arange(len(chosen))
    distance = np.sqrt(between[chosen].astype(float))
    groups = [np.flatnonzero(owner == i) for i in range(len(chosen))]
    return _Branch(
        members[chosen],
        [entry_tree(book, members[np.setdiff1d(g, chosen)]) for g in groups],
        np.array([distance[:, g].min(axis=1) for g in groups]).T * (1 - _SLACK),
        np.array([distance[:, g].max(axis=1) for g in groups]).T * (1 + _SLACK))


def nearest_entries(parts: np.ndarray, book: np.ndarray, tree: _Branch) -> tuple[np.ndarray, np.ndarray]:
    """Index of each part's nearest entry, the lowest of equally near ones, and the squared distance."""
    best = np.full(len(parts), np.iinfo(np.int64).max)
    index = np.full(len(parts), len(book))

    def search(branch: _Branch, rows: np.ndarray) -> None:
        found = squared_distances(parts[rows], book[branch.splits])
        for i, entry in enumerate(branch.splits):
            # whole numbers decide, equal distances too
            better = (found[:, i] < best[rows]) | (found[:, i] == best[rows]) & (entry < index[rows])
            best[rows[better]], index[rows[better]] = found[better, i], entry
        away = np.sqrt(found.astype(float))
        for i, below in enumerate(branch.branches):
            if below is None:
                continue
            # the triangle inequality, from every split point; only what lies strictly beyond the best so far is left out
            least = np.maximum(branch.nearest[:, i] - away * (1 + _SLACK),
                               away * (1 - _SLACK) - branch.farthest[:, i]).max(axis=1)
            near = least <= np.sqrt(best[rows].astype(float)) * (1 + _SLACK)
            if near.any():
                search(below, rows[near])

    search(tree, np.arange(len(parts)))
    return index, best


class Codebooks:
    """One book of entries per part; ``books`` has the shape (parts, entries, length of a part)."""

    def __init__(self, books: np.ndarray):
        self.books = books
        self._trees = [entry_tree(book) for book in books]

    def encode(self, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per vector of the grid, its parts' entries and their squared distances."""
        parts = cells.reshape(len(cells), len(self.books), -1)
        found = [nearest_entries(parts[:, i], book, tree) for i, (book, tree) in enumerate(zip(self.books, self._trees))]
        return np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)


def fit_codebooks(rows: DataFrame, order_col: str, length: int, parts: int = 16, entries: int = 64,
                  rounds: int = 2, steps: int = 256) -> Codebooks | None:
    """Codebooks that start as the parts of the first vectors by ``row.<order_col>`` and
    move to the mean of the parts nearest to them, rounded down, once a round.

    ``rows`` are those of ``usable_vectors`` and ``length`` is their vectors' length, a
    multiple of ``parts``. An entry that is nearest to no part stays as it is. With
    fewer vectors than ``entries`` the books are shorter; without any there are none.
    """
    if length % parts:
        raise ValueError(f"vectors of {length} entries can't be cut into {parts} equal parts")
    first = rows.orderBy(F.col("row").getField(order_col).asc_nulls_last(), "vector").limit(entries).collect()
    if not first:
        return None
    start = on_grid(np.array([r["vector"] for r in first]), steps)
    books = Codebooks(start.reshape(len(start), parts, -1).transpose(1, 0, 2))
    for _ in range(rounds):
        size = books.books.shape

        def gather(column: pa.Array, books: Codebooks = books, size: tuple = size) -> np.ndarray:
            cells = on_grid(as_matrix(column), steps)
            places = (books.encode(cells)[0] + np.arange(size[0]) * size[1]).ravel()
            found = np.zeros((size[0] * size[1], size[2] + 1), np.int64)
            np.add.at(found[:, 1:], places, cells.reshape(-1, size[2]))
            found[:, 0] = np.bincount(places, minlength=len(found))
            return found.ravel()

        found = summed(rows.select("vector"), gather, "long").reshape(size[0], size[1], -1)
        counts = found[:, :, :1]
        books = Codebooks(np.where(counts > 0, found[:, :, 1:] // np.maximum(counts, 1), books.books))
    return books


def encode_vectors(rows: DataFrame, books: Codebooks, steps: int = 256) -> DataFrame:
    """``row``, ``codes`` (an entry's index per part) and ``error``, the squared distance
    on the grid between the vector and what its codes stand for."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                codes, errors = books.encode(on_grid(as_matrix(batch.column("vector")), steps))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row"), pa.array(list(codes.astype(np.int32)), pa.list_(pa.int32())),
                     pa.array(errors.sum(axis=1))], names=["row", "codes", "error"])

    kinds = rows.select("row", F.array().cast("array<int>").alias("codes"), F.lit(0).cast("long").alias("error")).schema
    return rows.select("row", "vector").mapInArrow(encode, kinds)
