"""What the operators on vectors share: usable rows, arrays of a batch, and sums over all tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Whole numbers up to this size are exact as doubles.
EXACT = 2 ** 53


def usable_vectors(rows: DataFrame, vector_col: str) -> tuple[DataFrame, int, int]:
    """Rows as ``row`` (their other columns) and ``vector``, how many there are, and the vectors' length.

    A vector that is null or empty, or holds a null or non-finite entry, leaves its
    row out, and so does one shorter than the longest that is left.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    others = [F.col(f"`{c}`") for c in rows.columns if c != vector_col]
    found = rows.select(F.struct(*others).alias("row"), F.col(f"`{vector_col}`").cast("array<double>").alias("vector")
                        ).where("size(vector) > 0").where(finite)
    sizes = {r["size"]: r["count"] for r in found.groupBy(F.size("vector").alias("size")).count().collect()}
    length = max(sizes, default=0)
    return found.where(F.size("vector") == length), sizes.get(length, 0), length


def as_matrix(column: pa.Array) -> np.ndarray:
    """A batch's vectors, all of one length, as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def on_grid(vectors: np.ndarray, steps: int) -> np.ndarray:
    """Each entry as the whole number of steps of ``1 / steps`` below it."""
    cells = np.floor(vectors * steps)
    if cells.size and np.abs(cells).max() >= EXACT:
        raise ValueError(f"a vector's entry is too large for a grid of {steps} steps")
    return cells.astype(np.int64)


def summed(rows: DataFrame, measure: Callable[[pa.Array], np.ndarray], kind: str) -> np.ndarray:
    """The sum of what ``measure`` makes of each batch of the only column: an array of one fixed length.

    ``kind`` is long or double. Each task adds up its own batches, and Spark adds
    the tasks' arrays entry by entry, so only one array reaches the driver.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = measure(batch.column(0))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["at", "value"])

    parts = rows.mapInArrow(add, f"at long, value {kind}")
    found = parts.groupBy("at").agg(F.sum("value").alias("value")).collect()
    return np.array([r["value"] for r in sorted(found, key=lambda r: r["at"])])
