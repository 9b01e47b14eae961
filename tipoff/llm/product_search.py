"""Exact search for the largest inner products by Fagin's threshold algorithm.

Rows are compared in blocks of bounded size. A block holds one sorted list per
dimension; queries read the lists from the end that favours them, score in full
what they meet, and stop once nothing further down can reach their k-th best.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tipoff.llm.vectors import EXACT, as_matrix, on_grid, usable_vectors

# Rows and queries that one task compares.
BLOCK_ROWS, BLOCK_QUERIES = 8192, 2048

# Queries that read the lists together, and how deep they go at first.
TOGETHER, FIRST_DEPTH = 64, 16


def _exact(queries: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both as doubles where these give exact products, which is much faster, else as whole numbers."""
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(rows).max(initial=0)) * rows.shape[1]
    if largest >= 2 ** 62:
        raise ValueError("inner products of these vectors don't fit in 64 bits")
    return (queries.astype(float), rows.astype(float)) if largest < EXACT else (queries, rows)


class _Best:
    """The best ``k`` rows of one query so far, by score and then by smaller id."""

    def __init__(self, k: int, own: int):
        self.k, self.own = k, own
        self.scores, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        if len(scores) > self.k + 1:  # one of them may be the query itself
            at = np.flatnonzero(scores >= np.partition(scores, -self.k - 1)[-self.k - 1])
            scores, ids = scores[at], ids[at]
        others = ids != self.own
        scores = np.concatenate([self.scores, scores[others].astype(np.int64)])
        ids = np.concatenate([self.ids, ids[others]])
        first = np.lexsort((ids, -scores))[:self.k]
        self.scores, self.ids = scores[first], ids[first]

    def settled(self, bound: float) -> bool:
        """Whether rows that score ``bound`` at most can't enter; an equal score might, by its id."""
        return len(self.scores) == self.k and bound < self.scores[-1]


def largest_products(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray,
                     k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per query, ids and scores of the ``k`` rows with the largest inner products.

    A row with the query's own id is left out. All vectors hold whole numbers.
    """
    queries, rows = _exact(queries, rows)
    best = [_Best(k, own) for own in query_ids]
    if len(rows):
        order = np.argsort(rows, axis=0)
        lists = np.take_along_axis(rows, order, axis=0)
        for start in range(0, len(queries), TOGETHER):
            _read_lists(queries[start:start + TOGETHER], best[start:start + TOGETHER], rows, row_ids, order, lists)
    return [(b.ids, b.scores) for b in best]


def _read_lists(queries: np.ndarray, best: list[_Best], rows: np.ndarray, row_ids: np.ndarray,
                order: np.ndarray, lists: np.ndarray) -> None:
    seen = np.zeros(len(rows), bool)
    reading, done, depth = np.arange(len(queries)), 0, FIRST_DEPTH
    while len(reading):
        depth = min(depth, len(rows))
        asked = queries[reading]
        # sorted access: the next entries of each list, from its high end for positive and its low end for negative weights
        met = np.zeros(len(rows), bool)
        met[order[len(rows) - depth:len(rows) - done, (asked > 0).any(axis=0)]] = True
        met[order[done:depth, (asked < 0).any(axis=0)]] = True
        new = np.arange(len(rows)) if depth == len(rows) else np.flatnonzero(met)
        new = new[~seen[new]]
        seen[new] = True
        # random access: whole vectors of the rows met, for all queries that still read
        for i, scores in zip(reading, asked @ rows[new].T):
            best[i].add(scores, row_ids[new])
        if depth == len(rows) or seen.all():
            return
        bounds = np.where(asked > 0, asked * lists[-depth], asked * lists[depth - 1]).sum(axis=1)
        reading = reading[[not best[i].settled(bound) for i, bound in zip(reading, bounds)]]
        done, depth = depth, depth * 4


def search_products(rows: DataFrame, is_query: Column, k: int = 5, steps: int = 256, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """``query``, ``rank`` (from 1), ``id`` and ``score`` of each query's ``k`` best rows.

    Queries are the rows for which ``is_query`` holds, an expression over the rows'
    other columns. Vectors are rounded down to a grid of ``steps`` a unit, and the
    score is the inner product there, a whole number; of equal scores the smaller
    id is first. A query doesn't find rows of its own id, and has fewer results
    where there are fewer rows. Rows with a null id, or a vector that
    ``usable_vectors`` leaves out, take no part. Of repeated rows each is found.
    """
    marked = rows.select(F.col(id_col).cast("long").alias("id"), F.coalesce(is_query, F.lit(False)).alias("asks"),
                         F.col(vector_col).alias("vector")).where("id is not null")
    usable, count, _ = usable_vectors(marked, "vector")
    found = usable.select("row.id", "row.asks", F.col("vector").cast("array<double>").alias("vector"))
    asking = found.where("asks")
    blocks = -(-count // BLOCK_ROWS) or 1
    query_blocks = -(-asking.count() // BLOCK_QUERIES) or 1

    def dealt(number: int) -> Column:
        return F.pmod(F.xxhash64("id", "vector"), F.lit(number)).cast("int")

    def every(number: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(number - 1)))

    def compare(queries: pa.Table, block: pa.Table) -> pa.Table:
        if not len(queries) or not len(block):
            return pa.table({"query": pa.array([], pa.int64()), "id": pa.array([], pa.int64()),
                             "score": pa.array([], pa.int64())})
        vectors = [on_grid(as_matrix(t["vector"].combine_chunks()), steps) for t in (queries, block)]
        ids = [t["id"].to_numpy() for t in (queries, block)]
        best = largest_products(vectors[0], ids[0], vectors[1], ids[1], k)
        return pa.table({"query": np.repeat(ids[0], [len(b[0]) for b in best]),
                         "id": np.concatenate([b[0] for b in best]), "score": np.concatenate([b[1] for b in best])})

    # every block of queries meets every block of rows, each pair in a task of its own
    pairs = (asking.select(dealt(query_blocks).alias("part"), every(blocks).alias("block"), "id", "vector")
             .groupBy("part", "block")
             .cogroup(found.select(every(query_blocks).alias("part"), dealt(blocks).alias("block"), "id", "vector")
                      .groupBy("part", "block"))
             .applyInArrow(compare, "query long, id long, score long"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query", "rank", "id", "score")
