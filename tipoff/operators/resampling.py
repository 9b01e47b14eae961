"""Intervals for mean values by drawing the rows anew, with replacement."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DRAWS = 10_000

# Rows that one task draws from, and draws of rows that it holds at a time.
CELL_ROWS = 200_000
_HELD = 4_000_000


def drawn_means(rows: DataFrame, group_col: str, value_col: str, key_cols: list[str], draws: int = DRAWS,
                seed: int = 5) -> DataFrame:
    """Per group and ``draw``, the ``mean`` of as many of the group's rows as it has, drawn with replacement.

    Rows lie in cells of bounded size by a hash of ``key_cols``. How many rows a
    draw takes from each cell is itself drawn, by the cells' sizes, so that all
    cells together make one draw from the whole group.
    """
    spark = rows.sparkSession
    sizes = {r[0]: r[1] for r in rows.groupBy(group_col).count().collect()}
    most = max(sizes.values(), default=0)
    cell = F.pmod(F.xxhash64(*key_cols), F.lit(-(-most // CELL_ROWS) or 1)).cast("int")
    dealt = rows.select(F.col(group_col).alias("group"), cell.alias("cell"), F.col(value_col).cast("double").alias("value"))
    cells: dict = {}
    for r in dealt.groupBy("group", "cell").count().orderBy("group", "cell").collect():
        cells.setdefault(r["group"], []).append((r["cell"], r["count"]))
    rng = np.random.default_rng(seed)
    taken = {}
    for group, own in cells.items():
        shares = np.array([n for _, n in own]) / sizes[group]
        counts = rng.multinomial(sizes[group], shares, draws)
        taken |= {(group, number): counts[:, i] for i, (number, _) in enumerate(own)}
    shared = spark.sparkContext.broadcast(taken)

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group, number, values in zip(*(c.to_pylist() for c in batch.columns)):
                # sorted, so that a repeated task draws the same
                values, counts = np.sort(np.array(values)), shared.value[group, number]
                rng = np.random.default_rng([seed, group, number])
                at_once = max(1, _HELD // max(1, int(counts.max())))
                sums = []
                for start in range(0, draws, at_once):
                    some = counts[start:start + at_once]
                    # with a zero at the end, so that every draw starts at a value
                    picked = np.append(values[rng.integers(0, len(values), int(some.sum()))], 0.0)
                    sums.append(np.where(some > 0, np.add.reduceat(picked, np.cumsum(some) - some), 0.0))
                yield pa.RecordBatch.from_pydict({"group": pa.repeat(pa.scalar(group, pa.int32()), draws),
                                                  "draw": pa.array(range(draws), pa.int32()),
                                                  "total": pa.array(np.concatenate(sums))})

    totals = (dealt.groupBy("group", "cell").agg(F.collect_list("value").alias("values"))
              .mapInArrow(draw, "group int, draw int, total double").groupBy("group", "draw").agg(F.sum("total").alias("total")))
    count = F.create_map(*(F.lit(x) for item in sizes.items() for x in item)) if sizes else F.create_map()
    return totals.select(F.col("group").alias(group_col), "draw", (F.col("total") / count[F.col("group")]).alias("mean"))
