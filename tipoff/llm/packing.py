"""Packs documents into training sequences of several permitted lengths."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipoff.llm.tokens import TokenCounter

CAPACITIES = (512, 1024, 2048, 4096)

# What a sequence costs besides its tokens, in tokens.
SEQUENCE_COST = 32

# Tokens that one task packs together: enough for full sequences, and little memory.
GROUP_TOKENS = 8_000_000


def best_fit(sizes: Sequence[int], capacities: Sequence[int] = CAPACITIES,
             sequence_cost: int = SEQUENCE_COST) -> list[tuple[int, int, int]]:
    """Places items of at most the largest capacity; returns (bin, offset, capacity) per item.

    Items go, longest first, to the open bin that they fill best. Where none has
    room, a bin opens, of the size that costs least for each token it will hold:
    the item and what still fits of the items left, the longest first. In the end
    every bin shrinks to the smallest permitted length that holds its contents.
    """
    capacities = sorted(capacities)
    order = sorted(range(len(sizes)), key=lambda i: -sizes[i])
    shorter = [-sizes[i] for i in order]  # rising, for bisection

    def filled(capacity: int, at: int) -> int:
        """Tokens in a bin that starts with item ``at`` and takes what fits of those after it."""
        free = capacity
        while at < len(shorter):
            free += shorter[at]
            at = bisect_left(shorter, -free, at + 1)
        return capacity - free

    room: list[tuple[int, int]] = []  # (free tokens, bin), in order
    used: list[int] = []
    places = [(0, 0)] * len(sizes)
    for rank, i in enumerate(order):
        size = sizes[i]
        at = bisect_left(room, (size, -1))
        if at < len(room):
            free, bin_ = room.pop(at)
        else:
            free = min((c for c in capacities if c >= size),
                       key=lambda c: ((c + sequence_cost) / filled(c, rank), c))
            bin_ = len(used)
            used.append(0)
        places[i] = bin_, used[bin_]
        used[bin_] += size
        if free > size:
            insort(room, (free - size, bin_))
    shrunk = [capacities[bisect_left(capacities, n)] for n in used]
    return [(bin_, offset, shrunk[bin_]) for bin_, offset in places]


def count_tokens(docs: DataFrame, ranks: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``n_tokens`` of every document, with one more token for its end.

    ``ranks`` is the content of a rank file (``tokens.read_ranks``).
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(ranks)
        for batch in batches:
            sizes = [counter.count(text.as_py()) + 1 for text in batch.column("text")]
            yield pa.RecordBatch.from_pydict({"id": batch.column("id"), "n_tokens": pa.array(sizes, pa.int64())})

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(count, "id long, n_tokens long"))


def pack_sequences(lengths: DataFrame, capacities: Sequence[int] = CAPACITIES,
                   sequence_cost: int = SEQUENCE_COST, group_tokens: int = GROUP_TOKENS) -> DataFrame:
    """One row per sequence: ``sequence_id``, ``capacity``, ``n_tokens``, ``doc_ids``, ``pieces``.

    ``lengths`` has ``id`` and ``n_tokens`` (null or below 1: nothing to place).
    A piece is (doc_id, start, n_tokens), in the order of the sequence: those
    tokens of that document. Only a document longer than the largest capacity is
    split, into full sequences and a rest that is packed like any other. Every
    token is placed once; a null id is packed like others and repeated rows are
    packed each on their own. An empty table gives no sequences. Pieces are dealt
    at random, by the number of their row, over groups of about ``group_tokens``,
    so neither a source, a long document nor rows without an id gather in a task.
    ``lengths`` should be a written table, in which rows keep their numbers.
    """
    largest = max(capacities)
    lengths = lengths.where("n_tokens > 0")
    pieces = lengths.withColumn("row", F.monotonically_increasing_id()).select("id", "row", "n_tokens", F.explode(
        F.sequence(F.lit(0).cast("long"), F.col("n_tokens") - 1, F.lit(largest).cast("long"))).alias("start"))
    pieces = pieces.select("id", "row", "start", F.least(F.col("n_tokens") - F.col("start"), F.lit(largest)).alias("size"))
    groups = int((lengths.agg(F.sum("n_tokens")).first()[0] or 0) // group_tokens) + 1

    def pack(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("size", "descending"), ("id", "ascending"), ("start", "ascending")])
        places = best_fit(rows["size"].to_pylist(), capacities, sequence_cost)
        for i, name in enumerate(("bin", "offset", "capacity")):
            rows = rows.append_column(name, pa.array([p[i] for p in places], pa.int32()))
        return rows.select(["group", "bin", "capacity", "offset", "id", "start", "size"])

    placed = (pieces.withColumn("group", F.pmod(F.xxhash64("row", "start"), F.lit(groups)).cast("int")).drop("row")
              .repartition("group").groupBy("group")
              .applyInArrow(pack, "group int, bin int, capacity int, offset int, id long, start long, size long"))
    return (placed.groupBy("group", "bin", "capacity")
            .agg(F.array_sort(F.collect_list(F.struct("offset", "id", "start", "size"))).alias("p"))
            .select((F.col("group").cast("long") * 2 ** 32 + F.col("bin")).alias("sequence_id"), "capacity",
                    F.aggregate("p", F.lit(0).cast("long"), lambda n, x: n + x["size"]).alias("n_tokens"),
                    F.array_distinct(F.transform("p", lambda x: x["id"])).alias("doc_ids"),
                    F.transform("p", lambda x: F.struct(x["id"].alias("doc_id"), x["start"].alias("start"),
                                                        x["size"].alias("n_tokens"))).alias("pieces")))
