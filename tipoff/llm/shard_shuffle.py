"""Shuffles a corpus into shards in two passes, with column expressions only.

The first pass scatters records by seeded hashes into buckets that fit in
memory; the second shuffles each bucket (Fisher-Yates) and writes it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Bytes that a record takes besides its text.
RECORD_BYTES = 8

BUCKET_BYTES = 16 * 1024 * 1024

_SHARD_BITS = 12


def shard_of(key: Column, shards: int, seed: int) -> Column:
    """The shard whose seeded hash of the key is largest.

    Only the key and the number of shards decide, and one more shard takes
    records only into itself, as every other shard's hash stays what it was.
    """
    if not 1 <= shards < 2 ** _SHARD_BITS:
        raise ValueError(f"shards must be between 1 and {2 ** _SHARD_BITS - 1}")
    # the hash's low bits give way to the shard's number, which also settles ties
    draws = [F.shiftleft(F.shiftright(F.xxhash64(key, F.lit(seed), F.lit(i)), _SHARD_BITS), _SHARD_BITS)
             + F.lit(i) for i in range(shards)]
    return F.pmod(F.greatest(*draws) if shards > 1 else draws[0], F.lit(2 ** _SHARD_BITS)).cast("int")


def record_bytes(text: Column) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + RECORD_BYTES


def write_shuffled_shards(docs: DataFrame, path: str, shards: int, seed: int = 17,
                          bucket_bytes: int = BUCKET_BYTES, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """Write the records of ``docs`` to ``path`` in shuffled order; returns the written table.

    The table holds one folder per shard, and in it ``bucket`` and ``position``
    (the record's place within the bucket after the shuffle) beside ``record``,
    the input row with all its columns, so no column name can clash. A bucket
    holds about ``bucket_bytes``, by the size of the whole corpus; a longer text
    makes its own bucket larger. Equal seeds and input give equal shards. Nulls
    are allowed in every column: records without an id share one shard but
    spread over its buckets by their text.
    """
    total = docs.agg(F.sum(record_bytes(F.col(text_col)))).first()[0] or 0
    per_shard = -(-total // (shards * bucket_bytes)) or 1
    shard = shard_of(F.col(id_col), shards, seed)
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)), F.lit(per_shard)).cast("int")
    scattered = (docs.select((shard * per_shard + bucket).alias("place"), F.struct("*").alias("record"))
                 .repartition(shards * per_shard, "place"))
    # sorted first, so that a repeated task shuffles the same sequence
    mixed = F.shuffle(F.array_sort(F.collect_list(F.struct(
        F.xxhash64(F.col(f"record.`{id_col}`"), F.col(f"record.`{text_col}`")).alias("order"), "record"))),
        seed)
    shuffled = (scattered.groupBy("place").agg(mixed.alias("records"))
                .select("place", F.posexplode("records").alias("position", "item"))
                .select((F.col("place") % per_shard).alias("bucket"), "position", "item.record",
                        F.floor(F.col("place") / per_shard).cast("int").alias("shard")))
    shuffled.write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(shuffled.schema).parquet(path)


def with_slots(rows: DataFrame, written: DataFrame) -> DataFrame:
    """Adds ``slot``, the record's gapless place in its shard, to rows of the written table."""
    buckets = written.groupBy("shard", "bucket").count()
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = buckets.select("shard", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    return (rows.join(starts, ["shard", "bucket"])
            .withColumn("slot", F.col("start") + F.col("position")).drop("start"))
