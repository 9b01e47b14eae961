"""The corpus pipeline: from raw documents to packed training sequences.

Each stage is a function of the session, the documents that the stage before it
kept, and the folder of the source tables. All stages but the last return the
columns of the documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.llm import decontaminate, exact_dedup, near_dedup, packing, toxicity
from tipoff.llm.tokens import read_ranks
from tipoff.session import cut_lineage


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents below the toxicity at which one is rejected."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels))
    return scored.where(F.col("score") < toxicity.REJECT_FROM).select("row.*")


def _one_of_each(docs: DataFrame, group: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """One row of every group: the one with the smallest id, or any where no row has an id.

    ``group`` takes ``key`` and ``text`` and returns ``key`` and ``same``, equal
    within a group. The keys are written with the rows, so that they stay the same
    however often a row is read; ids may be null or repeated.
    """
    rows = cut_lineage(docs.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("row")),
                       "keyed-documents")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "key")
    first = (group(rows.select("key", "row.text")).join(rows.select("key", "row.doc_id"), "key")
             .groupBy("same").agg(F.min(order).alias("first")).select("first.key"))
    return rows.join(first, "key", "left_semi").select("row.*")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every text."""
    return _one_of_each(docs, lambda texts: exact_dedup.group_equal_texts(texts, "key")
                        .select("key", F.col("keep_id").alias("same")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return _one_of_each(docs, lambda texts: near_dedup.group_near_duplicates(texts, "key")
                        .select("key", F.col("class_id").alias("same")))


def cut_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark; ``n_chars`` follows the text."""
    clean = decontaminate.remove_overlaps(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences over all documents that are left."""
    return packing.pack_sequences(cut_lineage(packing.count_tokens(docs, read_ranks()), "token-counts"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", cut_benchmark),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
