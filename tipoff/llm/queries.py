"""The corpus operators applied to whole tables, with production settings."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.llm import (decontaminate, exact_dedup, near_dedup, packing, product_search, quality,
                        secret_scan, shard_shuffle, token_shards, toxicity, vector_codes, whitening)
from tipoff.llm.tokens import read_ranks, read_tokenizer
from tipoff.llm.vectors import usable_vectors
from tipoff.session import cut_lineage, scratch_path


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def _held_out(doc_id: Column) -> Column:
    """Whether a document's labels stay unseen in training: a third of all documents."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def secret_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in every document: counts per rule, a digest of the rules' spans, all spans."""
    found = secret_scan.find_secrets(_table(spark, source_dir, "documents"))
    added = secret_scan.KINDS.index("random")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == secret_scan.KINDS.index(kind))).cast("long")
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(secret_scan.spans_text(F.filter("spans", lambda s: s["kind"] != added)), 256).alias("base_sha256"),
        secret_scan.spans_text(F.col("spans")).alias("spans"), count("random").alias("n_random"))


def benchmark_overlaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which items."""
    found = decontaminate.find_overlaps(_table(spark, source_dir, "documents"),
                                        _table(spark, source_dir, "benchmark"))
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["first"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                        (F.size("hits") > 0).alias("contaminated"))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training sequences over all documents, by the tokens of the default tokenizer."""
    docs = _table(spark, source_dir, "documents")
    lengths = cut_lineage(packing.count_tokens(docs, read_ranks()), "token-counts")
    return packing.pack_sequences(lengths)


def equal_text_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the document that stays for its text."""
    return exact_dedup.group_equal_texts(_table(spark, source_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the smallest id among its near duplicates."""
    return near_dedup.group_near_duplicates(_table(spark, source_dir, "documents"))


def token_files(spark: SparkSession, source_dir: str, end_id: int = 2) -> DataFrame:
    """Place, length and checksum of every document's token ids, read back from the shard files."""
    files = token_shards.write_token_shards(_table(spark, source_dir, "documents"),
                                            scratch_path(spark, "token-shards"), read_tokenizer(), end_id)
    return token_shards.read_documents(files).withColumnRenamed("id", "doc_id")


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document."""
    docs, labels = _table(spark, source_dir, "documents"), _table(spark, source_dir, "labels")
    model = quality.fit_quality(docs, labels.where(~_held_out(F.col("doc_id"))))
    return quality.score_quality(docs, model).select(
        F.col("id").alias("doc_id"), _held_out(F.col("id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, with the labelled examples that speak for it."""
    docs, labels = _table(spark, source_dir, "documents"), _table(spark, source_dir, "labels")
    docs = docs.select("doc_id", "text")
    model = toxicity.fit_toxicity(docs, labels.where(~_held_out(F.col("doc_id"))))
    return toxicity.score_toxicity(docs, model).select(
        "row.doc_id", _held_out(F.col("row.doc_id")).alias("held_out"), "score",
        (F.col("score") >= toxicity.REJECT_FROM).cast("int").alias("predicted"), "evidence")


def shuffled_shards(spark: SparkSession, source_dir: str, shards: int = 24, seed: int = 17) -> DataFrame:
    """Shard and slot of every document, read back from the written shards."""
    docs = _table(spark, source_dir, "documents")
    written = shard_shuffle.write_shuffled_shards(docs, scratch_path(spark, "shuffled-shards"), shards, seed)
    text = F.col("record.text")
    rows = written.select(
        F.col("record.doc_id").alias("doc_id"), shard_shuffle.record_bytes(text).alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"), F.lit("key").alias("law"),
        "shard", "bucket", "position")
    return shard_shuffle.with_slots(rows, written).select(
        "doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long").alias("slot"),
        shard_shuffle.shard_of(F.col("doc_id"), shards + 1, seed).alias("grown_shard"))


def whitened_vectors(spark: SparkSession, source_dir: str, components: int = 32) -> DataFrame:
    """Every embedding on the first components of all embeddings, a row per component.

    Embeddings are taken on a grid of 64 steps a unit, counted from a million. ``deviation`` is
    the exact square of the vector's distance to the mean, times the square of ``n``; null where
    that is beyond 64 bits.
    """
    usable, count, _ = usable_vectors(_table(spark, source_dir, "embeddings").select("vec_id", "embedding"), "embedding")
    grid = usable.withColumn("vector", F.transform("vector", lambda c: F.floor(c * 64) + 1_000_000)
                             .cast("array<double>"))
    model = whitening.fit_whitening(grid, count)
    if model is None:
        return usable.select("row.vec_id", *(F.lit(0).cast(kind).alias(name) for name, kind in [
            ("component", "int"), ("n", "long"), ("deviation", "long"), ("whitened", "double"),
            ("explained", "double"), ("identity_error", "double")]))
    components = min(components, len(model.eigenvalues))
    error = whitening.identity_error(whitening.whiten(grid.select("vector"), model, components), count, components)
    sums = F.array(*(F.lit(int(t) + count * int(o)).cast("long") for t, o in zip(model.total, model.origin)))
    deviation = F.aggregate(F.zip_with("vector", sums, lambda x, s: x.cast("long") * count - s), F.lit(0).cast("long"),
                            lambda total, gap: F.try_add(total, F.try_multiply(gap, gap)))
    explained = F.array(*(F.lit(float(e / model.trace)) for e in model.eigenvalues[:components]))
    return (whitening.whiten(grid.withColumn("deviation", deviation), model, components)
            .select("row.vec_id", "deviation", F.posexplode("vector").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(count).cast("long").alias("n"), "deviation",
                    "whitened", F.get(explained, F.col("at")).alias("explained"), F.lit(error).alias("identity_error")))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five embeddings with the largest inner products, for every fiftieth id."""
    found = product_search.search_products(_table(spark, source_dir, "embeddings"), F.col("vec_id") % 50 == 0)
    return found.select(F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), "score")


def compressed_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Codes of every embedding, their error, and the error of all embeddings with the same label."""
    table = _table(spark, source_dir, "embeddings").select("vec_id", "label", "embedding")
    usable, _, length = usable_vectors(table, "embedding")
    books = vector_codes.fit_codebooks(usable, "vec_id", length)
    digest = sha256(",".join(map(str, books.books.ravel().tolist() if books else [])).encode()).hexdigest()
    coded = cut_lineage(vector_codes.encode_vectors(usable, books).select("row.*", "codes", "error"), "vector-codes")
    code = F.array_join(F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "")
    by_label = coded.groupBy(F.col("label").alias("same_label")).agg(F.sum("error").alias("label_error"))
    return (coded.join(by_label, F.col("label").eqNullSafe(F.col("same_label")))
            .select("vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
