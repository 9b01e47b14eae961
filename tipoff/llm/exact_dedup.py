"""Groups texts that are equal up to white space and names one keeper per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def normalised(text: Column) -> Column:
    """The text with every run of white space as one space; a null text is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def group_equal_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: its id, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts meet by their 128-bit content hash, and the aggregation then compares
    the bytes themselves, so different texts with one hash stay apart. Each task
    first folds its own copies into one row, which keeps a text that fills a
    third of the corpus small; the rows are then joined to their group by
    digests alone, where Spark splits a hot group.

    The smallest id of a group is kept. Null texts count as empty. Rows that
    repeat both the id and the text of the keeper are all marked kept; a null id
    is kept only where its group has no other. Other columns are not read.
    """
    texts = docs.select(F.col(id_col).alias("id"), normalised(F.col(text_col)).alias("body"))
    digests = [F.md5("body").alias("hash"), F.sha2("body", 256).alias("text_sha256")]
    groups = (texts.groupBy(F.md5("body").alias("hash"), "body")
              .agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .select("hash", F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size"))
    return (texts.select("id", *digests).join(groups, ["hash", "text_sha256"])
            .select(F.col("id").alias(id_col), "keep_id", "group_size",
                    F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))
