"""A bounded, repeatable sample of labelled documents to learn from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Examples per class. More labelled rows than that leave training as it is.
EXAMPLES_PER_CLASS = 3000


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, id_col: str = "doc_id",
                    text_col: str = "text", per_class: int = EXAMPLES_PER_CLASS) -> DataFrame:
    """``id``, ``text`` (binary) and ``label`` of up to ``per_class`` documents of either class.

    The sample follows a hash of the id, so it is the same in every run. Labels
    other than 0 and 1, and labels without a document, are left out.
    """
    ids = None
    for value in (0, 1):
        some = (labels.where(F.col(label_col) == value)
                .select(F.col(id_col).alias("id"), F.lit(value).alias("label"))
                .orderBy(F.xxhash64("id"), "id").limit(per_class))
        ids = some if ids is None else ids.unionAll(some)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    # at most twice per_class ids, whatever the size of the tables
    return texts.join(F.broadcast(ids), "id")
