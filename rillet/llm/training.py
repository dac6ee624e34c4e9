"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of at most ``rows`` labelled documents, half of them from each class if there are enough.

    Rows are taken in the order of a hash of their id, so the same tables give the same sample.
    """
    order = [F.xxhash64(F.col("doc_id").cast("string")), F.col("doc_id")]
    known = labels.filter(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max(label).alias("label"))
    classes = [known.filter(F.col("label") == value).orderBy(*order).limit(rows // 2) for value in (0, 1)]
    # At most ``rows`` ids and labels, so the broadcast has a fixed bound.
    chosen = F.broadcast(reduce(DataFrame.unionByName, classes))
    return docs.select("doc_id", "text").join(chosen, "doc_id").dropDuplicates(["doc_id"])
