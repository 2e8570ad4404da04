"""Bounded samples of labelled documents for training classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64


def get_consistent_labels(labels_df: DataFrame) -> DataFrame:
    """Return one ``(doc_id, label)`` row per id whose 0/1 labels agree, ignoring nulls."""
    valid_df = labels_df.filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
    min_max_df = valid_df.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("most")
    )
    return min_max_df.filter("label = most").drop("most")


def sample_by_label(
    docs_df: DataFrame, labels_df: DataFrame, rows_per_label: int
) -> DataFrame:
    """Return ``(draw, label, text)`` for at most ``rows_per_label`` documents per label.

    ``draw`` is a hash of the id. The lowest hashes are selected, so the sample does not depend on
    partitioning or row order. Rows with the same id are deduplicated by keeping the minimum text.
    """
    hashed_df = get_consistent_labels(labels_df).withColumn("draw", xxhash64("doc_id"))
    negative_df, positive_df = (
        hashed_df.filter(col("label") == label).orderBy("draw").limit(rows_per_label)
        for label in (0, 1)
    )
    sampled_df = docs_df.select("doc_id", "text").join(
        broadcast(negative_df.union(positive_df)), "doc_id"
    )
    return sampled_df.groupBy("draw", "label").agg(F.min("text").alias("text"))
