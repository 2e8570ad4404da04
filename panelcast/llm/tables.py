"""Readers for the corpus tables in an input directory. Each selects only the expected columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read document texts with their language and source."""
    return spark.read.parquet(f"{data_dir}/documents.parquet").select(*DOCUMENT_COLUMNS)


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw crawled web pages."""
    return spark.read.parquet(f"{data_dir}/pages.parquet").select(
        "page_id", "url", "html"
    )


def read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read ``(doc_id, label)``, taking the label from ``label_col`` (``quality`` or ``toxic``)."""
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    return labels_df.select("doc_id", labels_df[label_col].alias("label"))
