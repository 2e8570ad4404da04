"""Pipeline from raw documents to training tokens: filter, deduplicate, redact, mix and encode.

Each stage takes a Spark session, the current documents and the input directory. All but the last
return the ``documents`` schema and ignore extra columns. Empty input produces empty output. Each
stage's result is materialized before the next runs, so executor loss recomputes at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from panelcast.concurrency import repartition_to_cores
from panelcast.llm.mixing import round_robin_weights, mix_sources
from panelcast.llm.near_duplicates import drop_near_duplicates
from panelcast.llm.quality import fit_quality, filter_by_quality
from panelcast.llm.queries import (
    MIX_SETTINGS,
    MIX_WEIGHTS,
    PIECE_MODEL,
    resolve_tokenizer_path,
)
from panelcast.llm.secret_scan import ScanResultStore, redact
from panelcast.llm.sentence_pieces import SentencePieces
from panelcast.llm.tables import DOCUMENT_COLUMNS, read_documents, read_labels
from panelcast.sources.scratch import materialize, resolve_output_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts.

    Duplicates are either all kept or all dropped.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    return filter_by_quality(
        repartition_to_cores(docs),
        fit_quality(docs, read_labels(spark, sf_dir, "quality")),
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster. A text with no words forms its own cluster."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def redact_secrets(
    spark: SparkSession, docs: DataFrame, sf_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Redact secrets without dropping rows. Null texts and texts without secrets are unchanged."""
    scan_store = ScanResultStore(
        spark, resolve_output_folder(spark, ledger_dir, "secret-ledger")
    )
    scanned_df = scan_store.scan(docs.select(*DOCUMENT_COLUMNS))
    return _recompute_n_chars(
        scanned_df.withColumn("text", redact(col("text"), col("spans")))
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row each time the source mix samples a document. Drop texts with no words."""
    mix_plan = mix_sources(
        docs.select(*DOCUMENT_COLUMNS), round_robin_weights(MIX_WEIGHTS), MIX_SETTINGS
    )
    return _recompute_n_chars(mix_plan.documents())


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document into SentencePiece IDs. Null and empty texts produce no tokens."""
    token_ids = SentencePieces(resolve_tokenizer_path(PIECE_MODEL)).encode("text")
    encoded_df = repartition_to_cores(docs).select(
        "doc_id", "lang", "source", token_ids.alias("ids")
    )
    return encoded_df.withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("secret_scan", redact_secrets),
    ("source_mix", mix),
    ("sentence_pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in the input directory."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )
