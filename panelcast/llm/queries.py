"""Predefined corpus jobs, each applying one operator to a full table in an input directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from panelcast.concurrency import repartition_to_cores
from panelcast.llm.main_text import fit_extractor, extract_main_text
from panelcast.llm.mixing import MixSettings, round_robin_weights, mix_sources
from panelcast.llm.near_duplicates import group_near_duplicates
from panelcast.llm.quality import fit_quality, quality_verdict
from panelcast.llm.secret_scan import (
    BASE_RULES,
    REPORT_RULES,
    ScanResultStore,
    SecretRule,
)
from panelcast.llm.sentence_pieces import SentencePieces
from panelcast.llm.tables import read_documents, read_labels, read_pages
from panelcast.llm.token_files import TokenFormat, read_token_files, write_token_files
from panelcast.llm.toxicity import (
    DEFAULT_THRESHOLD,
    calibrate_thresholds,
    fit_toxicity,
    flag_toxic,
    toxicity_score,
)
from panelcast.llm.warc import write_archive
from panelcast.settings import SettingsError
from panelcast.sources.scratch import materialize, resolve_output_folder

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"

MIX_WEIGHTS = (5, 2, 1)
MIX_SETTINGS = MixSettings(budget=1.5, max_epochs=2)


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise SettingsError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(tokenizer_dir, filename)


def secret_findings(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Scan every document for secrets. Reruns with the same ``ledger_dir`` scan only new texts.

    ``spans`` lists all findings as ``kind:start:end``. ``base_sha256`` hashes only the base rules'
    findings, so scans that use different additional rules can still be compared.
    """
    result_store = ScanResultStore(
        spark, resolve_output_folder(spark, ledger_dir, "secret-ledger"), REPORT_RULES
    )
    scanned = result_store.scan(
        read_documents(spark, data_dir).select("doc_id", "text")
    )

    def count_findings(rule: SecretRule) -> Column:
        findings = F.filter("spans", lambda span: span["kind"] == rule.kind)
        return size(findings).cast("long").alias(f"n_{rule.kind}")

    return scanned.select(
        "doc_id",
        *map(count_findings, BASE_RULES),
        sha2(_format_spans(BASE_RULES), 256).alias("base_sha256"),
        _format_spans(REPORT_RULES).alias("spans"),
    )


def token_file_round_trip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as range-coded token ids, then read them back and summarize each."""
    output_path = resolve_output_folder(spark, output_dir, "token-files")
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    docs = read_documents(spark, data_dir)
    write_token_files(
        docs, output_path, tokenizer_path, TokenFormat(end_id=1, by_word=True)
    )
    return read_token_files(spark, output_path).select(
        "doc_id",
        "start",
        (length("ids") / 4).cast("long").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive, then look up every URL in the index and read its records."""
    pages = read_pages(spark, data_dir)
    records = write_archive(
        pages, resolve_output_folder(spark, output_dir, "warc")
    ).fetch(pages)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality classifier and return each document's statistics and filter result."""
    docs = read_documents(spark, data_dir)
    forest = fit_quality(docs, read_labels(spark, data_dir, "quality"))
    scored = repartition_to_cores(docs).select(
        "doc_id", quality_verdict("text", forest).alias("verdict")
    )
    count_fields = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    output_fields = (*count_fields, "base_failed", "kept", "score")
    return scored.select("doc_id", *(f"verdict.{name}" for name in output_fields))


def sentence_piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    tokenizer = SentencePieces(resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    docs = repartition_to_cores(read_documents(spark, data_dir))
    encoded = docs.select("doc_id", tokenizer.encode_checked("text").alias("encoded"))
    return encoded.select("doc_id", "encoded.*").withColumn(
        "n_tokens", size("ids").cast("long")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document for a mix 1.5 times the corpus size."""
    docs = read_documents(spark, data_dir)
    return mix_sources(docs, round_robin_weights(MIX_WEIGHTS), MIX_SETTINGS).usage()


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = read_pages(spark, data_dir)
    text = extract_main_text("html", fit_extractor(pages))
    articles = repartition_to_cores(pages).select("page_id", "url", text.alias("text"))
    return articles.withColumn("n_chars", length("text").cast("long"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity. Labels in the 20% ``held_out`` split are never used.

    ``predicted`` applies a threshold of 0.5; ``flagged`` applies the per-language threshold.
    """
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))
    docs = read_documents(spark, data_dir)
    labels = read_labels(spark, data_dir, "toxic").filter(~held_out)
    score = toxicity_score("text", fit_toxicity(docs, labels)).alias("score")
    scored = materialize(
        repartition_to_cores(docs).select("doc_id", "lang", score), "toxicity-scores"
    )
    return flag_toxic(scored, calibrate_thresholds(scored, labels)).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        "threshold",
        "flagged",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps it."""
    return group_near_duplicates(read_documents(spark, data_dir))


def _format_spans(rules: tuple[SecretRule, ...]) -> Column:
    """Serialize the ``spans`` of ``rules`` to a string, sorted by start offset, then rule order."""
    kinds = lit([rule.kind for rule in rules])

    def to_sortable_entry(span: Column) -> Column:
        rank = array_position(kinds, span["kind"]).alias("rank")
        text = concat_ws(":", span["kind"], span["start"], span["end"]).alias("text")
        return struct(span["start"], rank, text)

    entries = F.filter(
        transform("spans", to_sortable_entry), lambda entry: entry["rank"] > 0
    )
    return array_join(sort_array(entries)["text"], ",")
