"""End-to-end tests for the stages of the corpus pipeline."""

from __future__ import annotations

from collections import Counter

from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from panelcast.llm.queries import PIECE_MODEL, resolve_tokenizer_path
from panelcast.llm.tables import DOCUMENT_COLUMNS
from panelcast.sources.scratch import materialize
from tests.llm.support import generate_text, split_words, write_corpus


def test_each_stage_transforms_previous_stage_output(spark, documents, tmp_path):
    # The low-quality documents and the credential are synthetic test data.
    junk_docs = [
        (500 + n, generate_text(500 + n).replace(" ", "### "), "en", "web")
        for n in range(20)
    ]
    secret_doc = (
        600,
        f"{generate_text(600)} password = made-up-1 {generate_text(601)}",
        "en",
        "news",
    )
    near_duplicate = (700, documents[30][1] + " more", "en", "web")
    labels = [(row[0], 1, 0) for row in documents[:30]] + [
        (row[0], 0, 0) for row in junk_docs[:10]
    ]
    data_dir = write_corpus(
        tmp_path,
        documents=[*documents, *junk_docs, secret_doc, near_duplicate],
        labels=labels,
    )

    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    results = []
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, data_dir), name)
        results.append(docs_df.collect())
    filtered, deduplicated, redacted, mixed, encoded = results

    assert all(tuple(rows[0].asDict()) == DOCUMENT_COLUMNS for rows in results[:-1])
    clean_ids = [row[0] for row in documents if len(split_words(row[1])) >= 20]
    stage_ids = [
        Counter(row.doc_id for row in rows)
        for rows in (filtered, deduplicated, redacted)
    ]
    assert stage_ids[0] == Counter([*clean_ids, 600, 700])
    assert (
        stage_ids[0] - stage_ids[1] == Counter([700, 907])
        and stage_ids[1] == stage_ids[2]
    )
    (changed_row,) = set(redacted) - set(deduplicated)
    assert changed_row.text == secret_doc[1].replace("made-up-1", "[SECRET]")
    assert all(row.n_chars == len(row.text) for row in redacted + mixed)
    words_before, words_after = (
        sum(len(split_words(row.text)) for row in rows) for rows in (redacted, mixed)
    )
    assert abs(words_after - 1.5 * words_before) <= 3
    tokenizer = SentencePieceProcessor(model_file=resolve_tokenizer_path(PIECE_MODEL))
    assert Counter(tokenizer.decode(row.ids) for row in encoded) == Counter(
        r.text for r in mixed
    )


def test_downstream_stages_handle_unfiltered_rows(spark, corpus_dir, documents):
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")

    redacted = corpus_pipeline.redact_secrets(spark, docs_df, corpus_dir).collect()
    encoded_df = corpus_pipeline.encode(spark, docs_df, corpus_dir)

    assert Counter(row[:4] for row in redacted) == Counter(documents)
    assert {row.doc_id for row in encoded_df.filter("n_tokens = 0").collect()} == {
        900,
        901,
    }


def test_empty_input_returns_empty_output(spark, empty_dir):
    assert corpus_pipeline.run(spark, empty_dir).isEmpty()
