"""Test the toxicity classifier on held-out documents, and its thresholds against a grid search."""

from __future__ import annotations

import zlib

import numpy as np
import pytest

from panelcast.llm.queries import toxicity_scores
from panelcast.llm.text_cnn import CnnSettings, fit_cnn
from panelcast.llm.toxicity import calibrate_thresholds, flag_toxic
from tests.llm.support import edge_case_documents, generate_text, write_corpus
from tests.support import get_test_data_dir


def test_high_recall_and_low_false_positive_rate_on_held_out_data(spark):
    data_dir = get_test_data_dir("sf0.1")
    scores_df = toxicity_scores(spark, data_dir).where("held_out")
    rows = scores_df.join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    ).toPandas()

    # Some low-quality documents are labelled toxic even though garbling removed their toxic words.
    assert rows.query("toxic == 1").predicted.mean() > 0.9
    assert rows.query("toxic == 1 and quality == 1").predicted.mean() > 0.95
    assert rows.query("toxic == 0").predicted.mean() < 0.01


def test_wider_convolution_filters_learn_word_order():
    rng = np.random.default_rng(1)
    labels = np.arange(1200) % 2
    texts = rng.integers(3, 40, (1200, 12))
    for text, label, offset in zip(texts, labels, rng.integers(0, 11, 1200)):
        text[offset : offset + 2] = [1, 2] if label else [2, 1]
    model = fit_cnn(texts[:1000], labels[:1000], CnnSettings(n_steps=600))

    predicted = [model.score(model.rows_of(text)) >= 0.5 for text in texts[1000:]]

    assert np.mean(predicted == labels[1000:]) > 0.95


def test_scores_use_full_text_without_held_out_label_leakage(spark, tmp_path):
    def is_held_out(doc_id: int) -> bool:
        return zlib.crc32(str(doc_id).encode()) % 5 == 0

    # The toxic word is synthetic, and held-out rows are deliberately mislabelled to expose leakage.
    rows = [
        (n, generate_text(n) + " Grumblewort!" * (n % 4 == 0), "en", "web")
        for n in range(200)
    ]
    rows = [(n, text + " decoy" * is_held_out(n), *rest) for n, text, *rest in rows]
    labels = [(n, None, int(n % 4 == 0 or is_held_out(n))) for n in range(200)] + [
        (None, 1, 1)
    ]
    rows += [
        (800, generate_text(1, 60_000) + " grumblewort", None, None),
        *edge_case_documents(),
    ]
    data_dir = write_corpus(tmp_path, documents=rows, labels=labels)

    result = toxicity_scores(spark, data_dir).collect()

    assert len(result) == len(rows) and all(0 <= row.score <= 1 for row in result)
    assert {row.doc_id for row in result if row.predicted} == {*range(0, 200, 4), 800}
    assert all(
        row.held_out == is_held_out(row.doc_id)
        for row in result
        if row.doc_id is not None
    )


def test_calibrated_thresholds_maximize_f1_per_language(spark):
    rng = np.random.default_rng(1)
    labels = rng.integers(0, 2, 900)
    langs = np.array(["en", "de", None] * 299 + ["rare"] * 3)
    scores = np.clip(rng.normal(0.2 + 0.3 * labels + 0.3 * (langs == "de"), 0.1), 0, 1)
    rows = list(zip(range(900), langs.tolist(), scores.tolist(), labels.tolist()))
    scored_df = spark.createDataFrame(
        rows, "doc_id long, lang string, score double, label int"
    )

    result = (
        flag_toxic(scored_df, calibrate_thresholds(scored_df, scored_df))
        .orderBy("doc_id")
        .toPandas()
    )

    for lang in ("en", "de", None):
        lang_mask = langs == lang

        def compute_f1(flagged: np.ndarray) -> float:
            return (
                2
                * (flagged & labels)[lang_mask].sum()
                / (flagged[lang_mask].sum() + labels[lang_mask].sum())
            )

        best_f1 = max(compute_f1(scores >= cutoff / 1000) for cutoff in range(1000))
        assert compute_f1(result.flagged.to_numpy()) == pytest.approx(best_f1)
    assert set(result.threshold[langs == "rare"]) == {0.5}


def test_scores_are_zero_without_labels(spark, corpus_dir, empty_dir):
    assert {row.score for row in toxicity_scores(spark, corpus_dir).collect()} == {0}
    assert toxicity_scores(spark, empty_dir).isEmpty()
