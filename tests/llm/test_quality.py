"""Test quality statistics against plain Python, monotonic constraints, and held-out accuracy."""

from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np

from panelcast.llm.boosted_trees import TreeSettings, fit_forest
from panelcast.llm.quality import fit_quality, filter_by_quality, quality_verdict
from panelcast.llm.queries import quality_verdicts
from panelcast.llm.sampling import sample_by_label
from panelcast.llm.tables import read_documents, read_labels
from tests.llm.support import to_multiset, split_words, write_corpus
from tests.support import get_test_data_dir


def expected_row(doc_id: int | None, text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for n in range(8)
    }
    failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    stats = (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return doc_id, *stats, failed, not failed


def test_falls_back_to_heuristic_rules_without_labels(spark, documents, tmp_path):
    rng = Random(1)
    fragments = ["a ", "a ", "a ", "b\n", "b\n", "\n", " \n", "#é|\t", "c\r\n", " "]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(150)]
    rows = [(1000 + n, text, "en", "web") for n, text in enumerate(texts)] + documents

    result = quality_verdicts(spark, write_corpus(tmp_path, documents=rows))

    assert to_multiset(result.drop("score")) == Counter(
        expected_row(*row[:2]) for row in rows
    )


def test_trees_respect_monotonic_constraints_on_non_monotonic_data():
    rng = np.random.default_rng(1)
    features = rng.uniform(-2, 2, (3000, 3))
    effects = np.sin(4 * features) + features * [1, -1, 0]
    labels = (effects.sum(axis=1) > 0).astype(float)
    forest = fit_forest(features, labels, [1, -1, 0], TreeSettings())

    shifted_probs = [forest.probability(features + 0.3 * axis) for axis in np.eye(3)]
    increasing, decreasing, unconstrained = shifted_probs - forest.probability(features)

    assert (
        increasing.min() >= 0 >= decreasing.max()
        and unconstrained.min() < 0 < unconstrained.max()
    )
    assert np.mean((forest.probability(features) > 0.5) == labels) > 0.8


def test_filter_drops_low_quality_and_keeps_clean_held_out_documents(spark):
    data_dir = get_test_data_dir("sf0.01")
    docs_df = read_documents(spark, data_dir)
    labels_df = read_labels(spark, data_dir, "quality")
    forest = fit_quality(docs_df, labels_df.where("doc_id % 2 = 0"))

    held_out_df = docs_df.join(labels_df.where("doc_id % 2 = 1"), "doc_id")
    scored_df = held_out_df.withColumn("verdict", quality_verdict("text", forest))
    rows = scored_df.select("label", "verdict.*").toPandas().query("not base_failed")

    assert (
        rows.kept[rows.label == 1].mean() > 0.98
        and rows.kept[rows.label == 0].mean() < 0.1
    )
    assert (
        filter_by_quality(held_out_df.withColumnRenamed("lang", "kept"), forest).count()
        == rows.kept.sum()
    )


def test_sample_caps_rows_per_label_and_skips_invalid_labels(spark):
    docs_df = spark.range(50).selectExpr("id AS doc_id", "string(id) AS text")
    edge_cases = [(None, 1), (1, None), (2, 0), (2, 1), (3, 7), (4, 1), (4, 1)]
    labels_df = spark.createDataFrame(
        edge_cases + [(n, 0) for n in range(5, 50)], "doc_id long, label int"
    )

    rows = sample_by_label(
        docs_df.union(docs_df), labels_df, rows_per_label=10
    ).collect()

    assert Counter(row.label for row in rows) == {0: 10, 1: 1}


def test_empty_input_returns_no_verdicts(spark, empty_dir):
    assert quality_verdicts(spark, empty_dir).isEmpty()
