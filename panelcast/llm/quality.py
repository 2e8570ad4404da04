"""Document quality filtering: two heuristic rules, then boosted trees over text statistics.

Monotonic constraints ensure that increasing a negative signal, such as symbols or repetition, can
only lower the score. The result depends only on the text, so duplicate rows get the same result. A
null or empty text has no words and fails the heuristic rules. If the labels do not include both
classes, no model is trained and only the heuristic rules apply.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from panelcast.llm.boosted_trees import Forest, TreeSettings, fit_forest
from panelcast.llm.sampling import sample_by_label
from panelcast.llm.tasks import map_texts
from panelcast.llm.text_statistics import STATISTICS, count_statistics, text_statistics

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Each feature is a ratio of two statistics: (numerator, denominator, monotonic constraint).
FEATURES = (
    ("word_chars", "n_words", 0),
    ("n_short_words", "n_words", 0),
    ("n_words", "n_lines", 0),
    ("n_distinct_words", "n_words", 1),
    ("n_symbols", "word_chars", -1),
    ("n_exclamations", "word_chars", -1),
    ("n_upper_words", "n_words", -1),
    ("n_letterless_words", "n_words", -1),
    ("n_stutter_words", "n_words", -1),
    ("n_repeat_words", "n_words", -1),
    ("n_dup_lines", "n_lines", -1),
)

_VERDICT_FIELDS = (
    *(f"{name}: long" for name in STATISTICS),
    "base_failed: boolean",
    "kept: boolean",
    "score: double",
)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_label: int = 5_000,
    settings: TreeSettings = TreeSettings(),
) -> Forest | None:
    """Train on ``(doc_id, label)``, where 1 is good, sampling up to ``rows_per_label`` per class.

    Only the sample's statistics are collected to the driver, not its texts.
    """
    sample = sample_by_label(docs, labels, rows_per_label)
    table = sample.select(
        "draw", "label", text_statistics("text").alias("statistics")
    ).toArrow()
    table = table.sort_by("draw")
    if len(table["label"].unique()) < 2:
        return None
    features = _build_feature_matrix(table["statistics"].combine_chunks())
    monotonic_constraints = [constraint for *_, constraint in FEATURES]
    return fit_forest(
        features, table["label"].to_numpy(), monotonic_constraints, settings
    )


def quality_verdict(text: Column | str, forest: Forest | None) -> Column:
    """Return a struct of the text's ``STATISTICS``, ``base_failed``, ``kept`` and ``score``."""

    def score_batch(texts: pa.Array) -> pa.StructArray:
        statistics = count_statistics(texts)
        n_words = statistics.field("n_words").to_numpy()
        n_repeated = statistics.field("n_repeat_words").to_numpy()
        base_failed = (n_words < MIN_WORDS) | (
            100 * n_repeated > MAX_REPEAT_PERCENT * n_words
        )
        score = (
            forest.probability(_build_feature_matrix(statistics))
            if forest
            else np.ones(len(base_failed))
        )
        return pa.StructArray.from_arrays(
            [*statistics.flatten(), base_failed, ~base_failed & (score >= 0.5), score],
            [field.partition(":")[0] for field in _VERDICT_FIELDS],
        )

    return map_texts(text, score_batch, f"struct<{', '.join(_VERDICT_FIELDS)}>")


def filter_by_quality(docs: DataFrame, forest: Forest | None) -> DataFrame:
    """Return the rows whose ``text`` passes the quality filter, preserving all columns."""
    return docs.filter(quality_verdict("text", forest)["kept"])


def _build_feature_matrix(statistics: pa.StructArray) -> np.ndarray:
    counts = {name: statistics.field(name).to_numpy() for name in STATISTICS}
    return np.column_stack(
        [counts[num] / np.maximum(counts[denom], 1) for num, denom, _ in FEATURES]
    )
