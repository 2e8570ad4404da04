"""Score texts for toxicity with a CNN and flag them using per-language thresholds.

A score is computed from the full text and nothing else, so duplicate rows get the same score. Null
text is scored as an empty string. If the labels do not include both toxic and non-toxic documents,
no model is trained and every score is 0.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    floor,
    greatest,
    lead,
    least,
    lit,
    max_by,
    size,
    struct,
)

from panelcast.llm.sampling import sample_by_label, get_consistent_labels
from panelcast.llm.skew import broadcast_if_small
from panelcast.llm.tasks import map_texts
from panelcast.llm.text_cnn import N_BUCKETS, CnnSettings, TextCnn, fit_cnn
from panelcast.llm.words import hash_terms, split_words
from panelcast.sources.scratch import materialize

DEFAULT_THRESHOLD = 0.5

_THRESHOLD_STEPS = 1000


def fit_toxicity(
    docs_df: DataFrame,
    labels_df: DataFrame,
    rows_per_label: int = 3_000,
    words_per_label: int = 2_000_000,
    settings: CnnSettings = CnnSettings(),
) -> TextCnn | None:
    """Train a toxicity classifier from ``(doc_id, label)`` rows, where label 1 is toxic.

    Samples up to ``rows_per_label`` whole documents per label, stopping once their word count
    reaches ``words_per_label``. Text is collected to the driver only as hashed words.
    """
    sample_df = sample_by_label(docs_df, labels_df, rows_per_label)
    words = map_texts("text", _hash_to_buckets, "array<int>")
    hashed_df = sample_df.select("draw", "label", words.alias("words"))
    running_total = F.sum(size("words")).over(
        Window.partitionBy("label").orderBy("draw")
    )
    cumulative_df = hashed_df.withColumn("earlier", running_total - size("words"))
    table = (
        cumulative_df.filter(col("earlier") < words_per_label).toArrow().sort_by("draw")
    )
    if len(table["label"].unique()) < 2:
        return None
    return fit_cnn(table["words"].to_numpy(), table["label"].to_numpy(), settings)


def toxicity_score(text: Column | str, model: TextCnn | None) -> Column:
    """Return a score from 0 to 1, where higher means more likely to be toxic."""

    def score_batch(texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        rows = model.rows_of(hash_terms(words.distinct, N_BUCKETS))[words.codes]
        return pa.array(
            map(model.score, np.split(rows, words.bounds[1:-1])), pa.float64()
        )

    return map_texts(text, score_batch, "double") if model else lit(0.0)


def calibrate_thresholds(
    scored_df: DataFrame, labels_df: DataFrame, min_toxic: int = 10
) -> DataFrame:
    """Return the ``(lang, threshold)`` with the best F1 on all labelled ``(doc_id, lang, score)``.

    Candidate thresholds are 0.001 apart, and ties go to the one closest to the default. Languages
    with fewer than ``min_toxic`` toxic documents are omitted. A null ``lang`` is its own group.
    """
    score_bin = least(floor(col("score") * _THRESHOLD_STEPS), lit(_THRESHOLD_STEPS - 1))
    histogram_df = (
        scored_df.select("doc_id", "lang", score_bin.alias("step"))
        .join(get_consistent_labels(labels_df), "doc_id")
        .groupBy("lang", "step")
        .agg(count("*").alias("n_rows"), F.sum("label").alias("n_toxic"))
    )
    lang_window = Window.partitionBy("lang")
    desc_window = lang_window.orderBy(desc("step"))
    total_toxic = F.sum("n_toxic").over(lang_window)
    f1 = (
        2
        * F.sum("n_toxic").over(desc_window)
        / (F.sum("n_rows").over(desc_window) + total_toxic)
    )
    # Every threshold down to just above the next non-empty bin flags the same documents.
    lower_bound = (lead("step", default=-1).over(desc_window) + 1) / _THRESHOLD_STEPS
    threshold = greatest(
        lower_bound, least(col("step") / _THRESHOLD_STEPS, lit(DEFAULT_THRESHOLD))
    )
    candidates_df = histogram_df.select(
        "lang", threshold.alias("cut"), f1.alias("f1"), total_toxic.alias("n_toxic")
    )
    rank_key = struct("f1", -F.abs(col("cut") - DEFAULT_THRESHOLD), "cut")
    eligible_df = candidates_df.filter(col("n_toxic") >= min_toxic)
    return eligible_df.groupBy("lang").agg(max_by("cut", rank_key).alias("threshold"))


def flag_toxic(scored_df: DataFrame, thresholds_df: DataFrame) -> DataFrame:
    """Add ``threshold`` and ``flagged`` columns, replacing any existing ones.

    Each row uses its language's threshold, falling back to ``DEFAULT_THRESHOLD``.
    """
    lookup_df = broadcast_if_small(materialize(thresholds_df, "toxicity-thresholds"))
    nested_df = scored_df.drop("threshold", "flagged").select(struct("*").alias("row"))
    threshold = coalesce("threshold", lit(DEFAULT_THRESHOLD))
    return nested_df.join(
        lookup_df, col("row.lang").eqNullSafe(lookup_df["lang"]), "left"
    ).select(
        "row.*",
        threshold.alias("threshold"),
        (col("row.score") >= threshold).alias("flagged"),
    )


def _hash_to_buckets(texts: pa.Array) -> pa.ListArray:
    words = split_words(texts)
    buckets = hash_terms(words.distinct, N_BUCKETS)[words.codes]
    return pa.ListArray.from_arrays(words.bounds, buckets)
