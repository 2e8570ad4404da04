"""Perturbation tests that verify the guards against target leakage.

Each check replaces a subset of demand values with ``1 - demand``, computes one feature before and
after using the production feature code, and counts the rows whose value changes.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit, when

from panelcast.concurrency import run_concurrently
from panelcast.features import encodings, history, previous_day
from panelcast.operators.folds import assign_balanced_folds, with_train_folds
from panelcast.operators.levels import HOUR
from panelcast.operators.rows import filter_train_rows, union_train_test
from panelcast.settings import DEFAULT_TIMELINE, Timeline
from panelcast.sources.scratch import materialize

TOLERANCE = 1e-9

# The only columns the lookup joins need. Pruning the rest reduces shuffle size.
_LOOKUP_COLUMNS = ("role", "row_index", "geohash", "day_no", "clock")


class LeakageCheckResult(NamedTuple):
    """Counts of guarded rows, guarded rows that changed and unguarded rows that changed."""

    guard: str
    n_guarded: int
    guarded_changed: int
    other_changed: int


class LeakageError(RuntimeError):
    """Raised when a feature depends on demand values that must not be available to its row."""


def audit_leakage(
    readings_df: DataFrame,
    train_df: DataFrame,
    test_df: DataFrame,
    timeline: Timeline = DEFAULT_TIMELINE,
) -> list[LeakageCheckResult]:
    """Run all three leakage checks and raise ``LeakageError`` if a guarded value changes."""
    combined_df = union_train_test(train_df, test_df)
    results = run_concurrently(
        combined_df.sparkSession,
        lambda: check_history_cutoff(combined_df, readings_df, timeline),
        lambda: check_lag_mask(combined_df, timeline),
        lambda: check_out_of_fold(combined_df),
    )
    if leaks := [result for result in results if result.guarded_changed]:
        raise LeakageError(f"guarded features changed: {leaks}")
    return results


def check_history_cutoff(
    df: DataFrame, readings_df: DataFrame, timeline: Timeline
) -> LeakageCheckResult:
    """Check that readings after the cutoff do not affect any row's ``h_lookup``."""

    def with_feature(df: DataFrame, source_df: DataFrame) -> DataFrame:
        joined_df = history.with_statistics(
            df, source_df, history.FALLBACK_MEANS, timeline
        )
        value = history.contrast_features()["h_lookup"]
        return joined_df.withColumns({"value": value, "guarded": lit(True)})

    after_cutoff = col("day_no") > timeline.cutoff_day
    return _run_perturbation_check(
        "history_cutoff",
        df.select(*_LOOKUP_COLUMNS),
        with_feature,
        readings_df,
        after_cutoff,
    )


def check_lag_mask(df: DataFrame, timeline: Timeline) -> LeakageCheckResult:
    """Check that lag-day labels do not affect ``lag48_lookup`` on their own rows."""
    on_lag_day = previous_day.is_lag_day_label(timeline)

    def with_feature(df: DataFrame, source_df: DataFrame) -> DataFrame:
        joined_df = previous_day.with_statistics(
            df, source_df, previous_day.FALLBACK_MEANS, timeline
        )
        value = previous_day.features(timeline)["lag48_lookup"]
        return joined_df.withColumns({"value": value, "guarded": on_lag_day})

    keys_df = df.select(*_LOOKUP_COLUMNS)
    return _run_perturbation_check(
        "lag_mask", keys_df, with_feature, filter_train_rows(df), on_lag_day
    )


def check_out_of_fold(df: DataFrame, fold: int = 0) -> LeakageCheckResult:
    """Check that a fold's labels do not affect its ``hour_te``, except via the global mean fallback."""
    df = with_train_folds(df, assign_balanced_folds(filter_train_rows(df)))
    in_fold = col("fold").eqNullSafe(fold)

    def with_feature(df: DataFrame, source_df: DataFrame) -> DataFrame:
        joined_df = encodings.with_target_statistics(df, source_df, [HOUR])
        is_guarded = in_fold & encodings.mean_outside_fold("hour").isNotNull()
        value = encodings.target_means([HOUR])["hour_te"]
        return joined_df.withColumns({"value": value, "guarded": is_guarded})

    return _run_perturbation_check(
        "out_of_fold", df, with_feature, filter_train_rows(df), in_fold
    )


def _run_perturbation_check(
    guard_name: str,
    df: DataFrame,
    with_feature: Callable[[DataFrame, DataFrame], DataFrame],
    source_df: DataFrame,
    perturb_condition: Column,
) -> LeakageCheckResult:
    """Count the rows whose feature value changes when demand in ``source_df`` is perturbed.

    ``with_feature(df, source_df)`` must fit on ``source_df`` and add ``value`` and ``guarded``
    columns to ``df``.
    """
    demand = col("demand")
    perturbed_df = source_df.withColumn(
        "demand", when(perturb_condition, 1 - demand).otherwise(demand)
    )
    baseline_df = with_feature(df, source_df).select(
        *df.columns, col("value").alias("before")
    )
    baseline_df = materialize(baseline_df, "unaltered-feature")
    exceeds_tolerance = F.abs(col("value") - col("before")) > TOLERANCE
    is_changed = exceeds_tolerance | (isnull("value") != isnull("before"))
    is_guarded = col("guarded")
    counts_df = with_feature(baseline_df, perturbed_df).agg(
        count_if(is_guarded),
        count_if(is_changed & is_guarded),
        count_if(is_changed & ~is_guarded),
    )
    return LeakageCheckResult(guard_name, *counts_df.first())
