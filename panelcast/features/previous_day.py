"""Lag features computed from the labels of the lag day (the day before the forecast day).

The columns are named ``lag48_*`` regardless of the timeline, so feature names stay consistent
across models and reports for different days.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from panelcast.concurrency import run_concurrently
from panelcast.functions.numeric import difference, safe_ratio
from panelcast.operators import levels
from panelcast.operators.levels import Statistic, prefix_statistics
from panelcast.operators.lookup import FALLBACK_LEVELS, attach, store_profile
from panelcast.operators.profiles import build_profile
from panelcast.operators.rows import (
    TRAIN_ROLE,
    filter_lag_day_rows,
    compute_mean_label,
    with_constant,
)
from panelcast.settings import DEFAULT_TIMELINE, Timeline

DAY_STATISTICS = {
    **prefix_statistics("lag48_gts", levels.LOCATION_CLOCK, "mean", "med"),
    **prefix_statistics("lag48_gh", levels.LOCATION_HOUR, "mean", "std"),
    **prefix_statistics(
        "lag48_geo", levels.LOCATION, "mean", "std", "min", "max", "med", "cnt"
    ),
    **prefix_statistics("lag48_p5h", levels.SMALL_AREA_HOUR, "mean"),
    **prefix_statistics("lag48_p4h", levels.LARGE_AREA_HOUR, "mean"),
    **prefix_statistics("lag48_h", levels.HOUR, "mean"),
    **prefix_statistics("lag48_slot", levels.SLOT, "mean"),
}

# Stored with a ``lag_`` prefix to avoid name collisions with the history's ``mean``, ``std``, etc.
STATISTICS = {
    column: Statistic(level, f"lag_{name}")
    for column, (level, name) in DAY_STATISTICS.items()
}

FALLBACK_MEANS = {
    column: statistic
    for level in FALLBACK_LEVELS
    for column, statistic in STATISTICS.items()
    if statistic == Statistic(level, "lag_mean")
}


def profile(
    train_df: DataFrame,
    statistics: Mapping[str, Statistic] = STATISTICS,
    timeline: Timeline = DEFAULT_TIMELINE,
) -> DataFrame:
    """Aggregate the lag day's labels into a profile."""
    base_statistics = [DAY_STATISTICS[column] for column in statistics]
    rename_map = {
        statistic.name: f"lag_{statistic.name}" for statistic in base_statistics
    }
    return build_profile(
        filter_lag_day_rows(train_df, timeline), base_statistics
    ).withColumnsRenamed(rename_map)


def with_statistics(
    df: DataFrame,
    train_df: DataFrame,
    statistics: Mapping[str, Statistic] = STATISTICS,
    timeline: Timeline = DEFAULT_TIMELINE,
) -> DataFrame:
    """Compute the given lag-day statistics, join them to ``df`` and add ``train_mean``."""
    store, train_mean = run_concurrently(
        df.sparkSession,
        lambda: store_profile(profile(train_df, statistics, timeline)),
        lambda: compute_mean_label(train_df),
    )
    return with_constant(attach(df, store, statistics), "train_mean", train_mean)


def features(timeline: Timeline = DEFAULT_TIMELINE) -> dict[str, Column]:
    """Return the 17 lag features, set to null on lag-day training rows to prevent target leakage."""
    unmasked_features = {
        **{column: col(column) for column in STATISTICS},
        "lag48_lookup": coalesce(*FALLBACK_MEANS, "train_mean"),
        "lag48_diff_ts_h": difference("lag48_gts_mean", "lag48_gh_mean"),
        "lag48_ratio_ts_geo": safe_ratio("lag48_gts_mean", "lag48_geo_mean"),
    }
    is_leak_free = ~is_lag_day_label(timeline)
    return {
        column: when(is_leak_free, value) for column, value in unmasked_features.items()
    }


def is_lag_day_label(timeline: Timeline) -> Column:
    """Return whether a row of the train/test union is a training row from the lag day."""
    return (col("role") == TRAIN_ROLE) & col("day_no").eqNullSafe(timeline.lag_day)
