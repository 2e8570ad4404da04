"""Frequency encoding and out-of-fold target encoding of categorical columns."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, expr, log1p

from panelcast.concurrency import run_concurrently
from panelcast.features import row
from panelcast.functions import clock
from panelcast.operators import levels
from panelcast.operators.levels import (
    PROFILE_KEY,
    Level,
    Statistic,
    explode_levels,
    with_derived_keys,
)
from panelcast.operators.lookup import attach, store_profile
from panelcast.operators.rows import compute_mean_label, with_constant
from panelcast.settings import N_FOLDS

FREQUENCY_LEVELS = (levels.LOCATION, levels.LARGE_AREA, levels.SMALL_AREA)
TARGET_LEVELS = (
    *FREQUENCY_LEVELS,
    levels.HOUR,
    levels.SLOT,
    Level("road_type", time="road_type_enc", bounded=True),
    Level("weather", time="weather_enc", bounded=True),
    Level("lanes", time="lanes"),
    Level("period", time="period", bounded=True),
)

FREQUENCIES = {
    f"{level.keys[0]}_freq": Statistic(level, "n_rows") for level in FREQUENCY_LEVELS
}


def with_category_keys(df: DataFrame) -> DataFrame:
    """Add the key columns of all ``TARGET_LEVELS``, along with the other category codes."""
    period_column = {"period": clock.period(col("hour"))}
    return with_derived_keys(df).withColumns(row.category_codes() | period_column)


def compute_frequency_profile(df: DataFrame) -> DataFrame:
    """Count the rows per location and area."""
    grouped = explode_levels(df, FREQUENCY_LEVELS).groupBy(*PROFILE_KEY)
    return grouped.agg(count("*").alias("n_rows"))


def frequency_features() -> dict[str, Column]:
    """Return the joined ``FREQUENCIES`` columns and the log-scaled location frequency."""
    return {
        **{name: col(name) for name in FREQUENCIES},
        "log_geo_freq": log1p("geohash_freq"),
    }


def compute_target_profile(
    train_df: DataFrame,
    target_levels: Collection[Level] = TARGET_LEVELS,
    n_folds: int = N_FOLDS,
) -> DataFrame:
    """Compute label statistics per category in a single aggregation over all levels and folds.

    Returns the overall mean and standard deviation, plus an out-of-fold mean for each fold. The
    out-of-fold means are aggregated directly, so a fold's own labels cannot leak in even through
    rounding error. The ``fold`` column is not required when ``n_folds`` is 0.
    """
    agg_exprs = (
        expr(f"{sql_expr} AS {name}")
        for name, sql_expr in _target_agg_exprs(n_folds).items()
    )
    return explode_levels(train_df, target_levels).groupBy(*PROFILE_KEY).agg(*agg_exprs)


def target_statistics(
    target_levels: Collection[Level] = TARGET_LEVELS, n_folds: int = N_FOLDS
) -> dict[str, Statistic]:
    """Return the statistics that must be joined for ``target_means`` and ``target_spreads``."""
    return {
        f"{level.keys[0]}_{name}": Statistic(level, name)
        for level in target_levels
        for name in _target_agg_exprs(n_folds)
    }


def with_target_statistics(
    df: DataFrame,
    train_df: DataFrame,
    target_levels: Collection[Level] = TARGET_LEVELS,
    n_folds: int = N_FOLDS,
) -> DataFrame:
    """Compute the target profile of ``train_df``, join it to ``df`` and add ``train_mean``."""
    store, train_mean = run_concurrently(
        df.sparkSession,
        lambda: store_profile(
            compute_target_profile(with_category_keys(train_df), target_levels, n_folds)
        ),
        lambda: compute_mean_label(train_df),
    )
    joined_df = attach(
        with_category_keys(df), store, target_statistics(target_levels, n_folds)
    )
    return with_constant(joined_df, "train_mean", train_mean)


def mean_outside_fold(key: str, n_folds: int = N_FOLDS) -> Column:
    """Return the category's out-of-fold mean label, or its overall mean for rows with no fold."""
    when_clauses = " ".join(
        f"WHEN {fold} THEN {key}_label_mean_without_{fold}" for fold in range(n_folds)
    )
    overall_mean = f"{key}_label_mean"
    return expr(
        f"CASE fold {when_clauses} ELSE {overall_mean} END" if n_folds else overall_mean
    )


def target_means(
    target_levels: Collection[Level] = TARGET_LEVELS, n_folds: int = N_FOLDS
) -> dict[str, Column]:
    """Return each category's ``mean_outside_fold``, falling back to ``train_mean`` when null.

    Folds are grouped by location, so ``geohash_te`` equals ``train_mean`` on every training row.
    """
    return {
        f"{key}_te": coalesce(mean_outside_fold(key, n_folds), "train_mean")
        for (key,) in (level.keys for level in target_levels)
    }


def target_spreads(
    target_levels: Collection[Level] = TARGET_LEVELS,
) -> dict[str, Column]:
    """Return each category's label standard deviation, or 0 if it has fewer than two labels.

    This is not computed out of fold: it includes the row's own label.
    """
    return {
        f"{key}_te_std": expr(f"coalesce({key}_label_std, 0)")
        for (key,) in (level.keys for level in target_levels)
    }


def _target_agg_exprs(n_folds: int) -> dict[str, str]:
    return {
        "label_mean": "avg(demand)",
        "label_std": "stddev_samp(demand)",
        **{
            f"label_mean_without_{fold}": f"avg(if(fold = {fold}, NULL, demand))"
            for fold in range(n_folds)
        },
    }
