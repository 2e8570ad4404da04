"""Build the 122 model features from statistics that are fitted once and saved to a store.

Training, batch scoring and streaming all use ``build_features``, which prevents training-serving
skew. Extra numeric columns present in both the training and test data are passed through as
additional features.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from panelcast.concurrency import repartition_to_cores, run_concurrently
from panelcast.features import encodings, history, previous_day, profile_store, row
from panelcast.operators.folds import assign_balanced_folds, fold_if_train, with_folds
from panelcast.operators.levels import LOCATION, PROFILE_KEY, Statistic, explode_levels
from panelcast.operators.lookup import attach, store_profile
from panelcast.operators.profiles import merge_profiles
from panelcast.operators.quantiles import exact_median
from panelcast.operators.rows import (
    ROW_KEY,
    TEST_ROLE,
    compute_mean_label,
    union_train_test,
    with_constant,
    with_role,
)
from panelcast.settings import DEFAULT_TIMELINE, N_FOLDS, Timeline
from panelcast.sources.stored_table import StoredTable
from panelcast.sources.tables import InputError, get_extra_columns

NON_FEATURES = (*ROW_KEY, "geohash", "demand", "fold")

# Features that depend on the road and weather columns, which raw readings do not have.
COVARIATE_FEATURES = (
    *("lanes", "lanes_x_large", "lanes_te", "lanes_te_std"),
    *("temperature", "temp_x_lanes", "temp_x_landmark", "temp_sq"),
    *("large_vehicles_enc", "landmarks_enc", "road_weather", "road_lanes"),
    *("road_type_enc", "road_type_enc_te", "road_type_enc_te_std"),
    *("weather_enc", "weather_enc_te", "weather_enc_te_std"),
)


def fit_features(
    history_source: profile_store.HistorySource,
    train_df: DataFrame,
    test_df: DataFrame,
    timeline: Timeline = DEFAULT_TIMELINE,
    n_folds: int = N_FOLDS,
    output_dir: str | None = None,
) -> tuple[StoredTable, DataFrame]:
    """Fit all statistics and return their store along with the train and test feature table.

    The history, lag-day, frequency, target and fold profiles are merged before being stored, so
    the rows need one join per level instead of one per level and feature group.
    """
    combined_df = union_train_test(train_df, test_df)
    history_profiles, lag_profile_df, folds_df, train_mean, temperature_median = (
        run_concurrently(
            train_df.sparkSession,
            lambda: profile_store.get_history_profiles(history_source, timeline),
            lambda: previous_day.profile(train_df, timeline=timeline),
            lambda: assign_balanced_folds(train_df, n_folds=n_folds),
            lambda: compute_mean_label(train_df),
            lambda: exact_median(combined_df, "temperature"),
        )
    )
    keyed_train_df = encodings.with_category_keys(with_folds(train_df, folds_df))
    target_profile_df = encodings.compute_target_profile(
        keyed_train_df, n_folds=n_folds
    )
    fold_profile_df = explode_levels(folds_df, [LOCATION]).select(*PROFILE_KEY, "fold")
    store = store_profile(
        merge_profiles(
            [
                lag_profile_df,
                *history_profiles.parts,
                encodings.compute_frequency_profile(combined_df),
                target_profile_df,
                fold_profile_df,
            ]
        ),
        output_dir,
        timeline=asdict(timeline),
        n_folds=n_folds,
        train_mean=train_mean,
        temperature_median=temperature_median,
        history=history_profiles.summary,
        extras=sorted(set(get_extra_columns(train_df)) & set(test_df.columns)),
    )
    return store, build_features(combined_df, store)


def build_features(df: DataFrame, store: StoredTable) -> DataFrame:
    """Return ``NON_FEATURES`` and all features for role-tagged rows, using only the fitted store."""
    properties = store.properties
    if missing_columns := [
        name for name in properties["extras"] if name not in df.columns
    ]:
        raise InputError(
            f"the rows lack the numeric columns {', '.join(missing_columns)}"
        )
    statistics = (
        history.STATISTICS
        | previous_day.STATISTICS
        | encodings.FREQUENCIES
        | encodings.target_statistics(n_folds=properties["n_folds"])
        | {"fold": Statistic(LOCATION, "fold")}
    )
    feature_exprs = (
        row.time_features()
        | row.geohash_digits()
        | row.temperature_products()
        | encodings.frequency_features()
        | history.derived_features()
        | previous_day.features(Timeline(**properties["timeline"]))
        | encodings.target_means(n_folds=properties["n_folds"])
        | encodings.target_spreads()
    )
    passthrough_columns = [
        "day_no",
        "lanes",
        "temperature",
        *row.category_codes(),
        *history.LOOKED_UP,
    ]

    df = row.fill_missing(
        repartition_to_cores(df), "temperature", properties["temperature_median"]
    )
    df = attach(encodings.with_category_keys(df), store, statistics)
    df = df.withColumn("fold", fold_if_train())
    df = with_constant(df, "train_mean", properties["train_mean"]).withColumns(
        feature_exprs
    )
    return df.selectExpr(
        *NON_FEATURES,
        *sorted([*passthrough_columns, *properties["extras"], *feature_exprs]),
    )


def request_features(requests_df: DataFrame, store: StoredTable) -> DataFrame:
    """Build features for a batch or streaming DataFrame of raw forecast requests."""
    return build_features(
        with_constant(with_role(requests_df, TEST_ROLE), "demand", None), store
    )


def feature_names(features_df: DataFrame) -> list[str]:
    """Return the feature column names in feature matrix order (sorted by name)."""
    return sorted(set(features_df.columns) - set(NON_FEATURES))


def pack_features(columns: Sequence[str], dtype: str = "float") -> Column:
    """Pack the given feature columns into one array column, keeping missing values as nulls."""
    return expr(f"array({', '.join(f'cast({name} AS {dtype})' for name in columns)})")
