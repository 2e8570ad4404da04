"""Jobs that compute individual feature groups and the full feature table.

Unless documented otherwise, each job returns one row per training row (role ``train``) and per
test row (role ``test``).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_compact, col, isnull, size

from panelcast.features import encodings, history, previous_day, row
from panelcast.features.table import feature_names, fit_features, pack_features
from panelcast.functions import geohash
from panelcast.operators.folds import (
    assign_balanced_folds,
    assign_hashed_folds,
    with_folds,
)
from panelcast.operators.levels import Statistic, with_derived_keys
from panelcast.operators.lookup import attach, store_profile
from panelcast.operators.quantiles import approximate_median, exact_median
from panelcast.operators.rows import (
    ROW_KEY,
    compute_mean_label,
    union_train_test,
    with_constant,
)
from panelcast.plans.inputs import read_inputs, read_train_test, read_tables
from panelcast.settings import DEFAULT_TIMELINE, Timeline
from panelcast.sources.forecast_files import write_report
from panelcast.sources.schemas import TEST, TRAIN
from panelcast.sources.scratch import resolve_output_folder
from panelcast.sources.tables import read_table


def stack_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union train and test, adding the mean training label used as the final fallback."""
    train, test = read_tables(spark, data_dir, TRAIN, TEST)
    return with_constant(
        union_train_test(train, test), "train_mean", compute_mean_label(train)
    )


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hour, time slot, their cyclic encodings and time-of-day flags."""
    return with_derived_keys(read_train_test(spark, data_dir)).select(
        *ROW_KEY, *_alias_columns(row.time_features())
    )


def geohash_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's geohash prefixes and the digits that locate its cell within them."""
    char_cols = {
        f"geo_char{pos}": geohash.character(col("geohash"), pos) for pos in (5, 6)
    }
    return with_derived_keys(read_train_test(spark, data_dir)).select(
        *ROW_KEY,
        "geo_prefix4",
        "geo_prefix5",
        *_alias_columns(char_cols | row.geohash_digits()),
    )


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the road, weather, vehicle and landmark categories as fixed and composite codes."""
    return read_train_test(spark, data_dir).select(
        *ROW_KEY, *_alias_columns(row.category_codes())
    )


def temperature_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute temperature with the exact median over train and test, and add interaction terms."""
    df = read_train_test(spark, data_dir)
    flagged_df = df.withColumns(
        {"was_missing": isnull("temperature"), **row.category_codes()}
    )
    imputed_df = row.fill_missing(
        flagged_df, "temperature", exact_median(df, "temperature")
    )
    interaction_cols = _alias_columns(row.temperature_products())
    return imputed_df.select(*ROW_KEY, "was_missing", "temperature", *interaction_cols)


def approx_temperature_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute temperature with a single-pass approximate median, also returning observed values."""
    df = read_train_test(spark, data_dir).selectExpr(
        *ROW_KEY, "temperature AS observed", "temperature"
    )
    return row.fill_missing(df, "temperature", approximate_median(df, "temperature"))


def frequency_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency-encode each row's geohash and its two prefixes over train and test combined."""
    df = read_train_test(spark, data_dir)
    encoded_df = attach(
        df,
        store_profile(encodings.compute_frequency_profile(df)),
        encodings.FREQUENCIES,
    )
    return encoded_df.select(*ROW_KEY, *_alias_columns(encodings.frequency_features()))


def location_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per training location, assigned to one of five folds balanced by row count."""
    return assign_balanced_folds(read_table(spark, data_dir, TRAIN))


def approx_balanced_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per training location, assigned to a fold by hashing its geohash."""
    return assign_hashed_folds(read_table(spark, data_dir, TRAIN))


def target_encoding_out_of_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold mean target encodings of the nine categories for each training row."""
    train = read_table(spark, data_dir, TRAIN)
    train = with_folds(train, assign_balanced_folds(train))
    encoded_df = encodings.with_target_statistics(train, train)
    return encoded_df.select(
        "row_index", "fold", *_alias_columns(encodings.target_means())
    )


def target_encoding_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean target encodings of each test row's nine categories, fit on all training rows."""
    train, test = read_tables(spark, data_dir, TRAIN, TEST)
    encoded_df = encodings.with_target_statistics(test, train, n_folds=0)
    return encoded_df.select(
        "row_index", *_alias_columns(encodings.target_means(n_folds=0))
    )


def target_spread_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dispersion of the label within each of a row's nine categories."""
    train, test = read_tables(spark, data_dir, TRAIN, TEST)
    encoded_df = encodings.with_target_statistics(
        union_train_test(train, test), train, n_folds=0
    )
    return encoded_df.select(*ROW_KEY, *_alias_columns(encodings.target_spreads()))


def history_profile_features(
    spark: SparkSession, data_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Return each row's 36 long-run history statistics across ten aggregation levels."""
    other_level_cols = [
        column for column in history.LONG_RUN if column not in history.BY_LOCATION
    ]
    return _with_history_statistics(spark, data_dir, history.LONG_RUN, timeline).select(
        *ROW_KEY,
        *history.BY_LOCATION,
        *_alias_columns(history.dispersion_features()),
        *other_level_cols,
    )


def history_contrast_features(
    spark: SparkSession, data_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Return contrasts between fine and coarse history means, and the most granular non-null mean."""
    df = _with_history_statistics(spark, data_dir, history.FALLBACK_MEANS, timeline)
    return df.select(*ROW_KEY, *_alias_columns(history.contrast_features()))


def recent_trend_features(
    spark: SparkSession, data_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Return recent demand statistics and their deviation from the long-run mean."""
    statistics = history.RECENT | history.select_statistics(
        "hgeo_mean", "hgts_mean", "hgh_mean"
    )
    df = _with_history_statistics(spark, data_dir, statistics, timeline)
    return df.select(
        *ROW_KEY, *history.RECENT, *_alias_columns(history.trend_features())
    )


def same_weekday_features(
    spark: SparkSession, data_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Return historical demand on the anchor day's weekday, by location and by location and hour."""
    df = _with_history_statistics(spark, data_dir, history.SAME_WEEKDAY, timeline)
    return df.select(*ROW_KEY, *history.SAME_WEEKDAY)


def stability_support_features(
    spark: SparkSession, data_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Return the volatility and sample size of each row's history as reliability features."""
    statistics = (
        history.DAY_TO_DAY | history.DAILY_MEAN | history.select_statistics("hgeo_cnt")
    )
    return _with_history_statistics(spark, data_dir, statistics, timeline).select(
        *ROW_KEY,
        "daily_geo_std",
        *_alias_columns(history.daily_variation_features()),
        "hourly_vol",
        *_alias_columns(history.support_features()),
    )


def previous_day_features(
    spark: SparkSession, data_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Return the 17 previous-day features, masked on the lag day to prevent target leakage."""
    train, test = read_tables(spark, data_dir, TRAIN, TEST)
    df = previous_day.with_statistics(
        union_train_test(train, test), train, timeline=timeline
    )
    return df.select(*ROW_KEY, *_alias_columns(previous_day.features(timeline)))


def feature_table_build(
    spark: SparkSession,
    data_dir: str,
    timeline: Timeline = DEFAULT_TIMELINE,
    profile_dir: str | None = None,
) -> DataFrame:
    """Build the feature table: row key, location, label, fold and all 122 feature columns."""
    _, features_df = fit_features(*read_inputs(spark, data_dir, profile_dir), timeline)
    return features_df


def feature_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    timeline: Timeline = DEFAULT_TIMELINE,
) -> DataFrame:
    """Pack the features into one single-precision array per row, for use with any model.

    The feature order is written to a report and to the ``features`` column metadata.
    """
    features_df = feature_table_build(spark, data_dir, timeline)
    metadata = {"feature_names": feature_names(features_df)}
    write_report(
        spark, resolve_output_folder(spark, output_dir, "feature-matrix"), metadata
    )
    feature_array = pack_features(metadata["feature_names"]).alias(
        "features", metadata=metadata
    )
    n_missing = size("features") - size(array_compact("features"))
    return features_df.select(*ROW_KEY, "demand", feature_array).withColumn(
        "n_missing", n_missing
    )


def _with_history_statistics(
    spark: SparkSession,
    data_dir: str,
    statistics: Mapping[str, Statistic],
    timeline: Timeline,
) -> DataFrame:
    readings, train, test = read_inputs(spark, data_dir)
    return history.with_statistics(
        union_train_test(train, test), readings, statistics, timeline
    )


def _alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
