"""Diagnostic reports on forecast reliability: coverage, fallbacks, drift and leakage."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    floor,
    inline,
    isnotnull,
    least,
    lit,
    pmod,
    posexplode,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from panelcast.concurrency import run_concurrently
from panelcast.features import history, leakage
from panelcast.features.table import feature_names, fit_features, pack_features
from panelcast.functions.numeric import first_non_null_position
from panelcast.operators.folds import assign_balanced_folds, with_folds
from panelcast.operators.levels import GEO_LEVELS, explode_levels
from panelcast.operators.lookup import attach, fit_lookup, level_means
from panelcast.operators.moments import Moments
from panelcast.operators.rows import (
    TEST_ROLE,
    TRAIN_ROLE,
    history_until,
    compute_mean_label,
)
from panelcast.plans.inputs import read_inputs, read_tables
from panelcast.settings import DEFAULT_TIMELINE, N_FOLDS, Timeline
from panelcast.sources.schemas import HISTORY, TRAIN
from panelcast.sources.tables import create_literal_table, read_table

# Highest volatility band. Bands are ``daily_cv`` buckets of width 0.1.
TOP_BAND = 5

# Features with a training standard deviation below this threshold are treated as constant.
LEAST_DEVIATION = 1e-6


def fallback_level_accuracy(
    spark: SparkSession, data_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Report coverage, usage and RMSE on the training rows for each history fallback level."""
    readings, train = read_tables(spark, data_dir, HISTORY, TRAIN)
    means = level_means()
    df = attach(train, fit_lookup(history_until(readings, timeline)), means)

    def build_level_metrics(level_no: int, mean_col: str) -> Column:
        squared_error = (col(mean_col) - col("demand")) ** 2
        squared_error_if_used = when(col("level_used") == level_no, squared_error)
        return struct(
            lit(level_no).alias("level_no"),
            count(squared_error).alias("n_available"),
            sqrt(avg(squared_error)).alias("rmse_available"),
            count(squared_error_if_used).alias("n_used"),
            sqrt(avg(squared_error_if_used)).alias("rmse_used"),
        )

    level_metrics = array(
        *(build_level_metrics(*level) for level in enumerate(means, start=1))
    )
    return (
        df.withColumn("level_used", first_non_null_position(means))
        .agg(level_metrics.alias("per_level"))
        .select(inline("per_level"))
    )


def error_by_volatility(
    spark: SparkSession, data_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Report the history lookup's error on the training rows by daily volatility band.

    Band -1 contains locations with fewer than two days of history.
    """
    readings, train = read_tables(spark, data_dir, HISTORY, TRAIN)
    statistics = history.FALLBACK_MEANS | history.select_statistics(
        "daily_geo_mean", "daily_geo_std"
    )
    error = history.contrast_features()["h_lookup"] - col("demand")
    cv_bucket = floor(10 * history.daily_variation_features()["daily_cv"])
    band = least(coalesce(cv_bucket, lit(-1)), lit(TOP_BAND)).cast("int")
    errors_df = (
        history.with_statistics(train, readings, statistics, timeline)
        .select(band.alias("band"), "geohash", "demand", error.alias("error"))
        .filter(isnotnull("error"))
    )
    return errors_df.groupBy("band").agg(
        count_distinct("geohash").alias("n_locations"),
        count("*").alias("n_rows"),
        avg("demand").alias("mean_demand"),
        avg("error").alias("bias"),
        sqrt(avg(col("error") ** 2)).alias("rmse"),
    )


def cold_start_coverage(
    spark: SparkSession, data_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Count test locations, areas and rows by their coverage in the training set and history."""
    readings, train, test = read_inputs(spark, data_dir)
    valid_history = history_until(readings, timeline).dropna(
        subset=["geohash", "demand"]
    )
    occurrences = (
        test.selectExpr(
            "geohash", "1L AS n_rows", "false AS in_train", "false AS in_history"
        )
        .union(train.selectExpr("geohash", "0L", "true", "false"))
        .union(valid_history.selectExpr("geohash", "0L", "false", "true"))
    )
    n_rows = F.sum("n_rows").alias("n_rows")
    coverage_flags = [F.max(flag).alias(flag) for flag in ("in_train", "in_history")]
    return (
        explode_levels(
            occurrences.groupBy("geohash").agg(n_rows, *coverage_flags), GEO_LEVELS
        )
        .groupBy(col("profile_level").alias("key_level"), "geo_key")
        .agg(n_rows, *coverage_flags)
        .filter("n_rows > 0")
        .groupBy("key_level", "in_train", "in_history")
        .agg(count("*").alias("n_keys"), n_rows)
    )


def fold_leakage_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the R2 of out-of-fold location and area means when splitting by location or by row.

    Splitting by row leaks a location's labels into its own encoding, which inflates the score.
    All metrics are derived from the moments per key and fold, avoiding a join back to the rows.
    """
    train = read_table(spark, data_dir, TRAIN)
    folds, train_mean = run_concurrently(
        spark, lambda: assign_balanced_folds(train), lambda: compute_mean_label(train)
    )
    label_moments = Moments("demand")
    row_fold = pmod("row_index", lit(N_FOLDS)).cast("int").alias("by_row")
    partial_aggs = with_folds(
        train.groupBy("geohash", row_fold).agg(*label_moments.summarise()), folds
    )
    unpivot_expr = (
        "stack(2, 'by_location', fold, 'by_row', by_row) AS (scheme, scheme_fold)"
    )
    key_cols = ("scheme", "profile_level", "geo_key")
    grouped = explode_levels(
        partial_aggs.selectExpr("*", unpivot_expr), GEO_LEVELS
    ).groupBy(*key_cols, "scheme_fold")

    def sum_other_folds(column: str) -> Column:
        return F.sum(column).over(Window.partitionBy(*key_cols)) - col(column)

    encoded_df = grouped.agg(*label_moments.merge()).withColumn(
        "encoding",
        try_divide(sum_other_folds("demand_sum"), sum_other_folds("demand_n")),
    )
    n_matched = when(isnotnull("encoding"), col("demand_n")).otherwise(0)
    squared_errors = label_moments.squared_errors(coalesce("encoding", lit(train_mean)))
    scores = encoded_df.groupBy("scheme", col("profile_level").alias("key_level")).agg(
        F.sum(n_matched).alias("n_matched"),
        F.sum(squared_errors).alias("sse"),
        *label_moments.merge(),
    )
    scheme_levels = product(
        ("by_location", "by_row"), (level.name for level in GEO_LEVELS)
    )
    r2 = 1 - try_divide("sse", label_moments.statistic("sst"))
    return (
        create_literal_table(spark, scheme_levels, "scheme string, key_level string")
        .join(scores, ["scheme", "key_level"], "left")
        .select(
            "scheme",
            "key_level",
            zeroifnull("n_matched").alias("n_matched"),
            r2.alias("r2"),
        )
    )


def leakage_audit(
    spark: SparkSession, data_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Perturb demand that features must not depend on and count the changes; raise on leakage."""
    findings = leakage.audit_leakage(*read_inputs(spark, data_dir), timeline)
    schema = (
        "guard string, n_guarded bigint, guarded_changed bigint, other_changed bigint"
    )
    return create_literal_table(spark, findings, schema)


def train_test_feature_shift(
    spark: SparkSession, data_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Report each feature's null rate and mean in the training and test sets.

    The shift between the means is measured in training standard deviations.
    """
    _, features_df = fit_features(*read_inputs(spark, data_dir), timeline)
    feature_cols = feature_names(features_df)
    exploded_df = features_df.select(
        "role", posexplode(pack_features(feature_cols, "double")).alias("at", "value")
    )

    def mask_by_role(role: str, expr: str) -> str:
        return f"if(role = '{role}', {expr}, NULL)"

    roles = (TRAIN_ROLE, TEST_ROLE)
    agg_exprs = [
        *(
            f"avg({mask_by_role(role, 'int(value IS NULL)')}) AS {role}_missing"
            for role in roles
        ),
        *(f"avg({mask_by_role(role, 'value')}) AS {role}_mean" for role in roles),
        f"stddev_samp({mask_by_role(TRAIN_ROLE, 'value')}) AS train_std",
    ]
    mean_shift = (col("test_mean") - col("train_mean")) / col("train_std")
    return (
        create_literal_table(spark, enumerate(feature_cols), "at int, feature string")
        .join(exploded_df.groupBy("at").agg(*map(F.expr, agg_exprs)), "at", "left")
        .withColumn("mean_shift", when(col("train_std") >= LEAST_DEVIATION, mean_shift))
        .drop("at")
    )
