"""Baseline lookup forecasts that predict the mean of the most specific group with data."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, count

from panelcast.concurrency import run_concurrently
from panelcast.functions.numeric import first_non_null_position
from panelcast.operators.levels import HOUR, Level
from panelcast.operators.lookup import (
    attach,
    fit_lookup,
    level_means,
    look_up,
    store_profile,
)
from panelcast.operators.profiles import build_profile
from panelcast.operators.rows import (
    history_until,
    filter_lag_day_rows,
    compute_mean_label,
    with_constant,
)
from panelcast.plans.inputs import read_tables
from panelcast.settings import DEFAULT_TIMELINE, Timeline
from panelcast.sources.schemas import EVENTS, HISTORY, TEST, TRAIN
from panelcast.sources.tables import read_table

EVENT_LEVELS = (Level("user_hour", "user_id", "hour"), Level("user", "user_id"), HOUR)
EVENT_FORECAST_DATE = date(2024, 1, 30)


def history_lookup_forecast(
    spark: SparkSession, data_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Forecast each test row from history only, reporting which of six fallback levels matched."""
    history_df, test_df = read_tables(spark, data_dir, HISTORY, TEST)
    forecast_df = look_up(test_df, fit_lookup(history_until(history_df, timeline)))
    return forecast_df.select("row_index", "geohash", "clock", "forecast", "level_used")


def previous_day_forecast(
    spark: SparkSession, data_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Forecast each test row from lag-day labels, falling back to the training mean (level 7)."""
    train_df, test_df = read_tables(spark, data_dir, TRAIN, TEST)
    lookup_store, train_mean = run_concurrently(
        spark,
        lambda: fit_lookup(filter_lag_day_rows(train_df, timeline)),
        lambda: compute_mean_label(train_df),
    )
    forecast_df = look_up(
        with_constant(test_df, "train_mean", train_mean),
        lookup_store,
        default="train_mean",
    )
    return forecast_df.select("row_index", "forecast", "level_used")


def events_lookup_forecast(
    spark: SparkSession, data_dir: str, forecast_date: date = EVENT_FORECAST_DATE
) -> DataFrame:
    """Forecast a date's mean event value per user and hour via history and previous-day lookups."""
    lag_date = forecast_date - timedelta(days=1)
    events_df = (
        read_table(spark, data_dir, EVENTS)
        .filter("user_id IS NOT NULL AND ts IS NOT NULL AND abs(value) < double('inf')")
        .selectExpr("user_id", "cast(ts AS date) AS day", "hour(ts) AS hour", "value")
    )
    day = col("day")
    windows = {"history": day < lag_date, "previous_day": day == lag_date}
    fallback_chains = {
        window: level_means(EVENT_LEVELS, f"{window}_mean") for window in windows
    }
    means = fallback_chains["history"] | fallback_chains["previous_day"]
    profile_df = build_profile(
        events_df.filter(day <= lag_date), means.values(), windows, "value"
    )

    actuals_df = (
        events_df.filter(day == forecast_date)
        .groupBy("user_id", "hour")
        .agg(count("*").alias("n_events"), avg("value").alias("actual"))
    )
    forecast_cols = []
    for window, chain in fallback_chains.items():
        forecast_cols.append(coalesce(*chain).alias(f"{window}_forecast"))
        forecast_cols.append(first_non_null_position(chain).alias(f"{window}_level"))
    return attach(actuals_df, store_profile(profile_df), means).select(
        *actuals_df.columns, *forecast_cols
    )
