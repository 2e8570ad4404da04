"""Jobs that build stored tables from the history and update them incrementally."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from panelcast.concurrency import run_concurrently
from panelcast.features import history, profile_store
from panelcast.features.point_in_time import point_in_time_hourly_means
from panelcast.operators.day_ahead import forecast_day
from panelcast.operators.levels import LOCATION_HOUR, PROFILE_KEY, Statistic
from panelcast.operators.profiles import with_level_keys
from panelcast.plans.inputs import read_tables
from panelcast.settings import DAYS_PER_WEEK, DEFAULT_TIMELINE, SettingsError, Timeline
from panelcast.sources.schemas import FEED, HISTORY
from panelcast.sources.scratch import resolve_output_folder
from panelcast.sources.stored_table import StoredTable
from panelcast.sources.tables import read_table
from panelcast.stores.rolling_profile import RollingProfile
from panelcast.stores.slot_history import (
    DAY_PARTITION,
    SLOT_KEY,
    Quarantine,
    SlotHistory,
)


def profile_store_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    timeline: Timeline = DEFAULT_TIMELINE,
) -> DataFrame:
    """Aggregate the history into stored profiles at ten levels and return their main statistics.

    The store has every statistic the features need, so forecasts can use it instead of raw history.
    """
    folder = resolve_output_folder(spark, output_dir, "profile-store")
    store = profile_store.build_profile_store(
        read_table(spark, data_dir, HISTORY), folder, timeline
    )
    return profile_store.read_levels(store).selectExpr(
        *PROFILE_KEY,
        "cnt AS n_values",
        "mean AS demand_mean",
        "std AS demand_std",
        "recent_mean",
        "weekday_mean AS same_weekday_mean",
    )


def profile_store_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    timeline: Timeline = DEFAULT_TIMELINE,
    new_days: int = DAYS_PER_WEEK,
) -> DataFrame:
    """Advance a profile store to ``new_days`` past the cutoff and return its hourly profiles.

    Reuses the ``profile_store_build`` store in ``output_dir``, or builds one there if none exists.
    """
    if new_days < 1:
        raise SettingsError("new_days must be positive")
    history_df = read_table(spark, data_dir, HISTORY)
    profile = _open_rolling_profile(
        history_df, resolve_output_folder(spark, output_dir, "profile-store"), timeline
    )
    profile.advance(history_df, timeline.cutoff_day + new_days)
    statistics = {
        "n_values": Statistic(LOCATION_HOUR, "cnt"),
        "n_added": Statistic(LOCATION_HOUR, "n_added"),
        **history.select_statistics(
            "hgh_mean", "hgh_std", "hgh_min", "hgh_max", "recent_gh_mean"
        ),
    }
    hourly_df = profile.table.read([LOCATION_HOUR.name])
    return with_level_keys(
        hourly_df, LOCATION_HOUR, statistics, {"geohash": "string", "hour": "int"}
    )


def daily_forecast_cycle(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    timeline: Timeline = DEFAULT_TIMELINE,
    new_days: int = DAYS_PER_WEEK,
) -> DataFrame:
    """For each day, publish a forecast for all locations and slots, then advance the profile store.

    See ``profile_store_refresh`` for ``output_dir``. An interrupted run resumes where it stopped.
    """
    history_df = read_table(spark, data_dir, HISTORY)
    folder = resolve_output_folder(spark, output_dir, "profile-store")
    profile = _open_rolling_profile(history_df, folder, timeline)
    forecast_table = StoredTable(spark, f"{folder}/forecasts", DAY_PARTITION)
    while True:
        cutoff_day = profile.timeline.cutoff_day
        if forecast_table.properties.get("cutoff_day") != cutoff_day:
            forecast_table.append(
                forecast_day(profile.table, history_df), cutoff_day=cutoff_day
            )
        if cutoff_day >= timeline.cutoff_day + new_days:
            return forecast_table.read()
        profile.advance(history_df, cutoff_day + 1)


def history_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into a stored history with one demand value per location, day and slot.

    Only the first run loads the history. Invalid rows from either source are quarantined.
    """
    history_df, feed_df = read_tables(spark, data_dir, HISTORY, FEED)
    folder = resolve_output_folder(spark, output_dir, "slot-history")
    slot_history = SlotHistory(spark, f"{folder}/history")
    quarantine = Quarantine(spark, f"{folder}/quarantine")
    run_concurrently(
        spark,
        lambda: slot_history.seed(history_df),
        lambda: quarantine.seed(history_df),
    )
    run_concurrently(
        spark, lambda: slot_history.merge(feed_df), lambda: quarantine.add(feed_df)
    )
    change_type = when(col("seeded"), "updated").otherwise("inserted")
    outcome = when(isnull("message_id"), "kept").otherwise(change_type)
    return slot_history.table.read().select(
        *SLOT_KEY, "demand", "message_id", outcome.alias("outcome")
    )


def point_in_time_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    timeline: Timeline = DEFAULT_TIMELINE,
) -> DataFrame:
    """Store each past day's hourly mean features, using only data available at forecast time."""
    features_df = point_in_time_hourly_means(
        read_table(spark, data_dir, HISTORY), timeline
    )
    folder = resolve_output_folder(spark, output_dir, "point-in-time-features")
    return StoredTable(spark, folder).replace(features_df).read()


def _open_rolling_profile(
    history_df: DataFrame, folder: str, timeline: Timeline
) -> RollingProfile:
    spark = history_df.sparkSession
    if not StoredTable(spark, folder).exists:
        profile_store.build_profile_store(history_df, folder, timeline)
    profile = RollingProfile(spark, folder)
    if replace(profile.timeline, forecast_day=timeline.forecast_day) != timeline:
        raise SettingsError(
            f"{folder} has the windows of {profile.timeline}, not of {timeline}"
        )
    return profile
