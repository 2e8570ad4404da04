"""Day-ahead forecasts from a stored profile and the previous day's readings.

Processing uses one row per location and hour, exploded into four time slots only in the last step.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    inline,
    lit,
    struct,
    when,
)

from panelcast.concurrency import run_concurrently
from panelcast.functions.clock import HOURS_PER_DAY, SLOT_MINUTES, SLOTS_PER_HOUR
from panelcast.functions.numeric import first_non_null_position
from panelcast.operators.levels import (
    LOCATION,
    LOCATION_HOUR,
    PROFILE_KEY,
    with_derived_keys,
)
from panelcast.operators.lookup import (
    FALLBACK_LEVELS,
    attach,
    level_means,
    store_profile,
)
from panelcast.operators.profiles import build_profile, merge_profiles, union_by_name
from panelcast.operators.rows import filter_lag_day_rows, compute_mean_label
from panelcast.stores.rolling_profile import IncrementalProfileStore

# Coarse fallback levels start at LOCATION. The two fine levels are location-clock and location-hour.
_N_FINE_LEVELS = FALLBACK_LEVELS.index(LOCATION)
_COARSE_LEVELS = FALLBACK_LEVELS[_N_FINE_LEVELS:]

# Buckets for an hour's clock values: one per slot start in unpadded form, and one for all others.
_PARTS = range(SLOTS_PER_HOUR + 1)


def forecast_day(store: IncrementalProfileStore, readings_df: DataFrame) -> DataFrame:
    """Compute the history and previous-day forecasts for the store's forecast day.

    Covers every slot of every location with a value. Only the lag day of ``readings_df`` is read.
    """
    lag_day_df = filter_lag_day_rows(readings_df, store.timeline)
    hourly_df = _build_coarse_forecasts(store, lag_day_df).join(
        _aggregate_fine_levels(store, lag_day_df), LOCATION_HOUR.keys, "left"
    )

    def get_fine_means(source: str, slot: int) -> list[Column]:
        return [
            _mean_of_parts([f"{source}_{slot}"]),
            _mean_of_parts(f"{source}_{part}" for part in _PARTS),
        ]

    def build_slot_forecast(slot: int) -> Column:
        clock_mean, hour_mean = get_fine_means("past", slot)
        level = when(clock_mean.isNotNull(), 1).when(hour_mean.isNotNull(), 2)
        return struct(
            (col("hour") * SLOTS_PER_HOUR + slot).alias("time_slot"),
            coalesce(clock_mean, hour_mean, "coarse_past").alias("history_forecast"),
            level.otherwise(col("coarse_level")).alias("level_used"),
            coalesce(*get_fine_means("lag", slot), "coarse_lag").alias(
                "previous_day_forecast"
            ),
        )

    return hourly_df.select(
        lit(store.timeline.forecast_day).alias("day_no"),
        "geohash",
        inline(array(*map(build_slot_forecast, range(SLOTS_PER_HOUR)))),
        _mean_of_parts(["recent"]).alias("recent_gh_mean"),
        _mean_of_parts(["weekday"]).alias("same_dow_gh"),
    )


def _build_coarse_forecasts(
    store: IncrementalProfileStore, lag_day_df: DataFrame
) -> DataFrame:
    """Build the fallbacks of both forecasts for every hour of every location with a value."""
    past_levels = level_means(_COARSE_LEVELS)
    lag_levels = level_means(_COARSE_LEVELS, "lag_mean")
    profiles = [
        store.read([level.name for level in _COARSE_LEVELS], [*PROFILE_KEY, "mean"]),
        build_profile(lag_day_df, past_levels.values()).withColumnRenamed(
            "mean", "lag_mean"
        ),
    ]
    stored_profile, lag_day_mean = run_concurrently(
        store.spark,
        lambda: store_profile(merge_profiles(profiles)),
        lambda: compute_mean_label(lag_day_df),
    )
    locations_df = stored_profile.read([LOCATION.name]).filter(
        "coalesce(mean, lag_mean) IS NOT NULL"
    )
    hour_col = explode(lit(list(range(HOURS_PER_DAY)))).alias("hour")
    hourly_df = locations_df.select(col("geo_key").alias("geohash"), hour_col)
    return attach(hourly_df, stored_profile, past_levels | lag_levels).select(
        *LOCATION_HOUR.keys,
        coalesce(*past_levels).alias("coarse_past"),
        (first_non_null_position(past_levels) + _N_FINE_LEVELS).alias("coarse_level"),
        coalesce(*lag_levels, lit(lag_day_mean)).alias("coarse_lag"),
    )


def _aggregate_fine_levels(
    store: IncrementalProfileStore, lag_day_df: DataFrame
) -> DataFrame:
    """Aggregate counts and sums by location and hour, shuffling the large levels only once."""
    lag_exprs = "bigint(demand IS NOT NULL) AS lag_counts", "demand AS lag_sums"
    past_df = store.clock_sums().withColumnsRenamed(
        {"counts": "past_counts", "sums": "past_sums"}
    )
    clock_df = with_derived_keys(
        union_by_name([past_df, lag_day_df.selectExpr("geohash", "clock", *lag_exprs)])
    )
    minutes = range(0, HOURS_PER_DAY * 60, SLOT_MINUTES)
    is_slot_start = col("clock").isin(
        [f"{minute // 60}:{minute % 60}" for minute in minutes]
    )
    part_col = when(is_slot_start, col("time_slot") % SLOTS_PER_HOUR).otherwise(
        _PARTS[-1]
    )

    combined_df = union_by_name(
        [clock_df.withColumn("part", part_col), store.window_sums()]
    )
    agg_exprs = []
    for metric in ("counts", "sums"):
        agg_exprs += [
            f"sum({window}_{metric}) AS {window}_{metric}"
            for window in ("recent", "weekday")
        ]
        agg_exprs += [
            f"sum(if(part = {part}, {source}_{metric}, NULL)) AS {source}_{part}_{metric}"
            for source in ("past", "lag")
            for part in _PARTS
        ]
    return combined_df.groupBy(*LOCATION_HOUR.keys).agg(*map(expr, agg_exprs))


def _mean_of_parts(prefixes: Iterable[str]) -> Column:
    format_total = " + ".join(
        f"zeroifnull({prefix}_{{0}})" for prefix in prefixes
    ).format
    return expr(f"try_divide({format_total('sums')}, {format_total('counts')})")
