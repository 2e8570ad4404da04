"""Jobs that aggregate historical demand by location, area, time of day and day.

History covers the readings up to the cutoff day. Duplicate readings are all counted, null demand
is ignored, strings are compared without normalisation and rows with a null group key are excluded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from panelcast.features import history, previous_day
from panelcast.functions import clock
from panelcast.functions.numeric import difference, safe_ratio
from panelcast.operators import levels
from panelcast.operators.levels import PROFILE_KEY, Statistic, get_distinct_levels
from panelcast.operators.moments import Moments
from panelcast.operators.profiles import (
    build_profile,
    build_level_profile,
    compute_nested_moments,
)
from panelcast.operators.ranking import top_n
from panelcast.operators.rows import filter_lag_day_rows
from panelcast.operators.scoring import SCORE_DECIMALS
from panelcast.operators.validation import summarise_history
from panelcast.plans.inputs import read_history
from panelcast.settings import DAYS_PER_WEEK, DEFAULT_TIMELINE, Timeline
from panelcast.sources.schemas import HISTORY, TRAIN
from panelcast.sources.scratch import checkpoint
from panelcast.sources.tables import read_table

_OWN = Moments("demand")
_AROUND = Moments("around")


def history_summary(
    spark: SparkSession, data_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Return a one-row summary of the history up to the cutoff, with the excluded row count."""
    return summarise_history(read_table(spark, data_dir, HISTORY), timeline)


def location_profile(
    spark: SparkSession, data_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Compute central tendency, dispersion, exact quantiles and skew of demand per location."""
    profile_df = build_level_profile(
        read_history(spark, data_dir, timeline), history.BY_LOCATION
    )
    return profile_df.withColumns(history.dispersion_features())


def location_clock_profile(
    spark: SparkSession, data_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Aggregate demand by location and raw clock string, valid or not (the finest lookup level)."""
    return build_level_profile(
        read_history(spark, data_dir, timeline), history.BY_LOCATION_CLOCK
    )


def location_hour_profile(
    spark: SparkSession, data_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Aggregate demand by location and hour."""
    return build_level_profile(
        read_history(spark, data_dir, timeline), history.BY_LOCATION_HOUR
    )


def location_slot_profile(
    spark: SparkSession, data_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Aggregate demand by location and 15-minute slot, regardless of clock string formatting."""
    return build_level_profile(
        read_history(spark, data_dir, timeline), history.BY_LOCATION_SLOT
    )


def city_time_profile(
    spark: SparkSession, data_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Aggregate city-wide demand by 15-minute slot, with statistics for the enclosing hour."""
    history_df = read_history(spark, data_dir, timeline)
    return compute_nested_moments(
        history_df, levels.SLOT, levels.HOUR, _OWN, _AROUND
    ).select(
        "time_slot",
        "hour",
        *_OWN.statistics("hslot", "mean"),
        *_AROUND.statistics("hh", "mean", "std"),
    )


def area_profile(
    spark: SparkSession, data_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Aggregate demand by small area, with statistics for the enclosing large area."""
    history_df = read_history(spark, data_dir, timeline)
    return compute_nested_moments(
        history_df, levels.SMALL_AREA, levels.LARGE_AREA, _OWN, _AROUND
    ).select(
        "geo_prefix5",
        "geo_prefix4",
        *_OWN.statistics("hp5", "mean", "std", "cnt"),
        *_AROUND.statistics("hp4", "mean", "std", "cnt"),
    )


def area_hour_profile(
    spark: SparkSession, data_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Aggregate hourly demand by small and large area, as the fallback for unseen locations."""
    history_df = read_history(spark, data_dir, timeline)
    child_level = levels.SMALL_AREA_HOUR
    parent_level = levels.LARGE_AREA_HOUR
    return compute_nested_moments(
        history_df, child_level, parent_level, _OWN, _AROUND
    ).select(
        "geo_prefix5",
        "hour",
        "geo_prefix4",
        *_OWN.statistics("hp5h", "mean", "std"),
        *_AROUND.statistics("hp4h", "mean"),
    )


def weekday_profile(
    spark: SparkSession, data_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Compute mean demand per location and hour for each weekday; hour -1 is the all-day mean."""
    weekday = clock.weekday(col("day_no"))
    windows = {f"dow{dow}": weekday == dow for dow in range(DAYS_PER_WEEK)}
    mean_cols = [f"{window}_mean" for window in windows]
    profile_df = build_profile(
        read_history(spark, data_dir, timeline).filter(col("day_no") >= 1),
        [
            Statistic(level, name)
            for level in (levels.LOCATION_HOUR, levels.LOCATION)
            for name in mean_cols
        ],
        windows,
    )
    hour_expr = "coalesce(try_cast(time_key AS int), -1) AS hour"
    return profile_df.selectExpr("geo_key AS geohash", hour_expr, *mean_cols)


def daily_stability(
    spark: SparkSession, data_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Measure the day-to-day variation in each location's daily mean demand."""
    statistics = {
        "n_days": Statistic(levels.LOCATION, "daily_cnt"),
        **history.select_statistics("daily_geo_mean", "daily_geo_std"),
    }
    profile_df = build_level_profile(
        read_history(spark, data_dir, timeline), statistics
    )
    return profile_df.withColumns(history.daily_variation_features())


def hourly_volatility(
    spark: SparkSession, data_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Measure the day-to-day variation in mean demand for each location and hour."""
    statistics = {
        "n_days": Statistic(levels.LOCATION_HOUR, "daily_cnt"),
        **history.select_statistics("hourly_vol"),
    }
    return build_level_profile(read_history(spark, data_dir, timeline), statistics)


def trend_ratios(
    spark: SparkSession, data_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Compute the recent-to-overall demand ratio by location, location-hour and location-clock."""
    statistics = [
        Statistic(level, name)
        for level in (levels.LOCATION, levels.LOCATION_HOUR, levels.LOCATION_CLOCK)
        for name in ("mean", "recent_mean")
    ]
    return history.profile(
        read_table(spark, data_dir, HISTORY), statistics, timeline
    ).select(
        "profile_level",
        col("geo_key").alias("geohash"),
        "time_key",
        col("mean").alias("overall_mean"),
        "recent_mean",
        safe_ratio("recent_mean", "mean").alias("trend_ratio"),
    )


def trending_locations(
    spark: SparkSession,
    data_dir: str,
    timeline: Timeline = DEFAULT_TIMELINE,
    places: int = 30,
) -> DataFrame:
    """Return the top growing and declining locations, ranked by recent minus overall mean."""
    statistics = {
        "overall_mean": Statistic(levels.LOCATION, "mean"),
        "recent_mean": Statistic(levels.LOCATION, "recent_mean"),
    }
    history_df = read_history(spark, data_dir, timeline)
    means_df = build_level_profile(
        history_df, statistics, history.window_conditions(timeline)
    )
    trends_df = checkpoint(
        means_df.withColumn("trend", difference("recent_mean", "overall_mean"))
    )

    def get_top_trends(direction: str, sign: int) -> DataFrame:
        trend_score = F.round("trend", SCORE_DECIMALS) * sign
        top_df = top_n(
            trends_df.filter(trend_score > 0),
            places,
            trend_score.desc(),
            col("geohash"),
        )
        return top_df.select(lit(direction).alias("direction"), "*")

    return get_top_trends("growing", 1).unionByName(get_top_trends("declining", -1))


def previous_day_profiles(
    spark: SparkSession, data_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Aggregate the lag-day labels at the seven levels used by the previous-day features."""
    statistics = list(previous_day.DAY_STATISTICS.values())
    count_statistics = [
        Statistic(level, "cnt") for level in get_distinct_levels(statistics)
    ]
    lag_day_df = filter_lag_day_rows(read_table(spark, data_dir, TRAIN), timeline)
    return build_profile(lag_day_df, statistics + count_statistics).selectExpr(
        *PROFILE_KEY,
        "cnt AS n_values",
        *(f"{name} AS demand_{name}" for name in ("mean", "med", "std", "min", "max")),
    )


def approx_location_quantiles(
    spark: SparkSession,
    data_dir: str,
    timeline: Timeline = DEFAULT_TIMELINE,
    accuracy: int = 500,
) -> DataFrame:
    """Estimate demand quantiles per location, with a rank error of at most ``n / accuracy``."""
    percentiles = (25, 50, 75, 90)
    estimates = percentile_approx(
        "demand", [pct / 100 for pct in percentiles], accuracy
    )
    return (
        read_history(spark, data_dir, timeline)
        .filter("geohash IS NOT NULL AND demand IS NOT NULL")
        .groupBy("geohash")
        .agg(count("*").alias("n_values"), estimates.alias("estimates"))
        .selectExpr(
            "geohash",
            "n_values",
            *(f"estimates[{i}] AS q{pct}" for i, pct in enumerate(percentiles)),
        )
    )


def approx_active_locations(
    spark: SparkSession, data_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Estimate the daily and cumulative distinct location counts, with about 1% error.

    Each day is aggregated to one HyperLogLog sketch, so the cumulative union reads one row per day.
    """
    # Hash the geohash so empty strings count as a location; the sketch would otherwise skip them.
    location_hash = when(col("geohash").isNotNull(), xxhash64("geohash"))
    daily_df = (
        read_history(spark, data_dir, timeline)
        .groupBy("day_no")
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg(location_hash, 14).alias("sketch"),
        )
    )
    cumulative_sketch = hll_union_agg("sketch").over(Window.orderBy("day_no"))
    return daily_df.select(
        "day_no",
        "n_rows",
        hll_sketch_estimate("sketch").alias("active_locations"),
        hll_sketch_estimate(cumulative_sketch).alias("locations_so_far"),
    )
