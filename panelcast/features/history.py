"""Historical features: typical demand and its variability at each row's location and time."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, log1p

from panelcast.functions import clock
from panelcast.functions.numeric import difference, safe_ratio
from panelcast.operators import levels, profiles
from panelcast.operators.levels import Statistic, prefix_statistics
from panelcast.operators.lookup import FALLBACK_LEVELS, attach, store_profile
from panelcast.operators.rows import history_until
from panelcast.settings import DEFAULT_TIMELINE, Timeline

BY_LOCATION = prefix_statistics(
    "hgeo",
    levels.LOCATION,
    "mean",
    "std",
    "med",
    "min",
    "max",
    "cnt",
    "q25",
    "q75",
    "q90",
    "skew",
)
BY_LOCATION_CLOCK = prefix_statistics(
    "hgts", levels.LOCATION_CLOCK, "mean", "std", "med", "cnt"
)
BY_LOCATION_HOUR = prefix_statistics(
    "hgh", levels.LOCATION_HOUR, "mean", "std", "med", "min", "max"
)
BY_LOCATION_SLOT = prefix_statistics("hgs", levels.LOCATION_SLOT, "mean", "std")
BY_TIME_OR_AREA = {
    **prefix_statistics("hh", levels.HOUR, "mean", "std"),
    **prefix_statistics("hslot", levels.SLOT, "mean"),
    **prefix_statistics("hp5h", levels.SMALL_AREA_HOUR, "mean", "std"),
    **prefix_statistics("hp4h", levels.LARGE_AREA_HOUR, "mean"),
    **prefix_statistics("hp5", levels.SMALL_AREA, "mean", "std", "cnt"),
    **prefix_statistics("hp4", levels.LARGE_AREA, "mean", "std", "cnt"),
}
LONG_RUN = (
    BY_LOCATION
    | BY_LOCATION_CLOCK
    | BY_LOCATION_HOUR
    | BY_LOCATION_SLOT
    | BY_TIME_OR_AREA
)

RECENT = {
    "recent_gts_mean": Statistic(levels.LOCATION_CLOCK, "recent_mean"),
    "recent_gts_std": Statistic(levels.LOCATION_CLOCK, "recent_std"),
    "recent_gh_mean": Statistic(levels.LOCATION_HOUR, "recent_mean"),
    "recent_geo_mean": Statistic(levels.LOCATION, "recent_mean"),
    "recent_geo_std": Statistic(levels.LOCATION, "recent_std"),
}
SAME_WEEKDAY = {
    "same_dow_geo": Statistic(levels.LOCATION, "weekday_mean"),
    "same_dow_gh": Statistic(levels.LOCATION_HOUR, "weekday_mean"),
}
DAY_TO_DAY = {
    "daily_geo_std": Statistic(levels.LOCATION, "daily_std"),
    "hourly_vol": Statistic(levels.LOCATION_HOUR, "daily_std"),
}
# Joined only to compute ``daily_cv``; not a feature itself.
DAILY_MEAN = {"daily_geo_mean": Statistic(levels.LOCATION, "daily_mean")}

LOOKED_UP = LONG_RUN | RECENT | SAME_WEEKDAY | DAY_TO_DAY
STATISTICS = LOOKED_UP | DAILY_MEAN

FALLBACK_MEANS = {
    column: statistic
    for level in FALLBACK_LEVELS
    for column, statistic in LONG_RUN.items()
    if statistic == Statistic(level, "mean")
}


def select_statistics(*columns: str) -> dict[str, Statistic]:
    """Return the subset of ``STATISTICS`` with the given column names."""
    return {column: STATISTICS[column] for column in columns}


def window_conditions(timeline: Timeline) -> dict[str, Column]:
    """Return the filter conditions for the ``recent`` and ``weekday`` statistics."""
    day = col("day_no")
    return {
        "recent": day >= timeline.first_recent_day,
        "weekday": clock.weekday(day) == timeline.anchor_weekday,
    }


def profile(
    readings_df: DataFrame,
    statistics: Collection[Statistic],
    timeline: Timeline = DEFAULT_TIMELINE,
) -> DataFrame:
    """Aggregate readings up to the cutoff day, so later readings cannot leak into features."""
    return profiles.build_profile(
        history_until(readings_df, timeline), statistics, window_conditions(timeline)
    )


def with_statistics(
    df: DataFrame,
    readings_df: DataFrame,
    statistics: Mapping[str, Statistic],
    timeline: Timeline = DEFAULT_TIMELINE,
) -> DataFrame:
    """Compute only the given history statistics and join them to ``df``."""
    return attach(
        df,
        store_profile(profile(readings_df, statistics.values(), timeline)),
        statistics,
    )


def dispersion_features() -> dict[str, Column]:
    """Return the IQR, range and coefficient of variation of each location's demand."""
    return {
        "hgeo_iqr": difference("hgeo_q75", "hgeo_q25"),
        "hgeo_range": difference("hgeo_max", "hgeo_min"),
        "hgeo_cv": safe_ratio("hgeo_std", "hgeo_mean"),
    }


def contrast_features() -> dict[str, Column]:
    """Return differences and ratios of fine to coarse means, and the most granular non-null mean."""
    return {
        "h_diff_gts_gh": difference("hgts_mean", "hgh_mean"),
        "h_diff_gh_geo": difference("hgh_mean", "hgeo_mean"),
        "h_ratio_gts_geo": safe_ratio("hgts_mean", "hgeo_mean"),
        "h_ratio_gh_global": safe_ratio("hgh_mean", "hh_mean"),
        "h_lookup": coalesce(*FALLBACK_MEANS),
    }


def trend_features() -> dict[str, Column]:
    """Return the differences between recent and long-run mean demand."""
    return {
        "trend_geo": difference("recent_geo_mean", "hgeo_mean"),
        "trend_gts": difference("recent_gts_mean", "hgts_mean"),
        "trend_gh": difference("recent_gh_mean", "hgh_mean"),
    }


def daily_variation_features() -> dict[str, Column]:
    """Return the coefficient of variation of each location's daily demand."""
    return {"daily_cv": safe_ratio("daily_geo_std", "daily_geo_mean")}


def support_features() -> dict[str, Column]:
    """Return the raw and log-scaled count of historical readings per location."""
    return {
        "hist_geo_freq": col("hgeo_cnt"),
        "log_hist_geo_freq": log1p(coalesce("hgeo_cnt", lit(0))),
    }


def derived_features() -> dict[str, Column]:
    """Return all features derived from ``STATISTICS``."""
    return (
        dispersion_features()
        | contrast_features()
        | trend_features()
        | daily_variation_features()
        | support_features()
    )


def feature_names() -> list[str]:
    """Return the names of the 56 historical features."""
    return [*LOOKED_UP, *derived_features()]
