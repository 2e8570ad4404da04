"""Precomputed history aggregates (profiles) that forecasts can use instead of the raw readings."""

from __future__ import annotations

from dataclasses import asdict
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from panelcast.features import history
from panelcast.operators.grouping import PartitionedRows, place
from panelcast.operators.levels import (
    LARGE_AREA,
    LOCATION,
    Statistic,
    get_distinct_levels,
)
from panelcast.operators.lookup import store_profile
from panelcast.operators.profiles import build_profile, union_by_name
from panelcast.operators.quantiles import MAX_GROUP_SIZE
from panelcast.operators.rows import history_until
from panelcast.settings import DEFAULT_TIMELINE, Timeline
from panelcast.sources.stored_table import StoredTable
from panelcast.sources.tables import InputError
from panelcast.stores.rolling_profile import DAY_TOTALS, TOTALS_PARTITION, day_totals

# Historical input to a forecast: either raw readings for all days or a store built from them.
HistorySource = DataFrame | StoredTable

LEVELS = get_distinct_levels(history.STATISTICS.values())

# Stored for every level, in addition to the statistics that the features require.
_COMMON_STATISTICS = ("cnt", "mean", "std", "min", "max", "recent_mean", "weekday_mean")


class HistoryProfiles(NamedTuple):
    """Unmerged profile DataFrames, with the history's row and location counts."""

    parts: list[DataFrame]
    summary: dict[str, int]


def build_profile_store(
    readings_df: DataFrame, output_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> StoredTable:
    """Write the aggregates needed for features and incremental updates, partitioned by level."""
    feature_statistics = list(history.STATISTICS.values())
    common_statistics = [
        Statistic(level, name) for level in LEVELS for name in _COMMON_STATISTICS
    ]
    partitioned = _partition_by_location(readings_df, timeline)
    profile_df = build_profile(
        partitioned,
        feature_statistics + common_statistics,
        history.window_conditions(timeline),
    )
    totals_df = union_by_name(day_totals(df, timeline) for df in partitioned.shares)
    totals_df = totals_df.withColumn("profile_level", lit(TOTALS_PARTITION))
    return store_profile(
        union_by_name([profile_df, totals_df]),
        output_dir,
        cutoff_day=timeline.cutoff_day,
        timeline=asdict(timeline),
        summary=_summarize_counts(partitioned),
    )


def read_levels(store: StoredTable) -> DataFrame:
    """Read the statistics for all ``LEVELS`` from a profile store."""
    return store.read([level.name for level in LEVELS]).drop(*DAY_TOTALS)


def get_history_profiles(
    history_source: HistorySource, timeline: Timeline
) -> HistoryProfiles:
    """Read the history statistics from a profile store, or compute them from raw readings."""
    if isinstance(history_source, StoredTable):
        return HistoryProfiles(
            [read_levels(_validate_store(history_source, timeline))],
            history_source.properties["summary"],
        )
    partitioned = _partition_by_location(history_source, timeline)
    # Adding a recent mean makes the area levels read ``day_no`` too, so they reuse the location
    # levels' shuffle.
    statistics = [*history.STATISTICS.values(), Statistic(LARGE_AREA, "recent_mean")]
    profile_df = build_profile(
        partitioned, statistics, history.window_conditions(timeline)
    )
    return HistoryProfiles([profile_df], _summarize_counts(partitioned))


def _partition_by_location(
    readings_df: DataFrame, timeline: Timeline
) -> PartitionedRows:
    return place(history_until(readings_df, timeline), LOCATION.place, MAX_GROUP_SIZE)


def _summarize_counts(partitioned: PartitionedRows) -> dict[str, int]:
    return {
        "n_rows": partitioned.census.n_rows,
        "n_locations": partitioned.census.n_keys,
    }


def _validate_store(store: StoredTable, timeline: Timeline) -> StoredTable:
    if store.properties.get("timeline") != asdict(timeline):
        raise InputError(f"{store.folder} holds no history profiles for {timeline}")
    return store
