"""Join stored profiles to rows, and forecast with a fallback from fine to coarse levels."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    first,
    isnotnull,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    when,
)

from panelcast.concurrency import map_concurrently
from panelcast.functions import clock
from panelcast.functions.numeric import first_non_null_position
from panelcast.operators.joins import Dimension, is_shuffled, left_join_all
from panelcast.operators.levels import (
    HOUR,
    LARGE_AREA_HOUR,
    LOCATION,
    LOCATION_CLOCK,
    LOCATION_HOUR,
    SMALL_AREA_HOUR,
    Level,
    Statistic,
    with_derived_keys,
)
from panelcast.operators.profiles import build_profile, with_level_keys, union_by_name
from panelcast.settings import SettingsError
from panelcast.sources.scratch import materialize, new_scratch_path
from panelcast.sources.stored_table import StoredTable

# Lookup fallback order, most specific level first.
FALLBACK_LEVELS = (
    LOCATION_CLOCK,
    LOCATION_HOUR,
    LOCATION,
    SMALL_AREA_HOUR,
    LARGE_AREA_HOUR,
    HOUR,
)

# Time keys with bounded cardinality per geo key, once invalid clock values are excluded.
_LOW_CARDINALITY_TIME_KEYS = ("hour", "time_slot", "clock")

_NUMERIC_TYPES = ("int", "bigint", "double")


def store_profile(
    profile_df: DataFrame, folder: str | None = None, **properties: Any
) -> StoredTable:
    """Write a profile partitioned by level, to this run's scratch space if no folder is given."""
    spark = profile_df.sparkSession
    store = StoredTable(
        spark, folder or new_scratch_path(spark, "profile"), "profile_level"
    )
    return store.replace(profile_df, **properties)


def attach(
    rows: DataFrame, store: StoredTable, statistics: Mapping[str, Statistic]
) -> DataFrame:
    """Add a column for each named statistic, null where the row's key is not in the store.

    ``rows`` may be a streaming DataFrame. Small levels are broadcast individually. Otherwise,
    levels that share a geo key are nested into one row, so the input is shuffled once per geo key
    column. All-numeric levels are packed into a single array, because at 100 or so fields Spark
    copies the rows again in every join.
    """
    stats_by_level: dict[Level, dict[str, Statistic]] = {}
    for column, statistic in statistics.items():
        stats_by_level.setdefault(statistic.level, {})[column] = statistic
    rows = with_derived_keys(rows)
    input_types, stored_types = dict(rows.dtypes), {}

    def build_dimension(level: Level) -> Dimension:
        names = dict.fromkeys(
            statistic.name for statistic in stats_by_level[level].values()
        )
        stored_df = store.read([level.name], ["geo_key", "time_key", *names])
        level_df = with_level_keys(stored_df, level, stats_by_level[level], input_types)
        stored_types[level] = dict(level_df.dtypes)
        # Spark estimates an array as a single value, so check the size before packing.
        is_large = is_shuffled(Dimension(level_df, level.keys, level.bounded))
        packed_sql = f"struct({', '.join(stats_by_level[level])})"
        if all(
            stored_types[level][name] in _NUMERIC_TYPES
            for name in stats_by_level[level]
        ):
            packed_sql = f"array({', '.join(stats_by_level[level])})"
        level_df = level_df.selectExpr(*level.keys, f"{packed_sql} AS at_{level.name}")
        return Dimension(level_df, level.keys, level.bounded, large=is_large)

    join_groups: dict[str, list[Dimension]] = {}
    column_counts: Counter[str] = Counter()
    for level, dim in zip(
        stats_by_level,
        map_concurrently(rows.sparkSession, build_dimension, stats_by_level),
    ):
        can_nest = level.place and level.time in (None, *_LOW_CARDINALITY_TIME_KEYS)
        group_name = f"of {level.place}" if can_nest else level.name
        join_groups.setdefault(group_name, []).append(dim)
        column_counts[group_name] += len(stats_by_level[level])
    # Shuffles include all previously joined columns, so join wide groups late and broadcasts last.
    dimensions = [
        dim
        for name in sorted(column_counts, key=column_counts.get)
        for dim in _build_nested_dimensions(join_groups[name])
    ]
    joined_df = left_join_all(rows, sorted(dimensions, key=is_shuffled, reverse=True))

    unpack_exprs = []
    joined_types = dict(joined_df.dtypes)
    for level, columns in stats_by_level.items():
        packed_cols = sorted(
            {f"at_{level.name}", f"invalid_at_{level.name}"} & joined_types.keys()
        )
        for index, column in enumerate(columns):
            accessor = (
                f"[{index}]"
                if joined_types[packed_cols[0]].startswith("array")
                else f".{column}"
            )
            value = f"coalesce({', '.join(packed_col + accessor for packed_col in packed_cols)})"
            unpack_exprs.append(
                f"cast({value} AS {stored_types[level][column]}) AS {column}"
            )
    return joined_df.selectExpr(*input_types, *unpack_exprs)


def _build_nested_dimensions(dimensions: list[Dimension]) -> list[Dimension]:
    """Combine dimensions that share a geo key into one if any of them needs a shuffle.

    Levels with a time key become map columns. Invalid clock values are arbitrary strings with
    unbounded cardinality, so they go into a separate dimension.
    """
    if len(dimensions) == 1 or not any(map(is_shuffled, dimensions)):
        return dimensions
    geo_key = dimensions[0].keys[0]
    level_dfs = []
    aggregates = []
    projections = {}
    invalid_clock_dims = []
    for level_df, (_, *time_keys), *_ in dimensions:
        packed_col = level_df.columns[-1]
        if time_keys == ["clock"]:
            is_valid = clock.is_valid(col("clock"))
            invalid_df = level_df.filter(~is_valid).withColumnRenamed(
                packed_col, f"invalid_{packed_col}"
            )
            invalid_clock_dims.append(
                Dimension(
                    materialize(invalid_df, "invalid-clocks"), [geo_key, *time_keys]
                )
            )
            level_df = level_df.filter(is_valid)
        level_dfs.append(level_df)
        if time_keys:
            entries = collect_list(
                when(isnotnull(packed_col), struct(*time_keys, packed_col))
            )
            aggregates.append(map_from_entries(entries).alias(packed_col))
            projections[packed_col] = try_element_at(packed_col, *time_keys)
        else:
            aggregates.append(first(packed_col, ignorenulls=True).alias(packed_col))
    union_df = union_by_name(level_dfs)
    return [
        *invalid_clock_dims,
        Dimension(
            union_df, [geo_key], picks=projections, large=True, gathered=aggregates
        ),
    ]


def level_means(
    levels: Sequence[Level] = FALLBACK_LEVELS, name: str = "mean"
) -> dict[str, Statistic]:
    """Return the same statistic at each level, keyed ``<name>_1``, ``<name>_2`` and so on."""
    return {
        f"{name}_{i}": Statistic(level, name) for i, level in enumerate(levels, start=1)
    }


def fit_lookup(
    readings: DataFrame,
    levels: Sequence[Level] = FALLBACK_LEVELS,
    value: str = "demand",
    folder: str | None = None,
    **properties: Any,
) -> StoredTable:
    """Compute and store the mean value at each level, for use by ``look_up``."""
    profile_df = build_profile(readings, level_means(levels).values(), value=value)
    return store_profile(profile_df, folder, **properties)


def load_or_fit_lookup(
    readings: DataFrame, folder: str, last_day: int, **properties: Any
) -> StoredTable:
    """Load the lookup in ``folder``, or fit it if missing. Its data must end on ``last_day``."""
    store = StoredTable(readings.sparkSession, folder)
    if not store.exists:
        return fit_lookup(readings, folder=folder, last_day=last_day, **properties)
    if store.properties["last_day"] != last_day:
        raise SettingsError(
            f"{folder} ends on day {store.properties['last_day']}, not {last_day}"
        )
    return store


def look_up(
    rows: DataFrame,
    store: StoredTable,
    levels: Sequence[Level] = FALLBACK_LEVELS,
    default: str | None = None,
    forecast: str = "forecast",
    level_used: str = "level_used",
) -> DataFrame:
    """Add the first non-null mean across the levels, and the position of the level used.

    If no level matches, both are null, unless ``default`` names a column to use as a final
    fallback level.
    """
    means = level_means(levels)
    value = coalesce(*means)
    position = first_non_null_position(means)
    if default:
        value = coalesce(value, default)
        position = coalesce(position, lit(len(levels) + 1))
    forecast_df = attach(rows, store, means).withColumns(
        {forecast: value, level_used: position}
    )
    return forecast_df.drop(*means)
