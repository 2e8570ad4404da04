"""Profiles: statistics of a panel's value at several levels, in one long table.

A statistic is named ``<kind>`` if it covers all readings and ``<window>_<kind>`` if it covers a
window of them, as in ``recent_mean``. The kinds are ``cnt``, ``mean``, ``std``, ``min`` and
``max``; over all readings there are also ``skew`` and the exact ``QUANTILES``. ``daily_cnt``,
``daily_mean`` and ``daily_std`` describe a group's daily means instead of its readings.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    expr,
    lit,
    stddev_samp,
    struct,
    when,
)

from panelcast.operators.grouping import (
    PartitionedRows,
    collect_groups,
    place,
    with_bounded_parts,
)
from panelcast.operators.in_place import AggregationSpec, profile_within_partitions
from panelcast.operators.levels import (
    LOCATION,
    LOCATION_CLOCK,
    PROFILE_KEY,
    Level,
    Statistic,
    get_finest_keys,
    get_distinct_levels,
    explode_levels,
    replace_slot_with_clock,
    with_derived_keys,
)
from panelcast.operators.moments import Moments
from panelcast.operators.quantiles import MAX_GROUP_SIZE, compute_chunked_quantiles
from panelcast.sources.scratch import materialize

QUANTILES = {"q25": 0.25, "med": 0.5, "q75": 0.75, "q90": 0.9}

_DAILY_AGGREGATES = {"daily_cnt": count, "daily_mean": avg, "daily_std": stddev_samp}

# The sums of the first three powers of each value's distance from the group's mean. Taken about
# the mean, they lose little to rounding; the first corrects for the rounding of the mean itself.
_POWER_SUMS_SQL = """aggregate(values, struct(0D AS s1, 0D AS s2, 0D AS s3), (so_far, value) -> struct(
    so_far.s1 + (value - centre) AS s1,
    so_far.s2 + (value - centre) * (value - centre) AS s2,
    so_far.s3 + (value - centre) * (value - centre) * (value - centre) AS s3))"""

# The bias-corrected sample skewness.
_SKEWNESS_SQL = """CASE WHEN {n} < 3 THEN NULL WHEN value_all_low = value_all_high THEN 0 ELSE try_divide(
    (powers.s3 - 3 * powers.s1 * powers.s2 / {n}) * {n} * sqrt({n} - 1D) / ({n} - 2),
    pow(powers.s2, 1.5)) END""".format(
    n="value_all_n"
)

_RAW_VALUE_STATISTICS = (*QUANTILES, "skew")
_OVERALL_MOMENTS = Moments("value_all")


def build_profile(
    readings: DataFrame | PartitionedRows,
    statistics: Collection[Statistic],
    windows: Mapping[str, Column] | None = None,
    value: str = "demand",
    group_limit: int = MAX_GROUP_SIZE,
) -> DataFrame:
    """One row per level and key that occurs, with a column for each statistic's name.

    ``windows`` gives the condition of each window. A column is null at the levels that it was
    not asked for. No task gathers more than about ``group_limit`` values of one key.

    Where the readings are placed by a key, all statistics come from that one shuffle, and those
    of the levels that start with the key need no other.
    """
    if isinstance(readings, DataFrame) and (unit := _choose_partition_key(statistics)):
        keyed = readings if unit in readings.columns else with_derived_keys(readings)
        readings = place(keyed, unit, group_limit)
    rules = {"": lit(True), **(windows or {})}
    measures = {
        _get_measure_name(window): when(rule, col(value))
        for window, rule in rules.items()
    }
    if isinstance(readings, DataFrame):
        return _aggregate_profile(
            with_derived_keys(readings).withColumns(measures),
            [*statistics],
            group_limit,
        )

    ordinary, *crowded = (
        with_derived_keys(rows).withColumns(measures) for rows in readings.shares
    )
    below = [s for s in statistics if s.level.keys[0] == readings.key]
    above = [s for s in statistics if s not in below]
    parts = (
        [_aggregate_profile(union_by_name([ordinary, *crowded]), above, group_limit)]
        if above
        else []
    )
    if below:
        recipes = {
            name: _get_aggregation_spec(name) for name in _get_statistic_names(below)
        }
        parts.append(profile_within_partitions(ordinary, below, recipes))
        parts += [_aggregate_profile(rows, below, group_limit) for rows in crowded]
    return union_by_name(parts)


def merge_profiles(profiles: Sequence[DataFrame]) -> DataFrame:
    """Put profiles with different columns side by side, in one shuffle for all their levels."""
    if len(profiles) == 1:
        return profiles[0]
    stacked = union_by_name(profiles)
    columns = [name for name in stacked.columns if name not in PROFILE_KEY]
    return stacked.groupBy(*PROFILE_KEY).agg(
        *(expr(f"max({c}) AS {c}") for c in columns)
    )


def union_by_name(tables: Iterable[DataFrame]) -> DataFrame:
    """The rows of all tables, with null in the columns that a table lacks."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)


def build_level_profile(
    readings: DataFrame,
    statistics: Mapping[str, Statistic],
    windows: Mapping[str, Column] | None = None,
) -> DataFrame:
    """The profile of a single level as an ordinary table: its keys and the named statistics."""
    (level,) = get_distinct_levels(statistics.values())
    profile = build_profile(readings, statistics.values(), windows)
    return with_level_keys(
        profile, level, statistics, dict(with_derived_keys(readings).dtypes)
    )


def with_level_keys(
    profile: DataFrame,
    level: Level,
    statistics: Mapping[str, Statistic],
    types: Mapping[str, str],
) -> DataFrame:
    """Rows of one level, with the level's own key columns in the given types."""
    keys = {"geo_key": level.place, "time_key": level.time}
    return profile.selectExpr(
        *(
            f"cast({text} AS {types[key]}) AS {key}"
            for text, key in keys.items()
            if key
        ),
        *(f"{statistic.name} AS {column}" for column, statistic in statistics.items()),
    )


def compute_nested_moments(
    readings: DataFrame, level: Level, parent: Level, own: Moments, around: Moments
) -> DataFrame:
    """The moments of each group of ``level``, beside those of the ``parent`` group it lies in.

    The readings are aggregated once. A parent has few children: the small areas of a large one,
    or the slots of an hour.
    """
    groups = with_derived_keys(
        with_derived_keys(readings).groupBy(*level.keys).agg(*own.summarise())
    )
    return groups.select("*", *own.merge_within(parent.keys, into=around)).dropna(
        subset=level.keys
    )


def _choose_partition_key(statistics: Collection[Statistic]) -> str | None:
    """The key to place the readings by, if the statistics call for that."""
    # Quantiles and skew need all values of a group, so their levels must start with one key.
    if units := {
        s.level.keys[0] for s in statistics if s.name in _RAW_VALUE_STATISTICS
    }:
        (unit,) = units
        return unit
    # A location's times, day by day, are nearly as many as its readings. Aggregated where they
    # are read, they would take memory in proportion to the size of the input files.
    by_day = get_distinct_levels(s for s in statistics if s.name in _DAILY_AGGREGATES)
    if any(level.place == LOCATION.place and level.time for level in by_day):
        return LOCATION.place
    # Its clocks are many too, and would be shuffled a second time along with the other levels.
    if {s.level for s in statistics} > {LOCATION_CLOCK}:
        return LOCATION.place
    return None


def _get_aggregation_spec(name: str) -> AggregationSpec:
    how = (
        "count"
        if _parse_statistic_kind(name) == "cnt"
        else QUANTILES.get(name, _parse_statistic_kind(name))
    )
    return (
        (_OVERALL_MOMENTS.measure, how, "day_no")
        if name in _DAILY_AGGREGATES
        else (_get_measure_name(_parse_window(name)), how, None)
    )


def _aggregate_profile(
    measured: DataFrame, statistics: list[Statistic], limit: int
) -> DataFrame:
    """The profile of readings whose groups may be spread over any number of tasks."""
    daily = [s for s in statistics if s.name in _DAILY_AGGREGATES]
    plain = [s for s in statistics if s not in daily]
    if any(s.name in _RAW_VALUE_STATISTICS for s in plain):
        parts = [_profile_skewed_keys(measured, plain, limit)]
    else:
        parts = [_profile_from_moments(measured, plain)] if plain else []
    return merge_profiles(
        [*parts, _profile_from_daily_means(measured, daily)] if daily else parts
    )


def _profile_from_moments(
    measured: DataFrame, statistics: list[Statistic]
) -> DataFrame:
    """Summarise the readings once at the finest grain, then merge upwards to every level."""
    levels = get_distinct_levels(statistics)
    finest = get_finest_keys(levels)
    if len(levels) == 1:
        groups = explode_levels(
            measured.groupBy(*finest).agg(*_summary_aggregates(statistics)), levels
        )
    else:
        cells = measured.groupBy(*replace_slot_with_clock(finest, measured)).agg(
            *_summary_aggregates(statistics)
        )
        groups = (
            explode_levels(cells, levels)
            .groupBy(*PROFILE_KEY)
            .agg(*_merge_aggregates(statistics))
        )
    return _finalise_profile(groups, statistics)


def _profile_skewed_keys(
    crowded: DataFrame, statistics: list[Statistic], limit: int
) -> DataFrame:
    """Like ``_from_moments``, with each key's values in parts that are never brought together."""
    levels = get_distinct_levels(statistics)
    needed = crowded.select(
        *get_finest_keys(levels), *(each.measure for each in _get_moments(statistics))
    )
    cells = _aggregate_cells(with_bounded_parts(needed, limit), statistics, "part")
    pieces = explode_levels(materialize(cells, "crowded-cells"), levels)
    groups = pieces.groupBy(*PROFILE_KEY).agg(*_merge_aggregates(statistics))
    if "skew" in _get_statistic_names(statistics):
        centres = groups.select(
            *PROFILE_KEY, _OVERALL_MOMENTS.statistic("mean").alias("centre")
        )
        # Written down, the centres have a known small size and travel to the pieces.
        centres = materialize(
            centres.filter(_is_requested_sql("skew", statistics)), "crowded-means"
        )
        sums = struct(
            *(F.sum(f"powers.{name}").alias(name) for name in ("s1", "s2", "s3"))
        )
        powers = _with_power_sums(pieces.join(centres, list(PROFILE_KEY)), statistics)
        powers = powers.groupBy(*PROFILE_KEY).agg(sums.alias("powers"))
        groups = groups.join(powers, list(PROFILE_KEY), "left")
    if quantiles := _get_quantiles(statistics):
        found = compute_chunked_quantiles(pieces, PROFILE_KEY, quantiles, limit)
        groups = groups.join(found, list(PROFILE_KEY), "left")
    return _finalise_profile(groups, statistics)


def _profile_from_daily_means(measured: DataFrame, daily: list[Statistic]) -> DataFrame:
    """Describe each group's daily means; a day without a value is skipped, not zero."""
    levels = get_distinct_levels(daily)
    days = measured.groupBy(*get_finest_keys(levels), "day_no").agg(
        *_OVERALL_MOMENTS.summarise()
    )
    # Grouping by the keys that all levels share lets rows placed by one of them stay in place.
    keys = [key for key in levels[0].keys if all(key in level.keys for level in levels)]
    days = explode_levels(days, levels)
    if len(levels) > 1:
        days = days.groupBy(*keys, *PROFILE_KEY, "day_no").agg(
            *_OVERALL_MOMENTS.merge()
        )
    described = (
        when(
            expr(_is_requested_sql(name, daily)),
            _DAILY_AGGREGATES[name](_OVERALL_MOMENTS.statistic("mean")),
        ).alias(name)
        for name in _get_statistic_names(daily)
    )
    return days.groupBy(*keys, *PROFILE_KEY).agg(*described).drop(*keys)


def _aggregate_cells(
    measured: DataFrame, statistics: list[Statistic], *more_keys: str
) -> DataFrame:
    keys = [*get_finest_keys(get_distinct_levels(statistics)), *more_keys]
    values = collect_list(_OVERALL_MOMENTS.measure).alias("values")
    return collect_groups(measured, keys, values, *_summary_aggregates(statistics))


def _with_power_sums(groups: DataFrame, statistics: list[Statistic]) -> DataFrame:
    if "skew" not in _get_statistic_names(statistics):
        return groups
    is_asked = expr(_is_requested_sql("skew", statistics))
    return groups.withColumn("powers", when(is_asked, expr(_POWER_SUMS_SQL)))


def _get_quantiles(statistics: list[Statistic]) -> dict[str, float]:
    return {
        name: QUANTILES[name]
        for name in _get_statistic_names(statistics)
        if name in QUANTILES
    }


def _is_requested_sql(name: str, statistics: list[Statistic]) -> str:
    levels = ", ".join(f"'{s.level.name}'" for s in statistics if s.name == name)
    return f"profile_level IN ({levels})"


def _get_moments(statistics: list[Statistic]) -> list[Moments]:
    windows = dict.fromkeys(map(_parse_window, _get_statistic_names(statistics)))
    return [Moments(_get_measure_name(window)) for window in windows]


def _summary_aggregates(statistics: list[Statistic]) -> list[Column]:
    return [column for each in _get_moments(statistics) for column in each.summarise()]


def _merge_aggregates(statistics: list[Statistic]) -> list[Column]:
    return [column for each in _get_moments(statistics) for column in each.merge()]


def _finalise_profile(groups: DataFrame, statistics: list[Statistic]) -> DataFrame:
    """The profile of groups that have their moments and quantiles."""

    def where_asked(name: str) -> str:
        if name in _RAW_VALUE_STATISTICS:
            value = _SKEWNESS_SQL if name == "skew" else name
        else:
            value = Moments(_get_measure_name(_parse_window(name))).formula(
                _parse_statistic_kind(name)
            )
        return f"CASE WHEN {_is_requested_sql(name, statistics)} THEN {value} END AS {name}"

    return groups.selectExpr(
        *PROFILE_KEY, *map(where_asked, _get_statistic_names(statistics))
    )


def _get_statistic_names(statistics: Iterable[Statistic]) -> list[str]:
    return list(dict.fromkeys(statistic.name for statistic in statistics))


def _parse_window(name: str) -> str:
    return name.rpartition("_")[0]


def _parse_statistic_kind(name: str) -> str:
    return name.rpartition("_")[2]


def _get_measure_name(window: str) -> str:
    return f"value_{window or 'all'}"
