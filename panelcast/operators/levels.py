"""Aggregation levels for a panel: by location, by time of day, or both.

Profiles at all levels share one long-format schema keyed by ``PROFILE_KEY``. A single aggregation
can therefore compute any number of levels, and one table partitioned by level can store them.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from panelcast.functions import clock, geohash

PROFILE_KEY = ("profile_level", "geo_key", "time_key")

# Placeholder for the geo or time key when a level does not group by it.
WILDCARD_KEY = "*"


@dataclass(frozen=True)
class Level:
    """A grouping by a geo column, a time or category column, or one of each.

    ``bounded`` marks levels with at most 100 distinct keys regardless of the data. Only these
    levels are broadcast without a size check.
    """

    name: str
    place: str | None = None
    time: str | None = None
    bounded: bool = False

    @property
    def keys(self) -> list[str]:
        return [key for key in (self.place, self.time) if key]


class Statistic(NamedTuple):
    """A profile column at one level, such as the ``mean`` per location and hour."""

    level: Level
    name: str


LOCATION = Level("geohash", "geohash")
LOCATION_CLOCK = Level("geohash_clock", "geohash", "clock")
LOCATION_SLOT = Level("geohash_slot", "geohash", "time_slot")
LOCATION_HOUR = Level("geohash_hour", "geohash", "hour")
SMALL_AREA = Level("prefix5", "geo_prefix5")
SMALL_AREA_HOUR = Level("prefix5_hour", "geo_prefix5", "hour")
LARGE_AREA = Level("prefix4", "geo_prefix4")
LARGE_AREA_HOUR = Level("prefix4_hour", "geo_prefix4", "hour")
HOUR = Level("hour", time="hour", bounded=True)
SLOT = Level("slot", time="time_slot", bounded=True)

GEO_LEVELS = (LOCATION, SMALL_AREA, LARGE_AREA)

# Maps each derived key to its source column and derivation. Ordered from fine to coarse.
_DERIVED_KEYS: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "geo_prefix5": ("geohash", lambda cell: geohash.prefix(cell, 5)),
    "geo_prefix4": ("geo_prefix5", lambda area: geohash.prefix(area, 4)),
    "time_slot": ("clock", clock.time_slot),
    "hour": ("time_slot", clock.hour_of_slot),
}


def with_derived_keys(df: DataFrame) -> DataFrame:
    """Add any missing geohash prefix, time slot and hour columns that can be derived."""
    available_columns = set(df.columns)
    for key, (source, derive) in _DERIVED_KEYS.items():
        if source in available_columns and key not in available_columns:
            df = df.withColumn(key, derive(col(source)))
            available_columns.add(key)
    return df


def get_finest_keys(levels: Iterable[Level]) -> list[str]:
    """Return the minimal columns from which ``with_derived_keys`` yields all the levels' keys."""
    keys = dict.fromkeys(key for level in levels for key in level.keys)
    derivable_keys = set()
    for key, (source, _) in _DERIVED_KEYS.items():
        if source in keys or source in derivable_keys:
            derivable_keys.add(key)
    return [key for key in keys if key not in derivable_keys]


def replace_slot_with_clock(keys: Iterable[str], df: DataFrame) -> list[str]:
    """Replace ``time_slot`` with ``clock`` in the grouping keys if that column exists.

    Grouping by the raw string adds few groups and parses it only once per group.
    """
    return [
        "clock" if key == "time_slot" and "clock" in df.columns else key for key in keys
    ]


def explode_levels(df: DataFrame, levels: Collection[Level]) -> DataFrame:
    """Explode each row into one row per level with non-null keys, adding ``PROFILE_KEY``."""

    def key_sql(key: str | None) -> str:
        return f"cast({key} AS string)" if key else f"'{WILDCARD_KEY}'"

    entries = ", ".join(
        f"'{lv.name}', {key_sql(lv.place)}, {key_sql(lv.time)}" for lv in levels
    )
    stack_sql = f"stack({len(levels)}, {entries}) AS ({', '.join(PROFILE_KEY)})"
    return (
        with_derived_keys(df)
        .selectExpr("*", stack_sql)
        .dropna(subset=["geo_key", "time_key"])
    )


def prefix_statistics(prefix: str, level: Level, *names: str) -> dict[str, Statistic]:
    """Return statistics for one level, keyed by the column name ``<prefix>_<name>``."""
    return {f"{prefix}_{name}": Statistic(level, name) for name in names}


def get_distinct_levels(statistics: Iterable[Statistic]) -> list[Level]:
    """Return the distinct levels of the statistics, in order of first appearance."""
    return list(dict.fromkeys(statistic.level for statistic in statistics))
