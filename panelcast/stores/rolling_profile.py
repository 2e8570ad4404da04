"""Incrementally advance a profile store to later cutoffs without rereading historical data.

Only exactly mergeable statistics are maintained: the moments at every lookup level, and each
location's hourly recent and weekday means. Quantiles would require a full recompute. The rolling
profile is stored alongside the original store, which remains valid for its own cutoff.

Each update writes only the moments of the new days, as a delta that is merged on read. The full
profile is rewritten (compacted) only once enough delta days have accumulated.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import asdict, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, when, zeroifnull

from panelcast.features.history import window_conditions
from panelcast.functions import clock
from panelcast.operators.levels import (
    LOCATION_CLOCK,
    LOCATION_HOUR,
    PROFILE_KEY,
    explode_levels,
    with_derived_keys,
)
from panelcast.operators.lookup import FALLBACK_LEVELS, store_profile
from panelcast.operators.moments import Moments
from panelcast.operators.profiles import union_by_name
from panelcast.settings import DAYS_PER_WEEK, Timeline
from panelcast.sources.stored_table import StoredTable
from panelcast.sources.tables import InputError

# Array columns of counts and sums per recent day (indexed back from the cutoff) and per weekday.
DAY_TOTALS = ("day_counts", "day_sums", "weekday_counts", "weekday_sums")

# A fully built store keeps the day totals in a separate partition, which forecasts do not read.
TOTALS_PARTITION = "day_totals"

# Once this many delta days accumulate, the next update first compacts them into the base profile.
MOST_LOOSE_DAYS = 14

_DEMAND = Moments("demand")
_MOMENTS = ("cnt", "mean", "std", "min", "max")


def day_totals(readings_df: DataFrame, timeline: Timeline) -> DataFrame:
    """Compute ``DAY_TOTALS`` profile rows per location and hour from readings up to the cutoff."""
    total_cols = {"counts": isnotnull("demand").cast("long"), "sums": col("demand")}
    return _build_day_totals(readings_df.withColumns(total_cols), timeline)


class IncrementalProfileStore:
    """A merge-on-read view of a base profile and its daily deltas, as of the latest cutoff."""

    def __init__(self, base: StoredTable, days: StoredTable) -> None:
        self.spark = base.spark
        self.base = base
        self.days = days

    @property
    def n_loose_days(self) -> int:
        """Number of delta days between the cutoff of ``base`` and the current cutoff."""
        base_cutoff_day = self.base.properties["cutoff_day"]
        return max(
            0, self.days.properties.get("cutoff_day", base_cutoff_day) - base_cutoff_day
        )

    @property
    def properties(self) -> dict[str, Any]:
        return (self.days if self.n_loose_days else self.base).properties

    @property
    def timeline(self) -> Timeline:
        return Timeline(**self.properties["timeline"])

    def read(
        self,
        partitions: Iterable[str] | None = None,
        columns: Sequence[str] | None = None,
    ) -> DataFrame:
        """Return the current statistics, optionally restricted to the given levels or columns.

        ``n_added`` is the number of values added by the latest update.
        """
        if not self.n_loose_days:
            return self.base.read(partitions, columns)
        level_names = (
            [level.name for level in FALLBACK_LEVELS]
            if partitions is None
            else [*partitions]
        )
        merged = self._unmerged(level_names).groupBy(*PROFILE_KEY)
        merged = merged.agg(
            *_DEMAND.merge(),
            zeroifnull(F.sum("n_added")).alias("n_added"),
            *_build_total_arrays(self.timeline, "sum({name}[{at}])"),
        )

        array_sum = "aggregate({}, 0D, (total, day) -> total + zeroifnull(day))".format
        weekday = self.timeline.anchor_weekday
        profile_df = merged.selectExpr(
            *PROFILE_KEY,
            *(f"{_DEMAND.formula(name)} AS {name}" for name in _MOMENTS),
            "n_added",
            f"try_divide({array_sum('day_sums')}, {array_sum('day_counts')}) AS recent_mean",
            f"try_divide(weekday_sums[{weekday}], weekday_counts[{weekday}]) AS weekday_mean",
            *(
                f"if(profile_level = '{LOCATION_HOUR.name}', {name}, NULL) AS {name}"
                for name in DAY_TOTALS
            ),
        )
        return profile_df.select(*columns or profile_df.columns)

    def clock_sums(self) -> DataFrame:
        """Return full-history ``(geohash, clock, counts, sums)`` partial aggregates.

        A key may appear in multiple rows.
        """
        base_df = self.base.read([LOCATION_CLOCK.name]).selectExpr(
            "geo_key AS geohash",
            "time_key AS clock",
            "cnt AS counts",
            "mean * cnt AS sums",
        )
        if not self.n_loose_days:
            return base_df
        return base_df.unionByName(self._loose_cells().select(*base_df.columns))

    def window_sums(self) -> DataFrame:
        """Return partial aggregates (``recent_counts``, ``weekday_sums``, etc.) by location and hour.

        A key may appear in multiple rows.
        """
        window_elements = {
            "recent": ("day", range(self.timeline.recent_days - self.n_loose_days)),
            "weekday": ("weekday", [self.timeline.anchor_weekday]),
        }
        base_exprs, delta_cols = [], []
        for window, in_window in window_conditions(self.timeline).items():
            unit, indices = window_elements[window]
            for metric in ("counts", "sums"):
                terms = ["0", *(f"zeroifnull({unit}_{metric}[{i}])" for i in indices)]
                base_exprs.append(f"{' + '.join(terms)} AS {window}_{metric}")
                delta_cols.append(
                    when(in_window, col(metric)).alias(f"{window}_{metric}")
                )
        key_exprs = "geo_key AS geohash", "int(time_key) AS hour"
        base_df = self.base.read([LOCATION_HOUR.name, TOTALS_PARTITION])
        base_df = base_df.dropna(subset="day_counts").selectExpr(
            *key_exprs, *base_exprs
        )
        if not self.n_loose_days:
            return base_df
        return base_df.unionByName(
            with_derived_keys(self._loose_cells()).select(
                *LOCATION_HOUR.keys, *delta_cols
            )
        )

    def _loose_cells(self) -> DataFrame:
        total_cols = {"counts": _DEMAND.statistic("cnt"), "sums": col("demand_sum")}
        return self.days.read().withColumns(total_cols)

    def _unmerged(self, names: list[str]) -> DataFrame:
        """Union the base and delta rows for the given levels.

        The base rows' per-day arrays are shifted to align with the current cutoff.
        """
        has_totals = LOCATION_HOUR.name in names
        base_df = self.base.read([*names, TOTALS_PARTITION] if has_totals else names)
        base_df = base_df.replace(TOTALS_PARTITION, LOCATION_HOUR.name, "profile_level")
        shift_template = (
            f"get({{name}}, {{at}} - if('{{unit}}' = 'day', {self.n_loose_days}, 0))"
        )
        shifted_arrays = _build_total_arrays(self.timeline, shift_template)

        delta_df = self._loose_cells()
        added_count = when(
            col("day_no") > self.properties["previous_cutoff_day"], col("counts")
        )
        dfs = [
            base_df.select(*PROFILE_KEY, *_DEMAND.from_statistics(), *shifted_arrays),
            explode_levels(
                delta_df.withColumn("n_added", added_count), FALLBACK_LEVELS
            ),
        ]
        if has_totals:
            dfs.append(_build_day_totals(delta_df, self.timeline))
        selected_levels = [
            level.name for level in FALLBACK_LEVELS if level.name in names
        ]
        return union_by_name(dfs).filter(col("profile_level").isin(selected_levels))


class RollingProfile:
    """The latest state of a profile store directory. Its ``table`` can be passed to ``look_up``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._folder = f"{folder}/rolled"
        compacted_table = StoredTable(spark, self._folder)
        base_table = (
            compacted_table if compacted_table.exists else StoredTable(spark, folder)
        )
        if "cutoff_day" not in base_table.properties:
            raise InputError(f"{folder} holds no profile store")
        self.table = IncrementalProfileStore(
            base_table, StoredTable(spark, f"{folder}/days")
        )
        expected_base_cutoff = self.table.days.properties.get("base_cutoff_day")
        if (
            self.table.n_loose_days
            and expected_base_cutoff != base_table.properties["cutoff_day"]
        ):
            raise InputError(
                f"{folder} was rolled on from day {expected_base_cutoff}, and then rebuilt"
            )

    @property
    def timeline(self) -> Timeline:
        return self.table.timeline

    def advance(self, readings_df: DataFrame, cutoff_day: int) -> None:
        """Ingest only the readings after the stored cutoff, up to and including ``cutoff_day``.

        The cutoff is committed together with the rows, so no day is ever counted twice.
        """
        previous_timeline = self.timeline
        table = self.table
        n_days = cutoff_day - previous_timeline.cutoff_day
        if n_days <= 0:
            return
        if table.n_loose_days >= MOST_LOOSE_DAYS:
            table.base = store_profile(table.read(), self._folder, **table.properties)
        new_readings_df = readings_df.filter(
            col("day_no").between(previous_timeline.cutoff_day + 1, cutoff_day)
        )
        write = table.days.append if table.n_loose_days else table.days.replace
        write(
            new_readings_df.groupBy("geohash", "clock", "day_no").agg(
                *_DEMAND.summarise()
            ),
            cutoff_day=cutoff_day,
            previous_cutoff_day=previous_timeline.cutoff_day,
            base_cutoff_day=table.base.properties["cutoff_day"],
            timeline=asdict(
                replace(
                    previous_timeline,
                    forecast_day=previous_timeline.forecast_day + n_days,
                )
            ),
        )


def _build_day_totals(df: DataFrame, timeline: Timeline) -> DataFrame:
    """Compute ``DAY_TOTALS`` profile rows from a DataFrame with ``counts`` and ``sums`` columns."""
    days_before_cutoff = timeline.cutoff_day - col("day_no").cast("long")
    keyed_df = with_derived_keys(df).withColumns(
        {"day": days_before_cutoff, "weekday": clock.weekday(col("day_no"))}
    )
    total_arrays = _build_total_arrays(
        timeline, "sum(if({unit} = {at}, {value}, NULL))"
    )
    totals_df = keyed_df.groupBy(*LOCATION_HOUR.keys).agg(*total_arrays)
    return explode_levels(totals_df, [LOCATION_HOUR]).select(*PROFILE_KEY, *DAY_TOTALS)


def _build_total_arrays(timeline: Timeline, element_template: str) -> list[Column]:
    """Build the ``DAY_TOTALS`` array columns from a SQL template for index ``at`` of array ``name``."""
    lengths = {"day": timeline.recent_days, "weekday": DAYS_PER_WEEK}
    arrays = []
    for name in DAY_TOTALS:
        unit, metric = name.split("_")
        elements = (
            element_template.format(name=name, unit=unit, value=metric, at=i)
            for i in range(lengths[unit])
        )
        arrays.append(expr(f"array({', '.join(elements)}) AS {name}"))
    return arrays
