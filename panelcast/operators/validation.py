"""Summary statistics and data quality checks for the input tables, run before forecasting."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnull, lit, when, zeroifnull

from panelcast.functions import clock, geohash
from panelcast.operators.grouping import repartition_by_size
from panelcast.settings import Timeline
from panelcast.sources.schemas import ROAD_TYPES, WEATHER_TYPES, InputTable
from panelcast.sources.tables import InputError

_READING_KEY = ("geohash", "day_no", "clock")


def summarise_history(readings: DataFrame, timeline: Timeline) -> DataFrame:
    """Return a one-row summary of the history up to the cutoff day.

    Includes row, non-null value and location counts, the day range and the excluded row count.
    """
    within_cutoff = col("day_no") <= timeline.cutoff_day
    location_stats = readings.groupBy(
        when(within_cutoff, col("geohash")).alias("location")
    ).agg(
        F.count("*").alias("n_read"),
        count_if(within_cutoff).alias("n_rows"),
        F.count(when(within_cutoff, col("demand"))).alias("n_values"),
        F.min(when(within_cutoff, col("day_no"))).alias("first_day"),
        F.max(when(within_cutoff, col("day_no"))).alias("last_day"),
    )
    return location_stats.selectExpr(
        "coalesce(sum(n_rows), 0) AS n_rows",
        "coalesce(sum(n_values), 0) AS n_values",
        "count(location) AS n_locations",
        "min(first_day) AS first_day",
        "max(last_day) AS last_day",
        "coalesce(sum(n_read - n_rows), 0) AS n_excluded",
    )


def validate_required_values(inputs: Mapping[InputTable, DataFrame]) -> None:
    """Raise ``InputError`` on a duplicate Index or a null required value, in a single pass."""

    def flag_missing_values(table: InputTable) -> DataFrame:
        required_fields = [field for field in table.fields if field.required]
        first_missing = coalesce(
            *(when(isnull(field.name), field.header) for field in required_fields)
        )
        table_name = lit(table.name).alias("name")
        return inputs[table].select(table_name, "row_index", first_missing.alias("gap"))

    by_index = reduce(DataFrame.union, map(flag_missing_values, inputs)).groupBy(
        "name", "row_index"
    )
    index_stats = by_index.agg(F.count("*").alias("n"), F.min("gap").alias("gap"))
    if violation := index_stats.filter("n > 1 OR gap IS NOT NULL").first():
        reason = (
            f"has no {violation.gap}"
            if violation.gap
            else f"occurs {violation.n} times"
        )
        raise InputError(
            f"{violation.name}: the row with Index {violation.row_index} {reason}"
        )


def count_violations(df: DataFrame) -> DataFrame:
    """Return one row with ``n_rows`` and the number of rows failing each data quality check.

    Grouping by location, day and clock detects duplicates and validates each key only once.
    A check reports 0 if its column is not in the table.

    Keys are nearly unique, so aggregation memory grows with a task's row count. The rows are
    therefore repartitioned to bound the partition size before grouping.
    """
    value_flags = {
        name: (condition if column in df.columns else lit(False)).alias(name)
        for name, (column, condition) in _value_violations().items()
    }
    partitioned_df = repartition_by_size(
        df.select(*_READING_KEY, *value_flags.values()), df.count(), *_READING_KEY
    )
    key_counts = partitioned_df.groupBy(*_READING_KEY).agg(
        F.count("*").alias("n"), *(count_if(name).alias(name) for name in value_flags)
    )
    counts = {
        "n_rows": col("n"),
        **{
            name: when(condition, col("n"))
            for name, condition in _key_violations().items()
        },
        **{name: col(name) for name in value_flags},
        "repeated_keys": col("n") - 1,
    }
    return key_counts.agg(
        *(zeroifnull(F.sum(count)).alias(name) for name, count in counts.items())
    )


def _key_violations() -> dict[str, Column]:
    clock_col = col("clock")
    return {
        "bad_geohash": _is_false_or_null(geohash.is_well_formed(col("geohash"))),
        "bad_day": _is_false_or_null(col("day_no") >= 1),
        "bad_clock": _is_false_or_null(clock.is_valid(clock_col)),
        "off_grid_clock": clock.minute(clock_col) % clock.SLOT_MINUTES != 0,
        "padded_clock": clock.is_padded(clock_col),
    }


def _value_violations() -> dict[str, tuple[str, Column]]:
    return {
        "missing_demand": ("demand", isnull("demand")),
        "missing_temperature": ("temperature", isnull("temperature")),
        "unknown_road_type": (
            "road_type",
            _is_false_or_null(col("road_type").isin(*ROAD_TYPES)),
        ),
        "unknown_weather": (
            "weather",
            _is_false_or_null(col("weather").isin(*WEATHER_TYPES)),
        ),
    }


def _is_false_or_null(condition: Column) -> Column:
    return ~condition.eqNullSafe(True)
