"""Row-level features derived from the time of day, geohash and covariates.

As in the other feature modules, feature functions return a name-to-column dict for ``withColumns``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from panelcast.functions import clock, geohash
from panelcast.functions.categories import composite_code, equals_flag, ordinal_encode
from panelcast.sources.schemas import ROAD_TYPES, WEATHER_TYPES

# Inclusive start and end hour for each time-of-day flag.
DAY_PARTS = {
    "is_rush_morning": (7, 10),
    "is_rush_evening": (16, 19),
    "is_night": (22, 5),
    "is_midday": (11, 14),
}


def time_features() -> dict[str, Column]:
    """Return 12 time-of-day features, null if ``clock`` is invalid. Requires ``with_derived_keys``."""
    hour, slot = col("hour"), col("time_slot")
    hour_sin, hour_cos = clock.cyclic_encode(hour, clock.HOURS_PER_DAY)
    slot_sin, slot_cos = clock.cyclic_encode(slot, clock.SLOTS_PER_DAY)
    return {
        "hour": hour,
        "minute": clock.minute(col("clock")),
        "time_slot": slot,
        "hour_sin": hour_sin,
        "hour_cos": hour_cos,
        "slot_sin": slot_sin,
        "slot_cos": slot_cos,
        **{
            name: clock.in_hour_range(hour, *hour_range)
            for name, hour_range in DAY_PARTS.items()
        },
        "period": clock.period(hour),
    }


def geohash_digits() -> dict[str, Column]:
    """Return the values of the last two geohash digits, which locate a cell within its large area."""
    return {
        f"geo_c{position}_ord": geohash.digit_value(col("geohash"), position)
        for position in (5, 6)
    }


def category_codes() -> dict[str, Column]:
    """Return fixed encodings of the four string covariates, plus pairwise interaction features."""
    lanes = col("lanes")
    large_vehicles_flag = equals_flag(col("large_vehicles"), "Allowed")
    road_code = ordinal_encode(col("road_type"), ROAD_TYPES)
    weather_code = ordinal_encode(col("weather"), WEATHER_TYPES)
    return {
        "large_vehicles_enc": large_vehicles_flag,
        "landmarks_enc": equals_flag(col("landmarks"), "Yes"),
        "road_type_enc": road_code,
        "weather_enc": weather_code,
        "lanes_x_large": lanes * large_vehicles_flag,
        "road_weather": composite_code(road_code, weather_code),
        "road_lanes": composite_code(road_code, lanes),
    }


def fill_missing(df: DataFrame, column: str, fill_value: float | None) -> DataFrame:
    """Impute nulls in a numeric column with a fitted value, such as the median."""
    return df.withColumn(column, coalesce(column, lit(fill_value).cast("double")))


def temperature_products() -> dict[str, Column]:
    """Return interaction and squared terms of the imputed temperature. Requires ``category_codes``."""
    temperature = col("temperature")
    return {
        "temp_x_lanes": temperature * col("lanes"),
        # Adding 0.0 normalizes the -0.0 produced by a negative temperature times a zero flag.
        "temp_x_landmark": temperature * col("landmarks_enc") + 0.0,
        "temp_sq": temperature * temperature,
    }
