"""Helpers for tagging, filtering and validating the history, train and test rows of a forecast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, isnotnull, lit, when

from panelcast.functions import clock
from panelcast.operators.levels import with_derived_keys
from panelcast.settings import Timeline

# Train and test rows are indexed independently, so the role is part of the key.
ROW_KEY = ("role", "row_index")
TRAIN_ROLE = "train"
TEST_ROLE = "test"


def with_role(df: DataFrame, role: str) -> DataFrame:
    """Prepend a constant ``role`` column."""
    return df.select(lit(role).alias("role"), "*")


def union_train_test(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Union the train and test rows by column name so that features are built once for both."""
    return with_role(train_df, TRAIN_ROLE).unionByName(
        with_role(test_df, TEST_ROLE), allowMissingColumns=True
    )


def filter_train_rows(df: DataFrame) -> DataFrame:
    """Return the train rows of a combined train/test DataFrame."""
    return df.filter(col("role") == TRAIN_ROLE)


def filter_test_rows(df: DataFrame) -> DataFrame:
    """Return the test rows of a combined train/test DataFrame."""
    return df.filter(col("role") == TEST_ROLE)


def history_until(readings: DataFrame, timeline: Timeline) -> DataFrame:
    """Return the history available to a forecast: readings up to and including the cut-off day."""
    return readings.filter(col("day_no") <= timeline.cutoff_day)


def filter_lag_day_rows(train_df: DataFrame, timeline: Timeline) -> DataFrame:
    """Return the labelled rows for the day before the forecast."""
    return train_df.filter(col("day_no") == timeline.lag_day)


def compute_mean_label(train_df: DataFrame) -> float | None:
    """Return the global mean label, the fallback when no more specific estimate exists."""
    return train_df.agg(avg("demand")).first()[0]


def with_constant(df: DataFrame, name: str, value: float | None) -> DataFrame:
    """Add a fitted value as a constant double column."""
    return df.withColumn(name, lit(value).cast("double"))


def invalid_reading_reason() -> Column:
    """Return a column with the reason a reading fails validation, or null if it is valid."""
    return (
        when(col("geohash").isNull(), "missing_geohash")
        .when(col("day_no").isNull(), "missing_day")
        .when(~clock.is_valid(col("clock")).eqNullSafe(True), "bad_clock")
        .when(col("demand").isNull(), "missing_demand")
    )


def usable_readings(readings: DataFrame) -> DataFrame:
    """Keep readings with a geohash, day, valid clock and demand, and add their derived keys."""
    return with_derived_keys(readings.filter(invalid_reading_reason().isNull()))


def filter_invalid_readings(readings: DataFrame) -> DataFrame:
    """Return the readings that fail validation, with the reason in ``fault``."""
    return readings.withColumn("fault", invalid_reading_reason()).filter(
        isnotnull("fault")
    )
