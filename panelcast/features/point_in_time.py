"""Point-in-time backfill of the main mean features, using only data available on each past day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, get, try_divide, when

from panelcast.functions import clock
from panelcast.operators.rows import usable_readings
from panelcast.settings import DAYS_PER_WEEK, DEFAULT_TIMELINE, Timeline


def point_in_time_hourly_means(
    readings_df: DataFrame, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Return the ``actual`` mean and the point-in-time mean features per location, day and hour.

    Each day is treated as the timeline's forecast day. Readings are pre-aggregated, so a window
    partition holds one row per day regardless of how many readings the location has.
    """
    totals_df = (
        usable_readings(readings_df)
        .groupBy("geohash", "day_no", "hour")
        .agg(F.sum("demand").alias("total"), count("*").alias("n"))
        .withColumn("day", col("day_no").cast("bigint"))
    )

    def window_mean(start: int, end: int, condition: Column | None = None) -> Column:
        window = (
            Window.partitionBy("geohash", "hour")
            .orderBy("day")
            .rangeBetween(start, end)
        )
        operands = (
            col(c) if condition is None else when(condition, col(c))
            for c in ("total", "n")
        )
        return try_divide(*(F.sum(operand).over(window) for operand in operands))

    unbounded = Window.unboundedPreceding
    cutoff_offset, recent_offset, lag_offset = (
        day - timeline.forecast_day
        for day in (timeline.cutoff_day, timeline.first_recent_day, timeline.lag_day)
    )
    weekday, anchor_weekday = (
        clock.weekday(col("day") - offset) for offset in (0, timeline.anchor_offset)
    )
    weekday_means = array(
        *(
            window_mean(unbounded, cutoff_offset, weekday == dow)
            for dow in range(DAYS_PER_WEEK)
        )
    )
    return totals_df.select(
        "geohash",
        "day_no",
        "hour",
        (col("total") / col("n")).alias("actual"),
        window_mean(unbounded, cutoff_offset).alias("history_mean"),
        window_mean(recent_offset, cutoff_offset).alias("recent_mean"),
        window_mean(lag_offset, lag_offset).alias("previous_day_mean"),
        get(weekday_means, anchor_weekday.cast("int")).alias("same_weekday_mean"),
    )
