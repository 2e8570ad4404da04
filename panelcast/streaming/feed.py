"""Streaming tables built from the reading feed, which has duplicate, late and corrected messages.

Only valid messages are processed: those with a location, a day, a valid clock and a demand. Late
data is never dropped, so there is no watermark, and results do not depend on arrival order or
batch size.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lag,
    lit,
    sqrt,
    try_divide,
    unix_micros,
    when,
)

from panelcast.functions.clock import HOURS_PER_DAY
from panelcast.functions.numeric import difference
from panelcast.operators.levels import LOCATION_HOUR, with_derived_keys
from panelcast.operators.lookup import load_or_fit_lookup, look_up
from panelcast.operators.moments import Moments
from panelcast.operators.rows import history_until, usable_readings
from panelcast.settings import DEFAULT_TIMELINE, Timeline
from panelcast.sources.schemas import FEED, HISTORY
from panelcast.sources.scratch import resolve_output_folder
from panelcast.sources.stored_table import MergedTable, StoredTable
from panelcast.sources.tables import read_stream, read_table
from panelcast.stores.slot_history import DAY_PARTITION, SLOT_KEY, get_latest_per_slot
from panelcast.streaming.sinks import (
    TableUpdate,
    appended_to,
    merged_into,
    update_tables,
    update_tables_without_repeats,
)

START_OF_DAY_ONE = datetime(2024, 1, 1, tzinfo=UTC)

# A reading sent later than this after the start of its hour misses the next day's forecast.
DEADLINE = timedelta(hours=24)

_BY_DAY_SENT = "unix_seconds(sent_at) div (24 * 60 * 60)"
_MICROS_PER_HOUR = 60 * 60 * 10**6
_DEMAND = Moments("demand")


def stream_location_hour_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each location's hourly demand profile; corrections count as additional readings."""
    folder = resolve_output_folder(spark, output_dir, "live-hour-profile")
    profile_table = MergedTable(
        spark,
        f"{folder}/profile",
        lambda df: df.groupBy(*LOCATION_HOUR.keys).agg(*_DEMAND.merge()),
    )
    update = merged_into(
        profile_table,
        lambda batch: with_derived_keys(batch)
        .groupBy(*LOCATION_HOUR.keys)
        .agg(*_DEMAND.summarise()),
    )
    consume_messages(read_stream(spark, data_dir, FEED), folder, update)
    return profile_table.read().select(
        *LOCATION_HOUR.keys,
        _DEMAND.statistic("cnt").alias("n_values"),
        *_DEMAND.statistics("hgh", "mean", "std", "min", "max"),
    )


def stream_area_hourly_demand(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    day_one: datetime = START_OF_DAY_ONE,
    deadline: timedelta = DEADLINE,
) -> DataFrame:
    """Aggregate hourly demand per geohash prefix; late messages are counted and stored separately."""
    folder = resolve_output_folder(spark, output_dir, "live-area-demand")
    late_table = StoredTable(spark, f"{folder}/late_messages")

    keys = ("geo_prefix5", "day_no", "hour")
    late = is_late(day_one, deadline)
    metrics = {
        "n_on_time": count_if(~late),
        "n_late": count_if(late),
        "demand_sum": F.sum(when(~late, col("demand"))),
    }
    batch_aggs = [metric.alias(name) for name, metric in metrics.items()]
    merge_aggs = [F.sum(name).alias(name) for name in metrics]
    hourly_table = MergedTable(
        spark,
        f"{folder}/hourly",
        lambda df: df.groupBy(*keys).agg(*merge_aggs),
        DAY_PARTITION,
    )
    consume_messages(
        read_stream(spark, data_dir, FEED),
        folder,
        merged_into(
            hourly_table,
            lambda batch: with_derived_keys(batch).groupBy(*keys).agg(*batch_aggs),
        ),
        appended_to(
            late_table,
            lambda batch: with_derived_keys(batch).filter(late).select(*FEED.names),
        ),
    )
    mean_demand = try_divide("demand_sum", "n_on_time").alias("mean_demand")
    return hourly_table.read().select(*keys, "n_on_time", "n_late", mean_demand)


def stream_previous_day_lag(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each slot's latest demand and its one-day lag, updating both on corrections."""
    folder = resolve_output_folder(spark, output_dir, "live-day-pairs")
    # The lag spans two days, so the table is merged as a whole rather than partitioned by day.
    lag_table = MergedTable(
        spark,
        f"{folder}/pairs",
        lambda df: with_previous_demand(get_latest_per_slot(df)),
    )
    update_tables(
        read_stream(spark, data_dir, FEED),
        folder,
        merged_into(lag_table, usable_readings),
    )
    day_change = difference("demand", "previous_demand").alias("day_change")
    return lag_table.read().select(*SLOT_KEY, "demand", "previous_demand", day_change)


def stream_forecast_accuracy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    timeline: Timeline = DEFAULT_TIMELINE,
) -> DataFrame:
    """Evaluate the history lookup, frozen at the cut-off, against each later day's messages."""
    folder = resolve_output_folder(spark, output_dir, "live-accuracy")
    history_df = history_until(read_table(spark, data_dir, HISTORY), timeline)
    lookup = load_or_fit_lookup(history_df, f"{folder}/lookup", timeline.cutoff_day)

    def score_batch(batch: DataFrame) -> DataFrame:
        # Pre-aggregate so that a high-volume location contributes only a few rows to the joins.
        moments_df = batch.groupBy("geohash", "clock", "day_no").agg(
            *_DEMAND.summarise()
        )
        forecast = col("forecast")
        error_cols = {
            "error_sum": (forecast - _DEMAND.statistic("mean"))
            * _DEMAND.statistic("cnt"),
            "sse": _DEMAND.squared_errors(forecast),
        }
        return merge_scores(
            look_up(moments_df, lookup)
            .filter(forecast.isNotNull())
            .withColumns(error_cols)
        )

    def merge_scores(df: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("error_sum", "sse"))
        return df.groupBy("day_no").agg(*_DEMAND.merge(), *sums)

    scores_table = MergedTable(spark, f"{folder}/scores", merge_scores)
    post_cutoff_df = read_stream(spark, data_dir, FEED).filter(
        col("day_no") > timeline.cutoff_day
    )
    consume_messages(post_cutoff_df, folder, merged_into(scores_table, score_batch))
    n_scored = _DEMAND.statistic("cnt")
    return scores_table.read().select(
        "day_no",
        n_scored.alias("n_scored"),
        (col("error_sum") / n_scored).alias("bias"),
        sqrt(col("sse") / n_scored).alias("rmse"),
        (1 - try_divide("sse", _DEMAND.statistic("sst"))).alias("r2"),
    )


def consume_messages(feed_df: DataFrame, folder: str, *updates: TableUpdate) -> None:
    """Apply each valid message once, deduplicating among messages sent on the same day."""
    valid_df = usable_readings(feed_df).select(*FEED.names)
    update_tables_without_repeats(valid_df, folder, _BY_DAY_SENT, *updates)


def is_late(day_one: datetime, deadline: timedelta) -> Column:
    """Flag messages sent more than ``deadline`` after the start of the hour they report."""
    event_hours = (col("day_no").cast("decimal(10)") - 1) * HOURS_PER_DAY + col("hour")
    sent_offset_micros = unix_micros("sent_at") - unix_micros(lit(day_one + deadline))
    return sent_offset_micros > event_hours * _MICROS_PER_HOUR


def with_previous_demand(slots_df: DataFrame) -> DataFrame:
    """Add the demand from exactly one day earlier. Rows must be unique on ``SLOT_KEY``."""
    window = Window.partitionBy("geohash", "time_slot").orderBy("day_no")
    is_consecutive = lag("day_no").over(window) + 1 == col("day_no")
    return slots_df.withColumn(
        "previous_demand", when(is_consecutive, lag("demand").over(window))
    )
