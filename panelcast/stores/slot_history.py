"""Demand history with one row per location, day and slot, upserted from later messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr, struct

from panelcast.operators.rows import filter_invalid_readings, usable_readings
from panelcast.sources.schemas import FEED
from panelcast.sources.stored_table import MergedTable

SLOT_KEY = ("geohash", "day_no", "time_slot")

# New and late readings mostly fall in recent days, so older partitions keep a single layer.
DAY_PARTITION = "day_no"


def get_latest_per_slot(df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the latest row per slot by ``sent_at``, breaking ties by highest id, then demand.

    A row with a null ``sent_at`` ranks below any message. Using ``max`` makes the result
    independent of row order and duplicates. ``extra_aggs`` are additional per-slot aggregates.
    """
    latest = F.max(struct("sent_at", "message_id", "demand")).alias("latest")
    return (
        df.groupBy(*SLOT_KEY)
        .agg(latest, *extra_aggs)
        .select("*", "latest.*")
        .drop("latest")
    )


class SlotHistory:
    """A stored table of ``demand`` per ``SLOT_KEY``, with message metadata and a ``seeded`` flag."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        seeded = F.max("seeded").alias("seeded")
        self.table = MergedTable(
            spark, folder, lambda df: get_latest_per_slot(df, seeded), DAY_PARTITION
        )

    def seed(self, readings: DataFrame) -> None:
        """Initialize the table with the mean of each slot's valid readings, unless it exists."""
        if self.table.exists:
            return
        slots_df = (
            usable_readings(readings)
            .groupBy(*SLOT_KEY)
            .agg(avg("demand").alias("demand"))
        )
        metadata_exprs = (
            "true AS seeded",
            "timestamp(NULL) AS sent_at",
            "bigint(NULL) AS message_id",
        )
        self.table.replace(slots_df.selectExpr(*SLOT_KEY, *metadata_exprs, "demand"))

    def merge(self, messages: DataFrame) -> None:
        """Upsert the valid messages. This operation is idempotent."""
        updates_df = usable_readings(messages).selectExpr(
            *SLOT_KEY, "false AS seeded", "sent_at", "message_id", "demand"
        )
        self.table.merge(updates_df)


class Quarantine:
    """Invalid readings and messages from all batches, deduplicated and tagged with a ``fault``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        partition_expr = "if(message_id IS NULL, 'history', 'feed')"
        self.table = MergedTable(
            spark, folder, lambda df: df.distinct(), partition_expr
        )

    def seed(self, readings: DataFrame) -> None:
        """Initialize the table with the invalid historical readings, unless it exists."""
        if not self.table.exists:
            null_metadata = {
                "message_id": expr("bigint(NULL)"),
                "sent_at": expr("timestamp(NULL)"),
            }
            self.add(readings.withColumns(null_metadata))

    def add(self, messages: DataFrame) -> None:
        """Quarantine the invalid messages in a batch. This operation is idempotent."""
        self.table.merge(filter_invalid_readings(messages.select(*FEED.names)))
