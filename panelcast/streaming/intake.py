"""Streaming ingestion of delivered history CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if

from panelcast.sources.deliveries import (
    OK,
    IngestedLines,
    parse_lines,
    keep_values_or_raw_text,
)
from panelcast.sources.schemas import DELIVERIES
from panelcast.sources.scratch import resolve_output_folder
from panelcast.sources.stored_table import StoredTable
from panelcast.sources.tables import read_stream
from panelcast.streaming.sinks import appended_to, update_tables

_KINDS = ["history"]


def stream_csv_intake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append valid CSV lines to the history, quarantine the rest, and return the ingestion log."""
    folder = resolve_output_folder(spark, output_dir, "live-intake")
    lines_table = IngestedLines(spark, f"{folder}/lines")
    log_table = StoredTable(spark, f"{folder}/log")
    parsed_df = parse_lines(
        read_stream(spark, data_dir, DELIVERIES), _KINDS, keep_headers=True
    )
    update_tables(
        keep_values_or_raw_text(parsed_df, _KINDS),
        folder,
        appended_to(lines_table, lambda batch: batch.filter("line_no > 1")),
        appended_to(log_table, log_entries),
    )
    return log_table.read()


def log_entries(lines: DataFrame) -> DataFrame:
    """Return one log row per file. ``lines`` includes headers, so header-only files are logged."""
    is_accepted = col("status") == OK
    return lines.groupBy("file_id").agg(
        count_if(is_accepted).alias("n_accepted"),
        count_if(~is_accepted & (col("line_no") > 1)).alias("n_rejected"),
        F.min("day_no").alias("first_day"),
        F.max("day_no").alias("last_day"),
        avg("demand").alias("mean_demand"),
    )
