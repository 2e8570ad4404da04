"""Helpers that read job inputs from a data directory."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from panelcast.concurrency import map_concurrently
from panelcast.features.profile_store import HistorySource
from panelcast.operators.rows import history_until, union_train_test
from panelcast.settings import DEFAULT_TIMELINE, Timeline
from panelcast.sources.schemas import HISTORY, TEST, TRAIN, InputTable
from panelcast.sources.stored_table import StoredTable
from panelcast.sources.tables import read_table


class ForecastInputs(NamedTuple):
    """The full history (or its profile store), the training set and the test set."""

    past: HistorySource
    train: DataFrame
    test: DataFrame


def read_tables(
    spark: SparkSession, data_dir: str, *tables: InputTable
) -> list[DataFrame]:
    """Read several input tables, listing and validating their files concurrently."""
    return map_concurrently(
        spark, lambda table: read_table(spark, data_dir, table), tables
    )


def read_inputs(
    spark: SparkSession, data_dir: str, profile_dir: str | None = None
) -> ForecastInputs:
    """Read the three forecast inputs. The history table is not needed if ``profile_dir`` is set."""
    if profile_dir is None:
        return ForecastInputs(*read_tables(spark, data_dir, HISTORY, TRAIN, TEST))
    train_df, test_df = read_tables(spark, data_dir, TRAIN, TEST)
    return ForecastInputs(StoredTable(spark, profile_dir), train_df, test_df)


def read_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the train and test tables and return their union."""
    return union_train_test(*read_tables(spark, data_dir, TRAIN, TEST))


def read_history(
    spark: SparkSession, data_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Read the history up to and including the cutoff day."""
    return history_until(read_table(spark, data_dir, HISTORY), timeline)
