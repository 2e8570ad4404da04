"""Test that stored tables give the same result regardless of input batching, replays or order."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from panelcast.jobs import discover_jobs
from panelcast.plans import features, features_sql, maintenance, maintenance_sql
from panelcast.settings import Timeline
from panelcast.sources.schemas import HISTORY
from panelcast.sources.stored_table import StoredTable
from panelcast.sources.tables import InputError, read_table
from panelcast.stores import rolling_profile
from panelcast.stores.rolling_profile import RollingProfile
from panelcast.stores.slot_history import Quarantine
from panelcast.streaming.feed import START_OF_DAY_ONE
from tests import town
from tests.support import assert_matches_sql, rows_of, write_tables


def test_history_upsert_handles_overlapping_batches(spark, town_dir, tmp_path):
    readings = town.tables()["demand_history"]
    feed = town.tables()["history_feed"]
    for batch_id, batch in enumerate([feed[900:], feed[:1000]]):
        data_dir = write_tables(
            tmp_path / str(batch_id), demand_history=readings, history_feed=batch
        )
        result = maintenance.history_upsert(spark, data_dir, f"{tmp_path}/store")

    assert_matches_sql(result, maintenance_sql.HISTORY_UPSERT, town_dir)
    quarantine_df = Quarantine(spark, f"{tmp_path}/store/quarantine").table.read()
    expected_errors = {"missing_geohash", "missing_day", "bad_clock", "missing_demand"}
    assert {row.fault for row in quarantine_df.collect()} == expected_errors


def test_quarantine_stores_each_batch_exactly_once(spark, tmp_path):
    for run, message_id in enumerate([1, 2, 2]):
        feed = [(message_id, START_OF_DAY_ONE, "a", 1, "25:0", 0.5)]
        data_dir = write_tables(
            tmp_path / str(run), demand_history=[], history_feed=feed
        )
        maintenance.history_upsert(spark, data_dir, f"{tmp_path}/store")

    quarantine_df = Quarantine(spark, f"{tmp_path}/store/quarantine").table.read()
    assert rows_of(quarantine_df.select("message_id")) == [(1,), (2,)]


@pytest.mark.parametrize(
    ("job", "table"),
    [
        ("history_upsert", "history"),
        ("stream_location_hour_profile", "profile"),
        ("stream_area_hourly_demand", "hourly"),
        ("stream_previous_day_lag", "pairs"),
    ],
)
@pytest.mark.parametrize("n_cells", [3, 300])
def test_single_message_writes_one_row_regardless_of_table_size(
    spark, tmp_path, job, table, n_cells
):
    readings = [
        (f"{cell:05}x", day, "0:0", 0.5) for cell in range(n_cells) for day in (47, 48)
    ]
    data_dir = write_tables(tmp_path / "input", demand_history=readings)
    files_by_run = []
    for batch_id, batch in enumerate([readings, readings[:1]]):
        feed = [(batch_id, START_OF_DAY_ONE, *reading) for reading in batch]
        if job == "history_upsert":
            data_dir = write_tables(tmp_path / str(batch_id), demand_history=readings)
        write_tables(Path(data_dir), history_feed=feed)
        discover_jobs()[job](spark, data_dir, f"{tmp_path}/output")
        files_by_run.append(set(tmp_path.glob(f"output/{table}/*/*/*.parquet")))

    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in files_by_run[1] - files_by_run[0]
        )
        == 1
    )


def test_incremental_refresh_matches_full_rebuild(spark, town_dir, tmp_path):
    readings = read_table(spark, town_dir, HISTORY)
    store_dir = f"{tmp_path}/store"
    maintenance.profile_store_build(spark, town_dir, store_dir, Timeline(38))
    for start_day, cutoff in [(37, 46), (45, 47), (45, 47), (40, 44)]:
        RollingProfile(spark, store_dir).advance(
            readings.filter(f"day_no >= {start_day}"), cutoff
        )
    new_readings = [
        row for row in town.tables()["demand_history"] if (row[1] or 0) > 47
    ]
    data_dir = write_tables(tmp_path / "input", demand_history=new_readings)

    refreshed_df = maintenance.profile_store_refresh(spark, data_dir, store_dir)

    assert RollingProfile(spark, store_dir).timeline.cutoff_day == 54
    assert_matches_sql(refreshed_df, maintenance_sql.PROFILE_STORE_REFRESH, town_dir)
    with pytest.raises(ValueError, match="has the windows of"):
        maintenance.profile_store_refresh(
            spark, data_dir, store_dir, Timeline(recent_days=3)
        )


def test_profile_store_replaces_raw_history_only_for_matching_cutoff(
    spark, town_dir, tmp_path
):
    store_dir = f"{tmp_path}/store"
    maintenance.profile_store_build(spark, town_dir, store_dir)
    train_test_tables = {
        name: town.tables()[name] for name in ("demand_train", "demand_test")
    }
    data_dir = write_tables(tmp_path / "input", **train_test_tables)

    features_df = features.feature_table_build(spark, data_dir, profile_dir=store_dir)

    assert_matches_sql(features_df, features_sql.FEATURE_TABLE_BUILD, town_dir)
    assert StoredTable(spark, store_dir).properties["cutoff_day"] == 47
    with pytest.raises(InputError, match="holds no history profiles"):
        features.feature_table_build(spark, data_dir, Timeline(48), store_dir)


def test_new_day_is_appended_without_rewriting_profile(spark, tmp_path):
    readings = [(f"{cell:05}x", 47, "0:0", 0.5) for cell in range(300)] + [
        ("a", 48, "0:0", 0.1)
    ]
    data_dir = write_tables(tmp_path / "input", demand_history=readings)
    store_dir = tmp_path / "store"
    maintenance.profile_store_build(spark, data_dir, str(store_dir))
    initial_files = set(store_dir.rglob("*.parquet"))

    RollingProfile(spark, str(store_dir)).advance(
        read_table(spark, data_dir, HISTORY), 48
    )

    new_files = set(store_dir.rglob("*.parquet")) - initial_files
    assert sum(pq.read_metadata(file).num_rows for file in new_files) == 1


def test_compacting_pending_days_does_not_change_forecasts(
    spark, town_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(rolling_profile, "MOST_LOOSE_DAYS", 1)

    forecasts_df = maintenance.daily_forecast_cycle(
        spark, town_dir, str(tmp_path), new_days=2
    )

    assert StoredTable(spark, f"{tmp_path}/rolled").properties["cutoff_day"] == 48
    expected_sql = (
        f"SELECT * FROM ({maintenance_sql.DAILY_FORECAST_CYCLE}) WHERE day_no <= 51"
    )
    assert_matches_sql(forecasts_df, expected_sql, town_dir)
