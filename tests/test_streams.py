"""Test that streaming results match batch results across micro-batch boundaries and restarts."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException
from panelcast.plans import ingestion_sql
from panelcast.settings import SettingsError
from panelcast.sources import files
from panelcast.sources.deliveries import IngestedLines
from panelcast.sources.stored_table import StoredTable
from panelcast.streaming import feed, intake, results_sql
from tests.support import assert_matches_sql, rows_of, write_tables


def inject_publish_failure(monkeypatch, table_name):
    """Make a job fail after it writes a table's rows but before it commits them."""
    original_write_text = files.write_text

    def failing_write_text(spark, path, text):
        if f"/{table_name}/" in path:
            raise OSError("connection lost")
        original_write_text(spark, path, text)

    monkeypatch.setattr(files, "write_text", failing_write_text)


@pytest.mark.parametrize("table", ["hourly", "late_messages"])
def test_partially_committed_batch_is_counted_exactly_once(
    spark, town_dir, tmp_path, table
):
    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        StreamingQueryException
    ):
        inject_publish_failure(monkeypatch, table)
        feed.stream_area_hourly_demand(spark, town_dir, str(tmp_path))

    result = feed.stream_area_hourly_demand(spark, town_dir, str(tmp_path))

    assert_matches_sql(result, results_sql.STREAM_AREA_HOURLY_DEMAND, town_dir)
    late_messages_df = StoredTable(spark, f"{tmp_path}/late_messages").read()
    assert late_messages_df.count() == sum(row.n_late for row in result.collect()) > 0


def test_csv_ingestion_stores_each_line_exactly_once_after_failure(
    spark, town_dir, tmp_path
):
    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        StreamingQueryException
    ):
        inject_publish_failure(monkeypatch, "log")
        intake.stream_csv_intake(spark, town_dir, str(tmp_path))

    log_df = intake.stream_csv_intake(spark, town_dir, str(tmp_path))

    assert_matches_sql(log_df, results_sql.STREAM_CSV_INTAKE, town_dir)
    lines_df = IngestedLines(spark, f"{tmp_path}/lines").read().drop("kind", "line")
    assert_matches_sql(lines_df, ingestion_sql.INGEST_HISTORY_CSV, town_dir)


def test_stream_fails_when_table_is_ahead_of_checkpoint(spark, town_dir, tmp_path):
    StoredTable(spark, f"{tmp_path}/pairs").replace(spark.range(1), batch_id=5)
    with pytest.raises(
        StreamingQueryException, match="is at batch 5, but its stream at 0"
    ):
        feed.stream_previous_day_lag(spark, town_dir, str(tmp_path))


def test_stream_cannot_resume_with_different_cutoff(spark, town_dir, tmp_path):
    StoredTable(spark, f"{tmp_path}/lookup").replace(spark.range(1), last_day=40)
    with pytest.raises(SettingsError, match="ends on day 40, not 47"):
        feed.stream_forecast_accuracy(spark, town_dir, str(tmp_path))


def test_late_reading_updates_next_day_lag_across_partition_boundary(spark, tmp_path):
    def run_batch(message_id, demand_by_day):
        sent_at = feed.START_OF_DAY_ONE
        messages = [
            (message_id, sent_at, "a", day, "0:0", demand)
            for day, demand in demand_by_day.items()
        ]
        data_dir = write_tables(tmp_path / "input", history_feed=messages)
        lag_df = feed.stream_previous_day_lag(spark, data_dir, f"{tmp_path}/output")
        return rows_of(lag_df.select("day_no", "demand", "previous_demand"))

    assert run_batch(1, {47: 0.1, 49: 0.3}) == [(47, 0.1, None), (49, 0.3, None)]
    assert run_batch(2, {48: 0.2}) == [(47, 0.1, None), (48, 0.2, 0.1), (49, 0.3, 0.2)]
    assert run_batch(3, {49: 0.0}) == [(47, 0.1, None), (48, 0.2, 0.1), (49, 0.0, 0.2)]
