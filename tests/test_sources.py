"""Test reading inputs, ingesting delivered files and publishing outputs."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql.functions import assert_true, col

from panelcast.sources import stored_table
from panelcast.sources.deliveries import TABLES_BY_KIND, ingest
from panelcast.sources.forecast_files import (
    read_forecasts,
    read_report,
    write_forecasts,
)
from panelcast.sources.schemas import HISTORY, TEST
from panelcast.sources.stored_table import MergedTable, StoredTable
from panelcast.sources.tables import InputError, create_literal_table, read_table
from panelcast.sources.versions import require_latest_version
from tests.support import rows_of, spark_settings


def test_csv_columns_are_resolved_by_name_without_schema_inference(spark, tmp_path):
    (tmp_path / "demand_history.csv").write_text(
        '\ufeffdemand,remark,timestamp,day,geohash6\r\n0.5,"a, b",02:15,3,3e0433\r\nNA,,2:15,4,"x"'
    )
    assert rows_of(read_table(spark, str(tmp_path), HISTORY)) == [
        ("3e0433", 3, "02:15", 0.5),
        ("x", 4, "2:15", None),
    ]


def test_forecast_input_accepts_decimal_lanes_and_extra_columns(spark, tmp_path):
    header = ",".join(field.header for field in TEST.fields)
    (tmp_path / "test.csv").write_text(
        f"\ufeff{header},Event size.1,remark\r\n"
        '1,a,49,3:0,,2.0,,"x\ny",,,1e2,7\r\n2,a,49,3:0,,,,,,,NA,b'
    )
    df = read_table(spark, str(tmp_path), TEST)

    assert df.columns == [*TEST.names, "extra_event_size_1"]
    selected_df = df.select("row_index", "lanes", "landmarks", "extra_event_size_1")
    assert rows_of(selected_df) == [(1, 2, "x\ny", 100), (2, None, None, None)]


def test_text_in_numeric_csv_column_raises(spark, tmp_path):
    # The corrupt day value is synthetic test data.
    (tmp_path / "demand_history.csv").write_text(
        "geohash6,day,timestamp,demand\na,4x,0:0,1"
    )
    with pytest.raises(Exception, match="day is no int: 4x"):
        read_table(spark, str(tmp_path), HISTORY).collect()


def test_missing_input_or_schema_mismatch_raises_descriptive_error(spark, tmp_path):
    with pytest.raises(
        InputError, match="none of demand_history.parquet, demand_history.csv"
    ):
        read_table(spark, str(tmp_path), HISTORY)

    (tmp_path / "demand_history.csv").write_text("geohash6,demand\n")
    with pytest.raises(InputError, match="lacks the required columns day, timestamp"):
        read_table(spark, str(tmp_path), HISTORY)

    wrong_type_df = spark.sql("SELECT 'a' geohash6, '1' day_no, '0:0' clock, 1D demand")
    wrong_type_df.write.parquet(f"{tmp_path}/demand_history.parquet")
    with pytest.raises(InputError, match="column day_no is string, not int"):
        read_table(spark, str(tmp_path), HISTORY)


def test_ingest_accepts_valid_lines_and_quarantines_invalid_with_first_error(
    spark, tmp_path
):
    # These corrupt lines are synthetic test data.
    errors_by_line = {
        "a,x,0:0": "field_count",
        ",4x,25:0,2": "bad_number",
        "geohash6,day,timestamp,demand": "bad_number",
        '"NA",1,25:0,2': "missing_field",
        "a,1,25:0,2": "bad_clock",
        "a,1,0:0,1.5": "out_of_range",
    }
    history_csv = "\n".join(
        ["geohash6,day,timestamp,demand", "", '"a,""b",+1,0:0,N/A', *errors_by_line]
    )
    test_csv = "timestamp,day,geohash,Index,demand\n25:0,49,a,7,x\n3:0,49,b,7,x\n3:0,49,c,07,x\n"
    files = [
        (1, "history", history_csv),
        (2, "test", test_csv),
        (3, "test", test_csv),
        (4, "other", test_csv),
    ]
    deliveries = create_literal_table(
        spark, files, "file_id bigint, kind string, csv_text string"
    )

    for _ in range(2):
        lines = ingest(deliveries, list(TABLES_BY_KIND), str(tmp_path))

    assert rows_of(lines.accepted("history")) == [('a,"b', 1, "0:0", None)]
    assert rows_of(lines.accepted("train")) == []
    assert rows_of(lines.accepted("test")) == [(7, "b", 49, "3:0", *[None] * 6)]
    assert lines.accepted("test").columns == TEST.names
    quarantine = rows_of(lines.quarantine())
    assert quarantine[:6] == [
        (1, line_no, "history", status, line)
        for line_no, (line, status) in enumerate(errors_by_line.items(), start=4)
    ]
    assert [row[:2] for row in quarantine if row[3] == "repeated_index"] == [
        (2, 4),
        (3, 3),
        (3, 4),
    ]


def test_forecast_files_are_clipped_sorted_by_index_and_round_trip_exactly(
    spark, tmp_path
):
    df = spark.range(500).selectExpr(
        "(id * 7) % 500 AS row_index", "id / 333 - 0.1 AS value"
    )
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_forecasts(df, {"plain": "value"}, str(tmp_path), {"note": 1})

    output_dir = Path(require_latest_version(spark, str(tmp_path)).path, "plain")
    parts = [
        part.read_text().splitlines() for part in sorted(output_dir.glob("part-*"))
    ]
    assert len(parts) > 1
    assert {part[0] for part in parts} == {"Index,demand"}
    assert [int(line.split(",")[0]) for part in parts for line in part[1:]] == list(
        range(500)
    )
    assert rows_of(read_forecasts(spark, str(tmp_path))) == [
        ("plain", index, min(max(value, 0), 1)) for index, value in rows_of(df)
    ]
    assert read_report(spark, str(tmp_path)) == {"note": 1}


def test_rerun_overwrites_forecasts_only_on_success(spark, tmp_path):
    def publish(value, outputs):
        df = create_literal_table(spark, [(1, value)], "row_index bigint, value double")
        write_forecasts(df, outputs, str(tmp_path))

    publish(0.1, {"a": "value"})
    with pytest.raises(Exception, match="absent"):
        publish(0.2, {"a": "value", "b": "absent"})
    assert rows_of(read_forecasts(spark, str(tmp_path))) == [("a", 1, 0.1)]

    publish(None, {"a": "value"})
    assert rows_of(read_forecasts(spark, str(tmp_path))) == [("a", 1, None)]


def test_small_merges_are_compacted_without_rewriting_large_table(
    spark, tmp_path, monkeypatch
):
    def open_table():
        return MergedTable(spark, str(tmp_path), lambda df: df.distinct(), "id % 2")

    monkeypatch.setattr(stored_table, "MOST_LAYERS", 3)
    open_table().replace(spark.range(20_000), source="a").merge(spark.range(1))
    table = open_table().merge(spark.range(2, 3)).merge(spark.range(-2, -1), step=4)

    assert rows_of(table.read_last_write()) == [(-2,), (0,), (2,)]
    assert (open_table().read().count(), open_table().properties) == (
        20_001,
        {"source": "a", "step": 4},
    )

    table.compact().clear_superseded()

    assert table.superseded() == [f"{tmp_path}/v000002"]
    assert StoredTable(spark, str(tmp_path)).read().count() == 20_001


def test_failed_write_leaves_rows_and_properties_unchanged(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path)).replace(spark.range(3), step=1)
    failing_df = spark.range(9).filter(assert_true(col("id") < 8, "disk full").isNull())
    with pytest.raises(Exception, match="disk full"):
        table.append(failing_df, step=2)

    reopened = StoredTable(spark, str(tmp_path))
    assert (reopened.read().count(), reopened.properties) == (3, {"step": 1})
    assert reopened.append(spark.range(2)).read().count() == 5
