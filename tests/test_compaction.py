"""Tests that compaction preserves all rows and bounds layer and file counts under repeated appends."""

from __future__ import annotations

import pytest

from panelcast.sources import stored_table
from panelcast.sources.stored_table import StoredTable
from tests.support import rows_of


@pytest.fixture(autouse=True)
def few_layers(monkeypatch: pytest.MonkeyPatch) -> None:
    monkeypatch.setattr(stored_table, "MOST_LAYERS", 3)


def test_auto_compaction_keeps_last_write_separate(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    for batch_id in range(7):
        table.append(
            spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id=batch_id
        )

        assert rows_of(table.read_last_write()) == [(batch_id,)]
        assert len(table.read().inputFiles()) <= 3
    assert rows_of(table.read()) == [(batch_id,) for batch_id in range(7)]


def test_compaction_keeps_duplicates_and_writes_one_file_per_partition(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), "id % 2")
    table.append(spark.range(4)).append(spark.range(4), batch_id=1)

    table.compact().clear_superseded()

    assert rows_of(table.read([1])) == [(1,), (1,), (3,), (3,)]
    assert len(list(tmp_path.glob("*/*/*.parquet"))) == 2
    assert table.properties == {"batch_id": 1}


def test_failed_append_after_compaction_leaves_rows_unchanged(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    for batch_id in range(3):
        table.append(spark.range(batch_id, batch_id + 1), batch_id=batch_id)
    failing_df = spark.range(1).selectExpr(
        "cast(raise_error('connection lost') AS long) AS id"
    )

    with pytest.raises(Exception, match="connection lost"):
        table.append(failing_df, batch_id=3)

    reopened = StoredTable(spark, str(tmp_path))
    assert rows_of(reopened.read()) == [(0,), (1,), (2,)]
    assert reopened.properties == {"batch_id": 2}
