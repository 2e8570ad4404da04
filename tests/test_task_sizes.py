"""Test that the task count scales with input size for high-cardinality aggregations."""

from __future__ import annotations

import re

import pytest

from panelcast.features import history
from panelcast.operators import grouping
from panelcast.operators.validation import count_violations
from tests.support import executed_plan

ROWS_PER_TASK = 100


@pytest.fixture(params=[1100, 2200])
def readings(request, spark, monkeypatch):
    monkeypatch.setattr(grouping, "_ROWS_PER_TASK", (ROWS_PER_TASK, ROWS_PER_TASK))
    return spark.range(request.param).selectExpr(
        "string(id div 10) AS geohash",
        "int(id % 9) AS day_no",
        "'2:0' AS clock",
        "0.5D AS demand",
    )


def get_first_shuffle_partition_count(df) -> int:
    return int(
        re.findall(r"Exchange hashpartitioning\(.*, (\d+)\)", executed_plan(df))[-1]
    )


def test_daily_means_use_single_shuffle_with_bounded_partition_size(readings):
    profile_df = history.profile(
        readings, (history.DAY_TO_DAY | history.select_statistics("hgeo_cnt")).values()
    )

    assert (
        get_first_shuffle_partition_count(profile_df)
        == readings.count() // ROWS_PER_TASK
    )
    assert executed_plan(profile_df).count("Exchange") == 1


def test_duplicate_key_count_uses_bounded_partition_size(readings):
    violations_df = count_violations(readings)

    assert (
        get_first_shuffle_partition_count(violations_df)
        == readings.count() // ROWS_PER_TASK
    )
    assert violations_df.first().repeated_keys == readings.count() // 10
