"""Tests for assigning locations to folds, using sequential greedy assignment as the reference."""

from __future__ import annotations

import random
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from panelcast.operators.folds import (
    assign_balanced_folds,
    assign_equal_size_groups,
    assign_hashed_folds,
)
from panelcast.sources.tables import create_literal_table
from tests.support import spark_settings


def assign_folds_sequentially(loads, sizes):
    folds = []
    for size in sizes:
        folds.append(loads.index(min(loads)))
        loads[folds[-1]] += size
    return folds


@settings(database=None, deadline=None, max_examples=500)
@given(
    st.lists(st.integers(0, 60), min_size=2, max_size=6),
    st.integers(1, 9),
    st.integers(1, 80),
)
def test_batched_assignment_matches_sequential_assignment(loads, size, n_groups):
    expected_loads = list(loads)
    expected = assign_folds_sequentially(expected_loads, [size] * n_groups)

    runs = list(assign_equal_size_groups(loads, size, n_groups))

    assert [
        cycle[i % len(cycle)] for length, cycle in runs for i in range(length)
    ] == expected
    assert loads == expected_loads
    assert len(runs) <= len(loads)


def test_balanced_folds_match_reference_across_many_partitions(spark):
    rng = random.Random(5)
    sizes = {
        f"{rng.choice('aZ😀ｚ')}{n}": rng.choice([1, 2, 3, 7, 40]) for n in range(400)
    }
    sorted_cells = sorted(sizes, key=lambda cell: (-sizes[cell], cell))
    expected = dict(
        zip(
            sorted_cells,
            assign_folds_sequentially([0] * 5, map(sizes.get, sorted_cells)),
            strict=True,
        )
    )
    df = create_literal_table(
        spark, [(cell,) for cell in Counter(sizes).elements()], "geohash string"
    )

    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        folds_df = assign_balanced_folds(df)

    assert {
        row.geohash: row.fold for row in folds_df.filter("fold IS NOT NULL").collect()
    } == expected


def test_hashed_folds_are_balanced_and_stable_as_data_grows(spark):
    def collect_folds(n_locations):
        df = spark.range(n_locations).selectExpr("hex(id) AS geohash")
        return {row.geohash: row.fold for row in assign_hashed_folds(df).collect()}

    small_mapping = collect_folds(100)
    large_mapping = collect_folds(2500)

    assert small_mapping.items() <= large_mapping.items()
    assert all(400 <= Counter(large_mapping.values())[fold] <= 600 for fold in range(5))
