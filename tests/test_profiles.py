"""Test profiles and quantiles against pandas and NumPy, for both small groups and hot keys."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from panelcast.features import history
from panelcast.operators import grouping
from panelcast.operators.levels import LOCATION, Statistic
from panelcast.operators.profiles import QUANTILES, build_profile
from panelcast.operators.quantiles import exact_median, compute_chunked_quantiles
from panelcast.plans import features, profiles
from panelcast.plans.inputs import read_history, read_train_test
from panelcast.settings import DEFAULT_TIMELINE
from panelcast.sources.tables import create_literal_table
from tests.support import assert_same_rows, executed_plan, get_test_data_dir

RNG = np.random.default_rng(3)
GROUPS = {
    "one": [0.5],
    "two": [0.2, 0.6],
    "four": [0.1, 0.2, 0.4, 0.9],
    "constant": [0.25] * 90,
    "two values": [0.0] * 45 + [1.0] * 45,
    "even": RNG.random(500).tolist(),
    "lopsided": [*(10.0 ** -RNG.uniform(0, 12, 301)).tolist(), 1.0],
}


@pytest.mark.parametrize("group_limit", [20, 10_000])
def test_location_profile_matches_pandas(spark, group_limit):
    rows = [(key, value) for key, values in GROUPS.items() for value in values]
    rows += [("no values", None)] * 30
    pandas_aggs = {
        "cnt": "count",
        "mean": "mean",
        "std": "std",
        "min": "min",
        "max": "max",
    }
    statistics = [
        Statistic(LOCATION, name) for name in (*pandas_aggs, "skew", *QUANTILES)
    ]
    readings = create_literal_table(spark, rows, "geohash string, demand double")

    actual = build_profile(readings, statistics, group_limit=group_limit).toPandas()

    groups = pd.DataFrame(rows, columns=["geo_key", "demand"]).groupby("geo_key")[
        "demand"
    ]
    expected = groups.agg(**pandas_aggs, skew="skew").assign(
        **{
            name: groups.quantile(probability)
            for name, probability in QUANTILES.items()
        }
    )
    actual = actual.set_index("geo_key").sort_index()[expected.columns]
    pd.testing.assert_frame_equal(actual, expected, rtol=1e-9, atol=1e-15)


def test_hot_key_handling_preserves_profile_at_every_level(spark, town_dir):
    profile_args = history.STATISTICS.values(), history.window_conditions(
        DEFAULT_TIMELINE
    )
    readings = read_history(spark, town_dir)
    readings = readings.union(
        readings.selectExpr("string(NULL)", *readings.columns[1:])
    )
    assert_same_rows(
        build_profile(readings, *profile_args, group_limit=280).toArrow(),
        build_profile(readings, *profile_args).toArrow(),
    )


def test_detects_all_hot_keys_at_high_cardinality(spark):
    df = spark.range(9001).selectExpr("id div 3 AS key")
    hot_keys_df, *counts = grouping.take_census(df, "key", 2)
    assert (hot_keys_df.count(), *counts) == (3000, 1, 9001, 3001)
    assert grouping.take_census(df, "key", 3) == (None, 9001, 9001, 3001)


def test_identical_rows_are_split_into_bounded_chunks(spark):
    df = spark.range(0, 1000, numPartitions=2).selectExpr("'a' AS key", "0D AS value")
    assert (
        max(
            n
            for _, n in grouping.with_bounded_parts(df, 64)
            .groupBy("part")
            .count()
            .collect()
        )
        == 64
    )


def test_quantiles_are_independent_of_chunk_boundaries(spark):
    values = RNG.exponential(size=5000).round(2)
    chunks = [
        ("a", chunk.tolist()) for chunk in np.split(values, [0, 1, 700, 700, 4000])
    ]
    df = create_literal_table(spark, chunks, "key string, values array<double>")
    probabilities = {"least": 0.0, "third": 1 / 3, "most": 1.0}

    (actual,) = compute_chunked_quantiles(
        df, ["key"], probabilities, limit=10
    ).collect()

    assert actual[1:] == pytest.approx(
        np.quantile(values, list(probabilities.values()))
    )


@pytest.mark.parametrize(
    "values", [*GROUPS.values(), [-0.0, 0.0, 3.0], [-1.7e308, 1, 2, 1.7e308]]
)
def test_exact_median_matches_numpy(spark, values):
    df = create_literal_table(
        spark, [(None,), *((float(value),) for value in values)], "x double"
    )
    assert exact_median(df, "x") == np.median(values)


def test_exact_median_returns_none_for_all_null_column(spark):
    assert exact_median(create_literal_table(spark, [(None,)], "x double"), "x") is None


def assert_rank_within(estimate, values, probability, tolerance):
    sorted_values, n = sorted(values), len(values)
    min_rank = max(1, math.floor((probability - tolerance) * n))
    max_rank = min(n, math.ceil((probability + tolerance) * n) + 1)
    assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_approx_quantile_rank_error_is_within_one_percent(spark):
    data_dir = get_test_data_dir("sf0.01")
    groups = (
        read_history(spark, data_dir)
        .toPandas()
        .dropna(subset="demand")
        .groupby("geohash")
    )
    estimates = profiles.approx_location_quantiles(spark, data_dir).collect()
    assert {row.geohash: row.n_values for row in estimates} == groups.size().to_dict()
    for row in estimates:
        for percentile in (25, 50, 75, 90):
            values = groups.get_group(row.geohash).demand
            assert_rank_within(row[f"q{percentile}"], values, percentile / 100, 0.01)


def test_missing_temperatures_are_imputed_with_single_approx_median(spark, town_dir):
    pdf = features.approx_temperature_fill(spark, town_dir).toPandas()
    is_observed = pdf.observed.notna()
    (fill_value,) = pdf.temperature[~is_observed].unique()
    assert len(pdf) == read_train_test(spark, town_dir).count()
    assert pdf.temperature[is_observed].equals(pdf.observed[is_observed])
    assert_rank_within(fill_value, pdf.observed[is_observed], 0.5, 0.001)


def test_approx_location_counts_are_within_two_percent(spark, town_dir):
    readings = read_history(spark, town_dir).toPandas()
    days = profiles.approx_active_locations(spark, town_dir).collect()
    assert {day.day_no: day.n_rows for day in days} == readings.groupby(
        "day_no"
    ).size().to_dict()
    for day in days:
        active = readings.geohash[readings.day_no == day.day_no].nunique()
        cumulative = readings.geohash[readings.day_no <= day.day_no].nunique()
        assert (day.active_locations, day.locations_so_far) == pytest.approx(
            (active, cumulative), 0.02
        )


def test_location_statistics_use_one_shuffle_and_no_sort(spark, town_dir):
    statistics = [
        s for s in history.STATISTICS.values() if s.level.place == LOCATION.place
    ]

    plan = executed_plan(history.profile(read_history(spark, town_dir), statistics))

    assert plan.count("Exchange") == 1 and "Sort" not in plan
