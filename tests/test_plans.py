"""Tests for the query plan properties needed to scale to large, skewed inputs."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from panelcast.operators import grouping, joins
from panelcast.operators.levels import LARGE_AREA_HOUR, LOCATION, LOCATION_CLOCK
from panelcast.operators.lookup import fit_lookup, look_up
from panelcast.operators.quantiles import MAX_GROUP_SIZE
from panelcast.plans import features, features_sql, maintenance, profiles
from panelcast.sources import tables
from panelcast.sources.schemas import HISTORY, TEST
from panelcast.sources.scratch import materialize
from tests import town
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    executed_plan,
    spark_settings,
)

NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_scan_has_cutoff_pushdown_and_column_pruning(spark, town_dir):
    with spark_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = executed_plan(profiles.daily_stability(spark, town_dir))

    assert "LessThanOrEqual(day_no,47)" in plan
    assert "ReadSchema: struct<geohash6:string,day_no:int,demand:double>" in plan


@pytest.mark.parametrize(
    ("job", "n_shuffles"),
    [
        (features.time_features, 0),
        (features.temperature_interactions, 0),
        (profiles.location_slot_profile, 1),
        (profiles.location_clock_profile, 1),
    ],
)
def test_job_has_no_unnecessary_shuffles(spark, town_dir, job, n_shuffles):
    assert executed_plan(job(spark, town_dir)).count("Exchange") == n_shuffles


def test_only_fixed_cardinality_levels_are_broadcast_unconditionally(spark, town_dir):
    with spark_settings(spark, NO_AUTO_BROADCAST_CONF):
        features_df = features.feature_table_build(spark, town_dir)
        plan = executed_plan(features_df)
        assert_matches_sql(features_df, features_sql.FEATURE_TABLE_BUILD, town_dir)

    broadcast_keys = set(re.findall(r"BroadcastHashJoin \[(\w+)#", plan))
    assert broadcast_keys == {
        "hour",
        "time_slot",
        "period",
        "road_type_enc",
        "weather_enc",
    }
    assert len(re.findall(r"SortMergeJoin \[geo", plan)) == 4
    assert not re.search("Cartesian|NestedLoop|Python|SinglePartition", plan)


@pytest.fixture(scope="module")
def skewed(spark):
    """Skewed readings where a third of the rows share the same location and time of day."""
    df = spark.range(0, 200_000, numPartitions=8).selectExpr(
        "id AS row_index",
        "if(id % 3 = 0, 'u10b00', substring(md5(string(id % 500)), 1, 6)) AS geohash",
        "'2:15' AS clock",
        "rand(1) AS demand",
    )
    return materialize(df, "skewed")


@pytest.mark.parametrize("level", [LOCATION, LOCATION_CLOCK, LARGE_AREA_HOUR])
def test_hot_key_is_evenly_distributed_without_aqe(spark, skewed, level):
    store = fit_lookup(skewed.where("geohash > '4'"), [level])
    expected = look_up(skewed, store, [level]).toArrow()

    with spark_settings(
        spark, NO_AUTO_BROADCAST_CONF | {"spark.sql.adaptive.enabled": "false"}
    ):
        salted_df = look_up(skewed, store, [level]).withColumn(
            "task", spark_partition_id()
        )
        actual = salted_df.toArrow()

    assert_same_rows(actual.drop_columns("task"), expected)
    assert actual["task"].to_pandas().value_counts(normalize=True).max() < 0.2


@pytest.mark.parametrize(
    "job",
    [
        features.feature_table_build,
        maintenance.profile_store_build,
        profiles.location_profile,
    ],
)
@pytest.mark.parametrize(("group_limit", "n_scans"), [(MAX_GROUP_SIZE, 2), (1000, 3)])
def test_history_is_scanned_twice_or_three_times_with_oversized_group(
    spark, town_dir, monkeypatch, job, group_limit, n_scans
):
    rows_read = spark.sparkContext.accumulator(0)
    read_parquet = tables.read_parquet
    take_census = grouping.take_census

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    def read_and_count(spark, path, table):
        df = read_parquet(spark, path, table)
        return df.mapInArrow(count_rows, df.schema) if table is HISTORY else df

    monkeypatch.setattr(tables, "read_parquet", read_and_count)
    monkeypatch.setattr(
        grouping, "take_census", lambda *args: take_census(*args[:2], group_limit)
    )
    job(spark, town_dir).collect()

    assert rows_read.value / len(town.tables()["demand_history"]) == n_scans


def test_only_hot_keys_are_salted(skewed):
    hot_keys = joins.find_hot_keys(skewed, ["geohash", "row_index"])
    assert hot_keys == {
        "geohash": {"u10b00": pytest.approx(1 / 3, abs=1e-4)},
        "row_index": {},
    }


def test_location_statistics_are_joined_last_to_avoid_reshuffling(spark, town_dir):
    store = fit_lookup(tables.read_table(spark, town_dir, HISTORY))
    test_df = tables.read_table(spark, town_dir, TEST)
    expected = look_up(test_df, store).toArrow()

    with spark_settings(spark, NO_AUTO_BROADCAST_CONF):
        result_df = look_up(test_df, store)
        last_join_keys, *_, first_join_keys = re.findall(
            r"SortMergeJoin \[(.*?)\]", executed_plan(result_df)
        )
        assert_same_rows(result_df.toArrow(), expected)

    assert (
        last_join_keys.startswith("geohash")
        and "clock" not in last_join_keys
        and first_join_keys.startswith("geo_prefix")
    )
