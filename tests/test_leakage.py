"""Tests that the leakage audit passes on the real features and detects a removed guard."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from panelcast.features import encodings, history, leakage, previous_day
from panelcast.plans.diagnostics import leakage_audit
from panelcast.plans.inputs import read_history, read_train_test
from panelcast.settings import DEFAULT_TIMELINE
from tests.support import executed_plan


def test_perturbed_demand_changes_only_unguarded_features(spark, town_dir):
    findings = leakage_audit(spark, town_dir).collect()

    assert [row.guarded_changed for row in findings] == [0, 0, 0]
    assert [row.other_changed > 0 for row in findings] == [False, True, True]


def test_audit_fails_without_history_cutoff(spark, town_dir, monkeypatch):
    monkeypatch.setattr(history, "history_until", lambda readings, timeline: readings)
    with pytest.raises(leakage.LeakageError, match="history_cutoff"):
        leakage_audit(spark, town_dir)


def test_audit_detects_missing_lag_mask(spark, town_dir, monkeypatch):
    unmasked_features = {"lag48_lookup": col("lag48_gts_mean")}
    monkeypatch.setattr(previous_day, "features", lambda timeline: unmasked_features)
    assert leakage.check_lag_mask(
        read_train_test(spark, town_dir), DEFAULT_TIMELINE
    ).guarded_changed


def test_audit_detects_in_fold_target_encoding(spark, town_dir, monkeypatch):
    monkeypatch.setattr(
        encodings, "mean_outside_fold", lambda *_: col("hour_label_mean")
    )
    assert leakage.check_out_of_fold(read_train_test(spark, town_dir)).guarded_changed


def test_audit_lookups_exclude_covariate_columns(spark, town_dir, monkeypatch):
    input_columns, attach = set(), previous_day.attach
    monkeypatch.setattr(
        previous_day,
        "attach",
        lambda *args: input_columns.update(args[0].columns) or attach(*args),
    )

    leakage.check_lag_mask(read_train_test(spark, town_dir), DEFAULT_TIMELINE)

    assert input_columns == {
        "role",
        "row_index",
        "geohash",
        "day_no",
        "clock",
        "before",
    }


def test_location_and_location_time_means_share_one_shuffle(spark, town_dir):
    means = history.select_statistics("hgts_mean", "hgh_mean", "hgeo_mean").values()
    profile_df = history.profile(read_history(spark, town_dir), means)
    assert executed_plan(profile_df).count("Exchange") == 1
