"""Tests for cross-fitting, early stopping and resuming, using a small table with a known signal."""

from __future__ import annotations

import logging
import time
from dataclasses import replace

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.ml.regression import GBTRegressor
from pyspark.sql.functions import col, expr, spark_partition_id

from panelcast.concurrency import SharedConcurrencyLimiter, map_concurrently
from panelcast.models.boosting import TrainingSet, find_best_round, fit_without_fold
from panelcast.models.cross_fit import cross_fit, predict, rounds_kept, training_set
from panelcast.settings import STANDARD, Booster
from panelcast.sources.scratch import materialize
from tests.support import TINY_SETTINGS, compute_r2, rows_of

FULL_MODEL_SETTINGS = TINY_SETTINGS.only("full")


@pytest.fixture(scope="module")
def table(spark):
    """Train and test rows where demand depends on ``signal`` and is highest where it is null."""
    df = spark.range(700).selectExpr(
        "if(id < 600, 'train', 'test') AS role",
        "id AS row_index",
        "string(id % 20) AS geohash",
        "if(id < 600, int(id % 5), NULL) AS fold",
        "if(id % 7 = 0, NULL, pmod(hash(id), 100) / 200 - 0.2) AS signal",
        "if(id = 3, double('inf'), pmod(hash(id, 1), 1000)) AS noise",
        "if(id < 600, coalesce(signal, 0.6) + 0.2 + pmod(hash(id, 2), 100) / 900, NULL) AS demand",
    )
    return materialize(df, "features")


@pytest.fixture
def blocks(monkeypatch):
    """Record the number of trees requested by each MLlib fit."""
    tree_counts, fit = [], GBTRegressor.fit
    monkeypatch.setattr(
        GBTRegressor,
        "fit",
        lambda self, df: tree_counts.append(self.getMaxIter()) or fit(self, df),
    )
    return tree_counts


@pytest.mark.parametrize(
    ("errors", "expected"),
    [([3, 2, 1], 3), ([1, 1, 1], 1), ([2, 3, 1, 5], 3), ([2, 3, 3, 1], 1)],
    ids=["improving", "tie", "gain just in time", "gain too late"],
)
def test_best_round_is_first_minimum_within_patience(errors, expected):
    assert find_best_round(errors, patience=2) == expected


def test_fits_run_concurrently_only_when_cores_are_idle(table):
    assert TrainingSet(table, {}, n_tasks=1, parallel_fits=5).fits_at_once == 5
    assert TrainingSet(table, {}, n_tasks=100_000, parallel_fits=5).fits_at_once == 1


def test_learns_from_null_features_without_dropping_rows(table):
    models, predictions_df = cross_fit(table, FULL_MODEL_SETTINGS)
    pdf = predictions_df.toPandas().sort_values("row_index")
    train = pdf[pdf.role == "train"]
    test = pdf[pdf.role == "test"]
    per_fold_df = predict(
        table.where("role = 'test'"), {f"m{m.fold}": [m] for m in models["full"]}
    )

    assert compute_r2(train.demand, train.full) > 0.9
    expected = (
        per_fold_df.toPandas().sort_values("row_index").filter(regex="^m").mean(axis=1)
    )
    np.testing.assert_allclose(test.full, expected)
    assert models["full"][-1].importances(["noise", "signal"])[0][0] == "signal"


def test_predictions_are_out_of_fold(table):
    settings = TINY_SETTINGS.only("row_column_sampled").with_budget(patience=None)
    perturbed_df = table.withColumn(
        "demand", expr("if(fold = 0, 1 - demand, demand)")
    ).repartition(3)

    before_df = cross_fit(table, settings).predictions.drop("demand")
    after_df = cross_fit(perturbed_df, settings).predictions.drop("demand")

    assert rows_of(before_df.where("fold = 0")) == rows_of(after_df.where("fold = 0"))
    assert rows_of(before_df.where("fold = 1")) != rows_of(after_df.where("fold = 1"))


def test_early_stopping_keeps_best_round_model(table):
    booster = Booster(max_depth=1, learning_rate=0.9, max_rounds=500, patience=2)
    with training_set(table, FULL_MODEL_SETTINGS) as training:
        model = fit_without_fold(training, 0, booster)
    pdf = predict(table.where("fold = 0"), {"kept": [model]}).toPandas()

    assert model.rounds_kept == np.argmin(model.valid_rmse) + 1
    assert len(model.valid_rmse) == model.rounds_kept + 2
    assert np.sqrt(np.mean((pdf.kept - pdf.demand) ** 2)) == pytest.approx(
        min(model.valid_rmse)
    )


def test_allows_empty_folds_but_rejects_single_fold(table):
    predictions_df = cross_fit(
        table.where("fold IS NULL OR fold < 2"), FULL_MODEL_SETTINGS
    ).predictions
    assert predictions_df.where("full IS NULL").isEmpty()
    with pytest.raises(ValueError, match="at least two locations"):
        cross_fit(table.where("fold = 0"), FULL_MODEL_SETTINGS)


def test_default_boosters_have_expected_size_and_early_stopping():
    boosters = STANDARD.boosters.values()
    assert [(booster.max_depth, booster.max_bins) for booster in boosters] == [
        (8, 255),
        (7, 255),
        (8, 255),
    ]
    assert all(booster.max_rounds == 6000 and booster.patience for booster in boosters)


def test_long_fit_trains_incrementally_and_logs_progress(table, blocks, caplog):
    booster = Booster(max_depth=1, learning_rate=0.3, max_rounds=14, patience=2)
    with caplog.at_level(logging.INFO, "panelcast"), training_set(
        table, FULL_MODEL_SETTINGS
    ) as training:
        model = fit_without_fold(training, 0, booster, "stumps")

    assert blocks == [*[1] * 7, 2, 2, 2, 1] and model.rounds_kept == 14
    assert np.all(np.diff(model.valid_rmse) < 0)
    assert "stumps, fold 0, round 11: error" in caplog.text
    assert "stumps, fold 0: kept 14 rounds, R2 0." in caplog.text


def test_models_are_independent_of_core_count(table, monkeypatch):
    settings = replace(
        TINY_SETTINGS.only("row_column_sampled"), rows_per_task=(100, 1000), n_folds=2
    )
    results = []
    for n_cores in (2, 64):
        monkeypatch.setattr(SparkContext, "defaultParallelism", n_cores)
        results.append(
            rows_of(cross_fit(table.where("fold < 2"), settings).predictions)
        )

    with training_set(
        table, settings, table.select("role", "row_index", "fold", "demand")
    ) as training:
        assert (
            training.n_tasks
            == training.rows.select(spark_partition_id()).distinct().count()
            == 6
        )
    np.testing.assert_allclose(
        *([row[-1] for row in rows] for rows in results), atol=1e-12
    )


def test_nested_pools_share_concurrency_limit(spark):
    limiter = SharedConcurrencyLimiter()
    running = []
    concurrency_samples = []

    def run_task(_):
        with limiter.one_of(3):
            running.append(None)
            concurrency_samples.append(len(running))
            time.sleep(0.2)
            running.pop()

    map_concurrently(
        spark, lambda _: map_concurrently(spark, run_task, range(3)), range(3)
    )
    assert max(concurrency_samples) == 3


def test_completed_fits_are_reused_only_for_same_data_and_booster(
    table, blocks, tmp_path
):
    def count_new_fits(df, settings):
        blocks.clear()
        results.append(cross_fit(df, replace(settings, n_folds=2), str(tmp_path)))
        return sum(blocks) // 3

    df = table.where("fold < 2")
    settings = FULL_MODEL_SETTINGS.with_budget(patience=None)
    results = []
    assert [
        count_new_fits(df, settings),
        count_new_fits(df.repartition(3), settings),
    ] == [2, 0]
    assert rows_of(results[0].predictions) == rows_of(results[1].predictions)
    assert count_new_fits(df, settings.with_budget(seed=1)) == 2
    assert count_new_fits(df.withColumn("signal", col("signal") + 0.01), settings) == 2
