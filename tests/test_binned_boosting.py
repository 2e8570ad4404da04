"""Tests for multi-task boosting, where rows are binned once and shared by all fits."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.regression import GBTRegressor

from panelcast.models import boosting, histogram_trees
from panelcast.models.binning import compute_bin_edges, build_binned_blocks
from panelcast.models.cross_fit import cross_fit, fit_folds, predict, training_set
from panelcast.models.histogram_trees import ResidualBlocks
from panelcast.sources.scratch import materialize
from tests.support import TINY_SETTINGS, compute_r2

SINGLE_TASK_SETTINGS = replace(TINY_SETTINGS, n_folds=3).with_budget(
    max_rounds=2, max_depth=2
)
MULTI_TASK_SETTINGS = replace(SINGLE_TASK_SETTINGS, rows_per_task=(300, 1000))
FEATURE_NAMES = [f"x{i:02}" for i in range(20)]


@pytest.fixture(scope="module")
def table(spark):
    """Feature table where demand depends on ``x00`` and ``x19`` and is highest where ``x19`` is null."""
    df = spark.range(700).selectExpr(
        "if(id < 600, 'train', 'test') AS role",
        "id AS row_index",
        "string(id % 30) AS geohash",
        "if(id < 600, int(id % 3), NULL) AS fold",
        *(f"pmod(hash(id, '{name}'), 50) AS {name}" for name in FEATURE_NAMES[:-2]),
        "7 AS x18",
        "if(id % 7 = 0, NULL, pmod(hash(id), 100) / 200) AS x19",
        "if(id < 600, coalesce(x19, 0.7) + x00 / 300 + pmod(hash(-id), 997) / 2e4, NULL) AS demand",
    )
    return materialize(df.coalesce(1), "features")


@pytest.fixture
def rounds(monkeypatch):
    """Record the number of active fits in each boosting round."""
    fit_counts = []
    add_trees = ResidualBlocks.add_trees
    monkeypatch.setattr(
        ResidualBlocks,
        "add_trees",
        lambda self, fits: fit_counts.append(len(fits)) or add_trees(self, fits),
    )
    return fit_counts


def collect_predictions(df, models) -> np.ndarray:
    return (
        predict(df, models).toPandas().sort_values("row_index")[list(models)].to_numpy()
    )


def test_ensemble_fits_share_data_passes(table, rounds, monkeypatch):
    monkeypatch.setattr(
        GBTRegressor, "fit", lambda *_: pytest.fail("a fit made its own passes")
    )
    pdf = (
        cross_fit(table, MULTI_TASK_SETTINGS)
        .predictions.where("role = 'train'")
        .toPandas()
    )

    assert rounds == [9, 9] and len(pdf) == 600
    assert all(
        compute_r2(pdf.demand, pdf[name]) > 0.5 for name in MULTI_TASK_SETTINGS.boosters
    )
    assert not pdf.column_sampled.equals(pdf.row_column_sampled)


def test_trees_match_mllib_without_tied_splits(table):
    binned_models, mllib_models = (
        fit_folds(table, settings.only("full").with_budget(max_depth=4))
        for settings in (MULTI_TASK_SETTINGS, SINGLE_TASK_SETTINGS)
    )

    np.testing.assert_allclose(
        collect_predictions(table, binned_models),
        collect_predictions(table, mllib_models),
    )
    for binned, mllib in zip(binned_models["full"], mllib_models["full"], strict=True):
        np.testing.assert_allclose(binned.valid_rmse, mllib.valid_rmse)
        assert dict(binned.importances(FEATURE_NAMES)) == pytest.approx(
            dict(mllib.importances(FEATURE_NAMES))
        )


def test_model_is_independent_of_partitioning_and_held_out_labels(table):
    settings = MULTI_TASK_SETTINGS.only("row_column_sampled").with_budget(patience=None)
    labels_df = table.selectExpr(
        "role", "row_index", "fold", "if(fold = 0, 50, demand) AS demand"
    )

    (before, *_), (after, *_) = (
        *fit_folds(table, settings).values(),
        *fit_folds(
            table, replace(settings, rows_per_task=(200, 1000)), labels=labels_df
        ).values(),
    )
    np.testing.assert_array_equal(
        *collect_predictions(table, {"before": [before], "after": [after]}).T
    )


def test_features_are_assembled_before_label_join(table, capsys):
    labels_df = table.selectExpr(
        "role", "row_index", "int(row_index % 3) fold", "0.5D demand"
    )
    with training_set(table, MULTI_TASK_SETTINGS, labels_df) as training:
        training.to_bin.explain()
        assert (
            training.to_bin.where("demand = 0.5 AND size(features) = 20").count() == 700
        )

    after_join, before_join = capsys.readouterr().out.split("Join", 1)
    assert "x00" in before_join and "x00" not in after_join


def test_labelled_row_is_scored_only_by_its_fold_model(table):
    query = "SELECT *, if(fold != {0}, raise_error('other fold'), {0}D) prediction FROM __THIS__"
    models = [
        boosting.FoldModel(fold, SQLTransformer(statement=query.format(fold)))
        for fold in range(3)
    ]

    assert (
        collect_predictions(table, {"own": models}).ravel().tolist()
        == [0, 1, 2] * 200 + [1] * 100
    )


def test_each_fit_stops_early_independently_and_keeps_best_round(
    table, rounds, monkeypatch
):
    monkeypatch.setattr(histogram_trees, "_CHECKPOINT_ROUNDS", 2)
    settings = MULTI_TASK_SETTINGS.only("full").with_budget(
        max_depth=1, learning_rate=1.0, max_rounds=99
    )
    *stopped_models, empty_fold_model = fit_folds(
        table.drop("x00"), replace(settings, n_folds=4)
    )["full"]
    pdf = predict(table.drop("x00"), {"kept": stopped_models}).toPandas()

    assert rounds[:3] == [4, 4, 3] and empty_fold_model.rounds_kept == 2
    for model, (_, held_out) in zip(stopped_models, pdf.groupby("fold"), strict=True):
        assert (
            model.rounds_kept
            == np.argmin(model.valid_rmse) + 1
            == len(model.valid_rmse) - 1
        )
        rmse = np.sqrt(np.mean((held_out.kept - held_out.demand) ** 2))
        assert rmse == pytest.approx(min(model.valid_rmse))


def test_queued_fit_starts_when_another_finishes(table, rounds):
    booster = replace(MULTI_TASK_SETTINGS.boosters["row_column_sampled"], patience=None)
    boosters = {"short": replace(booster, max_rounds=1), "long": booster}
    settings = replace(
        MULTI_TASK_SETTINGS, n_folds=2, boosters=boosters, refit_weights={}
    )
    throttled = fit_folds(table, replace(settings, parallel_fits=3))

    assert rounds == [3, 2, 1]
    unthrottled = fit_folds(table, settings)
    np.testing.assert_array_equal(
        collect_predictions(table, throttled), collect_predictions(table, unthrottled)
    )


def test_fits_acquire_slots_released_by_another_job(table, rounds, monkeypatch):
    settings = replace(
        MULTI_TASK_SETTINGS.only("full").with_budget(patience=None), parallel_fits=3
    )
    add_trees = ResidualBlocks.add_trees

    with ThreadPoolExecutor() as pool, boosting._FIT_LIMITER.several_of(
        3
    ) as set_other_job_slots:
        assert set_other_job_slots(2) == 2
        monkeypatch.setattr(
            ResidualBlocks,
            "add_trees",
            lambda *args: set_other_job_slots(0) or add_trees(*args),
        )
        pool.submit(fit_folds, table, settings).result(timeout=600)

    assert rounds == [1, 3, 2]


@pytest.mark.parametrize(
    "numbers, n_tasks", [(range(5), 8), ([0, 3, 6], 12), (range(15), 16)]
)
def test_split_search_is_balanced_for_any_remaining_fits(numbers, n_tasks):
    task_by_key = histogram_trees._assign_search_tasks(numbers, 8, n_tasks)
    groups = [
        [key % 8 for key in task_by_key if task_by_key[key] == task]
        for task in range(n_tasks)
    ]

    assert (
        sum(map(len, groups)) == 8 * len(numbers) and np.ptp([*map(len, groups)]) <= 1
    )
    assert all(len(set(group)) == len(group) for group in groups)


def test_all_rows_are_binned_into_equal_frequency_bins(spark):
    df = spark.range(30_000, numPartitions=2).selectExpr(
        "'train' role",
        "id row_index",
        "0 fold",
        "id demand",
        "array(float(id)) features",
    )
    edges = compute_bin_edges(df, 30_000, max_bins=10)
    ((_, _, (bins,), values),) = build_binned_blocks(df, edges, 1).collect()

    assert sorted(values) == list(range(30_000))
    np.testing.assert_array_equal(bins, (values[:, None] > edges[0]).sum(axis=1))
    np.testing.assert_allclose(np.bincount(bins), [3_000] * 10, rtol=0.1)


def test_rows_are_shuffled_to_blocks_in_batches(spark):
    df = spark.range(900, numPartitions=1).selectExpr(
        *("'train' role", "id row_index", "id fold", "nullif(id, 7) demand"),
        "array(float(id), float(899 - id)) features",
    )
    blocks = build_binned_blocks(df, [np.arange(899) + 0.5] * 2, 1)
    ((keys, folds, bins, demand),) = blocks.collect()

    assert blocks.prev.count() == 1 and len(set(keys)) == 900
    np.testing.assert_array_equal(
        [folds, *bins], [range(900), range(900), range(899, -1, -1)]
    )
    np.testing.assert_array_equal(demand, np.where(folds == 7, np.nan, folds))


def test_cached_records_do_not_exceed_column_size(spark):
    keys = np.arange(100, dtype=np.uint64)
    block = keys, keys % 2, np.zeros((20, 100), np.uint8), np.ones(100)
    blocks = spark.sparkContext.parallelize([block], 2)
    fits = [(0, TINY_SETTINGS.boosters["full"])]

    with closing(ResidualBlocks(blocks, [np.array([0.5])] * 20, fits)) as residuals:
        assert max(map(np.size, residuals._blocks.collect())) == 100
