"""Tests for moment-based blending, stacking and scoring against row-level NumPy references."""

from __future__ import annotations

import numpy as np
import pytest

from panelcast.models.blending import WEIGHT_BOUNDS, find_optimal_blend, weight_grid
from panelcast.models.ensemble import fit_ensemble
from panelcast.models.joint_moments import compute_overall_moments
from panelcast.operators.scoring import select_best, score_methods
from panelcast.plans.blending import MEMBERS, blend_weights_refined, member_forecasts
from panelcast.sources.tables import create_literal_table
from tests.support import compute_r2

RNG = np.random.default_rng(11)
LABELS = RNG.random(300)
NOISE = RNG.normal(size=(300, 3))
FOLDS = np.arange(300) % 5


def create_member_predictions(spark, predictions, labels=LABELS, folds=FOLDS):
    rows = zip(folds.tolist(), labels.tolist(), *predictions.T.tolist(), strict=True)
    return create_literal_table(
        spark, rows, "fold int, demand double, m1 double, m2 double, m3 double"
    )


def test_weight_grid_is_complete_and_sorted():
    grid = weight_grid()
    assert len(grid) == 144
    assert grid == sorted(grid)
    assert (55, 40, 5) in grid


def test_select_best_breaks_ties_by_order_and_ranks_null_scores_last():
    assert select_best({"a": None, "b": -3.0, "c": -3.0 + 1e-14}) == "b"
    assert select_best({"a": None, "b": None}) == "a"


def test_r2_penalizes_bias(spark):
    labels = np.array([0.1, 0.2, 0.4, 0.9])
    df = create_member_predictions(
        spark, np.tile(labels[:, None] + 0.1, 3), labels, FOLDS[:4]
    )
    assert score_methods(df, ["m1"]).first().r2 == pytest.approx(0.894737, abs=1e-6)


def test_stack_matches_out_of_fold_ridge_regression(spark):
    predictions = 0.5 * LABELS[:, None] + 0.3 + NOISE * [0.02, 0.05, 0.1]
    df = create_member_predictions(spark, predictions)
    design = np.column_stack([np.ones(300), predictions])
    expected = np.zeros((5, 300))
    for fold in range(5):
        x = design[FOLDS != fold]
        y = LABELS[FOLDS != fold]
        expected[fold] = design @ np.linalg.solve(
            x.T @ x + np.diag([0, 1, 1, 1]), x.T @ y
        )

    ensemble = fit_ensemble(df, MEMBERS)
    candidates = ensemble.apply(df).toPandas()
    fold_averaged = df.select(ensemble.winning_mix().column().alias("mix")).toPandas()

    assert ensemble.winner == "stack"
    np.testing.assert_allclose(candidates["stack"], expected[FOLDS, np.arange(300)])
    np.testing.assert_allclose(fold_averaged["mix"], expected.mean(axis=0))
    for method, r2 in ensemble.pooled_r2.items():
        assert r2 == pytest.approx(compute_r2(LABELS, candidates[method]))


@pytest.mark.parametrize(
    "errors",
    [NOISE / 10, NOISE * [1, 1, 0], NOISE * [0, 1, 1], NOISE[:, [0, 0, 1]], NOISE * 0],
    ids=["inside", "corner", "edge", "twin members", "no errors"],
)
def test_optimal_blend_is_no_worse_than_fine_grid_search(spark, errors):
    predictions = LABELS[:, None] + errors

    blend = find_optimal_blend(
        compute_overall_moments(create_member_predictions(spark, predictions), MEMBERS)
    )

    weights = np.array(list(blend.weights.values()))
    best_grid_r2 = max(
        compute_r2(LABELS, predictions @ percents / 100)
        for percents in weight_grid(step=1)
    )
    assert compute_r2(LABELS, predictions @ weights) >= best_grid_r2 - 1e-12
    assert weights.sum() == pytest.approx(1, abs=1e-10)
    assert weights == pytest.approx(
        weights.clip(*np.array(WEIGHT_BOUNDS).T / 100), abs=1e-10
    )


def test_refined_weights_reproduce_reported_r2(spark, town_dir):
    pdf = member_forecasts(spark, town_dir).where("role = 'train'").toPandas()
    (best,) = blend_weights_refined(spark, town_dir).collect()
    assert best.r2 == pytest.approx(
        compute_r2(pdf.demand, pdf[list(MEMBERS)] @ np.array(best[:3]))
    )
    assert best.r2 >= best.grid_r2 - 1e-12


def test_constant_labels_give_null_r2_for_all_candidates(spark):
    ensemble = fit_ensemble(
        create_member_predictions(spark, NOISE, np.full(300, 0.1)), MEMBERS
    )
    assert set(ensemble.pooled_r2.values()) == {None}
    assert ensemble.winner == "m1"
    assert list(ensemble.blend.weights.values()) == [0.1, 0.05, 0.85]


def test_stack_is_null_with_single_fold(spark):
    df = create_member_predictions(spark, NOISE, folds=FOLDS * 0)
    ensemble = fit_ensemble(df, MEMBERS)
    assert ensemble.pooled_r2["stack"] is None
    assert ensemble.apply(df).where("stack IS NOT NULL OR best IS NULL").isEmpty()
