"""Forecast stacking with a ridge regression meta-model, cross-fitted over the folds."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit

from panelcast.models.joint_moments import LinearCombination, JointMoments, pool
from panelcast.operators.folds import out_of_fold_or_mean

# Maps each fold to the model trained without it, or to None if all other folds are empty.
Stack = Mapping[int, LinearCombination | None]


def fit_ridge(moments: JointMoments, penalty: float) -> LinearCombination:
    """Fit least squares with an L2 ``penalty`` on the weights; the intercept is not penalised."""
    penalised_scatter = moments.scatter[:-1, :-1] + penalty * np.eye(
        len(moments.members)
    )
    weights = np.linalg.lstsq(penalised_scatter, moments.scatter[:-1, -1], rcond=None)[
        0
    ]
    intercept = float(moments.mean[-1] - weights @ moments.mean[:-1])
    return LinearCombination(
        dict(zip(moments.members, weights.tolist(), strict=True)), intercept
    )


def fit_stack(
    moments_by_fold: Mapping[int, JointMoments], n_folds: int, penalty: float
) -> Stack:
    """Fit one ridge model per fold, holding that fold out."""
    stack = {}
    for fold in range(n_folds):
        train_moments = pool(
            moments
            for other_fold, moments in moments_by_fold.items()
            if other_fold != fold
        )
        stack[fold] = fit_ridge(train_moments, penalty) if train_moments else None
    return stack


def predict_stack(stack: Stack) -> Column:
    """Return the unclipped prediction: out-of-fold for labelled rows, fold-averaged otherwise."""
    null_prediction = lit(None).cast("double")
    return out_of_fold_or_mean(
        {fold: fit.column() if fit else null_prediction for fold, fit in stack.items()}
    )
