"""Find blend weights for three forecasts by grid search or exact constrained least squares."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

import numpy as np

from panelcast.models.joint_moments import LinearCombination, JointMoments
from panelcast.settings import SettingsError

# The minimum and maximum weight of each member, and the grid step, all in percent.
WEIGHT_BOUNDS = ((10, 75), (5, 75), (5, 100))
WEIGHT_STEP = 5

_TOLERANCE = 1e-11

PercentWeights = tuple[int, ...]


def weight_grid(step: int = WEIGHT_STEP) -> list[PercentWeights]:
    """Return all weight combinations within the bounds that sum to 100, in ascending order."""
    ranges = (range(low, high + 1, step) for low, high in WEIGHT_BOUNDS)
    return [percents for percents in product(*ranges) if sum(percents) == 100]


def validate_member_count(members: Sequence[str]) -> None:
    """Raise ``SettingsError`` if the number of members does not match the weight grid."""
    if len(members) != len(WEIGHT_BOUNDS):
        raise SettingsError(
            f"an ensemble takes {len(WEIGHT_BOUNDS)} boosters, not {len(members)}"
        )


def build_blend(members: Sequence[str], percents: PercentWeights) -> LinearCombination:
    """Build a weighted average of the members from percentage weights."""
    if len(members) != len(percents):
        raise ValueError(f"a blend takes {len(percents)} forecasts, not {len(members)}")
    return LinearCombination(
        {name: percents[i] / 100 for i, name in enumerate(members)}
    )


def score_grid(
    moments: JointMoments | None, step: int = WEIGHT_STEP
) -> dict[PercentWeights, float | None]:
    """Compute the R2 of every weight combination on the grid."""
    if moments is None:
        return dict.fromkeys(weight_grid(step))
    return {
        percents: moments.r2(moments.sse(build_blend(moments.members, percents)))
        for percents in weight_grid(step)
    }


def find_optimal_blend(moments: JointMoments) -> LinearCombination:
    """Find the continuous weights within the bounds that minimize the squared error.

    At the optimum, each weight is either free or fixed at one of its bounds. Each such active set
    gives a small linear system, and the best feasible solution among them is the exact optimum.
    """
    bounds = np.array(WEIGHT_BOUNDS) / 100
    gram = moments.error_products()
    gram /= np.trace(gram) or 1.0
    active_sets = product(*((np.nan, low, high) for low, high in bounds))
    solutions = (
        _solve_free_weights(gram, np.array(active_set)) for active_set in active_sets
    )
    feasible = [weights for weights in solutions if _is_feasible(weights, bounds)]
    best_weights = min(feasible, key=lambda weights: weights @ gram @ weights)
    return LinearCombination(
        dict(zip(moments.members, best_weights.tolist(), strict=True))
    )


def _is_feasible(weights: np.ndarray, bounds: np.ndarray) -> bool:
    max_violation = np.abs(weights - weights.clip(*bounds.T)).max()
    return max_violation < _TOLERANCE and abs(weights.sum() - 1) < _TOLERANCE


def _solve_free_weights(gram: np.ndarray, fixed_weights: np.ndarray) -> np.ndarray:
    """Minimize the error over the NaN entries of ``fixed_weights``, with all summing to one."""
    is_free = np.isnan(fixed_weights)
    if not is_free.any():
        return fixed_weights
    initial = np.where(
        is_free, (1 - np.nansum(fixed_weights)) / is_free.sum(), fixed_weights
    )
    # Each basis vector shifts weight from the first free member to another, preserving the sum.
    free_axes = np.eye(len(fixed_weights))[:, is_free]
    basis = free_axes[:, 1:] - free_axes[:, :1]
    return (
        initial
        - basis @ np.linalg.pinv(basis.T @ gram @ basis) @ basis.T @ gram @ initial
    )
