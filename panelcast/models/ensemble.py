"""Select the best of three cross-fitted forecasts, their weighted blend and their stacked model."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from statistics import fmean
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from panelcast.functions.numeric import clip
from panelcast.models.blending import build_blend, score_grid
from panelcast.models.joint_moments import (
    LinearCombination,
    JointMoments,
    compute_moments_by_fold,
    pool,
)
from panelcast.models.stacking import Stack, fit_stack, predict_stack
from panelcast.operators.scoring import POOLED, select_best
from panelcast.settings import N_FOLDS


class Score(NamedTuple):
    """Metrics for a method's unclipped predictions on one fold, or on all folds (``POOLED``)."""

    method: str
    fold: int
    n_rows: int
    sst: float
    sse: float | None
    r2: float | None


@dataclass(frozen=True)
class Ensemble:
    """A fitted blend and stack of the member models, with scores for every candidate."""

    members: Sequence[str]
    blend: LinearCombination
    stack: Stack
    scores: Sequence[Score]

    @property
    def candidates(self) -> list[str]:
        return [*self.members, "blend", "stack"]

    @property
    def pooled_r2(self) -> dict[str, float | None]:
        r2_by_method = {
            score.method: score.r2 for score in self.scores if score.fold == POOLED
        }
        return {method: r2_by_method.get(method) for method in self.candidates}

    @property
    def winner(self) -> str:
        return select_best(self.pooled_r2)

    def apply(self, df: DataFrame) -> DataFrame:
        """Add unclipped ``blend`` and ``stack`` columns, and the clipped winner as ``best``."""
        combined_df = df.withColumns(
            {"blend": self.blend.column(), "stack": predict_stack(self.stack)}
        )
        return combined_df.withColumn("best", clip(col(self.winner)))

    def winning_mix(self) -> LinearCombination:
        """Return the winner's weights for rows without a fold, averaging a stack's fold models."""
        if self.winner == "blend":
            return self.blend
        if self.winner == "stack":
            fold_models = self.stack.values()
            weights = {
                name: fmean(model.weights[name] for model in fold_models)
                for name in self.members
            }
            return LinearCombination(
                weights, fmean(model.intercept for model in fold_models)
            )
        return LinearCombination({self.winner: 1.0})

    def report(self) -> dict[str, Any]:
        return {
            "r2": format_scores_for_report(self.scores),
            "blend_weights": self.blend.weights,
            "winner": self.winner,
        }


def fit_ensemble(
    df: DataFrame,
    members: Sequence[str],
    n_folds: int = N_FOLDS,
    ridge_penalty: float = 1.0,
) -> Ensemble:
    """Fit and score all candidates in one pass over the rows that have a ``fold``.

    The winner is selected and scored on the same rows, so its score is optimistically biased.
    """
    moments_by_fold = compute_moments_by_fold(df, members)
    blend = build_blend(
        members, select_best(score_grid(pool(moments_by_fold.values())))
    )
    stack = fit_stack(moments_by_fold, n_folds, ridge_penalty)
    scores = [
        *score_members(moments_by_fold, members),
        *score_fold_combinations(
            "blend", moments_by_fold, dict.fromkeys(moments_by_fold, blend)
        ),
        *score_fold_combinations("stack", moments_by_fold, stack),
    ]
    return Ensemble(members, blend, stack, scores)


def score_members(
    moments_by_fold: Mapping[int, JointMoments], members: Sequence[str]
) -> list[Score]:
    """Score each member model individually."""
    return [
        score
        for name in members
        for score in score_fold_combinations(
            name,
            moments_by_fold,
            dict.fromkeys(moments_by_fold, LinearCombination({name: 1.0})),
        )
    ]


def score_fold_combinations(
    method: str, moments_by_fold: Mapping[int, JointMoments], combinations: Stack
) -> list[Score]:
    """Score each fold's linear combination on that fold, and add a pooled score over all folds."""
    if not moments_by_fold:
        return []
    sse_by_fold = {
        fold: (
            moments_by_fold[fold].sse(combinations[fold])
            if combinations[fold]
            else None
        )
        for fold in moments_by_fold
    }
    sse_by_fold[POOLED] = (
        None if None in sse_by_fold.values() else sum(sse_by_fold.values())
    )
    return [
        Score(
            method,
            fold,
            moments.n_rows,
            moments.sst,
            sse_by_fold[fold],
            moments.r2(sse_by_fold[fold]),
        )
        for fold, moments in {
            **moments_by_fold,
            POOLED: pool(moments_by_fold.values()),
        }.items()
    ]


def format_scores_for_report(
    scores: Sequence[Score],
) -> dict[str, dict[str, float | None]]:
    """Group R2 scores by method and fold, in the format used by run reports."""
    report: dict[str, dict[str, float | None]] = {}
    for score in scores:
        fold_key = "pooled" if score.fold == POOLED else f"fold_{score.fold}"
        report.setdefault(score.method, {})[fold_key] = score.r2
    return report
