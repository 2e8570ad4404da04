"""Sufficient statistics for fitting and scoring linear combinations of forecasts.

The squared error of any weighted sum follows from the means and co-moments of the forecasts and
the label. A single aggregation returning a few numbers per fold therefore replaces a full scan for
every weighting, ridge fit and score.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, covar_pop, lit

from panelcast.functions.numeric import weighted_sum


@dataclass(frozen=True)
class LinearCombination:
    """A weighted sum of forecast columns, plus an intercept."""

    weights: Mapping[str, float]
    intercept: float = 0.0

    def column(self) -> Column:
        return weighted_sum(self.weights, self.intercept)


@dataclass(frozen=True)
class JointMoments:
    """Moments of one or more rows. ``mean`` and ``scatter`` list the members, then the label."""

    members: Sequence[str]
    n_rows: int
    mean: np.ndarray
    scatter: np.ndarray
    lowest_label: float
    highest_label: float

    @property
    def sst(self) -> float:
        """The total sum of squares of the labels; exactly zero if they are all equal."""
        return (
            float(self.scatter[-1, -1])
            if self.lowest_label < self.highest_label
            else 0.0
        )

    def sse(self, combination: LinearCombination) -> float:
        """Return the combination's sum of squared errors on these rows."""
        error_weights = np.array(
            [*(combination.weights.get(name, 0.0) for name in self.members), -1.0]
        )
        bias = error_weights @ self.mean + combination.intercept
        return float(
            max(error_weights @ self.scatter @ error_weights, 0.0)
            + self.n_rows * bias**2
        )

    def r2(self, sse: float | None) -> float | None:
        """Convert a sum of squared errors on these rows to R2, or None if it is undefined."""
        return 1 - sse / self.sst if sse is not None and self.sst else None

    def error_products(self) -> np.ndarray:
        """Return the matrix of mean error products for each pair of members."""
        error_weights = np.hstack(
            [np.eye(len(self.members)), -np.ones((len(self.members), 1))]
        )
        bias = error_weights @ self.mean
        return error_weights @ self.scatter @ error_weights.T / self.n_rows + np.outer(
            bias, bias
        )


def compute_moments_by_fold(
    df: DataFrame, members: Sequence[str]
) -> dict[int, JointMoments]:
    """Compute the joint moments of the member forecasts and ``demand`` for each non-empty fold."""
    columns = [*members, "demand"]
    pairs = combinations_with_replacement(columns, 2)
    stats_df = (
        df.filter(col("fold").isNotNull())
        .groupBy("fold")
        .agg(
            count("*"),
            array(*map(avg, columns)),
            array(*(covar_pop(*pair) for pair in pairs)),
            F.min("demand"),
            F.max("demand"),
        )
    )
    moments = {}
    for fold, n_rows, means, covariances, min_label, max_label in sorted(
        stats_df.collect()
    ):
        upper = np.zeros((len(columns), len(columns)))
        upper[np.triu_indices(len(columns))] = covariances
        scatter = n_rows * (upper + np.triu(upper, 1).T)
        moments[fold] = JointMoments(
            members, n_rows, np.array(means), scatter, min_label, max_label
        )
    return moments


def compute_overall_moments(
    train_df: DataFrame, members: Sequence[str]
) -> JointMoments | None:
    """Compute the joint moments of all labelled rows, ignoring folds; None if there are no rows."""
    return compute_moments_by_fold(train_df.withColumn("fold", lit(0)), members).get(0)


def pool(moments: Iterable[JointMoments]) -> JointMoments | None:
    """Merge the moments of several sets of rows; return None if the input is empty."""
    parts = list(moments)
    if not parts:
        return None
    n_rows = sum(part.n_rows for part in parts)
    mean = sum(part.n_rows * part.mean for part in parts) / n_rows
    between_scatter = sum(
        part.n_rows * np.outer(part.mean - mean, part.mean - mean) for part in parts
    )
    return JointMoments(
        parts[0].members,
        n_rows,
        mean,
        sum(part.scatter for part in parts) + between_scatter,
        min(part.lowest_label for part in parts),
        max(part.highest_label for part in parts),
    )
