"""Accuracy metrics for evaluating forecasts against labels."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, expr, lit

# Sentinel fold number for metrics pooled across all folds.
POOLED = -1

# Scores are rounded before comparison so that floating-point summation order cannot break ties.
SCORE_DECIMALS = 12

Choice = TypeVar("Choice")


def accuracy_metrics(
    prediction_col: str = "prediction", label_col: str = "demand"
) -> list[Column]:
    """Return aggregates for ``n_rows``, ``bias``, ``rmse``, ``sse``, ``sst`` and ``r2``.

    R2 is ``1 - sse / sst``, where ``sst`` is the labels' sum of squared deviations from their mean.
    Unlike ``regr_r2``, it penalises bias. It is null when all labels are equal.
    """
    error = f"({prediction_col} - {label_col})"
    sse = f"sum({error} * {error})"
    sst = f"if(min({label_col}) = max({label_col}), 0, var_pop({label_col}) * count({label_col}))"
    formulas = {
        "n_rows": "count(*)",
        "bias": f"avg({error})",
        "rmse": f"sqrt(avg({error} * {error}))",
        "sse": sse,
        "sst": sst,
        "r2": f"1 - try_divide({sse}, {sst})",
    }
    return [expr(f"{formula} AS {name}") for name, formula in formulas.items()]


def score_methods(
    df: DataFrame, methods: Sequence[str], group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``accuracy_metrics`` per prediction column (``method``) and group in one pass."""
    predictions_df = df.unpivot(
        [*group_by, "demand"], list(methods), "method", "prediction"
    )
    return predictions_df.groupBy(*group_by, "method").agg(*accuracy_metrics())


def score_folds(df: DataFrame, methods: Sequence[str]) -> DataFrame:
    """Compute ``accuracy_metrics`` per method and fold, and across all folds as fold ``POOLED``."""
    exploded_df = df.withColumn("fold", explode(array("fold", lit(POOLED))))
    return score_methods(exploded_df, methods, ["fold"])


def select_best(scores: Mapping[Choice, float | None]) -> Choice:
    """Return the highest-scoring candidate. Ties go to the earliest, and None ranks last."""

    def sort_key(candidate: Choice) -> float:
        score = scores[candidate]
        return -math.inf if score is None else round(score, SCORE_DECIMALS)

    return max(scores, key=sort_key)
