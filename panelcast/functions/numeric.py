"""Numeric column expressions that represent missing values as null rather than NaN."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, nanvl, try_divide, when

# Added to denominators so that ratios stay defined for locations with zero demand.
EPSILON = 1e-8


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null so that aggregates and fallbacks treat it as missing."""
    return nanvl(value, lit(None).cast("double"))


def safe_ratio(numerator: str, denominator: str) -> Column:
    """Divide two columns, adding ``EPSILON`` so that a zero denominator gives a finite result."""
    return try_divide(numerator, col(denominator) + EPSILON)


def difference(minuend: str, subtrahend: str) -> Column:
    """Subtract the second column from the first."""
    return col(minuend) - col(subtrahend)


def clip(value: Column, low: float = 0.0, high: float = 1.0) -> Column:
    """Clip values to ``[low, high]``, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def weighted_sum(weights: Mapping[str, float], intercept: float = 0.0) -> Column:
    """Return the weighted sum of the named columns plus an intercept."""
    return sum((col(name) * weight for name, weight in weights.items()), lit(intercept))


def first_non_null_position(columns: Iterable[str]) -> Column:
    """Return the 1-based position of the first non-null column, or null if all are null."""
    return coalesce(
        *(when(col(name).isNotNull(), pos) for pos, name in enumerate(columns, start=1))
    )
