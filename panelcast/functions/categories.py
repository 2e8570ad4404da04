"""Fixed encodings for categorical columns. Matching is case- and whitespace-sensitive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array_position, coalesce, lit, try_add


def equals_flag(column: Column, expected: str) -> Column:
    """Return 1 where the column equals ``expected`` and 0 otherwise, including for nulls."""
    return column.eqNullSafe(expected).cast("int")


def ordinal_encode(column: Column, categories: Sequence[str]) -> Column:
    """Return the value's zero-based index in ``categories``, or -1 if it is unknown or null."""
    position = array_position(lit(list(categories)), column).cast("int")
    return coalesce(position, lit(0)) - 1


def composite_code(major: Column, minor: Column, base: int = 10) -> Column:
    """Combine two codes into one as ``major * base + minor``."""
    return try_add(major * base, minor)
