"""Exact quantiles without collecting a large group into a single task.

Spark's ``percentile`` collects all of a group's values in one task. Here, only groups known to have
at most ``MAX_GROUP_SIZE`` values are sorted that way. For larger groups, distributed histograms
narrow the value range around each target rank until it is small enough to sort.
In both cases the quantile is linearly interpolated at the zero-based position ``p * (n - 1)``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    lit,
    percentile_approx,
    size,
    sort_array,
)

from panelcast.sources.scratch import materialize

MAX_GROUP_SIZE = 500_000

_N_BUCKETS = 4096


def compute_chunked_quantiles(
    chunks_df: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, float],
    limit: int = MAX_GROUP_SIZE,
) -> DataFrame:
    """Compute exact quantiles for groups of any size, stored as ``values`` arrays across rows.

    The values at the target ``ranks`` are found by iteratively narrowing a table of ranges. Each
    range covers ``n_within`` of its group's values from ``low`` to ``high``, starting at rank
    ``n_below``. Each iteration scans the chunks once and splits a range into thousands of buckets.
    """
    keys = list(keys)
    ranks_sql = ", ".join(
        f"floor({p}), ceil({p})"
        for p in map(_quantile_position_sql, quantiles.values())
    )
    ranges_df = (
        chunks_df.filter(size("values") > 0)
        .groupBy(*keys)
        .agg(
            F.sum(size("values")).alias("n_sorted"),
            F.min(array_min("values")).alias("low"),
            F.max(array_max("values")).alias("high"),
        )
        .selectExpr(
            "*",
            f"array_distinct(array({ranks_sql})) AS ranks",
            "0L AS n_below",
            "n_sorted AS n_within",
        )
    )
    # Materialize the ranges so Spark knows they are small and broadcasts them in the joins.
    ranges_df = materialize(ranges_df, "value-ranges")
    needs_split = (col("n_within") > limit) & (col("low") < col("high"))
    while not ranges_df.filter(needs_split).isEmpty():
        narrowed_df = _narrow_ranges(chunks_df, ranges_df.filter(needs_split), keys)
        ranges_df = materialize(
            ranges_df.filter(~needs_split).unionByName(narrowed_df), "value-ranges"
        )

    rank_values_df = _select_values_by_rank(chunks_df, ranges_df, keys)
    return rank_values_df.withColumns(_interpolate_quantiles(quantiles)).drop(
        "by_rank", "n_sorted"
    )


def exact_median(df: DataFrame, column: str) -> float | None:
    """Return a column's exact median, or None if it has no values, without shuffling input rows."""
    values_df = df.select(col(column).alias("value"))
    n_values, low, high = values_df.selectExpr(
        "count(value)", "min(value)", "max(value)"
    ).first()
    if not n_values:
        return None
    middle_values = _select_ranks(
        values_df, {(n_values - 1) // 2, n_values // 2}, low, high
    )
    return sum(value / len(middle_values) for value in middle_values)


def approximate_median(
    df: DataFrame, column: str, accuracy: int = 10_000
) -> float | None:
    """Return a single-pass approximate median with a rank error of at most ``n / accuracy``."""
    return df.agg(percentile_approx(column, 0.5, accuracy)).first()[0]


def _quantile_position_sql(probability: float) -> str:
    return f"({probability!r}D * (n_sorted - 1))"


def _interpolate_quantiles(quantiles: Mapping[str, float]) -> dict[str, Column]:
    """Interpolate quantiles from ``n_sorted`` and ``by_rank``, an array or map indexed by rank."""

    def interpolate(position: str) -> Column:
        lower = f"by_rank[floor({position})]"
        upper = f"by_rank[ceil({position})]"
        interpolated = (
            f"{lower} + ({upper} - {lower}) * ({position} - floor({position}))"
        )
        return expr(f"CASE WHEN n_sorted > 0 THEN {interpolated} END")

    return {
        name: interpolate(_quantile_position_sql(probability))
        for name, probability in quantiles.items()
    }


def _build_histogram(values_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Split each ``low`` to ``high`` range into buckets, with their counts in ``n_within``."""
    # Each endpoint gets its own bucket, so every split makes progress even with infinite bounds.
    bucket = expr(
        "CASE value WHEN low THEN -1 WHEN high THEN -2"
        f" ELSE width_bucket(value, low, high, {_N_BUCKETS}) END AS bucket"
    )
    return (
        values_df.filter("value BETWEEN low AND high")
        .groupBy(*keys, bucket)
        .agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            count("*").alias("n_within"),
        )
        .drop("bucket")
    )


def _select_ranks(
    values_df: DataFrame, ranks: set[int], low: float, high: float
) -> list[float]:
    """Return the values at the given ranks within the range ``low`` to ``high``."""
    if low == high:
        return [low] * len(ranks)
    histogram_df = _build_histogram(
        values_df.withColumns({"low": lit(low), "high": lit(high)})
    )
    rank_values, n_below = [], 0
    for bucket_low, bucket_high, n_within in sorted(histogram_df.collect()):
        if bucket_ranks := {
            rank - n_below for rank in ranks if 0 <= rank - n_below < n_within
        }:
            rank_values += _select_ranks(
                values_df, bucket_ranks, bucket_low, bucket_high
            )
        n_below += n_within
    return rank_values


def _narrow_ranges(
    chunks_df: DataFrame, ranges_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Split each range into buckets and keep those that contain a target rank."""
    values_df = chunks_df.join(ranges_df, keys).withColumn("value", explode("values"))
    cumulative_count = F.sum("n_within").over(
        Window.partitionBy(*keys, "n_below").orderBy("low")
    )
    return (
        _build_histogram(values_df, [*keys, "n_sorted", "ranks", "n_below"])
        .withColumn("n_below", col("n_below") + cumulative_count - col("n_within"))
        .filter("exists(ranks, rank -> rank >= n_below AND rank < n_below + n_within)")
    )


def _select_values_by_rank(
    chunks_df: DataFrame, ranges_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Sort the final ranges and map each target rank to its value.

    Ranges with a single distinct value are resolved without reading their values.
    """
    values_in_range = expr("filter(values, value -> value BETWEEN low AND high)")
    sorted_values_df = (
        chunks_df.join(ranges_df.filter("low < high"), keys)
        .groupBy(*keys, "n_below")
        .agg(sort_array(flatten(collect_list(values_in_range))).alias("content"))
    )
    entry_sql = "struct(rank, if(low = high, low, get(content, int(rank - n_below))))"
    return (
        ranges_df.join(sorted_values_df, [*keys, "n_below"], "left")
        .withColumn("rank", explode("ranks"))
        .filter("rank >= n_below AND rank < n_below + n_within")
        .groupBy(*keys, "n_sorted")
        .agg(expr(f"map_from_entries(collect_list({entry_sql})) AS by_rank"))
    )
