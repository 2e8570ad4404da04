"""Group k-fold cross-validation: each location belongs to a single fold, to prevent leakage."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from panelcast.operators.joins import Dimension, left_join_all
from panelcast.operators.rows import TRAIN_ROLE
from panelcast.settings import N_FOLDS
from panelcast.sources.scratch import checkpoint, materialize
from panelcast.sources.tables import create_literal_table

_FOLD_RANGE_SCHEMA = (
    "block int, n_rows bigint, start bigint, stop bigint, turn array<int>"
)


def assign_balanced_folds(
    df: DataFrame, group_col: str = "geohash", n_folds: int = N_FOLDS
) -> DataFrame:
    """Return ``(group_col, n_rows, fold)``, assigning groups largest first to the smallest fold.

    Ties are broken by key and fold number, so the result is deterministic. The greedy algorithm is
    sequential, but the groups are never collected to the driver. Equal-sized groups are assigned
    round-robin, so the assignment depends only on the number of groups of each size in each
    partition of the sorted table. That is at most ``sqrt(2 * rows) + partitions`` counts.
    """
    sorted_df = _count_rows_per_group(df, group_col).orderBy(desc("n_rows"), group_col)
    sorted_df = checkpoint(
        sorted_df.withColumns(
            {"block": spark_partition_id(), "position": monotonically_increasing_id()}
        )
    )
    runs_df = sorted_df.groupBy("block", "n_rows").agg(
        F.min("position").alias("start"), count("*").alias("n_groups")
    )

    fold_sizes, fold_ranges = [0] * n_folds, []
    for partition_id, group_size, start, n_groups in sorted(
        runs_df.collect(), key=lambda run: run.start
    ):
        for length, fold_order in assign_equal_size_groups(
            fold_sizes, group_size, n_groups
        ):
            fold_ranges.append(
                (partition_id, group_size, start, start + length, fold_order)
            )
            start += length

    ranges_df = create_literal_table(df.sparkSession, fold_ranges, _FOLD_RANGE_SCHEMA)
    folds_df = (
        sorted_df.join(ranges_df, ["block", "n_rows"])
        .filter("position >= start AND position < stop")
        .selectExpr(
            group_col, "n_rows", "turn[pmod(position - start, size(turn))] AS fold"
        )
    )
    return materialize(folds_df, "folds")


def assign_equal_size_groups(
    fold_sizes: list[int], group_size: int, n_groups: int
) -> Iterator[tuple[int, list[int]]]:
    """Assign each equal-sized group to the smallest fold, updating ``fold_sizes`` in place.

    Yields at most one ``(length, fold_order)`` range per fold: ``length`` consecutive groups go
    round-robin to ``fold_order``. A range ends when those folds reach the next smallest fold's size.
    """
    while n_groups:
        sorted_folds = sorted((size, fold) for fold, size in enumerate(fold_sizes))
        min_size, min_fold = sorted_folds[0]
        fold_order = [
            fold
            for size, fold in sorted_folds
            if (size, fold) < (min_size + group_size, min_fold)
        ]
        length = n_groups
        if len(fold_order) < len(fold_sizes):
            next_size, next_fold = sorted_folds[len(fold_order)]
            # A fold receives groups while it is smaller than the next, or tied with a lower number.
            gaps = (
                next_size - fold_sizes[fold] - (fold > next_fold) for fold in fold_order
            )
            length = min(length, sum(gap // group_size + 1 for gap in gaps))
        for offset, fold in enumerate(fold_order):
            fold_sizes[fold] += group_size * len(range(offset, length, len(fold_order)))
        n_groups -= length
        yield length, fold_order


def assign_hashed_folds(
    df: DataFrame, group_col: str = "geohash", n_folds: int = N_FOLDS
) -> DataFrame:
    """Return ``(group_col, n_rows, fold)`` by key hash: roughly balanced, and stable as data grows."""
    fold = pmod(xxhash64(group_col), lit(n_folds)).cast("int")
    return _count_rows_per_group(df, group_col).withColumn("fold", fold)


def with_folds(df: DataFrame, folds_df: DataFrame) -> DataFrame:
    """Add the ``fold`` column by left joining on location."""
    return left_join_all(
        df, [Dimension(folds_df.select("geohash", "fold"), ["geohash"])]
    )


def with_train_folds(df: DataFrame, folds_df: DataFrame) -> DataFrame:
    """Add ``fold`` to a combined train and test table, leaving it null for test rows."""
    return with_folds(df, folds_df).withColumn("fold", fold_if_train())


def fold_if_train() -> Column:
    """Return ``fold`` for train rows and null for test rows, even if their location has a fold."""
    return when(col("role") == TRAIN_ROLE, col("fold"))


def out_of_fold_or_mean(predictions: Mapping[int, Column]) -> Column:
    """Select the row's out-of-fold prediction, or the mean over all folds if ``fold`` is null."""
    mean = reduce(add, predictions.values()) / len(predictions)
    case_expr = when(col("fold").isNull(), mean)
    for fold, prediction in predictions.items():
        case_expr = case_expr.when(col("fold") == fold, prediction)
    return case_expr


def _count_rows_per_group(df: DataFrame, group_col: str) -> DataFrame:
    return df.groupBy(group_col).agg(count("*").alias("n_rows"))
