"""Many-to-one left joins that handle skewed join keys by salting."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import compress
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
)

# A key with at least this fraction of the rows is hot, so there are at most 100 hot keys.
HOT_KEY_SHARE = 0.01

# This many salt buckets hold as many rows as an average task, unless the key hits the bucket cap.
_PARTS_PER_TASK = 16

# Columns hashed, when present, to spread the rows of a hot key across salt buckets.
_SALT_COLUMNS = ("row_index", "geohash", "day_no", "clock", "hour")


class Dimension(NamedTuple):
    """A dimension table that is unique on its join keys.

    A ``bounded`` table is small regardless of the data; a ``large`` one is never broadcast.
    ``picks`` are expressions applied right after the join that replace columns with the element
    each row needs. If ``gathered`` is set, the table is only unique after applying those
    aggregates, which share a shuffle with the join.
    """

    table: DataFrame
    keys: list[str]
    bounded: bool = False
    picks: Mapping[str, Column] | None = None
    large: bool = False
    gathered: Sequence[Column] = ()


def left_join_all(df: DataFrame, dimensions: Sequence[Dimension]) -> DataFrame:
    """Left join each dimension in order, preserving every input row.

    Spark broadcasts a dimension if its estimated size allows. Larger ones are salted on the hot
    values of their first join key. Hot keys for all dimensions are detected in one extra scan, so
    ``df`` should be cheap to read. Streams skip this scan, so join each micro-batch separately.
    """
    shuffle_flags = [is_shuffled(dimension) for dimension in dimensions]
    shuffle_keys = sorted({dim.keys[0] for dim in compress(dimensions, shuffle_flags)})
    hot_keys = {}
    if shuffle_keys and not df.isStreaming:
        hot_keys = find_hot_keys(df, shuffle_keys)

    for dim, is_large in zip(dimensions, shuffle_flags, strict=True):
        if is_large and hot_keys.get(dim.keys[0]):
            df = _salted_left_join(df, dim, dim.keys, hot_keys[dim.keys[0]])
        else:
            df = _left_join(df, dim)
    return df


def is_shuffled(dimension: Dimension) -> bool:
    """Return whether the dimension is too large to broadcast and needs a shuffle join."""
    if dimension.bounded or dimension.large:
        return dimension.large
    plan = dimension.table._jdf.queryExecution()
    threshold = plan.sparkSession().sessionState().conf().autoBroadcastJoinThreshold()
    return plan.optimizedPlan().stats().sizeInBytes() > threshold


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> dict[str, dict[Any, float]]:
    """Return the hot values of each key column with their fraction of the rows.

    Counts are exact because every hot value requires replicating dimension rows.
    """
    grouped = df.groupingSets([[], *([key] for key in keys)], *keys)
    counts_df = grouped.agg(count("*").alias("n_rows")).orderBy(desc("n_rows"))
    # The largest group is the grand total.
    largest = counts_df.take(1 + len(keys) * round(1 / HOT_KEY_SHARE))
    hot_groups = [
        group for group in largest if group.n_rows >= HOT_KEY_SHARE * largest[0].n_rows
    ]
    return {
        key: {
            row[key]: row.n_rows / largest[0].n_rows
            for row in hot_groups
            if row[key] is not None
        }
        for key in keys
    }


def _left_join(df: DataFrame, dimension: Dimension) -> DataFrame:
    dim_df, keys, bounded, projections, large, aggregates = dimension
    if aggregates:
        dim_df = dim_df.groupBy(*keys).agg(*aggregates)
    if bounded or large:
        dim_df = dim_df.hint("merge" if large else "broadcast")
    joined_df = df.join(dim_df, keys, "left")
    return joined_df.withColumns(projections) if projections else joined_df


def _salted_left_join(
    df: DataFrame,
    dimension: Dimension,
    keys: list[str],
    hot_key_shares: Mapping[Any, float],
) -> DataFrame:
    """Left join with hot keys split into salt buckets and their dimension rows replicated."""
    n_tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket_counts = (
        when(
            col(keys[0]) == value, math.ceil(n_tasks * min(4, _PARTS_PER_TASK * share))
        )
        for value, share in hot_key_shares.items()
    )
    n_buckets = coalesce(*bucket_counts, lit(1))
    row_hash = F.hash(keys[0], *(name for name in _SALT_COLUMNS if name in df.columns))
    salted_df = df.withColumn("salt", pmod(row_hash, n_buckets))
    replicated_df = dimension.table.withColumn(
        "salt", explode(sequence(lit(0), n_buckets - 1))
    )
    return _left_join(
        salted_df, dimension._replace(table=replicated_df, keys=[*keys, "salt"])
    ).drop("salt")
