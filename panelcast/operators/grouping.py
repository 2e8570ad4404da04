"""Skew detection and efficient grouping for aggregations that collect lists of values."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when, xxhash64

from panelcast.concurrency import compute_task_count
from panelcast.sources.scratch import materialize
from panelcast.sources.tables import create_literal_table

# Up to this many skewed keys are inlined in the query plan; larger sets are materialised.
_LISTED_KEYS = 1000

# Readings are small but expensive to collect into lists, so size tasks by rows rather than bytes.
_ROWS_PER_TASK = (25_000, 1_000_000)


class SkewStats(NamedTuple):
    """The skewed keys, if any, as a table of known size, along with row and key counts."""

    crowded: DataFrame | None
    n_ordinary_rows: int
    n_rows: int
    n_keys: int


class PartitionedRows(NamedTuple):
    """Rows partitioned by a key, except for those of skewed keys, which are not repartitioned.

    Spark reuses the shuffle of ``ordinary`` across all plan branches that use the same columns.
    """

    key: str
    ordinary: DataFrame
    crowded: DataFrame | None
    census: SkewStats

    @property
    def shares(self) -> list[DataFrame]:
        """All rows, as DataFrames with disjoint keys."""
        return [df for df in (self.ordinary, self.crowded) if df is not None]


def take_census(rows: DataFrame, key: str, limit: int) -> SkewStats:
    """Find skewed keys: values of ``key``, including null, with more than ``limit`` rows."""
    is_skewed = col("count") > limit
    # Aggregate all non-skewed keys into a single row.
    counts_df = (
        rows.groupBy(key)
        .count()
        .groupBy(
            is_skewed.alias("is_crowded"), when(is_skewed, col(key)).alias("value")
        )
        .agg(F.sum("count").alias("n_rows"), count(key).alias("n_keys"))
    )
    count_rows = counts_df.orderBy("is_crowded").take(_LISTED_KEYS + 1)
    if len(count_rows) > _LISTED_KEYS:
        counts_df = materialize(counts_df, "crowded-keys")
        skewed_keys_df = counts_df.filter("is_crowded").select("value")
        sums = (F.sum(name).alias(name) for name in ("n_rows", "n_keys"))
        count_rows = counts_df.groupBy("is_crowded").agg(*sums).collect()
    else:
        skewed_keys = [(row.value,) for row in count_rows if row.is_crowded]
        skewed_keys_df = skewed_keys and create_literal_table(
            rows.sparkSession, skewed_keys, counts_df.select("value").schema
        )
    return SkewStats(
        skewed_keys_df.toDF(key) if skewed_keys_df else None,
        sum(row.n_rows for row in count_rows if not row.is_crowded),
        sum(row.n_rows for row in count_rows),
        sum(row.n_keys for row in count_rows),
    )


def place(rows: DataFrame, key: str, limit: int) -> PartitionedRows:
    """Repartition by ``key``, splitting off the rows of any skewed keys in one extra pass."""
    skew_stats = take_census(rows, key, limit)
    skewed_df = None
    if skew_stats.crowded is not None:
        join_condition = rows[key].eqNullSafe(skew_stats.crowded[key])
        skewed_df = materialize(
            rows.join(skew_stats.crowded, join_condition, "left_semi"), "crowded-rows"
        )
        rows = rows.join(skew_stats.crowded, join_condition, "left_anti")
    return PartitionedRows(
        key,
        repartition_by_size(rows, skew_stats.n_ordinary_rows, key),
        skewed_df,
        skew_stats,
    )


def repartition_by_size(rows: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with ``n_rows`` to bound task size."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(
        compute_task_count(n_rows, _ROWS_PER_TASK, parallelism), *keys
    )


def with_bounded_parts(rows: DataFrame, limit: int) -> DataFrame:
    """Add a ``part`` column with at most ``limit`` rows per value, even if all rows are identical.

    Each partition is sorted by row hash before numbering, so task retries produce the same parts.
    """
    sorted_df = rows.sortWithinPartitions(xxhash64(*rows.columns))
    return sorted_df.withColumn(
        "part", expr(f"monotonically_increasing_id() div {limit}")
    )


def collect_groups(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Run ``groupBy(keys).agg(...)`` for aggregates like ``collect_list`` on high-cardinality keys.

    Spark uses sort-based aggregation for these. Pre-sorting by key hash is a radix sort on a single
    number, so the slower string sort that follows receives rows that are already in order.
    """
    hashed_df = rows.withColumn("key_hash", xxhash64(*keys)).sortWithinPartitions(
        "key_hash"
    )
    return hashed_df.groupBy("key_hash", *keys).agg(*aggregates).drop("key_hash")
