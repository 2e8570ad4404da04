"""Joins and running totals that stay balanced under heavy key skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from panelcast.llm.columns import ceil_div

# Any key outside the N most frequent holds less than 1/N of the rows.
_MAX_HOT_KEYS = 4096
_ROWS_PER_SALT = 500
_MAX_SALTS = 16_384

MAX_BROADCAST_ROWS = 500_000


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    spread_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a lookup table, salting hot keys to avoid skew.

    ``lookup_df`` must have one row per key, with that key's row count in ``n_rows``. A hot key's
    rows are salted by a hash of ``spread_by``, and its lookup row is replicated for each salt. Only
    the bounded list of hot keys is broadcast. The result drops ``n_rows`` and adds ``salt``.
    """
    n_salts = least(ceil_div(col("n_rows"), _ROWS_PER_SALT), lit(_MAX_SALTS))
    hot_keys_df = (
        lookup_df.filter(col("n_rows") > _ROWS_PER_SALT)
        .orderBy(desc("n_rows"), key)
        .limit(_MAX_HOT_KEYS)
        .select(key, n_salts.alias("n_salts"))
    )

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        return (
            side_df.join(broadcast(hot_keys_df), key, "left")
            .withColumn("salt", salt)
            .drop("n_salts")
        )

    salt_count = coalesce("n_salts", lit(1))
    salted_df = add_salt(df, pmod(xxhash64(spread_by), salt_count))
    replicated_df = add_salt(
        lookup_df.drop("n_rows"), explode(sequence(lit(0), salt_count - 1))
    )
    return salted_df.join(replicated_df, [key, "salt"], how)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the row count is small. Expects materialized, narrow, fixed-width rows."""
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count.

    Passing it explicitly stops Spark from coalescing partitions that are small but expensive.
    """
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def first_per_key(df: DataFrame, key: str, *order_by: Column | str) -> DataFrame:
    """Deduplicate to the first row per key. Spark prunes each task's rows before the shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy(key).orderBy(*order_by or [key])
    )
    return df.withColumn("place", row_number).filter("place = 1").drop("place")


def with_exclusive_running_total(
    df: DataFrame,
    value: Column,
    partition_by: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add a ``before`` column with the sum of ``value`` over the preceding rows of each group.

    Rows are ordered by ``bucket`` and then by ``order_by``. Each window partition holds either one
    bucket of a group or one total per bucket, which limits skew. The keys must not be null.
    """
    keys = [*partition_by, "bucket"]
    bucket_window = Window.partitionBy(*partition_by).orderBy("bucket")
    offsets_df = (
        df.groupBy(*keys)
        .agg(F.sum(value).alias("total"))
        .select(
            *keys, (F.sum("total").over(bucket_window) - col("total")).alias("before")
        )
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    exclusive_total = col("before") + F.sum(value).over(running_window) - value
    return df.join(offsets_df, keys).withColumn("before", exclusive_total)
