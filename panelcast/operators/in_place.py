"""Vectorised, partition-local statistics for groups that lie entirely within one partition."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pandas.api.typing import SeriesGroupBy
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from panelcast.operators.levels import (
    WILDCARD_KEY,
    PROFILE_KEY,
    Statistic,
    get_distinct_levels,
)

_ROWS_PER_BATCH = 10_000

# (value column, pandas aggregate name or quantile probability, optional subgroup key).
# With a subgroup key, the aggregate is applied to the subgroup means instead of the raw values.
AggregationSpec = tuple[str, str | float, str | None]


def profile_within_partitions(
    partitioned_df: DataFrame,
    statistics: Collection[Statistic],
    agg_specs: Mapping[str, AggregationSpec],
) -> DataFrame:
    """Profile rows partitioned by ``place``, at levels that start with the partition key.

    Each task loads its whole partition into memory; ``place`` bounds the row count. The task
    closure references nothing in this package, so executors do not need it installed.
    """
    level_specs = [
        (
            level.name,
            level.keys,
            {s.name for s in statistics if s.level == level},
            level.place,
        )
        for level in get_distinct_levels(statistics)
    ]
    keys = {key for _, level_keys, *_ in level_specs for key in level_keys}
    keys = sorted(
        keys | {subgroup_key for *_, subgroup_key in agg_specs.values() if subgroup_key}
    )
    measures = sorted({measure for measure, *_ in agg_specs.values()})
    count_stats = {
        name for name, (_, agg_func, _) in agg_specs.items() if agg_func == "count"
    }

    def aggregate(groups: SeriesGroupBy, agg_func: str | float) -> pd.Series:
        return (
            groups.agg(agg_func)
            if isinstance(agg_func, str)
            else groups.quantile(agg_func)
        )

    def profile_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if not (batch_list := list(batches)):
            return
        table = pa.Table.from_batches(batch_list)
        encoded = {
            key: table[key].combine_chunks().dictionary_encode("encode") for key in keys
        }
        codes = {key: column.indices.to_numpy() for key, column in encoded.items()}
        values = table.select(measures).to_pandas()
        for level_name, level_keys, stat_names, has_geo_key in level_specs:
            shape = [len(encoded[key].dictionary) for key in level_keys]
            group_ids = np.ravel_multi_index([codes[key] for key in level_keys], shape)
            groups = values.groupby(group_ids)
            group_codes = np.unravel_index(groups.size().index.to_numpy(), shape)
            key_columns = [
                encoded[key].dictionary.take(indices)
                for key, indices in zip(level_keys, group_codes)
            ]
            if len(key_columns) == 1:
                key_columns.insert(
                    1 if has_geo_key else 0, pa.repeat(WILDCARD_KEY, groups.ngroups)
                )
            columns = [pa.repeat(level_name, groups.ngroups), *key_columns]
            for name, (measure, agg_func, subgroup_key) in agg_specs.items():
                dtype = pa.int64() if name in count_stats else pa.float64()
                if name not in stat_names:
                    columns.append(pa.nulls(groups.ngroups, dtype))
                elif subgroup_key:
                    means = (
                        values[measure].groupby([group_ids, codes[subgroup_key]]).mean()
                    )
                    columns.append(
                        pa.array(aggregate(means.groupby(level=0), agg_func), dtype)
                    )
                else:
                    columns.append(
                        pa.array(aggregate(groups[measure], agg_func), dtype)
                    )
            yield from pa.table(columns, [*PROFILE_KEY, *agg_specs]).to_batches(
                _ROWS_PER_BATCH
            )

    schema_fields = [f"{key} string" for key in PROFILE_KEY]
    schema_fields += [
        f"{name} {'bigint' if name in count_stats else 'double'}" for name in agg_specs
    ]
    projected_df = partitioned_df.select(
        *(col(key).cast("string") for key in keys), *measures
    )
    return projected_df.mapInArrow(profile_partition, ", ".join(schema_fields)).dropna(
        subset=PROFILE_KEY
    )
