"""Discretize training features into bin indices and pack the rows into one block per partition."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, lit, pmod, posexplode, xxhash64

from panelcast.operators.rows import ROW_KEY
from panelcast.sources.scratch import materialize

_MIN_EDGE_SAMPLE_ROWS = 10_000


def compute_bin_edges(df: DataFrame, n_rows: int, max_bins: int) -> list[np.ndarray]:
    """Compute the candidate split thresholds for each element of the ``features`` array.

    As in MLlib, thresholds are midpoints between adjacent values and give roughly equal-frequency
    bins on a sample of ``max_bins`` squared rows (at least ``_MIN_EDGE_SAMPLE_ROWS``). Rows are
    sampled by key hash, so the result does not depend on row order.
    """

    def compute_feature_edges(group: pa.Table) -> pa.Table:
        values, counts = np.unique(
            group["col"].to_numpy().astype(float), return_counts=True
        )
        edges = (values[:-1] + values[1:]) / 2
        if len(values) > max_bins:
            # Cap the counts so that a frequent value takes up only one bin.
            cum_counts = np.minimum(counts, counts.sum() / max_bins).cumsum()
            indices = cum_counts.searchsorted(
                cum_counts[-1] * np.arange(1, max_bins) / max_bins
            )
            edges = np.unique(edges.take(indices, mode="clip"))
        return pa.table({"pos": group["pos"][:1], "edges": pa.array([edges])})

    sample_size = max(max_bins**2, _MIN_EDGE_SAMPLE_ROWS)
    sample_df = df.filter(pmod(xxhash64(*ROW_KEY), lit(n_rows)) < sample_size)
    by_feature = sample_df.select(posexplode("features")).groupBy("pos")
    edge_rows = by_feature.applyInArrow(
        compute_feature_edges, "pos int, edges array<double>"
    ).collect()
    return [np.array(edges) for _, edges in sorted(edge_rows)]


def build_binned_blocks(
    df: DataFrame, edges: Sequence[np.ndarray], n_blocks: int, order: Sequence[str] = ()
) -> RDD:
    """Build an RDD of array blocks: hashed keys, folds, feature-major bins and demand.

    Rows are range-partitioned evenly by the ``order`` columns and the hashed key, so a skewed
    value is spread over several blocks.
    """
    dtype = np.min_scalar_type(max(map(len, edges)))
    row_type = pa.binary(dtype.itemsize * len(edges))

    def bin_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["features"].flatten().to_numpy().reshape(-1, len(edges))
            bins = np.array([*map(np.searchsorted, edges, values.T)], dtype).T.copy()
            packed = pa.Array.from_buffers(
                row_type, len(bins), [None, pa.py_buffer(bins)]
            )
            yield batch.drop_columns("features").append_column(
                "bins", packed.cast(pa.binary())
            )

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Serialize each batch into a single row that holds the raw bytes of each column."""
        for batch in batches:
            *numeric, bins = (
                column.to_numpy(zero_copy_only=False) for column in batch.columns
            )
            columns = *(column.tobytes() for column in numeric), b"".join(bins)
            yield pa.record_batch([[column] for column in columns], batch.column_names)

    def assemble_block(partition: Iterator[Row]) -> Iterator[tuple]:
        if columns := list(zip(*partition)):
            keys, folds, demand, bins = (
                np.frombuffer(bytearray().join(chunks), column_dtype)
                for chunks, column_dtype in zip(
                    columns, (np.uint64, np.int32, float, dtype), strict=True
                )
            )
            yield keys, folds, bins.reshape(-1, len(edges)).T.copy(), demand

    label_cols = col("fold").cast("int"), col("demand").cast("double")
    keyed_df = df.select(
        *order, xxhash64(*ROW_KEY).alias("key"), *label_cols, "features"
    )
    binned_df = keyed_df.mapInArrow(
        bin_features, keyed_df.drop("features").schema.add("bins", "binary")
    )
    # Materialize first so that the range partitioner's sampling pass does not repeat the binning.
    partitioned_df = materialize(binned_df, "binned").repartitionByRange(
        n_blocks, *order, "key"
    )
    sorted_df = partitioned_df.sortWithinPartitions("fold", "key").drop(*order)
    serialized_df = sorted_df.mapInArrow(
        serialize_batches, "key binary, fold binary, demand binary, bins binary"
    )
    return serialized_df.rdd.mapPartitions(assemble_block)
