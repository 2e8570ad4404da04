"""Exact set similarity within partially connected groups, computed in tiles of bounded size.

Candidate pairs are never materialized. Each task takes one or two blocks of a group, counts
intersections using an inverted index, and emits only edges that connect two components. A group's
core component, whose id equals the group id, is not compared with itself, so a huge group of
near-duplicates with a few non-core members ("stray" in column names) takes linear time.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from panelcast.llm.columns import ceil_div
from panelcast.llm.minhash import MinHash
from panelcast.llm.skew import salted_join
from panelcast.llm.tasks import map_partitions, iter_tuples
from panelcast.llm.words import lengths_to_offsets, concat_ranges
from panelcast.sources.scratch import materialize

BLOCK_SHINGLES = 250_000


def find_links_within_groups(
    members_df: DataFrame,
    sets_df: DataFrame,
    minhash: MinHash,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return enough edges to connect all components that contain similar sets in the same group.

    ``members_df`` holds distinct ``(group, node, component, n_shingles)`` rows, and ``sets_df``
    holds ``(node, shingles)`` rows.
    """
    members_df = materialize(members_df, "group-members")
    groups_df = _count_blocks(members_df, block_shingles)
    large_groups_df = groups_df.filter("n_stray_blocks > 1")
    if not large_groups_df.isEmpty():
        unmatchable_df = _find_unmatchable_members(
            salted_join(members_df, large_groups_df, "group", "node").join(
                sets_df, "node"
            ),
            minhash,
        )
        members_df = materialize(
            members_df.join(unmatchable_df, ["group", "node"], "anti"), "group-members"
        )
        groups_df = _count_blocks(members_df, block_shingles)

    # Non-core blocks are numbered first. A tile pairs one of them with itself or a later block.
    n_non_core_blocks = col("n_stray_blocks")
    n_blocks = col("n_blocks")
    block = col("block")
    is_non_core = col("component") != col("group")
    member_hash = xxhash64("node", "group")
    block_id = when(is_non_core, pmod(member_hash, n_non_core_blocks))
    block_id = block_id.otherwise(
        n_non_core_blocks + pmod(member_hash, n_blocks - n_non_core_blocks)
    )
    paired_blocks = sequence(
        lit(0), when(is_non_core, n_blocks).otherwise(n_non_core_blocks) - 1
    )
    tiles_df = (
        salted_join(members_df, groups_df.filter("n_stray_blocks > 0"), "group", "node")
        .join(sets_df, "node")
        .withColumn("block", block_id)
        .withColumn("partner", explode(paired_blocks))
        .withColumn(
            "task", least(block, "partner") * n_blocks + greatest(block, "partner")
        )
        .select("group", "task", "component", block <= col("partner"), "shingles")
    )

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int]]:
        for _, components, is_probe, shingles in _group_by_task(batches):
            yield from _find_spanning_links(components, is_probe, shingles, minhash)

    return map_partitions(
        _partition_by_task(tiles_df), compare_tiles, "first long, second long"
    )


def _count_blocks(members_df: DataFrame, block_shingles: int) -> DataFrame:
    is_non_core = (col("component") != col("group")).cast("long")
    n_non_core_blocks, n_core_blocks = (
        ceil_div(F.sum(col("n_shingles") * indicator), block_shingles)
        for indicator in (is_non_core, 1 - is_non_core)
    )
    counts_df = members_df.groupBy("group").agg(
        n_non_core_blocks.alias("n_stray_blocks"),
        (n_non_core_blocks + n_core_blocks).alias("n_blocks"),
        count("*").alias("n_rows"),
    )
    return materialize(counts_df, "group-blocks")


def _find_unmatchable_members(members_df: DataFrame, minhash: MinHash) -> DataFrame:
    """Find each ``(group, node)`` sharing too few shingles with other components to have a match.

    These texts were grouped only because of a common passage. They are found in a single pass, in
    which each task processes one slice of the hash range for an entire group.
    """

    def split_by_hash_range(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for (group, node, component, n_slices), shingles in _iter_rows_with_shingles(
            batches
        ):
            slice_ids = ((shingles >> 32) + (1 << 31)) * n_slices >> 32
            starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
            for task, chunk in zip(
                slice_ids[starts].tolist(), np.split(shingles, starts[1:])
            ):
                yield group, task, component, node, chunk

    def count_shared_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for group, components, nodes, shingles in _group_by_task(batches):
            index = _InvertedIndex(shingles)
            for row in zip(nodes.tolist(), index.n_shared(components), index.sizes):
                yield group, *row

    sets_df = members_df.select("group", "node", "component", "n_blocks", "shingles")
    key_schema = "group long, task long, component long, node long"
    slices_df = _partition_by_task(
        map_partitions(
            sets_df, split_by_hash_range, f"{key_schema}, shingles array<long>"
        )
    )
    return (
        map_partitions(
            slices_df,
            count_shared_shingles,
            "group long, node long, n_shared long, n_shingles long",
        )
        .groupBy("group", "node")
        .agg(
            (100 * F.sum("n_shared") < minhash.percent * F.sum("n_shingles")).alias(
                "is_loner"
            )
        )
        .filter("is_loner")
    )


def _partition_by_task(df: DataFrame) -> DataFrame:
    return df.repartition("group", "task").sortWithinPartitions("group", "task")


def _iter_rows_with_shingles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, np.ndarray]]:
    for batch in batches:
        scalar_rows = iter_tuples([batch.drop_columns("shingles")])
        yield from zip(scalar_rows, batch["shingles"].to_numpy(zero_copy_only=False))


def _group_by_task(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield each task's group and columns from ``(group, task, component, value, shingles)``."""
    for (group, _), rows in groupby(
        _iter_rows_with_shingles(batches), lambda row: row[0][:2]
    ):
        keys, shingles = zip(*rows)
        _, _, components, values = map(np.array, zip(*keys))
        yield group, components, values, shingles


class _InvertedIndex:
    """Maps each shingle to the sets that contain it. All sets must be non-empty."""

    def __init__(self, sets: tuple[np.ndarray, ...]) -> None:
        self.sizes = np.array([len(shingle_set) for shingle_set in sets])
        self._bounds = lengths_to_offsets(self.sizes)
        shingles = np.concatenate(sets)
        order = np.argsort(shingles)
        is_first = np.append(True, np.diff(shingles[order]) != 0)
        self._holders = np.repeat(np.arange(len(sets)), self.sizes)[order]
        self._starts = np.flatnonzero(is_first)
        self._lengths = np.diff(self._starts, append=len(order))
        self._entries = np.empty(len(order), np.int64)
        self._entries[order] = np.cumsum(is_first) - 1

    def n_shared(self, components: np.ndarray) -> np.ndarray:
        """Count, for each set, the shingles that also occur in another component."""
        posting_components = components[self._holders]
        is_shared = np.minimum.reduceat(
            posting_components, self._starts
        ) != np.maximum.reduceat(posting_components, self._starts)
        return np.diff(lengths_to_offsets(is_shared[self._entries])[self._bounds])

    def intersections(self, set_idx: int) -> np.ndarray:
        """Return the size of the given set's intersection with every set."""
        entries = self._entries[self._bounds[set_idx] : self._bounds[set_idx + 1]]
        postings = self._holders[
            concat_ranges(self._starts[entries], self._lengths[entries])
        ]
        return np.bincount(postings, minlength=len(self.sizes))


def _find_spanning_links(
    components: np.ndarray,
    is_probe: np.ndarray,
    sets: tuple[np.ndarray, ...],
    minhash: MinHash,
) -> Iterator[tuple[int, int]]:
    index = _InvertedIndex(sets)
    is_candidate = 100 * index.n_shared(components) >= minhash.percent * index.sizes
    for probe in np.flatnonzero(is_probe & is_candidate):
        probe_component = components[probe]
        is_unlinked = is_candidate & (components != probe_component)
        if is_unlinked.any():
            is_similar = minhash.are_alike(
                index.intersections(probe), index.sizes + index.sizes[probe]
            )
            matched_components = np.unique(components[is_similar & is_unlinked])
            yield from ((probe_component, other) for other in matched_components)
            components[np.isin(components, matched_components)] = probe_component
