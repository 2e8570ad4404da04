"""Vectorised tree traversal that assigns each row of a block to a leaf.

A node's rows are stored as a bitmask, so a split processes eight rows per byte and moves no data.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
from pyspark import cloudpickle

from panelcast.models.bundles import BundledBins

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class TreeRouter:
    """Routes the rows of one block through any number of trees, caching unbundled features."""

    def __init__(self, bins: BundledBins) -> None:
        self._bins = bins._replace(
            codes=[codes.astype(np.intp) for codes in bins.codes]
        )
        self._columns: dict[int, np.ndarray] = {}

    def places(
        self, splits: np.ndarray, leaves: Sequence[int], row_mask: np.ndarray
    ) -> np.ndarray:
        """Return each row's 1-based position in ``leaves``; 0 if in none of them or masked out.

        Each split is (node ID, feature, cut, left child ID). The right child is ``left + 1``.
        """
        splits_by_node = {node_id: split for node_id, *split in splits.tolist()}
        position_by_leaf = {
            leaf: position for position, leaf in enumerate(leaves, start=1)
        }
        stack = [(0, root_mask := _pack_mask(row_mask))]
        bit_planes = [np.zeros_like(root_mask) for _ in range(len(leaves).bit_length())]
        while stack:
            node_id, node_mask = stack.pop()
            if node_id in splits_by_node:
                feature, cut, left = splits_by_node[node_id]
                left_mask = node_mask & _pack_mask(self._column(feature) <= cut)
                stack += (left, left_mask), (left + 1, node_mask ^ left_mask)
            elif node_id in position_by_leaf:
                for bit, plane in enumerate(bit_planes):
                    if position_by_leaf[node_id] >> bit & 1:
                        plane |= node_mask
        positions = np.zeros(len(row_mask), np.min_scalar_type(len(leaves)))
        for plane in reversed(bit_planes):
            positions += positions + np.unpackbits(
                plane, count=len(row_mask), bitorder="little"
            )
        return positions

    def _column(self, feature: int) -> np.ndarray:
        if feature not in self._columns:
            self._columns[feature] = self._bins.take(feature, slice(None))
        return self._columns[feature]


def _pack_mask(mask: np.ndarray) -> np.ndarray:
    return np.packbits(mask, bitorder="little")
