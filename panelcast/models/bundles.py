"""Bundle correlated binned features so each distinct bin combination is stored and counted once.

Most features describe a row's location or time of day, so a block has few distinct combinations of
them. Rows are pre-aggregated by combination, and histograms are built from those partial sums.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_UNBUNDLED = -1

# A bundle with fewer features, or fewer rows per combination, costs more than it saves.
_MIN_BUNDLE_FEATURES = 3
_ROWS_PER_COMBINATION = 16

# Skip pre-aggregation when the (node, combination) cells far outnumber the rows.
_MAX_CELLS_PER_ROW = 16


class BundledBins(NamedTuple):
    """A block's bin indices, stored per row or, for bundled features, per combination.

    ``codes`` holds one array per bundle that maps each row to its combination index.
    """

    bundle_of: np.ndarray
    columns: Sequence[np.ndarray]
    codes: Sequence[np.ndarray]

    def take(self, feature: int, rows: np.ndarray | slice) -> np.ndarray:
        """Return the feature's bin indices for the given rows."""
        bundle = self.bundle_of[feature]
        column = self.columns[feature]
        return (
            column[rows]
            if bundle == _UNBUNDLED
            else take_unchecked(column, self.codes[bundle][rows])
        )

    def terms(
        self, nodes: np.ndarray, rows: np.ndarray, values: np.ndarray
    ) -> dict[int, tuple]:
        """Map each bundle to ``(nodes, column indices, values)``, pre-aggregated if worthwhile."""
        terms_by_bundle = {_UNBUNDLED: (nodes, rows, values)}
        sizes = dict(zip(self.bundle_of.tolist(), map(len, self.columns)))
        n_nodes = 1 + nodes.max(initial=0)
        for bundle, codes in enumerate(self.codes):
            size = sizes[bundle]
            row_codes = take_unchecked(codes, rows)
            if n_nodes * size > _MAX_CELLS_PER_ROW * len(rows):
                terms_by_bundle[bundle] = nodes, row_codes.astype(np.intp), values
                continue
            sums = np.zeros(n_nodes * size, values.dtype)
            np.add.at(sums, nodes * size + row_codes, values)
            nonzero_cells = np.flatnonzero(sums != 0)
            cell_nodes = nonzero_cells // size
            terms_by_bundle[bundle] = (
                cell_nodes,
                nonzero_cells - cell_nodes * size,
                take_unchecked(sums, nonzero_cells),
            )
        return terms_by_bundle


def take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Gather values at indices known to be in range. Bounds checks would double the runtime."""
    return values.take(indices, mode="wrap")


def bundle_features(bins: np.ndarray) -> BundledBins:
    """Greedily assign each feature to the bundle where it adds the fewest new combinations."""
    max_combinations = bins.shape[1] // _ROWS_PER_COMBINATION
    cardinalities = [np.count_nonzero(np.bincount(column)) for column in bins]
    bundles: list[tuple[list[int], np.ndarray, int]] = []
    # Low-cardinality features would fit in any bundle, so assign them last.
    for feature in sorted(range(len(bins)), key=lambda i: -cardinalities[i]):
        column, candidates = bins[feature], []
        for bundle_index, (_, codes, size) in enumerate(bundles):
            # Check a sample of the rows first, which is enough to rule out most bundles.
            if (
                np.count_nonzero(_encode_bin_pairs(codes[::8], column[::8])[1])
                <= max_combinations
            ):
                if (
                    merged_size := np.count_nonzero(_encode_bin_pairs(codes, column)[1])
                ) <= max_combinations:
                    candidates.append((merged_size - size, bundle_index))
        if candidates:
            features, codes, _ = bundles.pop(min(candidates)[1])
        else:
            features = []
            codes = np.zeros(len(column), np.uint8)
        pair_ids, seen = _encode_bin_pairs(codes, column)
        size = np.count_nonzero(seen)
        dense_codes = (seen.cumsum() - 1).astype(np.min_scalar_type(size))
        bundles.append(([*features, feature], dense_codes.take(pair_ids), size))

    bundle_ids = np.full(len(bins), _UNBUNDLED)
    columns = list(bins)
    bundle_codes = []
    for features, codes, _ in bundles:
        if len(features) >= _MIN_BUNDLE_FEATURES:
            _, first_indices = np.unique(codes, return_index=True)
            bundle_ids[features] = len(bundle_codes)
            bundle_codes.append(codes)
            for feature in features:
                columns[feature] = bins[feature].take(first_indices)
    return BundledBins(bundle_ids, columns, bundle_codes)


def _encode_bin_pairs(
    codes: np.ndarray, column: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return an integer id for each row's (code, bin) pair, and a mask of the ids that occur."""
    pair_ids = codes.astype(np.intp) * (1 + int(column.max())) + column
    seen = np.zeros(1 + pair_ids.max(), bool)
    seen[pair_ids] = True
    return pair_ids, seen
