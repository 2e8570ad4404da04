"""Test that leaf assignment, which avoids moving rows at each split, matches tree traversal."""

from __future__ import annotations

import numpy as np
import pytest

from panelcast.models.bundles import BundledBins, bundle_features
from panelcast.models.routing import TreeRouter

N_ROWS = 1003


@pytest.fixture(scope="module")
def bins() -> np.ndarray:
    """Return bins for six location-level features (20 locations) and six row-level features."""
    randint = np.random.default_rng(1).integers
    location_bins = randint(300, size=(6, 20))[:, randint(20, size=N_ROWS)]
    return np.vstack([location_bins, randint(300, size=(6, N_ROWS))]).astype(np.uint16)


def make_random_splits(n_splits: int) -> np.ndarray:
    randint = np.random.default_rng(n_splits).integers
    return np.array(
        [
            (node, randint(12), randint(100, 200), 2 * node + 1)
            for node in range(n_splits)
        ]
    )


@pytest.mark.parametrize("n_splits", [0, 1, 12, 600])
def test_leaf_indices_match_tree_traversal(bins, n_splits):
    splits = make_random_splits(n_splits)
    row_mask = np.arange(N_ROWS) % 5 > 0
    leaves = list(range(2 * n_splits, n_splits - 1, -2))

    def traverse(row: np.ndarray) -> int:
        node = 0
        while node < n_splits:
            _, feature, threshold, left_child = splits[node]
            node = left_child + (row[feature] > threshold)
        return leaves.index(node) + 1 if node in leaves else 0

    actual = TreeRouter(bundle_features(bins)).places(splits, leaves, row_mask)
    np.testing.assert_array_equal(actual, row_mask * list(map(traverse, bins.T)))


def test_each_feature_is_read_once_across_splits_and_trees(bins, monkeypatch):
    features_read = []
    original_take = BundledBins.take
    monkeypatch.setattr(
        BundledBins,
        "take",
        lambda *args: features_read.append(args[1]) or original_take(*args),
    )
    router = TreeRouter(bundle_features(bins))
    for n_splits in (100, 200):
        router.places(make_random_splits(n_splits), [n_splits], np.ones(N_ROWS, bool))

    assert sorted(features_read) == list(range(12))
