"""Tests that co-varying features are bundled for aggregation and their histograms stay exact."""

from __future__ import annotations

import numpy as np
import pytest

from panelcast.models.binning import build_binned_blocks
from panelcast.models.bundles import bundle_features

N_ROWS = 4000


@pytest.fixture(scope="module")
def bins() -> np.ndarray:
    """Binned features: six that vary by location (50), four by hour (24) and two by row."""
    randint = np.random.default_rng(1).integers
    by_location = randint(300, size=(6, 50))[:, randint(50, size=N_ROWS)]
    by_hour = randint(300, size=(4, 24))[:, randint(24, size=N_ROWS)]
    return np.vstack([by_location, by_hour, randint(300, size=(2, N_ROWS))]).astype(
        np.uint16
    )


def test_bins_are_stored_once_per_location_or_hour(bins):
    assert (
        list(map(len, bundle_features(bins).columns))
        == [50] * 6 + [24] * 4 + [N_ROWS] * 2
    )


@pytest.mark.parametrize("n_rows, n_nodes", [(N_ROWS, 1), (2000, 8), (30, 64), (0, 2)])
def test_bundling_preserves_bins_and_histogram_sums(bins, n_rows, n_nodes):
    rng = np.random.default_rng(2)
    bundled = bundle_features(bins)
    row_ids = rng.permutation(N_ROWS)[:n_rows]
    node_ids = rng.integers(n_nodes, size=n_rows)
    values = rng.integers(-9, 9, n_rows) + 1j
    terms = bundled.terms(node_ids, row_ids, values)

    for feature, column in enumerate(bins):
        expected, actual = np.zeros((2, n_nodes, 300), complex)
        np.add.at(expected, (node_ids, column[row_ids]), values)
        term_nodes, term_indices, sums = terms[bundled.bundle_of[feature]]
        np.add.at(actual, (term_nodes, bundled.columns[feature][term_indices]), sums)
        np.testing.assert_array_equal(actual, expected)
        np.testing.assert_array_equal(bundled.take(feature, row_ids), column[row_ids])


def test_blocks_cluster_by_location_but_split_hot_key(spark):
    df = spark.range(4000).selectExpr(
        *("'train' role", "id row_index", "0 fold", "array(float(id)) features"),
        *("if(id < 2000, 0, id % 100) demand", "string(demand) geohash"),
    )
    blocks = build_binned_blocks(df, [np.array([0.5])], 4, order=["geohash"]).collect()
    locations_by_block = [demand for *_, demand in blocks]

    assert (
        sum(map(len, locations_by_block)) == 4000
        and max(map(len, locations_by_block)) < 1400
    )
    assert sum(len(set(locations)) for locations in locations_by_block) <= 100 + 3
