"""Test that sparse histograms are merged and searched without converting them to dense arrays."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pytest

from panelcast.models.histogram_trees import (
    _merge_histograms_by_key,
    _pack_cells,
    _unpack_histogram,
    _append_sibling_histograms,
)


def to_sparse(histogram: np.ndarray) -> tuple:
    nonempty_mask = histogram.imag != 0
    return histogram.shape, np.packbits(nonempty_mask), histogram[nonempty_mask]


def make_random_histograms(*shape: int) -> np.ndarray:
    rng = np.random.default_rng(3)
    return (rng.integers(-9, 9, shape) + 1j) * (rng.random(shape) < 0.1)


def test_merged_block_histograms_equal_dense_sum():
    histograms = make_random_histograms(40, 3, 5, 7)
    ((_, merged),) = _merge_histograms_by_key(
        (0, to_sparse(histogram)) for histogram in histograms
    )

    np.testing.assert_equal(
        merged["counted"], to_sparse(histograms.sum(axis=0).swapaxes(0, 1))
    )


@pytest.mark.parametrize("sign", [1, -1])
@pytest.mark.parametrize("largest, n_bytes", [(0, 8), (2**39, 8), (2**40, 16)])
def test_cell_is_packed_into_one_integer_unless_sum_could_overflow(
    sign, largest, n_bytes
):
    quantized_values = sign * np.array([largest] * 4090 + [-3] * 3 + [5, -5], float)
    packed, count_bits = _pack_cells(quantized_values)
    *_, actual = _unpack_histogram(
        (), (), np.add.reduceat(packed, [0, 4090, 4093]), count_bits
    )

    assert packed.itemsize == n_bytes
    assert actual.tolist() == [4090 * (sign * largest + 1j), -9 * sign + 3j, 2j]


def test_sibling_histogram_equals_parent_minus_computed_child():
    smaller, larger = make_random_histograms(2, 4, 3, 50)
    actual = _append_sibling_histograms(
        to_sparse(smaller[[0, 3]]), to_sparse(smaller + larger), [0, 3]
    )

    np.testing.assert_equal(
        actual, to_sparse(np.concatenate([smaller[[0, 3]], larger[[0, 3]]]))
    )


def test_merge_uses_less_memory_than_one_dense_histogram():
    histogram = np.zeros((16, 64, 255), complex)
    histogram[:, :, 0] = 1j
    keyed_histograms = [(key, to_sparse(histogram)) for key in range(10)] * 2

    tracemalloc.start()
    try:
        assert len(list(_merge_histograms_by_key(iter(keyed_histograms)))) == 10
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < histogram.nbytes
