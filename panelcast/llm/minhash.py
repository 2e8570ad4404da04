"""Shingle sets and their circulant MinHash signatures (C-MinHash; Li and Li, 2022).

The whole signature is derived from two permutations. The first permutes the shingles within a
fixed hash space. Signature element ``k`` is then the minimum over those positions of the second
permutation, circularly shifted by ``k``. A shingle's values for all elements are therefore
contiguous in memory and can be fetched in a single read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column
from xxhash import xxh3_128_digest

from panelcast.llm.tasks import map_texts, worker_cache
from panelcast.llm.words import (
    lengths_to_offsets,
    hash_strings,
    hash_windows,
    sorted_distinct,
    split_words,
)

_HASH_SPACE_SIZE = 1 << 21
_SHINGLE_BATCH_SIZE = 512


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH for finding texts whose shingle Jaccard similarity is at least ``percent``.

    With the default bands, a pair exactly at the threshold has about a one-in-a-million chance of
    sharing no bucket.
    """

    shingle_words: int = 5
    percent: int = 75
    n_bands: int = 51
    band_size: int = 5
    seed: int = 42

    def are_alike(
        self, intersection_size: Column | np.ndarray, size_sum: Column | np.ndarray
    ):
        """Check whether two sets meet the Jaccard threshold. ``size_sum`` is ``|A| + |B|``."""
        return (100 + self.percent) * intersection_size >= self.percent * size_sum

    def shingles(self, text: Column | str) -> Column:
        """Return the sorted 64-bit hashes of a text's distinct shingles, after ASCII lowercasing.

        A text with fewer than ``shingle_words`` words has one shingle, or none if it has no words.
        """

        def shingle_batch(texts: pa.Array) -> pa.Array:
            shingle_sets = list(self._sets(texts))
            offsets = lengths_to_offsets([len(hashes) for hashes in shingle_sets])
            return pa.ListArray.from_arrays(
                offsets, np.concatenate(shingle_sets).view(np.int64)
            )

        return map_texts(text, shingle_batch, "array<long>")

    def sketch(self, text: Column | str) -> Column:
        """Return a struct of the shingle set's size, 128-bit digest and LSH bucket per band."""
        fields = "n_shingles: long, digest: binary, buckets: array<long>"
        return map_texts(text, self._sketches, f"struct<{fields}>")

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature of one set of unsigned shingle hashes."""
        permutation, rotations, _ = _build_hash_tables(self)
        positions = permutation.take(
            (shingles >> np.uint64(32)).astype(np.int64) & _HASH_SPACE_SIZE - 1
        )
        min_hashes = np.full(rotations.shape[1], _HASH_SPACE_SIZE, np.int32)
        for start in range(0, len(positions), _SHINGLE_BATCH_SIZE):
            values = rotations[positions[start : start + _SHINGLE_BATCH_SIZE]]
            np.minimum(min_hashes, values.min(axis=0), out=min_hashes)
        return min_hashes

    def _sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        words = split_words(pc.ascii_lower(texts))
        word_hashes = hash_strings(words.distinct)[words.codes]
        shingle_hashes = hash_windows(word_hashes, self.shingle_words)
        for start, count in zip(words.bounds.tolist(), words.counts.tolist()):
            if count >= self.shingle_words:
                yield sorted_distinct(
                    shingle_hashes[start : start + count - self.shingle_words + 1]
                )
            else:
                yield hash_windows(word_hashes[start : start + count], max(count, 1))

    def _sketches(self, texts: pa.Array) -> pa.Array:
        shingle_sets = list(self._sets(texts))
        signatures = np.array(
            [self.signature(hashes) for hashes in shingle_sets], np.uint64
        )
        bands = signatures.reshape(len(shingle_sets), self.n_bands, self.band_size)
        buckets = ((bands + 1) * _build_hash_tables(self)[2]).sum(axis=2).view(np.int64)
        return pa.StructArray.from_arrays(
            [
                pa.array([len(hashes) for hashes in shingle_sets], pa.int64()),
                pa.array(
                    [xxh3_128_digest(hashes.tobytes()) for hashes in shingle_sets],
                    pa.binary(),
                ),
                pa.ListArray.from_arrays(
                    np.arange(len(shingle_sets) + 1) * self.n_bands, buckets.ravel()
                ),
            ],
            ["n_shingles", "digest", "buckets"],
        )


@worker_cache
def _build_hash_tables(settings: MinHash) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build the first permutation, the rotations of the second and the band hash multipliers."""
    # RandomState is guaranteed to produce the same sequence across NumPy versions.
    rng = np.random.RandomState(settings.seed)
    first_perm, second_perm = (
        rng.permutation(np.arange(_HASH_SPACE_SIZE, dtype=np.int32)) for _ in range(2)
    )
    n_hashes = settings.n_bands * settings.band_size
    rotations = sliding_window_view(
        np.concatenate([second_perm, second_perm[: n_hashes - 1]]), n_hashes
    )
    multipliers = rng.randint(
        0, 1 << 64, (settings.n_bands, settings.band_size), np.uint64
    )
    return first_perm, rotations, multipliers
