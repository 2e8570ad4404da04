"""Dictionary-encode the words of many texts as flat arrays, to process each distinct word once."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# An odd multiplier with well-distributed bits: 2 ** 64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~¡¿«»‘’“”„…"


class EncodedWords(NamedTuple):
    """Dictionary-encoded texts. Text ``i`` is ``distinct[codes[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, word_lists: pa.ListArray) -> EncodedWords:
        """Encode one list of words per text, dropping empty strings."""
        flat_words = word_lists.flatten()
        is_non_empty = pc.binary_length(flat_words).to_numpy() > 0
        encoded = pc.dictionary_encode(flat_words)
        offsets = lengths_to_offsets(is_non_empty)[word_lists.offsets.to_numpy()]
        return cls(
            encoded.dictionary, encoded.indices.to_numpy()[is_non_empty], offsets
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def sum_by_text(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word integer values within each text."""
        return np.diff(lengths_to_offsets(word_values)[self.bounds])

    def joined(self, lists_by_code: pa.ListArray) -> pa.ListArray:
        """Look up each word's list by its dictionary code and concatenate the lists per text."""
        expanded = lists_by_code.take(self.codes)
        return pa.ListArray.from_arrays(
            expanded.offsets.take(self.bounds), expanded.values
        )


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate values. For integers, ``np.unique`` is several times slower."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace and dictionary-encode the words."""
    return EncodedWords.of(pc.ascii_split_whitespace(texts))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def hash_terms(words: pa.Array, n_buckets: int) -> np.ndarray:
    """Hash each word to a bucket, ignoring case and surrounding punctuation."""
    terms = pc.utf8_trim(pc.utf8_lower(words), _PUNCTUATION)
    return (hash_strings(terms) % np.uint64(n_buckets)).astype(np.int32)


def hash_windows(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return a combined hash for each sliding window of ``window_size`` hashes."""
    n_windows = max(len(hashes) - window_size + 1, 0)
    combined = hashes[:n_windows].copy()
    for offset in range(1, window_size):
        combined *= HASH_MULTIPLIER
        combined += hashes[offset : offset + n_windows]
    return combined


class WordEncoder:
    """Encode texts as token ids, using a function that tokenizes an array of distinct words.

    Results are cached across calls in Arrow arrays, which use a fifth of the memory of a dict.
    When the cache exceeds ``max_bytes``, the newer half is evicted, since frequent words tend to
    appear early.
    """

    # Every call scans the whole cache, so pass large batches of text to amortize the cost.
    SLICE_BYTES = 6 << 20

    def __init__(
        self, encode: Callable[[pa.Array], pa.Array], max_bytes: int = 64 << 20
    ) -> None:
        self._encode = encode
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def __call__(self, words: EncodedWords) -> pa.ListArray:
        """Return the token ids of each text."""
        distinct = words.distinct.cast(pa.string())
        matches = pc.index_in(self._words, value_set=distinct)
        cache_indices = np.full(len(distinct), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        if len(misses := np.flatnonzero(cache_indices < 0)):
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            self._ids = pa.concat_arrays(
                [self._ids, self._encode(distinct.take(misses))]
            )
            self._words = pa.concat_arrays([self._words, distinct.take(misses)])
        ids_by_text = words.joined(self._ids.take(cache_indices))
        while self._words.nbytes + self._ids.nbytes > self._max_bytes:
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        return ids_by_text
