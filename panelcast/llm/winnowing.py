"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003).

A rolling hash is computed for every n-gram of ``gram`` code points. In each sliding window of
``window`` hashes, the minimum is selected along with its position, taking the rightmost on a tie.
Two texts that share a substring of ``gram + window - 1`` code points are therefore guaranteed to
share a hash from that substring.

Null or empty text has an empty fingerprint. A text shorter than ``gram`` is hashed as a whole, and
a text with fewer than ``window`` hashes keeps only its minimum. The column functions here operate
row by row and depend only on their input columns.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_union,
    coalesce,
    concat_ws,
    lit,
    size,
    struct,
    transform,
    try_divide,
)

from panelcast.llm.tasks import map_column, map_texts
from panelcast.llm.words import HASH_MULTIPLIER, lengths_to_offsets

# Long texts are processed in overlapping chunks of this many windows.
_CHUNK_SIZE = 1 << 15


@dataclass(frozen=True)
class Winnowing:
    """Winnowing parameters and fingerprint computation.

    Matches shorter than ``gram`` are ignored; matches of at least ``guarantee`` are always found.
    """

    gram: int = 16
    window: int = 48

    def __post_init__(self) -> None:
        if not (0 < self.gram and 0 < self.window and self.guarantee <= _CHUNK_SIZE):
            raise ValueError(
                f"gram and window must be positive, and together at most {_CHUNK_SIZE}"
            )

    @property
    def guarantee(self) -> int:
        return self.gram + self.window - 1

    def fingerprint(self, text: Column | str) -> Column:
        """Return the selected ``(position, hash)`` pairs, ordered by code point position."""
        return map_texts(
            text, self._fingerprints, "array<struct<position: int, hash: long>>"
        )

    def select(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the selected positions and hashes for a single text."""
        if not text:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        positions, hashes, last_position = [], [], -1
        for start in range(0, max(len(text) - self.guarantee + 1, 1), _CHUNK_SIZE):
            chunk_hashes = rolling_hashes(
                text[start : start + _CHUNK_SIZE + self.guarantee - 1], self.gram
            )
            selected = _rightmost_minima(
                chunk_hashes, min(self.window, len(chunk_hashes))
            )
            selected = (
                selected[1:] if start + selected[0] == last_position else selected
            )
            last_position = start + selected[-1] if len(selected) else last_position
            positions.append(start + selected)
            hashes.append(chunk_hashes[selected])
        return np.concatenate(positions), np.concatenate(hashes)

    def _fingerprints(self, texts: pa.Array) -> pa.Array:
        positions, hashes = zip(*map(self.select, texts.to_pylist()))
        pairs = pa.StructArray.from_arrays(
            [np.concatenate(positions).astype(np.int32), np.concatenate(hashes)],
            ["position", "hash"],
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets([len(h) for h in hashes]), pairs
        )


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hash sets, or 1 if both are empty."""
    intersection_size = size(array_intersect(left["hash"], right["hash"]))
    union_size = size(array_union(left["hash"], right["hash"]))
    return coalesce(try_divide(intersection_size, union_size), lit(1.0))


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as comma-separated ``position:hash`` pairs with hexadecimal hashes."""
    pairs = transform(
        fingerprint, lambda pair: concat_ws(":", pair.position, F.hex(pair.hash))
    )
    return array_join(pairs, ",")


def shared_positions(left: Column, right: Column) -> Column:
    """Return the positions in ``left`` whose hash also occurs in ``right``, in ascending order.

    Returns null if either fingerprint is null. Matching is sort-based to avoid quadratic time on
    long texts.
    """

    def find_matches(pairs: pa.StructArray) -> pa.Array:
        rows = zip(*(field.to_numpy(zero_copy_only=False) for field in pairs.flatten()))
        matches = [
            (
                None
                if left_hashes is None or right_hashes is None
                else positions[np.isin(left_hashes, right_hashes)]
            )
            for positions, left_hashes, right_hashes in rows
        ]
        return pa.array(matches, pa.list_(pa.int32()))

    hash_cols = left["hash"].alias("own"), right["hash"].alias("other")
    return map_column(
        struct(left["position"].alias("positions"), *hash_cols),
        find_matches,
        "array<int>",
    )


def rolling_hashes(text: str, gram: int) -> np.ndarray:
    """Compute a polynomial hash of every n-gram of ``gram`` code points using prefix sums."""
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    gram = min(gram, len(code_points))
    powers, inverse_powers = _multiplier_powers(max(len(code_points), 2 * _CHUNK_SIZE))
    prefix_sums = np.zeros(len(code_points) + 1, np.uint64)
    np.cumsum((code_points + 1) * powers[: len(code_points)], out=prefix_sums[1:])
    hashes = prefix_sums[gram:] - prefix_sums[:-gram]
    hashes *= inverse_powers[: len(hashes)]
    hashes ^= hashes >> np.uint64(32)
    hashes *= HASH_MULTIPLIER
    return hashes.view(np.int64)


@cache
def _multiplier_powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the multiplier's powers for exponents 1, 2, ... and 0, -1, ..., modulo 2 ** 64."""
    inverse = np.uint64(pow(int(HASH_MULTIPLIER), -1, 1 << 64))
    return (
        np.full(count, HASH_MULTIPLIER).cumprod(),
        np.full(count, inverse).cumprod() * HASH_MULTIPLIER,
    )


def _rightmost_minima(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the distinct indices of each window's rightmost minimum, using window doubling."""
    minima = hashes
    offsets = np.zeros(len(hashes), np.int16)
    width = 1
    while width < window:
        step = min(width, window - width)
        is_right_min = minima[step:] <= minima[:-step]
        offsets = np.maximum(offsets[:-step], (offsets[step:] + step) * is_right_min)
        minima = np.minimum(minima[step:], minima[:-step])
        width += step
    is_selected = np.zeros(len(hashes), bool)
    is_selected[np.arange(len(offsets)) + offsets] = True
    return is_selected.nonzero()[0]
