"""Arithmetic coding of token ids under an adaptive mixture of order-0, -1 and -2 predictions.

Order 0 is the histogram of the block so far. Orders 1 and 2 each predict the id that last followed
the previous one or two ids. An id's probability is the weighted sum of all three, and after every
id the weights move towards each order's contribution to that sum.

Every block starts from a fresh model and carries a checksum, so it can be decoded and verified
independently. A block is split into lanes, each with its own coder, which advance in lockstep and
share the block's model. Each NumPy operation thus codes one id in every lane of many blocks.

A serialized block consists of a header, zlib-compressed metadata (lane sizes and distinct ids),
the coded digits, and a CRC-32 of all preceding bytes.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np

from panelcast.llm.words import lengths_to_offsets, concat_ranges, sorted_distinct

MAX_BLOCK_IDS = 1 << 14

# Number of ids, CRC-32 of the ids, and size of the compressed metadata in bytes.
_HEADER = struct.Struct("<III")
_N_LANES = 32

# Probabilities are scaled by _TOTAL_FREQUENCY. A coder's range is between one and two digits wide.
_PRECISION_BITS = 20
_TOTAL_FREQUENCY = 1 << _PRECISION_BITS
_DIGIT_BITS = 24
_DIGIT_BASE = 1 << _DIGIT_BITS

_PAIR_SLOTS = 1 << 12
_WEIGHT_SETS = 32
_MIN_WEIGHT = _TOTAL_FREQUENCY >> 9
_DISTRIBUTABLE_WEIGHT = _TOTAL_FREQUENCY - (_TOTAL_FREQUENCY >> 5)
_ADAPTATION_SHIFT = 4

# The histogram's cumulative counts are refreshed each time the number of coded ids doubles.
_RECOUNT_STEPS = frozenset(1 << power for power in range(2, 9))


class CorruptBlockError(ValueError):
    """Raised when stored token ids do not match their checksum."""


class _ContextMixingModel:
    """Adaptive models for a batch of blocks. A block's symbols are the ranks of its distinct ids.

    Arrays with two rows hold order 1 and order 2. Each context stores its last successor and, in
    the lowest two bits, that prediction's hit streak. The two streaks, and whether the orders
    agree, select the weight set.
    """

    def __init__(self, alphabets: Sequence[np.ndarray], symbols: np.ndarray) -> None:
        """``symbols`` has one row per step. A block's lanes are adjacent, as they share tables."""
        self.sizes = np.array([len(alphabet) for alphabet in alphabets])
        offsets = lengths_to_offsets(self.sizes)
        block_idx = np.repeat(np.arange(len(alphabets)), _N_LANES)
        self.symbols, self.n_counted = symbols, 0
        self.starts = offsets[:-1]
        self.first = offsets[block_idx]
        self.ranks = concat_ranges(np.zeros_like(self.sizes), self.sizes).astype(
            np.uint16
        )
        self.counts = np.ones(offsets[-1], np.int32)
        self.successors = np.zeros(
            offsets[-1] + len(alphabets) * _PAIR_SLOTS, np.uint16
        )
        self.first_pair = offsets[-1] + block_idx * _PAIR_SLOTS
        self.contexts = np.stack([self.first, self.first_pair])
        self.previous = np.zeros(len(block_idx), np.uint16)
        self.all_weights = np.full(
            (2, len(alphabets) * _WEIGHT_SETS), _TOTAL_FREQUENCY >> 4, np.int32
        )
        self.first_set = block_idx * _WEIGHT_SETS
        # There are few weights, so training them on every fourth lane is enough.
        self.teachers = slice(None, None, 4)
        self._recount(0)

    def predict(self, step: int) -> None:
        """Compute the distribution of the next symbol in every lane."""
        if step in _RECOUNT_STEPS:
            self._recount(step)
        context_states = self.successors.take(self.contexts)
        self.guesses, self.streaks = context_states >> 2, context_states & 3
        orders_agree = self.guesses[0] == self.guesses[1]
        self.weight_sets = self.first_set + (
            self.streaks[0] * 8 + self.streaks[1] * 2 + orders_agree
        )
        self.weights = self.all_weights.take(self.weight_sets, axis=1)
        order0_weight = _TOTAL_FREQUENCY - self.weights[0] - self.weights[1]
        self.per_count = (order0_weight / self.totals).astype(np.int32)

    def find(self, cum_freq: np.ndarray) -> np.ndarray:
        """Return the symbols whose intervals contain the given cumulative frequencies."""
        if self.symbol_at is None:
            self.symbol_at = np.repeat(self.ranks, self.counts)
        # Subtracting the weights of the two predicted symbols leaves the order-0 histogram.
        starts = (self.intervals.take(self.first + self.guesses) >> 16) * self.per_count
        swapped = self.guesses[1] < self.guesses[0]
        starts[0] += self.weights[1] * swapped
        starts[1] += self.weights[0] * ~swapped
        weight_below = np.minimum(np.maximum(cum_freq, starts) - starts, self.weights)
        slot = (cum_freq - weight_below[0] - weight_below[1]) / self.per_count
        return self.symbol_at.take(self.first_slot + slot.astype(np.int64))

    def accept(self, step: int) -> tuple[np.ndarray, np.ndarray]:
        """Update the model with this step's symbols and return their interval starts and sizes.

        When several lanes write to the same table entry, the last write wins.
        """
        symbol = self.symbols[step]
        train_lanes = self.teachers
        entry = self.first + symbol
        is_hit = self.guesses == symbol
        interval = self.intervals.take(entry)
        weight_below = self.weights * (self.guesses < symbol)
        hit_weight = self.weights * is_hit
        start = (interval >> 16) * self.per_count + weight_below[0] + weight_below[1]
        size = (interval & 0xFFFF) * self.per_count + hit_weight[0] + hit_weight[1]

        targets = (
            hit_weight[:, train_lanes] / size[train_lanes] * _DISTRIBUTABLE_WEIGHT
        ).astype(np.int32)
        for weight_table, current, target in zip(
            self.all_weights, self.weights[:, train_lanes], targets
        ):
            delta = (target + _MIN_WEIGHT - current) >> _ADAPTATION_SHIFT
            weight_table[self.weight_sets[train_lanes]] = current + delta
        capped_streaks = self.streaks - (self.streaks == 3)
        self.successors[self.contexts.ravel()] = (
            capped_streaks * is_hit + (symbol * 4 + 1)
        ).ravel()
        self.contexts[0] = entry
        self.contexts[1] = self.first_pair + (
            self.previous * 2531 + symbol & _PAIR_SLOTS - 1
        )
        self.previous = symbol
        return start, size

    def _recount(self, step: int) -> None:
        entries = (self.first + self.symbols[self.n_counted : step]).ravel()
        self.counts += np.bincount(entries, minlength=len(self.counts))
        self.n_counted, self.symbol_at = step, None
        cum_counts = np.cumsum(self.counts, dtype=np.int32) - self.counts
        block_cum_counts = cum_counts - np.repeat(cum_counts[self.starts], self.sizes)
        self.intervals = block_cum_counts << 16 | self.counts
        self.first_slot = cum_counts[self.first].astype(np.int64)
        # For values this small, float64 division is exact and much faster than integer division.
        self.totals = np.repeat(self.sizes + step * _N_LANES, _N_LANES).astype(
            np.float64
        )


class _EncodedBlock(NamedTuple):
    n_ids: int
    checksum: int
    lane_sizes: np.ndarray
    alphabet: np.ndarray
    digits: bytes


def encode_blocks(blocks: Sequence[np.ndarray]) -> list[bytes]:
    """Encode blocks of 1 to ``MAX_BLOCK_IDS`` ids, each independently of the others."""
    if not all(0 < len(block) <= MAX_BLOCK_IDS for block in blocks):
        raise ValueError(f"a block holds 1 to {MAX_BLOCK_IDS} ids")
    return [
        _serialize_block(encoded)
        for _, batch in groupby(blocks, len)
        for encoded in _encode(list(batch))
    ]


def decode_blocks(blocks: Sequence[bytes]) -> list[np.ndarray]:
    """Decode each block into its ids. Raises ``CorruptBlockError`` if any block is corrupt."""
    by_length = groupby(map(_deserialize_block, blocks), lambda encoded: encoded.n_ids)
    return [ids for _, batch in by_length for ids in _decode_batch(list(batch))]


def _encode(blocks: list[np.ndarray]) -> Iterator[_EncodedBlock]:
    n_ids = len(blocks[0])
    alphabets = [sorted_distinct(block) for block in blocks]
    n_steps = -(-n_ids // _N_LANES)
    n_lanes = len(blocks) * _N_LANES
    id_to_rank = np.empty(max(alphabet[-1] for alphabet in alphabets) + 1, np.uint16)
    symbols = np.zeros((len(blocks), _N_LANES * n_steps), np.uint16)
    for row, block, alphabet in zip(symbols, blocks, alphabets):
        id_to_rank[alphabet] = np.arange(len(alphabet))
        row[:n_ids] = id_to_rank.take(block)
    model = _ContextMixingModel(alphabets, symbols.reshape(n_lanes, n_steps).T.copy())

    digits, lane_starts = np.empty(n_lanes * (n_steps + 2), np.int32), np.arange(
        n_lanes
    ) * (n_steps + 2)
    cursors = lane_starts.copy()
    low = np.zeros(n_lanes, np.int64)
    width = np.full(n_lanes, _DIGIT_BASE**2)
    for step in range(n_steps):
        model.predict(step)
        start, size = model.accept(step)
        unit = width >> _PRECISION_BITS
        low += unit * start
        width = unit * size
        renorm_lanes = (width < _DIGIT_BASE).nonzero()[0]
        renorm_low = low[renorm_lanes]
        write_pos = cursors[renorm_lanes]
        digits[write_pos], cursors[renorm_lanes] = (
            renorm_low >> _DIGIT_BITS,
            write_pos + 1,
        )
        low[renorm_lanes] = (renorm_low & _DIGIT_BASE - 1) << _DIGIT_BITS
        width[renorm_lanes] <<= _DIGIT_BITS
    digits[cursors], digits[cursors + 1] = low >> _DIGIT_BITS, low & _DIGIT_BASE - 1

    lane_starts, sizes = (
        arr.reshape(-1, _N_LANES) for arr in (lane_starts, cursors + 2 - lane_starts)
    )
    digits = digits[concat_ranges(lane_starts.ravel(), sizes.ravel())]
    while len(carry_pos := np.flatnonzero(digits >= _DIGIT_BASE)):
        digits[carry_pos] -= _DIGIT_BASE
        digits[carry_pos - 1] += 1
    digits_by_block = np.split(digits, np.cumsum(sizes.sum(axis=1))[:-1])
    for block, lane_sizes, alphabet, block_digits in zip(
        blocks, sizes, alphabets, digits_by_block
    ):
        yield _EncodedBlock(
            n_ids,
            _checksum(block),
            lane_sizes,
            alphabet,
            _to_byte_planes(block_digits, 3),
        )


def _decode_batch(blocks: list[_EncodedBlock]) -> Iterator[np.ndarray]:
    n_steps = -(-blocks[0].n_ids // _N_LANES)
    n_lanes = len(blocks) * _N_LANES
    model = _ContextMixingModel(
        [block.alphabet for block in blocks], np.zeros((n_steps, n_lanes), np.uint16)
    )
    digits = np.concatenate([_from_byte_planes(block.digits, 3) for block in blocks])
    cursors = lengths_to_offsets([block.lane_sizes for block in blocks])[:-1] + 2
    offset = digits[cursors - 2].astype(np.int64) << _DIGIT_BITS | digits[cursors - 1]
    width = np.full(n_lanes, _DIGIT_BASE**2)
    for step in range(n_steps):
        model.predict(step)
        unit = width >> _PRECISION_BITS
        model.symbols[step] = model.find((offset / unit).astype(np.int32))
        start, size = model.accept(step)
        offset -= unit * start
        width = unit * size
        renorm_lanes = (width < _DIGIT_BASE).nonzero()[0]
        read_pos = cursors[renorm_lanes]
        offset[renorm_lanes], cursors[renorm_lanes] = (
            offset[renorm_lanes] << _DIGIT_BITS | digits[read_pos],
            read_pos + 1,
        )
        width[renorm_lanes] <<= _DIGIT_BITS

    symbols_by_block = model.symbols.T.reshape(len(blocks), -1)
    for block, symbols in zip(blocks, symbols_by_block):
        ids = block.alphabet.take(symbols[: block.n_ids])
        if _checksum(ids) != block.checksum:
            raise CorruptBlockError("a block of token ids does not match its checksum")
        yield ids


def _checksum(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4"))


def _to_byte_planes(values: np.ndarray, n_bytes: int) -> bytes:
    """Serialize values as byte planes: all least significant bytes, then the next, and so on."""
    return b"".join(
        (values >> 8 * plane).astype(np.uint8).tobytes() for plane in range(n_bytes)
    )


def _from_byte_planes(planes: bytes, n_bytes: int) -> np.ndarray:
    rows = np.frombuffer(planes, np.uint8).reshape(n_bytes, -1).astype(np.uint32)
    return sum(row << 8 * plane for plane, row in enumerate(rows))


def _serialize_block(block: _EncodedBlock) -> bytes:
    metadata = np.concatenate(
        [block.lane_sizes, block.alphabet[:1], np.diff(block.alphabet)]
    )
    compressed = zlib.compress(_to_byte_planes(metadata, 4), 1)
    payload = (
        _HEADER.pack(block.n_ids, block.checksum, len(compressed))
        + compressed
        + block.digits
    )
    return payload + zlib.crc32(payload).to_bytes(4, "little")


def _deserialize_block(block: bytes) -> _EncodedBlock:
    if zlib.crc32(block[:-4]).to_bytes(4, "little") != block[-4:]:
        raise CorruptBlockError("the bytes of a block do not match their checksum")
    n_ids, checksum, compressed_size = _HEADER.unpack_from(block)
    compressed = block[_HEADER.size :][:compressed_size]
    digits = block[_HEADER.size + compressed_size : -4]
    metadata = _from_byte_planes(zlib.decompress(compressed), 4)
    return _EncodedBlock(
        n_ids,
        checksum,
        metadata[:_N_LANES],
        metadata[_N_LANES:].cumsum(dtype="<u4"),
        digits,
    )
