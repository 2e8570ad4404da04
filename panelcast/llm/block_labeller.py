"""A bidirectional LSTM in NumPy that classifies a page's blocks as main content or boilerplate.

Each block's input concatenates the sum of its tag path embeddings, the mean of its hashed word
embeddings and a few layout features. The forward and backward directions together give every
prediction the whole page as context.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from panelcast.llm.html_blocks import Block
from panelcast.llm.learning import Adam, sigmoid
from panelcast.llm.words import (
    lengths_to_offsets,
    hash_terms,
    concat_ranges,
    split_words,
)

_PATH_BUCKETS, _PATH_SIZE = 1 << 15, 12
_WORD_BUCKETS, _WORD_SIZE = 1 << 12, 4
_LAYOUT_FEATURE_SIZE = 8
_HIDDEN_SIZE = 16
_LEARNING_RATE = 0.02


class EmbeddingBags(NamedTuple):
    """One non-empty bag of embedding indices per block, stored as flat indices and offsets."""

    rows: np.ndarray
    bounds: np.ndarray

    def take(self, block_ids: np.ndarray) -> EmbeddingBags:
        """Select the bags of the given blocks."""
        sizes = self.bounds[block_ids + 1] - self.bounds[block_ids]
        return EmbeddingBags(
            self.rows[concat_ranges(self.bounds[block_ids], sizes)],
            lengths_to_offsets(sizes),
        )

    def sums(self, table: np.ndarray) -> np.ndarray:
        """Look up each block's embeddings in ``table`` and sum them."""
        sums = [
            np.add.reduceat(column.take(self.rows), self.bounds[:-1])
            for column in table.T
        ]
        return np.stack(sums, axis=1)


class BlockFeatures(NamedTuple):
    """Per-block input features for a batch of pages, with each page's block offsets."""

    paths: EmbeddingBags
    words: EmbeddingBags
    shapes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, pages: Sequence[Sequence[Block]]) -> BlockFeatures:
        """Extract features from parsed pages, which must contain at least one block in total."""
        blocks = list(chain.from_iterable(pages))
        paths = [_path_embedding_indices(block.tag, block.path) for block in blocks]
        words = split_words(pa.array([block.text for block in blocks], pa.string()))
        return cls(
            EmbeddingBags(
                np.concatenate(paths), lengths_to_offsets([len(path) for path in paths])
            ),
            EmbeddingBags(
                hash_terms(words.distinct, _WORD_BUCKETS)[words.codes], words.bounds
            ),
            np.array(
                [row for page in pages for row in _layout_features(page)], np.float32
            ),
            lengths_to_offsets([len(page) for page in pages]),
        )

    def take(self, page_ids: np.ndarray) -> tuple[BlockFeatures, np.ndarray]:
        """Return the features of the given pages and the indices of their blocks."""
        sizes = self.bounds[page_ids + 1] - self.bounds[page_ids]
        block_ids = concat_ranges(self.bounds[page_ids], sizes)
        bags = (self.paths.take(block_ids), self.words.take(block_ids))
        return (
            BlockFeatures(*bags, self.shapes[block_ids], lengths_to_offsets(sizes)),
            block_ids,
        )

    def steps(self) -> Iterator[np.ndarray]:
        """Yield the block indices for each time step: forward in row 0, backward in row 1.

        Pages are sorted by descending length, so the active ones are always the leading columns.
        """
        order = np.argsort(-np.diff(self.bounds), kind="stable")
        starts = self.bounds[order]
        ends = self.bounds[order + 1]
        batch_sizes = np.searchsorted(starts - ends, -np.arange(ends[0] - starts[0]))
        for step, n_active in enumerate(batch_sizes):
            yield np.stack([starts[:n_active] + step, ends[:n_active] - 1 - step])


@dataclass(frozen=True)
class BlockLabeller:
    """Model parameters. The LSTM weights are stacked by direction."""

    paths: np.ndarray
    words: np.ndarray
    gates: np.ndarray
    gate_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(
        self, features: BlockFeatures, cache: list | None = None
    ) -> np.ndarray:
        """Return the probability that each block is main content.

        If ``cache`` is given, the activations needed for backpropagation are appended to it.
        """
        word_means = (
            features.words.sums(self.words) / np.diff(features.words.bounds)[:, None]
        )
        parts = [features.paths.sums(self.paths), word_means, features.shapes]
        inputs = np.hstack(parts, dtype=self.gates.dtype)
        logits = np.repeat(self.output_bias, len(inputs))
        hidden = cell = np.zeros(
            (2, len(features.bounds), _HIDDEN_SIZE), self.gates.dtype
        )
        for block_ids in features.steps():
            n_active = block_ids.shape[1]
            gate_inputs = np.concatenate([inputs[block_ids], hidden[:, :n_active]], 2)
            prev_cell = cell[:, :n_active]
            gates = sigmoid(gate_inputs @ self.gates + self.gate_bias)
            in_gate, forget_gate, out_gate, cell_gate = np.split(gates, 4, axis=2)
            cell = forget_gate * prev_cell + in_gate * (2 * cell_gate - 1)
            hidden = out_gate * np.tanh(cell)
            for direction_ids, direction_logits in zip(block_ids, hidden @ self.output):
                logits[direction_ids] += direction_logits[:, 0]
            if cache is not None:
                cache.append((block_ids, gate_inputs, gates, prev_cell, cell, hidden))
        return sigmoid(logits)

    def gradients(
        self, features: BlockFeatures, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute gradients of the mean log loss. Embedding gradients have one row per lookup."""
        cache: list[tuple[np.ndarray, ...]] = []
        d_logits = (self.probabilities(features, cache) - labels) / len(labels)
        n_inputs = self.gates.shape[1] - _HIDDEN_SIZE
        grads = {
            name: np.zeros_like(vars(self)[name])
            for name in ("gates", "gate_bias", "output")
        }
        d_inputs = np.zeros((len(labels), n_inputs), self.gates.dtype)
        dh_next, dc_next = np.zeros(
            (2, 2, len(features.bounds), _HIDDEN_SIZE), self.gates.dtype
        )
        for block_ids, gate_inputs, gates, prev_cell, cell, hidden in reversed(cache):
            n_active = block_ids.shape[1]
            d_step_logits = d_logits[block_ids][:, :, None]
            tanh_cell = np.tanh(cell)
            in_gate, forget_gate, out_gate, cell_gate = np.split(gates, 4, axis=2)
            dh = dh_next[:, :n_active] + d_step_logits * self.output.swapaxes(1, 2)
            dc = dc_next[:, :n_active] + dh * out_gate * (1 - tanh_cell**2)
            d_gates = (
                dc * (2 * cell_gate - 1),
                dc * prev_cell,
                dh * tanh_cell,
                2 * dc * in_gate,
            )
            d_gate_logits = np.concatenate(d_gates, axis=2) * gates * (1 - gates)
            d_gate_inputs = d_gate_logits @ self.gates.swapaxes(1, 2)
            grads["output"] += hidden.swapaxes(1, 2) @ d_step_logits
            grads["gates"] += gate_inputs.swapaxes(1, 2) @ d_gate_logits
            grads["gate_bias"] += d_gate_logits.sum(axis=1, keepdims=True)
            dh_next[:, :n_active], dc_next[:, :n_active] = (
                d_gate_inputs[:, :, n_inputs:],
                dc * forget_gate,
            )
            for direction_ids, gradient in zip(block_ids, d_gate_inputs):
                d_inputs[direction_ids] += gradient[:, :n_inputs]

        d_paths, d_words, _ = np.split(
            d_inputs, [_PATH_SIZE, _PATH_SIZE + _WORD_SIZE], axis=1
        )
        n_words = np.diff(features.words.bounds)
        return grads | {
            "output_bias": d_logits.sum(keepdims=True),
            "paths": np.repeat(d_paths, np.diff(features.paths.bounds), axis=0),
            "words": np.repeat(d_words / n_words[:, None], n_words, axis=0),
        }


def init_labeller(rng: np.random.Generator, dtype: type = np.float32) -> BlockLabeller:
    """Initialize a model. Embeddings start at zero so tokens unseen in training have no effect."""
    fan_in = _PATH_SIZE + _WORD_SIZE + _LAYOUT_FEATURE_SIZE + _HIDDEN_SIZE
    weights = (
        np.zeros((_PATH_BUCKETS, _PATH_SIZE)),
        np.zeros((_WORD_BUCKETS, _WORD_SIZE)),
        rng.normal(0, fan_in**-0.5, (2, fan_in, 4 * _HIDDEN_SIZE)),
        np.zeros((2, 1, 4 * _HIDDEN_SIZE)),
        rng.normal(0, _HIDDEN_SIZE**-0.5, (2, _HIDDEN_SIZE, 1)),
        np.zeros(1),
    )
    return BlockLabeller(*(weight.astype(dtype) for weight in weights))


def fit_labeller(
    features: BlockFeatures,
    labels: np.ndarray,
    n_steps: int = 500,
    batch_size: int = 24,
    seed: int = 42,
) -> BlockLabeller:
    """Train on per-block labels, using backpropagation through time over whole pages."""
    rng = np.random.default_rng(seed)
    model = init_labeller(rng)
    # Most words are rare, so their embeddings would overfit single blocks at the full learning rate.
    optimizer = Adam(vars(model), _LEARNING_RATE)
    word_optimizer = Adam({"words": model.words}, _LEARNING_RATE / 10)
    # Bucket pages by length, since a batch takes as many time steps as its longest page has blocks.
    page_lengths = np.diff(features.bounds)
    length_order = np.argsort(page_lengths * rng.uniform(1, 2, len(page_lengths)))
    batches = np.array_split(length_order, max(len(page_lengths) // batch_size, 1))
    for step in range(n_steps):
        batch, block_ids = features.take(batches[rng.integers(len(batches))])
        gradients = model.gradients(batch, labels[block_ids])
        optimizer.rate = _LEARNING_RATE * min(1, 2 - 2 * step / n_steps)
        optimizer.step_rows("paths", batch.paths.rows, gradients.pop("paths"))
        word_optimizer.step_rows("words", batch.words.rows, gradients.pop("words"))
        for name, gradient in gradients.items():
            optimizer.step(name, gradient)
    return model


@lru_cache(maxsize=4096)
def _path_embedding_indices(tag: str, path: frozenset[str]) -> np.ndarray:
    tokens = [f"leaf {tag}", *sorted(path)]
    return np.array(
        [zlib.crc32(token.encode()) % _PATH_BUCKETS for token in tokens], np.int32
    )


def _layout_features(page: Sequence[Block]) -> Iterator[tuple[float, ...]]:
    for prev, block in zip([None, *page], page):
        steps_down = block.depth - (prev.depth - block.steps_up if prev else 1)
        yield (
            min(len(block.text).bit_length(), 9) / 4,
            block.link_chars / len(block.text),
            block.text[-1] in ".!?",
            min(block.steps_up, 4) / 2,
            min(steps_down, 4) / 2,
            block.steps_up <= 1 and steps_down <= 1,
            prev is not None and prev.path - {prev.tag} == block.path - {block.tag},
            prev is None,
        )
