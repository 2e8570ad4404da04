"""A NumPy implementation of a convolutional text classifier (Kim, 2014) over hashed words.

Filters of several widths are convolved with the word embeddings, followed by global max pooling
and a logistic output layer.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from panelcast.llm.learning import Adam, sigmoid
from panelcast.llm.words import sorted_distinct

# Large enough that hash collisions between neutral and predictive words are rare.
N_BUCKETS = (1 << 31) - 1

_WINDOW_BATCH_SIZE = 4096

# Parameters for the initial word evidence estimate: the noisy-OR leak (baseline probability of
# label 1) and the pseudo-count of negative texts added for each word.
_NOISY_OR_LEAK = 0.01
_EVIDENCE_SMOOTHING = 2
_EVIDENCE_ITERATIONS = 30


@dataclass(frozen=True)
class CnnSettings:
    """Network architecture and training hyperparameters."""

    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    n_dimensions: int = 8
    max_embeddings: int = 50_000
    n_steps: int = 250
    batch_size: int = 32
    learning_rate: float = 0.01
    embedding_rate: float = 0.05
    label_noise: float = 0.03
    seed: int = 42


@dataclass(frozen=True)
class TextCnn:
    """Model weights, with embeddings only for the hash buckets in the sorted ``buckets`` array.

    Out-of-vocabulary buckets map to embedding row 0, which is all zeros. Filters are zero-padded
    to the maximum filter width.
    """

    buckets: np.ndarray
    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def rows_of(self, buckets: np.ndarray) -> np.ndarray:
        """Return the embedding row index of each hashed word."""
        indices = np.searchsorted(self.buckets, buckets, side="right")
        return indices * (np.append(-1, self.buckets)[indices] == buckets)

    def score(self, rows: np.ndarray) -> float:
        """Return the probability of label 1 for a text given as embedding row indices."""
        return float(
            sigmoid(self.pool(rows)[0] @ self.output + np.float64(self.output_bias[0]))
        )

    def pool(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's max-pooled ReLU activation and its argmax window's row indices."""
        n_filters = len(self.filters)
        width = self.filters.shape[1] // self.embeddings.shape[1]
        padded = np.concatenate([rows, np.zeros(width, rows.dtype)])
        offsets = np.arange(width)
        maxima = np.full(n_filters, -np.inf, np.float32)
        starts = np.zeros(n_filters, np.int64)
        for batch_start in range(0, len(rows) + 1, _WINDOW_BATCH_SIZE):
            count = min(_WINDOW_BATCH_SIZE, len(rows) + 1 - batch_start)
            vectors = self.embeddings.take(
                padded[batch_start : batch_start + count + width - 1], axis=0
            )
            activations = (
                self.filters @ np.hstack([vectors[i : i + count] for i in offsets]).T
            )
            max_indices = activations.argmax(axis=1)
            batch_maxima = activations[np.arange(n_filters), max_indices]
            starts = np.where(batch_maxima > maxima, batch_start + max_indices, starts)
            maxima = np.maximum(batch_maxima, maxima)
        return (
            np.maximum(maxima + self.filter_bias, 0),
            padded[starts[:, None] + offsets],
        )


def fit_cnn(
    texts: Sequence[np.ndarray], labels: np.ndarray, settings: CnnSettings
) -> TextCnn:
    """Train the classifier on texts given as arrays of hash buckets. Requires both classes."""
    rng = np.random.default_rng(settings.seed)
    model = _init_cnn(texts, labels, settings, rng)
    filter_mask = model.filters != 0
    dense_params = ("filters", "filter_bias", "output", "output_bias")
    optimizer = Adam(
        {name: getattr(model, name) for name in dense_params}, settings.learning_rate
    )
    rows = [model.rows_of(text).astype(np.int32) for text in texts]
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    for _ in range(settings.n_steps):
        batch = np.concatenate(
            [rng.choice(idx, settings.batch_size // 2) for idx in class_indices]
        )
        pooled, windows = map(np.stack, zip(*(model.pool(rows[i]) for i in batch)))
        probs = sigmoid(pooled @ model.output + model.output_bias)
        # Soften positive labels that the text does not support, to allow for label noise.
        soft_labels = (
            labels[batch] * probs / (probs + settings.label_noise * (1 - probs))
        )
        logit_grads = (probs - soft_labels) / len(batch)
        conv_grads = logit_grads[:, None] * model.output * (pooled > 0)
        inputs = model.embeddings[windows].reshape(len(batch), *model.filters.shape)
        word_grads = (conv_grads[:, :, None] * model.filters).reshape(windows.size, -1)

        # Use plain SGD for the embeddings so that a rare word cannot overfit to a single text.
        np.subtract.at(
            model.embeddings, windows.ravel(), settings.embedding_rate * word_grads
        )
        model.embeddings[0] = 0
        optimizer.step(
            "filters", np.einsum("bf,bfi->fi", conv_grads, inputs) * filter_mask
        )
        optimizer.step("filter_bias", conv_grads.sum(axis=0))
        optimizer.step("output", logit_grads @ pooled)
        optimizer.step("output_bias", logit_grads.sum(keepdims=True))
    return model


def _init_cnn(
    texts: Sequence[np.ndarray],
    labels: np.ndarray,
    settings: CnnSettings,
    rng: np.random.Generator,
) -> TextCnn:
    """Initialize the model, seeding one embedding dimension with each word's evidence score.

    The narrowest filters are initialized to read that dimension. Max pooling propagates gradients
    to only a few words, so a purely random initialization is slow to find the predictive ones.
    """
    buckets, evidence = _estimate_word_evidence(texts, labels, settings.max_embeddings)
    embeddings = rng.normal(0, 0.05, (len(buckets) + 1, settings.n_dimensions))
    embeddings[1:, 0], embeddings[0] = 2 * evidence, 0
    widths = np.repeat(settings.widths, settings.filters_per_width)
    is_narrowest = widths == widths.min()
    filters = rng.normal(0, 0.1, (len(widths), widths.max(), settings.n_dimensions))
    filters[is_narrowest, :, 0] += 1
    filters[np.arange(widths.max()) >= widths[:, None]] = 0
    weights = (
        embeddings,
        filters.reshape(len(widths), -1),
        np.where(is_narrowest, -rng.uniform(0, 1, len(widths)), 0.1),
        np.where(is_narrowest, 8 / is_narrowest.sum(), rng.normal(0, 0.1, len(widths))),
        np.array([-3.0]),
    )
    return TextCnn(buckets, *(weight.astype(np.float32) for weight in weights))


def _estimate_word_evidence(
    texts: Sequence[np.ndarray], labels: np.ndarray, max_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets with the highest document frequency and an evidence score for each.

    The score is the word's smoothed positive rate, weighted by the credit it receives for positive
    labels in a noisy-OR model fitted by expectation maximisation. Words that only co-occur with a
    predictive word receive no credit.
    """
    word_sets = [sorted_distinct(text) for text in texts]
    buckets, doc_freq = np.unique(np.concatenate(word_sets), return_counts=True)
    frequent = np.sort(np.argsort(-doc_freq, kind="stable")[:max_buckets])
    frequent = frequent[doc_freq[frequent] > 1]

    positives = [
        np.searchsorted(buckets, word_set)
        for word_set, label in zip(word_sets, labels)
        if label
    ]
    word_idx = np.concatenate(positives)
    text_idx = np.repeat(np.arange(len(positives)), list(map(len, positives)))
    word_probs = np.zeros(len(buckets))
    word_probs[frequent] = _NOISY_OR_LEAK
    for _ in range(_EVIDENCE_ITERATIONS):
        p_negative = (1 - _NOISY_OR_LEAK) * np.exp(
            np.bincount(text_idx, np.log1p(-word_probs)[word_idx])
        )
        credit = word_probs * np.bincount(
            word_idx, (1 / (1 - p_negative))[text_idx], len(buckets)
        )
        word_probs = credit / (doc_freq + _EVIDENCE_SMOOTHING)
    positive_rate = np.bincount(word_idx, minlength=len(buckets)) / (
        doc_freq + _EVIDENCE_SMOOTHING
    )
    return buckets[frequent], (positive_rate * credit / (credit + 0.5))[frequent]
