"""Forward and backward passes of a small byte-level convolutional network that classifies whole documents.

    bytes -> overlapping chunks -> embedding -> convolution -> max pooling per chunk and filter
          -> hidden layer per chunk -> max and mean pooling over chunks -> probability

Max pooling over chunks detects a single bad passage, while mean pooling measures how much of the document is affected.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tallyline.llm.arrays import (
    get_bytes_and_offsets,
    lengths_to_offsets,
    concat_ranges,
)

CHUNK_BYTES, CHUNK_STRIDE = 128, 112
_FILTER_BYTES = 4
_EMBEDDING = 8
_FILTERS = 32
_HIDDEN = 16
_PADDING_ID = 256
_CHUNK_BATCH_SIZE = 32

Weights = dict[str, np.ndarray]


class Chunks(NamedTuple):
    """Byte chunks, one per row. Document i spans rows `offsets[i]:offsets[i + 1]` and has at least one chunk."""

    rows: np.ndarray
    offsets: np.ndarray


def chunk_texts(texts: pa.Array) -> Chunks:
    """Split texts into overlapping byte chunks. The last chunk is right-aligned, so only short texts are padded."""
    data, offsets = get_bytes_and_offsets(texts)
    lengths = np.diff(offsets)
    last_starts = np.maximum(lengths - CHUNK_BYTES, 0)
    counts = -(-last_starts // CHUNK_STRIDE) + 1
    starts = np.minimum(
        concat_ranges(offsets[:-1], counts, CHUNK_STRIDE),
        np.repeat(offsets[:-1] + last_starts, counts),
    )
    rows = sliding_window_view(np.pad(data, (0, CHUNK_BYTES)), CHUNK_BYTES)[
        starts
    ].astype(np.int16)
    rows[np.arange(CHUNK_BYTES) >= np.repeat(lengths, counts)[:, None]] = _PADDING_ID
    return Chunks(rows, lengths_to_offsets(counts))


def init_weights(seed: int) -> Weights:
    rng = np.random.default_rng(seed)
    weights = {
        "embedding": rng.normal(0, 0.5, (_PADDING_ID + 1, _EMBEDDING)),
        "filters": rng.normal(
            0,
            (_FILTER_BYTES * _EMBEDDING) ** -0.5,
            (_FILTER_BYTES * _EMBEDDING, _FILTERS),
        ),
        "filter_bias": np.full(_FILTERS, -1.0),
        "hidden": rng.normal(0, (2 / _FILTERS) ** 0.5, (_FILTERS, _HIDDEN)),
        "hidden_bias": np.full(_HIDDEN, 0.1),
        "output": rng.normal(0, (2 * _HIDDEN) ** -0.5, 2 * _HIDDEN),
        "output_bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def _convolve(weights: Weights, rows: np.ndarray) -> np.ndarray:
    """Embed and convolve a batch of chunks, returning activations with shape (chunk, filter, position)."""
    embedded = weights["embedding"].take(rows, axis=0).reshape(len(rows), -1)
    windows = np.ascontiguousarray(
        sliding_window_view(embedded, len(weights["filters"]), axis=1)[:, ::_EMBEDDING]
    )
    activations = weights["filters"].T @ windows.reshape(-1, windows.shape[2]).T
    return activations.reshape(_FILTERS, len(rows), -1).transpose(1, 0, 2)


def _conv_max_pool(weights: Weights, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the maximum activation and its position for each chunk and filter."""
    maxima = np.empty((len(rows), _FILTERS), weights["filters"].dtype)
    argmax = np.empty((len(rows), _FILTERS), np.uint8)
    for start in range(0, len(rows), _CHUNK_BATCH_SIZE):
        batch = slice(start, start + _CHUNK_BATCH_SIZE)
        activations = _convolve(weights, rows[batch])
        argmax[batch] = activations.transpose(1, 0, 2).argmax(axis=2).T
        maxima[batch] = np.take_along_axis(activations, argmax[batch, :, None], axis=2)[
            :, :, 0
        ]
    return maxima + weights["filter_bias"], argmax


def _forward_head(
    weights: Weights, features: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hidden activations per chunk, their max and mean per document, and each document's probability."""
    hidden = np.maximum(
        features.astype(float) @ weights["hidden"] + weights["hidden_bias"], 0
    )
    means = np.add.reduceat(hidden, offsets[:-1]) / np.diff(offsets)[:, None]
    pooled = np.hstack((np.maximum.reduceat(hidden, offsets[:-1]), means))
    return (
        hidden,
        pooled,
        0.5 + 0.5 * np.tanh((pooled @ weights["output"] + weights["output_bias"]) / 2),
    )


def predict_proba(weights: Weights, chunks: Chunks) -> np.ndarray:
    return _forward_head(
        weights, _conv_max_pool(weights, chunks.rows)[0], chunks.offsets
    )[2]


def compute_gradients(weights: Weights, chunks: Chunks, labels: np.ndarray) -> Weights:
    """Compute gradients of the mean log loss. Each filter backpropagates only through its argmax in each chunk."""
    features, argmax = _conv_max_pool(weights, chunks.rows)
    hidden, pooled, predicted = _forward_head(weights, features, chunks.offsets)
    counts = np.diff(chunks.offsets)
    doc_idx = np.repeat(np.arange(len(counts)), counts)

    grad_logits = (predicted - labels) / len(labels)
    is_max = hidden == pooled[doc_idx, :_HIDDEN]
    n_ties = np.add.reduceat(is_max, chunks.offsets[:-1], dtype=int)[doc_idx]
    local_grad = (
        is_max / n_ties * weights["output"][:_HIDDEN]
        + weights["output"][_HIDDEN:] / counts[doc_idx, None]
    )
    grad_hidden = grad_logits[doc_idx, None] * local_grad * (hidden > 0)
    grad_features = grad_hidden @ weights["hidden"].T

    # For each kernel position, accumulate the gradient by byte value and filter.
    grad_by_byte = np.empty((_FILTER_BYTES, _PADDING_ID + 1, _FILTERS))
    for pos in range(_FILTER_BYTES):
        bins = np.take_along_axis(
            chunks.rows, argmax + pos, axis=1
        ) * _FILTERS + np.arange(_FILTERS)
        grad_by_byte[pos] = np.bincount(
            bins.ravel(), grad_features.ravel(), grad_by_byte[pos].size
        ).reshape(-1, _FILTERS)
    filters = weights["filters"].reshape(_FILTER_BYTES, _EMBEDDING, _FILTERS)
    return {
        "embedding": (grad_by_byte @ filters.transpose(0, 2, 1)).sum(axis=0),
        "filters": (weights["embedding"].T @ grad_by_byte).reshape(-1, _FILTERS),
        "filter_bias": grad_features.sum(axis=0),
        "hidden": features.T @ grad_hidden,
        "hidden_bias": grad_hidden.sum(axis=0),
        "output": grad_logits @ pooled,
        "output_bias": grad_logits.sum(keepdims=True),
    }
