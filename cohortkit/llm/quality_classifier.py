"""Document quality classifier: a byte-level convolutional network that needs no tokenizer.

Each text is split into overlapping chunks. The bytes of a chunk are embedded, convolved with
learned filters, max-pooled and encoded by a hidden layer. The chunk encodings are then mean- and
max-pooled to produce one probability per text.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from cohortkit.llm.learning import (
    Adam,
    TextClassifier,
    TrainingBudget,
    Weights,
    iter_balanced_batches,
    sample_labelled_texts,
    random_weights,
    sigmoid,
)
from cohortkit.llm.ragged import (
    covering_windows,
    flatten,
    lengths_to_offsets,
    lengths_to_row_indices,
)

CHUNK_BYTES = 256
CHUNK_STRIDE = 240

_WIDTH = 5
_EMBEDDING = 6
_FILTERS = 24
_HIDDEN = 16
_PADDING, _ECHO, _SYMBOLS = 256, 257, 258
_REPEAT_LOOKBACK_BYTES = 24
_CHUNK_BATCH_SIZE = 32
_LEARNING_RATE = 0.01


class QualityClassifier(TextClassifier):
    def logits(self, texts: pa.Array) -> np.ndarray:
        return forward(self.weights, texts)[0]


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    budget: TrainingBudget = TrainingBudget(),
) -> QualityClassifier:
    """Train the network on a bounded sample of the documents that match `labels` on `doc_id`.

    Both classes are weighted equally. With only one class, the model always predicts that class;
    with no usable labels, it classifies every text as good. Blank texts always score 0.
    """
    return fit(*sample_labelled_texts(docs, labels, label_col, budget), budget)


def fit(
    texts: pa.Array, targets: np.ndarray, budget: TrainingBudget
) -> QualityClassifier:
    if len(set(targets)) < 2:
        return QualityClassifier.constant(min(targets, default=1))
    rng = np.random.default_rng(budget.seed)
    weights = init_weights(rng)
    optimizer = Adam(weights)
    for batch_indices, lr_scale in iter_balanced_batches(targets, budget, rng):
        logits, backward = forward(weights, texts.take(batch_indices), training=True)
        grad_logits = (sigmoid(logits) - targets[batch_indices]) / len(batch_indices)
        optimizer.step(backward(grad_logits), _LEARNING_RATE * lr_scale)
    return QualityClassifier(weights)


def init_weights(rng: np.random.Generator) -> Weights:
    fan_in = _WIDTH * _EMBEDDING
    return {
        "embedding": random_weights(rng, 0.1, _SYMBOLS, _EMBEDDING),
        "filters": random_weights(rng, fan_in**-0.5, fan_in, _FILTERS),
        "hidden": random_weights(rng, _FILTERS**-0.5, _FILTERS, _HIDDEN),
        "hidden_bias": np.zeros(_HIDDEN, np.float32),
        "output": random_weights(rng, 0.1, 2 * _HIDDEN),
        "output_bias": np.zeros(1, np.float32),
    }


def forward(
    weights: Weights, texts: pa.Array, training: bool = False
) -> tuple[np.ndarray, Callable[[np.ndarray], Weights]]:
    """Return one logit per text and a backward function.

    The backward function maps logit gradients to weight gradients. It is valid only when training.
    """
    counts, chunks = _split_into_chunks(texts)
    pooled, argmax = _max_pool_filters(weights, chunks, training)
    hidden = np.tanh(pooled @ weights["hidden"] + weights["hidden_bias"])
    offsets = lengths_to_offsets(counts)[:-1]
    inv_counts = (1 / counts[:, None]).astype(hidden.dtype)
    hidden_max = np.maximum.reduceat(hidden, offsets)
    features = np.hstack([np.add.reduceat(hidden, offsets) * inv_counts, hidden_max])

    def backward(grad_logits: np.ndarray) -> Weights:
        text_idx = lengths_to_row_indices(counts)
        grad_mean, grad_max = np.hsplit(grad_logits[:, None] * weights["output"], 2)
        is_max = (hidden == hidden_max[text_idx]).astype(hidden.dtype)
        grad_max = grad_max / np.add.reduceat(is_max, offsets)
        grad_hidden = (
            (grad_mean * inv_counts)[text_idx] + grad_max[text_idx] * is_max
        ) * (1 - hidden**2)
        grad_pooled = grad_hidden @ weights["hidden"].T

        # Gradients flow only through each filter's argmax window: sum by filter, offset and byte.
        argmax_bytes = chunks[
            np.arange(len(chunks))[:, None, None], argmax[..., None] + range(_WIDTH)
        ]
        bins = (
            np.arange(_FILTERS * _WIDTH).reshape(_FILTERS, _WIDTH) * _SYMBOLS
            + argmax_bytes
        )
        shape = _FILTERS, _WIDTH, _SYMBOLS
        grad_sums = np.bincount(
            bins.ravel(), grad_pooled.repeat(_WIDTH), np.prod(shape)
        ).reshape(shape)
        filters = weights["filters"].reshape(_WIDTH, _EMBEDDING, _FILTERS)
        return {
            "embedding": np.einsum("fwb,wef->be", grad_sums, filters),
            "filters": (grad_sums @ weights["embedding"]).reshape(_FILTERS, -1).T,
            "hidden": pooled.T @ grad_hidden,
            "hidden_bias": grad_hidden.sum(axis=0),
            "output": grad_logits @ features,
            "output_bias": grad_logits.sum(keepdims=True),
        }

    return features @ weights["output"] + weights["output_bias"], backward


def _split_into_chunks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the chunk count per text and the chunks' bytes, padding texts shorter than a chunk."""
    text_bytes, offsets = flatten(texts)
    lengths = np.diff(offsets)
    counts, chunk_starts = covering_windows(lengths, CHUNK_BYTES, CHUNK_STRIDE)
    windows = sliding_window_view(np.pad(text_bytes, (0, CHUNK_BYTES)), CHUNK_BYTES)
    chunks = windows[np.repeat(offsets[:-1], counts) + chunk_starts].astype(np.uint16)
    chunks[np.arange(CHUNK_BYTES) >= np.repeat(lengths, counts)[:, None]] = _PADDING
    for start in range(0, len(chunks), _CHUNK_BATCH_SIZE):
        _mark_repeats(chunks[start : start + _CHUNK_BATCH_SIZE])
    return counts, chunks


def _mark_repeats(chunks: np.ndarray) -> None:
    """Replace each byte that starts a recently seen 8-byte n-gram with `_ECHO`, in place.

    Filters are narrower than a word, so they could not otherwise detect repetitive text.
    """
    ngrams = (
        sliding_window_view(chunks.astype(np.uint8), 8, axis=1)
        .view(np.uint64)[..., 0]
        .T.copy()
    )
    is_repeat = np.zeros(chunks.T.shape, bool)
    for distance in range(1, _REPEAT_LOOKBACK_BYTES + 1):
        is_repeat[distance : len(ngrams)] |= ngrams[distance:] == ngrams[:-distance]
    chunks[is_repeat.T & (chunks != _PADDING)] = _ECHO


def _max_pool_filters(
    weights: Weights, chunks: np.ndarray, training: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return each filter's maximum activation per chunk and, when training, its position."""
    pooled = np.empty((len(chunks), _FILTERS), weights["filters"].dtype)
    argmax = np.zeros(pooled.shape, np.int16)
    for start in range(0, len(chunks), _CHUNK_BATCH_SIZE):
        batch = slice(start, start + _CHUNK_BATCH_SIZE)
        embedded = (
            weights["embedding"]
            .take(chunks[batch], axis=0)
            .reshape(len(chunks[batch]), -1)
        )
        patches = sliding_window_view(embedded, _WIDTH * _EMBEDDING, axis=1)[
            :, ::_EMBEDDING
        ]
        flat_patches = patches.swapaxes(0, 1).reshape(-1, _WIDTH * _EMBEDDING)
        activations = (flat_patches @ weights["filters"]).reshape(
            -1, len(embedded), _FILTERS
        )
        pooled[batch] = activations.max(axis=0)
        if training:
            argmax[batch] = activations.argmax(axis=0)
    return pooled, argmax
