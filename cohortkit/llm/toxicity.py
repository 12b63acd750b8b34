"""Toxicity classification with a bidirectional RNN over word and character n-gram embeddings.

Each word embedding is concatenated with the sum of the word's character n-gram embeddings, which
capture inflected and misspelt forms. The network scores overlapping windows of a text and max-pools
the scores, so a short toxic passage in a long document is not diluted.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from cohortkit.llm import recurrent
from cohortkit.llm.frames import compute_text_slices
from cohortkit.llm.learning import (
    Adam,
    TextClassifier,
    TrainingBudget,
    Weights,
    iter_balanced_batches,
    sample_labelled_texts,
    sigmoid,
)
from cohortkit.llm.ragged import (
    covering_windows,
    expand_ranges,
    flatten,
    lengths_to_offsets,
    lengths_to_row_indices,
)
from cohortkit.llm.words import ALPHANUMERIC, Words, hash_ranges, fibonacci_hash

WINDOW_WORDS = 32
WINDOW_STRIDE = 24

_NGRAM_SIZES = (3, 5, 7)
_HASH_BITS = 19
_EMBEDDING, _HIDDEN = 4, 8
_EMBEDDING_TABLES = ("words", "characters")
_WINDOW_BATCH_SIZE = 1024
_LEARNING_RATE, _EMBEDDING_RATE = 0.02, 0.3
_PRIOR_COUNT = 4


class ToxicityClassifier(TextClassifier):
    def logits(self, texts: pa.Array) -> np.ndarray:
        batch = _Batch.of(texts)
        logits = batch.window_logits(self.weights, batch.embed(self.weights))
        return np.maximum.reduceat(logits, lengths_to_offsets(batch.counts)[:-1])


def train_toxicity_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    budget: TrainingBudget = TrainingBudget(),
) -> ToxicityClassifier:
    """Train the classifier on a bounded sample of `docs` joined to `labels` on `doc_id`.

    Classes are weighted equally. If only one class is present, the model always predicts it; with
    no usable labels, it always predicts non-toxic. Blank texts always score 0.
    """
    return fit(*sample_labelled_texts(docs, labels, label_col, budget), budget)


def fit(
    texts: pa.Array, targets: np.ndarray, budget: TrainingBudget
) -> ToxicityClassifier:
    """Fit the network. Labels are per text, so only each text's top-scoring window is trained on."""
    if len(set(targets)) < 2:
        return ToxicityClassifier.constant(max(targets, default=0))
    rng = np.random.default_rng(budget.seed)
    weights = recurrent.init_weights(rng, len(_EMBEDDING_TABLES) * _EMBEDDING, _HIDDEN)
    weights |= _init_embeddings(texts, targets)
    optimizer = Adam(weights)
    for rows, lr_scale in iter_balanced_batches(targets, budget, rng):
        batch = _Batch.of(texts.take(rows))
        embeddings = batch.embed(weights)
        order = np.lexsort(
            (
                -batch.window_logits(weights, embeddings),
                lengths_to_row_indices(batch.counts),
            )
        )
        top_windows = batch.windows[:, order[lengths_to_offsets(batch.counts)[:-1]]]
        logits, backward = _forward_windows(
            weights, embeddings, top_windows, training=True
        )
        gradients, input_gradients = backward(
            (sigmoid(logits) - targets[rows]) / len(rows)
        )
        optimizer.step(gradients, _LEARNING_RATE * lr_scale)
        batch.shift_embeddings(
            weights, top_windows, -_EMBEDDING_RATE * lr_scale * input_gradients
        )
    return ToxicityClassifier(weights)


@dataclass(frozen=True)
class _Batch:
    """Texts as windows of batch-local word ids, with the embedding table rows for each word."""

    counts: np.ndarray  # Number of windows per text
    windows: np.ndarray  # Word ids of shape (time steps, windows), padded with -1
    features: dict[
        str, tuple[np.ndarray, np.ndarray]
    ]  # Table -> (row indices, per-word offsets)

    @classmethod
    def of(cls, texts: pa.Array) -> "_Batch":
        words = Words(texts, ALPHANUMERIC)
        encoded = words.to_arrow().dictionary_encode()
        counts, window_starts = covering_windows(
            words.counts, WINDOW_WORDS, WINDOW_STRIDE
        )
        positions = (
            np.repeat(words.bounds[:-1], counts)
            + window_starts
            + np.arange(WINDOW_WORDS)[:, None]
        )
        positions[positions >= np.repeat(words.bounds[1:], counts)] = -1
        windows = np.append(encoded.indices.to_numpy(), np.int32(-1))[positions]

        content, offsets = flatten(encoded.dictionary)
        word_hashes = hash_ranges(content.tobytes(), offsets[:-1], offsets[1:])
        ngrams, ngram_offsets = _extract_char_ngrams(content, offsets)
        features = {
            "words": (_hash_to_embedding_indices(word_hashes), np.arange(len(offsets))),
            "characters": (_hash_to_embedding_indices(ngrams), ngram_offsets),
        }
        return cls(counts, windows, features)

    def embed(self, weights: Weights) -> np.ndarray:
        """Return one embedding per distinct word, followed by a zero vector for padding."""
        table_embeddings = [
            np.add.reduceat(weights[table].take(rows, axis=0), offsets[:-1])
            for table, (rows, offsets) in self.features.items()
        ]
        return np.pad(np.hstack(table_embeddings), ((0, 1), (0, 0)))

    def window_logits(self, weights: Weights, embeddings: np.ndarray) -> np.ndarray:
        chunks = np.array_split(
            self.windows, self.windows.shape[1] // _WINDOW_BATCH_SIZE + 1, axis=1
        )
        return np.concatenate(
            [_forward_windows(weights, embeddings, chunk)[0] for chunk in chunks]
        )

    def rows_of(
        self, table: str, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedding row indices for `word_ids` and the number of rows per word."""
        rows, offsets = self.features[table]
        sizes = offsets[word_ids + 1] - offsets[word_ids]
        return rows[expand_ranges(offsets[word_ids], sizes)], sizes

    def shift_embeddings(
        self, weights: Weights, windows: np.ndarray, updates: np.ndarray
    ) -> None:
        """Apply plain SGD updates, which stay small for rare words and so avoid overfitting."""
        word_ids = windows[windows >= 0]
        updates = updates.mT[windows >= 0]
        for table, table_updates in zip(
            _EMBEDDING_TABLES, np.hsplit(updates, len(_EMBEDDING_TABLES))
        ):
            rows, sizes = self.rows_of(table, word_ids)
            np.add.at(weights[table], rows, table_updates.repeat(sizes, axis=0))


def _forward_windows(
    weights: Weights, embeddings: np.ndarray, windows: np.ndarray, training=False
):
    inputs = np.ascontiguousarray(embeddings.take(windows, axis=0).mT)
    return recurrent.forward(weights, inputs, windows >= 0, training)


def _extract_char_ngrams(
    content: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte n-grams of each space-padded word as integers, and their per-word offsets.

    Every word has at least one n-gram, since the smallest size fits one letter and its two spaces.
    """
    sizes = np.tile(_NGRAM_SIZES, len(offsets) - 1)
    counts = np.maximum(np.diff(offsets).repeat(len(_NGRAM_SIZES)) + 2 - sizes, 0)
    starts = expand_ranges(offsets[:-1].repeat(len(_NGRAM_SIZES)), counts)
    padded = np.pad(content, (1, 8), constant_values=ord(" "))
    packed_windows = sliding_window_view(padded, 8).view("<u8")[:, 0]
    ngrams = packed_windows[starts] << (64 - 8 * sizes).astype(np.uint64).repeat(counts)
    return ngrams, lengths_to_offsets(counts)[:: len(_NGRAM_SIZES)]


def _hash_to_embedding_indices(values: np.ndarray) -> np.ndarray:
    return (fibonacci_hash(values) >> np.uint64(64 - _HASH_BITS)).astype(np.int64)


def _init_embeddings(texts: pa.Array, targets: np.ndarray) -> Weights:
    """Initialize the first embedding dimension with each feature's association with toxicity.

    The value is the log ratio of the feature's relative frequencies in the toxic and clean classes,
    minus two standard errors and clipped at 0. Each word is counted once per text. This warm start
    helps the network find the few words in a text that determine its label.
    """
    n_buckets = 1 << _HASH_BITS
    feature_counts = {table: np.zeros(2 * n_buckets) for table in _EMBEDDING_TABLES}
    for chunk in compute_text_slices(texts):
        batch = _Batch.of(texts[chunk])
        text_word_keys = (lengths_to_row_indices(batch.counts) << 32 | batch.windows)[
            batch.windows >= 0
        ]
        text_indices, word_ids = np.divmod(
            np.unique_counts(text_word_keys).values, 1 << 32
        )
        for table in _EMBEDDING_TABLES:
            rows, sizes = batch.rows_of(table, word_ids)
            flat_indices = (
                targets[chunk].astype(int)[text_indices].repeat(sizes) * n_buckets
                + rows
            )
            feature_counts[table] += np.bincount(flat_indices, minlength=2 * n_buckets)

    tables = {}
    for table in _EMBEDDING_TABLES:
        counts_by_class = feature_counts[table].reshape(2, n_buckets)
        totals = counts_by_class.sum(axis=1, keepdims=True) + 1
        clean, toxic = counts_by_class + _PRIOR_COUNT * totals / totals.sum()
        log_ratio = np.log(toxic / totals[1]) - np.log(clean / totals[0])
        tables[table] = np.zeros((n_buckets, _EMBEDDING), np.float32)
        tables[table][:, 0] = np.maximum(
            log_ratio - 2 * np.sqrt(1 / toxic + 1 / clean), 0
        )
    return tables
