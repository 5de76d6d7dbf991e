"""A convolutional text classifier (Kim, "Convolutional neural networks for sentence
classification", EMNLP 2014) over hashed word embeddings.

A word's vector is the sum of the hashed embeddings of the word and its prefixes, so inflected forms
share weights. Filters of several widths are convolved over the whole text, followed by global max
pooling and a logistic output layer.
"""

import string
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from eventlake.llm.words import Words, sizes_to_offsets, concat_ranges

KERNEL_WIDTHS = (1, 2, 3)

_PREFIX_LENGTHS = (4, 5, 7)
_PUNCTUATION = string.punctuation + "«»“”„‘’¿¡…–—"
_EMBEDDING_DIM = 12
_NUM_FILTERS = 8
_PADDING = max(KERNEL_WIDTHS)
_BATCH_SIZE = 32
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 0.05


def hash_words(vocabulary: pa.StringArray) -> np.ndarray:
    """Hash each word and its prefixes, one row per word, ignoring case and outer punctuation."""
    normalized = pc.utf8_trim(pc.utf8_lower(vocabulary), _PUNCTUATION)
    features = [
        normalized,
        *(pc.utf8_slice_codeunits(normalized, 0, length) for length in _PREFIX_LENGTHS),
    ]
    columns = []
    for feature_index, feature in enumerate(features):
        encoded = feature.dictionary_encode()
        hashes = pd.util.hash_array(
            np.asarray(encoded.dictionary, object), categorize=False
        )
        columns.append((hashes + np.uint64(feature_index))[encoded.indices.to_numpy()])
    return np.column_stack(columns).view(np.int64)


@dataclass(frozen=True)
class Sequences:
    """Texts encoded as word ids, each followed by padding so that no filter spans two texts."""

    # Embedding row indices for each distinct word. The last entry is the padding token.
    rows: np.ndarray
    words: np.ndarray
    edges: np.ndarray

    def take(self, indices: np.ndarray) -> "Sequences":
        """Select the sequences at the given indices."""
        lengths = np.diff(self.edges)[indices]
        word_ids, unique_ids = pd.factorize(
            self.words[concat_ranges(self.edges[indices], lengths)]
        )
        return Sequences(self.rows[unique_ids], word_ids, sizes_to_offsets(lengths))


class TextConvNet:
    """Text CNN. Only the given `hashes` have embeddings; all others map to the all-zero row 0."""

    def __init__(self, hashes: np.ndarray, prior_scores: np.ndarray, seed: int = 0):
        """Initialize the weights so one filter responds to `prior_scores` (0 to 1 for each hash).

        Labels apply to whole texts, and max pooling only backpropagates through the window with the
        highest activation. With random initialization, that window rarely explains the label.
        """
        self._random = np.random.default_rng(seed)
        self.hashes = pd.Index(hashes)
        self.embeddings = self._noise(0.1, len(hashes) + 1, _EMBEDDING_DIM)
        self.embeddings[0] = 0
        self.embeddings[1:, 0] = prior_scores
        self.filters = [
            self._noise(0.1, width, _EMBEDDING_DIM, _NUM_FILTERS)
            for width in KERNEL_WIDTHS
        ]
        self.filters[0][0, :, 0] = np.eye(_EMBEDDING_DIM)[0]
        self.output = self._noise(0.1, len(KERNEL_WIDTHS), _NUM_FILTERS)
        self.output[0, 0] = 7
        self.bias = np.array([-4], np.float32)

    def encode(self, texts: pa.StringArray) -> Sequences:
        """Encode texts as padded word id sequences and look up each word's embedding rows."""
        words = Words.of(texts)
        vocabulary, word_ids = words.numbered()
        hashes = hash_words(vocabulary)
        embedding_rows = (
            self.hashes.get_indexer(hashes.ravel()).reshape(hashes.shape) + 1
        )
        offsets = sizes_to_offsets(words.counts + _PADDING)
        padded_ids = np.full(offsets[-1], len(embedding_rows), np.int32)
        padded_ids[np.arange(len(word_ids)) + _PADDING * words.owners] = word_ids
        return Sequences(np.pad(embedding_rows, [(0, 1), (0, 0)]), padded_ids, offsets)

    def scores(self, sequences: Sequences) -> np.ndarray:
        """Predict the positive class probability for each sequence."""
        vectors = self._vectors(sequences.rows)
        pooled = [
            np.maximum.reduceat(
                _convolve(vectors, kernel, sequences), sequences.edges[:-1]
            )
            for kernel in self.filters
        ]
        return self._probabilities(np.maximum(np.stack(pooled, axis=1), 0))

    def train(self, sequences: Sequences, labels: np.ndarray, epochs: int) -> None:
        """Minimize log loss with mini-batch Adam and weight decay towards the initial weights."""
        weights = [self.embeddings, *self.filters, self.output, self.bias]
        states = [(np.zeros_like(w), np.zeros_like(w), w.copy()) for w in weights]
        order = np.concatenate(
            [self._random.permutation(len(labels)) for _ in range(epochs)]
        )
        for step, batch_start in enumerate(range(0, len(order), _BATCH_SIZE), start=1):
            batch = order[batch_start : batch_start + _BATCH_SIZE]
            learning_rate = _LEARNING_RATE * (1 - batch_start / len(order))
            gradients = self.gradients(sequences.take(batch), labels[batch])
            for weight, gradient, (first_moment, second_moment, initial_weight) in zip(
                weights, gradients, states
            ):
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.001 * (gradient * gradient - second_moment)
                denominator = np.sqrt(second_moment / (1 - 0.999**step)) + 1e-3
                decay = _WEIGHT_DECAY * (weight - initial_weight)
                weight -= learning_rate * (
                    first_moment / (1 - 0.9**step) / denominator + decay
                )

    def gradients(self, sequences: Sequences, labels: np.ndarray) -> list[np.ndarray]:
        """Compute mean log loss gradients for the embeddings, filters, output weights and bias."""
        vectors = self._vectors(sequences.rows)
        spans = list(zip(sequences.edges[:-1], sequences.edges[1:]))
        max_positions, pooled = [], []
        for kernel in self.filters:
            activations = _convolve(vectors, kernel, sequences)
            max_positions.append(
                np.stack(
                    [
                        start + activations[start:end].argmax(axis=0)
                        for start, end in spans
                    ]
                )
            )
            pooled.append(
                np.maximum(
                    np.take_along_axis(activations, max_positions[-1], axis=0), 0
                )
            )
        pooled = np.stack(pooled, axis=1)
        grad_logits = (self._probabilities(pooled) - labels) / len(labels)
        grad_activations = grad_logits[:, None, None] * self.output * (pooled > 0)

        grad_embeddings = np.zeros_like(self.embeddings)
        grad_filters = []
        for i, (kernel, positions) in enumerate(zip(self.filters, max_positions)):
            # Indexed by kernel offset, sequence and filter. Only max-pooled windows get a gradient.
            window = sequences.words[positions + np.arange(len(kernel))[:, None, None]]
            grad_filters.append(
                np.einsum("tnfd,nf->tdf", vectors[window], grad_activations[:, i])
            )
            grad_vectors = np.einsum("tdf,nf->tnfd", kernel, grad_activations[:, i])
            np.add.at(
                grad_embeddings,
                sequences.rows[window],
                grad_vectors[..., None, :].astype(np.float32),
            )
        grad_embeddings[0] = 0
        grad_output = np.einsum("n,nwf->wf", grad_logits, pooled)
        return [
            grad_embeddings,
            *grad_filters,
            grad_output,
            grad_logits.sum(keepdims=True),
        ]

    def _vectors(self, embedding_rows: np.ndarray) -> np.ndarray:
        return sum(self.embeddings.take(column, axis=0) for column in embedding_rows.T)

    def _probabilities(self, pooled: np.ndarray) -> np.ndarray:
        logits = (pooled.astype(np.float64) * self.output).sum(axis=(1, 2)) + self.bias
        return 0.5 + 0.5 * np.tanh(logits / 2)

    def _noise(self, scale: float, *shape: int) -> np.ndarray:
        return self._random.normal(0, scale, shape).astype(np.float32)


def _convolve(
    vectors: np.ndarray, kernel: np.ndarray, sequences: Sequences
) -> np.ndarray:
    """Convolve by applying each kernel slice once per distinct word and summing by position."""
    activations = (vectors @ kernel[0]).take(sequences.words, axis=0)
    for shift in range(1, len(kernel)):
        activations[:-shift] += (vectors @ kernel[shift]).take(
            sequences.words[shift:], axis=0
        )
    # Mask windows that start after the first padding token, as they can overlap the next text.
    activations[sequences.edges[1:, None] - np.arange(1, _PADDING)] = -np.inf
    return activations
