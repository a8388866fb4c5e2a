"""A small convolutional text classifier over hashed word embeddings (Kim, 2014), implemented in NumPy."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from leadtime.llm.hashing import GOLDEN_GAMMA, splitmix64_mix

NUM_BUCKETS = 1 << 19
EMBEDDING_DIM = 8
KERNEL_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 4
_STEM_BYTES = 6
_BATCH_SIZE = 32
# Skip backpropagation for examples with a prediction error below this, as their gradient is negligible.
_ERROR_TOLERANCE = 0.01
_WORD_BYTE_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 0 for byte in range(256)
)
_PREFIX_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def hash_words_to_buckets(text: bytes) -> np.ndarray:
    """Hash each word to three embedding buckets: two for the word, to mitigate collisions, and one for its stem.

    The word hash uses its length and its first and last eight bytes. Text with no words is treated as one empty word.
    """
    data = bytes(1) + text.translate(_WORD_BYTE_TABLE) + bytes(8)
    is_word_byte = np.frombuffer(data, np.uint8) != 0
    boundaries = (
        np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        if is_word_byte.any()
        else np.zeros(2, np.int64)
    )
    starts, ends = boundaries[::2], boundaries[1::2]
    uint64_windows = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    masks = _PREFIX_MASKS[np.minimum(ends - starts, 8)]
    prefixes = uint64_windows[starts] & masks
    suffixes = uint64_windows[np.maximum(ends - 8, starts)] & masks
    word_hashes = splitmix64_mix(
        splitmix64_mix(prefixes)
        + suffixes * GOLDEN_GAMMA
        + (ends - starts).astype(np.uint64)
    )
    hashes = np.array(
        [
            word_hashes,
            word_hashes >> np.uint64(32),
            splitmix64_mix(prefixes & _PREFIX_MASKS[_STEM_BYTES]),
        ]
    )
    return (hashes & np.uint64(NUM_BUCKETS - 1)).astype(np.int32)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


@dataclass(frozen=True)
class ConvNet:
    """Text CNN: embeddings, ``FILTERS_PER_WIDTH`` filters per kernel width, global max pooling and a linear layer.

    All filters are stored as columns of one array, with narrower kernels zero-padded to the maximum width.
    """

    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def responses(self, buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a text's zero-padded word vectors and its feature maps, with shape (filters, words)."""
        num_words = buckets.shape[1]
        vectors = np.zeros(
            (num_words + max(KERNEL_WIDTHS) - 1, EMBEDDING_DIM), np.float32
        )
        self.embeddings.take(buckets, axis=0).sum(axis=0, out=vectors[:num_words])
        return vectors, sum(
            weights.T @ vectors[offset : offset + num_words].T
            for offset, weights in enumerate(self.filters)
        )

    def logit(self, buckets: np.ndarray) -> float:
        pooled = np.maximum(
            self.responses(buckets)[1].max(axis=1) + self.filter_bias, 0
        )
        return float(pooled @ self.output + self.output_bias[0])


def train(
    hashed_texts: Sequence[np.ndarray], labels: np.ndarray, num_steps: int, seed: int
) -> ConvNet:
    """Train a network on ``hash_words_to_buckets`` outputs, using Adam and class-balanced mini-batches."""
    rng = np.random.default_rng(seed)
    kernel_mask = (
        np.arange(max(KERNEL_WIDTHS))[:, None]
        < np.repeat(KERNEL_WIDTHS, FILTERS_PER_WIDTH)
    )[:, None, :]
    net = _init_network(hashed_texts, labels, kernel_mask, rng)
    dense_params = [net.filters, net.filter_bias, net.output, net.output_bias]
    optimizers = [_Adam(params, 0.01) for params in dense_params]
    embedding_optimizer = _Adam(net.embeddings, 0.01)
    indices_by_class = [np.flatnonzero(labels == label) for label in (0, 1)]
    for step in range(1, num_steps + 1):
        batch = np.concatenate(
            [rng.choice(indices, _BATCH_SIZE // 2) for indices in indices_by_class]
        )
        gradients = [
            grads
            for i in batch
            if (grads := _compute_gradients(net, hashed_texts[i], labels[i]))
        ]
        if not gradients:
            continue
        buckets, embedding_grads, filter_grads, *other_grads = zip(
            *gradients, strict=True
        )
        for optimizer, gradient in zip(
            optimizers,
            [sum(filter_grads) * kernel_mask, *map(sum, other_grads)],
            strict=True,
        ):
            optimizer.step(slice(None), gradient / _BATCH_SIZE, step)
        unique_buckets, inverse_indices = np.unique(
            np.concatenate(buckets), return_inverse=True
        )
        summed_grads = np.zeros((len(unique_buckets), EMBEDDING_DIM), np.float32)
        np.add.at(summed_grads, inverse_indices, np.concatenate(embedding_grads))
        embedding_optimizer.step(unique_buckets, summed_grads / _BATCH_SIZE, step)
    return net


def _init_network(
    hashed_texts: Sequence[np.ndarray],
    labels: np.ndarray,
    kernel_mask: np.ndarray,
    rng: np.random.Generator,
) -> ConvNet:
    """Initialize a network with naive Bayes log-count ratios in the first embedding dimension, used by every filter.

    Max pooling propagates gradients to only a few words per text, so a randomly initialized network would rarely find
    the discriminative ones. Each bucket's positive count is reduced by one, since any rare word can appear in a single
    positive example by chance.
    """
    doc_counts = np.zeros((2, NUM_BUCKETS), np.float32)
    for buckets, label in zip(hashed_texts, labels, strict=True):
        doc_counts[label, buckets.ravel()] += 1
    prior_odds = labels.sum() / (1 - labels).sum()
    log_count_ratio = np.log(
        (np.maximum(doc_counts[1] - 1, 0) + 1) / (doc_counts[0] * prior_odds + 1)
    )
    embeddings = np.zeros((NUM_BUCKETS, EMBEDDING_DIM), np.float32)
    embeddings[:, 0] = np.maximum(log_count_ratio, 0) / 3
    filters = rng.normal(
        0, 0.1, (max(KERNEL_WIDTHS), EMBEDDING_DIM, kernel_mask.shape[2])
    ).astype(np.float32)
    filters[0, 0] += 1
    output = np.full(kernel_mask.shape[2], 0.3, np.float32)
    return ConvNet(
        embeddings,
        filters * kernel_mask,
        np.zeros_like(output),
        output,
        np.full(1, -4, np.float32),
    )


def _compute_gradients(
    net: ConvNet, buckets: np.ndarray, label: int
) -> tuple[np.ndarray, ...]:
    """Backpropagate one example's log loss. Return the affected buckets, their gradients and the dense gradients."""
    vectors, feature_maps = net.responses(buckets)
    pooled = np.maximum(feature_maps.max(axis=1) + net.filter_bias, 0)
    error = sigmoid(pooled @ net.output + net.output_bias) - np.float32(label)
    if abs(error[0]) < _ERROR_TOLERANCE:
        return ()
    preactivation_grads = error * net.output * (pooled > 0)
    positions = feature_maps.argmax(axis=1) + np.arange(max(KERNEL_WIDTHS))[:, None]
    word_grads = (net.filters * preactivation_grads).transpose(0, 2, 1)
    in_bounds = positions < buckets.shape[1]
    return (
        buckets[:, positions[in_bounds]].ravel(),
        np.tile(word_grads[in_bounds], (len(buckets), 1)),
        vectors[positions].transpose(0, 2, 1) * preactivation_grads,
        preactivation_grads,
        error * pooled,
        error,
    )


class _Adam:
    """Sparse Adam optimizer that updates parameters in place, touching only the rows that have a gradient."""

    def __init__(self, params: np.ndarray, learning_rate: float) -> None:
        self.values, self.rate = params, learning_rate
        self.mean, self.square = np.zeros((2, *params.shape), params.dtype)

    def step(self, rows: np.ndarray | slice, gradient: np.ndarray, step: int) -> None:
        self.mean[rows] = first_moment = 0.9 * self.mean[rows] + 0.1 * gradient
        self.square[rows] = second_moment = (
            0.99 * self.square[rows] + 0.01 * gradient**2
        )
        self.values[rows] -= (
            self.rate
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-3)
        )
