"""A small byte-level convolutional network for binary text classification.

Text is split into overlapping chunks. Each chunk's byte embeddings are convolved with learned
filters and max-pooled, giving each filter's strongest activation in the chunk. These features
capture both patterns, such as runs of symbols, and low diversity, such as a repeated word.
A hidden layer is applied to each chunk, and its mean over all chunks gives one probability.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

CHUNK_BYTES = 128
CHUNK_STRIDE = 120
FILTER_BYTES = 4

EMBEDDING_SIZE = 8
N_FILTERS = 32
N_HIDDEN = 32

# Padding token for texts shorter than one chunk. Its ID follows the 256 byte values.
PADDING = 256

# Chunks per inference batch, sized to keep the activations in the CPU cache.
INFERENCE_BATCH_CHUNKS = 32

# Texts per training batch (half from each class), and chunks sampled per text.
BATCH_TEXTS = 32
BATCH_CHUNKS = 3

# Per-layer rates. Filters use a lower rate to avoid overfitting to the words of a few examples.
LEARNING_RATES = (0.001, 0.001, 0.01, 0.01, 0.01, 0.01)
WEIGHT_DECAY = 0.02


class Network(NamedTuple):
    """Model weights (about 4,000 parameters)."""

    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probability(self, text: bytes) -> float:
        """Predict the probability of label 1, batching chunks to bound memory on long texts."""
        tokens = to_padded_bytes(text)
        offsets = get_chunk_offsets(len(text))
        chunks = sliding_window_view(tokens, CHUNK_BYTES)
        logit_sum = 0.0
        for start in range(0, len(offsets), INFERENCE_BATCH_CHUNKS):
            pooled = self.convolve(
                chunks[offsets[start : start + INFERENCE_BATCH_CHUNKS]]
            ).max(axis=0)
            logit_sum += float((self.read(pooled) @ self.output).sum())
        return float(_sigmoid(logit_sum / len(offsets) + float(self.output_bias[0])))

    def convolve(self, chunks: np.ndarray) -> np.ndarray:
        """Return the convolution activations, indexed by position, chunk and filter."""
        windows = sliding_window_view(chunks.T, FILTER_BYTES, axis=0)
        embedded = self.embedding.take(windows, axis=0).reshape(-1, len(self.filters))
        return (embedded @ self.filters).reshape(-1, len(chunks), N_FILTERS)

    def read(self, pooled: np.ndarray) -> np.ndarray:
        """Apply the ReLU hidden layer to each chunk's pooled features."""
        return np.maximum(pooled @ self.hidden + self.hidden_bias, 0)

    def gradients(self, chunks: np.ndarray, labels: np.ndarray) -> "Network":
        """Compute gradients of the mean log loss for chunks indexed by text, chunk and position."""
        n_texts, chunks_per_text, _ = chunks.shape
        chunks = chunks.reshape(-1, CHUNK_BYTES)
        activations = self.convolve(chunks)
        max_positions = activations.argmax(axis=0)
        pooled = np.take_along_axis(activations, max_positions[None], axis=0)[0]
        hidden = self.read(pooled)
        logits = (hidden @ self.output).reshape(n_texts, chunks_per_text).mean(
            axis=1
        ) + self.output_bias

        d_logit = np.repeat((_sigmoid(logits) - labels) / len(chunks), chunks_per_text)
        d_hidden = np.outer(d_logit, self.output) * (hidden > 0)
        d_pooled = d_hidden @ self.hidden.T
        # Only the window selected by max pooling has a gradient. Sum it by token, offset and filter.
        max_windows = sliding_window_view(chunks, FILTER_BYTES, axis=1)[
            np.arange(len(chunks))[:, None], max_positions
        ]
        shape = (PADDING + 1, FILTER_BYTES, N_FILTERS)
        flat_indices = np.ravel_multi_index(
            (max_windows, np.arange(FILTER_BYTES), np.arange(N_FILTERS)[:, None]), shape
        )
        d_conv = np.bincount(
            flat_indices.ravel(), np.repeat(d_pooled, FILTER_BYTES), np.prod(shape)
        )
        d_conv = d_conv.reshape(shape).transpose(1, 0, 2).astype(self.filters.dtype)
        kernels = self.filters.reshape(FILTER_BYTES, EMBEDDING_SIZE, N_FILTERS)
        return Network(
            embedding=(d_conv @ kernels.transpose(0, 2, 1)).sum(axis=0),
            filters=(self.embedding.T @ d_conv).reshape(self.filters.shape),
            hidden=pooled.T @ d_hidden,
            hidden_bias=d_hidden.sum(axis=0),
            output=d_logit @ hidden,
            output_bias=d_logit.sum(keepdims=True),
        )


def to_padded_bytes(text: bytes) -> np.ndarray:
    """Return the text's bytes as an array, padded to at least one chunk."""
    tokens = np.frombuffer(text, np.uint8)
    if len(text) >= CHUNK_BYTES:
        return tokens
    return np.concatenate(
        [tokens, np.full(CHUNK_BYTES - len(text), PADDING, np.uint16)]
    )


def get_chunk_offsets(n_bytes: int) -> np.ndarray:
    """Return each chunk's start offset, aligning the last chunk with the end of the text."""
    last_offset = max(n_bytes - CHUNK_BYTES, 0)
    return np.minimum(
        np.arange(0, last_offset + CHUNK_STRIDE, CHUNK_STRIDE), last_offset
    )


def init_network(rng: np.random.Generator) -> Network:
    """Initialize random weights with a zero output layer, so every prediction starts at 0.5."""

    def init_weights(n_in: int, n_out: int, scale: float) -> np.ndarray:
        return rng.normal(0, scale, (n_in, n_out)).astype(np.float32)

    filter_fan_in = FILTER_BYTES * EMBEDDING_SIZE
    hidden = init_weights(N_FILTERS, N_HIDDEN, N_FILTERS**-0.5)
    return Network(
        embedding=init_weights(PADDING + 1, EMBEDDING_SIZE, 0.3),
        filters=init_weights(filter_fan_in, N_FILTERS, filter_fan_in**-0.5),
        hidden=hidden - hidden.mean(axis=0),
        hidden_bias=np.zeros(N_HIDDEN, np.float32),
        output=np.zeros(N_HIDDEN, np.float32),
        output_bias=np.zeros(1, np.float32),
    )


def train(
    texts: Sequence[list[bytes]], labels: Sequence[int], steps: int, seed: int
) -> Network:
    """Train a network with Adam on pre-chunked texts.

    Batches are class-balanced, and the output bias is then corrected by the prior log odds. If
    either class has no examples, the network predicts the smoothed frequency of label 1.
    """
    rng = np.random.default_rng(seed)
    network = init_network(rng)
    chunks = [np.stack([to_padded_bytes(chunk) for chunk in text]) for text in texts]
    class_indices = [np.flatnonzero(np.array(labels) == label) for label in (0, 1)]
    targets = np.repeat(np.float32([0, 1]), BATCH_TEXTS // 2)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, steps + 1 if all(map(len, class_indices)) else 0):
        batch_indices = np.concatenate(
            [rng.choice(indices, BATCH_TEXTS // 2) for indices in class_indices]
        )
        chunk_positions = rng.random((BATCH_TEXTS, BATCH_CHUNKS))
        batch = [
            chunks[i][(positions * len(chunks[i])).astype(int)]
            for i, positions in zip(batch_indices, chunk_positions, strict=True)
        ]
        gradients = network.gradients(np.stack(batch), targets)
        lr_scale = min(step / 20, 1 - (step - 1) / steps)
        layers = zip(
            network,
            gradients,
            first_moments,
            second_moments,
            LEARNING_RATES,
            strict=True,
        )
        for weights, gradient, m, v, lr in layers:
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            update = m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
            weights -= lr_scale * lr * (update + WEIGHT_DECAY * weights)
    network.output_bias[:] += np.log(
        (len(class_indices[1]) + 1) / (len(class_indices[0]) + 1)
    )
    return network


def _sigmoid(logit: np.ndarray | float) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logit / 2)
