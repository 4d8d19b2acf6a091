"""A small convolutional classifier over raw bytes, in NumPy.

Each window of bytes passes through an embedding, convolutional filters of several widths, max pooling and a
softmax layer that outputs class probabilities (Kim, "Convolutional Neural Networks for Sentence Classification",
2014). All widths share one matrix product: the kernels of narrower filters are zero-padded.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tunemart.llm.batches import enumerate_runs

WINDOW_BYTES = 128
WIDTHS = (2, 3, 4)
FILTERS_PER_WIDTH = 16
EMBEDDING_SIZE = 8
WINDOWS_PER_BATCH = 32
SHORTEST_TRAINING_WINDOW = 16

_PADDING = 256
_SPAN = max(WIDTHS)
_KERNEL_MASK = np.arange(_SPAN).repeat(EMBEDDING_SIZE)[:, None] < np.repeat(
    WIDTHS, FILTERS_PER_WIDTH
)


@dataclass(frozen=True)
class ByteNetwork:
    embedding: np.ndarray
    kernel: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def classify(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return class probabilities for each text concatenated in `data`, averaged over the windows that cover it."""
        sizes = np.diff(bounds)
        window_counts = np.maximum(-(-sizes // WINDOW_BYTES), 1)
        text_idx, window_idx = enumerate_runs(window_counts)
        lengths = np.minimum(sizes[text_idx], WINDOW_BYTES)
        windows = _extract_windows(
            data,
            np.minimum(
                bounds[text_idx] + window_idx * WINDOW_BYTES,
                bounds[text_idx + 1] - lengths,
            ),
            lengths,
        )
        batches = np.split(
            windows, range(WINDOWS_PER_BATCH, len(windows), WINDOWS_PER_BATCH)
        )
        pooled = np.concatenate([self._convolve(batch)[1].max(0) for batch in batches])
        probability_sums = np.add.reduceat(
            self._decide(pooled)[1].astype(np.float64), np.flatnonzero(window_idx == 0)
        )
        return probability_sums / window_counts[:, None]

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedded input patches and the feature maps, both indexed by position and window."""
        spans = np.lib.stride_tricks.sliding_window_view(windows.T, _SPAN, axis=0)
        patches = self.embedding.take(spans, axis=0).reshape(
            WINDOW_BYTES, len(windows), -1
        )
        return patches, (patches.reshape(-1, len(self.kernel)) @ self.kernel).reshape(
            WINDOW_BYTES, len(windows), -1
        )

    def _decide(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.filter_bias, 0)
        logits = features @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(1, keepdims=True))
        return features, exp_logits / exp_logits.sum(1, keepdims=True)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> ByteNetwork:
        """Return the gradient of the mean cross-entropy loss for each parameter, as a `ByteNetwork`."""
        patches, feature_maps = self._convolve(windows)
        max_positions = feature_maps.argmax(0)
        window_idx = np.arange(len(windows))[:, None]
        features, grad_logits = self._decide(feature_maps.max(0))
        grad_logits[window_idx[:, 0], labels] -= 1
        grad_logits /= len(windows)

        # Max pooling propagates the gradient only through each filter's argmax position.
        grad_pooled = grad_logits @ self.output.T * (features > 0)
        grad_kernel = (
            np.einsum("wfs,wf->sf", patches[max_positions, window_idx], grad_pooled)
            * _KERNEL_MASK
        )
        argmax_bytes = windows[
            window_idx[:, :, None], max_positions[:, :, None] + np.arange(_SPAN)
        ].ravel()
        grad_inputs = (grad_pooled[:, :, None] * self.kernel.T).reshape(
            -1, EMBEDDING_SIZE
        )
        grad_embedding = np.stack(
            [
                np.bincount(argmax_bytes, component, _PADDING + 1)
                for component in grad_inputs.T
            ],
            1,
        )
        return ByteNetwork(
            grad_embedding,
            grad_kernel,
            grad_pooled.sum(0),
            features.T @ grad_logits,
            grad_logits.sum(0),
        )


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return one row per window, padded so that a filter can start at its last byte."""
    positions = np.arange(WINDOW_BYTES + _SPAN - 1)
    byte_values = (
        data.take(starts[:, None] + positions, mode="clip") if len(data) else 0
    )
    return np.where(positions < lengths[:, None], byte_values, np.int16(_PADDING))


def train(
    data: np.ndarray, bounds: np.ndarray, labels: np.ndarray, steps: int, seed: int
) -> ByteNetwork:
    """Train a network with Adam on random windows of labelled texts. Some are truncated to simulate short texts."""
    rng = np.random.default_rng(seed)
    num_classes = labels.max() + 1
    num_filters = _KERNEL_MASK.shape[1]

    def init_weights(rows: int, columns: int, scale: float) -> np.ndarray:
        return rng.normal(0, scale, (rows, columns)).astype(np.float32)

    network = ByteNetwork(
        init_weights(_PADDING + 1, EMBEDDING_SIZE, 0.3),
        init_weights(*_KERNEL_MASK.shape, 0.2) * _KERNEL_MASK,
        np.zeros(num_filters, np.float32),
        init_weights(num_filters, num_classes, 0.1),
        np.zeros(num_classes, np.float32),
    )
    moments = {
        name: np.zeros((2, *weights.shape)) for name, weights in vars(network).items()
    }
    sizes = np.diff(bounds)
    for step in range(1, steps + 1):
        text_idx = rng.integers(len(labels), size=2 * WINDOWS_PER_BATCH)
        sampled_lengths = rng.integers(
            SHORTEST_TRAINING_WINDOW, 2 * WINDOW_BYTES, len(text_idx)
        )
        lengths = np.minimum(sizes[text_idx], sampled_lengths.clip(max=WINDOW_BYTES))
        windows = _extract_windows(
            data,
            bounds[text_idx] + rng.integers(sizes[text_idx] - lengths + 1),
            lengths,
        )
        learning_rate = (
            0.02 * (1 - (step - 1) / steps) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        )
        for name, gradient in vars(
            network.gradients(windows, labels[text_idx])
        ).items():
            first_moment, second_moment = moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            getattr(network, name)[...] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
    return network
