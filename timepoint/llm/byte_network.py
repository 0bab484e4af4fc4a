"""A convolutional classifier for fixed-length byte windows, implemented in NumPy.

Convolutions of several widths over one-hot bytes are followed by global max pooling, a ReLU and a
softmax layer. With one-hot input, a convolution is a sum of embedding lookups, one for each byte
in the receptive field, so only the output layer needs multiplication.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from timepoint.llm.arrays import to_byte_buffer, explode_counts

WINDOW_BYTES = 128
_KERNEL_WIDTHS = (2, 3, 5)
# Windows overlap so that every filter is applied at every position in a text.
_STRIDE = WINDOW_BYTES - max(_KERNEL_WIDTHS) + 1
# This byte never occurs in valid UTF-8.
_PADDING = 0xFF
_WINDOWS_PER_BATCH = 64


@dataclass(frozen=True)
class ByteNetwork:
    """Model parameters. Each kernel is indexed by (offset, byte value, filter)."""

    kernels: list[np.ndarray]
    thresholds: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    @classmethod
    def train(
        cls,
        excerpts: pa.Array,
        labels: np.ndarray,
        num_filters: int,
        num_steps: int,
        seed: int,
    ) -> ByteNetwork:
        """Train with Adam and cross-entropy on excerpts of up to one window. Labels are 0-based."""
        rng = np.random.default_rng(seed)
        num_features = num_filters * len(_KERNEL_WIDTHS)
        num_classes = labels.max() + 1
        network = cls(
            [
                rng.standard_normal((width, 256, num_filters), np.float32) / 20
                for width in _KERNEL_WIDTHS
            ],
            np.zeros(num_features, np.float32),
            rng.standard_normal((num_features, num_classes), np.float32) / 10,
            np.zeros(num_classes, np.float32),
        )
        params = [*network.kernels, network.thresholds, network.weights, network.biases]
        moments = [(np.zeros_like(param), np.zeros_like(param)) for param in params]
        data, offsets = to_byte_buffer(excerpts)
        all_windows = _sliding_windows(data)
        for step in range(1, num_steps + 1):
            batch_idx = rng.integers(len(labels), size=_WINDOWS_PER_BATCH)
            # Randomly truncate excerpts so the network also learns to classify short texts.
            crop_lengths = 2 ** rng.uniform(3, 8, len(batch_idx))
            lengths = np.minimum(
                offsets[batch_idx + 1] - offsets[batch_idx], crop_lengths
            )
            windows = _pad_windows(all_windows[offsets[batch_idx]], lengths)
            grads = network._gradients(windows, labels[batch_idx])
            lr = (
                0.03
                * (1 - step / (num_steps + 1))
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            for param, (exp_avg, exp_avg_sq), grad in zip(
                params, moments, grads, strict=True
            ):
                exp_avg += 0.1 * (grad - exp_avg)
                exp_avg_sq += 0.01 * (grad**2 - exp_avg_sq)
                param -= lr * exp_avg / (np.sqrt(exp_avg_sq) + 1e-5)
        return network

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return class probabilities for each full text: the softmax of its mean window logits."""
        data, offsets = to_byte_buffer(texts)
        all_windows = _sliding_windows(data)
        sizes = np.diff(offsets)
        text_idx, window_idx = explode_counts(-(-sizes // _STRIDE))
        starts = offsets[text_idx] + window_idx * _STRIDE
        lengths = sizes[text_idx] - window_idx * _STRIDE
        window_weights = np.minimum(lengths, _STRIDE) / sizes[text_idx]
        logits = np.zeros((len(texts), len(self.biases)))
        for batch_start in range(0, len(starts), _WINDOWS_PER_BATCH):
            batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
            feature_maps = self._convolve(
                _pad_windows(all_windows[starts[batch]], lengths[batch])
            )
            window_logits = (
                self._pool(feature_maps).astype(float) @ self.weights + self.biases
            )
            np.add.at(
                logits, text_idx[batch], window_logits * window_weights[batch, None]
            )
        return _softmax(logits)

    def _convolve(self, windows: np.ndarray) -> list[np.ndarray]:
        """Return one feature map per kernel width, indexed by (position, window, filter)."""
        feature_maps = []
        for kernel in self.kernels:
            num_positions = WINDOW_BYTES - len(kernel) + 1
            feature_map = kernel[0].take(windows[:num_positions], axis=0)
            for shift in range(1, len(kernel)):
                feature_map += kernel[shift].take(
                    windows[shift : shift + num_positions], axis=0
                )
            feature_maps.append(feature_map)
        return feature_maps

    def _pool(self, feature_maps: list[np.ndarray]) -> np.ndarray:
        pooled = np.hstack([feature_map.max(axis=0) for feature_map in feature_maps])
        return np.maximum(pooled - self.thresholds, 0)

    def _gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return gradients of the mean loss for the kernels, thresholds, weights and biases."""
        feature_maps = self._convolve(windows)
        features = self._pool(feature_maps)
        logit_grad = _softmax(features @ self.weights + self.biases)
        window_idx = np.arange(len(labels))
        logit_grad[window_idx, labels] -= 1
        logit_grad /= len(labels)
        pooled_grad = (logit_grad @ self.weights.T) * (features > 0)
        kernel_grads = [np.zeros_like(kernel) for kernel in self.kernels]
        grads_by_width = np.hsplit(pooled_grad, len(kernel_grads))
        for kernel_grad, feature_map, grad in zip(
            kernel_grads, feature_maps, grads_by_width, strict=True
        ):
            max_idx = feature_map.argmax(axis=0)
            filter_idx = np.arange(grad.shape[1])
            for shift, byte_grad in enumerate(kernel_grad):
                np.add.at(
                    byte_grad,
                    (windows[max_idx + shift, window_idx[:, None]], filter_idx),
                    grad,
                )
        return [
            *kernel_grads,
            -pooled_grad.sum(axis=0),
            features.T @ logit_grad,
            logit_grad.sum(axis=0),
        ]


def _sliding_windows(data: np.ndarray) -> np.ndarray:
    return sliding_window_view(np.pad(data, (0, WINDOW_BYTES)), WINDOW_BYTES)


def _pad_windows(windows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Transpose to (position, window) and replace bytes past the end of each text with padding."""
    is_text = np.arange(WINDOW_BYTES)[:, None] < lengths
    return np.where(is_text, windows.T, _PADDING).astype(np.intp, order="C")


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
