"""A small byte-level convolutional neural network with multiple filter widths, max pooling and a softmax output."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np

from forgepulse.session import register_pickle_by_value

register_pickle_by_value(__name__)


class ByteCNN:
    """Classifier for byte windows, passed as an array with one row per window.

    Each filter has one weight per position and byte value, so convolution reduces to a sum of table lookups.
    """

    def __init__(
        self,
        classes: int,
        widths: Sequence[int],
        filters: int,
        random: np.random.Generator,
    ) -> None:
        def init_weights(*shape: int) -> np.ndarray:
            return 0.1 * random.standard_normal(shape, np.float32)

        self.kernels = [init_weights(width, 256, filters) for width in widths]
        self.output = init_weights(len(widths) * filters, classes)
        self.bias = np.zeros(classes, np.float32)

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return log probabilities with one row per window and one column per class."""
        return self._classify(
            np.hstack(
                [_convolve(kernel, windows).max(axis=0) for kernel in self.kernels]
            )
        )

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean cross-entropy loss, in the order of :meth:`parameters`."""
        feature_maps = [_convolve(kernel, windows) for kernel in self.kernels]
        pooled = np.hstack([feature_map.max(axis=0) for feature_map in feature_maps])
        logit_grads = np.exp(self._classify(pooled))
        logit_grads[np.arange(len(labels)), labels] -= 1
        logit_grads /= len(labels)

        # Max pooling backpropagates a filter's gradient only to the bytes at its argmax position.
        kernel_grads = [np.zeros_like(kernel) for kernel in self.kernels]
        for kernel_grad, feature_map, pooled_grad in zip(
            kernel_grads,
            feature_maps,
            np.hsplit(logit_grads @ self.output.T, len(feature_maps)),
        ):
            max_positions = feature_map.argmax(axis=0)
            for offset, offset_grad in enumerate(kernel_grad):
                input_bytes = np.take_along_axis(
                    windows, max_positions + offset, axis=1
                )
                np.add.at(
                    offset_grad,
                    (input_bytes, np.arange(max_positions.shape[1])),
                    pooled_grad,
                )
        return [*kernel_grads, pooled.T @ logit_grads, logit_grads.sum(axis=0)]

    def parameters(self) -> list[np.ndarray]:
        """Return all trainable parameters."""
        return [*self.kernels, self.output, self.bias]

    def train(
        self,
        batches: Iterable[tuple[np.ndarray, np.ndarray]],
        steps: int,
        learning_rate: float = 0.02,
    ) -> None:
        """Train on (windows, labels) batches with Adam (Kingma and Ba, 2015) and linear learning rate decay to zero."""
        moments = [
            np.zeros((2, *parameter.shape), np.float32)
            for parameter in self.parameters()
        ]
        for step, batch in zip(range(1, steps + 1), batches):
            step_size = (
                learning_rate
                * (1 - (step - 1) / steps)
                * (1 - 0.999**step) ** 0.5
                / (1 - 0.9**step)
            )
            for parameter, gradient, (first_moment, second_moment) in zip(
                self.parameters(), self.gradients(*batch), moments
            ):
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.001 * (gradient**2 - second_moment)
                parameter -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)

    def _classify(self, pooled: np.ndarray) -> np.ndarray:
        logits = pooled @ self.output + self.bias
        return logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)


def _convolve(kernel: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Return a feature map indexed by (position, window, filter). Position is first so pooling reduces whole rows."""
    n_positions = windows.shape[1] - len(kernel) + 1
    feature_map = kernel[0].take(windows.T[:n_positions], axis=0)
    for offset in range(1, len(kernel)):
        feature_map += kernel[offset].take(
            windows.T[offset : offset + n_positions], axis=0
        )
    return feature_map
