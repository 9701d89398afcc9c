"""Training utilities shared by the two small neural models."""

import numpy as np

Parameters = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function using tanh, which is faster and avoids overflow."""
    return 0.5 * np.tanh(0.5 * values) + 0.5


def sum_by_row(
    row_indices: np.ndarray, vectors: np.ndarray, num_rows: int
) -> np.ndarray:
    """Compute an embedding table's gradient by scatter-adding the gradient ``vectors`` at ``row_indices``."""
    width = vectors.shape[-1]
    flat_indices = row_indices.reshape(-1, 1).astype(np.intp) * width + np.arange(width)
    return (
        np.bincount(flat_indices.ravel(), vectors.ravel(), num_rows * width)
        .reshape(-1, width)
        .astype(vectors.dtype)
    )


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates the parameters in place."""

    def __init__(self, parameters: Parameters):
        self.parameters = parameters
        self.steps = 0
        self._moments = {
            name: (np.zeros_like(value), np.zeros_like(value))
            for name, value in parameters.items()
        }

    def step(self, gradients: Parameters, learning_rate: float) -> None:
        """Apply one optimization step using the loss gradients."""
        self.steps += 1
        step_size = (
            learning_rate * (1 - 0.999**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        )
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            self.parameters[name] -= (
                step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
