"""Log-bilinear model over unit sequences, trained with noise-contrastive estimation (Mnih and Teh, 2012).

The ``features`` embedding of each context unit is multiplied by a position-specific matrix, and the
results are summed into a predicted embedding. A unit's logit is the dot product of that prediction
and its ``targets`` embedding, plus a bias and the log of its ``frequency``. The untrained model is
therefore equivalent to the unigram model.
"""

from dataclasses import dataclass

import numpy as np

from chartfold.llm.learning import Parameters, sigmoid, sum_by_row

# Number of examples that share a set of noise samples, so their noise logits reduce to a matrix product.
_EXAMPLES_PER_SAMPLE = 32
_CONTEXTS_PER_MATMUL = 256


@dataclass
class LogBilinear:
    """Model ``parameters`` and the per-unit ``frequency``, which is also the noise distribution."""

    parameters: Parameters
    frequency: np.ndarray

    @classmethod
    def untrained(
        cls, frequency: np.ndarray, context: int, width: int, seed: int
    ) -> "LogBilinear":
        """Initialize a model with context length ``context`` and embedding dimension ``width``."""
        features = np.random.default_rng(seed).normal(0, 0.1, (len(frequency), width))
        parameters = {
            "features": features,
            "positions": np.tile(np.eye(width), (context, 1, 1)),
            "targets": np.zeros_like(features),
            "bias": np.zeros(len(frequency)),
        }
        return cls(
            {name: value.astype(np.float32) for name, value in parameters.items()},
            frequency,
        )

    @property
    def context(self) -> int:
        """The context length, in units."""
        return len(self.parameters["positions"])

    def flattened(self) -> np.ndarray:
        """Return all parameters as a flat vector."""
        return np.concatenate([value.ravel() for value in self.parameters.values()])

    def with_values(self, flat_params: np.ndarray) -> "LogBilinear":
        """Return a model of the same shape with parameters loaded from ``flat_params``."""
        end_offsets = np.cumsum([value.size for value in self.parameters.values()])
        chunks = zip(
            self.parameters.items(),
            np.split(flat_params.astype(np.float32), end_offsets),
        )
        return LogBilinear(
            {name: chunk.reshape(value.shape) for (name, value), chunk in chunks},
            self.frequency,
        )

    def _predictions(self, contexts: np.ndarray) -> np.ndarray:
        tables = self.parameters["features"] @ self.parameters["positions"]
        return sum(table.take(units, axis=0) for table, units in zip(tables, contexts))

    def log_probabilities(self, contexts: np.ndarray, units: np.ndarray) -> np.ndarray:
        """Return each unit's natural log-probability given its column of ``contexts``, using a full softmax.

        Logits over all units are computed in batches, once per distinct context.
        """
        shape = (len(self.frequency),) * self.context
        unique_contexts, inverse_indices = np.unique(
            np.ravel_multi_index(contexts, shape), return_inverse=True
        )
        predictions = self._predictions(
            np.array(np.unravel_index(unique_contexts, shape))
        )
        targets = self.parameters["targets"]
        bias = (self.parameters["bias"] + np.log(self.frequency)).astype(np.float32)
        log_normalizers = np.empty(len(unique_contexts))
        for start in range(0, len(unique_contexts), _CONTEXTS_PER_MATMUL):
            batch = slice(start, start + _CONTEXTS_PER_MATMUL)
            logits = predictions[batch] @ targets.T
            logits += bias
            max_logits = logits.max(axis=1, keepdims=True)
            logits -= max_logits
            log_normalizers[batch] = (
                np.log(np.exp(logits, out=logits).sum(axis=1)) + max_logits[:, 0]
            )
        target_scores = np.einsum(
            "nd,nd->n",
            predictions.take(inverse_indices, axis=0),
            targets.take(units, axis=0),
        )
        return np.minimum(
            target_scores + bias[units] - log_normalizers[inverse_indices], 0
        )

    def draw_noise(
        self, num_examples: int, num_samples: int, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample one row of ``num_samples`` noise units per group of examples, covering ``num_examples``."""
        return rng.choice(
            len(self.frequency),
            (-(-num_examples // _EXAMPLES_PER_SAMPLE), num_samples),
            p=self.frequency,
        )

    def contrast_gradients(
        self, contexts: np.ndarray, units: np.ndarray, noise: np.ndarray
    ) -> Parameters:
        """Compute gradients of the mean noise-contrastive loss.

        Each true unit is contrasted with its row of ``noise``, using unnormalized scores.
        """
        features, positions, targets, bias = self.parameters.values()
        (num_units, width), (num_groups, num_samples), batch_size = (
            targets.shape,
            noise.shape,
            len(units),
        )
        logit_bias = bias - float(np.log(num_samples))

        grouped_predictions = np.zeros(
            (num_groups, _EXAMPLES_PER_SAMPLE, width), targets.dtype
        )
        predictions = grouped_predictions.reshape(-1, width)[:batch_size]
        predictions += self._predictions(contexts)
        true_targets = targets.take(units, axis=0)
        noise_targets = targets[noise]
        true_error = (
            sigmoid(
                np.einsum("nd,nd->n", predictions, true_targets) + logit_bias[units]
            )[:, None]
            - 1
        )
        noise_error = sigmoid(
            grouped_predictions @ noise_targets.mT + logit_bias[noise][:, None]
        )
        noise_error.reshape(-1, num_samples)[batch_size:] = 0

        prediction_grad = (
            true_error * true_targets
            + (noise_error @ noise_targets).reshape(-1, width)[:batch_size]
        )
        table_grad = np.stack(
            [
                sum_by_row(context_units, prediction_grad, num_units)
                for context_units in contexts
            ]
        )
        noise_target_grad = sum_by_row(
            noise, noise_error.mT @ grouped_predictions, num_units
        )
        noise_bias_grad = np.bincount(
            noise.ravel(), noise_error.sum(axis=1).ravel(), num_units
        )
        gradients = {
            "features": (table_grad @ positions.mT).sum(axis=0),
            "positions": features.T @ table_grad,
            "targets": sum_by_row(units, true_error * predictions, num_units)
            + noise_target_grad,
            "bias": np.bincount(units, true_error[:, 0], num_units) + noise_bias_grad,
        }
        return {name: gradient / batch_size for name, gradient in gradients.items()}
