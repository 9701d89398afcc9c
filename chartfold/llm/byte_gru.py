"""A bidirectional gated recurrent unit (GRU) network that classifies every byte in a window.

Each column of the input array is one window of bytes, right-padded with ``PAD``. Computation is
vectorized over both directions and all windows, so each time step is a few large array operations.
"""

from collections.abc import Iterator

import numpy as np

from chartfold.llm.learning import Parameters, sigmoid, sum_by_row

PAD = 256
_NUM_SYMBOLS = PAD + 1


def untrained(
    hidden_size: int, num_labels: int, rng: np.random.Generator
) -> Parameters:
    """Initialize parameters for the output layer and each direction's update gate, reset gate and candidate state."""
    input_weights = rng.normal(0, 0.3, (3, 2 * _NUM_SYMBOLS, hidden_size))
    # Bias the update gate to retain most of the hidden state initially, and all of it on padding.
    input_weights[0] += np.linspace(0, 3, hidden_size)
    input_weights[0, PAD::_NUM_SYMBOLS] = 100
    parameters = {
        "inputs": input_weights,
        "recurrent": rng.normal(0, hidden_size**-0.5, (3, 2, hidden_size, hidden_size)),
        "output": rng.normal(0, hidden_size**-0.5, (2, num_labels, hidden_size)),
        "bias": np.zeros((num_labels, 1)),
    }
    return {name: value.astype(np.float32) for name, value in parameters.items()}


def _input_indices(windows: np.ndarray) -> np.ndarray:
    """Return row indices into the ``inputs`` weights, with shape (step, direction, window)."""
    return np.stack([windows, windows[::-1] + _NUM_SYMBOLS], axis=1)


def _steps(
    parameters: Parameters, indices: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Run the forward pass, yielding each step's hidden state and the activations needed for backpropagation."""
    input_weights = parameters["inputs"]
    recurrent_weights = parameters["recurrent"]
    state = np.zeros((*indices.shape[1:], input_weights.shape[-1]), input_weights.dtype)
    for step_indices in indices:
        input_proj = input_weights.take(step_indices, axis=1)
        hidden_proj = state @ recurrent_weights
        update, reset = sigmoid(input_proj[:2] + hidden_proj[:2])
        candidate = np.tanh(input_proj[2] + reset * hidden_proj[2])
        state, prev_state = candidate + update * (state - candidate), state
        yield state, prev_state, update, reset, candidate, hidden_proj[2]


def _flip_backward_direction(states: np.ndarray) -> np.ndarray:
    """Reverse the backward direction to convert between (direction, step) and (direction, position) order."""
    return np.stack([states[0], states[1, ::-1]])


def _softmax(parameters: Parameters, states: np.ndarray) -> np.ndarray:
    logits = (parameters["output"] @ states.reshape(2, -1, states.shape[-1]).mT).sum(
        axis=0
    ) + parameters["bias"]
    exp_logits = np.exp(logits - logits.max(axis=0))
    return (exp_logits / exp_logits.sum(axis=0)).reshape(-1, *states.shape[1:3])


def position_probabilities(parameters: Parameters, windows: np.ndarray) -> np.ndarray:
    """Return label probabilities with shape (label, position, window). Padded positions are 0."""
    states = np.stack(
        [step[0] for step in _steps(parameters, _input_indices(windows))], axis=1
    )
    return _softmax(parameters, _flip_backward_direction(states)) * (windows != PAD)


def gradients(
    parameters: Parameters, windows: np.ndarray, labels: np.ndarray
) -> Parameters:
    """Compute gradients of the mean per-byte cross-entropy against the window labels by backpropagation through time."""
    indices = _input_indices(windows)
    valid_mask = windows != PAD
    steps = list(_steps(parameters, indices))
    states = _flip_backward_direction(np.stack([step[0] for step in steps], axis=1))
    grad_logits = _softmax(parameters, states)
    grad_logits[labels, :, np.arange(len(labels))] -= 1
    grad_logits = (grad_logits * valid_mask / int(valid_mask.sum())).reshape(
        len(grad_logits), -1
    )

    grad_from_output = _flip_backward_direction(
        (grad_logits.T @ parameters["output"]).reshape(states.shape)
    )
    grad_state = 0
    grad_recurrent = 0
    grad_input_proj = []
    for step, (_, prev_state, update, reset, candidate, hidden_proj) in reversed(
        list(enumerate(steps))
    ):
        grad_state = grad_state + grad_from_output[:, step]
        grad_candidate = grad_state * (1 - update) * (1 - candidate**2)
        grad_update = grad_state * (prev_state - candidate) * update * (1 - update)
        grad_reset = grad_candidate * hidden_proj * reset * (1 - reset)
        grad_hidden_proj = np.stack([grad_update, grad_reset, grad_candidate * reset])
        grad_input_proj.append([grad_update, grad_reset, grad_candidate])
        grad_recurrent = grad_recurrent + prev_state.mT @ grad_hidden_proj
        grad_state = grad_state * update + (
            grad_hidden_proj @ parameters["recurrent"].mT
        ).sum(axis=0)
    grad_gates = np.array(grad_input_proj[::-1]).swapaxes(0, 1)
    return {
        "inputs": np.stack(
            [
                sum_by_row(indices, grad_gate, 2 * _NUM_SYMBOLS)
                for grad_gate in grad_gates
            ]
        ),
        "recurrent": grad_recurrent,
        "output": grad_logits @ states.reshape(2, -1, states.shape[-1]),
        "bias": grad_logits.sum(axis=1, keepdims=True),
    }
