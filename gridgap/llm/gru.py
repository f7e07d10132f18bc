"""A NumPy implementation of a bidirectional GRU with attention pooling, including backpropagation.

The cell follows Cho et al., 2014. Arrays are time-major with the batch axis last. Both directions are computed
together, stacked along an axis of length two.
"""

from typing import NamedTuple

import numpy as np


class Weights(NamedTuple):
    """Model parameters or their gradients. Gate rows are ordered: update gate, reset gate, candidate state."""

    inputs: np.ndarray
    recurrent: np.ndarray
    gate_bias: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    bias: np.ndarray


def initialize_weights(
    input_size: int, hidden_size: int, bias: float, random: np.random.Generator
) -> Weights:
    """Initialize random weights such that the initial logit of every sequence is ``bias``."""
    inputs, recurrent = (
        random.normal(0, size**-0.5, (2, 3 * hidden_size, size))
        for size in (input_size, hidden_size)
    )
    zeros = (
        np.zeros(shape)
        for shape in [(2, 3 * hidden_size, 1), 2 * hidden_size, 2 * hidden_size]
    )
    return Weights(
        *(
            values.astype(np.float32)
            for values in (inputs, recurrent, *zeros, np.array([bias]))
        )
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class ForwardPass:
    """A forward pass that computes ``logits`` from ``inputs`` of shape (time, features, batch).

    Attention ignores time steps where ``mask`` is false. Each sequence must have at least one step where it is true.
    """

    def __init__(
        self,
        weights: Weights,
        inputs: np.ndarray,
        mask: np.ndarray,
        for_training: bool = False,
    ) -> None:
        self._weights = weights
        self._inputs = _stack_bidirectional(inputs, inputs)
        self._steps = []
        hidden_size = weights.recurrent.shape[-1]
        states = np.zeros(
            (len(inputs) + 1, 2, hidden_size, inputs.shape[-1]), inputs.dtype
        )
        for t, step_inputs in enumerate(self._inputs):
            state = states[t]
            input_proj = weights.inputs @ step_inputs
            input_proj += weights.gate_bias
            hidden_proj = weights.recurrent @ state
            gates = sigmoid(
                input_proj[:, :-hidden_size] + hidden_proj[:, :-hidden_size]
            )
            update = gates[:, :hidden_size]
            reset = gates[:, hidden_size:]
            candidate_proj = hidden_proj[:, -hidden_size:]
            candidate = np.tanh(input_proj[:, -hidden_size:] + reset * candidate_proj)
            np.add(state, update * (candidate - state), out=states[t + 1])
            if for_training:
                self._steps.append((state, update, reset, candidate_proj, candidate))

        self._states = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=1)
        attn_scores = np.where(mask, weights.attention @ self._states, -np.inf)
        exp_scores = np.exp(attn_scores - attn_scores.max(axis=0))
        self._focus = exp_scores / exp_scores.sum(axis=0)
        self._votes = weights.output @ self._states
        self.logits = (self._focus * self._votes).sum(axis=0) + weights.bias

    def gradients(self, grad_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate ``grad_logits`` through time and return the loss gradients for the weights and inputs."""
        weights = self._weights
        grad_step_logits = self._focus * grad_logits
        grad_attn_scores = grad_step_logits * (
            self._votes - (self.logits - weights.bias)
        )
        grad_states = (
            weights.output[:, None] * grad_step_logits[:, None]
            + weights.attention[:, None] * grad_attn_scores[:, None]
        )
        grad_outputs = _stack_bidirectional(*np.split(grad_states, 2, axis=1))

        grad_input_projs = []
        grad_recurrent = np.zeros_like(weights.recurrent)
        grad_state = 0
        for grad_output, (state, update, reset, candidate_proj, candidate) in zip(
            grad_outputs[::-1], self._steps[::-1]
        ):
            grad_state = grad_state + grad_output
            grad_update = grad_state * (candidate - state) * update * (1 - update)
            grad_candidate = grad_state * update * (1 - candidate**2)
            grad_reset = grad_candidate * candidate_proj * reset * (1 - reset)
            grad_input_projs.append(
                np.concatenate([grad_update, grad_reset, grad_candidate], axis=1)
            )
            grad_hidden_proj = np.concatenate(
                [grad_update, grad_reset, grad_candidate * reset], axis=1
            )
            grad_recurrent += grad_hidden_proj @ state.swapaxes(-1, -2)
            grad_state = (
                grad_state * (1 - update)
                + weights.recurrent.swapaxes(-1, -2) @ grad_hidden_proj
            )
        grad_gates = np.stack(grad_input_projs[::-1])

        grad_inputs = weights.inputs.swapaxes(-1, -2) @ grad_gates
        grad_weights = Weights(
            inputs=(grad_gates @ self._inputs.swapaxes(-1, -2)).sum(axis=0),
            recurrent=grad_recurrent,
            gate_bias=grad_gates.sum(axis=(0, -1))[..., None],
            attention=np.einsum("ths,ts->h", self._states, grad_attn_scores),
            output=np.einsum("ths,ts->h", self._states, grad_step_logits),
            bias=grad_logits.sum(keepdims=True),
        )
        return grad_weights, grad_inputs[:, 0] + grad_inputs[::-1, 1]


class Adam:
    """The Adam optimizer (Kingma and Ba, 2015). Updates the given weight arrays in place."""

    def __init__(self, weights: Weights) -> None:
        self._weights, self._steps = weights, 0
        self._moments = [np.zeros((2, *param.shape), param.dtype) for param in weights]

    def step(self, gradients: Weights, learning_rate: float) -> None:
        """Apply one update, changing each weight by at most about ``learning_rate``."""
        self._steps += 1
        for param, (mean, mean_sq), grad in zip(
            self._weights, self._moments, gradients
        ):
            mean += 0.1 * (grad - mean)
            mean_sq += 0.001 * (grad**2 - mean_sq)
            param -= (
                learning_rate
                * mean
                / (1 - 0.9**self._steps)
                / (np.sqrt(mean_sq / (1 - 0.999**self._steps)) + 1e-8)
            )


def _stack_bidirectional(forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
    return np.stack([forward, backward[::-1]], axis=1)
