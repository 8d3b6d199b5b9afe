"""NumPy implementation of a bidirectional GRU with attention pooling, backpropagation and an Adam optimiser.

Arrays have shape (step, direction, unit, window), so each operation is vectorised over both directions and a
batch of windows. The backward direction processes the steps in reverse.
"""

from typing import NamedTuple

import numpy as np

Weights = dict[str, np.ndarray]


class ForwardPass(NamedTuple):
    """The logit of each window, and the activations cached for the backward pass."""

    logits: np.ndarray
    attention: np.ndarray
    values: np.ndarray
    inputs: np.ndarray
    states: np.ndarray
    steps: list[tuple[np.ndarray, np.ndarray, np.ndarray]]


def init_weights(input_dim: int, units: int, rng: np.random.Generator) -> Weights:
    """Initialise weights. Rows of `input`, `state` and `bias` are ordered update gate, reset gate, candidate state."""

    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

    return {
        "input": sample_normal(2, 3 * units, input_dim),
        "state": sample_normal(2, 3 * units, units) / 2,
        "bias": np.zeros((2, 3 * units, 1), np.float32),
        # Projects each state to an attention score and a value. Pooling values equals pooling states, then projecting.
        "readout": sample_normal(2, 2, units),
        "offset": np.zeros(1, np.float32),
    }


def forward(
    weights: Weights,
    embeddings: np.ndarray,
    mask: np.ndarray,
    for_training: bool = False,
) -> ForwardPass:
    """Run a forward pass on `embeddings` of shape (step, window, input). Attention skips padding (`mask` is false)."""
    seq_len, batch_size, _ = embeddings.shape
    units = weights["state"].shape[-1]
    inputs = np.stack([embeddings, embeddings[::-1]], axis=1).swapaxes(2, 3)
    states = np.zeros((seq_len + 1, 2, units, batch_size), embeddings.dtype)
    step_cache = []
    for step in range(seq_len):
        input_proj = weights["input"] @ inputs[step] + weights["bias"]
        state_proj = weights["state"] @ states[step]
        gates = sigmoid(input_proj[:, : 2 * units] + state_proj[:, : 2 * units])
        candidate = np.tanh(
            input_proj[:, 2 * units :] + gates[:, units:] * state_proj[:, 2 * units :]
        )
        states[step + 1] = states[step] + gates[:, :units] * (candidate - states[step])
        if for_training:
            step_cache.append((gates, candidate, state_proj[:, 2 * units :]))
    readout = weights["readout"] @ states[1:]
    scores, values = (readout[:, 0] + readout[::-1, 1]).swapaxes(0, 1)
    scores = np.where(mask, scores, -1e9)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    return ForwardPass(
        (attention * values).sum(axis=0) + weights["offset"],
        attention,
        values,
        inputs,
        states,
        step_cache,
    )


def backward(
    weights: Weights, cache: ForwardPass, d_logits: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Backpropagate through time and return the loss gradients for the weights and the input embeddings."""
    units = weights["state"].shape[-1]
    d_values = cache.attention * d_logits
    d_scores = d_values * (cache.values - (cache.logits - weights["offset"]))
    d_readout = np.stack([d_scores, d_values], axis=1)
    d_readout = np.stack([d_readout, d_readout[::-1]], axis=1)
    d_states = weights["readout"].mT @ d_readout
    d_input_proj, d_state_proj = np.zeros(
        (2, len(cache.steps), 2, 3 * units, len(d_logits)), d_states.dtype
    )
    d_state = 0
    for step, (gates, candidate, candidate_proj) in reversed(
        list(enumerate(cache.steps))
    ):
        d_state = d_state + d_states[step]
        update, reset = gates[:, :units], gates[:, units:]
        d_candidate = d_state * update * (1 - candidate**2)
        d_gates = np.concatenate(
            [d_state * (candidate - cache.states[step]), d_candidate * candidate_proj],
            axis=1,
        )
        d_input_proj[step, :, : 2 * units] = d_state_proj[step, :, : 2 * units] = (
            d_gates * gates * (1 - gates)
        )
        d_input_proj[step, :, 2 * units :], d_state_proj[step, :, 2 * units :] = (
            d_candidate,
            d_candidate * reset,
        )
        d_state = d_state * (1 - update) + weights["state"].mT @ d_state_proj[step]
    d_inputs = d_input_proj.mT @ weights["input"]
    gradients = {
        "input": (d_input_proj @ cache.inputs.mT).sum(axis=0),
        "state": (d_state_proj @ cache.states[:-1].mT).sum(axis=0),
        "bias": d_input_proj.sum(axis=(0, 3))[..., None],
        "readout": (d_readout @ cache.states[1:].mT).sum(axis=0),
        "offset": d_logits.sum(keepdims=True),
    }
    return gradients, d_inputs[:, 0] + d_inputs[::-1, 1]


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class Adam:
    """Adam optimiser (Kingma and Ba, 2015). Updates weights in place."""

    def __init__(self, weights: Weights, rate: float):
        self._weights = weights
        self._rate = rate
        self._steps = 0
        self._moments = {
            name: (np.zeros_like(value), np.zeros_like(value))
            for name, value in weights.items()
        }

    def step(self, gradients: Weights) -> None:
        self._steps += 1
        step_size = (
            self._rate * (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            self._weights[name] -= (
                step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
