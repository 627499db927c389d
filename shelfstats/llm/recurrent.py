"""Forward and backward passes of a bidirectional GRU with attention pooling.

Arrays have shape (step, direction, feature, window). Putting the window (batch) axis last keeps each gate contiguous
and lets one NumPy call advance both directions of all windows by one step.
"""

from dataclasses import dataclass

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialize random weights.

    Each direction has ``hidden_size`` rows for each of the update gate, reset gate and candidate state.
    """
    weights = {
        "input": rng.normal(0, input_size**-0.5, (2, 3 * hidden_size, input_size)),
        "recurrent": rng.normal(
            0, 0.5 * hidden_size**-0.5, (2, 3 * hidden_size, hidden_size)
        ),
        "gate_bias": np.zeros((2, 3 * hidden_size, 1)),
        "attention": rng.normal(0, 0.5, 2 * hidden_size),
        "output": rng.normal(0, 0.5, 2 * hidden_size),
        "output_bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


@dataclass(frozen=True)
class ForwardPass:
    """The logit of each window and the cached activations needed by :func:`backward`."""

    logits: np.ndarray
    pooled: np.ndarray
    attention: np.ndarray
    states: np.ndarray
    steps: list[tuple[np.ndarray, ...]]


def forward(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray, remember: bool = False
) -> ForwardPass:
    """Run the forward pass on ``inputs`` (step, feature, window), skipping positions where ``mask`` is false.

    Set ``remember`` to cache the per-step activations for :func:`backward`.
    """
    n_steps, _, n_windows = inputs.shape
    hidden_size = weights["recurrent"].shape[-1]
    step_masks = np.stack([mask, mask[::-1]], axis=1)[:, :, None].astype(inputs.dtype)
    state = np.zeros((2, hidden_size, n_windows), inputs.dtype)
    states = np.empty((n_steps, 2 * hidden_size, n_windows), inputs.dtype)
    step_cache = []
    for step in range(n_steps):
        step_input = inputs[[step, -1 - step]]
        input_proj = weights["input"] @ step_input + weights["gate_bias"]
        hidden_proj = weights["recurrent"] @ state
        gates = sigmoid(input_proj[:, :-hidden_size] + hidden_proj[:, :-hidden_size])
        update = gates[:, :hidden_size] * step_masks[step]
        reset = gates[:, hidden_size:]
        candidate = np.tanh(
            input_proj[:, -hidden_size:] + reset * hidden_proj[:, -hidden_size:]
        )
        if remember:
            step_cache.append(
                (
                    step_input,
                    state,
                    update,
                    reset,
                    candidate,
                    hidden_proj[:, -hidden_size:],
                )
            )
        state = state + update * (candidate - state)
        states[step, :hidden_size], states[-1 - step, hidden_size:] = state

    attn_scores = np.where(mask, weights["attention"] @ states, -np.inf)
    attention = np.exp(attn_scores - attn_scores.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = np.einsum("tn,thn->hn", attention, states)
    return ForwardPass(
        weights["output"] @ pooled + weights["output_bias"],
        pooled,
        attention,
        states,
        step_cache,
    )


def backward(
    weights: Weights, cache: ForwardPass, d_logits: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Compute weight and input gradients by backpropagating through a forward pass run with ``remember=True``."""
    n_steps = len(cache.steps)
    hidden_size = weights["recurrent"].shape[-1]
    d_pooled = np.outer(weights["output"], d_logits)
    d_attn_scores = cache.attention * np.einsum(
        "hn,thn->tn", d_pooled, cache.states - cache.pooled
    )
    d_states = (
        cache.attention[:, None] * d_pooled
        + d_attn_scores[:, None] * weights["attention"][:, None]
    )

    gradients = {
        name: np.zeros_like(weights[name])
        for name in ("input", "recurrent", "gate_bias")
    }
    gradients["attention"] = np.einsum("tn,thn->h", d_attn_scores, cache.states)
    gradients["output"] = cache.pooled @ d_logits
    gradients["output_bias"] = d_logits.sum(keepdims=True)

    d_inputs = np.zeros(
        (n_steps, weights["input"].shape[-1], len(d_logits)), d_states.dtype
    )
    d_state = 0
    for step in reversed(range(n_steps)):
        step_input, prev_state, update, reset, candidate, hidden_proj = cache.steps[
            step
        ]
        d_state = d_state + np.stack(
            [d_states[step, :hidden_size], d_states[-1 - step, hidden_size:]]
        )
        d_candidate = d_state * update * (1 - candidate**2)
        d_update = d_state * (candidate - prev_state) * update * (1 - update)
        d_reset = d_candidate * hidden_proj * reset * (1 - reset)
        d_input_proj = np.concatenate([d_update, d_reset, d_candidate], axis=1)
        d_hidden_proj = np.concatenate([d_update, d_reset, d_candidate * reset], axis=1)
        gradients["input"] += d_input_proj @ step_input.mT
        gradients["recurrent"] += d_hidden_proj @ prev_state.mT
        gradients["gate_bias"] += d_input_proj.sum(axis=2, keepdims=True)
        d_input_fwd, d_input_bwd = weights["input"].mT @ d_input_proj
        d_inputs[step] += d_input_fwd
        d_inputs[-1 - step] += d_input_bwd
        d_state = d_state * (1 - update) + weights["recurrent"].mT @ d_hidden_proj
    return gradients, d_inputs


class Adam:
    """The Adam optimizer (Kingma and Ba). Updates a dictionary of weights in place."""

    def __init__(self, weights: Weights):
        self._weights = weights
        self._moments = {
            name: (np.zeros_like(values), np.zeros_like(values))
            for name, values in weights.items()
        }
        self._steps = 0

    def step(self, gradients: Weights, learning_rate: float) -> None:
        """Apply one optimization step, changing each weight by at most about ``learning_rate``."""
        self._steps += 1
        learning_rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            self._weights[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
