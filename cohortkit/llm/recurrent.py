"""A bidirectional GRU (Cho et al., 2014) with attention pooling that outputs one logit per window.

Arrays have shape (step, feature, window), so every operation is vectorized across windows. Both
directions are computed together, stacked on an extra axis of length two.
"""

from collections.abc import Callable

import numpy as np

from cohortkit.llm.learning import Weights, random_weights, sigmoid

BackwardFn = Callable[[np.ndarray], tuple[Weights, np.ndarray]]


def init_weights(
    rng: np.random.Generator, input_size: int, hidden_size: int
) -> Weights:
    """Initialize the weights. Gate matrix rows are ordered reset, update, candidate state."""
    return {
        "input": random_weights(rng, input_size**-0.5, 2, 3 * hidden_size, input_size),
        "recurrent": random_weights(
            rng, 0.5 * hidden_size**-0.5, 2, 3 * hidden_size, hidden_size
        ),
        "bias": np.zeros((2, 3 * hidden_size, 1), np.float32),
        "attention": random_weights(rng, 0.1, 2 * hidden_size),
        "output": random_weights(rng, 0.3, 2 * hidden_size),
        "output_bias": np.zeros(1, np.float32),
    }


def forward(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray, training: bool = False
) -> tuple[np.ndarray, BackwardFn]:
    """Return one logit per window and a backward function.

    Attention ignores the steps where `mask` is false. The backward function maps logit gradients
    to weight and input gradients. It is valid only when training.
    """
    n_steps, _, n_windows = inputs.shape
    hidden_size = weights["recurrent"].shape[-1]
    stacked_inputs = _stack_bidirectional(inputs, inputs)
    hidden = np.zeros((n_steps + 1, 2, hidden_size, n_windows), inputs.dtype)
    cache = []
    for step, state in enumerate(hidden[:-1]):
        x_proj = weights["input"] @ stacked_inputs[step] + weights["bias"]
        h_proj = weights["recurrent"] @ state
        gates = sigmoid(x_proj[:, :-hidden_size] + h_proj[:, :-hidden_size])
        reset, update = gates[:, :hidden_size], gates[:, hidden_size:]
        candidate = np.tanh(x_proj[:, -hidden_size:] + reset * h_proj[:, -hidden_size:])
        hidden[step + 1] = state + update * (candidate - state)
        if training:
            cache.append((reset, update, candidate, h_proj[:, -hidden_size:]))

    states = np.concatenate([hidden[1:, 0], hidden[:0:-1, 1]], axis=1)
    scores = np.where(mask, weights["attention"] @ states, np.float32(-1e4))
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    step_logits = weights["output"] @ states
    pooled = (attention * step_logits).sum(axis=0)

    def backward(grad_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        grad_step_logits = grad_logits * attention
        grad_scores = grad_step_logits * (step_logits - pooled)
        grad_states = (
            weights["output"][:, None] * grad_step_logits[:, None]
            + weights["attention"][:, None] * grad_scores[:, None]
        )
        grad_hidden = _stack_bidirectional(
            grad_states[:, :hidden_size], grad_states[:, hidden_size:]
        )
        grad_x_proj, grad_h_proj = np.empty(
            (2, n_steps, 2, 3 * hidden_size, n_windows), inputs.dtype
        )
        grad_state = np.zeros_like(hidden[0])
        for step in reversed(range(n_steps)):
            reset, update, candidate, h_proj_candidate = cache[step]
            grad_state = grad_state + grad_hidden[step]
            grad_candidate = grad_state * update * (1 - candidate**2)
            grad_reset = grad_candidate * h_proj_candidate * reset * (1 - reset)
            grad_update = (
                grad_state * (candidate - hidden[step]) * update * (1 - update)
            )
            grad_x_proj[step] = np.concatenate(
                [grad_reset, grad_update, grad_candidate], axis=1
            )
            grad_h_proj[step] = np.concatenate(
                [grad_reset, grad_update, grad_candidate * reset], axis=1
            )
            grad_state = (
                grad_state * (1 - update) + weights["recurrent"].mT @ grad_h_proj[step]
            )

        gradients = {
            "input": (grad_x_proj @ stacked_inputs.mT).sum(axis=0),
            "recurrent": (grad_h_proj @ hidden[:-1].mT).sum(axis=0),
            "bias": grad_x_proj.sum(axis=(0, 3))[..., None],
            "attention": np.einsum("sfw,sw->f", states, grad_scores),
            "output": np.einsum("sfw,sw->f", states, grad_step_logits),
            "output_bias": grad_logits.sum(keepdims=True),
        }
        grad_stacked_inputs = weights["input"].mT @ grad_x_proj
        return gradients, grad_stacked_inputs[:, 0] + grad_stacked_inputs[::-1, 1]

    return pooled + weights["output_bias"], backward


def _stack_bidirectional(
    forward_seq: np.ndarray, backward_seq: np.ndarray
) -> np.ndarray:
    return np.stack([forward_seq, backward_seq[::-1]], axis=1)
