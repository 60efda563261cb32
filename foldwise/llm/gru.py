"""A bidirectional gated recurrent network over bytes, in numpy.

Every position gets a probability for each label. Arrays are laid out as
(features, sequences), and sequences come sorted from long to short, so the ones
still running at a step are the first columns.
"""

from __future__ import annotations

import numpy as np

HIDDEN = 16


def start_weights(labels: int, hidden: int = HIDDEN, seed: int = 7) -> dict[str, np.ndarray]:
    """Random weights: per direction byte inputs, recurrent and output matrices."""
    rng = np.random.default_rng(seed)
    draw = lambda *shape: (rng.normal(size=shape) * 0.3).astype(np.float32)
    out = {"bias": np.zeros((labels, 1), np.float32)}
    for side in ("ahead", "back"):
        out |= {f"{side}_in": draw(3 * hidden, 256), f"{side}_turn": draw(3 * hidden, hidden), f"{side}_out": draw(labels, hidden)}
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _run(weights, side, data, running, keep=None):
    """Yields (step, states) along one direction; ``keep`` collects what learning needs."""
    inputs, turn = weights[f"{side}_in"], weights[f"{side}_turn"]
    hidden = turn.shape[1]
    state = np.zeros((hidden, data.shape[1]), np.float32)
    steps = range(len(running)) if side == "ahead" else range(len(running) - 1, -1, -1)
    for t in steps:
        n = running[t]
        old = state[:, :n].copy() if keep is not None else state[:, :n]
        given, own = np.take(inputs, data[t, :n], axis=1), turn @ old
        gates = _sigmoid(given[: 2 * hidden] + own[: 2 * hidden])
        hold, reset = gates[:hidden], gates[hidden:]
        new = np.tanh(given[2 * hidden :] + reset * own[2 * hidden :])
        state[:, :n] = new + hold * (old - new)
        if keep is not None:
            keep[t] = old, own, hold, reset, new, state[:, :n].copy()
        yield t, state[:, :n]


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=0))
    return x / x.sum(axis=0)


def pooled(weights: dict[str, np.ndarray], data: np.ndarray, running: np.ndarray) -> np.ndarray:
    """Sum over all positions of the label probabilities: (labels, sequences).

    ``data`` is (steps, sequences) of bytes and ``running`` the number of
    sequences that reach each step.
    """
    scores = [None] * len(running)
    for t, state in _run(weights, "ahead", data, running):
        scores[t] = weights["ahead_out"] @ state + weights["bias"]
    total = np.zeros((len(weights["bias"]), data.shape[1]), np.float32)
    for t, state in _run(weights, "back", data, running):
        total[:, : running[t]] += _softmax(scores[t] + weights["back_out"] @ state)
    return total


def gradients(weights, data, running, labels):
    """Mean cross-entropy over all positions and its gradients, by backpropagation through time."""
    grads = {k: np.zeros_like(v) for k, v in weights.items()}
    kept = {"ahead": {}, "back": {}}
    for side in kept:
        for _ in _run(weights, side, data, running, kept[side]):
            pass
    count, loss, errors = float(sum(running)), 0.0, {}
    for t, n in enumerate(running):
        p = _softmax(weights["bias"] + sum(weights[f"{side}_out"] @ kept[side][t][5] for side in kept))
        at = labels[:n], np.arange(n)
        loss -= float(np.log(p[at] + 1e-9).sum()) / count
        p[at] -= 1
        errors[t] = p / count
        grads["bias"] += errors[t].sum(axis=1, keepdims=True)
    for side, steps in kept.items():
        turn, out = weights[f"{side}_turn"], weights[f"{side}_out"]
        hidden = turn.shape[1]
        later = np.zeros((hidden, data.shape[1]), np.float32)
        for t in sorted(steps, reverse=side == "ahead"):
            n = running[t]
            old, own, hold, reset, new, state = steps[t]
            grads[f"{side}_out"] += errors[t] @ state.T
            d = later[:, :n] + out.T @ errors[t]
            d_new = d * (1 - hold) * (1 - new * new)
            d_hold = d * (old - new) * hold * (1 - hold)
            d_reset = d_new * own[2 * hidden :] * reset * (1 - reset)
            d_own = np.concatenate([d_hold, d_reset, d_new * reset])
            d_given = np.concatenate([d_hold, d_reset, d_new])
            grads[f"{side}_turn"] += d_own @ old.T
            np.add.at(grads[f"{side}_in"].T, data[t, :n], d_given.T)
            later[:, :n] = d * hold + turn.T @ d_own
    return loss, grads


def train(data: np.ndarray, labels: np.ndarray, n_labels: int, steps: int = 250, batch: int = 256, rate: float = 0.02, seed: int = 7) -> dict[str, np.ndarray]:
    """Weights fitted with Adam to sequences of equal length: ``data`` is (steps, sequences)."""
    weights, rng = start_weights(n_labels, seed=seed), np.random.default_rng(seed)
    mean = {k: np.zeros_like(v) for k, v in weights.items()}
    square = {k: np.zeros_like(v) for k, v in weights.items()}
    for step in range(1, steps + 1):
        chosen = rng.integers(0, data.shape[1], batch)
        _, grads = gradients(weights, data[:, chosen], [batch] * len(data), labels[chosen])
        pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        for k, g in grads.items():
            mean[k] += 0.1 * (g - mean[k])
            square[k] += 0.01 * (g * g - square[k])
            weights[k] -= (pace * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
    return weights
