"""Bidirectional gated recurrent network in numpy, with backpropagation through time.

Arrays are laid out features first, ``(direction, feature, sequence)``, so that each step
works on long contiguous rows of many sequences at once. Inputs come as gate values: an
embedding table holds, per symbol and direction, what the symbol adds to the update gate,
the reset gate and the candidate state.
"""

from __future__ import annotations

import numpy as np


def new_weights(hidden: int, rng: np.random.Generator) -> np.ndarray:
    """Recurrent weights of both directions, ``(2, 3 * hidden, hidden)``."""
    return (rng.standard_normal((2, 3 * hidden, hidden)) / np.sqrt(hidden)).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """In place."""
    x *= 0.5
    np.tanh(x, out=x)
    x += 1
    x *= 0.5
    return x


def run(table: np.ndarray, weights: np.ndarray, symbols: np.ndarray, alive: np.ndarray,
        trace: list | None = None) -> np.ndarray:
    """States ``(step, 2, hidden, sequence)`` of both directions at every position.

    ``table`` is ``(2, 3 * hidden, symbol)``; ``symbols`` and ``alive`` are ``(step, sequence)``.
    Where ``alive`` is 0 a sequence has no symbol and its state is zero. ``trace`` collects
    what ``gradients`` needs.
    """
    steps, count = symbols.shape
    hidden = weights.shape[2]
    states = np.empty((steps, 2, hidden, count), np.float32)
    state = np.zeros((2, hidden, count), np.float32)
    gates = np.empty((2, 3 * hidden, count), np.float32)
    inner = np.empty_like(gates)
    full = bool(alive.all())
    for step in range(steps):
        places = (step, steps - 1 - step)
        for way, place in enumerate(places):
            np.take(table[way], symbols[place], axis=1, out=gates[way], mode="clip")
        np.matmul(weights, state, out=inner)
        both = gates[:, :2 * hidden]
        both += inner[:, :2 * hidden]
        _sigmoid(both)
        keep, reset = both[:, :hidden], both[:, hidden:]
        new = reset * inner[:, 2 * hidden:]
        new += gates[:, 2 * hidden:]
        np.tanh(new, out=new)
        if trace is not None:
            trace.append((state, keep.copy(), reset.copy(), new.copy(), inner[:, 2 * hidden:].copy()))
        state = state - new
        state *= keep
        state += new
        if not full:
            for way, place in enumerate(places):
                state[way] *= alive[place]
        for way, place in enumerate(places):
            states[place, way] = state[way]
    return states


def gradients(weights: np.ndarray, trace: list, alive: np.ndarray,
              outer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the gate inputs ``(step, 2, 3 * hidden, sequence)`` and of ``weights``.

    ``outer`` holds the loss gradient of every state that ``run`` returned.
    """
    steps, _, hidden, count = outer.shape
    to_gates = np.empty((steps, 2, 3 * hidden, count), np.float32)
    to_weights = np.zeros_like(weights)
    carried = np.zeros((2, hidden, count), np.float32)
    for step in reversed(range(steps)):
        places = (step, steps - 1 - step)
        before, keep, reset, new, inner = trace[step]
        arrived = np.stack([(carried[way] + outer[place, way]) * alive[place]
                            for way, place in enumerate(places)])
        to_new = arrived * (1 - keep) * (1 - new * new)
        to_keep = arrived * (before - new) * keep * (1 - keep)
        to_reset = to_new * inner * reset * (1 - reset)
        inside = np.concatenate([to_keep, to_reset, to_new * reset], axis=1)
        to_weights += inside @ before.transpose(0, 2, 1)
        carried = arrived * keep + weights.transpose(0, 2, 1) @ inside
        for way, place in enumerate(places):
            to_gates[place, way] = np.concatenate([to_keep[way], to_reset[way], to_new[way]])
    return to_gates, to_weights


class Adam:
    """Adam steps over a dict of parameters, with gradients limited in length."""

    def __init__(self, params: dict[str, np.ndarray], rate: float):
        self.params, self.rate, self.count = params, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in params.items()}
        self.square = {k: np.zeros_like(v) for k, v in params.items()}

    def step(self, grads: dict[str, np.ndarray]) -> None:
        self.count += 1
        norm = np.sqrt(sum(float((g * g).sum()) for g in grads.values()))
        scale = min(1.0, 5.0 / max(norm, 1e-12))
        rate = self.rate * np.sqrt(1 - 0.999 ** self.count) / (1 - 0.9 ** self.count)
        for key, grad in grads.items():
            grad = grad * scale
            self.mean[key] += 0.1 * (grad - self.mean[key])
            self.square[key] += 0.001 * (grad * grad - self.square[key])
            self.params[key] -= (rate * self.mean[key] / (np.sqrt(self.square[key]) + 1e-8)).astype(np.float32)
