"""A small character tagger: bidirectional LSTM with CRF transitions, trained and run in NumPy.

All functions work on many equally long windows at once: ``codes`` has a row per position and a
column per window.
"""

from __future__ import annotations

import numpy as np

ALPHABET = 128  # ASCII; every other character has the last code
HIDDEN = 20


def encode(points: np.ndarray) -> np.ndarray:
    """Character classes of Unicode code points."""
    return np.minimum(points, ALPHABET - 1).astype(np.int64)


def new_model(tags: int, seed: int = 7) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    draw = lambda *shape: rng.normal(0, 0.2, shape).astype(np.float32)
    model = {f"{side}_{name}": value for side in ("fw", "bw") for name, value in
             (("x", draw(ALPHABET, 4 * HIDDEN)), ("h", draw(HIDDEN, 4 * HIDDEN)))}
    return model | {"out": draw(2 * HIDDEN, tags), "bias": np.zeros(tags, np.float32),
                    "step": np.zeros((tags, tags), np.float32)}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _run(x: np.ndarray, codes: np.ndarray, h_weights: np.ndarray) -> tuple[np.ndarray, list]:
    """Hidden states for each position, and what the backward pass needs."""
    n = codes.shape[1]
    h, c = np.zeros((n, HIDDEN), np.float32), np.zeros((n, HIDDEN), np.float32)
    states, kept = [], []
    for row in codes:
        z = x[row] + h @ h_weights
        gates, new = _sigmoid(z[:, :3 * HIDDEN]), np.tanh(z[:, 3 * HIDDEN:])
        i, f, o = np.split(gates, 3, axis=1)
        before, h_before = c, h
        c = f * c + i * new
        squashed = np.tanh(c)
        h = o * squashed
        states.append(h)
        kept.append((i, f, o, new, before, squashed, h_before))
    return np.stack(states), kept


def _back(codes: np.ndarray, kept: list, h_weights: np.ndarray, slope: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the input and recurrent weights from the slope at each hidden state."""
    gx, gh = np.zeros((ALPHABET, 4 * HIDDEN), np.float32), np.zeros_like(h_weights)
    dh = dc = np.zeros_like(slope[0])
    for t in range(len(codes) - 1, -1, -1):
        i, f, o, new, before, squashed, h_before = kept[t]
        dh = dh + slope[t]
        dc = dc + dh * o * (1 - squashed ** 2)
        dz = np.concatenate([dc * new * i * (1 - i), dc * before * f * (1 - f), dh * squashed * o * (1 - o),
                             dc * i * (1 - new ** 2)], axis=1)
        np.add.at(gx, codes[t], dz)
        gh += h_before.T @ dz
        dh, dc = dz @ h_weights.T, dc * f
    return gx, gh


def scores(model: dict[str, np.ndarray], codes: np.ndarray) -> np.ndarray:
    """Score of every tag at every position of every window."""
    ahead, _ = _run(model["fw_x"], codes, model["fw_h"])
    behind, _ = _run(model["bw_x"], codes[::-1], model["bw_h"])
    return np.concatenate([ahead, behind[::-1]], axis=2) @ model["out"] + model["bias"]


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + np.squeeze(top, axis)


def _crf_slopes(emit: np.ndarray, step: np.ndarray, tags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slopes of the negative log likelihood of ``tags``: expected less observed counts."""
    length, n, size = emit.shape
    ahead, behind = np.empty_like(emit), np.zeros_like(emit)
    ahead[0] = emit[0]
    for t in range(1, length):
        ahead[t] = _log_sum(ahead[t - 1][:, :, None] + step, 1) + emit[t]
    for t in range(length - 2, -1, -1):
        behind[t] = _log_sum(step + (emit[t + 1] + behind[t + 1])[:, None, :], 2)
    total = _log_sum(ahead[-1], 1)
    of_emit = np.exp(ahead + behind - total[None, :, None])
    both = ahead[:-1, :, :, None] + step + (emit[1:] + behind[1:])[:, :, None, :] - total[None, :, None, None]
    of_step = np.exp(both).sum(axis=(0, 1))
    np.add.at(of_step, (tags[:-1].ravel(), tags[1:].ravel()), -1)
    of_emit[np.arange(length)[:, None], np.arange(n), tags] -= 1
    return of_emit.astype(np.float32), of_step.astype(np.float32)


def train(codes: np.ndarray, tags: np.ndarray, n_tags: int, epochs: int = 20, batch: int = 128,
          rate: float = 0.02, seed: int = 7) -> dict[str, np.ndarray]:
    """Fit by Adam on shuffled batches of windows."""
    model, rng = new_model(n_tags, seed), np.random.default_rng(seed)
    first = {k: np.zeros_like(v) for k, v in model.items()}
    second = {k: np.zeros_like(v) for k, v in model.items()}
    step = 0
    for _ in range(epochs):
        order = rng.permutation(codes.shape[1])
        for at in range(0, len(order), batch):
            x, y = codes[:, order[at:at + batch]], tags[:, order[at:at + batch]]
            ahead, kept = _run(model["fw_x"], x, model["fw_h"])
            behind, kept_back = _run(model["bw_x"], x[::-1], model["bw_h"])
            both = np.concatenate([ahead, behind[::-1]], axis=2)
            slope, of_step = _crf_slopes(both @ model["out"] + model["bias"], model["step"], y)
            slope /= x.shape[1]
            flat = slope.reshape(-1, n_tags)
            down = slope @ model["out"].T
            grads = {"out": both.reshape(-1, 2 * HIDDEN).T @ flat, "bias": flat.sum(axis=0), "step": of_step / x.shape[1]}
            grads["fw_x"], grads["fw_h"] = _back(x, kept, model["fw_h"], down[:, :, :HIDDEN])
            grads["bw_x"], grads["bw_h"] = _back(x[::-1], kept_back, model["bw_h"], down[::-1, :, HIDDEN:])
            step += 1
            for k, g in grads.items():
                g = np.clip(g, -5, 5)
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g * g
                model[k] = model[k] - rate * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-6)
    return model


def decode(model: dict[str, np.ndarray], codes: np.ndarray) -> np.ndarray:
    """The best tag sequence of every window."""
    emit, step = scores(model, codes), model["step"]
    best, came = emit[0], []
    for row in emit[1:]:
        through = best[:, :, None] + step
        came.append(through.argmax(axis=1))
        best = through.max(axis=1) + row
    tags = [best.argmax(axis=1)]
    for back in reversed(came):
        tags.append(back[np.arange(len(tags[-1])), tags[-1]])
    return np.stack(tags[::-1])
