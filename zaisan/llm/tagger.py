"""A character tagger: a bidirectional LSTM under a linear-chain CRF, in numpy.

Both directions are computed side by side, the second one on the reversed text.
"""

from __future__ import annotations

import numpy as np

#: Classes of characters: 0 for none, one for all digits, one for white space, one for
#: everything beyond ASCII; letters regardless of case and signs each have their own.
CLASSES = np.array([2 if c < 33 else 3 if chr(c).isdigit() else ord(chr(c).lower()) - 29 for c in range(128)] + [1], np.uint8)
SIZE = int(CLASSES.max()) + 1
DIGIT, AT = int(CLASSES[ord("0")]), int(CLASSES[ord("@")])
BLOCKED = -1e4  # score of a transition that can't be


def classes_of(text: str) -> np.ndarray:
    """The class of every code point."""
    return CLASSES[np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32), 128)]


def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


class Tagger:
    """Finds spans of the given kinds; tag 0 is outside, then come a first and a further tag for each kind."""

    def __init__(self, kinds: tuple[str, ...], hidden: int = 16, seed: int = 1) -> None:
        self.kinds, self.hidden = kinds, hidden
        self.random = np.random.default_rng(seed)
        tags = 1 + 2 * len(kinds)
        draw = lambda *shape: self.random.normal(0, 0.2, shape).astype(np.float32)
        self.weights = {"input": draw(2, SIZE, 4 * hidden), "inner": draw(2, hidden, 4 * hidden),
                        "output": draw(2, hidden, tags), "bias": np.zeros(tags, np.float32), "step": draw(tags, tags)}
        self.weights["input"][:, :, hidden:2 * hidden] += 1  # remember by default
        further = np.arange(2, tags, 2)
        self.blocked = np.zeros((tags, tags), np.float32)
        self.blocked[:, further] = BLOCKED  # a further tag follows only the first or further one of its kind
        self.blocked[further, further] = self.blocked[further - 1, further] = 0

    def _states(self, codes: np.ndarray, keep: bool = False):
        """States of both directions for codes by (place, window); with all gates if they are to be kept."""
        w, n = self.weights, self.hidden
        both = np.stack([codes, codes[::-1]], 1)
        steps, _, many = both.shape
        h = c = np.zeros((2, many, n), np.float32)
        states, gates, cells = np.empty((steps, 2, many, n), np.float32), [], [c]
        side = np.arange(2)[:, None]
        for t in range(steps):
            z = w["input"][side, both[t]]
            z += h @ w["inner"]
            z[..., :3 * n] *= 0.5
            np.tanh(z, out=z)
            z[..., :3 * n] *= 0.5
            z[..., :3 * n] += 0.5  # in, remember and out as logistic gates
            c = z[..., n:2 * n] * c + z[..., :n] * z[..., 3 * n:]
            h = z[..., 2 * n:3 * n] * np.tanh(c)
            states[t] = h
            if keep:
                gates.append(z)
                cells.append(c)
        return (states, both, gates, cells) if keep else states

    def _scores(self, states: np.ndarray) -> np.ndarray:
        out = self.weights["output"]
        return states[:, 0] @ out[0] + states[::-1, 1] @ out[1] + self.weights["bias"]

    def gradients(self, codes: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of the tags, and its slope by every weight."""
        w, n = self.weights, self.hidden
        states, both, gates, cells = self._states(codes, keep=True)
        scores, step = self._scores(states), w["step"] + self.blocked
        steps, many, kinds = scores.shape
        ahead, back = np.empty_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0] + self.blocked[0]
        for t in range(1, steps):
            ahead[t] = log_sum(ahead[t - 1][:, :, None] + step, 1) + scores[t]
        for t in range(steps - 2, -1, -1):
            back[t] = log_sum(step + (scores[t + 1] + back[t + 1])[:, None, :], 2)
        total = log_sum(ahead[-1], 1)
        slope = np.exp(ahead + back - total[:, None])
        place, window = np.indices(tags.shape)
        right = scores[place, window, tags].sum() + step[tags[:-1], tags[1:]].sum()
        slope[place, window, tags] -= 1
        slope /= many
        pairs = np.exp(ahead[:-1, :, :, None] + step + (scores[1:] + back[1:])[:, :, None, :] - total[:, None, None])
        by = {"step": pairs.sum((0, 1))}
        np.subtract.at(by["step"], (tags[:-1], tags[1:]), 1)
        by["step"] /= many
        by["bias"] = slope.sum((0, 1))
        flat = slope.reshape(-1, kinds)
        by["output"] = np.stack([states[:, 0].reshape(-1, n).T @ flat, states[::-1, 1].reshape(-1, n).T @ flat])
        outer = np.stack([slope @ w["output"][0].T, (slope @ w["output"][1].T)[::-1]], 1)
        dh = dc = np.zeros((2, many, n), np.float32)
        inward = np.empty((steps, 2, many, 4 * n), scores.dtype)
        for t in range(steps - 1, -1, -1):
            i, f, o, g = (gates[t][..., k * n:(k + 1) * n] for k in range(4))
            dh, bent = dh + outer[t], np.tanh(cells[t + 1])
            dc = dc + dh * o * (1 - bent * bent)
            dz = inward[t]
            np.concatenate([dc * g * i * (1 - i), dc * cells[t] * f * (1 - f), dh * bent * o * (1 - o),
                            dc * i * (1 - g * g)], -1, out=dz)
            dh, dc = dz @ w["inner"].transpose(0, 2, 1), dc * f
        by["inner"] = np.stack([states[:-1, k].reshape(-1, n).T @ inward[1:, k].reshape(-1, 4 * n) for k in (0, 1)])
        one = np.eye(SIZE, dtype=scores.dtype)
        by["input"] = np.stack([one[both[:, k].ravel()].T @ inward[:, k].reshape(-1, 4 * n) for k in (0, 1)])
        return float(total.sum() - right) / many, by

    def fit(self, codes: np.ndarray, tags: np.ndarray, rounds: int = 1000, many: int = 64, rate: float = 0.01) -> None:
        """Learns from windows (one per column) by Adam."""
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for k in range(1, rounds + 1):
            chosen = self.random.integers(0, codes.shape[1], many)
            _, slopes = self.gradients(codes[:, chosen], tags[:, chosen])
            size = np.sqrt(sum(float((s * s).sum()) for s in slopes.values()))
            now = rate * min(1.0, 2 * (1 - k / (rounds + 1)))
            for name, s in slopes.items():
                s = s / max(1.0, size / 5)
                mean[name] += 0.1 * (s - mean[name])
                square[name] += 0.01 * (s * s - square[name])
                self.weights[name] -= (now * (mean[name] / (1 - 0.9 ** k))
                                       / (np.sqrt(square[name] / (1 - 0.99 ** k)) + 1e-8)).astype(np.float32)

    def spans(self, codes: np.ndarray) -> list[tuple[int, int, int, str, float]]:
        """``(window, start, end, kind, score)`` of the likeliest tags of each window.

        The score sums how far the tags exceed being outside.
        """
        scores, step = self._scores(self._states(codes)), self.weights["step"] + self.blocked
        steps, many, _ = scores.shape
        value, origin = scores[0] + self.blocked[0], np.zeros(scores.shape, np.int8)
        for t in range(1, steps):
            ways = value[:, None, :] + step.T
            origin[t] = ways.argmax(2)
            value = ways.max(2) + scores[t]
        tags = np.empty((steps, many), np.int64)
        tags[-1] = value.argmax(1)
        each = np.arange(many)
        for t in range(steps - 1, 0, -1):
            tags[t - 1] = origin[t, each, tags[t]]
        found = []
        for start, window in zip(*np.nonzero(tags % 2)):
            tag, end = tags[start, window], start + 1
            while end < steps and tags[end, window] == tag + 1:
                end += 1
            margin = scores[start:end, window].max(1) - scores[start:end, window, 0]
            found.append((int(window), int(start), int(end), self.kinds[tag // 2], float(margin.sum())))
        return found
