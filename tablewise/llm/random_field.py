"""A linear-chain conditional random field: labels of words that depend on each other.

Chains are handled side by side.  They are sorted by length, longest first, so that the
words at one position of all chains that reach it are one slice of the arrays.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

NEVER = -1e4


def _positions(lengths: np.ndarray) -> np.ndarray:
    """Where the words of each position start, for chains of falling ``lengths``; the end comes last."""
    reach = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")  # chains longer than each position
    return np.append(0, np.cumsum(reach))


def _layout(chains: list[list]) -> tuple[np.ndarray, np.ndarray, list]:
    """(order of the chains, slices per position, all words in position order)."""
    lengths = np.array([len(c) for c in chains])
    order = np.argsort(-lengths, kind="stable")
    at = _positions(lengths[order])
    return order, at, [chains[c][t] for t in range(len(at) - 1) for c in order[: at[t + 1] - at[t]]]


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    most = x.max(axis=axis, keepdims=True)
    return (most + np.log(np.exp(x - most).sum(axis=axis, keepdims=True))).squeeze(axis)


@dataclass
class RandomField:
    """Weights per feature and label, and per pair of neighbouring labels.

    The words before and after a chain have label 0.
    """

    features: dict[str, int]
    weights: np.ndarray
    steps: np.ndarray

    def decode(self, chains: list[list[list[str]]]) -> list[list[int]]:
        """The likeliest labels of every chain (Viterbi); a chain is a list of words, a word a list of features."""
        if not chains:
            return []
        order, at, words = _layout(chains)
        known = [[self.features[f] for f in w if f in self.features] for w in words]
        flat = np.array([f for w in known for f in w] or [0])
        counts = np.array([len(w) for w in known])
        scores = np.zeros((len(words), len(self.steps)))
        if counts.any():
            np.add.at(scores, np.repeat(np.arange(len(words)), counts), self.weights[flat])
        back, now = [], scores[: at[1]] + self.steps[0]
        ends = [now]
        for t in range(1, len(at) - 1):
            ways = now[: at[t + 1] - at[t], :, None] + self.steps
            back.append(ways.argmax(axis=1))
            now = ways.max(axis=1) + scores[at[t] : at[t + 1]]
            ends.append(now)
        found: list[list[int]] = [[] for _ in chains]
        for place, chain in enumerate(order):
            last = len(chains[chain]) - 1
            label = int((ends[last][place] + self.steps[:, 0]).argmax())
            labels = [label]
            for t in range(last, 0, -1):
                label = int(back[t - 1][place, label])
                labels.append(label)
            found[chain] = labels[::-1]
        return found


def _expected(scores: np.ndarray, steps: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of every label at every word, and expected counts of pairs of labels."""
    last = len(at) - 2
    before = [scores[: at[1]] + steps[0]]
    for t in range(1, last + 1):
        before.append(scores[at[t] : at[t + 1]] + _log_sum(before[-1][: at[t + 1] - at[t], :, None] + steps, 1))
    pairs, chances = np.zeros_like(steps), np.zeros_like(scores)
    after = np.zeros((0, len(steps)))
    for t in range(last, -1, -1):
        ended = np.tile(steps[:, 0], (at[t + 1] - at[t] - len(after), 1))
        after = np.concatenate([after, ended])
        total = _log_sum(before[t] + after, 1)
        chances[at[t] : at[t + 1]] = np.exp(before[t] + after - total[:, None])
        pairs[:, 0] += np.exp(before[t] + after - total[:, None])[len(after) - len(ended) :].sum(axis=0)
        if t:
            own = scores[at[t] : at[t + 1]] + after
            pairs += np.exp(before[t - 1][: len(own), :, None] + steps + own[:, None, :] - total[:, None, None]).sum(axis=0)
            after = _log_sum(steps + own[:, None, :], 2)
    pairs[0] += chances[: at[1]].sum(axis=0)
    return chances, pairs


def fit_random_field(chains: list[list[list[str]]], labels: list[list[int]], allowed: np.ndarray, rounds: int = 300, decay: float = 0.02) -> RandomField:
    """Fit to labelled chains by following the gradient of the likelihood, with weights held small.

    ``allowed`` tells which label may follow which.  Features seen once are left out.
    No chains give a field that labels everything 0.
    """
    steps = np.where(allowed, 0.0, NEVER)
    if not chains:
        steps[0, 1:] = NEVER
        return RandomField({}, np.zeros((0, len(allowed))), steps)
    _, at, words = _layout(chains)
    truth = np.array(_layout(labels)[2])
    seen: dict[str, int] = {}
    for word in words:
        for feature in word:
            seen[feature] = seen.get(feature, 0) + 1
    features = {f: i for i, f in enumerate(f for f, n in seen.items() if n > 1)}
    table = np.zeros((len(words), len(features)))
    for row, word in enumerate(words):
        table[row, [features[f] for f in word if f in features]] = 1
    right = np.eye(len(steps))[truth]
    pairs = np.zeros_like(steps)
    for chain in labels:
        np.add.at(pairs, ([0, *chain], [*chain, 0]), 1)
    weights, moves = np.zeros((len(features), len(steps))), [0.0] * 4
    for n in range(1, rounds + 1):
        chances, expected = _expected(table @ weights, steps, at)
        for i, (target, slope) in enumerate(((weights, table.T @ (right - chances) - decay * weights), (steps, np.where(allowed, pairs - expected - decay * steps, 0)))):
            moves[2 * i] = 0.9 * moves[2 * i] + 0.1 * slope
            moves[2 * i + 1] = 0.99 * moves[2 * i + 1] + 0.01 * slope**2
            target += 0.1 * (moves[2 * i] / (1 - 0.9**n)) / (np.sqrt(moves[2 * i + 1] / (1 - 0.99**n)) + 1e-8)
    return RandomField(features, weights, steps)
