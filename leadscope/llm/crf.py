"""A linear-chain conditional random field over word shapes, in numpy.

Sequences are decoded and trained in batches: arrays of sequences x words, the
shorter ones padded at the end.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_RUN = re.compile(r"(.)\1*")
_SHAPE = str.maketrans(
    {c: "d" for c in "0123456789"}
    | {c: "x" for c in "abcdefghijklmnopqrstuvwxyz"}
    | {c: "X" for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
)
_AT = re.compile(r"@|[(\[{<](?:at|AT)[)\]}>]")
FEATURES = 7


def word_shape(word: str, longest_run: int) -> str:
    """Letters and digits by class, each run cut to ``longest_run``; other characters as they are."""
    shape = "".join("x" if ord(c) > 127 and c.isalpha() else c for c in word.translate(_SHAPE))
    return _RUN.sub(lambda m: m[0][:longest_run], shape)


def shape_features(words: Sequence[str]) -> list[tuple[str, ...]]:
    """Per word: its fine and coarse shape, the coarse shapes of its neighbours, and its make-up.

    The make-up is how many digits the word has and if the first is 0, which signs, and whether it has an at
    sign, written out or not, with a dot behind it.
    """
    coarse = ["^", *(word_shape(w, 1) for w in words), "$"]
    return [
        (f"fine {word_shape(w, 4)}", f"here {coarse[i + 1]}", f"left {coarse[i]}",
         f"right {coarse[i + 2]}", *_make_up(w))
        for i, w in enumerate(words)
    ]


def _make_up(word: str) -> tuple[str, str, str]:
    digits = sum("0" <= c <= "9" for c in word)
    signs = "".join(sorted({c for c in word.rstrip(".,;:!?") if not c.isalnum()}))
    at = _AT.search(word)
    place = "none" if at is None else "domain" if at.start() and "." in word[at.end() : -1] else "bare"
    zero = "from 0 " if word.lstrip("(+").startswith("0") else ""
    return f"digits {zero}{min(digits, 20)}", f"signs {signs[:8]}", f"at {place}"


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


@dataclass(frozen=True)
class ShapeCrf:
    """Weights of shape features (row 0: unseen ones) and of tag transitions."""

    tags: tuple[str, ...]
    vocabulary: dict[str, int]
    weights: np.ndarray
    moves: np.ndarray

    def _scores(self, texts: Sequence[Sequence[str]]) -> tuple[np.ndarray, np.ndarray]:
        index, lengths = _padded([shape_features(words) for words in texts], self.vocabulary)
        return self.weights[index].sum(axis=2), lengths

    def decode(self, texts: Sequence[Sequence[str]]) -> list[list[str]]:
        """The likeliest tags of each sequence of words, by Viterbi over the whole batch."""
        if not texts:
            return []
        scores, lengths = self._scores(texts)
        best, back = scores[:, 0], []
        stay = np.arange(len(self.tags))
        for t in range(1, scores.shape[1]):
            ways = best[:, :, None] + self.moves
            live = (t < lengths)[:, None]
            back.append(np.where(live, ways.argmax(axis=1), stay))
            best = np.where(live, ways.max(axis=1) + scores[:, t], best)
        path = [best.argmax(axis=1)]
        rows = np.arange(len(texts))
        for pointer in reversed(back):
            path.append(pointer[rows, path[-1]])
        steps = np.stack(path[::-1], axis=1)
        return [[self.tags[k] for k in row[:n]] for row, n in zip(steps, lengths)]


def _padded(
    features: Sequence[Sequence[tuple[str, ...]]], vocabulary: dict[str, int]
) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.array([len(f) for f in features])
    index = np.zeros((len(features), int(lengths.max()), FEATURES), dtype=np.int64)
    for row, words in enumerate(features):
        if words:
            index[row, : len(words)] = [[vocabulary.get(f, 0) for f in word] for word in words]
    return index, lengths


def train(
    texts: Sequence[Sequence[str]],
    labels: Sequence[Sequence[str]],
    tags: tuple[str, ...],
    steps: int = 250,
    rate: float = 0.3,
    penalty: float = 0.02,
) -> ShapeCrf:
    """Fit by gradient ascent on the penalised likelihood of the labelled sequences."""
    features = [shape_features(words) for words in texts]
    seen = sorted({f for words in features for word in words for f in word})
    vocabulary = {f: n + 1 for n, f in enumerate(seen)}
    index, lengths = _padded(features, vocabulary)
    rows, longest, k = len(texts), int(lengths.max()), len(tags)
    inside = np.arange(longest) < lengths[:, None]
    truth = np.zeros((rows, longest, k))
    for row, names in enumerate(labels):
        truth[row, np.arange(len(names)), [tags.index(n) for n in names]] = 1
    true_moves = np.einsum("bti,btj->ij", truth[:, :-1], truth[:, 1:])

    weights, moves = np.zeros((len(vocabulary) + 1, k)), np.zeros((k, k))
    pace_w, pace_m = np.full_like(weights, 1e-6), np.full_like(moves, 1e-6)
    for _ in range(steps):
        scores = weights[index].sum(axis=2)
        ahead, behind = [scores[:, 0]], [np.zeros((rows, k))]
        for t in range(1, longest):
            step = _log_sum(ahead[-1][:, :, None] + moves, 1) + scores[:, t]
            ahead.append(np.where(inside[:, t, None], step, ahead[-1]))
        for t in range(longest - 1, 0, -1):
            step = _log_sum(moves + (scores[:, t] + behind[-1])[:, None, :], 2)
            behind.append(np.where(inside[:, t, None], step, behind[-1]))
        behind.reverse()
        total = _log_sum(ahead[-1], 1)
        expected_moves = np.zeros((k, k))
        chance = np.zeros_like(scores)
        for t in range(longest):
            chance[:, t] = np.exp(ahead[t] + behind[t] - total[:, None]) * inside[:, t, None]
            if t:
                pair = (ahead[t - 1][:, :, None] + moves
                        + (scores[:, t] + behind[t])[:, None, :] - total[:, None, None])
                expected_moves += (np.exp(pair) * inside[:, t, None, None]).sum(axis=0)
        slope_w = -penalty * weights
        for f in range(FEATURES):
            np.add.at(slope_w, index[:, :, f], truth - chance)
        slope_w[0] = 0
        slope_m = true_moves - expected_moves - penalty * moves
        pace_w += slope_w**2
        pace_m += slope_m**2
        weights += rate * slope_w / np.sqrt(pace_w)
        moves += rate * slope_m / np.sqrt(pace_m)
    return ShapeCrf(tags, vocabulary, weights, moves)
