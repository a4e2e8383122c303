"""A generalised additive model with pairwise interactions, boosted in cycles.

Every feature has a table with one value for each of its bins, and chosen pairs
of features have a two-way table. Boosting visits them in turn and adds a small
tree that looks at that feature (or pair) alone, so each table stays readable
and a score is a sum of look-ups.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np

BINS = 32
COARSE = 8


@dataclass(frozen=True)
class AdditiveModel:
    """``cuts[f]`` bound feature f's bins; ``tables[f]`` and ``pair_tables`` hold log-odds."""

    start: float
    cuts: tuple[np.ndarray, ...]
    tables: tuple[np.ndarray, ...]
    pairs: tuple[tuple[int, int], ...]
    pair_tables: tuple[np.ndarray, ...]

    def score(self, values: np.ndarray) -> np.ndarray:
        """Chance of label 1 for each row of ``values``."""
        bins = _binned(values, self.cuts)
        total = np.full(len(values), self.start)
        for f, table in enumerate(self.tables):
            total += table[bins[f]]
        for (a, b), table in zip(self.pairs, self.pair_tables):
            total += table[_coarse(bins[a], self.cuts[a]), _coarse(bins[b], self.cuts[b])]
        return _chance(total)


def _chance(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))


def _binned(values: np.ndarray, cuts: tuple[np.ndarray, ...]) -> list[np.ndarray]:
    return [np.searchsorted(c, values[:, f], side="right") for f, c in enumerate(cuts)]


def _coarse(bins: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    return bins * COARSE // (len(cuts) + 1)


def _leaf(slope: float, weight: float) -> float:
    return slope / (weight + 1.0)


def _gains(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Gain of cutting after each bin but the last."""
    s, w = slope.cumsum()[:-1], weight.cumsum()[:-1]
    rest_s, rest_w = slope.sum() - s, weight.sum() - w
    return s**2 / (w + 1) + rest_s**2 / (rest_w + 1) - slope.sum() ** 2 / (weight.sum() + 1)


def _small_tree(slope: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """One value per bin from a tree of at most ``depth`` levels of cuts."""
    if depth and len(slope) > 1:
        gains = _gains(slope, weight)
        cut = int(gains.argmax()) + 1
        if gains[cut - 1] > 1e-6:
            return np.concatenate([
                _small_tree(slope[:cut], weight[:cut], depth - 1),
                _small_tree(slope[cut:], weight[cut:], depth - 1),
            ])
    return np.full(len(slope), _leaf(slope.sum(), weight.sum()))


def _pair_tree(slope: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """Values for a two-way table from one cut on the first axis and one on the second below."""
    out, gain = np.empty_like(slope), 0.0
    rows = _gains(slope.sum(axis=1), weight.sum(axis=1))
    cut = int(rows.argmax()) + 1
    for part in (slice(0, cut), slice(cut, None)):
        s, w = slope[part].sum(axis=0), weight[part].sum(axis=0)
        out[part] = _small_tree(s, w, 1)
        gain += max(_gains(s, w).max(), 0)
    return out, gain


def fit(
    values: np.ndarray, labels: np.ndarray, rounds: int = 150, pairs: int = 5, rate: float = 0.15
) -> AdditiveModel:
    """Boost the single features in cycles, then the pairs that still explain most."""
    features = values.shape[1]
    inner = np.linspace(0, 1, BINS + 1)[1:-1]
    cuts = tuple(np.unique(np.quantile(values[:, f], inner)) for f in range(features))
    bins = _binned(values, cuts)
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    start = float(np.log(share / (1 - share)))
    total = np.full(len(labels), start)
    tables = [np.zeros(len(c) + 1) for c in cuts]
    for _ in range(rounds):
        for f, table in enumerate(tables):
            chance = _chance(total)
            slope = np.bincount(bins[f], labels - chance, len(table))
            weight = np.bincount(bins[f], chance * (1 - chance), len(table))
            step = rate * _small_tree(slope, weight, 2)
            table += step
            total += step[bins[f]]

    cells = {}
    chance = _chance(total)
    gains = []
    for a, b in combinations(range(features), 2):
        cells[a, b] = _coarse(bins[a], cuts[a]) * COARSE + _coarse(bins[b], cuts[b])
        gains.append((_pair_step(cells[a, b], labels, chance)[1], (a, b)))
    chosen = tuple(pair for _, pair in sorted(gains, reverse=True)[:pairs])
    pair_tables = [np.zeros((COARSE, COARSE)) for _ in chosen]
    for _ in range(rounds // 2):
        for pair, table in zip(chosen, pair_tables):
            step = rate * _pair_step(cells[pair], labels, _chance(total))[0]
            table += step
            total += step.ravel()[cells[pair]]
    return AdditiveModel(start, cuts, tuple(tables), chosen, tuple(pair_tables))


def _pair_step(
    cells: np.ndarray, labels: np.ndarray, chance: np.ndarray
) -> tuple[np.ndarray, float]:
    shape = (COARSE, COARSE)
    slope = np.bincount(cells, labels - chance, COARSE**2).reshape(shape)
    return _pair_tree(slope, np.bincount(cells, chance * (1 - chance), COARSE**2).reshape(shape))
