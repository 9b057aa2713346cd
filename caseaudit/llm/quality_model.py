"""A generalised additive model of text quality with pairwise interactions.

Each feature is binned, and shallow trees fitted to the remaining error, one feature after the other in
many cycles, add up to a lookup table for each. Tables over pairs of features are then learned in the
same way. A score is the sum of the tables' values at a text's bins.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import combinations

import numpy as np

from caseaudit.llm.training import word_hashes

BINS = 32
PAIR_BINS = 8
PAIRS = 6
FEATURES = [
    "words", "word_length", "different_words", "repeated_threes", "capitals", "digits", "symbols", "punctuation",
    "lines", "line_words", "repeated_lines", "lone_symbols", "short_words", "commonest_word", "sentence_ends",
]
_KIND = np.zeros(256, np.int64)  # 1 capital, 2 digit, 3 symbol, 4 punctuation, 5 sentence end
for _kind, _characters in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#$%&*+/<=>@\\^_`{|}~", b"\"'(),-:;[]", b".!?"), 1):
    _KIND[list(_characters)] = _kind


def features(text: bytes) -> list[float]:
    """The numbers behind ``FEATURES`` for a whole text; all are 0 for an empty one."""
    tokens = text.split()
    if not tokens:
        return [0.0] * len(FEATURES)
    n, size = len(tokens), len(text)
    kinds = np.zeros(6, np.int64)
    for at in range(0, size, 1 << 20):
        kinds += np.bincount(_KIND[np.frombuffer(text[at : at + (1 << 20)], np.uint8)], minlength=6)
    words = word_hashes(text)[:, 0].astype(np.uint64)
    threes = words[2:] + words[1:-1] * np.uint64(0x9E3779B97F4A7C15) + words[:-2] * np.uint64(0xC2B2AE3D27D4EB4F) if len(words) > 2 else words[:0]
    counts = np.unique(words, return_counts=True)[1] if len(words) else np.ones(1)
    lines = [x for x in text.split(b"\n") if x.strip()]
    lengths = np.fromiter(map(len, tokens), np.int64, n)
    return [
        np.log(n), (size - n) / n, len(counts) / n**0.8, 1 - len(np.unique(threes)) / max(1, len(threes)),
        *(kinds[1:5] / size), np.log1p(len(lines)), np.log(n / len(lines)), 1 - len(set(lines)) / len(lines),
        np.sum(lengths == 1) / n, np.sum(lengths <= 3) / n, counts.max() / n, kinds[5] / n,
    ]


@dataclass
class QualityModel:
    """Bin edges and lookup tables: one for each feature, and one for each pair of ``pairs``."""

    edges: list[np.ndarray]
    coarse: list[np.ndarray]
    tables: np.ndarray
    pairs: list[tuple[int, int]]
    pair_tables: np.ndarray
    intercept: float

    def score(self, texts: Iterable[bytes]) -> np.ndarray:
        """For each text a number from 0 to 1; from 0.5 on it counts as good."""
        rows = np.array([features(t) for t in texts], float).reshape(-1, len(FEATURES))
        return 1 / (1 + np.exp(-np.clip(self._logits(_binned(rows, self.edges), _binned(rows, self.coarse)), -30, 30)))

    def _logits(self, fine: np.ndarray, coarse: np.ndarray) -> np.ndarray:
        total = np.full(len(fine), self.intercept)
        for k, table in enumerate(self.tables):
            total += table[fine[:, k]]
        for (a, b), table in zip(self.pairs, self.pair_tables):
            total += table[coarse[:, a], coarse[:, b]]
        return total


def _binned(rows: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    return np.stack([np.searchsorted(e, rows[:, k], "right") for k, e in enumerate(edges)], axis=1)


def _tree(gradient: np.ndarray, weight: np.ndarray, leaves: int) -> np.ndarray:
    """The step of a tree over ordered bins: cut where it gains most, up to so many leaves."""
    g, h = np.append(0, np.cumsum(gradient)), np.append(0, np.cumsum(weight))
    value = lambda a, b: (g[b] - g[a]) ** 2 / (h[b] - h[a] + 1.0)
    cuts = [0, len(gradient)]
    for _ in range(leaves - 1):
        gains = [(value(a, c) + value(c, b) - value(a, b), c) for a, b in zip(cuts, cuts[1:]) for c in range(a + 1, b)]
        if not gains or max(gains)[0] <= 1e-9:
            break
        cuts = sorted([*cuts, max(gains)[1]])
    return np.concatenate([np.full(b - a, (g[b] - g[a]) / (h[b] - h[a] + 1.0)) for a, b in zip(cuts, cuts[1:])])


def train(texts: list[bytes], labels: np.ndarray, *, cycles: int = 60, rate: float = 0.3) -> QualityModel:
    """Fits the tables to labelled texts. Without texts of both labels every score is 0.5 or that of the one label."""
    rows = np.array([features(t) for t in texts], float).reshape(-1, len(FEATURES))
    cut = lambda bins: [np.unique(np.quantile(c, np.arange(1, bins) / bins)) if len(c) else np.empty(0) for c in rows.T]
    model = QualityModel(cut(BINS), cut(PAIR_BINS), np.zeros((len(FEATURES), BINS)), [], np.zeros((0, PAIR_BINS, PAIR_BINS)), 0.0)
    if len(set(labels)) < 2:
        model.intercept = float(2 * labels.mean() - 1) if len(labels) else 0.0
        return model
    fine, coarse = _binned(rows, model.edges), _binned(rows, model.coarse)

    def left() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-model._logits(fine, coarse)))
        return labels - p, p * (1 - p)

    def sums(at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        g, h = left()
        return np.bincount(at, g, size), np.bincount(at, h, size)

    for _ in range(cycles):
        for k in range(len(FEATURES)):
            model.tables[k] += rate * _tree(*sums(fine[:, k], BINS), leaves=4)

    def gain(pair: tuple[int, int]) -> float:
        g, h = sums(coarse[:, pair[0]] * PAIR_BINS + coarse[:, pair[1]], PAIR_BINS**2)
        return float(np.sum(g**2 / (h + 1)))

    model.pairs = sorted(combinations(range(len(FEATURES)), 2), key=gain)[::-1][:PAIRS]
    model.pair_tables = np.zeros((PAIRS, PAIR_BINS, PAIR_BINS))
    for _ in range(cycles // 3):
        for k, (a, b) in enumerate(model.pairs):
            g, h = (x.reshape(PAIR_BINS, PAIR_BINS) for x in sums(coarse[:, a] * PAIR_BINS + coarse[:, b], PAIR_BINS**2))
            first = _tree(g.sum(1), h.sum(1), leaves=2)  # cut the first feature, then the second on either side
            for part in (first == first[0], first != first[0]):
                if part.any():
                    model.pair_tables[k][part] += rate * _tree(g[part].sum(0), h[part].sum(0), leaves=2)
    return model
