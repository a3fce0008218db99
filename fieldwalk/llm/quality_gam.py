"""Quality classifier: a generalised additive model with pairwise terms, as lookup tables."""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled texts used for training at most.
TRAINING_BOUND = 20_000
BINS = 32
PAIR_BINS = 8
PAIRS = 6
ROUNDS = 150
RATE = 0.15

FEATURES = ("log_words", "word_length", "capitals", "digits", "symbols", "shouts", "bars", "sentence_ends",
            "commas", "same_as_previous", "distinct_words", "repeated_lines", "longest_run", "non_ascii", "markup")
_CAPITALS = bytes(range(65, 91))
_DIGITS = b"0123456789"
_SYMBOLS = b"#*$%&|<>"


def text_features(text: str) -> list[float]:
    """Shape measures of a text; shares are per word or per byte, and 0 for a text without words."""
    raw = text.encode("utf-8", "replace")
    words = raw.split()
    n, size = len(words), len(raw)
    if not n:
        return [0.0] * len(FEATURES)
    gone = lambda characters: size - len(raw.translate(None, characters))
    same = [a == b for a, b in zip(words, words[1:])]
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return [math.log(n), sum(map(len, words)) / n, gone(_CAPITALS) / size, gone(_DIGITS) / size, gone(_SYMBOLS) / n,
            raw.count(b"!") / n, raw.count(b" | ") / n, raw.count(b".") / n, raw.count(b",") / n, sum(same) / n,
            len(set(words)) / n, 1 - len(set(lines)) / len(lines), max(map(len, words)),
            (size - len(text)) / size, gone(b"<>{}[]=;") / n]


def _tree_step(gradient: np.ndarray, weight: np.ndarray, leaves: int = 4, ridge: float = 1.0) -> np.ndarray:
    """Values per bin of a shallow regression tree fitted to summed gradients of ordered bins."""
    spans, out = [(0, len(gradient))], np.zeros(len(gradient))
    g, w = np.concatenate([[0], np.cumsum(gradient)]), np.concatenate([[0], np.cumsum(weight)])
    gain = lambda lo, hi: (g[hi] - g[lo]) ** 2 / (w[hi] - w[lo] + ridge)
    while len(spans) < leaves:
        cuts = [(gain(lo, c) + gain(c, hi) - gain(lo, hi), lo, c, hi) for lo, hi in spans for c in range(lo + 1, hi)]
        best = max(cuts, default=(0, 0, 0, 0))
        if best[0] <= 1e-9:
            break
        spans.remove((best[1], best[3]))
        spans += [(best[1], best[2]), (best[2], best[3])]
    for lo, hi in spans:
        out[lo:hi] = (g[hi] - g[lo]) / (w[hi] - w[lo] + ridge)
    return out


class AdditiveModel:
    """Sum of one lookup table per feature and one per chosen pair, squashed to a probability."""

    def __init__(self, x: np.ndarray, y: np.ndarray):
        """Cyclic boosting: each round gives every feature in turn one shallow tree on its bins."""
        quantiles = lambda values, n: np.unique(np.quantile(values, np.linspace(0, 1, n + 1)[1:-1]))
        self.edges = [quantiles(x[:, j], BINS) for j in range(x.shape[1])]
        self.coarse = [quantiles(x[:, j], PAIR_BINS) for j in range(x.shape[1])]
        bins = [np.searchsorted(e, x[:, j], "right") for j, e in enumerate(self.edges)]
        self.tables = [np.zeros(len(e) + 1) for e in self.edges]
        good = (y.sum() + 1) / (len(y) + 2)
        self.base = math.log(good / (1 - good))
        score = np.full(len(y), self.base)

        def boost(cells: np.ndarray, table: np.ndarray, tree) -> None:
            p = 1 / (1 + np.exp(-score))
            step = RATE * tree(np.bincount(cells, y - p, len(table)), np.bincount(cells, p * (1 - p), len(table)))
            table += step
            score[:] += step[cells]

        for _ in range(ROUNDS):
            for cells, table in zip(bins, self.tables):
                boost(cells, table, _tree_step)
        coarse = [np.searchsorted(e, x[:, j], "right") for j, e in enumerate(self.coarse)]
        left = y - 1 / (1 + np.exp(-score))
        grid = lambda a, b: coarse[a] * (len(self.coarse[b]) + 1) + coarse[b]
        explained = {(a, b): (np.bincount(grid(a, b), left) ** 2 / (np.bincount(grid(a, b)) + 20)).sum()
                     for a, b in combinations(range(x.shape[1]), 2)}
        self.pairs = sorted(explained, key=lambda p: (-explained[p], p))[:PAIRS]
        self.pair_tables = [np.zeros((len(self.coarse[a]) + 1) * (len(self.coarse[b]) + 1)) for a, b in self.pairs]
        for _ in range(ROUNDS // 3):
            for (a, b), table in zip(self.pairs, self.pair_tables):
                boost(grid(a, b), table, lambda g, w: g / (w + 5))

    def predict(self, x: np.ndarray) -> np.ndarray:
        score = np.full(len(x), self.base)
        for j, (edges, table) in enumerate(zip(self.edges, self.tables)):
            score += table[np.searchsorted(edges, x[:, j], "right")]
        for (a, b), table in zip(self.pairs, self.pair_tables):
            cells = (np.searchsorted(self.coarse[a], x[:, a], "right") * (len(self.coarse[b]) + 1)
                     + np.searchsorted(self.coarse[b], x[:, b], "right"))
            score += table[cells]
        return 1 / (1 + np.exp(-score))


def _matrix(texts: pd.Series) -> np.ndarray:
    return np.array([text_features(t) for t in texts]).reshape(-1, len(FEATURES))


def fit_quality(labelled: DataFrame) -> AdditiveModel | None:
    """Fit on (text, label 0/1), at most about TRAINING_BOUND rows; None without any labelled text."""
    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return texts.map(text_features)

    rows = (labelled.select("label", features(F.coalesce("text", F.lit(""))).alias("x"))
            .orderBy("label", "x").toPandas())
    return AdditiveModel(np.stack(rows["x"].to_numpy()), rows["label"].to_numpy(float)) if len(rows) else None


def quality_score(text: Column, model: AdditiveModel | None) -> Column:
    """Probability that each text is of good quality; null and empty texts are scored as having no words.

    Without a model every text scores 0.5.
    """
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.predict(_matrix(texts)) if model else np.full(len(texts), 0.5))

    return score(F.coalesce(text, F.lit("")))
