"""Document quality from statistics of the text, scored by boosted trees.

Trees are grown on histograms of the binned statistics. All have the same
depth and lie flattened in arrays, so a batch of documents walks down all of
them with a few numpy operations per level.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .labelled import MAX_TRAINING_ROWS, labelled_sample

DEPTH, TREES, BINS, RATE = 4, 60, 64, 0.2
UPPER, DIGITS, SYMBOLS, STOPS = bytes(range(65, 91)), b"0123456789", b"#*$%&|<>!{}[]=\\~^_", b".,;:?"


def measured(texts: pd.Series) -> np.ndarray:
    """A row of statistics for each text."""
    return np.array([statistics(t) for t in texts], np.float64).reshape(len(texts), len(statistics(None)))


def statistics(text: str | None) -> list[float]:
    """What the trees see of a text. Nothing depends on any other column."""
    raw = (text or "").encode()
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    n, size = max(1, len(words)), max(1, len(raw))
    seen = Counter(words)
    share = lambda chars: (len(raw) - len(raw.translate(None, chars))) / size
    return [np.log1p(len(words)), size / n, len(seen) / n, max(seen.values(), default=0) / n,
            share(UPPER), share(DIGITS), share(SYMBOLS), share(STOPS), share(b" \n\t"),
            len(set(lines)) / max(1, len(lines)), n / max(1, len(lines)), raw.count(b"\n") / n]


@dataclass
class Trees:
    """``feature`` and ``threshold`` by tree and inner node, ``value`` by tree and leaf."""

    start: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of good quality for rows of statistics."""
        trees, rows = np.arange(len(self.value)), np.arange(len(x))[:, None]
        node = np.zeros((len(x), len(trees)), np.int64)
        for _ in range(DEPTH):
            node = 2 * node + 1 + (x[rows, self.feature[trees, node]] > self.threshold[trees, node])
        margin = self.start + self.value[trees, node - (2 ** DEPTH - 1)].sum(1)
        return 1 / (1 + np.exp(-margin))


def grow(x: np.ndarray, y: np.ndarray) -> Trees:
    """Boosted trees for labels 0 and 1. Without labels, or with labels of one
    kind, the score is about the share of ones (a half without labels)."""
    rate = (y.sum() + 1) / (len(y) + 2)
    start = float(np.log(rate / (1 - rate)))
    inner, leaves = 2 ** DEPTH - 1, 2 ** DEPTH
    feature = np.zeros((TREES, inner), np.int64)
    threshold = np.full((TREES, inner), np.inf)
    value = np.zeros((TREES, leaves))
    if len(np.unique(y)) < 2:
        return Trees(start, feature, threshold, value)
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in x.T]
    binned = np.column_stack([np.searchsorted(e, column, "left") for e, column in zip(edges, x.T)])
    margin = np.full(len(y), start)
    for t in range(TREES):
        p = 1 / (1 + np.exp(-margin))
        slope, bend = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        for depth in range(DEPTH):
            first, width = 2 ** depth - 1, 2 ** depth
            best = np.full(width, 1e-6)
            for f, cuts in enumerate(edges):
                if not len(cuts):
                    continue
                at = (node - first) * BINS + binned[:, f]
                g, h = (np.bincount(at, w, width * BINS).reshape(width, BINS).cumsum(1) for w in (slope, bend))
                gain = g ** 2 / (h + 1) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + 1) - g[:, -1:] ** 2 / (h[:, -1:] + 1)
                gain = gain[:, :len(cuts)]
                cut = gain.argmax(1)
                better = gain[np.arange(width), cut] > best
                best[better] = gain[np.arange(width), cut][better]
                feature[t, first:first + width][better] = f
                threshold[t, first:first + width][better] = cuts[cut[better]]
            node = 2 * node + 1 + (x[np.arange(len(x)), feature[t, node]] > threshold[t, node])
        leaf = node - inner
        value[t] = RATE * np.bincount(leaf, slope, leaves) / (np.bincount(leaf, bend, leaves) + 1)
        margin += value[t, leaf]
    return Trees(start, feature, threshold, value)


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> Trees:
    """Learn ``labels.quality`` from a bounded sample of the labelled documents."""
    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series(list(measured(texts)), dtype=object)

    rows = labelled_sample(docs, labels, "quality", max_rows) \
        .select(features("text").alias("x"), "label").toPandas()
    x, y = np.array(rows["x"].tolist(), np.float64).reshape(len(rows), len(statistics(None))), rows["label"].to_numpy(np.float64)
    order = np.lexsort((y, *x.T))  # sums, and so trees, don't depend on the order of arrival
    return grow(x[order], y[order])


def quality_score(text: Column | str, trees: Trees) -> Column:
    """Likelihood, from 0 to 1, that a text is of good quality; also for null and empty texts."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(trees.score(measured(texts)))
    return score(text)
