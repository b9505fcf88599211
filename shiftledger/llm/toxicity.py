"""Severity of toxic language by ordinal regression on words and word stems.

Severity grades are ordered, and a cumulative-link model gives them one shared
set of weights: the weighted terms of a text shift it along a single scale,
which ordered thresholds cut into grades. The expected grade is the output.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .labelled import MAX_TRAINING_ROWS, labelled_sample

TERMS = 400
STEM = 4
WORDS = re.compile(r"\w+")


def term_counts(text: str | None) -> Counter:
    """Counts of a text's words and of the first letters of its longer words."""
    words = WORDS.findall((text or "").lower())
    return Counter(words) + Counter([w[:STEM] + "-" for w in words if len(w) > STEM])


def damped(count):
    """A term's first mention says most; sixteen mentions count twice."""
    return count ** 0.25


@dataclass
class SeverityModel:
    """``weights`` of known terms, the ascending ``thresholds`` between grades,
    and ``cut``, the likelihood of any grade above 0 from which a text counts as toxic."""

    weights: dict[str, float]
    thresholds: np.ndarray
    cut: float = 0.5

    def at_least(self, text: str | None) -> np.ndarray:
        """Probability of each grade from 1 on, or a higher one."""
        words = WORDS.findall((text or "").lower())
        counts = Counter(t for w in words for t in (w, w[:STEM] + "-" if len(w) > STEM else "") if t in self.weights)
        place = sum(self.weights[t] * damped(n) for t, n in counts.items())
        return 1 / (1 + np.exp(np.clip(self.thresholds - place, -50, 50)))


def telling_terms(sample: DataFrame, terms: int = TERMS) -> list[str]:
    """The terms that most set toxic documents apart, by log odds over their standard error."""
    def split(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [(t, int(label)) for text, label in zip(frame["text"], frame["label"]) for t in term_counts(text)]
            yield pd.DataFrame(found, columns=["term", "toxic"])

    total = sample.agg(F.sum("label"), F.count(F.lit(1))).first()
    toxic, clean = (total[0] or 0) + 1, total[1] - (total[0] or 0) + 1
    a, b = F.col("a") + 0.5, F.col("n") - F.col("a") + 0.5
    odds = F.log(a / (toxic - a + 1)) - F.log(b / (clean - b + 1))
    scored = sample.select("text", "label").mapInPandas(split, "term string, toxic int") \
        .groupBy("term").agg(F.sum("toxic").alias("a"), F.count(F.lit(1)).alias("n")) \
        .select("term", (odds / F.sqrt(1 / a + 1 / b)).alias("z")).filter("z > 3")
    return [r["term"] for r in scored.orderBy(F.desc("z"), "term").limit(terms).collect()]


def fit_thresholds(x: np.ndarray, grade: np.ndarray, grades: int, steps: int = 1500) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds of the cumulative-link model, by Adam on the mean log likelihood."""
    rates = np.array([(grade < k).mean() for k in range(1, grades + 1)]).clip(1e-3, 1 - 1e-3)
    first = np.log(rates / (1 - rates))
    # Gaps between thresholds are learned as logarithms, which keeps them ordered.
    values = np.r_[np.zeros(x.shape[1]), first[0], np.log(np.maximum(np.diff(first), 1e-2))]
    mean, square, rows = np.zeros_like(values), np.zeros_like(values), np.arange(len(x))
    for step in range(1, steps + 1):
        w, base, gaps = values[:-grades].astype(x.dtype), values[-grades], np.exp(values[len(values) - grades + 1:])
        cuts = np.r_[-np.inf, base + np.r_[0, np.cumsum(gaps)], np.inf]
        below = 1 / (1 + np.exp(-np.clip(cuts[None, :] - (x @ w)[:, None], -40, 40)))
        below[:, 0], below[:, -1] = 0, 1
        chance = np.maximum(below[rows, grade + 1] - below[rows, grade], 1e-9)
        density = below * (1 - below)
        upper, lower = density[rows, grade + 1] / chance, density[rows, grade] / chance
        cut_slope = np.array([upper[grade == k].sum() - lower[grade == k + 1].sum() for k in range(grades)]) / len(x)
        slope = np.r_[-(x.T @ (upper - lower).astype(x.dtype)) / len(x) - 1e-4 * w, cut_slope.sum(),
                      np.cumsum(cut_slope[::-1])[::-1][1:] * gaps]
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        values = values + 0.05 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return values[:-grades], values[-grades] + np.r_[0, np.cumsum(np.exp(values[len(values) - grades + 1:]))]


def best_cut(chance: np.ndarray, toxic: np.ndarray) -> float:
    """The likelihood from which on calling texts toxic gives the best F1 score,
    halfway to the next lower likelihood."""
    order = np.argsort(-chance, kind="stable")
    ranked, hits = chance[order], np.cumsum(toxic[order])
    score = 2 * hits / (np.arange(1, len(order) + 1) + toxic.sum())
    score[:-1][ranked[1:] == ranked[:-1]] = 0  # equal likelihoods can't be told apart
    k = int(score.argmax())
    return float(ranked[k:k + 2].mean())


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> SeverityModel:
    """Learn from ``labels.toxic`` on a bounded sample of the labelled documents.

    The labels only say yes or no. Toxic documents with more telling terms than
    the median one count as grade 2, other toxic ones as grade 1, and clean ones
    as 0. Without toxic examples
    every text is expected to be clean.
    """
    sample = labelled_sample(docs, labels, "toxic", max_rows)
    terms = telling_terms(sample)
    if not terms:
        return SeverityModel({}, np.array([50.0, 50.0]))
    place = {t: k for k, t in enumerate(terms)}

    @F.pandas_udf("struct<at: array<int>, n: array<int>>")
    def found(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            known = [(place[t], n) for t, n in term_counts(text).items() if t in place]
            rows.append(([k for k, _ in known], [n for _, n in known]))
        return pd.DataFrame(rows, columns=["at", "n"])

    rows = sample.select("label", found("text").alias("f")).select("label", "f.*").collect()
    x = np.zeros((len(rows), len(terms)), np.float32)
    for k, r in enumerate(rows):
        x[k, r["at"]] = damped(np.array(r["n"]))
    toxic, telling = np.array([r["label"] for r in rows]) > 0, x.sum(1)
    grade = toxic + (toxic & (telling > np.median(telling[toxic]))).astype(int)
    order = np.lexsort((*x.T[:8], grade, telling))
    weights, thresholds = fit_thresholds(x[order], grade[order], 2)
    chance = 1 / (1 + np.exp(np.clip(thresholds[0] - x[order] @ weights, -50, 50)))
    return SeverityModel(dict(zip(terms, map(float, weights))), thresholds, best_cut(chance, toxic[order]))


def severity(text: Column | str, model: SeverityModel) -> Column:
    """``expected`` grade from 0 to 2 and the likelihood ``toxic`` of any grade above 0.
    Null and empty texts are scored as texts without words."""
    @F.pandas_udf("expected double, toxic double")
    def score(texts: pd.Series) -> pd.DataFrame:
        chances = np.array([model.at_least(t) for t in texts]).reshape(len(texts), len(model.thresholds))
        return pd.DataFrame({"expected": chances.sum(1), "toxic": chances[:, 0]})
    return score(text)
