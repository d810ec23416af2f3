"""Text quality by regularised quadratic discriminant analysis.

Every document becomes a short vector of transformed statistics. Each class
has a mean and a covariance, shrunk towards the pooled one; a document's
score is the logistic function of the difference between its two Gaussian
log densities, taken through the classes' Cholesky factors.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STATISTICS = [
    "log_words", "word_length", "upper_share", "digit_share", "mark_share", "symbol_share",
    "marked_words", "distinct_words", "distinct_pairs", "distinct_lines",
]
_UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_DIGITS = b"0123456789"
_MARKS = b".,;:!?'\"()-"
_SYMBOLS = b"#$%&*+/<=>@[\\]^_`{|}~"


def _logit_share(part: float, whole: float, usual: float, weight: float) -> float:
    """Log odds of a share that starts from ``usual`` and gives way to the
    counts as they exceed ``weight``, so that short texts stay unremarkable."""
    share = (part + usual * weight) / (whole + weight)
    share = min(max(share, 1e-4), 1 - 1e-4)
    return math.log(share / (1 - share))


def text_statistics(text: str | None) -> list[float]:
    """The statistics named by ``STATISTICS`` of one whole text; null is empty."""
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    n, size = len(words), sum(map(len, words))
    lines = [x for x in data.split(b"\n") if x.strip()]
    absent = lambda chars: len(data) - len(data.translate(None, chars))
    marked = len([1 for w in words if w[-1] in _SYMBOLS or w[-2:] == b"!!"])
    return [
        math.log(n + 21),
        math.log((size + 5.0 * 20) / (n + 20)),
        _logit_share(absent(_UPPER), size, 0.03, 50),
        _logit_share(absent(_DIGITS), size, 0.01, 50),
        _logit_share(absent(_MARKS), size, 0.03, 50),
        _logit_share(absent(_SYMBOLS), size, 0.002, 50),
        _logit_share(marked, n, 0.01, 10),
        _logit_share(len(set(words)), n, 0.8, 20),
        _logit_share(len(set(zip(words, words[1:]))), max(n - 1, 0), 0.97, 20),
        _logit_share(len(set(lines)), len(lines), 0.97, 10),
    ]


@dataclass(frozen=True)
class QualityModel:
    """Per class (0, then 1): log prior, mean and inverse Cholesky factor."""

    log_priors: tuple[float, float]
    means: np.ndarray
    whiteners: np.ndarray

    def log_odds(self, statistics: np.ndarray) -> np.ndarray:
        """Log odds of class 1 over class 0 for each row of statistics."""
        density = []
        for prior, mean, whitener in zip(self.log_priors, self.means, self.whiteners):
            distance = (((statistics - mean) @ whitener.T) ** 2).sum(axis=1)
            density.append(prior - distance / 2 + np.log(np.diag(whitener)).sum())
        return density[1] - density[0]


def _statistics_column(text: Column) -> Column:
    @F.pandas_udf("array<double>")
    def statistics(texts: pd.Series) -> pd.Series:
        return pd.Series([text_statistics(t) for t in texts], dtype=object)

    return statistics(text)


def fit_quality(docs: DataFrame, labels: DataFrame, shrinkage: float = 0.1) -> QualityModel:
    """Fit on the documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    Only sums and cross products leave the executors, so every labelled row
    counts and the driver gets two rows. A covariance moves by ``shrinkage``
    towards the pooled one. Rows without an id or a label are not used;
    repeated labels count as often as they occur. A class without rows takes
    the other's mean, and with no labels at all every score is one half.
    """
    d = len(STATISTICS)
    known = labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality")
    rows = docs.select("doc_id", _statistics_column(F.col("text")).alias("x")).join(known, "doc_id")
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    sums = rows.groupBy("quality").agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*[F.sum(F.col("x")[i]) for i in range(d)]).alias("total"),
        F.array(*[F.sum(F.col("x")[i] * F.col("x")[j]) for i, j in pairs]).alias("cross"),
    ).collect()
    n, means, scatter = np.zeros(2), np.zeros((2, d)), np.zeros((2, d, d))
    for r in sums:
        c = r["quality"]
        n[c], means[c] = r["n"], np.array(r["total"]) / r["n"]
        for (i, j), v in zip(pairs, r["cross"]):
            scatter[c, i, j] = scatter[c, j, i] = v - r["n"] * means[c, i] * means[c, j]
    for c in (0, 1):
        if not n[c]:
            means[c] = means[1 - c]
    pooled = scatter.sum(axis=0) / max(n.sum(), 1)
    floor = np.diag(1e-3 * np.diag(pooled) + 1e-6)
    whiteners = [
        np.linalg.inv(np.linalg.cholesky(
            (1 - shrinkage) * (scatter[c] / n[c] if n[c] > d else pooled) + shrinkage * pooled + floor))
        for c in (0, 1)
    ]
    priors = np.log((n + 1) / (n.sum() + 2))
    return QualityModel((float(priors[0]), float(priors[1])), means, np.array(whiteners))


def quality_score(text: Column, model: QualityModel) -> Column:
    """Score of a whole text from 0 to 1; a null text is scored as empty.

    The log odds are divided by the number of statistics before the logistic
    function, which keeps the order and the decision at one half but stops
    clear cases from all rounding to 0 or 1.
    """

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if texts.empty:
            return pd.Series([], dtype=float)
        x = np.array([text_statistics(t) for t in texts])
        odds = np.clip(model.log_odds(x) / len(STATISTICS), -700, 700)
        return pd.Series(1 / (1 + np.exp(-odds)))

    return score(text)
