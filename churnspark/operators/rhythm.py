"""Chance that customers still buy, judged by their own buying rhythm.

Each card buys at a rate of its own and may leave after any purchase day. The
rates follow a gamma distribution (``r``, ``c``) and the chances of leaving a
beta distribution (``a``, ``b``) over all cards. These four numbers are fitted
by maximum likelihood. Cards with equal habits are counted first, so that a
step of the fit reads habits and not cards.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnspark.columns import CARD, TS
from churnspark.session import shared_dir

HABITS = ["compras_repetidas", "dias_hasta_ultima", "dias_observados"]
NAMES = ["r", "c", "a", "b"]
_REACH = 12.0  # the logarithms of the fitted numbers stay within this
_STEP = 1e-3


def buying_habits(sales: DataFrame) -> DataFrame:
    """Per card the purchase days after the first, the days from the first to
    the last, and those from the first to the latest day of all cards."""
    day = F.to_date(TS)
    until = sales.agg(F.max(day).alias("day")).scalar()
    days = sales.select(CARD, day.alias("day")).distinct()
    cards = days.groupBy(CARD).agg(F.count(F.lit(1)).alias("n"), F.min("day").alias("first"), F.max("day").alias("last"))
    return cards.select(CARD, *[c.cast("int").alias(name) for name, c in zip(HABITS, (
        F.col("n") - 1, F.date_diff("last", "first"), F.date_diff(until, F.col("first"))))])


def log_likelihood(x: np.ndarray, t: np.ndarray, observed: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Logarithm of the likelihood of each habit, for ``r``, ``c``, ``a``, ``b``."""
    r, c, a, b = numbers
    steps = np.arange(x.max() + 1)
    rising = np.r_[0.0, np.cumsum(np.log(r + steps))][x]
    stayed = np.cumsum(np.log(b + steps) - np.log(a + b + steps))[x]
    left = np.log(a) - np.log(b + x) + (r + x) * (np.log(c + observed) - np.log(c + t))
    return rising + r * np.log(c) + stayed - (r + x) * np.log(c + observed) + np.logaddexp(0.0, left)


def _means(habits: DataFrame, points: np.ndarray) -> np.ndarray:
    """Mean log-likelihood of all cards at each point of logarithms."""

    def partial(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                x, t, observed, n = (frame[name].to_numpy() for name in [*HABITS, "n"])
                yield pd.DataFrame({"point": range(len(points)), "n": n.sum(), "total": [
                    float(n @ log_likelihood(x, t, observed, np.exp(p))) for p in points]})

    sums = habits.mapInPandas(partial, "point int, n bigint, total double").groupBy("point").agg(
        (F.sum("total") / F.sum("n")).alias("mean")).collect()
    return np.array([row["mean"] for row in sorted(sums, key=lambda row: row["point"])])


def fit_rhythm(cards: DataFrame, max_steps: int = 60, tolerance: float = 1e-10) -> dict[str, float]:
    """``r``, ``c``, ``a`` and ``b`` of the greatest likelihood, by Newton's method.

    ``cards`` has the columns of :func:`buying_habits`. Slopes and curvature
    come from differences, all taken in one pass over the counted habits; a
    second pass picks the length of the step. If the likelihood has no
    greatest value, as without any repeated purchase, the numbers end at
    ``exp(12)`` or ``exp(-12)``. Without cards all are 1.
    """
    shared_dir(cards.sparkSession)
    habits = cards.groupBy(*HABITS).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    at = np.zeros(4)
    if habits.isEmpty():
        return dict(zip(NAMES, np.exp(at).tolist()))
    unit = np.eye(4) * _STEP
    pairs = [(i, j) for i in range(4) for j in range(i + 1)]
    around = np.array([np.zeros(4), *unit, *-unit, *[s * unit[i] + z * unit[j] for i, j in pairs for s in (1, -1) for z in (1, -1)]])
    lengths = np.r_[0.0, 2.0 ** -np.arange(12)]
    for _ in range(max_steps):
        means = _means(habits, at + around)
        slope = (means[1:5] - means[5:9]) / (2 * _STEP)
        curve = np.zeros((4, 4))
        for (i, j), (pp, pm, mp, mm) in zip(pairs, means[9:].reshape(-1, 4)):
            curve[i, j] = curve[j, i] = (pp - pm - mp + mm) / (4 * _STEP ** 2)
        size, axes = np.linalg.eigh(curve)
        step = axes @ ((axes.T @ slope) / np.maximum(np.abs(size), 1e-5))
        step *= min(1.0, 3.0 / max(np.abs(step).max(), 1e-300))
        tried = np.clip(at + lengths[:, None] * step, -_REACH, _REACH)
        values = _means(habits, tried)
        best = int(values.argmax())
        gain, at = values[best] - values[0], tried[best]
        if gain <= tolerance and np.abs(step).max() < 1e-3 or best == 0:
            break
    return dict(zip(NAMES, np.exp(at).tolist()))


def chance_active(numbers: dict[str, float]) -> F.Column:
    """Chance that a card with the habits of a row still buys."""
    r, c, a, b = (F.lit(float(numbers[name])) for name in NAMES)
    x, t, observed = map(F.col, HABITS)
    odds = F.log(a / (b + x)) + (r + x) * F.log((c + observed) / (c + t))
    return 1.0 / (1.0 + F.exp(odds))
