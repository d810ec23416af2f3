"""Toxicity grades by cumulative-link ordinal regression.

A text is the set of its words and word beginnings. One weight per feature
gives one sum, and ascending thresholds on that sum separate the grades, so
all grades share the weights. The expected severity is the sum over the
thresholds of the chance to lie above.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnspark.llm.storage import stored

_WORD = re.compile(r"\w+")
STEM = 5


def text_features(text: str | None) -> set[str]:
    """Distinct words in lower case, and the first letters of longer ones
    marked by ``*``; none for a null text."""
    words = set(_WORD.findall((text or "").lower()))
    return words | {w[:STEM] + "*" for w in words if len(w) > STEM}


@dataclass(frozen=True)
class SeverityModel:
    weights: dict[str, float]
    thresholds: tuple[float, ...]


def fit_thresholds(rows: np.ndarray, columns: np.ndarray, grades: np.ndarray, features: int,
                   steps: int = 400, ridge: float = 2e-4, rate: float = 0.05) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ascending thresholds that fit ``grades`` (0 to the highest)
    by penalised likelihood; ``rows`` and ``columns`` name the features set."""
    n, top = len(grades), int(grades.max(initial=1))
    above = np.array([(grades >= k).mean() for k in range(1, top + 1)]).clip(1e-4, 1 - 1e-4)
    x = np.r_[np.zeros(features), -np.log(above / (1 - above))]
    first, second = np.zeros_like(x), np.zeros_like(x)
    logistic = lambda v: 1 / (1 + np.exp(-np.clip(v, -40, 40)))
    index = np.arange(n)
    for step in range(1, steps + 1):
        score = np.bincount(rows, x[columns], n)
        cuts = np.r_[-np.inf, x[features:], np.inf]
        low, high = logistic(cuts[grades] - score), logistic(cuts[grades + 1] - score)
        chance = np.maximum(high - low, 1e-9)
        steep = np.zeros((n, top + 2))
        steep[index, grades + 1] = high * (1 - high) / chance
        steep[index, grades] -= low * (1 - low) / chance
        slope = np.r_[np.bincount(columns, (1 - high - low)[rows], features), -steep[:, 1:-1].sum(axis=0)] / n
        slope[:features] += ridge * x[:features]
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope ** 2
        x -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
        x[features:] = np.maximum.accumulate(x[features:])
    return x[:features], x[features:]


def fit_severity(docs: DataFrame, grades: DataFrame, sample_rows: int = 10_000, min_graded: int = 5) -> SeverityModel:
    """Fit on up to ``sample_rows`` of the documents that ``grades`` (``doc_id``,
    ``grade`` from 0) names, chosen by a hash of the id.

    A feature needs ``min_graded`` sampled documents with a grade above 0.
    Without any graded document every severity is 0.
    """
    sample = grades.where("doc_id IS NOT NULL AND grade >= 0").select(
        "doc_id", F.col("grade").cast("int").alias("grade")).dropDuplicates(["doc_id"]).orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(sample_rows)

    @F.pandas_udf("array<string>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([sorted(text_features(t)) for t in texts], dtype=object)

    rows = stored(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select(
        "doc_id", "grade", features("text").alias("features")), "graded")
    seen = rows.select("doc_id", "grade", F.explode("features").alias("feature"))
    known = seen.where("grade > 0").groupBy("feature").count().where(F.col("count") >= min_graded)
    names = sorted(r["feature"] for r in known.select("feature").collect())
    facts = rows.select("doc_id", "grade").toArrow().to_pandas().drop_duplicates("doc_id")
    if not names:
        return SeverityModel({}, (40.0,))
    places = docs.sparkSession.createDataFrame(pd.DataFrame({"feature": names, "place": range(len(names))}))
    pairs = seen.join(F.broadcast(places), "feature").select("doc_id", "place").toArrow().to_pandas()
    facts = facts.sort_values("doc_id", ignore_index=True)
    pairs = pairs.sort_values(["doc_id", "place"])
    at = np.searchsorted(facts["doc_id"].to_numpy(), pairs["doc_id"].to_numpy())
    weights, cuts = fit_thresholds(at, pairs["place"].to_numpy(), facts["grade"].to_numpy(), len(names))
    return SeverityModel({n: float(w) for n, w in zip(names, weights) if abs(w) > 1e-3}, tuple(map(float, cuts)))


def severity(text: Column, model: SeverityModel) -> Column:
    """``expected`` severity (0 to the highest grade) and likeliest side of
    each threshold as a ``grade``, of whole texts; a null text is empty."""
    @F.pandas_udf("expected double, grade int")
    def predict(texts: pd.Series) -> pd.DataFrame:
        weight = model.weights
        score = np.array([sum(weight[f] for f in sorted(text_features(t) & weight.keys())) for t in texts], float)
        above = 1 / (1 + np.exp(np.clip(np.array(model.thresholds) - score[:, None], -40, 40)))
        return pd.DataFrame({"expected": above.sum(axis=1), "grade": (above >= 0.5).sum(axis=1).astype("int32")})

    return predict(text)
