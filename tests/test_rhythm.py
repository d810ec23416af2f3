"""Buying rhythms: habits, the greatest likelihood, and chances."""

from math import exp, lgamma, log

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnspark.columns import CARD
from churnspark.operators import rhythm
from churnspark.plans.rhythm import purchase_rhythm_model


def plain_log_likelihood(x, t, observed, r, c, a, b):
    beta = lambda p, q: lgamma(p) + lgamma(q) - lgamma(p + q)
    stays = exp(beta(a, b + x + 1) - beta(a, b) - (r + x) * log((c + observed) / (c + t)))
    leaves = exp(beta(a + 1, b + x) - beta(a, b))
    return lgamma(r + x) - lgamma(r) + r * log(c) - (r + x) * log(c + t) + log(stays + leaves)


def test_likelihood_equals_its_formula():
    habits = np.array([(0, 0, 0), (0, 0, 90), (3, 40, 41), (12, 300, 420)])
    got = rhythm.log_likelihood(*habits.T, np.array([0.7, 20.0, 0.4, 2.5]))
    assert got == pytest.approx([plain_log_likelihood(*h, 0.7, 20.0, 0.4, 2.5) for h in habits.tolist()])


def test_fit_is_a_maximum_and_scores_every_card(spark, sf0001, scratch_dir):
    out = purchase_rhythm_model(spark, sf0001, scratch_dir)
    fitted = spark.read.parquet(f"{scratch_dir}/modelo_ritmo").first().asDict()
    rows = out.collect()
    assert len(rows) == len({r[CARD] for r in rows}) > 0
    habits = [tuple(r[c] for c in rhythm.HABITS) for r in rows]
    total = lambda numbers: sum(plain_log_likelihood(*h, **numbers) for h in habits)
    for name in rhythm.NAMES:
        for factor in (0.9, 1.1):
            assert total(fitted | {name: fitted[name] * factor}) <= total(fitted) + 1e-6
    for row, (x, t, observed) in zip(rows, habits):
        r, c, a, b = (fitted[n] for n in rhythm.NAMES)
        assert row.p_activo == pytest.approx(1 / (1 + a / (b + x) * ((c + observed) / (c + t)) ** (r + x)))


def test_no_cards_and_no_repeated_purchase(spark):
    schema = f"{CARD} string, " + ", ".join(f"{c} int" for c in rhythm.HABITS)
    assert rhythm.fit_rhythm(spark.createDataFrame([], schema)) == dict.fromkeys(rhythm.NAMES, 1.0)
    once = spark.createDataFrame([("a", 0, 0, 5), ("b", 0, 0, 0)], schema)
    chance = once.select(rhythm.chance_active(rhythm.fit_rhythm(once)).alias("p")).agg(F.min("p"), F.max("p")).first()
    assert 0 <= chance[0] <= chance[1] <= 1
