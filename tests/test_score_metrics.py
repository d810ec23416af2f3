"""Metrics over stored scores: DuckDB statements, hand cases, published report."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from churnspark.functions.bands import check_thresholds, risk_band
from churnspark.operators import metrics
from churnspark.plans import scores as q
from tests.oracle import assert_same

CASES = [
    ("risk_bands", q.risk_bands, q.RISK_BANDS_SQL),
    ("risk_band_counts", q.risk_band_counts, q.RISK_BAND_COUNTS_SQL),
    ("confusion_matrix", q.confusion_matrix, q.CONFUSION_MATRIX_SQL),
    ("classification_report", q.classification_report, q.CLASSIFICATION_REPORT_SQL),
    ("roc_auc", q.roc_auc, q.ROC_AUC_SQL),
    ("average_precision", q.average_precision, q.AVERAGE_PRECISION_SQL),
    ("evaluate_past_scores", q.evaluate_past_scores, q.EVALUATE_PAST_SCORES_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_duckdb(spark, request, folder, name, query, sql):
    root = request.getfixturevalue(folder)
    assert assert_same(query(spark, root), root, sql, ["past_scores"]) > 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_enrich_predictions(spark, request, folder):
    root = request.getfixturevalue(folder)
    df = q.enrich_predictions(spark, root)
    assert assert_same(df, root, q.ENRICH_PREDICTIONS_SQL, ["past_scores", "pos_lines"]) > 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_auc_within_bound(spark, request, folder):
    root = request.getfixturevalue(folder)
    exact = {r[0]: r[1] for r in q.roc_auc(spark, root).collect()}
    approx = {r[0]: r[1] for r in q.approx_roc_auc(spark, root).collect()}
    assert exact.keys() == approx.keys()
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.002 * v


@pytest.mark.parametrize("per_fold", [3, 50, 10_000])
@pytest.mark.parametrize("power", [1, 8, 40])
def test_approx_auc_errs_by_close_pairs_only(spark, per_fold, power):
    import random

    rng = random.Random(power)
    near_zero = [(rng.random() ** power, rng.randint(0, 1)) for _ in range(150)]
    rows = near_zero + [(1 - p, 1 - y) for p, y in near_zero[:70]] + [(0.0, 1), (0.0, 0), (1.0, 1), (0.5, 0), (0.5, 1)]
    pairs = [(a, b) for a, y in rows if y == 1 for b, z in rows if z == 0]
    exact = sum((a > b) + 0.5 * (a == b) for a, b in pairs) / len(pairs)
    room = lambda a, b: max(min(a, 1 - a), min(b, 1 - b), 1e-12)
    close = sum(0 < abs(a - b) <= 1.001 * room(a, b) / per_fold for a, b in pairs) / len(pairs)
    df = spark.createDataFrame(rows, "p double, y int")
    assert abs(metrics.approx_roc_auc(df, [], "p", "y", per_fold).first()["roc_auc"] - exact) <= close / 2 + 1e-9


HAND = [(0.9, 1), (0.8, 0), (0.8, 1), (0.4, 1), (0.3, 0), (0.1, 0)]


@pytest.mark.parametrize("buckets", [1, 2, 3, 1024])
def test_hand_scores(spark, buckets):
    df = spark.createDataFrame(HAND, "p double, y int")
    auc = metrics.roc_auc(df, [], "p", "y", buckets).first()["roc_auc"]
    ap = metrics.average_precision(df, [], "p", "y", buckets).first()["pr_auc"]
    assert auc == pytest.approx(5 / 6)
    assert ap == pytest.approx(29 / 36)
    c = metrics.confusion_counts(df, [], "p", "y").first()
    assert (c.tn, c.fp, c.fn, c.tp) == (2, 1, 1, 2)


def test_brute_force_auc(spark):
    import random

    rng = random.Random(7)
    rows = [(rng.choice([0.1, 0.2, 0.5, 0.7, rng.random()]), rng.randint(0, 1), rng.randint(1, 3))
            for _ in range(400)]
    df = spark.createDataFrame(rows, "p double, y int, g int")
    got = {r.g: r.roc_auc for r in metrics.roc_auc(df, ["g"], "p", "y", 8).collect()}
    for g in {r[2] for r in rows}:
        pos = [p for p, y, gg in rows if gg == g and y == 1]
        neg = [p for p, y, gg in rows if gg == g and y == 0]
        s = sum((a > b) + 0.5 * (a == b) for a in pos for b in neg)
        assert got[g] == pytest.approx(s / (len(pos) * len(neg)))


def test_one_class_gives_null(spark):
    df = spark.createDataFrame([(0.3, 1), (0.6, 1)], "p double, y int")
    assert metrics.roc_auc(df, [], "p", "y").first()["roc_auc"] is None
    assert metrics.average_precision(df, [], "p", "y").first()["pr_auc"] == pytest.approx(1.0)
    neg = spark.createDataFrame([(0.3, 0)], "p double, y int")
    assert metrics.average_precision(neg, [], "p", "y").first()["pr_auc"] is None


def test_published_report(spark):
    counts = spark.createDataFrame([(760613, 1224, 819, 2199419)], "tn long, fp long, fn long, tp long")
    r = metrics.report_from_counts(counts, []).first()
    assert r.precision_0 == pytest.approx(0.998924, abs=5e-7)
    assert r.recall_0 == pytest.approx(0.998393, abs=5e-7)
    assert r.f1_0 == pytest.approx(0.998659, abs=5e-7)
    assert r.precision_1 == pytest.approx(0.999444, abs=5e-7)
    assert r.recall_1 == pytest.approx(0.999628, abs=5e-7)
    assert r.f1_1 == pytest.approx(0.999536, abs=5e-7)
    assert r.precision_macro == pytest.approx(0.999184, abs=5e-7)
    assert r.recall_macro == pytest.approx(0.999011, abs=5e-7)
    assert r.f1_macro == pytest.approx(0.999097, abs=5e-7)
    assert r.precision_weighted == pytest.approx(0.999310, abs=5e-7)
    assert r.accuracy == pytest.approx(0.9993102807997771, rel=1e-12)
    assert (r.support_0, r.support_1) == (761837, 2200238)


def test_risk_band_boundaries(spark):
    df = spark.createDataFrame([(0.0,), (0.19,), (0.2,), (0.4,), (0.6,), (1.0,), (None,)], "p double")
    got = [r[0] for r in df.select(risk_band(F.col("p"))).collect()]
    assert got == ["Bajo", "Bajo", "Medio", "Alto", "Critico", "Critico", None]
    with pytest.raises(ValueError):
        check_thresholds([0.2, 0.4, 1.5])
    with pytest.raises(ValueError):
        check_thresholds([0.2, 0.4])


def test_approx_auc_on_concentrated_scores(spark):
    import random

    rng = random.Random(3)
    # Invented scores packed into a narrow range, where fixed-width bins fail.
    rows = [(0.9990 + rng.random() * 1e-4, int(rng.random() < 0.5 + (i % 7) / 20))
            for i in range(3000)]
    df = spark.createDataFrame(rows, "p double, y int")
    exact = metrics.roc_auc(df, [], "p", "y").first()["roc_auc"]
    approx = metrics.approx_roc_auc(df, [], "p", "y").first()["roc_auc"]
    assert abs(approx - exact) <= 0.002 * exact
