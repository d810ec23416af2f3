"""Metrics and band changes of scoring runs, and cohorts, on made-up rows."""

import datetime as dt

from churnspark.operators import metrics
from churnspark.plans import customers, scores

RUNS = "COD_NRO_TARJETA string, ID_CORRIDA bigint, p_abandono double, ABANDONO int"


def test_approximate_auc_of_a_small_run_beside_a_large_one(spark):
    rows = [("a", 1, i / 5000, i % 2) for i in range(5000)]
    rows += [("b", 2, 0.5 + i / 1e7, int(i >= 10)) for i in range(20)]
    got = {r.ID_CORRIDA: r.roc_auc for r in metrics.approx_roc_auc(
        spark.createDataFrame(rows, RUNS), ["ID_CORRIDA"], "p_abandono", "ABANDONO").collect()}
    assert got[2] == 1 and abs(got[1] - 0.5002) < 1e-3


def test_reports_keep_missing_metrics_as_null(spark, scratch_dir):
    spark.createDataFrame([("a", 1, 0.5, 1), ("b", 1, 0.7, 1)], RUNS).write.parquet(f"{scratch_dir}/past_scores.parquet")
    row = scores.evaluate_past_scores(spark, scratch_dir).first()
    assert row.roc_auc is None and row.pr_auc == 1 and row.support_1 == 2


def test_band_migration_counts_each_card_once(spark, scratch_dir):
    rows = [("a", 1, 0.1, 0), ("a", 1, 0.1, 0), ("a", 2, 0.3, 0), ("b", 1, 0.9, 1), ("c", 2, 0.2, None),
            ("c", 3, 0.6, None), ("d", 2, None, 1)]
    spark.createDataFrame(rows, RUNS).write.parquet(f"{scratch_dir}/past_scores.parquet")
    assert {tuple(r) for r in scores.risk_band_migration(spark, scratch_dir).collect()} == {
        (1, 2, "Bajo", "Medio", 1), (1, 2, "Critico", None, 1), (1, 2, None, "Medio", 1),
        (2, 3, "Medio", None, 1), (2, 3, "Medio", "Critico", 1)}


def test_cohorts_list_quiet_months(spark, sf0001):
    rows = customers.cohort_retention(spark, sf0001).collect()
    sales = {(r[0], r[1].date().replace(day=1)) for r in customers.clean_sales_lines(spark, sf0001).select(
        "COD_NRO_TARJETA", "FCH_FECHA").collect()}
    first = {}
    for card, month in sorted(sales):
        first.setdefault(card, month)
    last = max(m for _, m in sales)
    gap = lambda a, b: (b.year - a.year) * 12 + b.month - a.month
    want = {(c, n): 0 for c in set(first.values()) for n in range(gap(c, last) + 1)}
    for card, month in sales:
        want[first[card], gap(first[card], month)] += 1
    size = {c: want[c, 0] for c in first.values()}
    assert {(r.cohorte, r.meses): (r.clientes, r.activos) for r in rows} == {
        k: (size[k[0]], n) for k, n in want.items()}
    assert isinstance(rows[0].cohorte, dt.date)
