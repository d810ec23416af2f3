"""Customer flow, calibrated scores and consolidated sales against plain versions."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from churnspark.columns import SALES_COLUMNS
from churnspark.operators.flow import monthly_flow
from churnspark.plans import customers, scores
from churnspark.plans.consolidation import CONSOLIDATE_SALES_LINES_SQL, consolidate_sales_lines, counted_lines
from churnspark.sources.tables import read_sales
from tests.oracle import assert_same


def plain_flow(sales, churn_days):
    """Rows of (month, active, new, back, lost, active) by asking every card at every month's end."""
    ref = max(t for _, t in sales)
    cards = {}
    for card, t in sales:
        cards.setdefault(card, []).append(t)
    start, rows = min(t for _, t in sales).replace(day=1, hour=0, minute=0, second=0, microsecond=0), []

    def active(times, moment, included=False):
        last = max((t for t in times if t < moment or (included and t == moment)), default=None)
        return last is not None and (moment - last).days <= churn_days

    while start <= ref:
        end = (start + dt.timedelta(days=32)).replace(day=1)
        final = end > ref
        counts = [0, 0, 0, 0, 0]
        for times in cards.values():
            a, b = active(times, start), active(times, ref if final else end, final)
            new = min(times) >= start and (final or min(times) < end)
            older = min(times) < start
            counts = [x + y for x, y in zip(counts, (a, new, older and b and not a, (a or new) and not b, b))]
        rows.append((start.date(), *counts))
        start = end
    return rows


@pytest.mark.parametrize("churn_days", [90, 5])
@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_flow_equals_asking_every_card(spark, request, folder, churn_days):
    sales = read_sales(spark, request.getfixturevalue(folder))
    # cards at random, so that the plain version stays fast
    some = sales.where(F.pmod(F.xxhash64("COD_NRO_TARJETA"), F.lit(7)) == 0).select("COD_NRO_TARJETA", "FCH_FECHA").checkpoint()
    ref = some.agg(F.max("FCH_FECHA")).first()[0]
    got = [tuple(r) for r in monthly_flow(some, F.lit(ref).cast("timestamp_ntz"), churn_days).orderBy("mes").collect()]
    assert got == plain_flow([tuple(r) for r in some.collect()], churn_days)


def test_flow_ends_with_the_customers_who_have_not_churned(spark, sf001):
    rows = customers.monthly_customer_flow(spark, sf001).orderBy("mes").collect()
    assert rows[-1]["activos_fin"] == customers.churn_labels(spark, sf001).where("ABANDONO = 0").count()
    assert all(a["activos_fin"] == b["activos_inicio"] for a, b in zip(rows, rows[1:]))


def test_calibrated_scores(spark, scratch_dir):
    made_up = [("a", 1, 0.1, 0), ("b", 1, 0.2, 1), ("c", 1, 0.3, 0), ("d", 1, 0.5, 1), ("d", 1, 0.5, 1), ("e", 1, 0.9, None),
               ("a", 2, 0.0, None), ("b", 2, 0.15, None), ("c", 2, 0.25, None), ("d", 2, 0.4, None), ("e", 2, 0.9, None), ("f", 2, None, 1),
               ("a", 3, 0.4, 1)]
    spark.createDataFrame(made_up, "COD_NRO_TARJETA string, ID_CORRIDA bigint, p_abandono double, ABANDONO int").write.parquet(
        f"{scratch_dir}/past_scores.parquet")
    got = {(r[0], r[1]): r[3] for r in scores.calibrate_scores(spark, scratch_dir, f"{scratch_dir}/curves").collect()}
    want = {("a", 2): 0, ("b", 2): 0.25, ("c", 2): 0.5, ("d", 2): 0.75, ("e", 2): 1}
    assert got.pop(("a", 3)) is None  # the run before has no outcomes
    assert got == pytest.approx(want)
    assert spark.read.parquet(f"{scratch_dir}/curves").where("ID_CORRIDA = 2").count() >= 4


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_consolidated_sales(spark, request, folder, scratch_dir):
    root = request.getfixturevalue(folder)
    got = consolidate_sales_lines(spark, root, scratch_dir)
    assert assert_same(got, root, CONSOLIDATE_SALES_LINES_SQL, ["pos_lines"]) > 0
    assert got.agg(F.sum("recibidas")).first()[0] == spark.read.parquet(f"{root}/pos_lines.parquet").count()
    assert got.select(*SALES_COLUMNS).distinct().count() == got.count()
    assert read_sales(spark, scratch_dir).count() > 0
    spelled = {(r["columna"], r["escrito"]) for r in spark.read.parquet(f"{scratch_dir}/escrituras").collect()}
    assert any(column == "SEXO" and text != text.strip() for column, text in spelled)


def test_sales_lines_are_shuffled_once_to_be_counted(spark, sf0001):
    counted = counted_lines(spark.read.parquet(f"{sf0001}/pos_lines.parquet"))
    assert counted._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
