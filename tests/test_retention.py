"""Idle spells, value deciles, input drift, band reports and CSV folders."""

import datetime as dt
import os

import pytest

from churnspark.columns import CARD, NUMERIC_INPUTS
from churnspark.operators import metrics, retention
from churnspark.plans import customers
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("query, sql", [
    (customers.idle_episodes, customers.IDLE_EPISODES_SQL),
    (customers.customer_value_segments, customers.CUSTOMER_VALUE_SEGMENTS_SQL),
])
def test_matches_duckdb(spark, request, folder, query, sql):
    root = request.getfixturevalue(folder)
    assert assert_same(query(spark, root), root, sql, ["pos_lines"]) > 0


def test_gap_of_exactly_the_threshold_is_no_episode(spark):
    start = dt.datetime(2024, 1, 1, 12)
    at = lambda days, seconds=0: start + dt.timedelta(days=days, seconds=seconds)
    rows = [("a", at(0)), ("a", at(10, 86399)), ("a", at(22)), ("b", at(12)), ("c", at(11))]
    sales = spark.createDataFrame(rows, f"{CARD} string, FCH_FECHA timestamp_ntz")
    got = {tuple(r) for r in retention.idle_episodes(sales, 10).collect()}
    # ten days and 86,399 seconds are ten whole days
    assert got == {("a", at(10, 86399), at(22), 11), ("c", at(11), None, 11)}


def test_groups_share_equal_spends(spark):
    rows = [(float(v),) for v in [0, 0, 0, 1, 2, 2, 3, 9]]
    got = {r.decil: (r.clientes, r.neto_min, r.neto_max, r.mnt_neto_abandonos) for r in
           retention.value_groups(spark.createDataFrame(rows, "neto double"), 4).collect()}
    assert got == {1: (3, 0, 0, 0), 2: (1, 1, 1, 1), 3: (2, 2, 2, 4), 4: (2, 3, 9, 12)}
    assert not retention.value_groups(spark.createDataFrame([], "neto double")).collect()


def test_drift_follows_both_feature_tables(spark, sf0001):
    cut = dt.datetime(2023, 6, 1)
    got = {r.feature: r for r in customers.feature_drift(spark, sf0001, date_1=cut).collect()}
    now = customers.customer_features(spark, sf0001).toPandas()
    assert set(NUMERIC_INPUTS) < set(got)
    assert got["TOTAL_TICKETS"].media_2 == pytest.approx(now["TOTAL_TICKETS"].mean())
    assert got["EDAD"].ceros_2 == pytest.approx((now["EDAD"].fillna(0) == 0).mean())
    assert got["SEXO_M"].media_2 == pytest.approx((now["SEXO"] == "M").mean())
    assert got["SEXO_M"].cambio_media == pytest.approx(got["SEXO_M"].media_2 - got["SEXO_M"].media_1)
    early = customers.feature_drift(spark, sf0001, date_1=dt.datetime(2000, 1, 1)).collect()
    assert all(r.media_1 is None and r.ceros_1 is None and r.media_2 is not None for r in early)


def test_report_lists_every_band(spark):
    rows = [(0.1, 0), (0.2, 1), (0.3, 0), (0.9, 1), (0.9, 1)]
    got = {r[0]: tuple(r)[1:] for r in metrics.report_by_band(
        spark.createDataFrame(rows, "p double, y int"), "p", "y").collect()}
    assert got == {
        "Bajo": (1, 0, 0, 0, 3 / 5, 1), "Medio": (2, 1, 1 / 2, 1 / 3, 3 / 4, 1),
        "Alto": (0, 0, 0, 0, 1, 2 / 3), "Critico": (2, 2, 1, 2 / 3, 1, 2 / 3)}
