"""Customer queries against DuckDB statements of the same definitions."""

from __future__ import annotations

import pytest

from churnspark.plans import customers as q
from tests.oracle import assert_same

CASES = [
    ("reference_date", q.reference_date, q.REFERENCE_DATE_SQL),
    ("clean_sales_lines", q.clean_sales_lines, q.CLEAN_SALES_LINES_SQL),
    ("purchase_span", q.purchase_span, q.PURCHASE_SPAN_SQL),
    ("purchase_days", q.purchase_days, q.PURCHASE_DAYS_SQL),
    ("volume_totals", q.volume_totals, q.VOLUME_TOTALS_SQL),
    ("spend_stats", q.spend_stats, q.SPEND_STATS_SQL),
    ("distinct_stores", q.distinct_stores, q.DISTINCT_STORES_SQL),
    ("modal_region", q.modal_region, q.MODAL_REGION_SQL),
    ("latest_demographics", q.latest_demographics, q.LATEST_DEMOGRAPHICS_SQL),
    ("modal_calendar", q.modal_calendar, q.MODAL_CALENDAR_SQL),
    ("period_spend", q.period_spend, q.PERIOD_SPEND_SQL),
    ("latest_profile", q.latest_profile, q.LATEST_PROFILE_SQL),
    ("recency_tenure", q.recency_tenure, q.RECENCY_TENURE_SQL),
    ("monthly_frequency", q.monthly_frequency, q.MONTHLY_FREQUENCY_SQL),
    ("average_ticket", q.average_ticket, q.AVERAGE_TICKET_SQL),
    ("spend_trend", q.spend_trend, q.SPEND_TREND_SQL),
    ("churn_labels", q.churn_labels, q.CHURN_LABELS_SQL),
    ("churned_customer_value", q.churned_customer_value, q.CHURNED_CUSTOMER_VALUE_SQL),
    ("customer_features", q.customer_features, q.CUSTOMER_FEATURES_SQL),
    ("latest_profile_features", q.latest_profile_features, q.LATEST_PROFILE_FEATURES_SQL),
    ("recent_window_flags", q.recent_window_flags, q.RECENT_WINDOW_FLAGS_SQL),
    ("calendar_parts", q.calendar_parts, q.CALENDAR_PARTS_SQL),
    ("churn_by_region", q.churn_by_region, q.CHURN_BY_REGION_SQL),
    ("churn_rate_by_threshold", q.churn_rate_by_threshold, q.CHURN_RATE_BY_THRESHOLD_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_duckdb(spark, request, folder, name, query, sql):
    root = request.getfixturevalue(folder)
    n = assert_same(query(spark, root), root, sql, ["pos_lines"])
    assert n > 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_one_hot_levels(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_same(q.one_hot_levels(spark, root), root, q.ONE_HOT_LEVELS_SQL, ["pos_lines"])


def test_hand_fixture(spark):
    import datetime as dt
    from decimal import Decimal

    from churnspark.operators.features import customer_features, latest_profile_features
    from churnspark.sources.tables import bind_sales_columns, clean_sales

    def d(s):
        return dt.datetime.fromisoformat(s) if s else None

    def m(x):
        return Decimal(x) if x is not None else None

    # Invented sales lines covering mode against latest, trailing nulls,
    # exactly 90 and 91 days, tied modes, an all-null card and dropped lines.
    raw = [
        ("2024-01-15", "S1", "Norte", "001", 30.0, "F", 2.0, "120", "100", 1.0),
        ("2024-01-15", "S2", "Norte", "001", 30.0, "F", 1.0, "60", "50", 1.0),
        ("2024-06-30", "S1", "Sur", "001", None, None, 3.0, "360", "300", 2.0),
        ("2024-04-01", "S1", "Sur", "002", 45.0, "M", 1.0, "96", "80", 1.0),
        ("2024-03-31", "S3", "Centro", "003", 60.0, "F", 1.0, "48", "40", 0.0),
        ("2024-05-10", "S2", "Sur", "004", 25.0, "M", 1.0, "24", "20", 1.0),
        ("2024-06-03", "S2", "Biobío", "004", 26.0, "M", 1.0, None, None, 1.0),
        ("2023-12-01", None, None, "005", None, None, None, None, None, None),
        (None, "S1", "Norte", "006", 50.0, "F", 1.0, "12", "10", 1.0),
        ("2024-12-31", "S1", "Norte", None, 50.0, "F", 1.0, "12", "10", 1.0),
    ]
    rows = [(d(a), b, c, k, e, s, u, m(g), m(n), t) for a, b, c, k, e, s, u, g, n, t in raw]
    from churnspark.columns import SALES_DDL

    sales = clean_sales(bind_sales_columns(spark.createDataFrame(rows, SALES_DDL)))
    f = {r.COD_NRO_TARJETA: r for r in customer_features(sales).collect()}
    assert set(f) == {"001", "002", "003", "004", "005"}
    assert [f[k].DIAS_CON_COMPRA for k in sorted(f)] == [2, 1, 1, 2, 1]
    assert [f[k].TOTAL_UNIDADES for k in sorted(f)] == [6, 1, 1, 2, 0]
    assert [f[k].MNT_NETO_PROM for k in sorted(f)] == [150, 80, 40, 20, None]
    assert [f[k].FARMACIAS_DISTINTAS for k in sorted(f)] == [2, 1, 1, 1, 0]
    assert [f[k].REGION_MAS_FRECUENTE for k in sorted(f)] == ["Norte", "Sur", "Centro", "Biobío", None]
    assert [f[k].EDAD for k in sorted(f)] == [30, 45, 60, 26, None]
    assert [f[k].DIAS_DESDE_ULTIMA for k in sorted(f)] == [0, 90, 91, 27, 212]
    assert [f[k].ANTIGUEDAD_CLIENTE for k in sorted(f)] == [167, 90, 91, 51, 212]
    assert [round(f[k].FRECUENCIA_MENSUAL, 6) for k in sorted(f)] == [0.609137, 0.25, 0, 0.740741, 0]
    assert [f[k].TICKET_PROMEDIO for k in sorted(f)] == [112.5, 80, 0, 10, 0]
    assert [f[k].MES_FRECUENTE for k in sorted(f)] == [1, 4, 3, 5, 12]
    assert [f[k].DOW_FRECUENTE for k in sorted(f)] == [0, 0, 6, 0, 4]
    assert [round(f[k].VAR_GASTO_90, 6) for k in sorted(f)] == [1, -1, -1, 20000000, 0]
    assert [f[k].ABANDONO for k in sorted(f)] == [0, 0, 1, 0, 1]
    latest = {r.COD_NRO_TARJETA: r for r in latest_profile_features(sales).collect()}
    assert (latest["001"].REGION_MAS_FRECUENTE, latest["001"].MES_FRECUENTE,
            latest["001"].DOW_FRECUENTE) == ("Sur", 6, 6)
    assert latest["004"].MES_FRECUENTE == 6
    assert latest["005"].MNT_NETO_PROM == 0
