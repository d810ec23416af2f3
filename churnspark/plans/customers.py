"""Per-customer queries over the loyalty sales table ``pos_lines``.

Each function reads ``<root>/pos_lines.parquet``, keeps lines with a sale
time and a card, and returns one of the customer views. The ``*_SQL``
constants state the same results in DuckDB SQL over a view named
``pos_lines``; tests compare the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnspark.columns import (
    CARD,
    DEFAULT_CHURN_DAYS,
    FEATURE_COLUMNS,
    LABEL,
    MODAL_REGION,
    RECENCY,
    SALES_COLUMNS,
    SUMMARY_FEATURE_COLUMNS,
    TS,
)
from churnspark.operators import features as feat
from churnspark.operators import flow, retention
from churnspark.sources.tables import read_sales

SALES_TABLE = "pos_lines"


def _sales(spark: SparkSession, root: str) -> DataFrame:
    return read_sales(spark, root, SALES_TABLE)


def _metrics(spark: SparkSession, root: str, columns: list[str], **kw) -> DataFrame:
    return feat.customer_metrics(_sales(spark, root), [CARD, *columns], **kw)


def clean_sales_lines(spark: SparkSession, root: str) -> DataFrame:
    """Sales lines with both a sale time and a card, all ten columns."""
    return _sales(spark, root).select(*SALES_COLUMNS)


def reference_date(spark: SparkSession, root: str) -> DataFrame:
    """One row: the latest valid sale time."""
    return feat.reference_date(_sales(spark, root))


def purchase_span(spark: SparkSession, root: str) -> DataFrame:
    return _metrics(spark, root, ["FECHA_PRIMERA_COMPRA", "FECHA_ULTIMA_COMPRA"])


def purchase_days(spark: SparkSession, root: str) -> DataFrame:
    return _metrics(spark, root, ["DIAS_CON_COMPRA"])


def volume_totals(spark: SparkSession, root: str) -> DataFrame:
    return _metrics(spark, root, ["TOTAL_UNIDADES", "TOTAL_TICKETS"])


def spend_stats(spark: SparkSession, root: str) -> DataFrame:
    return _metrics(
        spark, root, ["MNT_BRUTO_PROM", "MNT_BRUTO_TOT", "MNT_NETO_PROM", "MNT_NETO_TOT"]
    )


def distinct_stores(spark: SparkSession, root: str) -> DataFrame:
    return _metrics(spark, root, ["FARMACIAS_DISTINTAS"])


def modal_region(spark: SparkSession, root: str) -> DataFrame:
    return _metrics(spark, root, [MODAL_REGION])


def latest_demographics(spark: SparkSession, root: str) -> DataFrame:
    return _metrics(spark, root, ["EDAD", "SEXO"])


def modal_calendar(spark: SparkSession, root: str) -> DataFrame:
    return _metrics(spark, root, ["MES_FRECUENTE", "DOW_FRECUENTE"])


def period_spend(spark: SparkSession, root: str) -> DataFrame:
    return _metrics(spark, root, ["MNT_ULT90", "MNT_ANT"])


def latest_profile(spark: SparkSession, root: str) -> DataFrame:
    return _metrics(
        spark, root, [MODAL_REGION, "MES_FRECUENTE", "DOW_FRECUENTE"], profile="latest"
    )


def recency_tenure(spark: SparkSession, root: str) -> DataFrame:
    return _metrics(spark, root, [RECENCY, "ANTIGUEDAD_CLIENTE"])


def monthly_frequency(spark: SparkSession, root: str) -> DataFrame:
    return _metrics(spark, root, ["FRECUENCIA_MENSUAL"])


def average_ticket(spark: SparkSession, root: str) -> DataFrame:
    return _metrics(spark, root, ["TICKET_PROMEDIO"])


def spend_trend(spark: SparkSession, root: str) -> DataFrame:
    return _metrics(spark, root, ["VAR_GASTO_90"])


def churn_labels(spark: SparkSession, root: str, churn_days: int = DEFAULT_CHURN_DAYS) -> DataFrame:
    return feat.churn_labels(_sales(spark, root), churn_days)


CHURNED_VALUE_COLUMNS = [
    "FECHA_ULTIMA_COMPRA",
    RECENCY,
    "ANTIGUEDAD_CLIENTE",
    "MNT_NETO_TOT",
    "TOTAL_TICKETS",
    "FRECUENCIA_MENSUAL",
    "TICKET_PROMEDIO",
    LABEL,
]


def churned_customer_value(spark: SparkSession, root: str) -> DataFrame:
    """Which customers have churned and what they were worth."""
    return _metrics(spark, root, CHURNED_VALUE_COLUMNS)


def customer_features(spark: SparkSession, root: str) -> DataFrame:
    """The 22-column feature table with the 90-day churn label."""
    return feat.customer_features(_sales(spark, root))


def latest_profile_features(spark: SparkSession, root: str) -> DataFrame:
    """The 21-column latest-profile feature table, computed in one batch."""
    return feat.latest_profile_features(_sales(spark, root))


def recent_window_flags(spark: SparkSession, root: str) -> DataFrame:
    return feat.recent_window_flags(_sales(spark, root))


def calendar_parts(spark: SparkSession, root: str) -> DataFrame:
    return feat.calendar_parts(_sales(spark, root))


def churn_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Customers, churners, churn rate and net spend lost per modal region."""
    per_card = _metrics(spark, root, [MODAL_REGION, LABEL, "MNT_NETO_TOT"])
    churned = F.col(LABEL) == 1
    return per_card.groupBy(MODAL_REGION).agg(
        F.count(F.lit(1)).alias("clientes"),
        F.count_if(churned).alias("abandonos"),
        (F.count_if(churned) / F.count(F.lit(1))).alias("tasa"),
        F.coalesce(F.sum(F.when(churned, F.col("MNT_NETO_TOT"))), F.lit(0.0)).alias(
            "mnt_neto_abandonos"
        ),
    )


RATE_THRESHOLDS = (90, 120, 180)


def churn_rate_by_threshold(spark: SparkSession, root: str) -> DataFrame:
    """Customers and churn rate for each idle-day threshold, from one pass."""
    recency = _metrics(spark, root, [RECENCY])
    counts = recency.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(F.col(RECENCY) > t).alias(f"a{t}") for t in RATE_THRESHOLDS],
    )
    stacked = ", ".join(f"{t}, a{t}" for t in RATE_THRESHOLDS)
    return counts.selectExpr(
        f"stack({len(RATE_THRESHOLDS)}, {stacked}) AS (umbral_dias, abandonos)", "n"
    ).select(
        F.col("umbral_dias").cast("int").alias("umbral_dias"),
        F.col("n").alias("clientes"),
        F.col("abandonos").cast("bigint").alias("abandonos"),
        (F.col("abandonos") / F.col("n")).alias("tasa"),
    )


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Share of the customers who first bought in a month that bought again in
    each later month, up to the month of the latest sale."""
    month = F.trunc(F.col(TS), "month")
    months = _sales(spark, root).select(CARD, month.alias("mes")).distinct()
    since = months.groupBy(CARD).agg(F.min("mes").alias("cohorte"))
    gap = lambda later: F.months_between(later, "cohorte").cast("int")
    active = months.join(since, CARD).groupBy("cohorte", gap("mes").alias("meses")).agg(
        F.count(F.lit(1)).alias("activos"))
    grid = since.groupBy("cohorte").agg(F.count(F.lit(1)).alias("clientes")).crossJoin(
        F.broadcast(months.agg(F.max("mes").alias("ultimo"))))
    return grid.select("cohorte", "clientes", F.explode(F.sequence(F.lit(0), gap("ultimo"))).alias("meses")).join(
        active, ["cohorte", "meses"], "left").select(
        "cohorte", "meses", "clientes", F.coalesce("activos", F.lit(0)).alias("activos"),
        (F.coalesce("activos", F.lit(0)) / F.col("clientes")).alias("retencion"))


def idle_episodes(spark: SparkSession, root: str, churn_days: int = DEFAULT_CHURN_DAYS) -> DataFrame:
    """Every spell in which a customer stayed away beyond the churn threshold,
    and when they came back: short absences that end well speak for a higher
    threshold."""
    return retention.idle_episodes(_sales(spark, root), churn_days)


def monthly_customer_flow(spark: SparkSession, root: str, churn_days: int = DEFAULT_CHURN_DAYS) -> DataFrame:
    """Customers gained, won back and lost in every month, and how many were
    active at its start and end: whether the customer base grows."""
    sales = _sales(spark, root)
    return flow.monthly_flow(sales, feat.reference_value(sales), churn_days)


def customer_value_segments(spark: SparkSession, root: str) -> DataFrame:
    """Churned customers by deciles of net spend, with the spend lost."""
    churned = _metrics(spark, root, ["MNT_NETO_TOT", LABEL]).where(F.col(LABEL) == 1)
    return retention.value_groups(churned.select(F.col("MNT_NETO_TOT").alias("neto")))


def feature_drift(spark: SparkSession, root: str, date_1: dt.datetime | None = None,
                  date_2: dt.datetime | None = None) -> DataFrame:
    """How the model inputs moved between two scoring dates.

    Each date sees only the sales up to it. The second defaults to the latest
    sale and the first to 90 days before the latest sale.
    """
    sales = _sales(spark, root)
    latest = feat.reference_date(sales).first()["ref"]
    date_2 = date_2 or latest
    date_1 = date_1 or (latest and latest - dt.timedelta(days=90))
    # as text, so that no time zone shifts the date
    until = lambda date: sales.where(F.col(TS) <= F.lit(date and date.isoformat(" ")).cast("timestamp_ntz"))
    return retention.input_drift(*[feat.customer_features(until(d)) for d in (date_1, date_2)])


# ---------------------------------------------------------------------------
# DuckDB statements of the same results, over a view named pos_lines.

_SALES_CTE = """
WITH sales AS (
    SELECT * FROM pos_lines
    WHERE FCH_FECHA IS NOT NULL AND COD_NRO_TARJETA IS NOT NULL
),
ref AS (SELECT max(FCH_FECHA) AS ref FROM sales),
region_counts AS (
    SELECT COD_NRO_TARJETA, REGION, count(*) AS n
    FROM sales WHERE REGION IS NOT NULL GROUP BY COD_NRO_TARJETA, REGION
),
region_mode AS (
    SELECT COD_NRO_TARJETA, first(REGION ORDER BY n DESC, REGION) AS region_mode
    FROM region_counts GROUP BY COD_NRO_TARJETA
),
month_counts AS (
    SELECT COD_NRO_TARJETA, month(FCH_FECHA) AS m, count(*) AS n
    FROM sales GROUP BY COD_NRO_TARJETA, month(FCH_FECHA)
),
month_mode AS (
    SELECT COD_NRO_TARJETA, first(m ORDER BY n DESC, m) AS month_mode
    FROM month_counts GROUP BY COD_NRO_TARJETA
),
dow_counts AS (
    SELECT COD_NRO_TARJETA, isodow(FCH_FECHA) - 1 AS d, count(*) AS n
    FROM sales GROUP BY COD_NRO_TARJETA, isodow(FCH_FECHA) - 1
),
dow_mode AS (
    SELECT COD_NRO_TARJETA, first(d ORDER BY n DESC, d) AS dow_mode
    FROM dow_counts GROUP BY COD_NRO_TARJETA
),
agg AS (
    SELECT s.COD_NRO_TARJETA,
        min(FCH_FECHA) AS first_ts,
        max(FCH_FECHA) AS last_ts,
        count(DISTINCT FCH_FECHA) AS n_times,
        coalesce(sum(CNT_UNIDADES), 0) AS units,
        coalesce(sum(TICKETS), 0) AS tickets,
        CAST(sum(MNT_VENTA_BRUTA) AS DOUBLE) AS gross_sum,
        count(MNT_VENTA_BRUTA) AS gross_n,
        CAST(sum(MNT_VENTA_NETA) AS DOUBLE) AS net_sum,
        count(MNT_VENTA_NETA) AS net_n,
        coalesce(CAST(sum(CASE WHEN FCH_FECHA > r.ref - INTERVAL 90 DAY
                               THEN MNT_VENTA_NETA END) AS DOUBLE), 0) AS recent,
        coalesce(CAST(sum(CASE WHEN FCH_FECHA <= r.ref - INTERVAL 90 DAY
                               THEN MNT_VENTA_NETA END) AS DOUBLE), 0) AS earlier,
        count(DISTINCT COD_FARMACIA_SAP) AS n_stores,
        first(EDAD ORDER BY FCH_FECHA DESC, EDAD DESC) FILTER (WHERE EDAD IS NOT NULL) AS edad,
        first(SEXO ORDER BY FCH_FECHA DESC, SEXO DESC) FILTER (WHERE SEXO IS NOT NULL) AS sexo,
        first(REGION ORDER BY FCH_FECHA DESC, REGION DESC)
            FILTER (WHERE REGION IS NOT NULL) AS region_latest,
        any_value(r.ref) AS ref
    FROM sales s CROSS JOIN ref r
    GROUP BY s.COD_NRO_TARJETA
),
cust AS (
    SELECT a.*, rm.region_mode, mm.month_mode, dm.dow_mode,
        CAST(date_sub('day', last_ts, ref) AS INTEGER) AS recency,
        CAST(date_sub('day', first_ts, ref) AS INTEGER) AS tenure
    FROM agg a
    LEFT JOIN region_mode rm USING (COD_NRO_TARJETA)
    LEFT JOIN month_mode mm USING (COD_NRO_TARJETA)
    LEFT JOIN dow_mode dm USING (COD_NRO_TARJETA)
),
features AS (
    SELECT COD_NRO_TARJETA,
        first_ts AS FECHA_PRIMERA_COMPRA,
        last_ts AS FECHA_ULTIMA_COMPRA,
        CAST(n_times AS BIGINT) AS DIAS_CON_COMPRA,
        CAST(units AS DOUBLE) AS TOTAL_UNIDADES,
        CASE WHEN gross_n > 0 THEN gross_sum / gross_n END AS MNT_BRUTO_PROM,
        coalesce(gross_sum, 0) AS MNT_BRUTO_TOT,
        CASE WHEN net_n > 0 THEN net_sum / net_n END AS MNT_NETO_PROM,
        coalesce(net_sum, 0) AS MNT_NETO_TOT,
        CAST(tickets AS DOUBLE) AS TOTAL_TICKETS,
        CAST(n_stores AS BIGINT) AS FARMACIAS_DISTINTAS,
        region_mode AS REGION_MAS_FRECUENTE,
        edad AS EDAD,
        sexo AS SEXO,
        recency AS DIAS_DESDE_ULTIMA,
        tenure AS ANTIGUEDAD_CLIENTE,
        tickets / (tenure / 30 + 1) AS FRECUENCIA_MENSUAL,
        CASE WHEN tickets > 0 THEN coalesce(net_sum, 0) / tickets ELSE 0 END
            AS TICKET_PROMEDIO,
        CAST(month_mode AS INTEGER) AS MES_FRECUENTE,
        CAST(dow_mode AS INTEGER) AS DOW_FRECUENTE,
        recent AS MNT_ULT90,
        earlier AS MNT_ANT,
        (recent - earlier) / (earlier + 1e-6) AS VAR_GASTO_90,
        CAST(recency > 90 AS INTEGER) AS ABANDONO,
        region_latest,
        CAST(month(last_ts) AS INTEGER) AS last_month,
        CAST(isodow(last_ts) - 1 AS INTEGER) AS last_dow,
        coalesce(CASE WHEN gross_n > 0 THEN gross_sum / gross_n END, 0) AS gross_mean0,
        coalesce(CASE WHEN net_n > 0 THEN net_sum / net_n END, 0) AS net_mean0
    FROM cust
)
"""


def _select(columns: list[str]) -> str:
    return _SALES_CTE + "SELECT " + ", ".join(columns) + " FROM features"


REFERENCE_DATE_SQL = _SALES_CTE + "SELECT ref FROM ref"
CLEAN_SALES_LINES_SQL = _SALES_CTE + "SELECT " + ", ".join(SALES_COLUMNS) + " FROM sales"
PURCHASE_SPAN_SQL = _select([CARD, "FECHA_PRIMERA_COMPRA", "FECHA_ULTIMA_COMPRA"])
PURCHASE_DAYS_SQL = _select([CARD, "DIAS_CON_COMPRA"])
VOLUME_TOTALS_SQL = _select([CARD, "TOTAL_UNIDADES", "TOTAL_TICKETS"])
SPEND_STATS_SQL = _select(
    [CARD, "MNT_BRUTO_PROM", "MNT_BRUTO_TOT", "MNT_NETO_PROM", "MNT_NETO_TOT"]
)
DISTINCT_STORES_SQL = _select([CARD, "FARMACIAS_DISTINTAS"])
MODAL_REGION_SQL = _select([CARD, MODAL_REGION])
LATEST_DEMOGRAPHICS_SQL = _select([CARD, "EDAD", "SEXO"])
MODAL_CALENDAR_SQL = _select([CARD, "MES_FRECUENTE", "DOW_FRECUENTE"])
PERIOD_SPEND_SQL = _select([CARD, "MNT_ULT90", "MNT_ANT"])
LATEST_PROFILE_SQL = _select(
    [
        CARD,
        "region_latest AS REGION_MAS_FRECUENTE",
        "last_month AS MES_FRECUENTE",
        "last_dow AS DOW_FRECUENTE",
    ]
)
RECENCY_TENURE_SQL = _select([CARD, RECENCY, "ANTIGUEDAD_CLIENTE"])
MONTHLY_FREQUENCY_SQL = _select([CARD, "FRECUENCIA_MENSUAL"])
AVERAGE_TICKET_SQL = _select([CARD, "TICKET_PROMEDIO"])
SPEND_TREND_SQL = _select([CARD, "VAR_GASTO_90"])
CHURN_LABELS_SQL = _select([CARD, RECENCY, LABEL])
CHURNED_CUSTOMER_VALUE_SQL = _select([CARD, *CHURNED_VALUE_COLUMNS])
CUSTOMER_FEATURES_SQL = _select(FEATURE_COLUMNS)
_LATEST_RENAMES = {
    MODAL_REGION: "region_latest AS REGION_MAS_FRECUENTE",
    "MES_FRECUENTE": "last_month AS MES_FRECUENTE",
    "DOW_FRECUENTE": "last_dow AS DOW_FRECUENTE",
    "MNT_BRUTO_PROM": "gross_mean0 AS MNT_BRUTO_PROM",
    "MNT_NETO_PROM": "net_mean0 AS MNT_NETO_PROM",
}
LATEST_PROFILE_FEATURES_SQL = _select(
    [_LATEST_RENAMES.get(c, c) for c in SUMMARY_FEATURE_COLUMNS]
)
RECENT_WINDOW_FLAGS_SQL = _SALES_CTE + """
SELECT COD_NRO_TARJETA, FCH_FECHA, MNT_VENTA_NETA,
    CAST(FCH_FECHA > r.ref - INTERVAL 90 DAY AS INTEGER) AS ES_ULT_90
FROM sales CROSS JOIN ref r
"""
CALENDAR_PARTS_SQL = _SALES_CTE + """
SELECT COD_NRO_TARJETA, FCH_FECHA, CAST(month(FCH_FECHA) AS INTEGER) AS MES,
    CAST(isodow(FCH_FECHA) - 1 AS INTEGER) AS DOW
FROM sales
"""
CHURN_BY_REGION_SQL = _SALES_CTE + """
SELECT REGION_MAS_FRECUENTE,
    count(*) AS clientes,
    count(*) FILTER (WHERE ABANDONO = 1) AS abandonos,
    (count(*) FILTER (WHERE ABANDONO = 1)) / count(*) AS tasa,
    coalesce(sum(MNT_NETO_TOT) FILTER (WHERE ABANDONO = 1), 0) AS mnt_neto_abandonos
FROM features GROUP BY REGION_MAS_FRECUENTE
"""
CHURN_RATE_BY_THRESHOLD_SQL = _SALES_CTE + """
SELECT CAST(t.umbral AS INTEGER) AS umbral_dias,
    count(*) AS clientes,
    count(*) FILTER (WHERE f.DIAS_DESDE_ULTIMA > t.umbral) AS abandonos,
    (count(*) FILTER (WHERE f.DIAS_DESDE_ULTIMA > t.umbral)) / count(*) AS tasa
FROM features f CROSS JOIN (VALUES (90), (120), (180)) t(umbral)
GROUP BY t.umbral
"""


def one_hot_levels(spark: SparkSession, root: str) -> DataFrame:
    """Dummy levels of sex and modal region fitted on the feature table."""
    from churnspark.operators.dataset import level_table

    per_card = _metrics(spark, root, ["SEXO", MODAL_REGION])
    return level_table(per_card)


ONE_HOT_LEVELS_SQL = _SALES_CTE + """,
stacked AS (
    SELECT 'SEXO' AS variable, SEXO AS nivel FROM features WHERE SEXO IS NOT NULL
    UNION ALL
    SELECT 'REGION_MAS_FRECUENTE', REGION_MAS_FRECUENTE FROM features
    WHERE REGION_MAS_FRECUENTE IS NOT NULL
),
counts AS (SELECT variable, nivel, count(*) AS clientes FROM stacked GROUP BY variable, nivel)
SELECT variable, nivel,
    CAST(row_number() OVER (PARTITION BY variable ORDER BY nivel) AS INTEGER) AS orden,
    CASE WHEN row_number() OVER (PARTITION BY variable ORDER BY nivel) > 1
         THEN variable || '_' || nivel END AS columna,
    clientes
FROM counts
"""
IDLE_EPISODES_SQL = _SALES_CTE + """,
times AS (SELECT DISTINCT COD_NRO_TARJETA, FCH_FECHA AS inicio FROM sales),
gaps AS (
    SELECT *, lead(inicio) OVER (PARTITION BY COD_NRO_TARJETA ORDER BY inicio) AS regreso FROM times
)
SELECT COD_NRO_TARJETA, inicio, regreso,
    CAST(date_sub('day', inicio, coalesce(regreso, r.ref)) AS INTEGER) AS dias
FROM gaps CROSS JOIN ref r WHERE date_sub('day', inicio, coalesce(regreso, r.ref)) > 90
"""
CUSTOMER_VALUE_SEGMENTS_SQL = _SALES_CTE + """,
ranked AS (
    SELECT MNT_NETO_TOT AS neto, rank() OVER (ORDER BY MNT_NETO_TOT) - 1 AS menores, count(*) OVER () AS n
    FROM features WHERE ABANDONO = 1
)
SELECT CAST(1 + (10 * menores) // n AS INTEGER) AS decil, count(*) AS clientes,
    min(neto) AS neto_min, max(neto) AS neto_max, sum(neto) AS mnt_neto_abandonos
FROM ranked GROUP BY 1
"""
