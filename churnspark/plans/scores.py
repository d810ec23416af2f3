"""Queries over stored churn scores of past model runs (``past_scores``).

Each run (``ID_CORRIDA``) holds one churn probability per card and the
outcome seen later. These jobs band the scores, count them, and evaluate each
run as a holdout: confusion matrix, classification report, exact ROC AUC and
average precision, and a cheap approximate AUC for monitoring.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnspark.columns import BANDS, CARD, DEFAULT_THRESHOLDS, LABEL, RECENCY
from churnspark.functions.bands import check_thresholds, risk_band
from churnspark.operators import features as feat
from churnspark.operators import metrics
from churnspark.session import job_dir, shared_dir
from churnspark.sinks import read_metrics_json, write_metrics_json, write_table
from churnspark.sources.tables import read_sales, read_table

RUN = "ID_CORRIDA"
SCORE = "p_abandono"
SCORES_TABLE = "past_scores"


def _scores(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, SCORES_TABLE).select(
        F.col(CARD).cast("string"), F.col(RUN).cast("bigint"), F.col(SCORE).cast("double"),
        F.col(LABEL).cast("int"),
    )


def _evaluable(spark: SparkSession, root: str) -> DataFrame:
    """Rows with both a score and an outcome; repeated rows each count."""
    return _scores(spark, root).where(F.col(SCORE).isNotNull() & F.col(LABEL).isNotNull())


def risk_bands(
    spark: SparkSession, root: str, thresholds: Sequence[float] = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Each stored score with its risk band; thresholds are checked first."""
    thr = check_thresholds(thresholds)
    s = _scores(spark, root)
    return s.select(CARD, RUN, SCORE, risk_band(F.col(SCORE), thr).alias("riesgo"))


def band_counts(
    scored: DataFrame,
    keys: Sequence[str],
    score: str,
    label: str,
    thresholds: Sequence[float] = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Rows, churners and churn rate per group and band, all four bands
    present even when empty; computed in one aggregation pass."""
    band = risk_band(F.col(score), check_thresholds(thresholds))
    y = F.col(label)
    aggs = []
    for i, b in enumerate(BANDS):
        inb = band == F.lit(b)
        aggs += [
            F.count_if(inb).alias(f"n{i}"),
            F.count_if(inb & (y == 1)).alias(f"a{i}"),
            F.count_if(inb & y.isNotNull()).alias(f"k{i}"),
        ]
    per_group = scored.where(F.col(score).isNotNull()).groupBy(*keys).agg(*aggs)
    structs = [
        F.struct(
            F.lit(b).alias("riesgo"),
            F.col(f"n{i}").alias("filas"),
            F.col(f"a{i}").alias("abandonos"),
            F.try_divide(F.col(f"a{i}").cast("double"), F.col(f"k{i}")).alias("tasa"),
        )
        for i, b in enumerate(BANDS)
    ]
    return per_group.select(*keys, F.inline(F.array(*structs)))


def risk_band_counts(spark: SparkSession, root: str) -> DataFrame:
    return band_counts(_scores(spark, root), [RUN], SCORE, LABEL)


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    return metrics.confusion_counts(_evaluable(spark, root), [RUN], SCORE, LABEL)


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    counts = metrics.confusion_counts(_evaluable(spark, root), [RUN], SCORE, LABEL)
    return metrics.long_report(metrics.report_from_counts(counts, [RUN]), [RUN])


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    return metrics.roc_auc(_evaluable(spark, root), [RUN], SCORE, LABEL)


def average_precision(spark: SparkSession, root: str) -> DataFrame:
    return metrics.average_precision(_evaluable(spark, root), [RUN], SCORE, LABEL)


def approx_roc_auc(spark: SparkSession, root: str) -> DataFrame:
    return metrics.approx_roc_auc(_evaluable(spark, root), [RUN], SCORE, LABEL)


REPORT_COLUMNS = [
    RUN, "accuracy",
    "precision_0", "recall_0", "f1_0", "support_0",
    "precision_1", "recall_1", "f1_1", "support_1",
    "precision_macro", "recall_macro", "f1_macro",
    "precision_weighted", "recall_weighted", "f1_weighted",
    "roc_auc", "pr_auc",
]


def evaluate_past_scores(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Metrics report per run, written as nested JSON and read back flat."""
    flat = metrics.evaluation_report(_evaluable(spark, root), [RUN], SCORE, LABEL)
    path = output or job_dir(spark, "evaluate_past_scores")
    write_metrics_json(flat, path, [RUN])
    return read_metrics_json(spark, path, f"{RUN} bigint").select(*REPORT_COLUMNS)


def risk_band_migration(spark: SparkSession, root: str) -> DataFrame:
    """Customers by their risk band in each scoring run and in the run before.

    A card that only one of two neighbouring runs scored has a null band in
    the other. Rows repeated exactly count once.
    """
    scored = _scores(spark, root).where(F.col(SCORE).isNotNull()).select(
        CARD, RUN, risk_band(F.col(SCORE), DEFAULT_THRESHOLDS).alias("riesgo")).distinct()
    runs = scored.select(RUN).distinct()
    steps = runs.select(F.lag(RUN).over(Window.orderBy(RUN)).alias("antes"), F.col(RUN).alias("ahora")).where(
        "antes IS NOT NULL")
    later = scored.join(F.broadcast(steps), F.col(RUN) == F.col("ahora")).select(
        CARD, "antes", "ahora", F.lit(None).cast("string").alias("riesgo_antes"), "riesgo")
    earlier = scored.join(F.broadcast(steps), F.col(RUN) == F.col("antes")).select(
        CARD, "antes", "ahora", F.col("riesgo").alias("riesgo_antes"), F.lit(None).cast("string").alias("riesgo"))
    cards = later.union(earlier).groupBy(CARD, "antes", "ahora").agg(
        F.max("riesgo_antes").alias("riesgo_antes"), F.max("riesgo").alias("riesgo"))
    return cards.groupBy(F.col("antes").alias(f"{RUN}_ANTES"), F.col("ahora").alias(RUN), "riesgo_antes", "riesgo").agg(
        F.count(F.lit(1)).alias("clientes"))


def calibrate_scores(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Each run's scores as churn chances that fit the outcomes of the run before.

    The curve is the non-decreasing one nearest to those outcomes, linear
    between neighbouring scores. Without outcomes the chance is null; the first
    run has no rows. Curves are stored with the run that they were applied to.
    """
    shared_dir(spark)
    output = output or job_dir(spark, "calibrate_scores")
    scored = _scores(spark, root).where(F.col(SCORE).isNotNull()).dropDuplicates([CARD, RUN])
    known = scored.where(F.col(LABEL).isNotNull()).groupBy(RUN, SCORE).agg(
        F.avg(LABEL).alias("rate"), F.count(F.lit(1)).cast("double").alias("n")).checkpoint()
    runs = [r[0] for r in scored.select(RUN).distinct().orderBy(RUN).collect()]
    found, curves = scored.where("false").select(CARD, RUN, SCORE, F.lit(None).cast("double").alias("p_calibrada")), []
    for before, run in zip(runs, runs[1:]):
        rows, outcomes = scored.where(F.col(RUN) == run).select(CARD, RUN, SCORE), known.where(F.col(RUN) == before)
        if outcomes.isEmpty():
            found = found.unionByName(rows.withColumn("p_calibrada", F.lit(None).cast("double")))
            continue
        curve = IsotonicRegression(featuresCol=SCORE, labelCol="rate", weightCol="n", predictionCol="p_calibrada").fit(outcomes)
        curves += zip([run] * len(curve.boundaries), map(float, curve.boundaries), map(float, curve.predictions))
        found = found.unionByName(curve.transform(rows))
    write_table(spark.createDataFrame(curves, f"{RUN} bigint, {SCORE} double, p_calibrada double"), output)
    return found


ENRICH_COLUMNS = [RECENCY, LABEL, "FRECUENCIA_MENSUAL", "TICKET_PROMEDIO"]


def enrich_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct past score with its band and the card's current
    recency, label, frequency and average ticket (nulls without sales)."""
    scores = _scores(spark, root).distinct()
    current = feat.customer_metrics(read_sales(spark, root), [CARD, *ENRICH_COLUMNS])
    return scores.drop(LABEL).join(current, CARD, "left").select(
        CARD, RUN, SCORE, risk_band(F.col(SCORE)).alias("riesgo"), *ENRICH_COLUMNS
    )


# ---------------------------------------------------------------------------
# DuckDB statements over a view named past_scores.

_EVAL_CTE = """
WITH s AS (
    SELECT * FROM past_scores WHERE p_abandono IS NOT NULL AND ABANDONO IS NOT NULL
),
counts AS (
    SELECT ID_CORRIDA,
        count(*) FILTER (WHERE ABANDONO = 0 AND NOT p_abandono > 0.5) AS tn,
        count(*) FILTER (WHERE ABANDONO = 0 AND p_abandono > 0.5) AS fp,
        count(*) FILTER (WHERE ABANDONO = 1 AND NOT p_abandono > 0.5) AS fn,
        count(*) FILTER (WHERE ABANDONO = 1 AND p_abandono > 0.5) AS tp
    FROM s GROUP BY ID_CORRIDA
),
rates AS (
    SELECT ID_CORRIDA, tn, fp, fn, tp,
        coalesce(tn / nullif(tn + fn, 0), 0) AS precision_0,
        coalesce(tn / nullif(tn + fp, 0), 0) AS recall_0,
        tn + fp AS support_0,
        coalesce(tp / nullif(tp + fp, 0), 0) AS precision_1,
        coalesce(tp / nullif(tp + fn, 0), 0) AS recall_1,
        tp + fn AS support_1,
        coalesce((tn + tp) / nullif(tn + fp + fn + tp, 0), 0) AS accuracy
    FROM counts
),
report AS (
    SELECT *,
        coalesce(2 * precision_0 * recall_0 / nullif(precision_0 + recall_0, 0), 0) AS f1_0,
        coalesce(2 * precision_1 * recall_1 / nullif(precision_1 + recall_1, 0), 0) AS f1_1
    FROM rates
),
by_score AS (
    SELECT ID_CORRIDA, p_abandono AS sc,
        count(*) FILTER (WHERE ABANDONO = 1) AS pos,
        count(*) FILTER (WHERE ABANDONO = 0) AS neg
    FROM s GROUP BY ID_CORRIDA, p_abandono
),
cum AS (
    SELECT *,
        coalesce(sum(neg) OVER (PARTITION BY ID_CORRIDA ORDER BY sc
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below,
        sum(pos) OVER (PARTITION BY ID_CORRIDA ORDER BY sc DESC
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp_at,
        sum(pos + neg) OVER (PARTITION BY ID_CORRIDA ORDER BY sc DESC
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n_at,
        sum(pos) OVER (PARTITION BY ID_CORRIDA) AS P,
        sum(neg) OVER (PARTITION BY ID_CORRIDA) AS N
    FROM by_score
),
curves AS (
    SELECT ID_CORRIDA,
        CASE WHEN any_value(P) * any_value(N) > 0 THEN
            sum(pos * (neg_below + 0.5 * neg)) / (any_value(P) * any_value(N)) END AS roc_auc,
        CASE WHEN any_value(P) > 0 THEN
            coalesce(sum(CASE WHEN pos > 0 THEN pos / P * (tp_at / n_at) END), 0) END AS pr_auc
    FROM cum GROUP BY ID_CORRIDA
)
"""

CONFUSION_MATRIX_SQL = _EVAL_CTE + "SELECT ID_CORRIDA, tn, fp, fn, tp FROM counts"

CLASSIFICATION_REPORT_SQL = _EVAL_CTE + """
SELECT ID_CORRIDA, '0' AS clase, precision_0 AS precision, recall_0 AS recall,
    f1_0 AS f1_score, support_0 AS support, accuracy FROM report
UNION ALL
SELECT ID_CORRIDA, '1', precision_1, recall_1, f1_1, support_1, accuracy FROM report
UNION ALL
SELECT ID_CORRIDA, 'macro avg', (precision_0 + precision_1) / 2, (recall_0 + recall_1) / 2,
    (f1_0 + f1_1) / 2, support_0 + support_1, accuracy FROM report
UNION ALL
SELECT ID_CORRIDA, 'weighted avg',
    coalesce((precision_0 * support_0 + precision_1 * support_1)
        / nullif(support_0 + support_1, 0), 0),
    coalesce((recall_0 * support_0 + recall_1 * support_1) / nullif(support_0 + support_1, 0), 0),
    coalesce((f1_0 * support_0 + f1_1 * support_1) / nullif(support_0 + support_1, 0), 0),
    support_0 + support_1, accuracy FROM report
"""

ROC_AUC_SQL = _EVAL_CTE + "SELECT ID_CORRIDA, roc_auc FROM curves"
AVERAGE_PRECISION_SQL = _EVAL_CTE + "SELECT ID_CORRIDA, pr_auc FROM curves"

EVALUATE_PAST_SCORES_SQL = _EVAL_CTE + """
SELECT r.ID_CORRIDA, accuracy,
    precision_0, recall_0, f1_0, support_0,
    precision_1, recall_1, f1_1, support_1,
    (precision_0 + precision_1) / 2 AS precision_macro,
    (recall_0 + recall_1) / 2 AS recall_macro,
    (f1_0 + f1_1) / 2 AS f1_macro,
    coalesce((precision_0 * support_0 + precision_1 * support_1)
        / nullif(support_0 + support_1, 0), 0) AS precision_weighted,
    coalesce((recall_0 * support_0 + recall_1 * support_1)
        / nullif(support_0 + support_1, 0), 0) AS recall_weighted,
    coalesce((f1_0 * support_0 + f1_1 * support_1)
        / nullif(support_0 + support_1, 0), 0) AS f1_weighted,
    roc_auc, pr_auc
FROM report r JOIN curves c USING (ID_CORRIDA)
"""

RISK_BANDS_SQL = """
SELECT COD_NRO_TARJETA, ID_CORRIDA, p_abandono,
    CASE WHEN p_abandono IS NULL THEN NULL
         WHEN p_abandono < 0.2 THEN 'Bajo'
         WHEN p_abandono < 0.4 THEN 'Medio'
         WHEN p_abandono < 0.6 THEN 'Alto'
         ELSE 'Critico' END AS riesgo
FROM past_scores
"""

RISK_BAND_COUNTS_SQL = """
WITH banded AS (
    SELECT ID_CORRIDA, ABANDONO,
        CASE WHEN p_abandono < 0.2 THEN 'Bajo' WHEN p_abandono < 0.4 THEN 'Medio'
             WHEN p_abandono < 0.6 THEN 'Alto' ELSE 'Critico' END AS riesgo
    FROM past_scores WHERE p_abandono IS NOT NULL
),
grid AS (
    SELECT DISTINCT ID_CORRIDA, b.riesgo FROM banded
    CROSS JOIN (VALUES ('Bajo'), ('Medio'), ('Alto'), ('Critico')) b(riesgo)
)
SELECT g.ID_CORRIDA, g.riesgo,
    count(x.riesgo) AS filas,
    count(*) FILTER (WHERE x.ABANDONO = 1) AS abandonos,
    (count(*) FILTER (WHERE x.ABANDONO = 1)) / nullif(count(x.ABANDONO), 0) AS tasa
FROM grid g LEFT JOIN banded x ON x.ID_CORRIDA = g.ID_CORRIDA AND x.riesgo = g.riesgo
GROUP BY g.ID_CORRIDA, g.riesgo
"""

def _enrich_sql() -> str:
    from churnspark.plans.customers import _SALES_CTE

    return _SALES_CTE + """
SELECT s.COD_NRO_TARJETA, s.ID_CORRIDA, s.p_abandono,
    CASE WHEN s.p_abandono IS NULL THEN NULL
         WHEN s.p_abandono < 0.2 THEN 'Bajo'
         WHEN s.p_abandono < 0.4 THEN 'Medio'
         WHEN s.p_abandono < 0.6 THEN 'Alto'
         ELSE 'Critico' END AS riesgo,
    f.DIAS_DESDE_ULTIMA, f.ABANDONO, f.FRECUENCIA_MENSUAL, f.TICKET_PROMEDIO
FROM (SELECT DISTINCT * FROM past_scores) s
LEFT JOIN features f USING (COD_NRO_TARJETA)
"""


ENRICH_PREDICTIONS_SQL = _enrich_sql()
