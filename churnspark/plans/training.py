"""Training, evaluation, scoring and explanation jobs.

The model dataset is built from ``pos_lines`` (one row per card: 12 numeric
inputs with nulls as 0, sex and region dummies, and the churn label). A
seeded stratified split keeps 30% of cards as a holdout; the chosen model
(``gbt`` boosted trees or ``rf`` class-balanced forest) is fitted on the
rest, evaluated on the holdout, and then scores every card.

One job fits one model and uses it for everything it returns and writes.
Training jobs always fit, and save the model under the session's shared
folder. Jobs that only need a model load a saved one if data, split, all
settings and row layout are the same, and fit it otherwise.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnspark.columns import (
    CARD,
    DATASET_TABLE,
    DEFAULT_CHURN_DAYS,
    DEFAULT_SEED,
    DEFAULT_TEST_SIZE,
    DEFAULT_THRESHOLDS,
    FEATURES_TABLE,
    IMPORTANCES_TABLE,
    LABEL,
    METRICS_TABLE,
    PREDICTIONS_TABLE,
    RECENCY,
    SHAP_TABLE,
    TS,
)
from churnspark.functions.bands import check_thresholds, risk_band
from churnspark.operators import dataset as ds
from churnspark.operators import metrics, models, trees
from churnspark.operators.boosting import vector_entries
from churnspark.operators.features import churn_labels, customer_features, reference_value
from churnspark.operators.split import TEST, TRAIN, stratified_split
from churnspark.plans.stored_models import StoredModels, mean_abs_shap, shap_long
from churnspark.session import (
    case_sensitive,
    job_dir,
    mark_done,
    path_exists,
    shared_dir,
)
from churnspark.sinks import read_metrics_json, write_metrics_json, write_small_csv, write_table
from churnspark.sources.tables import read_sales

PREDICTION_COLUMNS = [
    CARD, "p_abandono", "riesgo", RECENCY, LABEL, "FRECUENCIA_MENSUAL", "TICKET_PROMEDIO",
]


@dataclass
class Prepared:
    """The inputs every training job shares."""

    features: DataFrame
    levels: dict[str, list[str]]
    assembled: DataFrame

    @property
    def inputs(self) -> list[str]:
        return ds.input_columns(self.levels)


@dataclass
class Trained:
    """A fitted model with the data and the split it comes from."""

    prepared: Prepared
    split: DataFrame
    model: str
    fitted: object
    path: str

    def holdout_scores(self) -> DataFrame:
        test_ids = self.split.where(F.col("conjunto") == TEST).select(CARD)
        return models.churn_probability(self.fitted, self.prepared.assembled.join(test_ids, CARD))

    def nodes(self) -> DataFrame:
        spark = self.split.sparkSession
        return models.node_table(spark, self.fitted, self.path, self.prepared.inputs)


def prepare(spark: SparkSession, root: str, churn_days: int = DEFAULT_CHURN_DAYS) -> Prepared:
    """:func:`prepare_sales` of the sales table in a folder."""
    return prepare_sales(spark, read_sales(spark, root), churn_days)


def prepare_sales(spark: SparkSession, sales: DataFrame, churn_days: int = DEFAULT_CHURN_DAYS) -> Prepared:
    """:func:`prepare_features` of the feature table of sales lines."""
    return prepare_features(spark, customer_features(sales, churn_days=churn_days))


def prepare_features(spark: SparkSession, features: DataFrame) -> Prepared:
    """Feature table, fitted levels and input vectors. The feature table is
    checkpointed to the shared folder, so it survives executor loss."""
    shared_dir(spark)
    features = features.checkpoint()
    levels = ds.fit_levels(features)
    return Prepared(features, levels, models.assemble_features(features, levels))


def split_customers(prepared: Prepared, test_size: float = DEFAULT_TEST_SIZE,
                    seed: int = DEFAULT_SEED) -> DataFrame:
    """Each card with its label and set, checkpointed."""
    return stratified_split(prepared.assembled.select(CARD, LABEL), CARD, LABEL, test_size, seed).checkpoint()


def content_key(prepared: Prepared) -> str:
    """Row count and an order-independent hash of every card, label and
    input vector: equal data gives an equal key, whatever its source."""
    h = F.xxhash64(F.col(CARD), F.col(LABEL), vector_entries(F.col(models.VECTOR)))
    row = prepared.assembled.agg(
        F.count(F.lit(1)).alias("n"), F.sum(h.cast("decimal(38,0)")).alias("h")
    ).first()
    return f"{row['n']}:{row['h']}"


def _model_dir(spark: SparkSession, prepared: Prepared, model: str, seed: int,
               test_size: float, partitions: int, overrides: dict) -> str:
    settings = models.settings_of(model, overrides)
    spec = json.dumps(
        [content_key(prepared), model, seed, test_size, partitions, sorted(settings.items()),
         prepared.inputs, spark.version],
        default=str,
    )
    digest = hashlib.sha1(spec.encode()).hexdigest()[:20]
    return f"{shared_dir(spark).rstrip('/')}/churnspark/models/{model}-{digest}"


def train(spark: SparkSession, prepared: Prepared, model: str = "gbt", seed: int = DEFAULT_SEED,
          test_size: float = DEFAULT_TEST_SIZE, reuse: bool = False, **overrides) -> Trained:
    """Fit on the training set of the seeded split and save the model. With
    ``reuse``, the very same fit saved earlier is loaded instead."""
    if model not in models.MODEL_TYPES:
        raise ValueError(f"model must be one of {models.MODEL_TYPES}, got {model!r}")
    split = split_customers(prepared, test_size, seed)
    train_ids = split.where(F.col("conjunto") == TRAIN).select(CARD)
    partitions = models.training_partitions(train_ids.count())
    path = _model_dir(spark, prepared, model, seed, test_size, partitions, overrides)
    if reuse and path_exists(spark, path + "/_READY"):
        return Trained(prepared, split, model, models.load_fitted(spark, path, prepared.inputs, model), path)
    rows = models.stable_layout(prepared.assembled.join(train_ids, CARD), partitions)
    fitted = models.fit(rows, prepared.inputs, model, seed, **overrides)
    models.save_fitted(spark, fitted, path)
    mark_done(spark, path)
    return Trained(prepared, split, model, fitted, path)


def _model_for(spark: SparkSession, root: str, model: str) -> Trained:
    return train(spark, prepare(spark, root), model, reuse=True)


def stratified_split_query(spark: SparkSession, root: str) -> DataFrame:
    """Each card with its label and set ('train' or 'test')."""
    return split_customers(prepare(spark, root)).select(CARD, LABEL, "conjunto")


def train_gbt(spark: SparkSession, root: str) -> DataFrame:
    """The fitted boosted ensemble as a node table."""
    return train(spark, prepare(spark, root), "gbt").nodes()


def train_rf(spark: SparkSession, root: str) -> DataFrame:
    """The fitted forest as a node table."""
    return train(spark, prepare(spark, root), "rf").nodes()


def predict_holdout(spark: SparkSession, root: str, model: str = "gbt") -> DataFrame:
    """Churn probability and predicted class of every holdout card."""
    s = _model_for(spark, root, model).holdout_scores()
    return s.select(CARD, "p_abandono", metrics.predicted_class(F.col("p_abandono")).alias(
        "prediccion"), LABEL)


HOLDOUT_COLUMNS = ["support_0", "support_1", "accuracy", "precision_1", "recall_1", "f1_1",
                   "roc_auc", "pr_auc"]


def holdout_report(trained: Trained) -> DataFrame:
    scored = trained.holdout_scores().select("p_abandono", LABEL)
    return metrics.evaluation_report(scored, [], "p_abandono", LABEL)


def holdout_metrics(spark: SparkSession, root: str, model: str = "gbt",
                    output: str | None = None) -> DataFrame:
    """Holdout report of a fitted model, also written as nested JSON."""
    report = holdout_report(_model_for(spark, root, model))
    path = output or job_dir(spark, METRICS_TABLE)
    write_metrics_json(report, path)
    return read_metrics_json(spark, path).select(*HOLDOUT_COLUMNS)


def holdout_report_by_band(spark: SparkSession, root: str, model: str = "gbt",
                           thresholds: Sequence[float] = DEFAULT_THRESHOLDS) -> DataFrame:
    """Holdout precision and recall of each risk band, alone and together with
    all higher bands, to choose the band thresholds by."""
    thr = check_thresholds(thresholds)
    return metrics.report_by_band(_model_for(spark, root, model).holdout_scores(), "p_abandono", LABEL, thr)


def importances(trained: Trained) -> DataFrame:
    """Every input's importance in the model, descending; unused inputs 0."""
    spark, inputs = trained.split.sparkSession, trained.prepared.inputs
    grid = spark.createDataFrame([(f,) for f in inputs], "feature string")
    if trained.model == "gbt":
        imp = trees.gain_importance(trained.nodes().withColumn("model", F.lit("gbt"))).drop("model")
    else:
        imp = models.feature_importances(spark, trained.fitted, inputs)
    return grid.join(imp, "feature", "left").select(
        "feature", F.coalesce("importance", F.lit(0.0)).alias("importance")
    ).orderBy(F.desc("importance"), "feature")


def gain_importance(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Mean split gain per input of the boosted model; unused inputs 0."""
    imp = importances(_model_for(spark, root, "gbt"))
    write_small_csv(imp, output or job_dir(spark, IMPORTANCES_TABLE))
    return imp


def impurity_importance(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Normalised impurity decrease per input of the forest; sums to 1."""
    imp = importances(_model_for(spark, root, "rf"))
    write_small_csv(imp, output or job_dir(spark, IMPORTANCES_TABLE))
    return imp


def customer_scores(trained: Trained, thresholds=DEFAULT_THRESHOLDS) -> DataFrame:
    scored = models.churn_probability(trained.fitted, trained.prepared.assembled)
    return scored.select(
        CARD, "p_abandono", risk_band(F.col("p_abandono"), thresholds).alias("riesgo"), LABEL
    )


def score_all_customers(spark: SparkSession, root: str, model: str = "gbt",
                        thresholds: Sequence[float] = DEFAULT_THRESHOLDS,
                        output: str | None = None) -> DataFrame:
    """Every card scored by the fitted model, training rows included."""
    thr = check_thresholds(thresholds)
    s = customer_scores(_model_for(spark, root, model), thr)
    path = output or job_dir(spark, PREDICTIONS_TABLE)
    write_table(s, path)
    return spark.read.parquet(path)


def explainer(trained: Trained) -> StoredModels:
    """The fitted model with its customers, ready for TreeSHAP."""
    model, prepared = trained.model, trained.prepared
    nodes = trained.nodes().withColumn("model", F.lit(model))
    return StoredModels(prepared.features, prepared.levels, nodes, {model: "logit_sum" if model == "gbt" else "mean"})


def mean_shap(trained: Trained) -> DataFrame:
    """Mean absolute SHAP value per model input over all cards, descending."""
    explained = explainer(trained)
    means = mean_abs_shap(explained, explained.rows(), report=trained.prepared.inputs)
    return means.select("feature", "mean_abs_shap").orderBy(F.desc("mean_abs_shap"), "feature")


def tree_shap(spark: SparkSession, root: str, model: str = "gbt") -> DataFrame:
    """Per card and model input, the TreeSHAP value of the fitted model."""
    trained = _model_for(spark, root, model)
    explained = explainer(trained)
    return shap_long(explained, explained.rows(), report=trained.prepared.inputs).select(CARD, "feature", "shap")


def shap_importance(spark: SparkSession, root: str, model: str = "gbt",
                    output: str | None = None) -> DataFrame:
    """Mean absolute SHAP per model input over all cards, descending; the
    stored table, so the values are computed once."""
    path = output or job_dir(spark, SHAP_TABLE)
    write_small_csv(mean_shap(_model_for(spark, root, model)), path)
    return spark.read.option("header", True).schema("feature string, mean_abs_shap double").csv(path).orderBy(
        F.desc("mean_abs_shap"), "feature")


# ---------------------------------------------------------------------------
# Composite jobs.


def write_prepared(spark: SparkSession, prepared: Prepared, output: str) -> dict[str, str]:
    """Store the feature table, the model dataset and its dummy levels."""
    paths = {
        FEATURES_TABLE: os.path.join(output, FEATURES_TABLE),
        DATASET_TABLE: os.path.join(output, DATASET_TABLE),
        "levels": os.path.join(output, DATASET_TABLE + "_levels"),
    }
    write_table(prepared.features, paths[FEATURES_TABLE])
    with case_sensitive(spark):
        write_table(ds.model_dataset(prepared.features, prepared.levels), paths[DATASET_TABLE])
    level_rows = [(v, lv, i + 1) for v, vals in prepared.levels.items() for i, lv in enumerate(vals)]
    write_table(
        spark.createDataFrame(level_rows, "variable string, nivel string, orden int"),
        paths["levels"],
    )
    return paths


def _row_counts(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    counts = [(name, int(df.count())) for name, df in tables.items()]
    return spark.createDataFrame(counts, "tabla string, filas bigint")


def prepared_folder(spark: SparkSession, root: str) -> str:
    """Where the preparation job keeps the tables made from ``root``."""
    key = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark).rstrip('/')}/churnspark/prepared/{key}"


def prepare_customer_datasets(spark: SparkSession, root: str, output: str | None = None,
                              churn_days: int = DEFAULT_CHURN_DAYS) -> DataFrame:
    """Build and store the feature table and model dataset; one row per
    stored table with its row count, read back from storage. By default a
    re-run on the same folder replaces its tables."""
    output = output or prepared_folder(spark, root)
    prepared = prepare(spark, root, churn_days)
    paths = write_prepared(spark, prepared, output)
    with case_sensitive(spark):
        stored = {
            FEATURES_TABLE: spark.read.parquet(paths[FEATURES_TABLE]),
            DATASET_TABLE: spark.read.parquet(paths[DATASET_TABLE]),
        }
        return _row_counts(spark, stored)


def store_model_dataset(spark: SparkSession, features: DataFrame, output: str) -> DataFrame:
    """Store the model dataset of any feature table, the incrementally kept
    one included, where :func:`read_prepared` finds it. Returns it with the
    names of each card's dummies in place of their columns."""
    prepared = prepare_features(spark, features)
    write_prepared(spark, prepared, output)
    return ds.compact_dataset(prepared.features, prepared.levels)


def read_prepared(spark: SparkSession, folder: str) -> Prepared:
    """Read stored tables back: the card stays a string and the label comes
    from the stored dataset, whatever churn threshold built it. Input vectors
    are checkpointed here, as dummy names that differ only in case can only be
    read with case-sensitive resolution."""
    shared_dir(spark)
    features = spark.read.parquet(os.path.join(folder, FEATURES_TABLE)).withColumn(
        CARD, F.col(CARD).cast("string"))
    level_rows = spark.read.parquet(os.path.join(folder, DATASET_TABLE + "_levels")).collect()
    levels: dict[str, list[str]] = {}
    for r in sorted(level_rows, key=lambda r: (r["variable"], r["orden"])):
        levels.setdefault(r["variable"], []).append(r["nivel"])
    levels = {v: levels.get(v, []) for v in ds.CATEGORICAL_INPUTS}
    with case_sensitive(spark):
        data = spark.read.parquet(os.path.join(folder, DATASET_TABLE)).withColumn(
            CARD, F.col(CARD).cast("string"))
        inputs = [c for c in data.columns if c not in (CARD, LABEL)]
        exprs = {c: F.col(f"`{c}`") for c in inputs}
        assembled = models.assemble(data, exprs).checkpoint()
    return Prepared(features, levels, assembled)


def train_and_score(spark: SparkSession, prepared: Prepared, output: str, model: str = "gbt",
                    seed: int = DEFAULT_SEED, test_size: float = DEFAULT_TEST_SIZE,
                    thresholds: Sequence[float] = DEFAULT_THRESHOLDS,
                    shap: bool = False, **overrides) -> dict[str, str]:
    """Fit, evaluate on the holdout, score every card and export the
    predictions, importances and metrics (and SHAP importances if asked)."""
    thr = check_thresholds(thresholds)
    trained = train(spark, prepared, model, seed, test_size, **overrides)
    paths = {t: os.path.join(output, t) for t in
             (PREDICTIONS_TABLE, IMPORTANCES_TABLE, METRICS_TABLE)}
    scored = customer_scores(trained, thr).drop(LABEL)
    copied = prepared.features.select(CARD, RECENCY, LABEL, "FRECUENCIA_MENSUAL",
                                      "TICKET_PROMEDIO")
    write_table(scored.join(copied, CARD, "left").select(*PREDICTION_COLUMNS),
                paths[PREDICTIONS_TABLE])
    write_small_csv(importances(trained), paths[IMPORTANCES_TABLE])
    write_metrics_json(holdout_report(trained), paths[METRICS_TABLE])
    if shap:
        paths[SHAP_TABLE] = os.path.join(output, SHAP_TABLE)
        write_small_csv(mean_shap(trained), paths[SHAP_TABLE])
    return paths


def train_and_score_customers(spark: SparkSession, root: str, model: str = "gbt",
                              output: str | None = None, **options) -> DataFrame:
    """Train, evaluate, score and export; returns the stored predictions.
    ``options`` are those of :func:`train_and_score`."""
    output = output or job_dir(spark, "train_and_score_customers")
    paths = train_and_score(spark, prepare(spark, root), output, model, **options)
    return spark.read.parquet(paths[PREDICTIONS_TABLE])


def train_from_prepared_tables(spark: SparkSession, root: str, model: str = "gbt",
                               prepared_dir: str | None = None,
                               output: str | None = None, **options) -> DataFrame:
    """Second step of the two-step run: read the tables that the preparation
    job stored, then train, evaluate, score and export. The stored inputs are
    not rewritten; if that job hasn't run yet, it runs first. ``options`` are
    those of :func:`train_and_score`."""
    if prepared_dir is None:
        prepared_dir = prepared_folder(spark, root)
        if not path_exists(spark, f"{prepared_dir}/{DATASET_TABLE}_levels/_SUCCESS"):
            write_prepared(spark, prepare(spark, root), prepared_dir)
    output = output or job_dir(spark, "train_from_prepared_tables")
    paths = train_and_score(spark, read_prepared(spark, prepared_dir), output, model, **options)
    return spark.read.parquet(paths[PREDICTIONS_TABLE])


def run_churn_job(spark: SparkSession, root: str, churn_days: int = DEFAULT_CHURN_DAYS,
                  model: str = "gbt", test_size: float = DEFAULT_TEST_SIZE,
                  seed: int = DEFAULT_SEED, train: bool = True, shap: bool = False,
                  thresholds: Sequence[float] = DEFAULT_THRESHOLDS,
                  output: str | None = None, **overrides) -> DataFrame:
    """One-step job: prepare, then (unless ``train`` is off) train, evaluate,
    score, explain and export. Returns one row per table written."""
    check_thresholds(thresholds)
    if model not in models.MODEL_TYPES:
        raise ValueError(f"model must be one of {models.MODEL_TYPES}, got {model!r}")
    if not 0.0 < test_size < 1.0:
        raise ValueError("test_size must be in (0, 1)")
    output = output or job_dir(spark, "run_churn_job")
    prepared = prepare(spark, root, churn_days)
    paths = write_prepared(spark, prepared, output)
    written = {FEATURES_TABLE: paths[FEATURES_TABLE], DATASET_TABLE: paths[DATASET_TABLE]}
    if train:
        written.update(train_and_score(spark, prepared, output, model, seed, test_size,
                                       thresholds, shap, **overrides))
    with case_sensitive(spark):
        tables = {}
        for name, path in written.items():
            if name == METRICS_TABLE:
                tables[name] = spark.read.json(path)
            elif name in (IMPORTANCES_TABLE, SHAP_TABLE):
                tables[name] = spark.read.option("header", True).csv(path)
            else:
                tables[name] = spark.read.parquet(path)
        return _row_counts(spark, tables)


def temporal_validation(spark: SparkSession, root: str, model: str = "gbt", seed: int = DEFAULT_SEED,
                        output: str | None = None, **overrides) -> DataFrame:
    """Whether the model forecasts churn. It learns from customers active 180
    days before the last sale, labelled by whether they had churned 90 days
    later, and is tested on those active then, labelled by today. Inputs only
    see sales up to their own date. The test report is written as nested JSON."""
    shared_dir(spark)
    sales = read_sales(spark, root)
    ref = reference_value(sales)

    def features_at(days_back: int) -> DataFrame:
        until = ref - F.make_dt_interval(F.lit(days_back))
        return customer_features(sales.where(F.col(TS) <= until)).checkpoint()

    def active(features: DataFrame, later: DataFrame) -> DataFrame:
        rows = features.where(F.col(LABEL) == 0).drop(LABEL).join(later.select(CARD, LABEL), CARD)
        return models.assemble_features(rows, levels)

    before, between = features_at(2 * DEFAULT_CHURN_DAYS), features_at(DEFAULT_CHURN_DAYS)
    levels = ds.fit_levels(before)
    known = active(before, between).checkpoint()
    classes = {r[LABEL]: r["count"] for r in known.groupBy(LABEL).count().collect()}
    if len(classes) < 2:
        raise ValueError(f"both classes are needed to train, got {classes}")
    rows = models.stable_layout(known, models.training_partitions(sum(classes.values())))
    fitted = models.fit(rows, ds.input_columns(levels), model, seed, **overrides)
    p = F.col("p_abandono")
    scored = models.churn_probability(fitted, active(between, churn_labels(sales))).select(
        CARD, p, metrics.predicted_class(p).alias("prediccion"), LABEL).checkpoint()
    write_metrics_json(metrics.evaluation_report(scored, [], "p_abandono", LABEL),
                       output or job_dir(spark, METRICS_TABLE))
    return scored
