"""Each job fits one model, on its own split, and uses it throughout."""

import pytest
from pyspark.sql import functions as F

from churnspark.columns import CARD, LABEL
from churnspark.operators import models
from churnspark.plans import training

SALES = """FCH_FECHA timestamp_ntz, COD_FARMACIA_SAP string, REGION string, COD_NRO_TARJETA string, EDAD double,
    SEXO string, CNT_UNIDADES double, MNT_VENTA_BRUTA decimal(20,4), MNT_VENTA_NETA decimal(20,4), TICKETS double"""


@pytest.fixture()
def fits(monkeypatch):
    """Seeds of the models that are fitted."""
    seeds, fit = [], models.fit
    monkeypatch.setattr(models, "fit", lambda rows, inputs, kind, seed, **o: seeds.append(seed) or fit(rows, inputs, kind, seed, **o))
    return seeds


def test_a_job_uses_one_model_and_leaves_others_alone(spark, sf0001, scratch_dir, fits):
    few = {"numTrees": 3, "maxDepth": 4}
    out = training.run_churn_job(spark, sf0001, model="rf", seed=7, test_size=0.5, output=scratch_dir, **few)
    assert fits == [7] and out.where("tabla = 'metricas_modelo'").count() == 1
    report = training.read_metrics_json(spark, f"{scratch_dir}/metricas_modelo").first()
    cards = spark.read.parquet(f"{scratch_dir}/features_clientes").count()
    assert report["support_0"] + report["support_1"] == -(-cards // 2)
    prepared = training.read_prepared(spark, scratch_dir)
    training.train(spark, prepared, "rf", reuse=True, **few)
    assert fits == [7, 42]
    again = training.train(spark, prepared, "rf", reuse=True, **few)
    assert fits == [7, 42]
    training.train(spark, prepared, "rf", reuse=True, **{**few, "numTrees": 2})
    assert fits == [7, 42, 42]
    ranked = [r["importance"] for r in training.importances(again).collect()]
    assert ranked == sorted(ranked, reverse=True) and abs(sum(ranked) - 1) < 1e-9
    held = again.holdout_scores().select(CARD)
    train_cards = again.split.where("conjunto = 'train'").select(CARD)
    assert held.join(train_cards, CARD).count() == 0


def test_preparation_accepts_a_single_class(spark, scratch_dir):
    # made-up sales of three cards that all bought on the last day
    rows = [(f"{i:012d}",) for i in range(3)]
    sales = spark.createDataFrame(rows, "COD_NRO_TARJETA string").select(*[
        F.expr("timestamp_ntz'2024-01-05 10:00:00'").alias("FCH_FECHA") if f.name == "FCH_FECHA"
        else F.col(f.name) if f.name == CARD else F.lit(None).cast(f.dataType).alias(f.name)
        for f in spark.createDataFrame([], SALES).schema])
    sales.write.parquet(f"{scratch_dir}/pos_lines.parquet")
    first = training.prepare_customer_datasets(spark, scratch_dir).collect()
    assert sorted(map(tuple, first)) == [("dataset_modelo", 3), ("features_clientes", 3)]
    assert sorted(first) == sorted(training.prepare_customer_datasets(spark, scratch_dir).collect())
    stored = training.read_prepared(spark, training.prepared_folder(spark, scratch_dir))
    assert stored.assembled.where(F.col(LABEL) == 0).count() == 3
    assert training.run_churn_job(spark, scratch_dir, train=False).count() == 2
