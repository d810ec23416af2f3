"""Split, model dataset and fitted-model laws on small inputs."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from churnspark.columns import CARD
from churnspark.operators import dataset as ds
from churnspark.operators import models, trees
from churnspark.plans import training


def test_small_models_follow_node_table_laws(spark, sf0001, scratch_dir):
    prepared = training.prepare(spark, sf0001)
    inputs = prepared.inputs
    train = prepared.assembled
    for kind, kw in [("gbt", {"rounds": 5}), ("rf", {"numTrees": 4})]:
        fitted = models.fit(models.stable_layout(train, 1), inputs, kind, 42, **kw)
        path = f"{scratch_dir}/{kind}"
        models.save_fitted(spark, fitted, path)
        nodes = models.node_table(spark, fitted, path, inputs)
        pdf = nodes.toPandas()
        assert set(pdf.feature.dropna()) <= set(inputs)
        splits = pdf[pdf.feature.notna()]
        by_id = pdf.set_index(["tree", "node"])
        for _, r in splits.iterrows():
            yes = by_id.loc[(r.tree, r.yes_node)].cover
            no = by_id.loc[(r.tree, r.no_node)].cover
            assert abs(yes + no - r.cover) <= 1e-6 * r.cover
        ens = trees.collect_ensembles(
            nodes.withColumn("model", F.lit(kind)), {kind: "logit_sum" if kind == "gbt" else "mean"}
        )[kind]
        union = trees.feature_union({kind: ens})
        exprs = ds.input_expressions(prepared.levels)
        rows = prepared.features.select(CARD, *trees.model_inputs(exprs, union))
        ours = trees.score(rows, {kind: ens}, [CARD]).select(CARD, F.col("p_abandono").alias("a"))
        theirs = models.churn_probability(fitted, prepared.assembled).select(
            CARD, F.col("p_abandono").alias("b"))
        worst = ours.join(theirs, CARD).select(F.max(F.abs(F.col("a") - F.col("b")))).first()[0]
        assert worst < 1e-9
        if kind == "rf":
            leaves = pdf[pdf.feature.isna()].leaf_value
            assert leaves.between(0, 1).all()


def test_prepared_round_trip_keeps_cards(spark, sf0001, scratch_dir):
    prepared = training.prepare(spark, sf0001)
    training.write_prepared(spark, prepared, scratch_dir)
    back = training.read_prepared(spark, scratch_dir)
    assert sorted(r[0] for r in back.features.select(CARD).collect()) == sorted(
        r[0] for r in prepared.features.select(CARD).collect()
    )
    assert dict(back.features.dtypes)[CARD] == "string"
    assert any(r[0].startswith("00") for r in back.features.select(CARD).collect())
    a = {r[CARD]: r["features"].toArray().tolist() for r in prepared.assembled.collect()}
    b = {r[CARD]: r["features"].toArray().tolist() for r in back.assembled.collect()}
    assert a == b


def test_stored_levels_that_differ_only_in_case_can_be_trained_on(spark, sf0001, scratch_dir):
    region = F.col("REGION_MAS_FRECUENTE")
    features = training.prepare(spark, sf0001).features.withColumn(  # made-up spellings of the same regions
        "REGION_MAS_FRECUENTE", F.when(F.hash(CARD) % 2 == 0, F.upper(region)).otherwise(F.lower(region)))
    prepared = training.prepare_features(spark, features)
    training.write_prepared(spark, prepared, scratch_dir)
    back = training.train(spark, training.read_prepared(spark, scratch_dir), rounds=2)
    assert back.fitted.rows == training.train(spark, prepared, rounds=2).fitted.rows
    assert len({name.lower() for name in back.prepared.inputs}) < len(back.prepared.inputs)


def test_threshold_options_are_checked(spark, sf0001):
    with pytest.raises(ValueError):
        training.run_churn_job(spark, sf0001, thresholds=(0.2, 0.4, 1.2))
    with pytest.raises(ValueError):
        training.run_churn_job(spark, sf0001, model="svm")
