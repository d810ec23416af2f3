"""Jobs that keep tables, and the model's use on later customers."""

import pytest
from pyspark.sql import functions as F

from churnspark.columns import CARD, LABEL
from churnspark.operators.features import latest_profile_features
from churnspark.plans import summaries, training
from churnspark.sources.tables import read_sales
from churnspark.streaming import csv_ingest


def test_upsert_replaces_summaries_by_card(spark, scratch_dir):
    table = lambda rows: spark.createDataFrame(rows, f"{CARD} string, TOTAL_TICKETS double")
    summaries.upsert_summaries(spark, table([("a", 1.0), ("b", 2.0)]), scratch_dir)
    stored = summaries.upsert_summaries(spark, table([("b", 5.0), ("c", None)]), scratch_dir)
    assert sorted(map(tuple, stored.collect())) == [("a", 1.0), ("b", 5.0), ("c", None)]


def test_latest_profile_dataset_feeds_training(spark, sf0001, scratch_dir):
    features = latest_profile_features(read_sales(spark, sf0001))
    out = training.store_model_dataset(spark, features, scratch_dir)
    stored = training.read_prepared(spark, scratch_dir)
    wide = spark.read.parquet(f"{scratch_dir}/dataset_modelo")
    dummies = [c for c in wide.columns if c not in out.columns]
    named = {r[CARD]: r["indicadoras"] for r in out.collect()}
    for row in wide.collect():
        assert sorted(c for c in dummies if row[c] == 1) == named[row[CARD]]
    fitted = training.train(spark, stored, "rf", numTrees=2, maxDepth=3)
    assert fitted.holdout_scores().count() > 0


def test_later_sales_do_not_change_what_the_model_learns(spark, sf0001, scratch_dir):
    few = {"numTrees": 3, "maxDepth": 4}
    scored = training.temporal_validation(spark, sf0001, "rf", output=scratch_dir, **few)
    sales = read_sales(spark, sf0001)
    last = {r[0]: r[1] for r in sales.groupBy(CARD).agg(F.max("FCH_FECHA")).collect()}
    first = {r[0]: r[1] for r in sales.groupBy(CARD).agg(F.min("FCH_FECHA")).collect()}
    ref = max(last.values())
    rows = scored.collect()
    assert len(rows) == len({r[CARD] for r in rows}) > 0
    for r in rows:
        assert 0 <= r["p_abandono"] <= 1 and r["prediccion"] == int(r["p_abandono"] > 0.5)
        assert r[LABEL] == int((ref - last[r[CARD]]).days > 90)
        assert (ref - first[r[CARD]]).total_seconds() >= 90 * 86400
    report = training.read_metrics_json(spark, scratch_dir).first()
    assert report["support_0"] + report["support_1"] == len(rows)


def test_an_export_that_lands_again_is_ignored(spark, scratch_dir):
    # made-up export of one sale, landed twice
    header = "FCH_FECHA,COD_FARMACIA_SAP,REGION,COD_NRO_TARJETA,EDAD,SEXO,CNT_UNIDADES,MNT_VENTA_BRUTA,MNT_VENTA_NETA,TICKETS"
    lines = [header, "2024-01-05 10:00:00,0001,Norte,000000000001,30,F,1,10.00,9.00,1"]
    rows = [("a.csv", i + 1, bytearray(x.encode())) for i, x in enumerate(lines)]
    landed = spark.createDataFrame(rows, "file_name string, line_no bigint, content binary").withColumn(
        "received_at", F.expr("timestamp_ntz'2024-01-06 00:00:00'")).coalesce(1)
    for _ in range(2):
        landed.write.mode("append").parquet(f"{scratch_dir}/landing")
        csv_ingest.run(spark, f"{scratch_dir}/landing", f"{scratch_dir}/out", f"{scratch_dir}/progress")
    assert csv_ingest.ingested_lines(spark, f"{scratch_dir}/out").count() == 1


def test_an_export_that_lands_twice_in_one_batch_counts_once(spark, scratch_dir):
    # made-up exports of one sale each; the first lands twice
    header = "FCH_FECHA,COD_FARMACIA_SAP,REGION,COD_NRO_TARJETA,EDAD,SEXO,CNT_UNIDADES,MNT_VENTA_BRUTA,MNT_VENTA_NETA,TICKETS"
    for name in ("a.csv", "b.csv", "a.csv"):
        lines = [header, "2024-01-05 10:00:00,0001,Norte,000000000001,30,F,1,10.00,9.00,1"]
        spark.createDataFrame([(name, i + 1, bytearray(x.encode())) for i, x in enumerate(lines)],
                              "file_name string, line_no bigint, content binary").withColumn(
            "received_at", F.expr("timestamp_ntz'2024-01-06 00:00:00'")).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/landing")
    csv_ingest.run(spark, f"{scratch_dir}/landing", f"{scratch_dir}/out", f"{scratch_dir}/progress", files_per_batch=3)
    rows = csv_ingest.ingested_lines(spark, f"{scratch_dir}/out").select("file_name", "line_no").collect()
    assert sorted(map(tuple, rows)) == [("a.csv", 2), ("b.csv", 2)]
