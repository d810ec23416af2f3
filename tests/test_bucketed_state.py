"""Sales summaries that grow by deltas in buckets. All sales rows come from the test tables."""

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from churnspark.columns import CARD
from churnspark.plans import customers, summaries
from churnspark.sources.tables import read_sales
from churnspark.streaming import buckets, incremental
from tests.oracle import assert_same


@pytest.fixture()
def landed(spark, sf0001, scratch_dir):
    """Sales in twelve files, by card and then at random."""
    folder = f"{scratch_dir}/landing"
    lines = spark.read.parquet(f"{sf0001}/pos_lines.parquet").withColumn("g", (F.rand(1) * 12).cast("int"))
    for g in range(12):
        lines.where(F.col("g") == g).drop("g").coalesce(1).write.mode("append").parquet(folder)
    return folder


def test_deltas_merge_to_the_batch_result(spark, sf0001, landed, scratch_dir):
    state, progress = f"{scratch_dir}/state", f"{scratch_dir}/progress"
    incremental.run(spark, landed, state, progress, buckets=4)
    index = buckets.read_index(spark, state)
    assert max(index.deltas(b) for b in range(4)) <= 8
    listed = {f for table in index.held_by for f in index.folders(state, table)}
    kept = {str(p) for p in Path(state).glob("v=*/*/bucket=*")}
    assert listed <= kept and len(kept) < 12 * 4 * 2  # merged deltas are gone
    assert_same(incremental.current_summaries(spark, state), sf0001, summaries.MERGE_SUMMARIES_SQL, ["pos_lines"])
    assert_same(incremental.current_features(spark, state), sf0001, customers.LATEST_PROFILE_FEATURES_SQL, ["pos_lines"])
    before = sorted(os.listdir(state))
    incremental.apply_batch(spark, read_sales(spark, sf0001), int(before[-1][2:]), state)  # a replay
    assert sorted(os.listdir(state)) == before
    assert buckets.read_index(spark, state) == index


def test_a_version_writes_only_the_buckets_of_its_cards(spark, scratch_dir):
    def cards(*rows):
        return spark.createDataFrame(rows, f"{CARD} string, n double")

    many = [(f"c{i}", float(i)) for i in range(100)]
    assert summaries.upsert_summaries(spark, cards(*many), scratch_dir, buckets=16).count() == 100
    for n in range(10):
        stored = summaries.upsert_summaries(spark, cards(("c7", n + 0.5)), scratch_dir)
    assert {r[CARD]: r["n"] for r in stored.collect()} == {**dict(many), "c7": 9.5}
    written = [len(list(Path(scratch_dir).glob(f"v={v:012d}/summaries/bucket=*"))) for v in range(11)]
    assert written[0] > 10 and written[1:] == [1] * 10


def test_small_files_share_a_batch(spark, sf0001, landed, scratch_dir):
    state = f"{scratch_dir}/state"
    incremental.run(spark, landed, state, f"{scratch_dir}/progress", bytes_per_batch=1 << 30)
    assert os.listdir(state) == ["v=000000000000"]
    assert_same(incremental.current_summaries(spark, state), sf0001, summaries.MERGE_SUMMARIES_SQL, ["pos_lines"])


def test_spend_outside_the_window_is_not_kept_by_sale_time(spark, scratch_dir):
    # made-up lines of one card; the second batch lands late and is older than the window
    for number, days in enumerate([("2024-01-01", "2024-06-01", "2024-06-30"), ("2024-02-01",)]):
        lines = spark.createDataFrame([("c1", day, 10.0) for day in days], f"{CARD} string, day string, net double").select(
            CARD, F.col("day").cast("timestamp_ntz").alias("FCH_FECHA"), F.col("net").cast("decimal(18,4)").alias("MNT_VENTA_NETA"),
            *[F.lit(None).cast("string").alias(c) for c in ("COD_FARMACIA_SAP", "REGION", "SEXO")],
            *[F.lit(1.0).alias(c) for c in ("EDAD", "CNT_UNIDADES", "TICKETS")], F.lit(None).cast("decimal(18,4)").alias("MNT_VENTA_BRUTA"))
        incremental.apply_batch(spark, lines, number, scratch_dir)
    kept = [r["FCH_FECHA"].month for path in Path(scratch_dir).glob("v=*/recent") if list(path.glob("bucket=*"))
            for r in spark.read.parquet(str(path)).collect()]
    assert kept == [6, 6]
    card = incremental.current_features(spark, scratch_dir).first()
    assert (card["MNT_NETO_TOT"], card["VAR_GASTO_90"]) == (40, pytest.approx(0))
