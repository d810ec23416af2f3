"""Summaries merge to the same result under any split into batches."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from churnspark.operators import summaries as sm
from churnspark.plans import summaries as q
from churnspark.sources.tables import read_sales
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_batch_and_merge_match_duckdb(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert assert_same(q.batch_summaries(spark, root), root, q.BATCH_SUMMARIES_SQL, ["pos_lines"]) > 0
    assert assert_same(q.merge_summaries(spark, root), root, q.MERGE_SUMMARIES_SQL, ["pos_lines"]) > 0


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_any_batching_merges_to_whole(spark, sf0001, seed):
    sales = read_sales(spark, sf0001)
    rng = random.Random(seed)
    k = rng.randint(2, 6)
    tagged = sales.withColumn("_g", (F.rand(seed) * k).cast("int"))
    parts = [sm.summarize(tagged.where(F.col("_g") == g).drop("_g")) for g in range(k)]
    rng.shuffle(parts)
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    merged = sm.public(sm.merge(stacked)).collect()
    whole = sm.public(sm.summarize(sales)).collect()
    assert sorted(merged) == sorted(whole)
