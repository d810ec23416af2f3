"""Plan shape and partitioning independence of the feature table."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from churnspark.operators.features import customer_features
from churnspark.sources.tables import read_sales


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_feature_plan_stays_in_the_jvm(spark, sf0001):
    plan = _plan(customer_features(read_sales(spark, sf0001)))
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    assert "Expand" not in plan
    assert "rangepartitioning" not in plan.lower()
    assert "PushedFilters: [IsNotNull(FCH_FECHA), IsNotNull(COD_NRO_TARJETA)]" in plan


@settings(max_examples=3, deadline=None)
@given(parts=st.integers(min_value=1, max_value=13), seed=st.integers(0, 1000))
def test_features_do_not_depend_on_row_order(spark, sf0001, parts, seed):
    sales = read_sales(spark, sf0001)
    shuffled = sales.orderBy(F.xxhash64(F.lit(seed), *sales.columns)).repartition(parts)
    a = sorted(customer_features(sales).collect())
    b = sorted(customer_features(shuffled).collect())
    assert a == b


def test_raw_lines_are_hashed_not_sorted(spark, sf0001):
    plan = customer_features(read_sales(spark, sf0001))._jdf.queryExecution().sparkPlan().toString()
    for block in plan.split("FileScan")[:-1]:
        nearest = [line for line in block.splitlines() if "Aggregate(" in line][-1]
        assert "HashAggregate(" in nearest and "ObjectHash" not in nearest
