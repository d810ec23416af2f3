"""Idle spells of customers, value groups of lost ones, and input drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnspark.columns import CARD, CATEGORICAL_INPUTS, DEFAULT_CHURN_DAYS, NUMERIC_INPUTS, TS
from churnspark.functions.dates import whole_days
from churnspark.operators.features import reference_value
from churnspark.session import shared_dir


def idle_episodes(sales: DataFrame, churn_days: int = DEFAULT_CHURN_DAYS) -> DataFrame:
    """Every gap of more than ``churn_days`` whole days between a card's sale
    and its next one, or the reference date (``regreso`` is then null).

    Such a gap cannot lie inside a period of ``churn_days + 1`` calendar days.
    So only the first and last sale of each card and period are compared: they
    aggregate before the shuffle, and no task holds a busy card's history.
    """
    period = F.floor(F.unix_date(F.to_date(TS)) / F.lit(int(churn_days) + 1))
    ends = sales.groupBy(CARD, period.alias("periodo")).agg(
        F.min(TS).alias("primera"), F.max(TS).alias("inicio"))
    following = F.lead("primera").over(Window.partitionBy(CARD).orderBy("periodo"))
    return ends.select(CARD, "inicio", following.alias("regreso")).withColumn(
        "dias", whole_days(F.col("inicio"), F.coalesce("regreso", reference_value(sales)))
    ).where(F.col("dias") > int(churn_days))


def value_groups(spend: DataFrame, groups: int = 10) -> DataFrame:
    """Customers by equal-sized groups of their spend (column ``neto``).

    A customer's group (``decil``, from 1) follows from the share of customers
    who spent strictly less, so equal spends share a group. Ranks are exact:
    distinct spends are range-partitioned, and each range starts from the
    count of customers in the ranges below it.
    """
    shared_dir(spend.sparkSession)
    values = spend.groupBy("neto").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("neto").cast("decimal(28,4)")).alias("total"),
    ).repartitionByRange("neto").withColumn("rango", F.spark_partition_id()).checkpoint()
    lower = Window.orderBy("rango").rowsBetween(Window.unboundedPreceding, -1)
    ranges = values.groupBy("rango").agg(F.sum("n").alias("en_rango")).select(
        "rango", F.coalesce(F.sum("en_rango").over(lower), F.lit(0)).alias("antes"),
        F.sum("en_rango").over(Window.partitionBy()).alias("todos"))
    inside = Window.partitionBy("rango").orderBy("neto").rowsBetween(Window.unboundedPreceding, -1)
    ranked = values.withColumn("menores", F.coalesce(F.sum("n").over(inside), F.lit(0))).join(ranges, "rango")
    group = F.expr(f"cast(1 + ({int(groups)} * (antes + menores)) div todos as int)")
    return ranked.groupBy(group.alias("decil")).agg(
        F.sum("n").alias("clientes"), F.min("neto").alias("neto_min"), F.max("neto").alias("neto_max"),
        F.sum("total").cast("double").alias("mnt_neto_abandonos"))


def input_drift(before: DataFrame, after: DataFrame) -> DataFrame:
    """Mean and share of zeros of every model input in two feature tables.

    Numeric inputs count nulls as 0. Sex and region have one 0/1 input for
    each value in either table but the smallest. A table without customers
    gives nulls.
    """
    shared_dir(before.sparkSession)
    columns = [*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in NUMERIC_INPUTS],
               *CATEGORICAL_INPUTS]
    cards = before.select(F.lit(1).alias("fecha"), *columns).unionByName(
        after.select(F.lit(2).alias("fecha"), *columns)).checkpoint()
    at = lambda date, value: F.when(F.col("fecha") == date, value)
    numeric = cards.agg(F.array(*[
        F.struct(F.lit(c).alias("feature"),
                 *[F.avg(at(d, F.col(c))).alias(f"media_{d}") for d in (1, 2)],
                 *[F.avg(at(d, (F.col(c) == 0).cast("int"))).alias(f"ceros_{d}") for d in (1, 2)])
        for c in NUMERIC_INPUTS
    ]).alias("inputs")).select(F.inline("inputs"))
    values = cards.select("fecha", F.inline(F.array(*[
        F.struct(F.lit(v).alias("variable"), F.col(v).alias("nivel")) for v in CATEGORICAL_INPUTS
    ]))).where("nivel IS NOT NULL").groupBy("variable", "nivel").agg(
        *[F.count_if(F.col("fecha") == d).alias(f"n_{d}") for d in (1, 2)])
    smallest = values.groupBy("variable").agg(F.min("nivel").alias("menor"))
    share = {d: F.try_divide(F.col(f"n_{d}"), cards.agg(F.count_if(F.col("fecha") == d)).scalar()) for d in (1, 2)}
    dummies = values.join(smallest, "variable").where("nivel > menor").select(
        F.concat_ws("_", "variable", "nivel").alias("feature"),
        *[share[d].alias(f"media_{d}") for d in (1, 2)], *[(1 - share[d]).alias(f"ceros_{d}") for d in (1, 2)])
    change = lambda name: (F.col(f"{name}_2") - F.col(f"{name}_1")).alias(f"cambio_{name}")
    return numeric.unionByName(dummies).select(
        "feature", "media_1", "media_2", change("media"), "ceros_1", "ceros_2", change("ceros"))
