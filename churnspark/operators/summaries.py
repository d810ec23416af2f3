"""Mergeable per-customer summaries.

A summary holds, per card, everything the latest-profile features need that
can be combined across batches: first and last sale time, sums and non-null
counts, the set of stores, and for region, age and sex the latest non-null
value together with its sale time. Merging is min, max, addition, set union
and "latest wins" (same time: larger value), which is associative and
commutative, so any split of the sales into batches, in any order, merges to
the summary of all sales at once.

Money is summed in exact decimal and only converted to double on output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnspark.columns import AGE, CARD, GROSS, NET, REGION, SEX, STORE, TICKETS, TS, UNITS

SUMMARY_COLUMNS = [
    CARD,
    "FECHA_PRIMERA_COMPRA",
    "FECHA_ULTIMA_COMPRA",
    "TOTAL_UNIDADES",
    "TOTAL_TICKETS",
    "MNT_BRUTO_TOT",
    "MNT_NETO_TOT",
    "N_BRUTO",
    "N_NETO",
    "FARMACIAS",
    REGION,
    AGE,
    SEX,
]

_LATEST = {REGION: "_region", AGE: "_age", SEX: "_sex"}


def _latest(value: str) -> F.Column:
    return F.max(
        F.when(F.col(value).isNotNull(), F.struct(F.col(TS).alias("t"), F.col(value).alias("v")))
    ).alias(_LATEST[value])


def summarize(sales: DataFrame, keys: Sequence[str] = (CARD,), more: Sequence[Column] = ()) -> DataFrame:
    """Internal summary of cleaned sales lines per ``keys``, with ``more``
    aggregates if given.

    The store set of one group is bounded by the number of stores.
    """
    return sales.groupBy(*keys).agg(
        F.min(TS).alias("FECHA_PRIMERA_COMPRA"),
        F.max(TS).alias("FECHA_ULTIMA_COMPRA"),
        F.sum(UNITS).alias("_units"),
        F.sum(TICKETS).alias("_tickets"),
        F.sum(GROSS).cast("decimal(38,4)").alias("_gross"),
        F.sum(NET).cast("decimal(38,4)").alias("_net"),
        F.count(GROSS).alias("N_BRUTO"),
        F.count(NET).alias("N_NETO"),
        F.array_sort(F.collect_set(STORE)).alias("FARMACIAS"),
        *[_latest(c) for c in (REGION, AGE, SEX)],
        *more,
    )


def merge(summaries: DataFrame) -> DataFrame:
    """Combine internal summaries into one per card.

    Store sets are merged through their distinct ``(card, store)`` pairs, so
    a card present in many batches never concatenates all its sets in one
    task; the merged set is bounded by the number of stores.
    """
    core = summaries.groupBy(CARD).agg(
        F.min("FECHA_PRIMERA_COMPRA").alias("FECHA_PRIMERA_COMPRA"),
        F.max("FECHA_ULTIMA_COMPRA").alias("FECHA_ULTIMA_COMPRA"),
        F.sum("_units").alias("_units"),
        F.sum("_tickets").alias("_tickets"),
        F.sum("_gross").cast("decimal(38,4)").alias("_gross"),
        F.sum("_net").cast("decimal(38,4)").alias("_net"),
        F.sum("N_BRUTO").alias("N_BRUTO"),
        F.sum("N_NETO").alias("N_NETO"),
        *[F.max(c).alias(c) for c in _LATEST.values()],
    )
    stores = (
        summaries.select(CARD, F.explode("FARMACIAS").alias("_s"))
        .groupBy(CARD)
        .agg(F.array_sort(F.collect_set("_s")).alias("FARMACIAS"))
    )
    return core.join(stores, CARD, "left").withColumn(
        "FARMACIAS", F.coalesce("FARMACIAS", F.array().cast("array<string>"))
    )


def public(summary: DataFrame, keys: Sequence[str] = (CARD,)) -> DataFrame:
    """The published summary columns: sums as double (0 if none)."""
    extra = [k for k in keys if k != CARD]
    return summary.select(
        *extra,
        CARD,
        "FECHA_PRIMERA_COMPRA",
        "FECHA_ULTIMA_COMPRA",
        F.coalesce(F.col("_units"), F.lit(0.0)).alias("TOTAL_UNIDADES"),
        F.coalesce(F.col("_tickets"), F.lit(0.0)).alias("TOTAL_TICKETS"),
        F.coalesce(F.col("_gross").cast("double"), F.lit(0.0)).alias("MNT_BRUTO_TOT"),
        F.coalesce(F.col("_net").cast("double"), F.lit(0.0)).alias("MNT_NETO_TOT"),
        F.col("N_BRUTO").cast("bigint").alias("N_BRUTO"),
        F.col("N_NETO").cast("bigint").alias("N_NETO"),
        "FARMACIAS",
        F.col("_region.v").alias(REGION),
        F.col("_age.v").alias(AGE),
        F.col("_sex.v").alias(SEX),
    )


def finalize(summary: DataFrame, period: DataFrame, ref: F.Column, churn_days: int = 90) -> DataFrame:
    """The 21-column latest-profile features from a merged summary.

    ``_recent`` and ``_earlier``, exact net spend relative to ``ref``, are
    columns of ``period`` or of the summary (cards absent from ``period`` have none).
    """
    from churnspark.functions.dates import month_of, weekday_of, whole_days

    s = summary.join(period, CARD, "left")
    tickets = F.coalesce(F.col("_tickets"), F.lit(0.0))
    net = F.coalesce(F.col("_net").cast("double"), F.lit(0.0))
    tenure = whole_days(F.col("FECHA_PRIMERA_COMPRA"), ref)
    recency = whole_days(F.col("FECHA_ULTIMA_COMPRA"), ref)
    recent = F.coalesce(F.col("_recent").cast("double"), F.lit(0.0))
    earlier = F.coalesce(F.col("_earlier").cast("double"), F.lit(0.0))

    def mean(total: str, n: str) -> F.Column:
        return F.coalesce(F.try_divide(F.col(total).cast("double"), F.col(n)), F.lit(0.0))

    return s.select(
        CARD,
        "FECHA_PRIMERA_COMPRA",
        "FECHA_ULTIMA_COMPRA",
        F.coalesce(F.col("_units"), F.lit(0.0)).alias("TOTAL_UNIDADES"),
        mean("_gross", "N_BRUTO").alias("MNT_BRUTO_PROM"),
        F.coalesce(F.col("_gross").cast("double"), F.lit(0.0)).alias("MNT_BRUTO_TOT"),
        mean("_net", "N_NETO").alias("MNT_NETO_PROM"),
        net.alias("MNT_NETO_TOT"),
        tickets.alias("TOTAL_TICKETS"),
        F.size("FARMACIAS").cast("bigint").alias("FARMACIAS_DISTINTAS"),
        F.col("_region.v").alias("REGION_MAS_FRECUENTE"),
        F.col("_age.v").alias(AGE),
        F.col("_sex.v").alias(SEX),
        recency.alias("DIAS_DESDE_ULTIMA"),
        tenure.alias("ANTIGUEDAD_CLIENTE"),
        (tickets / (tenure / F.lit(30) + F.lit(1))).alias("FRECUENCIA_MENSUAL"),
        F.when(tickets > 0, net / tickets).otherwise(F.lit(0.0)).alias("TICKET_PROMEDIO"),
        month_of(F.col("FECHA_ULTIMA_COMPRA")).cast("int").alias("MES_FRECUENTE"),
        weekday_of(F.col("FECHA_ULTIMA_COMPRA")).cast("int").alias("DOW_FRECUENTE"),
        F.coalesce(
            F.try_divide(recent - earlier, earlier + F.lit(1e-6)), F.lit(0.0)
        ).alias("VAR_GASTO_90"),
        (recency > F.lit(int(churn_days))).cast("int").alias("ABANDONO"),
    )
