"""Per-customer features and the churn label.

Sums, counts, first and last sale and the lines per month and weekday are one
``groupBy(card)`` over the sales lines with fixed-width results, so Spark hashes
the lines without sorting them and shuffles one small row per card and task; a
card holding a large share of all lines costs no more than any other. Exact
distinct counts (purchase timestamps, stores), the modal region and the latest
demographics come from one narrow count of ``(card, value)`` keys instead of
per-card sets or maps, so no task ever holds one card's whole history.

The reference date ``ref`` is the latest sale time of the cleaned lines, never
the clock. It is a scalar subquery: Spark evaluates it once and inlines it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnspark.columns import (
    AGE,
    CARD,
    DEFAULT_CHURN_DAYS,
    DEFAULT_TREND_DAYS,
    FEATURE_COLUMNS,
    GROSS,
    LABEL,
    NET,
    RECENCY,
    REGION,
    SEX,
    STORE,
    SUMMARY_FEATURE_COLUMNS,
    TENURE,
    TICKETS,
    TS,
    UNITS,
)
from churnspark.functions.dates import month_of, weekday_of, whole_days
from churnspark.functions.latest import latest_non_null

PROFILES = ("mode", "latest")
MONTHS, WEEKDAYS = range(1, 13), range(7)

# Intermediate aggregate columns (internal names, prefixed to avoid clashes).
_FIRST, _LAST = "_first", "_last"
_UNITS, _TICKETS = "_units", "_tickets"
_GROSS_SUM, _GROSS_N = "_gross_sum", "_gross_n"
_NET_SUM, _NET_N = "_net_sum", "_net_n"
_NET_RECENT, _NET_EARLIER = "_net_recent", "_net_earlier"
_REGION_MODE, _REGION_LATEST = "_region_mode", "_region_latest"
_IN_MONTH, _ON_DAY = "_in_month_", "_on_day_"
_AGE_LATEST, _SEX_LATEST = "_age_latest", "_sex_latest"
_N_TIMES, _N_STORES = "_n_times", "_n_stores"


def reference_date(sales: DataFrame) -> DataFrame:
    """One row, column ``ref``: the latest sale time of the cleaned lines."""
    return sales.agg(F.max(TS).alias("ref"))


def reference_value(sales: DataFrame) -> Column:
    """The reference date as a scalar-subquery column."""
    return reference_date(sales).scalar()


def recent_flag(ts: Column, ref: Column, trend_days: int = DEFAULT_TREND_DAYS) -> Column:
    """True when the sale is strictly later than ``ref`` minus ``trend_days`` days."""
    return ts > ref - F.make_dt_interval(F.lit(int(trend_days)))


def money_sum(c: Column) -> Column:
    """Exact decimal sum converted to double; 0 when there is no value."""
    return F.coalesce(F.sum(c).cast("double"), F.lit(0.0))


def _mean(total: Column, count: Column) -> Column:
    return F.try_divide(total.cast("double"), count)


def _aggregates(ref: Column, trend_days: int) -> list[Column]:
    recent = recent_flag(F.col(TS), ref, trend_days)
    return [
        F.min(TS).alias(_FIRST),
        F.max(TS).alias(_LAST),
        F.coalesce(F.sum(UNITS), F.lit(0.0)).alias(_UNITS),
        F.coalesce(F.sum(TICKETS), F.lit(0.0)).alias(_TICKETS),
        F.sum(GROSS).alias(_GROSS_SUM),
        F.count(GROSS).alias(_GROSS_N),
        F.sum(NET).alias(_NET_SUM),
        F.count(NET).alias(_NET_N),
        money_sum(F.when(recent, F.col(NET))).alias(_NET_RECENT),
        money_sum(F.when(~recent, F.col(NET))).alias(_NET_EARLIER),
        *[F.count_if(month_of(F.col(TS)) == m).alias(f"{_IN_MONTH}{m}") for m in MONTHS],
        *[F.count_if(weekday_of(F.col(TS)) == d).alias(f"{_ON_DAY}{d}") for d in WEEKDAYS],
    ]


# Kinds of values kept per card: sale times, stores, regions, and age with sex.
_KIND_TIMES, _KIND_STORES, _KIND_REGION, _KIND_PERSON = range(4)
_KIND_OF_COLUMN = {
    "DIAS_CON_COMPRA": _KIND_TIMES,
    "FARMACIAS_DISTINTAS": _KIND_STORES,
    "REGION_MAS_FRECUENTE": _KIND_REGION,
    AGE: _KIND_PERSON,
    SEX: _KIND_PERSON,
}


def value_profile(sales: DataFrame, kinds: Sequence[int]) -> DataFrame:
    """Exact distinct counts, the modal region and latest values per card.

    Each line yields one small key per requested kind: ``(card, kind,
    value)``. Spark counts the keys map-side and keeps their latest time,
    shuffles them by their full value (so one busy card spreads over many
    tasks), and a second partial aggregate per card counts distinct values or
    picks the most frequent (ties to the smallest) or the latest one (ties to
    the largest). No task holds or sorts a card's lines.
    """
    absent = {
        "t": F.lit(None).cast("timestamp_ntz"),
        "s": F.lit(None).cast("string"),
        "a": F.lit(None).cast("double"),
    }
    values = {
        _KIND_TIMES: {"t": F.col(TS)},
        _KIND_STORES: {"s": F.col(STORE)},
        _KIND_REGION: {"s": F.col(REGION)},
        _KIND_PERSON: {"s": F.col(SEX), "a": F.col(AGE)},
    }
    structs = [
        F.struct(F.lit(k).alias("k"), *[values[k].get(n, null).alias(n) for n, null in absent.items()])
        for k in kinds
    ]
    keys = sales.select(CARD, F.col(TS).alias("at"), F.inline(F.array(*structs))).where(
        F.col("t").isNotNull() | F.col("s").isNotNull() | F.col("a").isNotNull()
    )
    counted = keys.groupBy(CARD, "k", *absent).agg(
        F.count(F.lit(1)).alias("c"), F.max("at").alias("last"))

    def latest(k: int, value: str) -> Column:
        return latest_non_null(F.when(F.col("k") == k, F.col(value)), F.col("last"))

    most = F.struct((-F.col("c")).alias("c"), F.col("s").alias("v"))
    outputs = {
        _KIND_TIMES: {_N_TIMES: F.count_if(F.col("k") == _KIND_TIMES)},
        _KIND_STORES: {_N_STORES: F.count_if(F.col("k") == _KIND_STORES)},
        _KIND_REGION: {
            _REGION_MODE: F.min(F.when(F.col("k") == _KIND_REGION, most))["v"],
            _REGION_LATEST: latest(_KIND_REGION, "s"),
        },
        _KIND_PERSON: {_AGE_LATEST: latest(_KIND_PERSON, "a"), _SEX_LATEST: latest(_KIND_PERSON, "s")},
    }
    return counted.groupBy(CARD).agg(*[agg.alias(name) for k in kinds for name, agg in outputs[k].items()])


def _most_frequent(counter: str, values: Sequence[int]) -> Column:
    """The value with the highest counter, the smallest of those that tie."""
    return F.array_min(F.array(*[
        F.struct((-F.col(f"{counter}{v}")).alias("c"), F.lit(v).alias("v")) for v in values
    ]))["v"]


def _derived(ref: Column, churn_days: int, profile: str) -> dict[str, Column]:
    first, last = F.col(_FIRST), F.col(_LAST)
    tickets = F.col(_TICKETS)
    net_total = F.coalesce(F.col(_NET_SUM).cast("double"), F.lit(0.0))
    tenure = whole_days(first, ref)
    recency = whole_days(last, ref)
    recent, earlier = F.col(_NET_RECENT), F.col(_NET_EARLIER)
    if profile == "mode":
        region = F.col(_REGION_MODE)
        month, dow = _most_frequent(_IN_MONTH, MONTHS), _most_frequent(_ON_DAY, WEEKDAYS)
        gross_mean = _mean(F.col(_GROSS_SUM), F.col(_GROSS_N))
        net_mean = _mean(F.col(_NET_SUM), F.col(_NET_N))
    else:
        region, month, dow = F.col(_REGION_LATEST), month_of(last), weekday_of(last)
        gross_mean = F.coalesce(_mean(F.col(_GROSS_SUM), F.col(_GROSS_N)), F.lit(0.0))
        net_mean = F.coalesce(_mean(F.col(_NET_SUM), F.col(_NET_N)), F.lit(0.0))
    return {
        CARD: F.col(CARD),
        "FECHA_PRIMERA_COMPRA": first,
        "FECHA_ULTIMA_COMPRA": last,
        "DIAS_CON_COMPRA": F.coalesce(F.col(_N_TIMES), F.lit(0)).cast("bigint"),
        "TOTAL_UNIDADES": F.col(_UNITS),
        "MNT_BRUTO_PROM": gross_mean,
        "MNT_BRUTO_TOT": F.coalesce(F.col(_GROSS_SUM).cast("double"), F.lit(0.0)),
        "MNT_NETO_PROM": net_mean,
        "MNT_NETO_TOT": net_total,
        "TOTAL_TICKETS": tickets,
        "FARMACIAS_DISTINTAS": F.coalesce(F.col(_N_STORES), F.lit(0)).cast("bigint"),
        "REGION_MAS_FRECUENTE": region,
        AGE: F.col(_AGE_LATEST),
        SEX: F.col(_SEX_LATEST),
        RECENCY: recency,
        TENURE: tenure,
        "FRECUENCIA_MENSUAL": tickets / (tenure / F.lit(30) + F.lit(1)),
        "TICKET_PROMEDIO": F.when(tickets > 0, net_total / tickets).otherwise(F.lit(0.0)),
        "MES_FRECUENTE": month.cast("int"),
        "DOW_FRECUENTE": dow.cast("int"),
        "MNT_ULT90": recent,
        "MNT_ANT": earlier,
        "VAR_GASTO_90": F.coalesce(
            F.try_divide(recent - earlier, earlier + F.lit(1e-6)), F.lit(0.0)
        ),
        LABEL: (recency > F.lit(int(churn_days))).cast("int"),
    }


DERIVED_COLUMNS = (
    *FEATURE_COLUMNS,
    "MNT_ULT90",
    "MNT_ANT",
)


def customer_metrics(
    sales: DataFrame,
    columns: Sequence[str],
    *,
    churn_days: int = DEFAULT_CHURN_DAYS,
    trend_days: int = DEFAULT_TREND_DAYS,
    profile: str = "mode",
) -> DataFrame:
    """Any subset of the per-customer columns, one row per card, in order.

    ``sales`` must be cleaned lines. ``profile="mode"`` gives most frequent
    region, month and weekday; ``"latest"`` gives the latest region and the
    month and weekday of the last sale, with 0 for a mean over no values.
    Only the aggregates the requested columns need are computed: Catalyst
    prunes the rest, and the branch of :func:`value_profile` covers only the
    requested kinds and is joined only when needed.
    """
    if profile not in PROFILES:
        raise ValueError(f"profile must be one of {PROFILES}, got {profile!r}")
    unknown = [c for c in columns if c not in DERIVED_COLUMNS]
    if unknown:
        raise ValueError(f"unknown customer columns: {unknown}")
    ref = reference_value(sales)
    agg = sales.groupBy(CARD).agg(*_aggregates(ref, trend_days))
    kinds = sorted({_KIND_OF_COLUMN[c] for c in columns if c in _KIND_OF_COLUMN})
    if kinds:
        agg = agg.join(value_profile(sales, kinds), CARD, "left")
    derived = _derived(ref, churn_days, profile)
    return agg.select(*[derived[c].alias(c) for c in columns])


def customer_features(
    sales: DataFrame,
    *,
    churn_days: int = DEFAULT_CHURN_DAYS,
    trend_days: int = DEFAULT_TREND_DAYS,
) -> DataFrame:
    """The 22-column customer feature table with the churn label."""
    return customer_metrics(
        sales, FEATURE_COLUMNS, churn_days=churn_days, trend_days=trend_days
    )


def latest_profile_features(
    sales: DataFrame,
    *,
    churn_days: int = DEFAULT_CHURN_DAYS,
    trend_days: int = DEFAULT_TREND_DAYS,
) -> DataFrame:
    """The 21-column feature table of the low-memory path: latest profile,
    no distinct purchase times, and 0 for a mean over no values."""
    return customer_metrics(
        sales,
        SUMMARY_FEATURE_COLUMNS,
        churn_days=churn_days,
        trend_days=trend_days,
        profile="latest",
    )


def churn_labels(sales: DataFrame, churn_days: int = DEFAULT_CHURN_DAYS) -> DataFrame:
    """Recency and the label ``ABANDONO = recency > churn_days``."""
    return customer_metrics(sales, [CARD, RECENCY, LABEL], churn_days=churn_days)


def recent_window_flags(sales: DataFrame, trend_days: int = DEFAULT_TREND_DAYS) -> DataFrame:
    """Each line flagged 1 when strictly inside the last ``trend_days`` days."""
    ref = reference_value(sales)
    return sales.select(
        CARD,
        TS,
        NET,
        recent_flag(F.col(TS), ref, trend_days).cast("int").alias("ES_ULT_90"),
    )


def calendar_parts(sales: DataFrame) -> DataFrame:
    """Month (1-12) and weekday (Monday 0) of each line."""
    return sales.select(
        CARD,
        TS,
        month_of(F.col(TS)).alias("MES"),
        weekday_of(F.col(TS)).alias("DOW"),
    )
