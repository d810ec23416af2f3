"""Incremental customer summaries kept current as sales files land.

Sales files are read as a stream. Every micro-batch adds a delta of its own
lines to two tables in hash buckets of the card (see
:mod:`churnspark.streaming.buckets`):

* ``summary``: per-card summaries (see :mod:`churnspark.operators.summaries`),
  plus ``_net_old``, net spend known to fall before the 90-day window;
* ``recent``: net spend per card and sale time inside the window.

Summaries merge to the same result in any order, so a batch costs what its own
lines cost; only buckets with many deltas are merged, by a batch that touches
them. The reference date so far, the latest sale time seen, never decreases.
So spend that is outside the window when it lands counts in ``_net_old`` at once,
and when a bucket is merged, spend that has fallen out of the window moves there
from ``recent`` for good. Finalising the tables therefore gives
exactly the batch features over all lines, whatever the batch sizes or arrival
order. Progress lives in the stream's checkpoint and versions are written per
batch id, so a stop, restart or replayed batch never double counts.
"""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnspark.columns import CARD, DEFAULT_CHURN_DAYS, DEFAULT_TREND_DAYS, FEATURES_TABLE, NET, SALES_DDL, TS
from churnspark.operators import summaries as sm
from churnspark.operators.features import recent_flag
from churnspark.sinks import write_table
from churnspark.sources.tables import bind_sales_columns, clean_sales
from churnspark.streaming import buckets as bk
from churnspark.streaming import state as st

SUMMARY, RECENT, REF = "summary", "recent", "ref"
MONEY = "decimal(38,4)"


def _inside(ref: datetime | None, trend_days: int) -> Column:
    """Whether a sale is in the window that ends at the reference date so far."""
    return recent_flag(F.col(TS), F.lit(ref).cast("timestamp_ntz"), trend_days) if ref else F.lit(True)


def _delta(sales: DataFrame, ref: datetime | None, trend_days: int) -> bk.Tables:
    """Both tables over some cleaned sales lines."""
    inside = _inside(ref, trend_days)
    old = F.coalesce(F.sum(F.when(~inside, F.col(NET))), F.lit(0)).cast(MONEY).alias("_net_old")
    return {SUMMARY: sm.summarize(sales, more=[old]),
            RECENT: sales.where(inside).groupBy(CARD, TS).agg(F.sum(NET).cast(MONEY).alias("_net"))}


def _merged(tables: bk.Tables, ref: datetime | None, trend_days: int) -> bk.Tables:
    """One summary per card, and recent spend inside the window only."""
    inside = _inside(ref, trend_days)
    recent = tables[RECENT].groupBy(CARD, TS).agg(F.sum("_net").cast(MONEY).alias("_net"))
    old = tables[SUMMARY].select(CARD, "_net_old").unionByName(
        recent.where(~inside).select(CARD, F.col("_net").alias("_net_old"))).groupBy(CARD).agg(
        F.sum("_net_old").cast(MONEY).alias("_net_old"))
    return {SUMMARY: sm.merge(tables[SUMMARY].drop("_net_old")).join(old, CARD, "left"), RECENT: recent.where(inside)}


def _reference(index: bk.Index | None) -> datetime | None:
    known = index.facts.get(REF) if index else None
    return datetime.fromisoformat(known) if known else None


def apply_batch(spark: SparkSession, batch: DataFrame, batch_id: int, state: str,
                trend_days: int = DEFAULT_TREND_DAYS, buckets: int = 32) -> None:
    """Add one micro-batch of sales lines to the stored state."""
    if st.is_ready(spark, st.version_path(state, batch_id)):
        return
    sales = clean_sales(bind_sales_columns(batch))
    refs = [r for r in (_reference(bk.read_index(spark, state, batch_id)), sales.agg(F.max(TS)).first()[0]) if r]
    ref = max(refs, default=None)
    bk.write_version(spark, state, batch_id, _delta(sales, ref, trend_days), CARD, lambda tables: _merged(tables, ref, trend_days),
                     {REF: ref.isoformat() if ref else None}, buckets)


def run(spark: SparkSession, landing: str, state: str, checkpoint: str,
        files_per_batch: int = 1, trend_days: int = DEFAULT_TREND_DAYS, buckets: int = 32,
        bytes_per_batch: int | None = None) -> None:
    """Process every sales file landed so far, then stop (restartable).
    ``bytes_per_batch`` replaces ``files_per_batch`` where files are many.
    ``buckets`` is fixed by the first batch; a bucket should suit one task."""
    sweeper = bk.Sweeper(spark, state)

    def add(batch: DataFrame, batch_id: int) -> None:
        apply_batch(spark, batch, batch_id, state, trend_days, buckets)
        sweeper.written(batch_id)

    stream = st.sized(spark.readStream.schema(SALES_DDL), files_per_batch, bytes_per_batch).parquet(landing)
    query = (
        stream.writeStream.foreachBatch(add)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _current(spark: SparkSession, state: str, trend_days: int = DEFAULT_TREND_DAYS) -> tuple[bk.Tables, datetime | None]:
    """Both tables merged over all buckets, and the reference date."""
    index = bk.read_index(spark, state)
    if index is None:
        raise ValueError(f"no summary has been written under {state}")
    ref = _reference(index)
    empty = _delta(spark.createDataFrame([], SALES_DDL), ref, trend_days)
    rows = {name: bk.read_rows(spark, state, index, name, part.schema) for name, part in empty.items()}
    return _merged(rows, ref, trend_days), ref


def current_summaries(spark: SparkSession, state: str) -> DataFrame:
    """The published per-card summaries over all lines so far."""
    return sm.public(_current(spark, state)[0][SUMMARY])


def current_reference_date(spark: SparkSession, state: str) -> DataFrame:
    return spark.createDataFrame([(_current(spark, state)[1],)], "ref timestamp_ntz")


def current_features(spark: SparkSession, state: str, churn_days: int = DEFAULT_CHURN_DAYS) -> DataFrame:
    """The 21-column latest-profile features, finalised at the current ref."""
    tables, ref = _current(spark, state)
    recent = tables[RECENT].groupBy(CARD).agg(F.sum("_net").alias("_recent"))
    return sm.finalize(tables[SUMMARY].withColumnRenamed("_net_old", "_earlier"), recent, F.lit(ref).cast("timestamp_ntz"), churn_days)


def store_features(spark: SparkSession, state: str, output: str,
                   churn_days: int = DEFAULT_CHURN_DAYS) -> DataFrame:
    """Write :func:`current_features` as the feature table and return it."""
    path = os.path.join(output, FEATURES_TABLE)
    write_table(current_features(spark, state, churn_days), path)
    return spark.read.parquet(path)
