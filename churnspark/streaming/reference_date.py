"""The reference date kept current by a streaming aggregation.

A global ``max`` of sale time over cleaned lines, held in Spark's state store
under the stream's checkpoint; each micro-batch writes the complete result
under its batch id, so the stored value never decreases and survives stops
and replays.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnspark.columns import CARD, SALES_DDL, TS
from churnspark.streaming import state as st


def run(spark: SparkSession, landing: str, state: str, checkpoint: str,
        files_per_batch: int = 1, bytes_per_batch: int | None = None) -> None:
    lines = st.sized(spark.readStream.schema(SALES_DDL), files_per_batch, bytes_per_batch).parquet(landing)
    ref = lines.where(F.col(TS).isNotNull() & F.col(CARD).isNotNull()).agg(
        F.max(TS).alias("ref")
    )

    def write(df: DataFrame, batch_id: int) -> None:
        target = st.version_path(state, batch_id)
        if st.is_ready(spark, target):
            return
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(target, "ref"))
        st.commit(spark, target)

    query = (
        ref.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current(spark: SparkSession, state: str) -> DataFrame:
    path = st.latest_ready(spark, state)
    if path is None:
        return spark.createDataFrame([], "ref timestamp_ntz")
    return spark.read.parquet(os.path.join(path, "ref")).select(
        F.col("ref").cast("timestamp_ntz").alias("ref")
    )
