"""Continuous ingest of raw CSV exports.

Landed export lines (``file_name, line_no, content, received_at``) are read
as a stream of files, each landing file holding whole exports. Every
micro-batch parses its exports (:func:`churnspark.sources.csv_drops.parse_drops`)
and writes the typed lines and the quarantined files under its batch id; the
file source's checkpoint makes each landing file count once, and a replayed
batch rewrites the same folders. The names of a batch's exports are kept too:
an export that lands again is ignored, in the same batch as in a later one.

A batch may take many landing files, or one with many lines. Its lines are
spread over all tasks once and kept until the batch is written, as parsing goes
over them several times.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnspark.session import path_exists
from churnspark.sinks import write_table
from churnspark.sources.csv_drops import parse_drops
from churnspark.streaming import state as st

DROPS_DDL = "file_name string, line_no bigint, content binary, received_at timestamp_ntz"
LINES, QUARANTINE, EXPORTS = "ventas", "cuarentena", "archivos"


def first_landed(batch: DataFrame) -> DataFrame:
    """Each export's lines from the landing file that brought it first."""
    first = batch.groupBy("file_name").agg(F.min("landed").alias("landed"))
    return batch.join(F.broadcast(first), ["file_name", "landed"], "left_semi").drop("landed")


def run(spark: SparkSession, landing: str, output: str, checkpoint: str,
        files_per_batch: int = 1, bytes_per_batch: int | None = None) -> None:
    """Ingest every landing file there is so far, then stop (restartable).
    ``bytes_per_batch`` replaces ``files_per_batch`` where files are many."""
    drops = st.sized(spark.readStream.schema(DROPS_DDL), files_per_batch, bytes_per_batch).parquet(landing).select(
        "*", F.struct("_metadata.file_modification_time", "_metadata.file_path").alias("landed"))

    def ingest(batch: DataFrame, batch_id: int) -> None:
        exports = os.path.join(output, EXPORTS)
        batch = batch.repartition("file_name", "line_no").persist()
        names, lines = batch.select("file_name").distinct(), first_landed(batch)
        if path_exists(spark, exports):
            seen = spark.read.schema("file_name string, batch bigint").parquet(exports)
            lines = lines.join(seen.where(F.col("batch") < batch_id), "file_name", "left_anti")
        write_table(names, os.path.join(exports, f"batch={int(batch_id)}"))
        rows, rejected = parse_drops(lines)
        write_table(rows, os.path.join(output, LINES, f"batch={int(batch_id)}"))
        write_table(rejected, os.path.join(output, QUARANTINE, f"batch={int(batch_id)}"))
        batch.unpersist()

    query = (
        drops.writeStream.foreachBatch(ingest)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def ingested_lines(spark: SparkSession, output: str) -> DataFrame:
    """All typed lines appended so far."""
    return spark.read.parquet(os.path.join(output, LINES)).drop("batch")


def quarantined(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(os.path.join(output, QUARANTINE)).drop("batch")
