"""Document lengths from flat token files that have no index.

A token file is the documents' token ids one after the other, each document
ended by one separator id. Blocks of a file are searched for separators at
once; where documents run over block ends, a prefix scan over the blocks says
how far into a document each block begins.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

TASK_BYTES = 1 << 27
_BLOCKS = pa.schema([("file", pa.string()), ("block", pa.int64()), ("tokens", pa.int64()),
                     ("stops", pa.list_(pa.int64()))])


def _read(path: str, start: int, size: int) -> bytes:
    """Bytes of a file from ``start``, from any file system that Arrow knows."""
    system, name = FileSystem.from_uri(quote(re.sub(r"^file:/+", "file:///", path), safe=":/@"))
    with system.open_input_file(name) as file:
        return file.read_at(size, start)


def _search(batches: Iterable[pa.RecordBatch], separator: int, dtype: str, block_tokens: int) -> Iterator[pa.RecordBatch]:
    size = block_tokens * np.dtype(dtype).itemsize
    for batch in batches:
        for path, block in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            ids = np.frombuffer(_read(path, block * size, size), dtype=dtype)
            yield pa.RecordBatch.from_arrays([
                pa.array([path]), pa.array([block], pa.int64()), pa.array([len(ids)], pa.int64()),
                pa.array([np.flatnonzero(ids == separator)], pa.list_(pa.int64()))], schema=_BLOCKS)


def stitched(blocks: DataFrame) -> DataFrame:
    """Documents of all files from their blocks: ``file``, ``document`` (number
    in the file, from 0), ``first_token`` and ``n_tokens`` without separator.

    ``blocks`` has ``file``, ``block``, ``tokens`` and ``stops``, the places of
    the separators in the block. Tokens after the last separator are a
    document too.
    """
    order = Window.partitionBy("file").orderBy("block")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    last_stop = F.when(F.size("stops") > 0, F.col("start") + F.element_at("stops", -1) + 1)
    placed = blocks.withColumn("start", F.coalesce(F.sum("tokens").over(earlier), F.lit(0))).withColumns({
        "opened": F.coalesce(F.last(last_stop, ignorenulls=True).over(earlier), F.lit(0)),
        "earlier": F.coalesce(F.sum(F.size("stops")).over(earlier), F.lit(0)),
        "final": F.lead("block").over(order).isNull(),
    })
    end = F.col("start") + F.col("tokens")
    unended = F.col("final") & (F.coalesce(last_stop, F.col("opened")) < end)
    stops = F.when(unended, F.concat("stops", F.array("tokens"))).otherwise(F.col("stops"))
    return placed.select("file", "start", "opened", "earlier", stops.alias("stops")).select(
        "*", F.posexplode("stops").alias("i", "stop")).select(
        "file", (F.col("earlier") + F.col("i")).alias("document"),
        F.when(F.col("i") == 0, F.col("opened")).otherwise(
            F.col("start") + F.get("stops", F.col("i") - 1) + 1).alias("first_token"),
        (F.col("start") + F.col("stop")).alias("stop"),
    ).select("file", "document", "first_token", (F.col("stop") - F.col("first_token")).alias("n_tokens"))


def document_lengths(spark: SparkSession, folder: str, separator: int, dtype: str = "<u2",
                     block_tokens: int = 1 << 20) -> DataFrame:
    """Length and place of every document in the token files of ``folder``.

    ``dtype`` is NumPy's name of how an id is stored. Two separators in a row
    enclose an empty document; an empty file has none; a file that is cut
    inside an id fails the job. Files may have any size: their blocks are
    spread over tasks, each of which reads only its own bytes. Executors open
    the files through Arrow, so these must lie on storage they all reach.
    """
    files = spark.read.format("binaryFile").load(folder).select("path", "length")
    size = block_tokens * np.dtype(dtype).itemsize
    total = files.agg(F.sum("length")).first()[0] or 0
    tasks = max(spark.sparkContext.defaultParallelism, total // TASK_BYTES)
    places = files.where("length > 0").select(
        F.col("path").alias("file"), F.explode(F.sequence(F.lit(0), F.floor((F.col("length") - 1) / size))).alias("block"))
    blocks = places.repartition(int(tasks), "file", "block").mapInArrow(
        lambda batches: _search(batches, separator, dtype, block_tokens),
        "file string, block bigint, tokens bigint, stops array<bigint>")
    return stitched(blocks)
