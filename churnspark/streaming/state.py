"""Versioned tables written by micro-batches.

Each micro-batch writes a complete new version of its tables into
``<state>/v=<batch id>`` and marks it ready last. A replayed batch finds its
version ready and does nothing, so a restart after a failure between the
write and the checkpoint commit never counts a line twice. Readers take the
newest ready version.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

from churnspark.session import _fs, mark_done, path_exists


def sized(reader: DataStreamReader, files: int, size: int | None) -> DataStreamReader:
    """A file stream whose batches take ``files`` files each, or with ``size``
    as many as come to that many bytes. Every batch has a fixed cost, so many
    small files should share one."""
    return reader.option("maxBytesPerTrigger", size) if size else reader.option("maxFilesPerTrigger", files)


def version_path(state: str, batch_id: int) -> str:
    return os.path.join(state, f"v={int(batch_id):012d}")


def version_number(path: str) -> int:
    return int(path.rstrip("/").rsplit("v=", 1)[1])


def is_ready(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, os.path.join(path, "_READY"))


def latest_ready(spark: SparkSession, state: str, before: int | None = None) -> str | None:
    """The newest ready version folder (optionally older than ``before``)."""
    if not path_exists(spark, state):
        return None
    p, fs = _fs(spark, state)
    best = None
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if not name.startswith("v="):
            continue
        bid = int(name[2:])
        if before is not None and bid >= before:
            continue
        path = os.path.join(state, name)
        if is_ready(spark, path) and (best is None or bid > best[0]):
            best = (bid, path)
    return best[1] if best else None


def commit(spark: SparkSession, path: str) -> None:
    mark_done(spark, path)
