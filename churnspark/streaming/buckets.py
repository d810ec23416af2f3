"""Keyed tables that grow by small deltas, in hash buckets of the key.

Each version writes only the rows that are new in it, split by bucket. A
bucket that has gathered many such deltas is merged by the next version that
touches it; all others stay as they are. A version's index lists the folders
that hold each bucket's rows, and the version counts once it is marked ready:
a failed or repeated write changes nothing. Readers merge a bucket's deltas.

::

    <state>/v=<version>/<table>/bucket=<n>   rows new or merged in the version
    <state>/v=<version>/index                one JSON line
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from churnspark.session import _fs
from churnspark.streaming import state as st

BUCKET = "bucket"
Tables = dict[str, DataFrame]


@dataclass
class Index:
    """What a version knows: the number of buckets, for each table and bucket
    the versions that hold its rows, and facts that the writer keeps."""

    buckets: int
    held_by: dict[str, dict[int, list[int]]] = field(default_factory=dict)
    facts: dict = field(default_factory=dict)

    def folders(self, state: str, table: str, buckets: Iterable[int] | None = None) -> list[str]:
        held_by = self.held_by.get(table, {})
        return [os.path.join(st.version_path(state, version), table, f"{BUCKET}={b}")
                for b in (held_by if buckets is None else buckets) for version in held_by.get(b, [])]

    def deltas(self, bucket: int) -> int:
        return max((len(held_by.get(bucket, [])) for held_by in self.held_by.values()), default=0)


def read_index(spark: SparkSession, state: str, before: int | None = None) -> Index | None:
    """The newest version's index, or None if nothing has been written."""
    path = st.latest_ready(spark, state, before)
    if path is None:
        return None
    found = json.loads(spark.read.text(os.path.join(path, "index")).first()[0])
    held_by = {table: {int(b): v for b, v in buckets.items()} for table, buckets in found["held_by"].items()}
    return Index(found["buckets"], held_by, found["facts"])


def read_rows(spark: SparkSession, state: str, index: Index | None, table: str, schema: StructType,
              buckets: Iterable[int] | None = None) -> DataFrame:
    """All rows of a table, or of some buckets, as written."""
    folders = index.folders(state, table, buckets) if index else []
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def _filled_buckets(spark: SparkSession, path: str) -> set[int]:
    folder, fs = _fs(spark, path)
    names = [status.getPath().getName() for status in fs.listStatus(folder)]
    return {int(name.split("=")[1]) for name in names if name.startswith(f"{BUCKET}=")}


def write_version(spark: SparkSession, state: str, version: int, new: Tables, key: str, merge: Callable[[Tables], Tables],
                  facts: dict | None = None, buckets: int = 32, most_deltas: int = 8) -> None:
    """Add ``new`` rows of one or more tables as a version.

    ``merge`` turns all rows of some buckets into fewer ones that mean the
    same. ``buckets`` only counts for the first version; choose it so that one
    bucket is the work of one task. A version that is ready already stays.
    """
    path = st.version_path(state, version)
    if st.is_ready(spark, path):
        return
    index = read_index(spark, state, version) or Index(buckets)
    bucket = F.pmod(F.xxhash64(key), F.lit(index.buckets)).cast("int")
    full = [b for b in range(index.buckets) if index.deltas(b) >= most_deltas]
    if full:
        touched = {r[0] for rows in new.values() for r in rows.select(bucket).distinct().collect()}
        full = [b for b in full if b in touched]
    rows = new
    if full:
        old = {name: read_rows(spark, state, index, name, part.schema, full) for name, part in new.items()}
        merged = merge({name: part.where(bucket.isin(full)).unionByName(old[name]) for name, part in new.items()})
        rows = {name: part.where(~bucket.isin(full)).unionByName(merged[name]) for name, part in new.items()}
    held_by = {}
    for name, part in rows.items():
        part.withColumn(BUCKET, bucket).repartition(index.buckets, BUCKET).write.mode("overwrite").partitionBy(
            BUCKET).parquet(os.path.join(path, name))
        kept = {b: versions for b, versions in index.held_by.get(name, {}).items() if b not in full}
        held_by[name] = kept | {b: [*kept.get(b, []), version] for b in _filled_buckets(spark, os.path.join(path, name))}
    line = json.dumps({"buckets": index.buckets, "held_by": held_by, "facts": facts or {}})
    spark.createDataFrame([(line,)], "line string").coalesce(1).write.mode("overwrite").text(os.path.join(path, "index"))
    st.commit(spark, path)


class Sweeper:
    """Removes the folders of versions written in this run once two later
    versions do without them; a reader of the version before keeps its files.
    Folders of earlier runs stay."""

    def __init__(self, spark: SparkSession, state: str) -> None:
        self.spark, self.state = spark, state
        self.made: set[str] = set()
        self.before: set[str] = set()

    def written(self, version: int) -> None:
        index = read_index(self.spark, self.state, version + 1)
        listed = {folder for table in index.held_by for folder in index.folders(self.state, table)}
        own = st.version_path(self.state, version) + "/"
        self.made |= {folder for folder in listed if folder.startswith(own)}
        for folder in self.made - listed - self.before:
            path, fs = _fs(self.spark, folder)
            fs.delete(path, True)
            self.made.discard(folder)
        self.before = listed
