"""Compress vectors to a few bytes: one codebook entry for each part.

Vectors become integers and are cut into equal parts. Each part's codebook is
refined by rounds of exact nearest-entry assignment. Blocks of vectors keep a
metric tree for every part, built once; a round sends the codebooks to the
blocks and gets back sums and counts, whose size depends on neither the number
of vectors nor that of the blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from churnspark.llm.metric_tree import MetricTree, build_tree, owned_ranges
from churnspark.llm.storage import stored

BLOCK_ROWS = 4096
SALTS = 64
#: Larger components would make squared distances inexact.
MOST = 2**22


@dataclass
class Codebooks:
    """Integer entries by part; ``entries[p]`` has one row for each."""

    entries: list[np.ndarray]

    def sha256(self) -> str:
        """Digest of all components in decimal, by part and entry, comma-joined."""
        numbers = ",".join(str(x) for part in self.entries for x in part.ravel())
        return hashlib.sha256(numbers.encode()).hexdigest()


def whole_vectors(vectors: DataFrame, row_id: Column, vector: Column, label: Column, scale: int) -> DataFrame:
    """``id``, ``x`` (integer components) and ``label`` of the vectors without
    a missing or non-finite component."""
    def unusable(x: Column) -> Column:
        return x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))

    return vectors.select(row_id.alias("id"), vector.cast("array<double>").alias("x"), label.alias("label")).where(
        F.col("x").isNotNull() & ~F.exists("x", unusable)).withColumn("x", F.transform("x", lambda x: F.floor(x * scale)))


def _tree_blocks(rows: DataFrame, parts: int) -> DataFrame:
    """Blocks of vectors with one metric tree for each part."""
    id_type = rows.schema["id"].dataType.simpleString()
    label_type = rows.schema["label"].dataType.simpleString()
    schema = (f"ids array<{id_type}>, labels array<{label_type}>, points binary, trees array<struct<"
              "order_: binary, balls: binary, sums: binary, radii: binary>>")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block(table: pa.Table) -> pa.RecordBatch:
            points = np.array(table["x"].to_pylist(), np.int64)
            if points.ndim != 2 or points.shape[1] % parts or not points.shape[1]:
                raise ValueError(f"vectors need one length that {parts} divides")
            if np.abs(points).max() > MOST:
                raise ValueError(f"scaled components above {MOST} have no exact distances")
            trees = [build_tree(p) for p in np.split(points, parts, axis=1)]
            packed = [{"order_": t.order.tobytes(), "balls": t.balls.tobytes(), "sums": t.sums.tobytes(),
                       "radii": t.radii.tobytes()} for t in trees]
            return pa.RecordBatch.from_pydict(
                {"ids": [table["id"].to_pylist()], "labels": [table["label"].to_pylist()],
                 "points": [points.tobytes()], "trees": [packed]}, schema=arrow)

        waiting, count = [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                piece = batch.slice(at, BLOCK_ROWS)
                waiting.append(piece)
                count += piece.num_rows
                if count >= BLOCK_ROWS:
                    yield block(pa.Table.from_batches(waiting))
                    waiting, count = [], 0
        if count:
            yield block(pa.Table.from_batches(waiting))

    arrow = to_arrow_schema(StructType.fromDDL(schema))
    return rows.mapInArrow(build, schema)


def _blocks(batch: pa.RecordBatch, parts: int):
    """Row number, points and trees of each block of a batch."""
    for i in range(batch.num_rows):
        trees = batch["trees"][i].as_py()
        n = len(batch["ids"][i])
        points = np.frombuffer(batch["points"][i].as_py(), np.int64).reshape(n, -1)
        width = points.shape[1] // parts
        yield i, points, [MetricTree(
            np.frombuffer(t["order_"], np.int64), np.frombuffer(t["balls"], np.int64).reshape(-1, 4),
            np.frombuffer(t["sums"], np.int64).reshape(-1, width), np.frombuffer(t["radii"], float)) for t in trees]


def _refined(blocks: DataFrame, books: Codebooks) -> Codebooks:
    """Every entry replaced by the mean, rounded down, of the parts nearest to
    it; an entry that has none stays."""
    parts, (k, width) = len(books.entries), books.entries[0].shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts, k, width + 1), np.int64)
        for batch in batches:
            for _, points, trees in _blocks(batch, parts):
                for p, tree in enumerate(trees):
                    ordered = points[tree.order, p * width:(p + 1) * width]
                    for b, owners in owned_ranges(tree, ordered, books.entries[p]):
                        first, end = tree.balls[b, :2]
                        if isinstance(owners, int):
                            total[p, owners, :width] += tree.sums[b]
                            total[p, owners, width] += end - first
                        else:
                            np.add.at(total[p, :, :width], owners, ordered[first:end])
                            np.add.at(total[p, :, width], owners, 1)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"at": at, "value": total.ravel()[at]})

    total = np.zeros(parts * k * (width + 1), np.int64)
    sums = blocks.select("ids", "points", "trees").mapInArrow(add_up, "at bigint, value bigint")
    for row in sums.groupBy("at").agg(F.sum("value").alias("value")).collect():
        total[row["at"]] = row["value"]
    total = total.reshape(parts, k, width + 1)
    count = total[:, :, width:]
    return Codebooks([np.where(n > 0, t // np.maximum(n, 1), old)
                      for t, n, old in zip(total[:, :, :width], count, books.entries)])


def _coded(blocks: DataFrame, books: Codebooks) -> DataFrame:
    """``id``, ``label``, ``code`` and ``error`` of every vector."""
    parts, width = len(books.entries), books.entries[0].shape[1]
    ids, labels = (blocks.schema[c].dataType.elementType.simpleString() for c in ("ids", "labels"))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, points, trees in _blocks(batch, parts):
                codes, error = np.zeros((len(points), parts), np.uint8), np.zeros(len(points), np.int64)
                for p, tree in enumerate(trees):
                    mine = points[:, p * width:(p + 1) * width]
                    for b, owners in owned_ranges(tree, mine[tree.order], books.entries[p]):
                        codes[tree.order[slice(*tree.balls[b, :2])], p] = owners
                    error += ((mine - books.entries[p][codes[:, p]]) ** 2).sum(1)
                yield pa.RecordBatch.from_arrays(
                    [batch["ids"][i].values, batch["labels"][i].values, pa.array([c.tobytes().hex() for c in codes]),
                     pa.array(error)], names=["id", "label", "code", "error"])

    return blocks.mapInArrow(assign, f"id {ids}, label {labels}, code string, error bigint")


def vector_codes(vectors: DataFrame, row_id: str = "vec_id", vector: str = "embedding", label: str = "label",
                 parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024) -> tuple[DataFrame, Codebooks]:
    """Codes of all vectors, and the codebooks to decode them with.

    Returns ``id``, ``label``, ``code`` (two hex digits a part) and ``error``
    (squared distance to the decoded vector). Vectors that are null or hold a
    null or non-finite component are left out; repeated rows are coded each.
    A codebook starts as the parts of the first ``entries`` (at most 256)
    vectors by id, or of all if there are fewer; an empty table gives no rows.
    Vectors of different lengths are an error.
    """
    if not 0 < entries <= 256:
        raise ValueError("entries must be 1 to 256")
    rows = whole_vectors(vectors, F.col(row_id), F.col(vector), F.col(label), scale)
    blocks = stored(_tree_blocks(rows, parts), "vector-blocks")
    first = [r["x"] for r in rows.orderBy("id", "x").select("id", "x").limit(entries).collect()]
    books = Codebooks(np.split(np.array(first, np.int64), parts, axis=1) if first else [np.zeros((0, 1), np.int64)] * parts)
    if first:
        for _ in range(rounds):
            books = _refined(blocks, books)
    return _coded(blocks, books), books


def with_label_error(codes: DataFrame) -> DataFrame:
    """Add ``label_error``, the error summed over equal labels (nulls are
    equal). Totals are repeated for each salt, so that a frequent label's rows
    are joined in many tasks."""
    totals = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")).withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salted = codes.withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(SALTS)).cast("int"))
    return salted.join(totals, (F.col("salt") == F.col("part")) & F.col("label").eqNullSafe(F.col("of"))).drop(
        "of", "part", "salt")
