"""Mix sources to target weights by pivotal dependent rounding.

A source is taken at one rate, its target over its size. The whole part of
the rate is a number of copies of every document; the rest is a probability
of one more copy. Documents are paired and move mass, weighed by their size,
from one to the other until one probability is 0 or 1. The last open one of
each cell of documents goes to the next level of a reduction tree, so that a
source ends within one document of its target however it is spread. Large documents are paired
first, which leaves a small one for the end.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnspark.llm.exact_copies import document_key, text_digest
from churnspark.llm.storage import stored, unused_name
from churnspark.llm.words import word_count

CELL_ROWS = 4096


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """Add ``target`` to a table with one row per ``source`` (``source_size``).

    Sources in code point order, null last, get ``weights`` in turn and share
    the total of all sizes by them. A target stops at ``most`` times its
    source's size and the excess goes to the others by weight.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights) + 1
    cap = F.col("source_size") * F.lit(float(most))
    rows = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn))
    everything = Window.partitionBy()
    before = Window.orderBy(cap / F.col("weight"), "source").rowsBetween(Window.unboundedPreceding, -1)
    rest = F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = F.max("level").over(everything)
    return rows.withColumn("level", rest / open_weight).withColumn(
        "target", F.least(cap, F.col("weight") * level)).drop("weight", "level")


def round_in_pairs(sizes: np.ndarray, chances: np.ndarray, rng: np.random.Generator) -> int:
    """Round ``chances`` in place to 0 or 1, but for one, whose position is
    returned (-1: none is open). Expected values and the sum of size times
    chance stay as they are."""
    at = -1
    for j in np.flatnonzero((chances > 0) & (chances < 1)):
        if at < 0:
            at = j
            continue
        a, b, p, q = sizes[at], sizes[j], chances[at], chances[j]
        up, down = min(a * (1 - p), b * q), min(a * p, b * (1 - q))
        move = up if rng.random() * (up + down) < down else -down
        p, q = p + move / a, q - move / b
        chances[at], chances[j] = (float(round(x)) if abs(x - round(x)) < 1e-9 else x for x in (p, q))
        at = next((i for i in (at, j) if 0 < chances[i] < 1), -1)
    return int(at)


def _settle(rows: DataFrame, seed: int, last: bool) -> DataFrame:
    """One level of the tree: rows (``key`` columns kept) with ``extra`` set
    where rounding ended and ``chance`` left where it goes on."""

    def settle(cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.sort_values(["size", "doc_id", "digest", "cell"], ascending=False, kind="stable", ignore_index=True)
        name = f"{seed}|{cell['source'].iloc[0]}|{cell['place'].iloc[0]}|{len(cell)}"
        rng = np.random.default_rng(zlib.crc32(name.encode("utf-8", "replace")))
        sizes, chances = cell["size"].to_numpy(float), cell["chance"].to_numpy(float).copy()
        empty = sizes <= 0
        chances[empty] = 0
        left = round_in_pairs(sizes, chances, rng)
        cell["open"] = False
        if left >= 0 and last:
            chances[left] = float(rng.random() < chances[left])
        elif left >= 0:
            cell.loc[left, "open"] = True
        cell["chance"] = chances
        return cell

    return rows.groupBy("source", "place").applyInPandas(
        settle, "doc_id bigint, digest string, size bigint, source string, cell bigint, place bigint, chance double,"
        " open boolean")


def copies_to_take(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: int = 3,
                   seed: int = 0) -> DataFrame:
    """How often the mix takes each document: ``doc_id``, ``digest`` (of the
    text), ``size`` (words), ``source_size``, ``target``, ``copies``.

    Copies are at most ``most`` and depend on the data and ``seed`` alone. A
    null source is a source of its own. Null and empty texts have size 0 and
    are taken as often as the whole part of their source's rate. Repeated
    rows are mixed as separate documents.
    """
    sized = stored(docs.select("doc_id", text_digest(F.col("text")).alias("digest"), F.col("source").cast("string").alias("source"),
                               word_count(F.col("text")).alias("size")), "sizes")
    sources = stored(source_targets(
        sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n")),
        weights, most), "sources")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    cells = F.ceil(F.col("n") / CELL_ROWS)
    facts = sources.select(
        F.col("source").alias("of"), "source_size", "target", cells.alias("cells"),
        F.floor(rate + 1e-9).alias("whole"), F.greatest(F.lit(0.0), rate - F.floor(rate + 1e-9)).alias("chance"))
    same = F.col("source").eqNullSafe(F.col("of"))
    placed = sized.join(F.broadcast(facts.select("of", "cells", "chance")), same).withColumn(
        "cell", F.pmod(F.xxhash64("doc_id", "size"), F.col("cells")))
    columns = ["doc_id", "digest", "size", "source", "cell", "place", "chance"]
    rounded = stored(_settle(placed.withColumn("place", F.col("cell")).select(*columns), seed, False), "rounded")
    places = (sources.agg(F.max(cells)).first()[0] or 1)
    undecided, decided = rounded.where("open").drop("open"), None
    while True:
        places = -(-places // CELL_ROWS)
        level = stored(_settle(
            undecided.withColumn("place", F.pmod(F.col("place"), F.lit(places))).select(*columns),
            seed, places == 1), "residuals")
        done = level.where(~F.col("open"))
        decided = done if decided is None else decided.union(done)
        if places == 1:
            break
        undecided = level.where("open").drop("open")
    final = decided.select(F.col("source").alias("s"), F.col("cell").alias("c"), F.col("chance").alias("late"))
    late = F.col("open") & F.col("source").eqNullSafe(F.col("s")) & (F.col("cell") == F.col("c"))
    return rounded.join(final, late, "left").join(F.broadcast(facts.drop("chance", "cells")), same).select(
        "doc_id", "digest", "size", "source_size", "target",
        (F.col("whole") + F.when(F.col("open"), F.col("late")).otherwise(F.col("chance"))).cast("int").alias("copies"))


def mixed(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: int = 3, seed: int = 0) -> DataFrame:
    """The documents of the mix, each as many times as it is taken.

    Rows that repeat both id and text are all taken as often as the first of them.
    """
    key, times = unused_name(docs, "row_key"), unused_name(docs, "times")
    takes = copies_to_take(docs, weights, most, seed).groupBy(
        document_key(F.col("doc_id"), F.col("digest")).alias(key)).agg(F.max("copies").alias(times)).where(
        F.col(times) > 0)
    return docs.withColumn(key, document_key(F.col("doc_id"), text_digest(F.col("text")))).join(takes, key).withColumn(
        times, F.explode(F.sequence(F.lit(1), F.col(times)))).select(*docs.columns)
