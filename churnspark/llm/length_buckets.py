"""Batches of similar length with the least padding.

A histogram of all lengths goes through a dynamic programme that places the
bucket boundaries where the total padding is smallest. Documents of a bucket
are padded to its longest one and fill batches up to a token budget.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnspark.llm.storage import unused_name
from churnspark.llm.words import word_count

BATCHES_PER_CHUNK = 64


def best_boundaries(lengths: Sequence[int], counts: Sequence[int], buckets: int) -> list[int]:
    """Upper ends, ascending, of at most ``buckets`` ranges of ``lengths``
    (ascending) for which rows padded to their range's end take least room."""
    tops, n = np.asarray(lengths, float), np.r_[0, np.cumsum(counts, dtype=float)]
    m = len(tops)
    if not m:
        return []
    best, cuts = n[1:] * tops, []
    for _ in range(min(buckets, m) - 1):
        now, cut = best.copy(), np.full(m, -1)
        for j in range(1, m):  # the last range goes from i + 1 to j
            cost = best[:j] + (n[j + 1] - n[1:j + 1]) * tops[j]
            i = int(cost.argmin())
            if cost[i] < now[j]:
                now[j], cut[j] = cost[i], i
        best = now
        cuts.append(cut)
    ends, j = [], m - 1
    for cut in reversed(cuts):
        if cut[j] >= 0:
            ends.append(j)
            j = int(cut[j])
    return [int(lengths[j]) for j in reversed([*ends, j])]


def packed(docs: DataFrame, buckets: int = 16, token_budget: int = 65_536,
           keep: Sequence[str] = ()) -> DataFrame:
    """Batch of every row: ``doc_id``, ``n_tokens``, ``bucket``,
    ``padded_length``, ``batch``, and before them the columns named in ``keep``.
    A name that is kept already is lengthened by ``_``.

    Tokens are words here. No batch, at padded length, exceeds
    ``token_budget``, except that a longer document is a batch of its own.
    The histogram is exact up to 127 tokens and has 64 steps per doubling
    beyond, so it stays small whatever the data; counts and longest lengths
    in it are exact. Nulls and empty texts have length 0; repeated rows are
    packed as often as they occur, in different batches where their chunk has
    enough; without rows the result is empty. A batch
    that ends a chunk of about ``BATCHES_PER_CHUNK`` batches can be partly
    filled.
    """
    kept = [*keep, *(["doc_id"] if "doc_id" not in keep else [])]
    rows = docs.select(F.struct(*kept).alias("kept"), "doc_id", word_count(F.col("text")).alias("n_tokens"))
    n = F.col("n_tokens")
    step = F.pow(F.lit(2), F.greatest(F.lit(0), F.length(F.bin(n)) - 7)).cast("bigint")
    steps = rows.select(n, (n - n % step).alias("step")).groupBy("step").agg(
        F.max("n_tokens").alias("longest"), F.count(F.lit(1)).alias("rows")).orderBy("step").collect()
    ends = best_boundaries([r["longest"] for r in steps], [r["rows"] for r in steps], buckets)
    if not ends:
        ends = [0]
    fits = [max(1, token_budget // max(end, 1)) for end in ends]
    held = [sum(r["rows"] for r in steps if low < r["longest"] <= end) for low, end in zip([-1, *ends], ends)]
    chunks = [max(1, round(h / (fit * BATCHES_PER_CHUNK))) for h, fit in zip(held, fits)]
    pick = lambda values: F.element_at(F.array(*[F.lit(int(v)) for v in values]), F.col("bucket") + 1)
    bucket = F.coalesce(*[F.when(n <= end, F.lit(i)) for i, end in enumerate(ends)])
    dealt = rows.withColumn("bucket", bucket).withColumn(
        "deal", F.xxhash64("doc_id", "n_tokens", F.lit(1))).withColumn("chunk", F.pmod("deal", pick(chunks)))
    chunk = Window.partitionBy("bucket", "chunk")
    batches = F.ceil(F.count(F.lit(1)).over(chunk) / pick(fits))
    place = F.pmod(F.row_number().over(chunk.orderBy("deal")), batches)  # copies follow each other
    names = {c: unused_name(docs.select(*kept), c) for c in ("n_tokens", "bucket", "padded_length", "batch")}
    return dealt.withColumn("place", place).select(
        "kept.*", n.alias(names["n_tokens"]), F.col("bucket").alias(names["bucket"]), pick(ends).alias(names["padded_length"]),
        F.concat_ws("-", "bucket", "chunk", "place").alias(names["batch"]))
