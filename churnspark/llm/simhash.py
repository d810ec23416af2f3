"""Near duplicates by SimHash fingerprints and vantage-point trees.

Fingerprints that differ in few bits are found exactly. Plain vantage-point
trees prune little on 64-bit codes, whose distances crowd around 32, so the
codes are first split by bits that a close pair must share: of ``max_bits +
2`` blocks of bits, two codes within ``max_bits`` agree on at least two. The
codes that agree on a pair of blocks are dealt to shards by their Hamming
distance to a fixed vantage point, near a boundary to both sides, and each
shard is searched through a tree of further vantage points.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnspark.llm.components import smallest_reachable
from churnspark.llm.exact_copies import document_key, text_digest
from churnspark.llm.storage import stored, unused_name

SEED = 42
LEAF = 256


def simhash(text: str | None, words_per_shingle: int = 4) -> int:
    """64-bit SimHash of the word shingles of a whole text, as a signed integer.

    Words are runs without ASCII white space, A-Z in lower case. Every shingle
    counts as often as it occurs. Fewer words than a shingle form one shingle;
    no words give zero.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]).tolist()
    starts, ends = [0, *ends[:-1]], ends[min(words_per_shingle, len(words)) - 1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b - 1], SEED) for a, b in zip(starts, ends)], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), 65536):
        bits = np.unpackbits(hashes[i:i + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def simhash_column(text: Column, words_per_shingle: int = 4) -> Column:
    """``simhash`` of a text column as a bigint."""

    @F.pandas_udf("bigint")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, words_per_shingle) for t in texts], dtype="int64")

    return fingerprint(text)


def _distance(codes: np.ndarray, code: np.uint64) -> np.ndarray:
    return np.bitwise_count(codes ^ code)


class VantageTree:
    """Codes split again and again by their distance to a vantage point."""

    def __init__(self, codes: np.ndarray, members: np.ndarray):
        self.members, self.inner = members, None
        if len(members) > LEAF:
            self.vantage = codes[members[0]]
            distances = _distance(codes[members], self.vantage)
            self.radius = int(np.median(distances))
            near = distances <= self.radius
            if near.all():
                self.radius -= 1
                near = distances <= self.radius
            if near.any() and not near.all():
                self.members = None
                self.inner = VantageTree(codes, members[near])
                self.outer = VantageTree(codes, members[~near])

    def take(self, codes: np.ndarray, code: np.uint64, reach: int) -> list[np.ndarray]:
        """Remove and return the members within ``reach`` of ``code``.

        By the triangle inequality a side can hold such members only if the
        distance to the vantage point is within ``reach`` of that side.
        """
        if self.inner is None:
            if not len(self.members):
                return []
            close = _distance(codes[self.members], code) <= reach
            taken, self.members = self.members[close], self.members[~close]
            return [taken] if len(taken) else []
        away = int(_distance(self.vantage, code))
        found = self.inner.take(codes, code, reach) if away - reach <= self.radius else []
        return found + (self.outer.take(codes, code, reach) if away + reach > self.radius else [])


def spanning_links(codes: np.ndarray, reach: int) -> np.ndarray:
    """Links that connect all codes which chains of close pairs connect.

    A group of n such codes gives n - 1 links, however many pairs are close.
    """
    tree, links, left = VantageTree(codes, np.arange(len(codes))), [], np.ones(len(codes), bool)
    for start in range(len(codes)):
        queue = [start] if left[start] else []
        while queue:
            at = queue.pop()
            for found in tree.take(codes, codes[at], reach):
                left[found] = False
                found = found[found != at]
                links.append(np.stack([np.full(len(found), codes[at]), codes[found]], axis=1))
                queue.extend(found.tolist())
    return np.concatenate(links) if links else np.zeros((0, 2), dtype=codes.dtype)


def _shard_links(shards: np.ndarray, codes: np.ndarray, reach: int) -> np.ndarray:
    """Links within each run of equal ``shards``: short runs are compared
    directly, all at once, and long ones through a tree."""
    starts = np.flatnonzero(np.r_[True, shards[1:] != shards[:-1]])
    sizes = np.diff(np.r_[starts, len(shards)])
    found = [spanning_links(codes[s:s + n], reach) for s, n in zip(starts, sizes) if n > 16]
    short = np.repeat(sizes <= 16, sizes)
    shards, codes = shards[short], codes[short]
    for step in range(1, 16):
        close = (shards[step:] == shards[:-step]) & (np.bitwise_count(codes[step:] ^ codes[:-step]) <= reach)
        found.append(np.stack([codes[:-step][close], codes[step:][close]], axis=1))
    return np.concatenate(found)


def _sorted_shards(batches: Iterable[pa.RecordBatch], reach: int) -> Iterator[pa.RecordBatch]:
    shards, codes = [], []
    def links(s, c):
        pairs = _shard_links(s, c, reach).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])
    for batch in batches:
        if not batch.num_rows:
            continue
        s, c = batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64)
        cut = int(np.searchsorted(s, s[-1]))  # the last shard may go on in the next batch
        if shards and (cut or shards[-1][-1] != s[0]):
            yield links(np.concatenate([*shards, s[:cut]]), np.concatenate([*codes, c[:cut]]))
            shards, codes = [], []
        elif cut:
            yield links(s[:cut], c[:cut])
        shards.append(s[cut:])
        codes.append(c[cut:])
    if shards:
        yield links(np.concatenate(shards), np.concatenate(codes))


def close_links(fingerprints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links ``a``, ``b`` that join all of the distinct ``fingerprint`` values
    connected by chains of pairs with at most ``max_bits`` differing bits."""
    edges = np.linspace(0, 64, max_bits + 3).round().astype(int)
    blocks = [(1 << int(b)) - (1 << int(a)) for a, b in zip(edges, edges[1:])]
    masks = [np.array([x | y], np.uint64).view(np.int64)[0] for x, y in combinations(blocks, 2)]
    code, width = F.col("fingerprint"), 2 * max_bits or 1
    away = F.bit_count(code)  # distance to the vantage point zero
    shell = lambda x: F.floor(x / width)
    dealt = fingerprints.select(
        "fingerprint",
        F.explode(F.array_distinct(F.array(shell(away), shell(away + max_bits)))).alias("shell"),
    ).select(
        F.explode(F.array(*[
            F.xxhash64(F.lit(i), F.col("shell"), code.bitwiseAND(F.lit(int(m)))) for i, m in enumerate(masks)
        ])).alias("shard"), "fingerprint")
    return dealt.repartition("shard").sortWithinPartitions("shard").mapInArrow(
        lambda batches: _sorted_shards(batches, max_bits), "a bigint, b bigint")


def _rooted(codes: DataFrame, max_bits: int) -> DataFrame:
    """Add ``root``, the same for all of the distinct ``fingerprint`` values
    that chains of close ones connect."""
    stars = smallest_reachable(close_links(codes.select("fingerprint"), max_bits))
    return codes.join(stars.withColumnRenamed("a", "fingerprint"), "fingerprint", "left").select(
        *codes.columns, F.coalesce("b", "fingerprint").alias("root"))


def near_groups(docs: DataFrame, words_per_shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Fingerprint of every document and the smallest id that chains of close
    fingerprints lead to: ``doc_id``, ``fingerprint`` (bigint), ``component_id``.

    Null and empty texts have fingerprint zero and are linked like any other.
    Null ids never name a component, unless it has no other ids; repeated
    rows are returned as often as they occur.
    """
    rows = stored(docs.select("doc_id", simhash_column(F.col("text"), words_per_shingle).alias("fingerprint")),
                  "fingerprints")
    codes = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    rooted = _rooted(codes, max_bits)
    named = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    return rows.join(rooted.join(named, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")


def without_near_copies(docs: DataFrame, words_per_shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """One document of each group of near duplicates, with all its columns:
    the one with the smallest id, or if ids repeat or are all null, of these
    the one with the smallest text digest. Rows that share both id and text
    are one document."""
    name = unused_name(docs, "row_key")
    rows = stored(docs.select("doc_id", text_digest(F.col("text")).alias("digest"),
                              simhash_column(F.col("text"), words_per_shingle).alias("fingerprint")), "fingerprints")
    codes = rows.groupBy("fingerprint").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "digest")).alias("least"))
    stay = _rooted(codes, max_bits).groupBy("root").agg(F.min("least").alias("least")).select(
        document_key(F.col("least.doc_id"), F.col("least.digest")).alias(name))
    return docs.withColumn(name, document_key(F.col("doc_id"), text_digest(F.col("text")))).join(
        stay, name, "left_semi").dropDuplicates([name]).select(*docs.columns)
