"""Exact duplicates: which documents have the very same text.

Copies are merged in three steps that all compare digest and whole text:
inside each task before anything is shuffled, then per digest and salt, so
that a text with many copies is spread over tasks, and last over the salts,
where at most one row per salt is left of any text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnspark.llm.storage import unused_name


def text_digest(text: Column) -> Column:
    """SHA-256 of the text in UTF-8 as lowercase hex; null counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def document_key(doc_id: Column, digest: Column) -> Column:
    """One value per id and text, never null, even where ids are null or repeat."""
    return F.concat_ws("/", doc_id.cast("string"), digest)


def copy_groups(docs: DataFrame, salts: int = 16, digest=text_digest) -> DataFrame:
    """For every document, the row that stays of those with the same text.

    Returns ``doc_id``, ``keep_id`` (the largest id with that text),
    ``group_size``, ``kept`` and ``text_sha256``. A null text equals an empty
    one. A null id is below every other, so it stays only in a group without
    ids. Repeated rows count as copies; those that repeat the winning id are
    all marked as kept. ``digest`` groups the texts; should two different
    texts ever share a digest, the job fails instead of merging them.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), digest(F.col("text")).alias("text_sha256"))
    salted = rows.groupBy(
        "text_sha256", F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("salt"), "text"
    ).agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    texts = salted.repartition("text_sha256").groupBy("text_sha256", "text").agg(
        F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    winners = texts.groupBy("text_sha256").agg(
        F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"),
        F.count(F.lit(1)).alias("texts"),
    ).select(
        "text_sha256", "keep_id",
        F.when(F.col("texts") == 1, F.col("group_size")).otherwise(
            F.raise_error(F.lit("different texts share a digest")).cast("bigint")
        ).alias("group_size"),
    )
    return rows.select("doc_id", "text_sha256").join(winners, "text_sha256").select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def without_copies(docs: DataFrame, salts: int = 16) -> DataFrame:
    """The documents that stay, each once, with all their columns.

    Rows that share both id and text are one document, of which one row stays.
    """
    name = unused_name(docs, "row_key")
    # one key that is never null lets the join and the last step share a shuffle
    key = lambda digest: document_key(F.col("doc_id"), digest)
    stay = copy_groups(docs, salts).where("kept").select(key(F.col("text_sha256")).alias(name)).distinct()
    return docs.withColumn(name, key(text_digest(F.col("text")))).join(
        stay, name, "left_semi").dropDuplicates([name]).select(*docs.columns)
