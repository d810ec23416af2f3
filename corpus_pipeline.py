"""From raw documents to training batches, one stored table per stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnspark.llm.exact_copies import without_copies
from churnspark.llm.length_buckets import packed
from churnspark.llm.mixing import mixed
from churnspark.llm.quality import quality_score
from churnspark.llm.queries import quality_model
from churnspark.llm.simhash import without_near_copies
from churnspark.llm.storage import stored


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose quality score is at least one half."""
    model = quality_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(quality_score(F.col("text"), model) >= 0.5)


def one_of_each_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of those with the very same text."""
    return without_copies(docs)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without_near_copies(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources meet their target weights."""
    return mixed(docs)


def batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their training batch."""
    return packed(docs, keep=tuple(docs.columns))


STAGES = [
    ("quality", good_documents),
    ("exact copies", one_of_each_text),
    ("near copies", one_of_near_copies),
    ("source mix", source_mix),
    ("batches", batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
