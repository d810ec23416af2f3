"""Corpus jobs over the tables of a folder: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnspark.llm.byte_language import fit_language, language
from churnspark.llm.exact_copies import copy_groups
from churnspark.llm.length_buckets import packed
from churnspark.llm.main_text import main_text_column
from churnspark.llm.mixing import copies_to_take
from churnspark.llm.quality import fit_quality, quality_score
from churnspark.llm.simhash import near_groups
from churnspark.llm.storage import stored
from churnspark.llm.vector_codes import vector_codes, with_label_error


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out() -> Column:
    """Whether a ``doc_id`` is kept from training, to evaluate the scores."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def quality_model(docs: DataFrame, labels: DataFrame):
    """Fit on the labelled documents that are not held out for evaluation."""
    return fit_quality(docs.where(~held_out()), labels.where(~held_out()))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labels that are not
    held out."""
    docs = _table(spark, folder, "documents")
    model = quality_model(docs, _table(spark, folder, "labels"))
    score = F.col("score")
    return docs.select(
        "doc_id", held_out().alias("held_out"),
        quality_score(F.col("text"), model).alias("score"),
    ).withColumn("predicted", (score >= 0.5).cast("int"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of those whose
    language is known."""
    docs = _table(spark, folder, "documents")
    aside = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4 == 2
    found = language(F.col("text"), fit_language(docs.where(~aside)))
    return docs.select("doc_id", aside.alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with the same text, and which row of each stays."""
    return copy_groups(_table(spark, folder, "documents"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = near_groups(_table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return copies_to_take(_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def length_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Training batch of every document, by length."""
    return packed(_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return _table(spark, folder, "pages").select("page_id", "url", main_text_column(F.col("html")).alias("text")).withColumn(
        "n_chars", F.length("text").cast("bigint"))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Four-byte code of every embedding, with its error and that of its label."""
    codes, books = vector_codes(_table(spark, folder, "embeddings"))
    return with_label_error(stored(codes, "vector-codes")).select(
        F.col("id").alias("vec_id"), "code", "error", "label_error", F.lit(books.sha256()).alias("codebooks_sha256"))
