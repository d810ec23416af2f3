"""Writers for the stored outputs: tables, CSV exports and the JSON report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, fmt: str = "parquet", compression: str | None = None) -> None:
    """Write (replacing) a stored table as a partitioned folder."""
    writer = df.write.mode("overwrite")
    if compression:
        writer.option("compression", compression)
    if fmt == "csv":
        writer.option("header", True).option("escape", '"').csv(path)
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError(f"unsupported table format {fmt!r}")


def write_small_csv(df: DataFrame, path: str, order_by: Sequence[str] = ()) -> None:
    """Write a small, bounded table (importances, reports) as one CSV part."""
    out = df.coalesce(1)
    if order_by:
        out = out.sortWithinPartitions(*order_by)
    # names may begin or end with blanks, which the writer trims by default
    out.write.mode("overwrite").options(
        header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)


def _class_struct(suffix: str, support: F.Column) -> F.Column:
    return F.struct(
        F.col(f"precision_{suffix}").alias("precision"),
        F.col(f"recall_{suffix}").alias("recall"),
        F.col(f"f1_{suffix}").alias("f1-score"),
        support.cast("double").alias("support"),
    )


def nested_report(flat: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """The metrics report as one nested record per group:
    ``classification_report`` (classes '0' and '1', 'accuracy', 'macro avg',
    'weighted avg'), ``roc_auc`` and ``pr_auc``."""
    total = F.col("support_0") + F.col("support_1")
    report = F.struct(
        _class_struct("0", F.col("support_0")).alias("0"),
        _class_struct("1", F.col("support_1")).alias("1"),
        F.col("accuracy").alias("accuracy"),
        _class_struct("macro", total).alias("macro avg"),
        _class_struct("weighted", total).alias("weighted avg"),
    )
    return flat.select(
        *keys,
        report.alias("classification_report"),
        F.col("roc_auc"),
        F.col("pr_auc"),
    )


def write_metrics_json(flat: DataFrame, path: str, keys: Sequence[str] = ()) -> None:
    """Write the nested metrics report as JSON lines, one record per group;
    metrics without a value are written as null."""
    nested_report(flat, keys).coalesce(1).write.mode("overwrite").option("ignoreNullFields", False).json(path)


def read_metrics_json(spark: SparkSession, path: str, key_types: str = "") -> DataFrame:
    """The flat report columns of a stored metrics report; ``key_types`` are
    its group columns as a schema string."""
    cls = "precision: double, recall: double, `f1-score`: double, support: double"
    names = ["0", "1", "macro avg", "weighted avg"]
    report = ", ".join([f"`{n}`: struct<{cls}>" for n in names] + ["accuracy: double"])
    schema = f"classification_report struct<{report}>, roc_auc double, pr_auc double"
    keys = [k.split()[0] for k in key_types.split(",") if k]
    nested = spark.read.schema(", ".join(filter(None, [key_types, schema]))).json(path)
    return flatten_report(nested, keys)


def flatten_report(nested: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Inverse of :func:`nested_report`: the flat report columns."""
    cr = "classification_report"
    cols = [*keys, F.col(f"{cr}.accuracy").alias("accuracy")]
    for name, suffix in [("0", "0"), ("1", "1")]:
        for field, out in [("precision", "precision"), ("recall", "recall"), ("f1-score", "f1")]:
            cols.append(F.col(cr)[name][field].alias(f"{out}_{suffix}"))
        cols.append(F.col(cr)[name]["support"].cast("bigint").alias(f"support_{suffix}"))
    for name, suffix in [("macro avg", "macro"), ("weighted avg", "weighted")]:
        for field, out in [("precision", "precision"), ("recall", "recall"), ("f1-score", "f1")]:
            cols.append(F.col(cr)[name][field].alias(f"{out}_{suffix}"))
    cols += [F.col("roc_auc"), F.col("pr_auc")]
    return nested.select(*cols)
