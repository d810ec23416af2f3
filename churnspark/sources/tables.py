"""Reading Parquet tables and binding the sales-line schema by name."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnspark.columns import CARD, SALES_COLUMNS, SALES_TYPES, TS


class MissingColumnsError(ValueError):
    """Raised when a sales table lacks one of the required columns."""

    def __init__(self, missing: list[str]):
        self.missing = list(missing)
        super().__init__("missing required sales columns: " + ", ".join(self.missing))


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` stored as ``<root>/<name>.parquet``."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table of a folder of tables."""
    return spark.read.parquet(table_path(root, name))


def normalise_name(name: str) -> str:
    """Header normalisation: trimmed of blanks and upper-cased."""
    return name.strip().upper()


def bind_sales_columns(df: DataFrame) -> DataFrame:
    """Select the ten sales columns by normalised name and cast them.

    Extra columns are ignored, column order does not matter, and a missing
    column raises :class:`MissingColumnsError` naming it. Values that are
    already of the right type pass through unchanged.
    """
    by_name: dict[str, str] = {}
    for c in df.columns:
        by_name.setdefault(normalise_name(c), c)
    missing = [c for c in SALES_COLUMNS if c not in by_name]
    if missing:
        raise MissingColumnsError(missing)
    return df.select(
        *[F.col(f"`{by_name[c]}`").cast(SALES_TYPES[c]).alias(c) for c in SALES_COLUMNS]
    )


def clean_sales(sales: DataFrame) -> DataFrame:
    """Keep the lines a churn job may use: both sale time and card present.

    Nothing else is filtered: repeated lines, returns and odd spellings stay.
    """
    return sales.where(F.col(TS).isNotNull() & F.col(CARD).isNotNull())


def read_sales(spark: SparkSession, root: str, name: str = "pos_lines") -> DataFrame:
    """Typed, cleaned sales lines of table ``name`` under ``root``."""
    return clean_sales(bind_sales_columns(read_table(spark, root, name)))
