"""One trusted table of sales lines from deliveries that overlap."""

from __future__ import annotations

import os
import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from churnspark.columns import CARD, REGION, SALES_COLUMNS, SEX
from churnspark.session import job_dir
from churnspark.sinks import write_table
from churnspark.sources.tables import read_table

FILE, LOADED = "ARCHIVO", "FCH_CARGA"
UNIFIED = [CARD, REGION, SEX]
#: Up to so many replaced spellings of a column go to every task, so that lines
#: needn't be shuffled to meet them.
MOST_SENT = 500_000


@F.pandas_udf(StringType())
def _composed(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: None if t is None else unicodedata.normalize("NFC", t))


def same_value(text: F.Column) -> F.Column:
    """Equal for spellings of one value: composed, trimmed and in lower case;
    null if only white space is left. Plain ASCII needs no composing."""
    composed = F.when(F.length(text) == F.octet_length(text), text).otherwise(_composed(text))
    bare = F.lower(F.regexp_replace(composed, r"(?U)^[\s\p{Z}]+|[\s\p{Z}]+$", ""))
    return F.when(bare != "", bare)


def replaced_spellings(lines: DataFrame) -> DataFrame:
    """``columna``, ``escrito`` and ``valor`` for every spelling that isn't the
    most frequent one of its value; ``valor`` is null for blank text."""
    stacked = lines.select(F.inline(F.array(*[F.struct(F.lit(c).alias("columna"), F.col(c).alias("escrito")) for c in UNIFIED])))
    counts = stacked.where("escrito IS NOT NULL").groupBy("columna", "escrito").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "value", same_value(F.col("escrito")))
    best = counts.where("value IS NOT NULL").groupBy("columna", "value").agg(
        F.min(F.struct(-F.col("n"), "escrito"))["escrito"].alias("valor"))
    return counts.join(best, ["columna", "value"], "left").where(~F.col("valor").eqNullSafe(F.col("escrito"))).select(
        "columna", "escrito", "valor")


def counted_lines(lines: DataFrame) -> DataFrame:
    """Equal lines as one, with their counts and earliest load. They are
    shuffled once, by what makes them equal; both counts are taken in place."""
    per_file = lines.repartition(*SALES_COLUMNS).groupBy(*SALES_COLUMNS, FILE).agg(
        F.count(F.lit(1)).alias("n"), F.min(LOADED).alias("t"))
    return per_file.groupBy(*SALES_COLUMNS).agg(
        F.max("n").alias("copias"), F.sum("n").alias("recibidas"), F.min("t").alias("primera_carga"))


def consolidate_sales_lines(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Every sales line once, with how often it counts.

    Spellings of card, region and sex are unified. Equal lines within a file
    are separate sales, but a repeat in another file is a second delivery:
    ``copias`` is the most in any one file, ``recibidas`` counts all, and
    ``primera_carga`` is the earliest load. Also stores the replaced spellings
    and ``pos_lines.parquet``, each line ``copias`` times, which the
    preparation jobs can read from ``output``.
    """
    output = output or job_dir(spark, "consolidate_sales_lines")
    lines = read_table(spark, root, "pos_lines")
    write_table(replaced_spellings(lines), os.path.join(output, "escrituras"))
    replaced = spark.read.parquet(os.path.join(output, "escrituras"))
    counts = dict(replaced.groupBy("columna").count().collect())

    def unified(rows: DataFrame, column: str) -> DataFrame:
        other = replaced.where(F.col("columna") == column).select(
            F.col("escrito").alias(column), F.col("valor").alias("_new"), F.lit(True).alias("_found"))
        if counts.get(column, 0) <= MOST_SENT:
            other = F.broadcast(other)
        return rows.join(other, column, "left").withColumn(
            column, F.when(F.col("_found"), F.col("_new")).otherwise(F.col(column))).drop("_new", "_found")

    trusted = counted_lines(reduce(unified, UNIFIED, lines.select(*SALES_COLUMNS, FILE, LOADED)))
    write_table(trusted, os.path.join(output, "ventas"), compression="zstd")
    stored = spark.read.parquet(os.path.join(output, "ventas"))
    write_table(stored.select(*SALES_COLUMNS, F.explode(F.sequence(F.lit(1), F.col("copias").cast("int"))).alias("_i")).drop("_i"),
                os.path.join(output, "pos_lines.parquet"), compression="zstd")
    return stored


CONSOLIDATE_SALES_LINES_SQL = """
WITH spelled AS (
    SELECT columna, escrito, nullif(lower(regexp_replace(nfc_normalize(escrito), '^[\\s\\pZ]+|[\\s\\pZ]+$', '', 'g')), '') AS k,
        count(*) AS n
    FROM (SELECT 'c' AS columna, COD_NRO_TARJETA AS escrito FROM pos_lines UNION ALL
          SELECT 'r', REGION FROM pos_lines UNION ALL SELECT 's', SEXO FROM pos_lines)
    WHERE escrito IS NOT NULL GROUP BY ALL
),
best AS (
    SELECT columna, escrito, CASE WHEN k IS NOT NULL THEN
        first_value(escrito) OVER (PARTITION BY columna, k ORDER BY n DESC, escrito) END AS valor
    FROM spelled
),
lines AS (
    SELECT p.* REPLACE (c.valor AS COD_NRO_TARJETA, r.valor AS REGION, s.valor AS SEXO)
    FROM pos_lines p
    LEFT JOIN best c ON c.columna = 'c' AND c.escrito = p.COD_NRO_TARJETA
    LEFT JOIN best r ON r.columna = 'r' AND r.escrito = p.REGION
    LEFT JOIN best s ON s.columna = 's' AND s.escrito = p.SEXO
),
files AS (
    SELECT FCH_FECHA, COD_FARMACIA_SAP, REGION, COD_NRO_TARJETA, EDAD, SEXO, CNT_UNIDADES, MNT_VENTA_BRUTA,
        MNT_VENTA_NETA, TICKETS, ARCHIVO, count(*) AS n, min(FCH_CARGA) AS t
    FROM lines GROUP BY ALL
)
SELECT * EXCLUDE (ARCHIVO, n, t), max(n) AS copias, CAST(sum(n) AS BIGINT) AS recibidas, min(t) AS primera_carga
FROM files GROUP BY ALL
"""
