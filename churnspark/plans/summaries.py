"""Per-file customer summaries and their merge, over ``pos_lines``.

``batch_summaries`` summarises each landing file (``ARCHIVO``) on its own;
``merge_summaries`` combines those partial summaries into one per card,
which equals summarising all sales at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnspark.columns import CARD, SALES_COLUMNS, TS
from churnspark.operators import summaries as sm
from churnspark.session import job_dir
from churnspark.sources.tables import read_table
from churnspark.streaming import buckets as bk
from churnspark.streaming import state as st

FILE = "ARCHIVO"


def _sales_with_file(spark: SparkSession, root: str) -> DataFrame:
    lines = read_table(spark, root, "pos_lines")
    return lines.select(FILE, *SALES_COLUMNS).where(
        F.col(TS).isNotNull() & F.col(CARD).isNotNull()
    )


def file_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Internal summaries per landing file and card (with value times)."""
    return sm.summarize(_sales_with_file(spark, root), [FILE, CARD])


def batch_summaries(spark: SparkSession, root: str) -> DataFrame:
    return sm.public(file_summaries(spark, root), [FILE, CARD])


def upsert_summaries(spark: SparkSession, merged: DataFrame, table: str, buckets: int = 32) -> DataFrame:
    """Store summaries by card: a card's new summary replaces its stored one,
    other cards stay. Only buckets of the new cards are written, and a failed
    run leaves the table as it was."""
    latest = st.latest_ready(spark, table)
    version = 0 if latest is None else st.version_number(latest) + 1
    order, name = "_version", "summaries"

    def newest(tables: bk.Tables) -> bk.Tables:
        rows = tables[name]
        return {name: rows.groupBy(CARD).agg(F.max_by(F.struct(*rows.columns), order).alias("row")).select("row.*")}

    new = merged.withColumn(order, F.lit(version).cast("bigint"))
    bk.write_version(spark, table, version, {name: new}, CARD, newest, buckets=buckets)
    index = bk.read_index(spark, table)
    rows = {name: bk.read_rows(spark, table, index, name, new.schema)}
    once = all(len(versions) == 1 for versions in index.held_by[name].values())
    return (rows if once else newest(rows))[name].drop(order)


def merge_summaries(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """The files' summaries merged into one per card and upserted into
    ``table``, a new one by default; returns the stored table."""
    merged = sm.public(sm.merge(file_summaries(spark, root).drop(FILE)))
    return upsert_summaries(spark, merged, table or job_dir(spark, "resumenes_clientes"))


_SUMMARY_SELECT = """
    min(FCH_FECHA) AS FECHA_PRIMERA_COMPRA,
    max(FCH_FECHA) AS FECHA_ULTIMA_COMPRA,
    coalesce(sum(CNT_UNIDADES), 0) AS TOTAL_UNIDADES,
    coalesce(sum(TICKETS), 0) AS TOTAL_TICKETS,
    coalesce(CAST(sum(MNT_VENTA_BRUTA) AS DOUBLE), 0) AS MNT_BRUTO_TOT,
    coalesce(CAST(sum(MNT_VENTA_NETA) AS DOUBLE), 0) AS MNT_NETO_TOT,
    count(MNT_VENTA_BRUTA) AS N_BRUTO,
    count(MNT_VENTA_NETA) AS N_NETO,
    coalesce(list_sort(list_distinct(list(COD_FARMACIA_SAP)
        FILTER (WHERE COD_FARMACIA_SAP IS NOT NULL))), []) AS FARMACIAS,
    first(REGION ORDER BY FCH_FECHA DESC, REGION DESC) FILTER (WHERE REGION IS NOT NULL)
        AS REGION,
    first(EDAD ORDER BY FCH_FECHA DESC, EDAD DESC) FILTER (WHERE EDAD IS NOT NULL) AS EDAD,
    first(SEXO ORDER BY FCH_FECHA DESC, SEXO DESC) FILTER (WHERE SEXO IS NOT NULL) AS SEXO
"""
_SUMMARY_SOURCE = """
FROM pos_lines WHERE FCH_FECHA IS NOT NULL AND COD_NRO_TARJETA IS NOT NULL
"""
BATCH_SUMMARIES_SQL = (
    "SELECT ARCHIVO, COD_NRO_TARJETA," + _SUMMARY_SELECT + _SUMMARY_SOURCE
    + "GROUP BY ARCHIVO, COD_NRO_TARJETA"
)
MERGE_SUMMARIES_SQL = (
    "SELECT COD_NRO_TARJETA," + _SUMMARY_SELECT + _SUMMARY_SOURCE + "GROUP BY COD_NRO_TARJETA"
)
