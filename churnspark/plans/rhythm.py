"""The job that fits buying rhythms and tells who is still a customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnspark.columns import CARD
from churnspark.operators.rhythm import HABITS, NAMES, buying_habits, chance_active, fit_rhythm
from churnspark.plans.customers import SALES_TABLE
from churnspark.session import job_dir
from churnspark.sinks import write_table
from churnspark.sources.tables import read_sales


def purchase_rhythm_model(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Each card's habits and its chance of still being active.

    The four fitted numbers and the scored cards are stored in ``output``, by
    default a new folder in the shared one, as ``modelo_ritmo`` and
    ``clientes_activos``.
    """
    output = output or job_dir(spark, "rhythm")
    write_table(buying_habits(read_sales(spark, root, SALES_TABLE)), f"{output}/habitos")
    cards = spark.read.parquet(f"{output}/habitos")
    numbers = fit_rhythm(cards)
    write_table(spark.createDataFrame([tuple(numbers[n] for n in NAMES)], ", ".join(f"{n} double" for n in NAMES)),
                f"{output}/modelo_ritmo")
    write_table(cards.select(CARD, *HABITS, chance_active(numbers).alias("p_activo")), f"{output}/clientes_activos")
    return spark.read.parquet(f"{output}/clientes_activos")
