"""Tables that a job writes once because several later steps read them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from churnspark.session import shared_dir


def shared_path(spark, label: str) -> str:
    """A new path for ``label`` in the folder that all executors share."""
    return f"{shared_dir(spark).rstrip('/')}/churnspark-llm/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as a table in the shared folder and read back.

    The work behind ``df`` runs once, and a lost executor costs only the
    tasks that were reading the table.
    """
    path = shared_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
