"""The model dataset: numeric inputs with nulls as 0 and one-hot dummies.

Dummy levels are fitted on the feature table: the distinct non-null values of
each categorical input among customers, in binary string order, the first one
dropped. A null or unseen value is all zeros, like the dropped level. The
levels are the only thing brought to the driver, because the dataset's column
list must be known before the plan is built.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnspark.columns import CARD, CATEGORICAL_INPUTS, LABEL, NUMERIC_INPUTS


def dummy_name(variable: str, level: str) -> str:
    return f"{variable}_{level}"


def _stacked(features: DataFrame, variables: Sequence[str]) -> DataFrame:
    return features.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(v).alias("variable"), F.col(v).cast("string").alias("nivel"))
                    for v in variables
                ]
            )
        )
    ).where(F.col("nivel").isNotNull())


def level_table(features: DataFrame, variables: Sequence[str] = CATEGORICAL_INPUTS) -> DataFrame:
    """One row per variable and level: its order, dummy column and customers.

    The first level of each variable is the dropped one, with a null column.
    """
    counts = _stacked(features, variables).groupBy("variable", "nivel").agg(
        F.count(F.lit(1)).alias("clientes")
    )
    orden = F.row_number().over(Window.partitionBy("variable").orderBy("nivel"))
    return counts.select(
        "variable",
        "nivel",
        orden.cast("int").alias("orden"),
        "clientes",
    ).select(
        "variable",
        "nivel",
        "orden",
        F.when(F.col("orden") > 1, F.concat_ws("_", "variable", "nivel")).alias("columna"),
        "clientes",
    )


def fit_levels(
    features: DataFrame, variables: Sequence[str] = CATEGORICAL_INPUTS
) -> dict[str, list[str]]:
    """Sorted levels per categorical input, fitted on the feature table."""
    rows = _stacked(features, variables).distinct().collect()
    levels: dict[str, list[str]] = {v: [] for v in variables}
    for r in rows:
        levels[r["variable"]].append(r["nivel"])
    # Python orders str by code point, which is the binary order of UTF-8.
    return {v: sorted(vals) for v, vals in levels.items()}


def dummy_columns(levels: Mapping[str, Sequence[str]]) -> list[str]:
    return [dummy_name(v, lv) for v, vals in levels.items() for lv in list(vals)[1:]]


def input_columns(levels: Mapping[str, Sequence[str]]) -> list[str]:
    """Model inputs in dataset order: numeric inputs, then dummies."""
    return [*NUMERIC_INPUTS, *dummy_columns(levels)]


def input_expressions(levels: Mapping[str, Sequence[str]]) -> dict[str, Column]:
    """Each model input as an expression over the feature table, in dataset
    order: numeric inputs with nulls as 0, then 0/1 dummies."""
    exprs: dict[str, Column] = {c: F.coalesce(F.col(c), F.lit(0)) for c in NUMERIC_INPUTS}
    for v, vals in levels.items():
        for lv in list(vals)[1:]:
            exprs[dummy_name(v, lv)] = F.col(v).eqNullSafe(F.lit(lv)).cast("int")
    return exprs


def model_dataset(features: DataFrame, levels: Mapping[str, Sequence[str]]) -> DataFrame:
    """Card, the 12 numeric inputs (nulls as 0), the label, then the dummies."""
    exprs = input_expressions(levels)
    numeric = [exprs[c].alias(c) for c in NUMERIC_INPUTS]
    dummies = [exprs[c].alias(c) for c in dummy_columns(levels)]
    return features.select(F.col(CARD), *numeric, F.col(LABEL), *dummies)


def compact_dataset(features: DataFrame, levels: Mapping[str, Sequence[str]]) -> DataFrame:
    """The model dataset with ``indicadoras``, the sorted names of the card's
    dummies that are 1, in place of one column per dummy."""
    names = [
        F.when(F.col(v) != F.lit(vals[0]), F.concat(F.lit(f"{v}_"), F.col(v)))
        for v, vals in levels.items() if vals
    ]
    present = F.array_sort(F.array_compact(F.array(F.lit(None).cast("string"), *names)))
    numeric = [F.coalesce(F.col(c), F.lit(0)).alias(c) for c in NUMERIC_INPUTS]
    return features.select(F.col(CARD), *numeric, F.col(LABEL), present.alias("indicadoras"))
