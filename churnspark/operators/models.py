"""Churn classifiers: boosted trees and class-balanced forests.

Models read a ``features`` vector made straight from the feature table
(numeric inputs with nulls as 0, then dummies), so dummy names that differ
only in case never need to be resolved. A fitted model converts to the
library's node-table layout, which scoring, importances and TreeSHAP share
with stored models.
"""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from churnspark.columns import CARD, LABEL, NUMERIC_INPUTS
from churnspark.operators import trees
from churnspark.operators.boosting import Settings, boosted_trees, entry_arrays, vector_entries

VECTOR = "features"
WEIGHT = "_w"
MODEL_TYPES = ("gbt", "rf")

# Forest settings: 500 trees, unlimited depth (MLlib's cap is 30), sqrt inputs.
RF_DEFAULTS = {
    "numTrees": 500,
    "maxDepth": 30,
    "featureSubsetStrategy": "sqrt",
    "maxBins": 256,
    "bootstrap": True,
}


def settings_of(model: str, overrides: Mapping) -> dict:
    """All settings of a fit, defaults included."""
    return asdict(replace(Settings(), **overrides)) if model == "gbt" else {**RF_DEFAULTS, **overrides}


@dataclass
class BoostedModel:
    """A fitted boosted ensemble: its model inputs and one tuple for each node."""

    inputs: list[str]
    rows: list[tuple]

    def save(self, spark: SparkSession, path: str) -> None:
        self.nodes(spark).coalesce(1).write.mode("overwrite").parquet(os.path.join(path, "nodes"))

    def nodes(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.rows, trees.NODE_DDL)

    def probability(self, vector: Column) -> Column:
        """Churn probability of an input vector."""
        ensemble = trees.packed("gbt", "logit_sum", pd.DataFrame(self.rows, columns=trees.NODE_COLUMNS))
        place = np.full(len(self.inputs), -1)
        place[[self.inputs.index(f) for f in ensemble.features]] = np.arange(len(ensemble.features))

        @F.arrow_udf(DoubleType())
        def score(entries: pa.Array) -> pa.Array:
            sizes, at, value = entry_arrays(entries)
            x = np.zeros((len(sizes), len(ensemble.features)))
            used = place[at] >= 0
            x[np.repeat(np.arange(len(sizes)), sizes)[used], place[at[used]]] = value[used]
            return pa.array(ensemble.probability(x))

        return score(vector_entries(vector))


def assemble(
    df: DataFrame, exprs: Mapping[str, Column], keep: Sequence[str] = (CARD, LABEL)
) -> DataFrame:
    """``keep`` columns, the label as double, and the input vector."""
    vec = array_to_vector(F.array(*[F.coalesce(e.cast("double"), F.lit(0.0)) for e in exprs.values()]))
    return df.select(*keep, F.col(LABEL).cast("double").alias("_label"), vec.alias(VECTOR))


def assemble_features(features: DataFrame, levels: Mapping[str, Sequence[str]]) -> DataFrame:
    """Card, label and input vector of a feature table. Levels are looked up by
    an index and vectors may be sparse, so any number of levels will do."""
    numeric = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in NUMERIC_INPUTS]
    known = {v: list(vals[1:]) for v, vals in levels.items() if len(vals) > 1}
    rows = features.select(CARD, LABEL, F.col(LABEL).cast("double").alias("_label"), *numeric, *known)
    for v, vals in known.items():
        # What is not a level, such as null and the dropped first one, comes last and is left out.
        place = StringIndexerModel.from_labels(vals, inputCol=v, outputCol=f"_{v}_place", handleInvalid="keep")
        rows = place.transform(rows)
    dummies = [f"_{v}_dummies" for v in known]
    if known:
        encoder = OneHotEncoder(inputCols=[f"_{v}_place" for v in known], outputCols=dummies, dropLast=True)
        rows = encoder.fit(rows).transform(rows)
    return VectorAssembler(inputCols=[*NUMERIC_INPUTS, *dummies], outputCol=VECTOR).transform(rows).select(
        CARD, LABEL, "_label", VECTOR)


ROWS_PER_TRAINING_PARTITION = 100_000
MOST_TRAINING_PARTITIONS = 2_000


def training_partitions(rows: int) -> int:
    """Partitions for a training set: one per 100,000 rows begun, and at most
    2,000, since each sends its sums on at every step. They depend on the data
    alone, as row sampling follows partitions and the same seed must give the
    same model on any cluster."""
    return min(MOST_TRAINING_PARTITIONS, max(1, -(-rows // ROWS_PER_TRAINING_PARTITION)))


def stable_layout(df: DataFrame, partitions: int) -> DataFrame:
    """Hash-partition by card and sort within partitions, so a seeded fit
    sees the same rows in the same places whatever the source."""
    return df.repartition(partitions, CARD).sortWithinPartitions(CARD)


def fit(train: DataFrame, inputs: Sequence[str], model: str = "gbt", seed: int = 42, **overrides):
    """Fit the chosen classifier on an assembled training set."""
    settings = settings_of(model, overrides)
    if model == "gbt":
        return BoostedModel(list(inputs), boosted_trees(
            train, VECTOR, "_label", inputs, len(NUMERIC_INPUTS), seed, Settings(**settings)))
    if model == "rf":
        counts = {int(r[0]): int(r[1]) for r in train.groupBy("_label").count().collect()}
        n = sum(counts.values())
        weight = F.create_map(
            *[x for c, k in counts.items() for x in (F.lit(float(c)), F.lit(n / (2.0 * k)))]
        )
        weighted = train.withColumn(WEIGHT, weight[F.col("_label")])
        est = RandomForestClassifier(
            featuresCol=VECTOR, labelCol="_label", weightCol=WEIGHT, seed=seed, **settings
        )
        return est.fit(weighted)
    raise ValueError(f"model must be one of {MODEL_TYPES}, got {model!r}")


def churn_probability(fitted, rows: DataFrame) -> DataFrame:
    """Rows with ``p_abandono``, the fitted model's churn probability."""
    if isinstance(fitted, BoostedModel):
        return rows.withColumn("p_abandono", fitted.probability(F.col(VECTOR)))
    return fitted.transform(rows).withColumn("p_abandono", vector_to_array(F.col("probability"))[1])


def save_fitted(spark: SparkSession, fitted, path: str) -> None:
    if isinstance(fitted, BoostedModel):
        fitted.save(spark, path)
    else:
        fitted.write().overwrite().save(path)


def load_fitted(spark: SparkSession, path: str, inputs: Sequence[str], model: str):
    if model == "gbt":
        rows = spark.read.parquet(os.path.join(path, "nodes")).orderBy("tree", "node").collect()
        return BoostedModel(list(inputs), [tuple(r) for r in rows])
    return RandomForestClassificationModel.load(path)


@F.pandas_udf(DoubleType())
def _strict_threshold(t: pd.Series) -> pd.Series:
    # MLlib sends x <= t to the left child; x < nextafter(t, +inf) is the same set.
    return pd.Series(np.nextafter(t.to_numpy(dtype=np.float64), np.inf))


def node_table(spark: SparkSession, fitted, model_path: str, inputs: Sequence[str]) -> DataFrame:
    """The fitted ensemble in node-table layout; a forest is read from its
    saved form.

    Boosting splits carry the loss reduction as gain and second derivatives as
    cover. Forest leaves carry the churn share of their weighted class counts,
    covers are node weights, and gain is the split's impurity decrease times
    its node weight.
    """
    if isinstance(fitted, BoostedModel):
        return fitted.nodes(spark)
    data = spark.read.parquet(os.path.join(model_path, "data"))
    names = F.array(*[F.lit(c) for c in inputs])
    n = data.select(F.col("treeID").cast("bigint").alias("tree"), "nodeData.*")
    is_split = F.col("leftChild") >= 0
    stats = F.col("impurityStats")
    cover = F.aggregate(stats, F.lit(0.0), lambda a, b: a + b)
    leaf = F.try_divide(F.get(stats, 1), cover)
    return n.select(
        "tree",
        F.col("id").cast("bigint").alias("node"),
        F.when(is_split, F.element_at(names, F.col("split.featureIndex") + 1)).alias("feature"),
        F.when(is_split, _strict_threshold(F.get(F.col("split.leftCategoriesOrThreshold"), 0))).alias(
            "threshold"
        ),
        F.when(is_split, F.col("leftChild").cast("bigint")).alias("yes_node"),
        F.when(is_split, F.col("rightChild").cast("bigint")).alias("no_node"),
        F.when(is_split, F.col("rightChild").cast("bigint")).alias("missing_node"),
        F.when(is_split, F.col("gain") * cover).alias("gain"),
        cover.alias("cover"),
        F.when(~is_split, leaf).alias("leaf_value"),
    )


def feature_importances(spark, fitted, inputs: Sequence[str]) -> DataFrame:
    """MLlib's normalised impurity importances, one row per input."""
    values = fitted.featureImportances.toArray().tolist()
    return spark.createDataFrame(
        list(zip(inputs, [float(v) for v in values])), "feature string, importance double"
    )
