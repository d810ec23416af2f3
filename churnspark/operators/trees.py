"""Tree ensembles as node tables, and scoring rows with them on Spark.

A node table has one row per node: ``tree``, ``node`` (0 is the root),
``feature`` (null at a leaf), ``threshold`` (a row goes to ``yes_node`` when
``value < threshold``, else ``no_node``; a missing value goes to
``missing_node``), ``gain``, ``cover`` and ``leaf_value``. Two ways of
combining trees are supported: ``"logit_sum"`` (boosting: the churn
probability is the logistic of the summed leaf values) and ``"mean"``
(forest: the mean leaf value).

A node is a split when it has a feature, a threshold and both children, and
these exist; any other node is a leaf, whose null value counts as 0. Where a
split has no node for missing values, they go to ``no_node``.

Trees are collected in groups of a bounded number of nodes, packed into flat
NumPy arrays and broadcast. Rows are routed through all trees of a group at
once inside ``mapInArrow``, one Arrow batch at a time. Both scores and SHAP
values are sums over trees, so a model of any size is applied group by group.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NODE_COLUMNS = [
    "tree", "node", "feature", "threshold", "yes_node", "no_node",
    "missing_node", "gain", "cover", "leaf_value",
]
NODE_DDL = (
    "tree bigint, node bigint, feature string, threshold double, yes_node bigint, "
    "no_node bigint, missing_node bigint, gain double, cover double, leaf_value double"
)
COMBINE = ("logit_sum", "mean")

# How the stored model names combine their trees.
STORED_MODEL_KINDS = {"xgb": "logit_sum", "rf": "mean", "gbt": "logit_sum"}

MAX_NODES = 5_000_000


@dataclass
class Ensemble:
    """One tree ensemble packed as flat arrays over all of its nodes."""

    name: str
    combine: str
    features: list[str]
    roots: np.ndarray
    feat: np.ndarray
    thr: np.ndarray
    yes: np.ndarray
    no: np.ndarray
    miss: np.ndarray
    value: np.ndarray
    cover: np.ndarray
    tree_of: np.ndarray
    depth: int
    _leaf_groups: list | None = field(default=None, repr=False)

    @property
    def n_trees(self) -> int:
        return int(self.roots.shape[0])

    def leaves(self, X: np.ndarray) -> np.ndarray:
        """Global leaf index reached in every tree, shape (rows, trees).

        ``X`` holds the ensemble's features in ``self.features`` order, with
        NaN for a missing value.
        """
        n = X.shape[0]
        idx = np.repeat(self.roots[None, :], n, axis=0)
        rows = np.arange(n)[:, None]
        for _ in range(self.depth + 1):
            f = self.feat[idx]
            internal = f >= 0
            if not internal.any():
                break
            v = X[rows, np.where(internal, f, 0)]
            nxt = np.where(v < self.thr[idx], self.yes[idx], self.no[idx])
            nxt = np.where(np.isnan(v), self.miss[idx], nxt)
            idx = np.where(internal, nxt, idx)
        return idx

    def raw(self, X: np.ndarray) -> np.ndarray:
        """Raw output: summed leaf values (boosting) or mean leaf value."""
        vals = self.value[self.leaves(X)]
        return vals.sum(axis=1) if self.combine == "logit_sum" else vals.mean(axis=1)

    def probability(self, X: np.ndarray) -> np.ndarray:
        r = self.raw(X)
        return 1.0 / (1.0 + np.exp(-r)) if self.combine == "logit_sum" else r


def packed(name: str, combine: str, nodes) -> Ensemble:
    """Build an :class:`Ensemble` from a pandas node table of one model."""
    nodes = nodes.sort_values(["tree", "node"]).reset_index(drop=True)
    pos = {(int(t), int(n)): i for i, (t, n) in enumerate(zip(nodes["tree"], nodes["node"]))}
    n = len(nodes)

    def child(col: str) -> np.ndarray:
        out = np.full(n, -1, dtype=np.int64)
        for i, (t, c) in enumerate(zip(nodes["tree"], nodes[col])):
            if c is not None and c == c:
                out[i] = pos.get((int(t), int(c)), -1)
        return out

    yes, no, miss = child("yes_node"), child("no_node"), child("missing_node")
    thr = nodes["threshold"].astype(float).to_numpy()
    has_feature = nodes["feature"].notna().to_numpy()
    split = has_feature & ~np.isnan(thr) & (yes >= 0) & (no >= 0)
    miss = np.where(miss >= 0, miss, no)
    features = sorted({f for f, ok in zip(nodes["feature"], split) if ok})
    fidx = {f: i for i, f in enumerate(features)}
    feat = np.array(
        [fidx[f] if ok else -1 for f, ok in zip(nodes["feature"], split)], dtype=np.int64
    )
    self_idx = np.arange(n, dtype=np.int64)
    trees = sorted({int(t) for t in nodes["tree"]})
    roots = np.array([pos[(t, 0)] for t in trees], dtype=np.int64)
    tree_pos = {t: i for i, t in enumerate(trees)}
    ens = Ensemble(
        name=name,
        combine=combine,
        features=features,
        roots=roots,
        feat=feat,
        thr=np.where(split, thr, 0.0),
        yes=np.where(split, yes, self_idx),
        no=np.where(split, no, self_idx),
        miss=np.where(split, miss, self_idx),
        value=nodes["leaf_value"].astype(float).fillna(0.0).to_numpy(),
        cover=nodes["cover"].astype(float).fillna(0.0).to_numpy(),
        tree_of=np.array([tree_pos[int(t)] for t in nodes["tree"]], dtype=np.int64),
        depth=0,
    )
    ens.depth = _max_depth(ens)
    return ens


def _max_depth(ens: Ensemble) -> int:
    """Longest root-to-leaf path; a malformed cycle cannot loop forever."""
    frontier = [int(r) for r in ens.roots]
    depth = 0
    for _ in range(len(ens.feat)):
        nxt = [
            c
            for i in frontier
            if ens.feat[i] >= 0
            for c in {int(ens.yes[i]), int(ens.no[i]), int(ens.miss[i])}
        ]
        if not nxt:
            return depth
        frontier = nxt
        depth += 1
    raise ValueError(f"tree structure of model {ens.name!r} has a cycle")


def tree_groups(nodes: DataFrame, model_col: str = "model", most_nodes: int = MAX_NODES) -> list[DataFrame]:
    """The node table cut into ones of at most ``most_nodes`` rows, or of one
    tree if that has more. Only a count per tree is brought to the driver."""
    groups: list[dict[str, list[int]]] = []
    room = 0
    for model, tree, n in sorted(nodes.groupBy(model_col, "tree").count().collect()):
        if not groups or n > room:
            groups.append({})
            room = most_nodes
        room -= n
        groups[-1].setdefault(model, [tree, tree])[1] = tree

    def among(group: dict[str, list[int]]) -> Column:
        return reduce(or_, [(F.col(model_col) == m) & F.col("tree").between(*ends) for m, ends in group.items()])

    return [nodes.where(among(group)) for group in groups]


def collect_ensembles(
    nodes: DataFrame,
    kinds: Mapping[str, str] = STORED_MODEL_KINDS,
    model_col: str = "model",
) -> dict[str, Ensemble]:
    """Collect one of the :func:`tree_groups` of a node table."""
    pdf = nodes.select(model_col, *NODE_COLUMNS).dropDuplicates(
        [model_col, "tree", "node"]
    ).toPandas()
    out = {}
    for name, part in pdf.groupby(model_col):
        combine = kinds.get(str(name))
        if combine not in COMBINE:
            raise ValueError(f"unknown way to combine the trees of model {name!r}")
        out[str(name)] = packed(str(name), combine, part.drop(columns=[model_col]))
    return out


def feature_union(ensembles: Mapping[str, Ensemble]) -> list[str]:
    return sorted({f for e in ensembles.values() for f in e.features})


def feature_matrix(batch: pa.RecordBatch, width: int) -> np.ndarray:
    """The ``_x0 .. _x{width-1}`` double columns of a batch as a matrix."""
    cols = [
        batch.column(f"_x{i}").to_numpy(zero_copy_only=False).astype(np.float64)
        for i in range(width)
    ]
    if not cols:
        return np.zeros((batch.num_rows, 0))
    return np.column_stack(cols)


def model_inputs(
    dataset_exprs: Mapping[str, Column], features: Sequence[str]
) -> list[Column]:
    """Columns ``_x<i>`` for each model feature; a feature the dataset lacks
    counts as 0."""
    return [
        (dataset_exprs[f] if f in dataset_exprs else F.lit(0.0)).cast("double").alias(f"_x{i}")
        for i, f in enumerate(features)
    ]


def spread(rows: DataFrame) -> DataFrame:
    """Round-robin rows over at least two tasks per core before Python-heavy
    per-row work, so a small, coalesced table still uses every core."""
    sc = rows.sparkSession.sparkContext
    want = 2 * sc.defaultParallelism
    return rows if rows.rdd.getNumPartitions() >= want else rows.repartition(want)


def leaf_sums(rows: DataFrame, ensembles: Mapping[str, Ensemble], union: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Summed leaf values of every row under every ensemble.

    ``rows`` holds the ``keep`` columns and ``_x<i>`` inputs in the order of
    ``union``. One output row per input row and model: ``keep..., model, total``.
    """
    bc = rows.sparkSession.sparkContext.broadcast(dict(ensembles))
    keep, union = list(keep), list(union)
    in_schema = rows.select(*keep).schema
    out_schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in in_schema)}, model string, total double"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows == 0:
                continue
            X = feature_matrix(batch, len(union))
            for name, ens in bc.value.items():
                total = ens.value[ens.leaves(X[:, [union.index(f) for f in ens.features]])].sum(axis=1)
                arrays = [batch.column(k) for k in keep]
                arrays += [pa.array([name] * batch.num_rows, pa.string()), pa.array(total, pa.float64())]
                yield pa.RecordBatch.from_arrays(arrays, names=[*keep, "model", "total"])

    return spread(rows).mapInArrow(run, out_schema)


def probabilities(sums: DataFrame, tree_counts: Mapping[str, int], kinds: Mapping[str, str]) -> DataFrame:
    """``p_abandono`` in place of the ``total`` of all trees."""
    total, p = F.col("total"), F.lit(None).cast("double")
    for name, n in tree_counts.items():
        value = 1 / (1 + F.exp(-total)) if kinds[name] == "logit_sum" else total / n
        p = F.when(F.col("model") == name, value).otherwise(p)
    return sums.withColumn("p_abandono", p).drop("total")


def score(rows: DataFrame, ensembles: Mapping[str, Ensemble], keep: Sequence[str]) -> DataFrame:
    """Churn probability of every row under every ensemble, for models of one
    group; inputs are in :func:`feature_union` order."""
    sums = leaf_sums(rows, ensembles, feature_union(ensembles), keep)
    return probabilities(sums, {k: e.n_trees for k, e in ensembles.items()}, {k: e.combine for k, e in ensembles.items()})


def splits(nodes: DataFrame, model_col: str = "model") -> DataFrame:
    """The nodes that split, each once."""
    tree = [model_col, "tree"]
    found = nodes.dropDuplicates([*tree, "node"])
    exists = found.select(*tree, "node")
    for child in ("yes_node", "no_node"):
        found = found.join(exists.withColumnRenamed("node", child), [*tree, child], "left_semi")
    return found.where("feature IS NOT NULL AND threshold IS NOT NULL")


def gain_importance(nodes: DataFrame, model_col: str = "model") -> DataFrame:
    """Mean split gain per model and split feature (boosting importance)."""
    return (
        splits(nodes, model_col)
        .groupBy(model_col, "feature")
        .agg(F.avg("gain").alias("importance"))
    )


def gain_share_importance(nodes: DataFrame, model_col: str = "model") -> DataFrame:
    """Forest importance: per tree, each feature's share of the tree's total
    split gain (0 for a tree without splits), averaged over all trees, then
    normalised to sum to 1 per model."""
    inner = splits(nodes, model_col)
    per_tree = inner.groupBy(model_col, "tree", "feature").agg(F.sum("gain").alias("g"))
    tree_tot = inner.groupBy(model_col, "tree").agg(F.sum("gain").alias("gt"))
    n_trees = nodes.groupBy(model_col).agg(F.countDistinct("tree").alias("nt"))
    share = per_tree.join(tree_tot, [model_col, "tree"]).select(
        model_col, "feature", F.coalesce(F.try_divide("g", "gt"), F.lit(0.0)).alias("s")
    )
    avg = share.groupBy(model_col, "feature").agg(F.sum("s").alias("s")).join(
        n_trees, model_col
    ).select(model_col, "feature", (F.col("s") / F.col("nt")).alias("s"))
    total = avg.groupBy(model_col).agg(F.sum("s").alias("st"))
    return avg.join(total, model_col).select(
        model_col,
        "feature",
        F.coalesce(F.try_divide("s", "st"), F.lit(0.0)).alias("importance"),
    )
