"""Stored tree ensembles: scoring against a recursive SQL walk, SHAP laws,
and SHAP against brute-force Shapley values on tiny trees."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
import pytest

from churnspark.operators import trees
from churnspark.operators.trees import packed

TABLES = ["pos_lines", "tree_nodes"]


def test_a_split_needs_no_node_for_missing_values():
    nodes = _tiny_trees()
    nodes.loc[0, "missing_node"] = None  # still a split
    nodes.loc[1, "no_node"] = None  # now a leaf without a value
    ens = packed("tiny", "mean", nodes)
    X = np.array([[4.0, 1.0, 0.0], [np.nan, 1.0, 0.0]])
    assert np.allclose(ens.raw(X), [(0.0 - 0.4) / 2, (0.9 - 0.4) / 2])


def _brute(ens, x):
    def expv(i, S):
        f = ens.feat[i]
        if f < 0:
            return ens.value[i]
        if f in S:
            v = x[f]
            c = ens.miss[i] if np.isnan(v) else (ens.yes[i] if v < ens.thr[i] else ens.no[i])
            return expv(c, S)
        y, n = ens.yes[i], ens.no[i]
        return (ens.cover[y] * expv(y, S) + ens.cover[n] * expv(n, S)) / ens.cover[i]

    def v(S):
        t = sum(expv(r, S) for r in ens.roots)
        return t / ens.n_trees if ens.combine == "mean" else t

    m = len(ens.features)
    phi = np.zeros(m)
    for i in range(m):
        rest = [j for j in range(m) if j != i]
        for k in range(m):
            for S in itertools.combinations(rest, k):
                w = math.factorial(k) * math.factorial(m - k - 1) / math.factorial(m)
                phi[i] += w * (v(set(S) | {i}) - v(set(S)))
    return phi


def _tiny_trees():
    # Two invented trees over three features; feature a is split twice on
    # one path, and one split sends missing values to its "no" side.
    rows = [
        (0, 0, "a", 5.0, 1, 2, 1, 1.0, 100.0, None),
        (0, 1, "b", 2.0, 3, 4, 4, 1.0, 60.0, None),
        (0, 2, "a", 8.0, 5, 6, 5, 1.0, 40.0, None),
        (0, 3, None, None, None, None, None, None, 20.0, 0.3),
        (0, 4, None, None, None, None, None, None, 40.0, -0.2),
        (0, 5, None, None, None, None, None, None, 10.0, 0.9),
        (0, 6, None, None, None, None, None, None, 30.0, -0.5),
        (1, 0, "c", 0.5, 1, 2, 2, 1.0, 100.0, None),
        (1, 1, "b", 1.0, 3, 4, 3, 1.0, 70.0, None),
        (1, 2, None, None, None, None, None, None, 30.0, 0.1),
        (1, 3, None, None, None, None, None, None, 25.0, 0.7),
        (1, 4, None, None, None, None, None, None, 45.0, -0.4),
    ]
    cols = ["tree", "node", "feature", "threshold", "yes_node", "no_node", "missing_node",
            "gain", "cover", "leaf_value"]
    return pd.DataFrame(rows, columns=cols)
