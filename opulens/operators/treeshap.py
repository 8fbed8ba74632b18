"""Shapley attributions of tree-ensemble predictions (path-dependent).

The ensemble's structure is read from the fitted model's saved Parquet data:
per node its children, split feature and threshold, leaf value and cover (the
training weight that reached it).  That is a model-sized object; it is
broadcast once, and rows are explained partition by partition.

Features missing from a coalition are integrated out by each node's cover
ratios (Lundberg, Erion and Lee, 2018).  For one leaf, a row's attributions
then depend only on which of the path's features let the row pass.  So each leaf
gets a table with the attributions of every such pattern, and a batch of rows is
explained leaf by leaf: compare, form the pattern numbers, look them up.  The
per-row sum of attributions plus the expected value equals the model output.
``brute_force_shapley`` computes the same quantities by enumerating coalitions,
for testing.
"""

from __future__ import annotations

import itertools
import math
import os
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass
class Tree:
    left: np.ndarray
    right: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    cover: np.ndarray
    weight: float

    def expected(self) -> float:
        leaves = self.left < 0
        return float((self.value[leaves] * self.cover[leaves]).sum() / self.cover[0])

    def predict(self, x: np.ndarray) -> float:
        j = 0
        while self.left[j] >= 0:
            j = self.left[j] if x[self.feature[j]] <= self.threshold[j] else self.right[j]
        return float(self.value[j])


def read_trees(spark: SparkSession, model_path: str) -> list[Tree]:
    """Trees of a saved MLlib tree-ensemble model (GBT or random forest)."""
    data = spark.read.parquet(os.path.join(model_path, "data")).select(
        "treeID",
        F.col("nodeData.id").alias("id"),
        F.col("nodeData.prediction").alias("prediction"),
        F.col("nodeData.impurityStats").alias("stats"),
        F.col("nodeData.leftChild").alias("left"),
        F.col("nodeData.rightChild").alias("right"),
        F.col("nodeData.split.featureIndex").alias("feature"),
        F.col("nodeData.split.leftCategoriesOrThreshold").alias("thr"),
    ).toPandas()
    meta = spark.read.parquet(os.path.join(model_path, "treesMetadata"))
    # Saved as (tree id, tree metadata, weight) tuples.
    tid, w = ("treeID", "weights") if "treeID" in meta.columns else ("_1", "_3")
    weights = meta.select(F.col(tid).alias("treeID"), F.col(w).alias("weights")).toPandas()
    weight_of = dict(zip(weights["treeID"], weights["weights"]))
    trees = []
    for tid, nodes in data.groupby("treeID"):
        nodes = nodes.sort_values("id")
        n = int(nodes["id"].max()) + 1
        left = np.full(n, -1, dtype=np.int64)
        right = np.full(n, -1, dtype=np.int64)
        feature = np.zeros(n, dtype=np.int64)
        threshold = np.zeros(n)
        value = np.zeros(n)
        cover = np.zeros(n)
        for r in nodes.itertuples(index=False):
            i = int(r.id)
            left[i], right[i] = int(r.left), int(r.right)
            feature[i] = int(r.feature) if r.left >= 0 else 0
            threshold[i] = float(r.thr[0]) if r.left >= 0 and len(r.thr) else 0.0
            value[i] = float(r.prediction)
            cover[i] = float(r.stats[0])
        trees.append(Tree(left, right, feature, threshold, value, cover, float(weight_of[tid])))
    return trees


@dataclass
class Leaf:
    """A leaf's conditions, one per feature on its path, as low < x <= high, and
    the attributions of those features for each pattern of conditions met."""

    features: np.ndarray
    low: np.ndarray
    high: np.ndarray
    table: np.ndarray


def _pattern_table(missing: np.ndarray, value: float) -> np.ndarray:
    """Shapley values for every pattern.  ``missing`` has the share of training
    rows that pass each condition, which stands in for an absent feature."""
    d = len(missing)
    met = (np.arange(1 << d)[:, None] >> np.arange(d) & 1).astype(float)
    out = np.zeros((1 << d, d))
    for i in range(d):
        # Coefficient s: the total weight of coalitions of s other features.
        sizes = np.zeros((1 << d, d))
        sizes[:, 0] = 1
        for j in range(d):
            if j != i:
                sizes[:, 1:] = sizes[:, 1:] * missing[j] + sizes[:, :-1] * met[:, j, None]
                sizes[:, 0] *= missing[j]
        weights = [math.factorial(s) * math.factorial(d - s - 1) / math.factorial(d) for s in range(d)]
        out[:, i] = value * (met[:, i] - missing[i]) * (sizes @ weights)
    return out


def leaves_of(tree: Tree, scale: float = 1.0) -> list[Leaf]:
    """The leaves that have a condition, their values times ``scale``."""
    out = []
    stack: list[tuple[int, dict[int, tuple[float, float, float]]]] = [(0, {})]
    while stack:
        node, path = stack.pop()
        if tree.left[node] < 0:
            if path:
                low, high, missing = (np.array(v) for v in zip(*path.values()))
                out.append(Leaf(np.array(list(path)), low, high, _pattern_table(missing, scale * tree.value[node])))
            continue
        feature, cut = int(tree.feature[node]), tree.threshold[node]
        low, high, missing = path.get(feature, (-np.inf, np.inf, 1.0))
        for child, bounds in ((tree.left[node], (low, min(high, cut))), (tree.right[node], (max(low, cut), high))):
            stack.append((int(child), {**path, feature: (*bounds, missing * tree.cover[child] / tree.cover[node])}))
    return out


def explain_rows(leaves: list[Leaf], x: np.ndarray) -> np.ndarray:
    """Attributions of each row of ``x`` to each of its columns."""
    phi = np.zeros((x.shape[1], len(x)))
    for leaf in leaves:
        pattern = np.zeros(len(x), np.int64)
        for i, feature in enumerate(leaf.features):
            column = x[:, feature]
            pattern |= ((column > leaf.low[i]) & (column <= leaf.high[i])).astype(np.int64) << i
        for feature, attributed in zip(leaf.features, leaf.table.T):
            phi[feature] += attributed[pattern]
    return phi.T


def ensemble_shap(trees: list[Tree], x: np.ndarray, scale: float = 1.0) -> tuple[np.ndarray, float]:
    """Attributions of each row, and the expected value, of
    ``scale * sum_t weight_t * tree_t``."""
    leaves = [leaf for t in trees for leaf in leaves_of(t, scale * t.weight)]
    return explain_rows(leaves, x), sum(scale * t.weight * t.expected() for t in trees)


def _conditional(tree: Tree, x: np.ndarray, present: set, j: int = 0) -> float:
    if tree.left[j] < 0:
        return float(tree.value[j])
    d = tree.feature[j]
    if d in present:
        nxt = tree.left[j] if x[d] <= tree.threshold[j] else tree.right[j]
        return _conditional(tree, x, present, nxt)
    lw, rw = tree.cover[tree.left[j]], tree.cover[tree.right[j]]
    return (lw * _conditional(tree, x, present, tree.left[j]) + rw * _conditional(tree, x, present, tree.right[j])) / (lw + rw)


def brute_force_shapley(trees: list[Tree], x: np.ndarray, n_features: int, scale: float = 1.0) -> np.ndarray:
    """Shapley values of the cover-weighted conditional expectation game, by
    enumerating every coalition (exponential; for tests)."""

    def v(s: set) -> float:
        return sum(scale * t.weight * _conditional(t, x, s) for t in trees)

    phi = np.zeros(n_features)
    feats = list(range(n_features))
    for i in feats:
        others = [f for f in feats if f != i]
        for size in range(len(others) + 1):
            w = math.factorial(size) * math.factorial(n_features - size - 1) / math.factorial(n_features)
            for s in itertools.combinations(others, size):
                phi[i] += w * (v(set(s) | {i}) - v(set(s)))
    return phi


def shap_table(df: DataFrame, trees: list[Tree], features: list[str], keys: list[str], scale: float = 1.0) -> DataFrame:
    """One row per input row and feature: ``feature``, ``shap_value``,
    ``base_value``.  The trees are broadcast; each task explains its rows in
    batches."""
    # Plain arrays travel to the executors; the trees are rebuilt inside the task.
    shared = df.sparkSession.sparkContext.broadcast([vars(t) for t in trees])
    rows = df.select(*keys, *[F.col(f).cast("double").alias(f"__x{i}") for i, f in enumerate(features)])
    schema = T.StructType([*[f for f in rows.schema.fields[: len(keys)]], T.StructField("__phi", T.ArrayType(T.DoubleType())), T.StructField("__base", T.DoubleType())])

    def explain(batches):
        ts = [Tree(**t) for t in shared.value]
        leaves = [leaf for t in ts for leaf in leaves_of(t, scale * t.weight)]
        base = sum(scale * t.weight * t.expected() for t in ts)
        for pdf in batches:
            phi = explain_rows(leaves, pdf.iloc[:, len(keys) :].to_numpy(dtype="float64"))
            yield pdf.iloc[:, : len(keys)].assign(__phi=list(phi), __base=base)

    explained = rows.mapInPandas(explain, schema)
    named = F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col("__phi")[i].alias("shap_value")) for i, f in enumerate(features)]))
    return explained.select(*keys, named, F.col("__base").alias("base_value"))
