"""Wealth segments: k-means on standardized features, and their 2-D map.

``fit_segments`` takes the best of several k-means starts, all of which run
over one pass of the points per iteration (``operators.lloyd``).  Segment ids
are then numbered by ascending mean log worth of their members, so that id order
follows wealth.  The fitted state (scaler and centroids) is small and is saved
as one folder for scoring.

``principal_components`` builds the covariance matrix of the standardized
features with one distributed aggregation (d*(d+1)/2 covariances) and takes
its eigenvectors on the driver: a d x d matrix, whatever the row count.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opulens.operators.cluster_quality import silhouette
from opulens.operators.lloyd import Run, run_together
from opulens.operators.ordered import exact_quantiles
from opulens.operators.scaling import PopulationScaler, PopulationScalerModel
from opulens.sources.storage import materialize


def _nearest(coords: list[str], centers: list[list[float]]) -> Column:
    """The nearest centroid as (squared distance, id), the lowest id on ties."""
    square = lambda center: reduce(add, [(F.col(c) - v) * (F.col(c) - v) for c, v in zip(coords, center)])
    return F.array_min(F.array(*[F.struct(square(c).alias("square"), F.lit(i).alias("id")) for i, c in enumerate(centers)]))


class Segmenter:
    """A fitted segmentation: a population scaler, and centroids in scaled space
    in the order of their ids."""

    def __init__(self, inputs: list[str], scaler: PopulationScalerModel, centers: list[list[float]], cost: float):
        self.inputs = inputs
        self.scaler = scaler
        self.centers = centers
        self.cost = cost

    @property
    def k(self) -> int:
        return len(self.centers)

    def assign(self, df: DataFrame, cluster: str = "cluster", distance: str | None = "distance") -> DataFrame:
        """Nearest centroid after the fitted scaling, and optionally the Euclidean
        distance to it (scaled space).  Both are null where an input is."""
        z = [f"__z_{c}" for c in self.inputs]
        out = self.scaler.copy({self.scaler.outputCols: z}).transform(df)
        near = F.col("__near")
        added = {cluster: F.when(near["square"].isNotNull(), near["id"])} | ({distance: F.sqrt(near["square"])} if distance else {})
        return out.withColumn("__near", _nearest(z, self.centers)).withColumns(added).drop("__near", *z)

    def save(self, path: str, spark: SparkSession | None = None) -> None:
        self.scaler.write().save(os.path.join(path, "scaler"))
        meta = {"inputs": self.inputs, "centers": self.centers, "cost": self.cost}
        spark = spark or SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()
        spark.createDataFrame([(json.dumps(meta),)], "json string").write.text(os.path.join(path, "segments"))

    @classmethod
    def load(cls, spark, path: str) -> "Segmenter":
        meta = json.loads(spark.read.text(os.path.join(path, "segments")).first()[0])
        scaler = PopulationScalerModel.read().session(spark).load(os.path.join(path, "scaler"))
        return cls(meta["inputs"], scaler, meta["centers"], meta["cost"])


def _best_runs(df: DataFrame, inputs: list[str], counts: Iterable[int], keep: list[str], starts: int, seed: int, max_iter: int) -> tuple[PopulationScalerModel, DataFrame, dict[int, Run]]:
    """The scaler, the scaled points (``__z_*`` and ``keep``), and for each k the
    start with the lowest cost."""
    rows = df.na.drop(subset=inputs)
    scaler = PopulationScaler(inputCols=inputs).fit(rows)
    z = [f"__z_{c}" for c in inputs]
    scaled = materialize(scaler.copy({scaler.outputCols: z}).transform(rows).select(*z, *keep))
    runs = run_together(scaled, z, [Run(k, start) for k in counts for start in range(starts)], seed=seed, max_iter=max_iter)
    return scaler, scaled, {k: min((r for r in runs if r.k == k), key=lambda r: r.cost) for k in {r.k for r in runs}}


def score_cluster_counts(df: DataFrame, inputs: list[str], counts: Iterable[int], *, starts: int = 10, seed: int = 42, max_iter: int = 300) -> list[tuple[int, float, float | None]]:
    """(k, inertia, silhouette) of the best k-means solution for each k.

    All starts of all k run together, and one silhouette job scores the
    solutions."""
    _, scaled, best = _best_runs(df, inputs, counts, [], starts, seed, max_iter)
    if any(run.centers is None for run in best.values()):
        return [(k, 0.0, None) for k in sorted(best)]
    z = scaled.columns
    labels = [F.struct(F.lit(k).alias("k"), _nearest(z, run.centers.tolist())["id"].alias("cluster")) for k, run in best.items()]
    labelled = scaled.select(*z, F.inline(F.array(*labels)))
    scores = {r["k"]: r["silhouette"] for r in silhouette(labelled, ["k"], "cluster", z).collect()}
    return [(k, best[k].cost, scores.get(k)) for k in sorted(best)]


def best_cluster_count(scores: list[tuple[int, float, float | None]]) -> int:
    """The k of the highest silhouette, the lowest k on ties."""
    return max(scores, key=lambda r: (float("-inf") if r[2] is None else r[2], -r[0]))[0]


def fit_segments(
    df: DataFrame,
    inputs: list[str],
    k: int,
    *,
    order_by: str = "log_worth",
    starts: int = 10,
    seed: int = 42,
    max_iter: int = 300,
) -> Segmenter:
    """Fit the scaler and k-means (best of ``starts`` seeded starts) on the rows
    of ``df`` with all inputs present; number segments by ascending mean
    ``order_by``.  There are fewer than ``k`` where the points allow no more."""
    scaler, scaled, best = _best_runs(df, inputs, [k], [order_by], starts, seed, max_iter)
    if best[k].centers is None:
        raise ValueError("no row has all inputs of the segmentation")
    centers = best[k].centers.tolist()
    z = [f"__z_{c}" for c in inputs]
    means = scaled.groupBy(_nearest(z, centers)["id"].alias("c")).agg(F.avg(order_by).alias("m")).collect()
    ranked = [r["c"] for r in sorted(means, key=lambda r: (r["m"] is None, r["m"], r["c"]))]
    return Segmenter(inputs, scaler, [centers[c] for c in ranked], best[k].cost)


def principal_components(df: DataFrame, cols: list[str], k: int = 2) -> tuple[DataFrame, list[list[float]], list[float]]:
    """Project rows onto the top-``k`` eigenvectors of the covariance (divisor
    n) of ``cols``, each eigenvector signed so its largest-magnitude entry is
    positive.  Returns (rows with pc1..pck, eigenvectors, explained ratios)."""
    d = len(cols)
    aggs = [F.avg(c).alias(f"__m{i}") for i, c in enumerate(cols)]
    aggs += [F.covar_pop(cols[i], cols[j]).alias(f"__c{i}_{j}") for i in range(d) for j in range(i, d)]
    row = df.agg(*aggs).first()
    means = np.array([row[f"__m{i}"] or 0.0 for i in range(d)])
    cov = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            cov[i, j] = cov[j, i] = row[f"__c{i}_{j}"] or 0.0
    vals, vecs = np.linalg.eigh(cov)
    idx = np.argsort(vals)[::-1]
    vals, vecs = vals[idx], vecs[:, idx]
    total = float(vals.sum())
    comps, ratios = [], []
    for j in range(k):
        v = vecs[:, j]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        comps.append([float(x) for x in v])
        ratios.append(float(vals[j] / total) if total > 0 else None)
    out = df
    for j, v in enumerate(comps):
        expr: Column = sum(((F.col(c) - F.lit(float(means[i]))) * F.lit(v[i]) for i, c in enumerate(cols)), F.lit(0.0))
        out = out.withColumn(f"pc{j + 1}", expr)
    return out, comps, ratios


def segment_profiles(df: DataFrame, keys: list[str], cluster: str, features: dict[str, str], digits: int = 3) -> DataFrame:
    """Mean and exact median of each unscaled feature per segment (and group),
    as long rows (keys, cluster, feature, mean, median), rounded half-to-even.

    Features are stacked into (feature, value) rows so one aggregation serves
    them all; medians come from the ordered prefix, so a large segment is not
    gathered into one task."""
    long = df.select(
        *keys,
        cluster,
        F.explode(
            F.array(*[F.struct(F.lit(name).alias("feature"), F.col(col).cast("double").alias("v")) for name, col in features.items()])
        ).alias("__f"),
    ).select(*keys, cluster, "__f.feature", "__f.v")
    group = [*keys, cluster, "feature"]
    means = long.groupBy(*group).agg(F.avg("v").alias("mean"))
    medians = exact_quantiles(long, group, "v", {"median": 0.5})
    out = means.join(medians, on=group, how="left")
    return out.select(*group, F.bround("mean", digits).alias("mean"), F.bround("median", digits).alias("median"))
