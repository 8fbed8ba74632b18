"""Ensembles grown together, and the settings search that uses them."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from opulens.operators import ensembles
from opulens.operators.boosting import BoostSettings
from opulens.operators.ensembles import SHRINKAGE, Ensemble, bin_edges, grow_together, held_out_margins, predict_margin, to_bins

FEATURES = ["a", "b", "c"]


@pytest.fixture(scope="module")
def points(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(900, 3)).round(1)
    frame = pd.DataFrame(x, columns=FEATURES).assign(worth=x[:, 0] * x[:, 1] + x[:, 2], fold=np.arange(900) % 3)
    return spark.createDataFrame(frame.assign(flag=(frame["worth"] > 0).astype(int))).cache()


def plain_tree(bins, gradient, curvature, depth, least, rate):
    """Greedy splits by trying every cut of every feature."""
    value = -rate * gradient.sum() / (curvature.sum() + SHRINKAGE)
    score = lambda rows: gradient[rows].sum() ** 2 / (curvature[rows].sum() + SHRINKAGE)
    best, gain = None, 1e-9
    for f in range(bins.shape[1]):
        for cut in range(bins[:, f].max()):
            left = bins[:, f] <= cut
            if left.sum() < least or (~left).sum() < least:
                continue
            better = score(left) + score(~left) - score(slice(None))
            if better > gain + 1e-9:
                best, gain = left, better
    out = np.full(len(bins), value)
    if depth and best is not None:
        for side in (best, ~best):
            out[side] = plain_tree(bins[side], gradient[side], curvature[side], depth - 1, least, rate)
    return out


def test_one_tree_matches_a_plain_search(spark, points):
    model = Ensemble(BoostSettings(max_iter=1, max_depth=3, step_size=0.5, min_instances_per_node=20))
    edges = bin_edges(points, FEATURES)
    grow_together("regressor", points, FEATURES, "worth", [model], edges=edges)
    frame = points.toPandas()
    bins, label = to_bins(frame[FEATURES].to_numpy(), edges), frame["worth"].to_numpy()
    assert model.base == pytest.approx(label.mean())
    expected = label.mean() + plain_tree(bins, label.mean() - label, np.ones(len(label)), 3, 20, 0.5)
    assert np.allclose(predict_margin(model, bins), expected, atol=1e-5)


@pytest.mark.parametrize("kind,label", [("classifier", "flag"), ("regressor", "worth")])
def test_blocks_do_not_change_the_trees(points, monkeypatch, kind, label):
    def fit():
        models = [Ensemble(BoostSettings(max_iter=2, max_depth=d, subsampling_rate=0.8, feature_fraction=0.7, positive_weight=2.0), held_out=d % 3) for d in (1, 3)]
        state = grow_together(kind, points, FEATURES, label, models, fold="fold")
        rows = held_out_margins(state, models).collect()
        return models, sorted((r["ensemble"], r["label"], r["margin"]) for r in rows)

    (whole, rows), _ = fit(), monkeypatch.setattr(ensembles, "ROWS_PER_BLOCK", 300)
    cut, same_rows = fit()
    assert rows == same_rows and len(rows) == 600
    for a, b in zip(whole, cut):
        assert len(a.trees) == len(b.trees) == 2
        for s, t in zip(a.trees, b.trees):
            assert (s.feature == t.feature).all() and (s.cut == t.cut).all() and (s.value == t.value).all()


def test_rows_with_the_same_bins_share_a_margin(spark):
    # 6,000 rows, but only 60 different ones apart from the label.
    rows = spark.range(6000).selectExpr("double(id % 12) AS a", "double(id % 5) AS b", "double(id) AS worth", "int(id % 7 % 2) AS fold")
    models = [Ensemble(BoostSettings(max_iter=3, max_depth=3, subsampling_rate=0.7), held_out=1)]
    state = grow_together("regressor", rows, ["a", "b"], "worth", models, fold="fold")
    assert [block["margin"].shape for block in state.collect() if len(block["label"])] == [(1, 60)]
    assert held_out_margins(state, models).count() == rows.where("fold = 1").count()


@pytest.mark.parametrize("kind", ["classifier", "regressor"])
def test_a_hundred_thousand_rows_need_no_job_per_level(spark, kind):
    rows = spark.range(100_000).selectExpr("double(id % 31) AS a", "double(id % 17) AS b", "int(id % 31 > id % 17) AS flag")
    models = [Ensemble(BoostSettings(max_iter=12, max_depth=3))]
    spark.sparkContext.setJobGroup(f"grown-{kind}", "ensembles grown together")
    try:
        grow_together(kind, rows, ["a", "b"], "flag", models)
        jobs = spark.sparkContext.statusTracker().getJobIdsForGroup(f"grown-{kind}")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(models[0].trees) == 12 and 0 < len(jobs) < 12
