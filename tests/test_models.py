"""Model properties: splits and folds, k-means segments, boosted trees, TreeSHAP."""

from __future__ import annotations

import math
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from opulens.operators.boosting import BoostSettings, best_round, fit_boosted, partitions_for, predict_probability, predict_value, reject_leakage
from opulens.operators.lloyd import START_SAMPLE, Run, nearest, run_together, starting_sample
from opulens.operators.scoring import score_features
from opulens.operators.segments import best_cluster_count, fit_segments, principal_components, score_cluster_counts
from opulens.operators.treeshap import brute_force_shapley, ensemble_shap, read_trees, shap_table
from opulens.plans.explain import global_importance
from opulens.plans.profiles import profile_features


@pytest.fixture(scope="module")
def feats(spark, small_dir):
    return profile_features(spark, small_dir).cache()


def test_best_round_patience():
    losses = [5, 4, 3, 3.5] + [3.2] * 25
    assert best_round(losses, 20) == 3
    assert best_round([3, 2, 1], 20) == 3


def test_leakage_rejected():
    with pytest.raises(ValueError):
        reject_leakage(["age", "log_worth"], "log_worth")


@pytest.fixture(scope="module")
def planted(spark):
    # Made-up rows with a planted signal: the label depends on x0 and x1.
    rng = np.random.default_rng(3)
    n = 600
    x = rng.normal(size=(n, 4))
    y = ((x[:, 0] + 0.5 * x[:, 1] + 0.3 * rng.normal(size=n)) > 0).astype(int)
    pdf = pd.DataFrame(x, columns=["x0", "x1", "x2", "x3"]).assign(y=y, t=2 * x[:, 0] + x[:, 2] + 0.1 * rng.normal(size=n))
    pdf["part"] = np.where(np.arange(n) % 5 == 0, "val", "train")
    return spark.createDataFrame(pdf).cache()


def test_regressor_finite(spark, planted):
    feats = ["x0", "x1", "x2", "x3"]
    model, _ = fit_boosted("regressor", planted.where("part = 'train'"), feats, "t", BoostSettings(max_iter=20, max_depth=3),
                           val=planted.where("part = 'val'"))
    preds = [r.prediction for r in predict_value(model, planted).select("prediction").collect()]
    assert all(math.isfinite(p) for p in preds)


def test_treeshap_matches_brute_force(spark, planted, tmp_path):
    feats = ["x0", "x1", "x2", "x3"]
    model, _ = fit_boosted("classifier", planted, feats, "y", BoostSettings(max_iter=8, max_depth=4))
    gbt = model.stages[-1]
    path = str(tmp_path / "gbt")
    gbt.write().save(path)
    trees = read_trees(spark, path)
    rows = predict_probability(model, planted.limit(6)).select(*feats, "probability").collect()
    points = np.array([[r[f] for f in feats] for r in rows])
    every, base = ensemble_shap(trees, points, scale=2.0)
    for r, x, phi in zip(rows, points, every):
        assert np.allclose(phi, brute_force_shapley(trees, x, len(feats), scale=2.0), atol=1e-9)
        logit = math.log(r.probability / (1 - r.probability))
        assert abs(base + phi.sum() - logit) < 1e-6
    # The table has the same values, and importance is their mean size per feature.
    table = shap_table(planted, trees, feats, ["t"], scale=2.0).toPandas()
    wide = planted.toPandas()
    phi, _ = ensemble_shap(trees, wide[feats].to_numpy(), scale=2.0)
    assert len(table) == 4 * len(wide) and np.allclose(np.sort(table["shap_value"]), np.sort(phi.ravel()))
    ranked = [tuple(r) for r in global_importance(spark.createDataFrame(table)).orderBy("position").collect()]
    sizes = dict(zip(feats, np.abs(phi).mean(axis=0)))
    assert [r[0] for r in ranked] == sorted(feats, key=lambda f: (-sizes[f], f)) and [r[2] for r in ranked] == [1, 2, 3, 4]
    assert all(math.isclose(r[1], sizes[r[0]], rel_tol=1e-9) for r in ranked)


def test_kmeans_laws(spark, feats):
    inputs = ["age", "log_worth", "selfMade"]
    seg = fit_segments(feats, inputs, 3, starts=3, seed=42, max_iter=50)
    out = seg.assign(feats.na.drop(subset=inputs)).cache()
    sizes = {r.cluster: r["count"] for r in out.groupBy("cluster").count().collect()}
    assert sorted(sizes) == [0, 1, 2]
    means = [r.m for r in out.groupBy("cluster").agg(F.avg("log_worth").alias("m")).orderBy("cluster").collect()]
    assert means == sorted(means)
    z = [f"{c}_z" for c in inputs]
    points = seg.scaler.copy({seg.scaler.outputCols: z}).transform(out).select("cluster", "distance", *z).collect()
    centers = np.array(seg.centers)
    for r in points:
        d = np.sqrt(((centers - np.array(r[2:])) ** 2).sum(axis=1))
        assert d[r.cluster] <= d.min() + 1e-9 and math.isclose(d[r.cluster], r.distance, rel_tol=1e-9, abs_tol=1e-12)
    assert math.isclose(seg.cost, sum(r.distance**2 for r in points), rel_tol=1e-4)


def test_runs_together_equal_runs_alone(spark, feats):
    inputs = ["age", "log_worth", "selfMade"]
    together = {k: (cost, score) for k, cost, score in score_cluster_counts(feats, inputs, range(2, 5), starts=3)}
    for k, (cost, score) in together.items():
        alone = fit_segments(feats, inputs, k, starts=3)
        assert math.isclose(alone.cost, cost, rel_tol=1e-12) and alone.k == k and -1 <= score <= 1
    assert together[2][0] > together[3][0] > together[4][0]


@pytest.mark.parametrize("different", [60_000, 3])
def test_starting_sample_has_the_smallest_hashes(spark, different):
    """Also where a few points are repeated so often that a bound keeps none or most."""
    points = spark.range(60_000).select((F.col("id") % different).cast("double").alias("a"))
    content = F.xxhash64(F.lit(42), "a")
    expected = points.orderBy(content, "a").limit(START_SAMPLE).collect()
    assert starting_sample(points, 42, 60_000) == expected and len(expected) == START_SAMPLE


def test_starting_sample_reads_few_rows_of_a_large_table(spark):
    """Each task hands its smallest rows to the driver: not a whole sample from each."""
    points = spark.range(0, 200_000, 1, 20).select(F.col("id").cast("double").alias("a"))
    below = []
    plain = type(points).orderBy

    def counted(df, *by):
        below.append(df.count())
        return plain(df, *by)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(type(points), "orderBy", counted)
        assert len(starting_sample(points, 42, 200_000)) == START_SAMPLE
    assert max(below) < 3 * START_SAMPLE


def test_an_iteration_is_a_task_per_core(spark):
    points = spark.range(200_000).selectExpr("double(id % 1000) AS a", "double(id % 77) AS b")
    spark.sparkContext.setJobGroup("segments", "k-means iterations")
    try:
        runs = run_together(points, ["a", "b"], [Run(3, 0)], max_iter=2)
        tracker = spark.sparkContext.statusTracker()
        last = tracker.getJobInfo(max(tracker.getJobIdsForGroup("segments")))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(runs[0].centers) == 3
    assert tracker.getStageInfo(max(last.stageIds)).numTasks == spark.sparkContext.defaultParallelism


def test_fewer_segments_than_asked_for(spark):
    few = spark.createDataFrame([(1.0, 2.0), (1.0, 2.0), (3.0, 4.0), (None, 1.0)], "a double, log_worth double")
    seg = fit_segments(few, ["a"], 4, starts=2)
    assert seg.k == 2 and seg.cost == 0
    assert [r["cluster"] for r in seg.assign(few).orderBy("log_worth", "a").collect()] == [None, 0, 0, 1]


def test_pca_laws(spark, feats):
    cols = ["age", "log_worth", "selfMade"]
    rows = feats.na.drop(subset=cols)
    out, comps, ratios = principal_components(rows, cols, 2)
    pc1 = np.array([r.pc1 for r in out.select("pc1").collect()])
    assert abs(pc1.mean()) < 1e-9 and ratios[0] >= ratios[1] >= 0
    for v in comps:
        assert v[int(np.argmax(np.abs(v)))] > 0 and math.isclose(np.linalg.norm(v), 1.0)


def test_no_row_python_udf_or_single_partition_window(spark, small_dir):
    from opulens.plans.profiles import gini_coefficient, inequality_by_country

    import re

    for df in (gini_coefficient(spark, small_dir), inequality_by_country(spark, small_dir)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan
        # A window without partition keys would pull every row into one task.
        assert not re.search(r"Window \[.*\], \[\], \[", plan)


def test_cut_ensemble_equals_shorter_fit(spark, planted):
    from pyspark.ml import PipelineModel

    from opulens.operators.boosting import first_trees

    feats = ["x0", "x1", "x2", "x3"]
    long, _ = fit_boosted("regressor", planted, feats, "t", BoostSettings(max_iter=12, max_depth=3))
    short, _ = fit_boosted("regressor", planted, feats, "t", BoostSettings(max_iter=5, max_depth=3))
    cut = PipelineModel(stages=[long.stages[0], first_trees(spark, long.stages[-1], 5)])
    a = [r.prediction for r in predict_value(cut, planted).select("prediction").collect()]
    b = [r.prediction for r in predict_value(short, planted).select("prediction").collect()]
    assert np.allclose(a, b, rtol=0, atol=1e-12)


def test_trees_read_merged_rows_and_equal_a_plain_fit(spark, monkeypatch):
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import GBTRegressor

    # Made-up rows: 6,000, but only 60 different ones apart from the label.
    rows = spark.range(6000).selectExpr("double(id % 12) AS a", "double(id % 5) / 2 AS b", "double(id % 12 * (id % 5) + id % 7) AS t").cache()
    assembled = VectorAssembler(inputCols=["a", "b"], outputCol="f").transform(rows)
    plain = GBTRegressor(featuresCol="f", labelCol="t", maxIter=5, maxDepth=3, stepSize=0.3, maxBins=64, seed=42).fit(assembled)
    read, fit = [], GBTRegressor._fit
    monkeypatch.setattr(GBTRegressor, "_fit", lambda self, df: read.append(df.count()) or fit(self, df))
    model, _ = fit_boosted("regressor", rows, ["a", "b"], "t", BoostSettings(max_iter=5, max_depth=3))
    assert read == [60]
    both = predict_value(model, plain.transform(assembled).withColumnRenamed("prediction", "plain"), "merged").select("plain", "merged").distinct().collect()
    assert len(both) > 5 and all(math.isclose(r.plain, r.merged, rel_tol=1e-9) for r in both)


def test_larger_training_tables_have_larger_partitions():
    assert [partitions_for(n) for n in (0, 50_000, 50_001, 700_000, 4_000_000, 50_000_000)] == [1, 1, 2, 14, 16, 100]


def test_kmeans_reproducible(spark, feats):
    inputs = ["age", "log_worth", "selfMade"]
    a = fit_segments(feats, inputs, 3, starts=2, seed=42, max_iter=30)
    b = fit_segments(feats.repartition(5), inputs, 3, starts=2, seed=42, max_iter=30)
    assert a.centers == b.centers


def test_known_flag_replaces_the_prediction(spark):
    # Made-up people: heirs are listed with a hundredth of the worth of founders.
    rows = [(float(30 + i % 50), i % 2, (8.0 if i % 2 else 3.0) + i % 3 * 0.1, "val" if i % 5 == 0 else "train") for i in range(300)]
    people = spark.createDataFrame(rows, "age double, selfMade int, log_worth double, part string")
    settings = BoostSettings(max_iter=10, max_depth=2)
    bundle = SimpleNamespace(
        classifier=fit_boosted("classifier", people, ["age"], "selfMade", settings)[0],
        regressor=fit_boosted("regressor", people, ["age", "selfMade"], "log_worth", settings)[0],
        segments=fit_segments(people, ["age", "log_worth", "selfMade"], 2, starts=1),
        silhouette=None,
    )
    asked = people.limit(4).select("age", "log_worth").crossJoin(spark.createDataFrame([(0,), (1,), (None,)], "flag int"))
    for r in score_features(bundle, asked, known_flag="flag").collect():
        used = r.self_made.prediction if r.flag is None else r.flag
        assert r.worth.selfMade_used == r.selfMade == used
        assert (r.worth.log_worth_predicted > 5.5) == (used == 1)


def test_best_cluster_count():
    assert best_cluster_count([(2, 9.0, 0.3), (3, 5.0, 0.4), (4, 3.0, 0.4), (5, 1.0, None)]) == 3


def test_nearest_centroid_is_the_first_of_equally_near_ones():
    rng = np.random.default_rng(7)
    points = np.rint(rng.normal(size=(2000, 3)) * 2) / 2
    columns = np.vstack([points.T, np.ones(len(points))])
    for k in (1, 2, 7):
        centers = points[rng.choice(len(points), k)]
        squares = ((points[:, None] - centers[None]) ** 2).sum(axis=2)
        assert k == 1 or (np.sort(squares)[:, 0] == np.sort(squares)[:, 1]).any()
        assert (nearest(columns, centers, (points**2).sum(axis=1).max()) == squares.argmin(axis=1)).all()
