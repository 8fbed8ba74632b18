"""Explanation jobs: per-row Shapley attributions of the self-made classifier
and the features' global importance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opulens.operators.boosting import CLASSIFIER_FEATURES
from opulens.operators.treeshap import read_trees, shap_table
from opulens.plans.training import KEY, coded_splits, fit_classifier
from opulens.sources.storage import new_output_path

# MLlib's classifier gives p = 1 / (1 + exp(-2 * margin)), so the log-odds are
# twice the ensemble margin.
LOG_ODDS_SCALE = 2.0


def shap_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact path-dependent Shapley values of the classifier's log-odds for
    each test row and feature, with the expected log-odds as base value."""
    coded, _ = coded_splits(spark, data_dir)
    model, rows = fit_classifier(coded)
    path = new_output_path(spark, "shap_attributions_model")
    model.stages[-1].write().save(path)
    trees = read_trees(spark, path)
    test = rows.where(F.col("split") == "test")
    return shap_table(test, trees, CLASSIFIER_FEATURES, KEY, scale=LOG_ODDS_SCALE)


def global_importance(attributions: DataFrame) -> DataFrame:
    """Mean |shap_value| per feature, ranked (ties by feature name)."""
    imp = attributions.groupBy("feature").agg(F.avg(F.abs("shap_value")).alias("mean_abs_shap"))
    # One row per feature: the window sees only the handful of features.
    order = Window.orderBy(F.col("mean_abs_shap").desc(), F.col("feature").asc())
    return imp.withColumn("position", F.row_number().over(order).cast("int"))


def shap_global_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classifier features ranked by mean absolute attribution over test rows."""
    return global_importance(shap_attributions(spark, data_dir))
