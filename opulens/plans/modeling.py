"""Jobs that prepare model inputs and fit segmentations: codes, scaling,
splits, folds, k-means and principal components."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opulens.operators.encoding import CategoryEncoder
from opulens.operators.scaling import PopulationScaler
from opulens.operators.segments import best_cluster_count, fit_segments, principal_components, score_cluster_counts
from opulens.operators.splits import assign_folds, assign_split, split_report
from opulens.plans.profiles import profile_features
from opulens.plans.sql import with_features
from opulens.sources.storage import materialize, new_output_path, write_job_table

log = logging.getLogger(__name__)

ENCODED = ["category", "country", "gender", "continent"]
CODES = [f"{c}_enc" for c in ENCODED]
KEY = ["person_id", "edition"]
SEGMENT_INPUTS = ["age", "log_worth", "selfMade", *CODES]


def _vocab_cte(source: str, col: str) -> str:
    return f"""(SELECT v, row_number() OVER (ORDER BY v) - 1 AS code
   FROM (SELECT DISTINCT coalesce(CAST({col} AS VARCHAR), 'nan') AS v FROM {source}))"""


def _encode_sql(fit_source: str, cast: str) -> str:
    joins = "\n".join(
        f"LEFT JOIN {_vocab_cte(fit_source, c)} v{i} ON coalesce(CAST(f.{c} AS VARCHAR), 'nan') = v{i}.v"
        for i, c in enumerate(ENCODED)
    )
    codes = ", ".join(f"CAST(coalesce(v{i}.code, -1) AS {cast}) AS {c}_enc" for i, c in enumerate(ENCODED))
    return f"SELECT f.person_id, f.edition, f.category, f.country, f.gender, f.continent, {codes}\nFROM features f\n{joins}"


LABEL_ENCODE_CATEGORIES_SQL = with_features(_encode_sql("features", "INTEGER"))


def encoded_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table with whole-table integer codes."""
    feats = profile_features(spark, data_dir)
    return CategoryEncoder(inputCols=ENCODED, codeType="int").fit(feats).transform(feats)


def label_encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-table sorted-vocabulary codes of category, country, gender, continent."""
    return encoded_features(spark, data_dir).select(*KEY, *ENCODED, *CODES)


ENCODE_WITH_TRAIN_VOCABULARY_SQL = with_features(
    ", fit AS (SELECT * FROM features WHERE edition < 2023)\n" + _encode_sql("fit", "DOUBLE")
)


def encode_with_train_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary fitted on editions before 2023, applied to every row (unseen
    values -1); the fitted encoder is saved."""
    feats = materialize(profile_features(spark, data_dir))
    model = CategoryEncoder(inputCols=ENCODED).fit(feats.where(F.col("edition") < 2023))
    model.write().save(new_output_path(spark, "encode_with_train_vocabulary"))
    return model.transform(feats).select(*KEY, *ENCODED, *CODES)


STANDARDIZE_FEATURES_SQL = with_features(
    """, rows AS (SELECT * FROM features WHERE age IS NOT NULL AND log_worth IS NOT NULL AND "selfMade" IS NOT NULL),
s AS (SELECT avg(age) ma, stddev_pop(age) sa, avg(log_worth) ml, stddev_pop(log_worth) sl,
             avg("selfMade") ms, stddev_pop("selfMade") ss FROM rows)
SELECT person_id, edition,
  CASE WHEN sa > 0 THEN (age - ma) / sa ELSE 0.0 END AS age_z,
  CASE WHEN sl > 0 THEN (log_worth - ml) / sl ELSE 0.0 END AS log_worth_z,
  CASE WHEN ss > 0 THEN ("selfMade" - ms) / ss ELSE 0.0 END AS "selfMade_z"
FROM rows, s"""
)


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scores (population deviation) of age, log_worth and selfMade; the
    fitted means and deviations are saved."""
    cols = ["age", "log_worth", "selfMade"]
    rows = materialize(profile_features(spark, data_dir).na.drop(subset=cols).select(*KEY, *cols))
    model = PopulationScaler(inputCols=cols).fit(rows)
    model.write().save(new_output_path(spark, "standardize_features"))
    return model.transform(rows).select(*KEY, "age_z", "log_worth_z", "selfMade_z")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """70/15/15 split keeping the self-made balance, by content hash with seed 42;
    the split sizes and class counts are logged."""
    split = write_job_table(
        assign_split(profile_features(spark, data_dir), ["selfMade"], seed=42).select(*KEY, "selfMade", "split"),
        "stratified_split",
    )
    split_report(split, "selfMade")
    return split


def random_three_way_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """70/15/15 split without strata, by content hash with seed 42."""
    return assign_split(profile_features(spark, data_dir), [], seed=42).select(*KEY, "selfMade", "split")


def kfold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five stratified folds of the training rows of the stratified split."""
    split = assign_split(profile_features(spark, data_dir), ["selfMade"], seed=42)
    train = split.where(F.col("split") == "train").drop("split")
    return assign_folds(train, ["selfMade"], k=5, seed=42).select(*KEY, "selfMade", "fold")


def _segment_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(encoded_features(spark, data_dir).select(*KEY, *SEGMENT_INPUTS))


def kmeans_segments(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Four wealth segments by k-means (10 starts, seed 42), numbered by
    ascending mean log worth; scaler and centroids are saved."""
    points = _segment_points(spark, data_dir)
    seg = fit_segments(points, SEGMENT_INPUTS, k, starts=10, seed=42, max_iter=300)
    seg.save(new_output_path(spark, "kmeans_segments"), spark)
    return seg.assign(points).select(*KEY, "cluster", "distance")


def choose_cluster_count(spark: SparkSession, data_dir: str, k_min: int = 2, k_max: int = 10) -> DataFrame:
    """Inertia and silhouette of the best k-means solution for each k in range;
    the highest silhouette (lowest k on ties) is chosen."""
    scores = score_cluster_counts(_segment_points(spark, data_dir), SEGMENT_INPUTS, range(k_min, k_max + 1))
    best = best_cluster_count(scores)
    return spark.createDataFrame([(*row, row[0] == best) for row in scores], "k int, inertia double, silhouette double, chosen boolean")


def pca_two_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """First two principal components of the standardized segmentation inputs,
    with explained-variance ratios on every row."""
    points = _segment_points(spark, data_dir).na.drop(subset=SEGMENT_INPUTS)
    z = [f"__z_{c}" for c in SEGMENT_INPUTS]
    scaled = materialize(PopulationScaler(inputCols=SEGMENT_INPUTS, outputCols=z).fit(points).transform(points))
    projected, _, ratios = principal_components(scaled, z, 2)
    return projected.select(
        *KEY, "pc1", "pc2", F.lit(ratios[0]).cast("double").alias("evr1"), F.lit(ratios[1]).cast("double").alias("evr2")
    )
