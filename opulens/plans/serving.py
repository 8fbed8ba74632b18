"""Scoring jobs: score all valid requests with a saved bundle, and score a
what-if grid for sensitivity analysis."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opulens.operators.boosting import predict_value
from opulens.operators.features import MILLIONS_PER_BILLION
from opulens.operators.scoring import RESPONSE_COLUMNS, display_columns, score_features
from opulens.plans.profiles import cleaned_profiles, profile_features
from opulens.plans.requests import VALIDATED_COLUMNS, request_features, validated_requests
from opulens.plans.training import train_model_bundle
from opulens.sources.bundle import Bundle, latest_bundle, load_bundle
from opulens.sources.storage import new_output_path, write_table
from opulens.sources.tables import read_country_ref

log = logging.getLogger(__name__)

# What-if grid: worth in billions from 1.0 to 200.0 by 0.5, ages 25 to 100,
# these sixteen categories, the 30 most listed countries, both genders.
SCENARIO_WORTH = (1.0, 200.0, 0.5)
SCENARIO_AGES = (25, 100)
SCENARIO_CATEGORIES = [
    "Technology", "Finance", "Fashion & Retail", "Real Estate", "Diversified", "Manufacturing",
    "Food & Beverage", "Media & Entertainment", "Automotive", "Healthcare", "Metals & Mining",
    "Energy", "Telecom", "Sports", "Construction & Engineering", "Logistics",
]
SCENARIO_COUNTRIES = 30
SCENARIO_GENDERS = ["M", "F"]


def bundle_for(spark: SparkSession, data_dir: str) -> Bundle:
    """The newest bundle trained on ``data_dir``; one is trained if none exists."""
    path = latest_bundle(spark, data_dir)
    if path is None:
        log.info("no bundle for %s yet: training one", data_dir)
        train_model_bundle(spark, data_dir)
        path = latest_bundle(spark, data_dir)
    return load_bundle(spark, path)


def score_requests_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all requests, quarantine the rejected ones with their errors,
    score the accepted ones through the chained models and write the responses."""
    bundle = bundle_for(spark, data_dir)
    validated = write_table(
        validated_requests(spark, data_dir), new_output_path(spark, "score_requests_batch_validated"), partition_by=["accepted"]
    )
    accepted = validated.where(F.col("accepted") == "true").select(*VALIDATED_COLUMNS)
    feats = request_features(accepted, read_country_ref(spark, data_dir), bundle.encoder)
    responses = score_features(bundle, feats).select("request_id", "received_at", *RESPONSE_COLUMNS)
    return write_table(responses, new_output_path(spark, "score_requests_batch"))


def score_listed_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected worth and segment of everyone on the list, from their known
    self-made flag, and how far their actual worth lies from it."""
    bundle = bundle_for(spark, data_dir)
    rows = bundle.encoder.transform(profile_features(spark, data_dir))
    valued = predict_value(bundle.regressor, rows, "expected")
    scored = bundle.segments.assign(valued, distance=None).select(
        "person_id", "edition", "log_worth", F.col("selfMade").alias("selfMade_used"), F.bround("expected", 4).alias("log_worth_predicted"),
        F.bround(F.expm1("expected") / MILLIONS_PER_BILLION, 4).alias("worth_billion_usd"), (F.col("log_worth") - F.col("expected")).alias("log_gap"),
        "cluster", F.lit(bundle.segments.k).alias("n_clusters"),
    )
    return write_table(scored, new_output_path(spark, "score_listed_people"))


def scenario_grid(spark: SparkSession, countries: DataFrame) -> DataFrame:
    """The what-if grid as explodes of literal ranges over the country rows.

    Worth values are exploded first and spread over tasks before the other
    dimensions multiply them, so no task builds more than its share."""
    lo, hi, step = SCENARIO_WORTH
    n_worth = int(round((hi - lo) / step)) + 1
    worth = F.explode(F.sequence(F.lit(0), F.lit(n_worth - 1))).alias("__w")
    base = countries.select("country", worth).withColumn("finalWorth", F.lit(lo) + F.col("__w") * F.lit(step)).drop("__w")
    base = base.repartition(max(8, spark.sparkContext.defaultParallelism))
    grid = base.withColumn("age", F.explode(F.sequence(F.lit(SCENARIO_AGES[0]), F.lit(SCENARIO_AGES[1]))))
    grid = grid.withColumn("category", F.explode(F.array(*[F.lit(c) for c in SCENARIO_CATEGORIES])))
    grid = grid.withColumn("gender", F.explode(F.array(*[F.lit(g) for g in SCENARIO_GENDERS])))
    return grid.select("finalWorth", F.col("age").cast("int").alias("age"), "category", "country", "gender")


def top_countries(spark: SparkSession, data_dir: str, n: int = SCENARIO_COUNTRIES) -> DataFrame:
    """The ``n`` countries with most rows in the cleaned list, ties by name."""
    counts = cleaned_profiles(spark, data_dir).where(F.col("country").isNotNull()).groupBy("country").count()
    return counts.orderBy(F.col("count").desc(), F.col("country").asc()).limit(n).select("country")


def scenario_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the what-if grid through the chained models, with segment names and
    probability bands; the scored grid is written."""
    bundle = bundle_for(spark, data_dir)
    grid = scenario_grid(spark, top_countries(spark, data_dir))
    rows = grid.withColumns({"__worth_b": F.col("finalWorth"), "__age_int": F.col("age"), "age": F.col("age").cast("double")})
    scored = score_features(bundle, request_features(rows, read_country_ref(spark, data_dir), bundle.encoder))
    scored = scored.withColumns(display_columns(scored))
    out = scored.select(
        F.col("__worth_b").alias("finalWorth"),
        F.col("__age_int").alias("age"),
        "category",
        "country",
        "gender",
        *RESPONSE_COLUMNS,
        "segment_name",
        "probability_band",
    )
    return write_table(out, new_output_path(spark, "scenario_scoring"))
