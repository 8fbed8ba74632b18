"""Boosted-tree classifier and regressor on MLlib, with patience-based early
stopping.

MLlib's own validation stop ends at the first round that does not improve.
Here the full ensemble is fitted once, its validation loss is read for every
round with ``evaluateEachIteration`` (one pass over the validation rows), and
training stops after ``patience`` rounds without a lower loss, keeping the best
round.  MLlib builds round m with seed + m and no other randomness, so the
first n trees of a longer fit are exactly the model an n-round fit would give.
Training therefore grows geometrically (a first budget of rounds, twice as many
only when the patience window has not closed inside it) and the kept model is
the longer fit cut to its best round: the saved ensemble's tree table filtered
to the first n trees, and loaded back.

A tree only sees between which of its thresholds a value lies, at most 63 per
feature.  So the thresholds are chosen first, training rows that lie between the
same ones in every feature become one row with their number as its weight, and
each of the hundreds of passes reads these.  A large table has far fewer of them
than rows.  The thresholds are then written into the saved trees, which take the
features as they are.
"""

from __future__ import annotations

import json
import logging
import os
from dataclasses import asdict, dataclass, replace

import numpy as np
from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opulens.sources.storage import new_output_path

log = logging.getLogger(__name__)

CODES = ["category_enc", "country_enc", "gender_enc", "continent_enc"]
CLASSIFIER_FEATURES = ["age", "log_worth", "wealth_per_decade", *CODES]
REGRESSOR_FEATURES = ["age", "selfMade", *CODES]
FEATURES_COL = "__features"
WEIGHT_COL = "__weight"
PATIENCE = 20
#: Rounds of the first fit; more take a longer fit from the start.
FIRST_ROUNDS = 100
MAX_BINS = 64
#: Thresholds are chosen from about so many rows.
THRESHOLD_SAMPLE = 10_000
#: With subsampling, a merged row is drawn in up to so many parts.
PARTS = 16


@dataclass(frozen=True)
class BoostSettings:
    """Tree-ensemble settings; defaults follow common boosting defaults
    (100 rounds, depth 6, rate 0.3)."""

    max_iter: int = 100
    max_depth: int = 6
    step_size: float = 0.3
    subsampling_rate: float = 1.0
    feature_fraction: float = 1.0
    min_instances_per_node: int = 1
    min_info_gain: float = 0.0
    positive_weight: float = 1.0
    seed: int = 42

    def with_rounds(self, n: int) -> "BoostSettings":
        return replace(self, max_iter=n)

    def as_dict(self) -> dict:
        return asdict(self)


def reject_leakage(features: list[str], label: str) -> None:
    """A feature list must not contain its own target."""
    if label in features:
        raise ValueError(f"feature list contains its target {label!r}")


def _subset(fraction: float) -> str:
    return "all" if fraction >= 1.0 else repr(float(fraction))


def _gbt(kind: str, label: str, s: BoostSettings, total_weight: float):
    common = dict(
        labelCol=label,
        featuresCol=FEATURES_COL,
        weightCol=WEIGHT_COL,
        maxIter=s.max_iter,
        maxDepth=s.max_depth,
        stepSize=s.step_size,
        subsamplingRate=s.subsampling_rate,
        featureSubsetStrategy=_subset(s.feature_fraction),
        minInfoGain=s.min_info_gain,
        seed=s.seed,
        maxBins=MAX_BINS,
        checkpointInterval=10,
    )
    if s.min_instances_per_node > 1:
        # Merged rows count by their weight.
        common["minWeightFractionPerNode"] = min(0.49, (s.min_instances_per_node - 0.5) / total_weight)
    if kind == "classifier":
        return GBTClassifier(lossType="logistic", **common)
    return GBTRegressor(lossType="squared", **common)


def _assembler(features: list[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=features, outputCol=FEATURES_COL, handleInvalid="error")


def thresholds_of(values: np.ndarray) -> list[float]:
    """Up to 63 thresholds halfway between neighbouring values: all there are, or
    those that come nearest to even shares of the rows."""
    distinct, counts = np.unique(values, return_counts=True)
    halfway = (distinct[:-1] + distinct[1:]) / 2
    if len(halfway) < MAX_BINS:
        return halfway.tolist()
    share = aim = len(values) / MAX_BINS
    found, below = [], counts[0]
    for threshold, count in zip(halfway, counts[1:]):
        if abs(below - aim) < abs(below + count - aim):
            found.append(float(threshold))
            aim += share
        below += count
    return found


def choose_thresholds(rows: DataFrame, features: list[str], n: int) -> list[list[float]]:
    """The thresholds of each feature, from a sample chosen by content where
    there are many rows."""
    sample = rows.select(*[F.col(f).cast("double") for f in features])
    if n > THRESHOLD_SAMPLE:
        kept = int(THRESHOLD_SAMPLE / n * (1 << 40))
        sample = rows.where(F.shiftrightunsigned(F.xxhash64(*rows.columns), 24) < kept).select(*sample.columns)
    values = np.array([tuple(r) for r in sample.collect()], float).reshape(-1, len(features))
    return [thresholds_of(column) for column in values.T]


def with_bins(df: DataFrame, features: list[str], bins: list[str], thresholds: list[list[float]]) -> DataFrame:
    """Add, per feature, how many of its thresholds the value exceeds."""
    # A bucket starts at its lower bound, a tree's right branch just above it.
    bounds = [[-np.inf, *np.nextafter(t or [0.0], np.inf).tolist(), np.inf] for t in thresholds]
    numbered = Bucketizer(splitsArray=bounds, inputCols=features, outputCols=bins, handleInvalid="error").transform(df)
    # Bins are in order, but are marked as categories, which trees group freely.
    return numbered.withColumns({b: F.col(b) + 0.0 for b in bins})


def merge_alike(kind: str, binned: DataFrame, bins: list[str], label: str, settings: BoostSettings) -> DataFrame:
    """One weighted row for all rows with the same bins, and for a classifier the
    same label; a regressor learns the same from their mean label."""
    n = F.count(F.lit(1)).cast("double")
    if kind == "classifier":
        merged = binned.groupBy(*bins, label).agg(n.alias(WEIGHT_COL))
    else:
        # Sums of the coarse parts are exact, so the mean hardly depends on the order of the rows.
        coarse = F.rint(F.col(label) * (1 << 20)) / (1 << 20)
        merged = binned.groupBy(*bins).agg(((F.sum(coarse) + F.sum(F.col(label) - coarse)) / n).alias(label), n.alias(WEIGHT_COL))
    if settings.subsampling_rate < 1:
        parts = F.least(F.col(WEIGHT_COL), F.lit(PARTS)).cast("int")
        merged = merged.withColumn("__parts", parts).withColumn("__part", F.explode(F.sequence(F.lit(1), "__parts")))
        merged = merged.withColumn(WEIGHT_COL, F.col(WEIGHT_COL) / F.col("__parts")).drop("__parts")
    if kind == "classifier" and settings.positive_weight != 1.0:
        merged = merged.withColumn(WEIGHT_COL, F.col(WEIGHT_COL) * F.when(F.col(label) == 1, settings.positive_weight).otherwise(1.0))
    return merged


def best_round(losses: list[float], patience: int = PATIENCE) -> int:
    """Number of rounds to keep: training stops once ``patience`` rounds pass
    without a lower loss, and the best round so far is kept."""
    best_i, best = 0, float("inf")
    for i, loss in enumerate(losses):
        if loss < best:
            best_i, best = i, loss
        elif i - best_i >= patience:
            break
    return best_i + 1


def first_trees(spark: SparkSession, model, n: int, thresholds: list[list[float]] | None = None):
    """The ensemble made of the first ``n`` trees of a fitted GBT model.  With
    ``thresholds``, a model fitted to bin numbers then takes the features
    themselves.

    The model is saved, its per-tree tables are filtered to tree ids below
    ``n`` and written as a new model folder with ``numTrees = n``, which is
    then loaded."""
    src = new_output_path(spark, "boosting_full")
    dst = new_output_path(spark, "boosting_cut")
    model.write().save(src)
    meta = json.loads(spark.read.text(os.path.join(src, "metadata")).first()[0])
    meta["numTrees"] = n
    if "paramMap" in meta and "maxIter" in meta["paramMap"]:
        meta["paramMap"]["maxIter"] = n
    spark.createDataFrame([(json.dumps(meta),)], "json string").coalesce(1).write.text(os.path.join(dst, "metadata"))
    data = spark.read.parquet(os.path.join(src, "data"))
    if thresholds:
        of_features = F.array(*[F.array(*[F.lit(float(v)) for v in t or [0.0]]) for t in thresholds])
        cuts = F.get(of_features, F.col("nodeData.split.featureIndex"))
        raw = F.transform("nodeData.split.leftCategoriesOrThreshold", lambda cut: F.get(cuts, F.floor(cut).cast("int")))
        data = data.withColumn("nodeData", F.col("nodeData").withField("split.leftCategoriesOrThreshold", raw))
    data.where(F.col("treeID") < n).write.parquet(os.path.join(dst, "data"))
    trees = spark.read.parquet(os.path.join(src, "treesMetadata"))
    tid = "treeID" if "treeID" in trees.columns else trees.columns[0]
    trees.where(F.col(tid) < n).write.parquet(os.path.join(dst, "treesMetadata"))
    loader = GBTClassificationModel if isinstance(model, GBTClassificationModel) else GBTRegressionModel
    return loader.load(dst)


#: Merged training rows per partition, up to so many partitions; larger tables have
#: larger partitions first.  Each tree level is a pass of short tasks, of which every
#: one takes time to start and sends a result.
ROWS_PER_PARTITION = 50_000
PARTITIONS = 16
MOST_ROWS_PER_PARTITION = 500_000


def partitions_for(n: int) -> int:
    """Partitions of ``n`` merged training rows."""
    return max(1, min(-(-n // ROWS_PER_PARTITION), PARTITIONS), -(-n // MOST_ROWS_PER_PARTITION))


def stable_layout(df: DataFrame) -> DataFrame:
    """Place rows by a hash of their content and sort them inside partitions.

    MLlib samples rows to choose split candidates, so the fitted trees depend on
    which rows sit where; a content-defined layout makes refits reproducible.  The
    number of partitions follows from the number of rows, on any cluster."""
    h = F.xxhash64(*[F.col(c) for c in df.columns])
    return df.repartition(partitions_for(df.count()), h).sortWithinPartitions(h, *df.columns)


def fit_boosted(
    kind: str,
    train: DataFrame,
    features: list[str],
    label: str,
    settings: BoostSettings = BoostSettings(),
    val: DataFrame | None = None,
    patience: int = PATIENCE,
) -> tuple[PipelineModel, int]:
    """Fit a classifier (``kind='classifier'``, log loss, class-1 weight
    ``positive_weight``) or regressor (squared error).  With ``val``, stop
    early on its loss.  Returns the fitted pipeline and the rounds kept."""
    reject_leakage(features, label)
    rows = train.select(*features, F.col(label).cast("double").alias(label))
    thresholds = choose_thresholds(rows, features, rows.count())
    bins = [f"__bin{i}" for i in range(len(features))]
    assembler = _assembler(bins)
    merged = stable_layout(merge_alike(kind, with_bins(rows, features, bins, thresholds), bins, label, settings)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        learned = assembler.transform(merged)
        total = merged.agg(F.sum(WEIGHT_COL)).first()[0] or 1.0
        if val is None:
            rounds = settings.max_iter
            gbt = _gbt(kind, label, settings, total).fit(learned)
        else:
            val_rows = val.select(*features, F.col(label).cast("double").alias(label), F.lit(1.0).alias(WEIGHT_COL))
            val_rows = assembler.transform(with_bins(val_rows, features, bins, thresholds))
            budget = min(settings.max_iter, max(2 * patience + 10, FIRST_ROUNDS))
            while True:
                gbt = _gbt(kind, label, settings.with_rounds(budget), total).fit(learned)
                losses = list(gbt.evaluateEachIteration(val_rows, "squared") if kind == "regressor" else gbt.evaluateEachIteration(val_rows))
                rounds = best_round(losses, patience)
                stopped = rounds + patience <= len(losses)
                if stopped or budget >= settings.max_iter:
                    break
                budget = min(settings.max_iter, 2 * budget)
            log.info("%s: keeping %d of %d rounds", kind, rounds, budget)
    finally:
        merged.unpersist()
    return PipelineModel(stages=[_assembler(features), first_trees(train.sparkSession, gbt, rounds, thresholds)]), rounds


def predict_probability(model: PipelineModel, df: DataFrame, out: str = "probability") -> DataFrame:
    """Class-1 probability of a fitted classifier pipeline."""
    gbt = model.stages[-1].copy({model.stages[-1].probabilityCol: "__gbt_prob", model.stages[-1].rawPredictionCol: "__gbt_raw",
                                 model.stages[-1].predictionCol: "__gbt_pred"})
    scored = gbt.transform(model.stages[0].transform(df))
    return scored.withColumn(out, vector_to_array("__gbt_prob")[1]).drop("__gbt_prob", "__gbt_raw", "__gbt_pred", FEATURES_COL)


def predict_value(model: PipelineModel, df: DataFrame, out: str = "prediction") -> DataFrame:
    """Prediction of a fitted regressor pipeline."""
    gbt = model.stages[-1].copy({model.stages[-1].predictionCol: "__gbt_pred"})
    scored = gbt.transform(model.stages[0].transform(df))
    return scored.withColumnRenamed("__gbt_pred", out).drop(FEATURES_COL)
