"""The model bundle: everything scoring needs, saved in one folder.

Layout of a bundle folder:

- ``classifier/``, ``regressor/``  fitted ``PipelineModel`` s (assembler + trees)
- ``segments/``                     population scaler and k-means centroids
- ``encoder/``                      category vocabulary (Parquet)
- ``split/``                        split membership of the training rows
- ``metrics/``                      long metrics table (model, split, metric, value)
- ``manifest/``                     JSON: ordered feature lists, k, stored silhouette,
                                    the data folder it was trained on; written last
"""

from __future__ import annotations

import hashlib
import json
import os
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from opulens.operators.encoding import CategoryEncoderModel
from opulens.operators.segments import Segmenter
from opulens.sources.storage import new_output_path, output_root

ARTIFACTS = ["classifier", "regressor", "segments", "encoder", "metrics", "manifest"]
BUNDLE_JOB = "train_model_bundle"


@dataclass
class Bundle:
    classifier: PipelineModel
    regressor: PipelineModel
    segments: Segmenter
    encoder: CategoryEncoderModel
    manifest: dict
    metrics: DataFrame

    @property
    def silhouette(self) -> float | None:
        return self.manifest.get("silhouette")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def missing_artifacts(spark: SparkSession, path: str) -> list[str]:
    return [a for a in ARTIFACTS if not _exists(spark, os.path.join(path, a))]


def save_bundle(spark: SparkSession, path: str, *, classifier: PipelineModel, regressor: PipelineModel,
                segments: Segmenter, encoder: CategoryEncoderModel, split: DataFrame, metrics: DataFrame,
                manifest: dict) -> str:
    classifier.write().save(os.path.join(path, "classifier"))
    regressor.write().save(os.path.join(path, "regressor"))
    segments.save(os.path.join(path, "segments"), spark)
    encoder.write().save(os.path.join(path, "encoder"))
    split.write.mode("errorifexists").parquet(os.path.join(path, "split"))
    metrics.write.mode("errorifexists").parquet(os.path.join(path, "metrics"))
    spark.createDataFrame([(json.dumps(manifest),)], "json string").write.text(os.path.join(path, "manifest"))
    return path


def load_bundle(spark: SparkSession, path: str) -> Bundle:
    """Load every artifact, failing with the names of all that are missing."""
    missing = missing_artifacts(spark, path)
    if missing:
        raise FileNotFoundError(f"bundle at {path} is missing artifacts: {', '.join(missing)}")
    manifest = json.loads(spark.read.text(os.path.join(path, "manifest")).first()[0])
    return Bundle(
        classifier=PipelineModel.load(os.path.join(path, "classifier")),
        regressor=PipelineModel.load(os.path.join(path, "regressor")),
        segments=Segmenter.load(spark, os.path.join(path, "segments")),
        encoder=CategoryEncoderModel.read().session(spark).load(os.path.join(path, "encoder")),
        manifest=manifest,
        metrics=spark.read.parquet(os.path.join(path, "metrics")),
    )


def _bundles_of(data_dir: str) -> str:
    """Bundles lie in a folder of their own per data folder, so that the newest is
    found by name even if parts of it are missing."""
    return os.path.join(BUNDLE_JOB, hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16])


def new_bundle_path(spark: SparkSession, data_dir: str) -> str:
    return new_output_path(spark, _bundles_of(data_dir))


def latest_bundle(spark: SparkSession, data_dir: str) -> str | None:
    """The newest bundle trained on ``data_dir`` under the output root, complete
    or not: loading it names what is missing."""
    root = os.path.join(output_root(spark), _bundles_of(data_dir))
    if not _exists(spark, root):
        return None
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    names = sorted(f.getPath().getName() for f in found if f.isDirectory())
    return os.path.join(root, names[-1]) if names else None
