"""The scoring chain: classifier, then regressor and segmentation fed with the
classifier's hard prediction, assembled into three response structs.

Every step is a row-wise transform, so the chain has no shuffle and serves a
batch table and a stream alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opulens.functions.derive import probability_band, segment_name
from opulens.operators.boosting import predict_probability, predict_value
from opulens.sources.bundle import Bundle

RESPONSE_COLUMNS = ["self_made", "worth", "cluster"]
SELF_MADE_LABEL = "Self-Made"
INHERITED_LABEL = "Inherited"


def score_features(bundle: Bundle, rows: DataFrame, known_flag: str | None = None) -> DataFrame:
    """Add ``self_made``, ``worth`` and ``cluster`` structs to feature rows.

    ``known_flag`` names a column of known self-made flags (0 or 1).  Where it
    is not null, worth and cluster are predicted from it instead of from the
    classifier's answer, which is still reported.

    The probability is rounded to 4 dp for the response, but the prediction
    (probability >= 0.5) and the worth back-transform use unrounded values.
    """
    p = predict_probability(bundle.classifier, rows, "__p")
    p = p.withColumn("__pred", (F.col("__p") >= 0.5).cast("int"))
    known = F.col(known_flag).cast("int") if known_flag else F.lit(None).cast("int")
    p = p.withColumn("__used", F.coalesce(known, F.col("__pred"))).withColumn("selfMade", F.col("__used"))
    r = predict_value(bundle.regressor, p, "__log")
    c = bundle.segments.assign(r, cluster="__cluster", distance=None)
    sil = bundle.silhouette
    stored = F.lit(round(float(sil), 4) if sil is not None else None).cast("double")
    label = F.when(F.col("__pred") == 1, F.lit(SELF_MADE_LABEL)).otherwise(F.lit(INHERITED_LABEL))
    return c.withColumns(
        {
            "self_made": F.struct(
                F.bround("__p", 4).alias("probability"), F.col("__pred").alias("prediction"), label.alias("label")
            ),
            "worth": F.struct(
                F.bround("__log", 4).alias("log_worth_predicted"),
                F.bround(F.expm1("__log") / 1000.0, 4).alias("worth_billion_usd"),
                F.col("__used").alias("selfMade_used"),
            ),
            "cluster": F.struct(
                F.col("__cluster").alias("cluster"),
                F.lit(bundle.segments.k).cast("int").alias("n_clusters"),
                stored.alias("silhouette"),
            ),
        }
    ).drop("__p", "__pred", "__used", "__log", "__cluster")


def display_columns(scored: DataFrame) -> dict[str, Column]:
    """Segment name and probability band of a scored row, for display."""
    return {
        "segment_name": segment_name(F.col("cluster.cluster")),
        "probability_band": probability_band(F.col("self_made.probability")),
    }
