"""Jobs over the log of served answers: model quality in service, per bundle.

``prediction_log`` holds one row per answer, retries included, with outcomes
that become known later.  Every metric counts every logged row that has the
outcome it needs.  Segment quality joins each answer to the body of its
request, taken from the earliest received copy of that request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opulens.functions.derive import SEGMENT_NAMES, probability_band, probability_pct, segment_name, utc_month
from opulens.operators import metrics
from opulens.operators.cluster_quality import davies_bouldin, silhouette, standardize_within
from opulens.operators.segments import segment_profiles
from opulens.plans.sql import round_even_sql
from opulens.sources.storage import materialize, write_job_table
from opulens.sources.tables import read_prediction_log, read_score_requests

VERSION = "model_version"


def _with_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_prediction_log(spark, data_dir).where(F.col("actual_self_made").isNotNull())


def _with_worth(spark: SparkSession, data_dir: str) -> DataFrame:
    log = read_prediction_log(spark, data_dir).where(F.col("actual_worth").isNotNull())
    return log.select(
        "request_id", VERSION, F.log1p("actual_worth").alias("log_true"), F.col("log_worth_pred").alias("log_pred")
    )


# --------------------------------------------------------------------------
# Classifier quality
# --------------------------------------------------------------------------

ROC_AUC_BY_MODEL_VERSION_SQL = """
SELECT model_version, CAST(n_pos AS BIGINT) AS n_pos, CAST(n_neg AS BIGINT) AS n_neg,
  CASE WHEN n_pos = 0 OR n_neg = 0 THEN NULL ELSE (rank_pos - n_pos * (n_pos + 1) / 2.0) / (n_pos * n_neg) END AS roc_auc
FROM (
  SELECT model_version, count(*) FILTER (WHERE y = 1) AS n_pos, count(*) FILTER (WHERE y = 0) AS n_neg,
         coalesce(sum(r) FILTER (WHERE y = 1), 0) AS rank_pos
  FROM (SELECT model_version, actual_self_made AS y,
               rank() OVER (PARTITION BY model_version ORDER BY prob_self_made)
               + (count(*) OVER (PARTITION BY model_version, prob_self_made) - 1) / 2.0 AS r
        FROM prediction_log WHERE actual_self_made IS NOT NULL AND prob_self_made IS NOT NULL)
  GROUP BY model_version)"""


def roc_auc_by_model_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC-AUC of logged probabilities against later outcomes, per bundle."""
    return metrics.roc_auc(_with_outcome(spark, data_dir), [VERSION], "actual_self_made", "prob_self_made")


def _counts_sql() -> str:
    return """SELECT model_version, count(*) AS n,
    count(*) FILTER (WHERE actual_self_made = 1 AND pred_self_made = 1) AS tp,
    count(*) FILTER (WHERE actual_self_made = 0 AND pred_self_made = 1) AS fp,
    count(*) FILTER (WHERE actual_self_made = 1 AND pred_self_made = 0) AS fn,
    count(*) FILTER (WHERE actual_self_made = 0 AND pred_self_made = 0) AS tn
  FROM prediction_log WHERE actual_self_made IS NOT NULL GROUP BY model_version"""


def _div(a: str, b: str) -> str:
    return f"CASE WHEN ({b}) = 0 THEN 0.0 ELSE ({a}) / CAST(({b}) AS DOUBLE) END"


CLASSIFICATION_METRICS_BY_MODEL_VERSION_SQL = f"""
WITH c AS ({_counts_sql()}),
pr AS (SELECT *, {_div('tp', 'tp + fp')} AS precision, {_div('tp', 'tp + fn')} AS recall FROM c)
SELECT model_version, CAST(n AS BIGINT) AS n, {_div('tp + tn', 'n')} AS accuracy, precision, recall,
  {_div('2 * precision * recall', 'precision + recall')} AS f1
FROM pr"""


def classification_metrics_by_model_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, precision, recall and F1 of logged predictions, per bundle."""
    return metrics.binary_metrics(_with_outcome(spark, data_dir), [VERSION], "actual_self_made", "pred_self_made")


CONFUSION_MATRIX_BY_MODEL_VERSION_SQL = """
SELECT v.model_version, a.actual, p.predicted,
  CAST(count(l.model_version) AS BIGINT) AS n
FROM (SELECT DISTINCT model_version FROM prediction_log WHERE actual_self_made IS NOT NULL) v
CROSS JOIN (VALUES (0), (1)) a(actual) CROSS JOIN (VALUES (0), (1)) p(predicted)
LEFT JOIN prediction_log l ON l.model_version = v.model_version AND l.actual_self_made = a.actual
  AND l.pred_self_made = p.predicted
GROUP BY v.model_version, a.actual, p.predicted"""


def confusion_matrix_by_model_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled counts of actual against predicted flag, per bundle."""
    return metrics.confusion_matrix(_with_outcome(spark, data_dir), [VERSION], "actual_self_made", "pred_self_made")


CLASSIFICATION_REPORT_BY_MODEL_VERSION_SQL = f"""
WITH c AS ({_counts_sql()}),
k AS (SELECT *, {_div('tn', 'tn + fn')} AS p0, {_div('tn', 'tn + fp')} AS r0, {_div('tp', 'tp + fp')} AS p1,
             {_div('tp', 'tp + fn')} AS r1, tn + fp AS s0, tp + fn AS s1, {_div('tp + tn', 'n')} AS acc FROM c),
f AS (SELECT *, {_div('2 * p0 * r0', 'p0 + r0')} AS f0, {_div('2 * p1 * r1', 'p1 + r1')} AS f1 FROM k)
SELECT model_version, '0' AS row_label, p0 AS precision, r0 AS recall, f0 AS f1, CAST(s0 AS BIGINT) AS support FROM f
UNION ALL SELECT model_version, '1', p1, r1, f1, CAST(s1 AS BIGINT) FROM f
UNION ALL SELECT model_version, 'accuracy', NULL, NULL, acc, CAST(n AS BIGINT) FROM f
UNION ALL SELECT model_version, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, CAST(n AS BIGINT) FROM f
UNION ALL SELECT model_version, 'weighted avg', {_div('p0 * s0 + p1 * s1', 'n')}, {_div('r0 * s0 + r1 * s1', 'n')},
  {_div('f0 * s0 + f1 * s1', 'n')}, CAST(n AS BIGINT) FROM f"""


def classification_report_by_model_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support with averages, per bundle."""
    return metrics.classification_report(_with_outcome(spark, data_dir), [VERSION], "actual_self_made", "pred_self_made")


# --------------------------------------------------------------------------
# Regressor quality
# --------------------------------------------------------------------------

REGRESSION_METRICS_BY_MODEL_VERSION_SQL = """
WITH r AS (SELECT model_version, ln(1 + actual_worth) AS yl, log_worth_pred AS pl FROM prediction_log WHERE actual_worth IS NOT NULL),
e AS (SELECT *, exp(yl) - 1 AS y, exp(pl) - 1 AS p FROM r)
SELECT model_version, CAST(count(*) AS BIGINT) AS n, avg(abs(pl - yl)) AS mae, sqrt(avg(power(pl - yl, 2))) AS rmse,
  CASE WHEN var_pop(yl) * count(*) = 0 THEN NULL ELSE 1 - sum(power(pl - yl, 2)) / (var_pop(yl) * count(*)) END AS r2,
  avg(abs(y - p)) AS mae_raw, sqrt(avg(power(y - p, 2))) AS rmse_raw, 100 * avg(abs(y - p) / (abs(y) + 1e-8)) AS mape_raw
FROM e GROUP BY model_version"""


def regression_metrics_by_model_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log- and raw-scale errors of logged worth predictions, per bundle."""
    return metrics.regression_metrics(_with_worth(spark, data_dir), [VERSION], "log_true", "log_pred")


ACTUAL_VS_PREDICTED_PAIRS_SQL = """
SELECT request_id, model_version, log_true, log_pred,
  least(min(log_true) OVER w, min(log_pred) OVER w) AS axis_lo,
  greatest(max(log_true) OVER w, max(log_pred) OVER w) AS axis_hi
FROM (SELECT request_id, model_version, ln(1 + actual_worth) AS log_true, log_worth_pred AS log_pred
      FROM prediction_log WHERE actual_worth IS NOT NULL)
WINDOW w AS (PARTITION BY model_version)"""


def actual_vs_predicted_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of true and predicted log worth with shared axis limits per bundle."""
    pairs = metrics.actual_vs_predicted(_with_worth(spark, data_dir), [VERSION], "log_true", "log_pred")
    return pairs.select("request_id", VERSION, "log_true", "log_pred", "axis_lo", "axis_hi")


QUALITY_METRICS = ["roc_auc", "accuracy", "precision", "recall", "f1", "mae", "rmse", "r2"]

QUALITY_BY_MODEL_VERSION_SQL = f"""
WITH auc AS ({ROC_AUC_BY_MODEL_VERSION_SQL}),
cls AS ({CLASSIFICATION_METRICS_BY_MODEL_VERSION_SQL}),
reg AS ({REGRESSION_METRICS_BY_MODEL_VERSION_SQL})
SELECT v.model_version, {round_even_sql('auc.roc_auc', 4)} AS roc_auc, {round_even_sql('cls.accuracy', 4)} AS accuracy,
  {round_even_sql('cls.precision', 4)} AS precision, {round_even_sql('cls.recall', 4)} AS recall, {round_even_sql('cls.f1', 4)} AS f1,
  {round_even_sql('reg.mae', 4)} AS mae, {round_even_sql('reg.rmse', 4)} AS rmse, {round_even_sql('reg.r2', 4)} AS r2
FROM (SELECT DISTINCT model_version FROM prediction_log) v
LEFT JOIN auc USING (model_version) LEFT JOIN cls USING (model_version) LEFT JOIN reg USING (model_version)"""


def quality_by_model_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row of rounded metrics per bundle; the table is also written."""
    auc = roc_auc_by_model_version(spark, data_dir).select(VERSION, "roc_auc")
    cls = classification_metrics_by_model_version(spark, data_dir).select(VERSION, "accuracy", "precision", "recall", "f1")
    reg = regression_metrics_by_model_version(spark, data_dir).select(VERSION, "mae", "rmse", "r2")
    versions = read_prediction_log(spark, data_dir).select(VERSION).distinct()
    wide = versions.join(auc, VERSION, "left").join(cls, VERSION, "left").join(reg, VERSION, "left")
    wide = wide.select(VERSION, *[F.bround(F.col(m), 4).alias(m) for m in QUALITY_METRICS])
    return write_job_table(wide, "quality_by_model_version")


# --------------------------------------------------------------------------
# Probability bands and segment names
# --------------------------------------------------------------------------

def _band_sql(p: str) -> str:
    return f"CASE WHEN {p} >= 0.6 THEN 'high' WHEN {p} >= 0.35 THEN 'medium' ELSE 'low' END"


PROBABILITY_BANDS_SQL = f"""
SELECT request_id, model_version, scored_at, {round_even_sql('100 * prob_self_made', 1)} AS prob_pct,
  {_band_sql('prob_self_made')} AS band
FROM prediction_log"""


def probability_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each logged probability as a gauge band with its percentage."""
    log = read_prediction_log(spark, data_dir)
    return log.select(
        "request_id",
        VERSION,
        "scored_at",
        probability_pct("prob_self_made").alias("prob_pct"),
        probability_band("prob_self_made").alias("band"),
    )


BAND_OUTCOME_RATES_SQL = f"""
SELECT model_version, {_band_sql('prob_self_made')} AS band, CAST(count(*) AS BIGINT) AS n,
  avg(prob_self_made) AS mean_prob, avg(actual_self_made) AS observed_rate
FROM prediction_log WHERE actual_self_made IS NOT NULL GROUP BY ALL"""


def band_outcome_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed self-made rate and mean probability per band and bundle."""
    log = _with_outcome(spark, data_dir).withColumn("band", probability_band("prob_self_made"))
    return log.groupBy(VERSION, "band").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.avg("prob_self_made").alias("mean_prob"),
        F.avg(F.col("actual_self_made").cast("double")).alias("observed_rate"),
    )


SEGMENT_NAMES_SQL = f"""
SELECT model_version, cluster, CAST(max(n_clusters) AS INTEGER) AS n_clusters,
  CASE WHEN cluster BETWEEN 0 AND {len(SEGMENT_NAMES) - 1}
       THEN ([{', '.join(repr(n) for n in SEGMENT_NAMES)}])[cluster + 1]
       ELSE 'Wealth Segment ' || CAST(cluster AS VARCHAR) END AS segment_name,
  CAST(count(*) AS BIGINT) AS n
FROM prediction_log GROUP BY model_version, cluster"""


def segment_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display name and answer count of each served segment."""
    log = read_prediction_log(spark, data_dir)
    out = log.groupBy(VERSION, "cluster").agg(
        F.max("n_clusters").cast("int").alias("n_clusters"), F.count(F.lit(1)).cast("long").alias("n")
    )
    return out.select(VERSION, "cluster", "n_clusters", segment_name("cluster").alias("segment_name"), "n")


# --------------------------------------------------------------------------
# Segment quality in service
# --------------------------------------------------------------------------

FIRST_REQUEST_SQL = """
first_request AS (
  SELECT request_id, age, "finalWorth" AS worth
  FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY received_at) AS rn FROM score_requests)
  WHERE rn = 1
),
points AS (
  SELECT l.model_version, l.cluster, r.age, ln(1 + 1000 * r.worth) AS log_worth, CAST(l.pred_self_made AS DOUBLE) AS self_made
  FROM prediction_log l JOIN first_request r USING (request_id)
)"""


def first_requests(requests: DataFrame) -> DataFrame:
    """The body of each request as first received: one row per request_id.

    ``min_by`` is an ordinary aggregate, combined map-side, so retried requests
    collapse before the shuffle."""
    first = requests.groupBy("request_id").agg(
        F.min_by(F.struct("age", "finalWorth"), "received_at").alias("__r")
    )
    return first.select("request_id", F.col("__r.age").alias("age"), F.col("__r.finalWorth").alias("finalWorth"))


def served_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each logged answer with the coordinates its segment was chosen on:
    request age, ln(1 + 1000 * worth in billions) and the predicted flag."""
    log = read_prediction_log(spark, data_dir).select("request_id", VERSION, "cluster", "pred_self_made")
    bodies = first_requests(read_score_requests(spark, data_dir))
    joined = log.join(bodies, "request_id", "inner")
    return joined.select(
        VERSION,
        "cluster",
        F.col("age").cast("double").alias("age"),
        F.log1p(1000.0 * F.col("finalWorth")).alias("log_worth"),
        F.col("pred_self_made").cast("double").alias("self_made"),
    )


COORDS = ["age", "log_worth", "self_made"]

CLUSTER_PROFILES_SQL = (
    "WITH "
    + FIRST_REQUEST_SQL
    + f""",
long AS (SELECT model_version, cluster, 'age' AS feature, age AS v FROM points
         UNION ALL SELECT model_version, cluster, 'log_worth', log_worth FROM points
         UNION ALL SELECT model_version, cluster, 'selfMade', self_made FROM points)
SELECT model_version, cluster, feature, {round_even_sql('avg(v)', 3)} AS mean, {round_even_sql('quantile_cont(v, 0.5)', 3)} AS median
FROM long GROUP BY ALL"""
)


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and exact median of each served segment's unscaled inputs."""
    points = materialize(served_points(spark, data_dir))
    features = {"age": "age", "log_worth": "log_worth", "selfMade": "self_made"}
    return segment_profiles(points, [VERSION], "cluster", features, digits=3)


def _scaled_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return standardize_within(served_points(spark, data_dir).na.drop(subset=COORDS), [VERSION], COORDS)


DAVIES_BOULDIN_INDEX_SQL = (
    "WITH "
    + FIRST_REQUEST_SQL
    + """,
clean AS (SELECT * FROM points WHERE age IS NOT NULL AND log_worth IS NOT NULL AND self_made IS NOT NULL),
stats AS (SELECT model_version, avg(age) ma, stddev_pop(age) sa, avg(log_worth) ml, stddev_pop(log_worth) sl,
                 avg(self_made) ms, stddev_pop(self_made) ss FROM clean GROUP BY model_version),
z AS (SELECT c.model_version, c.cluster,
        CASE WHEN sa > 0 THEN (age - ma) / sa ELSE 0 END AS x1,
        CASE WHEN sl > 0 THEN (log_worth - ml) / sl ELSE 0 END AS x2,
        CASE WHEN ss > 0 THEN (self_made - ms) / ss ELSE 0 END AS x3
      FROM clean c JOIN stats USING (model_version)),
cent AS (SELECT model_version, cluster, avg(x1) c1, avg(x2) c2, avg(x3) c3 FROM z GROUP BY ALL),
spread AS (SELECT z.model_version, z.cluster, avg(sqrt(power(x1 - c1, 2) + power(x2 - c2, 2) + power(x3 - c3, 2))) AS s
           FROM z JOIN cent USING (model_version, cluster) GROUP BY ALL),
cs AS (SELECT * FROM cent JOIN spread USING (model_version, cluster)),
worst AS (SELECT a.model_version, a.cluster,
            max((a.s + b.s) / sqrt(power(a.c1 - b.c1, 2) + power(a.c2 - b.c2, 2) + power(a.c3 - b.c3, 2))) AS w
          FROM cs a JOIN cs b ON a.model_version = b.model_version AND a.cluster <> b.cluster GROUP BY ALL),
counts AS (SELECT model_version, count(*) AS k FROM cent GROUP BY model_version)
SELECT counts.model_version, CAST(k AS BIGINT) AS n_clusters, CASE WHEN k >= 2 THEN avg(w) END AS davies_bouldin
FROM counts LEFT JOIN worst USING (model_version) GROUP BY counts.model_version, k"""
)


def davies_bouldin_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Davies-Bouldin index of the served segmentation per bundle, all rows."""
    return davies_bouldin(_scaled_points(spark, data_dir), [VERSION], "cluster", COORDS)


SILHOUETTE_SCORE_SQL = (
    "WITH "
    + FIRST_REQUEST_SQL
    + """,
clean AS (SELECT * FROM points WHERE age IS NOT NULL AND log_worth IS NOT NULL AND self_made IS NOT NULL),
stats AS (SELECT model_version, avg(age) ma, stddev_pop(age) sa, avg(log_worth) ml, stddev_pop(log_worth) sl,
                 avg(self_made) ms, stddev_pop(self_made) ss FROM clean GROUP BY model_version),
z AS (SELECT row_number() OVER () AS pid, c.model_version, c.cluster,
        CASE WHEN sa > 0 THEN (age - ma) / sa ELSE 0 END AS x1,
        CASE WHEN sl > 0 THEN (log_worth - ml) / sl ELSE 0 END AS x2,
        CASE WHEN ss > 0 THEN (self_made - ms) / ss ELSE 0 END AS x3
      FROM clean c JOIN stats USING (model_version)),
sizes AS (SELECT model_version, cluster, count(*) AS n_c FROM z GROUP BY ALL),
md AS (SELECT a.pid, a.model_version, a.cluster AS own, b.cluster AS other,
         sum(sqrt(power(a.x1 - b.x1, 2) + power(a.x2 - b.x2, 2) + power(a.x3 - b.x3, 2))) AS total,
         count(*) FILTER (WHERE a.pid <> b.pid) AS cnt
       FROM z a JOIN z b ON a.model_version = b.model_version GROUP BY ALL),
ab AS (SELECT pid, model_version, own,
         max(CASE WHEN own = other THEN CASE WHEN cnt > 0 THEN total / cnt ELSE 0 END END) AS a,
         min(CASE WHEN own <> other THEN total / cnt END) AS b
       FROM md GROUP BY ALL),
s AS (SELECT ab.model_version,
        CASE WHEN sizes.n_c <= 1 OR b IS NULL OR greatest(a, b) = 0 THEN 0 ELSE (b - a) / greatest(a, b) END AS s
      FROM ab JOIN sizes ON ab.model_version = sizes.model_version AND ab.own = sizes.cluster),
counts AS (SELECT model_version, count(*) AS k FROM sizes GROUP BY model_version)
SELECT counts.model_version, CAST(k AS BIGINT) AS n_clusters, CASE WHEN k >= 2 THEN avg(s.s) END AS silhouette
FROM counts LEFT JOIN s USING (model_version) GROUP BY counts.model_version, k"""
)


def silhouette_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silhouette of the served segmentation per bundle (sampled estimate,
    exact for small bundles)."""
    return silhouette(_scaled_points(spark, data_dir), [VERSION], "cluster", COORDS)


SEGMENT_DRIFT_BY_MONTH_SQL = """
WITH log AS (SELECT model_version, CAST(date_trunc('month', scored_at) AS DATE) AS month, cluster FROM prediction_log)
SELECT m.model_version, m.month, c.cluster, CAST(count(l.cluster) AS BIGINT) AS n, count(l.cluster) / any_value(m.answers) AS share
FROM (SELECT model_version, month, count(*) AS answers FROM log GROUP BY ALL) m
JOIN (SELECT DISTINCT model_version, cluster FROM log) c USING (model_version)
LEFT JOIN log l ON l.model_version = m.model_version AND l.month = m.month AND l.cluster = c.cluster
GROUP BY m.model_version, m.month, c.cluster"""


def segment_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of answers per segment, model version and month of the answer."""
    log = read_prediction_log(spark, data_dir)
    counts = log.groupBy(VERSION, utc_month(F.col("scored_at")).alias("month"), "cluster").agg(F.count(F.lit(1)).alias("n"))
    months = counts.groupBy(VERSION, "month").agg(F.sum("n").alias("answers"))
    every = months.join(counts.select(VERSION, "cluster").distinct(), VERSION)
    filled = every.join(counts, [VERSION, "month", "cluster"], "left")
    n = F.coalesce("n", F.lit(0))
    return filled.select(VERSION, "month", "cluster", n.alias("n"), (n / F.col("answers")).alias("share"))
