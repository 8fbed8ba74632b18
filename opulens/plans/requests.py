"""Jobs over scoring requests: validation, rejection reasons and feature rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opulens.operators.encoding import CategoryEncoder, CategoryEncoderModel
from opulens.operators.features import MILLIONS_PER_BILLION, add_continent
from opulens.operators.validation import rule_failures, validate_requests
from opulens.functions.derive import log_worth, wealth_per_decade
from opulens.plans.profiles import profile_features
from opulens.plans.sql import strip_sql, with_features
from opulens.sources.storage import new_output_path, write_job_table, write_table
from opulens.sources.tables import read_country_ref, read_prediction_log, read_score_requests

VALIDATED_COLUMNS = ["request_id", "client_id", "received_at", "finalWorth", "age", "category", "country", "gender"]
ENCODED_COLUMNS = ["category", "country", "gender", "continent"]
CODE_COLUMNS = [f"{c}_enc" for c in ENCODED_COLUMNS]


def _blank_sql(c: str) -> str:
    return f"({c} IS NULL OR {strip_sql(c)} = '')"


def _errors_sql() -> str:
    ws = _blank_sql
    return f"""list_filter([
    CASE WHEN "finalWorth" IS NULL OR isnan("finalWorth") OR "finalWorth" <= 0 THEN 'finalWorth' END,
    CASE WHEN age IS NULL OR isnan(age) OR age <= 0 OR age >= 130 THEN 'age' END,
    CASE WHEN gender IS NULL OR gender NOT IN ('M', 'F') THEN 'gender' END,
    CASE WHEN {ws('category')} THEN 'category' END,
    CASE WHEN {ws('country')} THEN 'country' END], lambda e: e IS NOT NULL)"""


VALIDATE_SCORE_REQUESTS_SQL = f"""
SELECT request_id, client_id, received_at, "finalWorth", age, {strip_sql('category')} AS category,
  {strip_sql('country')} AS country, gender, len(errors) = 0 AS accepted, errors
FROM (SELECT *, {_errors_sql()} AS errors FROM score_requests)"""


def validated_requests(spark: SparkSession, data_dir: str, extra: list[str] | None = None) -> DataFrame:
    """Every request with ``accepted`` and ``errors`` (lazy)."""
    return validate_requests(read_score_requests(spark, data_dir), keep=VALIDATED_COLUMNS + (extra or []))


def validate_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every request; accepted rows and rejected rows with their errors
    are written in one pass, as the two partitions of one table."""
    path = new_output_path(spark, "validate_score_requests")
    written = write_table(validated_requests(spark, data_dir), path, partition_by=["accepted"])
    # Partition values are read back as text.
    return written.select(*VALIDATED_COLUMNS, F.col("accepted").cast("boolean").alias("accepted"), "errors")


REJECTED_REQUEST_REASONS_SQL = f"""
SELECT channel, rule, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT request_id) AS BIGINT) AS n_requests,
  CAST(count(DISTINCT client_id) AS BIGINT) AS n_clients
FROM (SELECT channel, request_id, client_id, unnest({_errors_sql()}) AS rule FROM score_requests)
GROUP BY channel, rule"""


def rejected_request_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failing rows, distinct requests and distinct clients per channel and rule."""
    return rule_failures(validated_requests(spark, data_dir, extra=["channel"]), ["channel"])


def request_features(requests: DataFrame, country_ref: DataFrame, encoder: CategoryEncoderModel) -> DataFrame:
    """Feature rows of accepted requests, derived as training derives them.

    Worth arrives in billions and becomes millions before log_worth and
    wealth_per_decade; continent comes from the stripped country; codes come
    from the fitted vocabulary.  No cleaning is applied.
    """
    rows = requests.withColumn("finalWorth", F.col("finalWorth") * F.lit(MILLIONS_PER_BILLION))
    rows = rows.withColumns({"log_worth": log_worth("finalWorth"), "wealth_per_decade": wealth_per_decade("finalWorth", "age")})
    rows = add_continent(rows, country_ref)
    return encoder.transform(rows)


def vocabulary_encoder(spark: SparkSession, data_dir: str) -> CategoryEncoderModel:
    """Codes fitted on every row of the feature table."""
    return CategoryEncoder(inputCols=ENCODED_COLUMNS).fit(profile_features(spark, data_dir))


def _vocab_sql(col: str) -> str:
    return f"""(SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS DOUBLE) AS code
   FROM (SELECT DISTINCT coalesce(CAST({col} AS VARCHAR), 'nan') AS v FROM features))"""


REQUEST_FEATURE_ROWS_SQL = with_features(
    f""",
req AS (
  SELECT request_id, received_at, "finalWorth" * 1000 AS worth, age, category, country, gender
  FROM ({VALIDATE_SCORE_REQUESTS_SQL}) WHERE accepted
),
derived AS (
  SELECT r.*, ln(1 + worth) AS log_worth, CASE WHEN age IS NULL OR age = 0 THEN NULL ELSE worth / (age / 10) END AS wpd,
         coalesce(c.continent, 'Other') AS continent
  FROM req r LEFT JOIN country_ref c ON r.country = c.country
)
SELECT request_id, received_at, worth AS "finalWorth", age, log_worth, wpd AS wealth_per_decade, continent,
  coalesce(vc.code, -1.0) AS category_enc, coalesce(vn.code, -1.0) AS country_enc,
  coalesce(vg.code, -1.0) AS gender_enc, coalesce(vt.code, -1.0) AS continent_enc
FROM derived d
LEFT JOIN {_vocab_sql('category')} vc ON coalesce(d.category, 'nan') = vc.v
LEFT JOIN {_vocab_sql('country')} vn ON coalesce(d.country, 'nan') = vn.v
LEFT JOIN {_vocab_sql('gender')} vg ON coalesce(d.gender, 'nan') = vg.v
LEFT JOIN {_vocab_sql('continent')} vt ON d.continent = vt.v"""
)


def request_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted requests as model feature rows, with the list's vocabulary."""
    accepted = validated_requests(spark, data_dir).where(F.col("accepted"))
    feats = request_features(accepted, read_country_ref(spark, data_dir), vocabulary_encoder(spark, data_dir))
    return feats.select(
        "request_id", "received_at", "finalWorth", "age", "log_worth", "wealth_per_decade", "continent", *CODE_COLUMNS
    )


UNANSWERED_REQUESTS_SQL = f"""
WITH ok AS (SELECT * FROM ({VALIDATE_SCORE_REQUESTS_SQL}) WHERE accepted)
SELECT request_id, arg_min(client_id, received_at) AS client_id, min(received_at) AS received_at,
  arg_min("finalWorth", received_at) AS "finalWorth", arg_min(age, received_at) AS age, arg_min(category, received_at) AS category,
  arg_min(country, received_at) AS country, arg_min(gender, received_at) AS gender, CAST(count(DISTINCT received_at) AS BIGINT) AS n_attempts
FROM ok WHERE request_id NOT IN (SELECT request_id FROM prediction_log) GROUP BY request_id"""


def unanswered_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid requests without any logged answer, as first received, with the
    number of attempts.

    Almost all requests were answered.  So the two large tables are compared by
    request id alone, and whole requests are fetched only for the ids that are
    left; that join is small enough for Spark to broadcast, or else to thin with
    a runtime Bloom filter."""
    accepted = validated_requests(spark, data_dir).where("accepted")
    answered = read_prediction_log(spark, data_dir).select("request_id")
    open_ids = write_job_table(accepted.select("request_id").join(answered, "request_id", "left_anti").distinct(), "unanswered_request_ids")
    attempts = accepted.select(*VALIDATED_COLUMNS).join(open_ids, "request_id", "left_semi")
    details = [c for c in VALIDATED_COLUMNS if c not in ("request_id", "received_at")]
    first = attempts.groupBy("request_id").agg(
        F.min("received_at").alias("received_at"), F.min_by(F.struct(*details), "received_at").alias("first"), F.count_distinct("received_at").alias("n_attempts")
    )
    return first.select("request_id", "first.client_id", "received_at", *[f"first.{c}" for c in details if c != "client_id"], "n_attempts")
