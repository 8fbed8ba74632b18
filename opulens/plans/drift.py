"""Whether the requests of a served model still look like the list it learned from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opulens.functions.derive import utc_month
from opulens.operators.drift import cumulative_distance, share_distance
from opulens.operators.features import MILLIONS_PER_BILLION, add_continent
from opulens.plans.profiles import profile_features
from opulens.plans.requests import VALIDATE_SCORE_REQUESTS_SQL, validated_requests
from opulens.plans.sql import with_features
from opulens.sources.storage import materialize
from opulens.sources.tables import read_country_ref

NUMBERS = ["age", "finalWorth"]
TEXTS = ["category", "country", "gender", "continent"]

_NUMBERS_SQL = " UNION ALL ".join(f"SELECT {{0}} '{c}' AS feature, \"{c}\" AS v FROM {{1}} WHERE \"{c}\" IS NOT NULL" for c in NUMBERS)
_TEXTS_SQL = " UNION ALL ".join(f"SELECT {{0}} '{c}' AS feature, coalesce('=' || \"{c}\", '') AS v FROM {{1}}" for c in TEXTS)
SERVING_FEATURE_DRIFT_SQL = with_features(
    f""",
req AS (
  SELECT CAST(date_trunc('month', received_at) AS DATE) AS month, v.age, round(v."finalWorth" * 1000, 3) AS "finalWorth",
    v.category, v.country, v.gender, coalesce(c.continent, 'Other') AS continent
  FROM ({VALIDATE_SCORE_REQUESTS_SQL}) v LEFT JOIN country_ref c ON v.country = c.country WHERE accepted
),
list AS (SELECT age, round("finalWorth", 3) AS "finalWorth", category, country, gender, continent FROM features),
months AS (SELECT month, count(*) AS n FROM req GROUP BY month),
rn AS ({_NUMBERS_SQL.format("month,", "req")}), ln AS ({_NUMBERS_SQL.format("", "list")}),
rt AS ({_TEXTS_SQL.format("month,", "req")}), lt AS ({_TEXTS_SQL.format("", "list")}),
gaps AS (
  SELECT m.month, x.feature,
    abs((SELECT avg(CASE WHEN v <= x.v THEN 1.0 ELSE 0 END) FROM rn WHERE rn.month = m.month AND rn.feature = x.feature)
      - (SELECT avg(CASE WHEN v <= x.v THEN 1.0 ELSE 0 END) FROM ln WHERE ln.feature = x.feature)) AS gap
  FROM months m, (SELECT feature, v FROM rn UNION SELECT feature, v FROM ln) x
),
shares AS (
  SELECT m.month, x.feature,
    abs((SELECT avg(CASE WHEN v = x.v THEN 1.0 ELSE 0 END) FROM rt WHERE rt.month = m.month AND rt.feature = x.feature)
      - (SELECT avg(CASE WHEN v = x.v THEN 1.0 ELSE 0 END) FROM lt WHERE lt.feature = x.feature)) AS gap
  FROM months m, (SELECT feature, v FROM rt UNION SELECT feature, v FROM lt) x
)
SELECT month, feature, n, distance FROM months JOIN (
  SELECT month, feature, max(gap) AS distance FROM gaps GROUP BY ALL
  UNION ALL SELECT month, feature, sum(gap) / 2 FROM shares GROUP BY ALL) USING (month)"""
)


def serving_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and model input: the distance between the valid requests and
    the list, from 0 (alike) to 1.  Worth is compared in millions."""
    accepted = validated_requests(spark, data_dir).where("accepted")
    worth = F.round(F.col("finalWorth") * MILLIONS_PER_BILLION, 3)
    served = add_continent(accepted, read_country_ref(spark, data_dir)).select(
        utc_month(F.col("received_at")).alias("month"), "age", worth.alias("finalWorth"), *TEXTS
    )
    served = materialize(served)
    listed = profile_features(spark, data_dir).select("age", F.round("finalWorth", 3).alias("finalWorth"), *TEXTS)
    found = cumulative_distance(served, "month", listed, NUMBERS).unionByName(share_distance(served, "month", listed, TEXTS))
    every = served.groupBy("month").agg(F.count(F.lit(1)).alias("n")).withColumn("feature", F.explode(F.array(*[F.lit(c) for c in NUMBERS + TEXTS])))
    return every.join(found, ["month", "feature"], "left").select("month", "feature", "n", "distance")
