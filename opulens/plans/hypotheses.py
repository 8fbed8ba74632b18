"""Hypothesis-test jobs over the feature table.

The statistics are restated in DuckDB SQL (``*_STATISTIC_SQL``) for the tests;
p-values come from the closed-form tails in ``functions.distributions``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opulens.operators import hypothesis as hyp
from opulens.operators import summary
from opulens.plans.profiles import profile_features
from opulens.plans.sql import with_features
from opulens.sources.storage import materialize


def _anova_sql(source: str, value: str, group: str) -> str:
    return f"""SELECT CASE WHEN k >= 2 AND ssw > 0 THEN (ssb / (k - 1)) / (ssw / (n - k)) END AS statistic,
  CASE WHEN k >= 2 AND ssw > 0 THEN k - 1.0 END AS df1, CASE WHEN k >= 2 AND ssw > 0 THEN n - k + 0.0 END AS df2
FROM (SELECT count(*) AS k, sum(ng) AS n, sum(ng * power(mg - (SELECT avg({value}) FROM {source}), 2)) AS ssb,
             sum(ng * vg) AS ssw
      FROM (SELECT {group}, count(*) AS ng, avg({value}) AS mg, var_pop({value}) AS vg FROM {source} GROUP BY {group}))"""


LEVENE_WORTH_BY_SELFMADE_STATISTIC_SQL = with_features(
    """, z AS (SELECT "selfMade", abs("finalWorth" - quantile_cont("finalWorth", 0.5) OVER (PARTITION BY "selfMade")) AS z
           FROM features)
"""
    + _anova_sql("z", "z", '"selfMade"')
)


def levene_worth_by_selfmade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median-centred Levene test of equal worth variance across the flag."""
    feats = materialize(profile_features(spark, data_dir).select("finalWorth", "selfMade"))
    return hyp.levene_median(feats, "finalWorth", "selfMade")


def ttest_worth_by_selfmade(spark: SparkSession, data_dir: str) -> DataFrame:
    """t-test of mean worth, self-made minus inherited; pooled or Welch by Levene."""
    feats = materialize(profile_features(spark, data_dir).select("finalWorth", "selfMade"))
    return hyp.two_sample_t(feats, "finalWorth", "selfMade", first=1, second=0)


ANOVA_WORTH_TOP_CATEGORIES_STATISTIC_SQL = with_features(
    """, top AS (SELECT category, "finalWorth" FROM features
             WHERE category IN (SELECT category FROM features WHERE category IS NOT NULL
                                GROUP BY category ORDER BY count(*) DESC, category LIMIT 8))
"""
    + _anova_sql("top", '"finalWorth"', "category")
)


def anova_worth_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-way ANOVA of worth across the eight most frequent categories."""
    feats = materialize(profile_features(spark, data_dir).select("category", "finalWorth"))
    rows = summary.rows_of_most_frequent(feats, "category", 8)
    return hyp.one_way_anova(rows, "finalWorth", "category")


def chi_squared_gender_selfmade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-squared test of independence of gender and the self-made flag."""
    ct = summary.crosstab_counts(profile_features(spark, data_dir), "gender", "selfMade", [0, 1], ["inherited", "self_made"])
    return hyp.chi_squared_independence(ct, "gender", ["inherited", "self_made"])
