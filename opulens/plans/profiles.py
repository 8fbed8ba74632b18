"""Jobs over the yearly list: ingest, features, explorer table and profiles.

Every job takes ``(spark, data_dir)``, reads the raw tables of that folder and
returns a DataFrame.  Jobs that must leave a table behind write it to a new
folder under the shared output root and return the written table.  Each
``*_SQL`` constant restates a job's result in DuckDB SQL over the raw tables;
the test suite compares the two.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from opulens.functions.text import parse_decimal
from opulens.operators import distribution as dist
from opulens.operators import inequality as ineq
from opulens.operators import summary
from opulens.operators.cleaning import clean_profiles, complete_cases as keep_complete
from opulens.operators.features import MILLIONS_PER_BILLION, add_features, rescale
from opulens.operators.ordered import exact_quantiles
from opulens.plans.sql import PROFILE_STRING_COLUMNS, decimal_sql, gini_sql, round_even_sql, top_share_sql, with_explorer, with_features
from opulens.sources.storage import derived_table, materialize, write_job_table
from opulens.sources.tables import read_country_ref, read_profiles, table_path

log = logging.getLogger(__name__)

#: Raise with every change to the cleaning rules: stored cleaned lists of other versions are not read.
CLEANING_VERSION = 2


# --------------------------------------------------------------------------
# Shared inputs
# --------------------------------------------------------------------------


def cleaned_profiles(spark: SparkSession, data_dir: str, check: bool = True) -> DataFrame:
    """The cleaned list, worth in millions.

    Cleaning runs once per version of the delivered list: the result is written
    under the output root, keyed by a fingerprint of the input files, and later
    jobs read that table."""
    raw = read_profiles(spark, data_dir, check=check)
    return derived_table(spark, f"cleaned_profiles_v{CLEANING_VERSION}", [table_path(data_dir, "profiles")], lambda: clean_profiles(raw))


def profile_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned list with model features (lazy), worth in millions."""
    return add_features(cleaned_profiles(spark, data_dir), read_country_ref(spark, data_dir))


def explorer_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned list in billions, features derived from billions (lazy)."""
    clean = rescale(cleaned_profiles(spark, data_dir, check=False), "finalWorth", MILLIONS_PER_BILLION)
    return add_features(clean, read_country_ref(spark, data_dir))


# --------------------------------------------------------------------------
# Ingest and feature tables
# --------------------------------------------------------------------------

INGEST_CLEAN_PROFILES_SQL = with_features("SELECT * EXCLUDE (log_worth, age_group, wealth_per_decade, continent) FROM features")


def ingest_clean_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the required columns, clean the list and write the cleaned table.

    The column check reads only the schema, so a list without a required
    column fails before any data is read.  The number of rows dropped for
    unparseable worth is logged.
    """
    raw = read_profiles(spark, data_dir, check=True)
    written = write_job_table(clean_profiles(raw), "ingest_clean_profiles")
    dropped = raw.select(F.count_if(parse_decimal("finalWorth").isNull()).alias("dropped")).first()["dropped"]
    log.info("ingest_clean_profiles: dropped %d rows with unparseable or missing worth", dropped)
    return written


BUILD_PROFILE_FEATURES_SQL = with_features("SELECT * FROM features")


def build_profile_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive log_worth, age_group, wealth_per_decade and continent from the
    cleaned list (millions) and write the feature table."""
    return write_job_table(profile_features(spark, data_dir), "build_profile_features")


PREPARE_EXPLORER_TABLE_SQL = with_explorer("SELECT * FROM explorer")


def prepare_explorer_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exploration table: worth rescaled to billions before features."""
    return explorer_table(spark, data_dir)


COMPLETE_CASES_COLUMNS = [
    "person_id", "edition", "age", "log_worth", "wealth_per_decade", "category", "country", "gender", "continent", "selfMade",
]
COMPLETE_CASES_SQL = with_features(
    f"SELECT {', '.join(COMPLETE_CASES_COLUMNS)} FROM features WHERE "
    + " AND ".join(f"{c} IS NOT NULL" for c in COMPLETE_CASES_COLUMNS)
)


def complete_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classifier inputs and label with no nulls, as model fitting needs; the
    number of dropped rows is logged."""
    obs = Observation("complete_cases")
    kept = keep_complete(profile_features(spark, data_dir), COMPLETE_CASES_COLUMNS, obs)
    written = write_job_table(kept, "complete_cases")
    log.info("complete_cases: %s", obs.get)
    return written


# --------------------------------------------------------------------------
# Headline figures and inequality
# --------------------------------------------------------------------------

EXPLORER_KPIS_SQL = with_explorer(
    f"""SELECT CAST(count(*) AS BIGINT) AS n_people,
  quantile_cont("finalWorth", 0.5) AS median_worth_b,
  100.0 * avg("selfMade") AS self_made_pct,
  (SELECT gini FROM {gini_sql('explorer', '"finalWorth"', [])}) AS gini,
  (SELECT top_share_pct FROM {top_share_sql('explorer', '"finalWorth"', [])}) AS top_share_pct
FROM explorer"""
)


def kpis_of(table: DataFrame) -> DataFrame:
    """Headline figures of an explorer table (any worth unit)."""
    table = materialize(table.select("finalWorth", "selfMade"))
    base = table.agg(
        F.count(F.lit(1)).alias("n_people"),
        (100.0 * F.avg(F.col("selfMade").cast("double"))).alias("self_made_pct"),
    )
    conc = ineq.concentration(table, "finalWorth", [], 1.0)
    return base.select(
        F.col("n_people").cast("long").alias("n_people"),
        exact_quantiles(table, [], "finalWorth", {"median": 0.5}).scalar().alias("median_worth_b"),
        "self_made_pct",
        conc.select("gini").scalar().alias("gini"),
        conc.select("top_share_pct").scalar().alias("top_share_pct"),
    )


def explorer_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """People count, median worth (billions), self-made %, Gini and top-1% share."""
    return kpis_of(explorer_table(spark, data_dir))


GINI_COEFFICIENT_SQL = with_features(f"SELECT CAST(n AS BIGINT) AS n, gini FROM {gini_sql('features', '\"finalWorth\"', [])}")


def gini_coefficient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gini coefficient of worth over all rows of the feature table."""
    return ineq.gini(profile_features(spark, data_dir), "finalWorth")


LORENZ_CURVE_SQL = with_features(
    """SELECT CAST(0 AS BIGINT) AS i, 0.0 AS pop_share,
  CASE WHEN coalesce(sum(abs("finalWorth")), 0) = 0 THEN NULL ELSE 0.0 END AS worth_share
FROM features WHERE "finalWorth" IS NOT NULL
UNION ALL
SELECT CAST(i AS BIGINT), i / n, CASE WHEN s = 0 THEN NULL ELSE cum / s END
FROM (
  SELECT row_number() OVER (ORDER BY abs("finalWorth")) AS i,
         count(*) OVER () AS n,
         sum(abs("finalWorth")) OVER (ORDER BY abs("finalWorth") ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
         sum(abs("finalWorth")) OVER () AS s
  FROM features WHERE "finalWorth" IS NOT NULL
)"""
)


def lorenz_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lorenz curve of worth: one point per row plus the origin."""
    return ineq.lorenz_curve(profile_features(spark, data_dir), "finalWorth")


LORENZ_CURVE_GRID_SQL = with_features(
    """SELECT CAST(step AS INTEGER) AS step, step / 1000.0 AS pop_share,
  CASE WHEN s > 0 THEN (coalesce((SELECT sum(v) FROM vals WHERE i <= step * n // 1000), 0)
    + (step * n / 1000.0 - step * n // 1000) * coalesce((SELECT v FROM vals WHERE i = step * n // 1000 + 1), 0)) / s END AS worth_share
FROM range(1001) r(step), (SELECT count(*) AS n, sum(v) AS s FROM vals)""".replace(
        "FROM vals", """FROM (SELECT abs("finalWorth") AS v, row_number() OVER (ORDER BY abs("finalWorth")) AS i FROM features WHERE "finalWorth" IS NOT NULL)"""
    )
)


def lorenz_curve_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lorenz curve of worth at 1,001 even population shares, for drawing."""
    return ineq.lorenz_grid(profile_features(spark, data_dir), "finalWorth", 1000)


TOP_SHARE_BY_COUNT_SQL = with_features(
    f"SELECT CAST(n AS BIGINT) AS n, CAST(k AS BIGINT) AS k, top_share_pct FROM {top_share_sql('features', '\"finalWorth\"', [])}"
)


def top_share_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of worth held by the richest 1% of rows."""
    return ineq.top_share_by_count(profile_features(spark, data_dir), "finalWorth", 1.0)


TOP_SHARE_BY_QUANTILE_SQL = with_features(
    """SELECT q, threshold, CAST(count(*) FILTER (WHERE v >= threshold) AS BIGINT) AS n_at_or_above,
  CASE WHEN sum(v) = 0 THEN NULL ELSE 100.0 * coalesce(sum(v) FILTER (WHERE v >= threshold), 0) / sum(v) END AS share_pct
FROM (SELECT "finalWorth" AS v FROM features WHERE "finalWorth" IS NOT NULL) vals,
     (SELECT 0.99 AS q, (SELECT quantile_cont("finalWorth", 0.99) FROM features) AS threshold
      UNION ALL SELECT 0.90, (SELECT quantile_cont("finalWorth", 0.90) FROM features)) qs
GROUP BY q, threshold"""
)


def top_share_by_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of worth held at or above the 99th and the 90th percentile."""
    return ineq.top_share_by_quantile(profile_features(spark, data_dir), "finalWorth", [0.99, 0.90])


INEQUALITY_BY_COUNTRY_SQL = with_features(
    f"""SELECT b.country, CAST(b.n AS BIGINT) AS n, b.median_worth, g.gini, t.top_share_pct
FROM (SELECT country, count(*) AS n, quantile_cont("finalWorth", 0.5) AS median_worth
      FROM features WHERE country IS NOT NULL GROUP BY country) b
JOIN {gini_sql('features', '"finalWorth"', ['country'])} g USING (country)
JOIN {top_share_sql('features', '"finalWorth"', ['country'])} t USING (country)"""
)


def inequality_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country of residence: n, median worth, Gini and top-1% share."""
    feats = materialize(profile_features(spark, data_dir).where(F.col("country").isNotNull()).select("country", "finalWorth"))
    base = summary.worth_summary(feats, ["country"], stats=("n", "median_worth"))
    conc = ineq.concentration(feats, "finalWorth", ["country"], 1.0)
    return base.join(conc, "country").select(
        "country", F.col("n").cast("long").alias("n"), "median_worth", "gini", "top_share_pct"
    )


INEQUALITY_BY_EDITION_SQL = with_features(
    f"""SELECT b.edition, CAST(b.n AS BIGINT) AS n_people, b.median_worth, b.self_made_pct, g.gini, t.top_share_pct
FROM (SELECT edition, count(*) AS n, quantile_cont("finalWorth", 0.5) AS median_worth,
             100.0 * avg("selfMade") AS self_made_pct
      FROM features GROUP BY edition) b
JOIN {gini_sql('features', '"finalWorth"', ['edition'])} g USING (edition)
JOIN {top_share_sql('features', '"finalWorth"', ['edition'])} t USING (edition)"""
)


def inequality_by_edition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline concentration figures per yearly edition."""
    feats = materialize(profile_features(spark, data_dir).select("edition", "finalWorth", "selfMade"))
    base = summary.worth_summary(feats, ["edition"], stats=("n", "median_worth", "self_made_pct"))
    conc = ineq.concentration(feats, "finalWorth", ["edition"], 1.0)
    return base.join(conc, "edition").select(
        "edition", F.col("n").cast("long").alias("n_people"), "median_worth", "self_made_pct", "gini", "top_share_pct"
    )


# --------------------------------------------------------------------------
# Grouped summaries
# --------------------------------------------------------------------------

CONTINENT_WORTH_SUMMARY_SQL = with_features(
    """SELECT continent, CAST(count(*) AS BIGINT) AS n, sum("finalWorth") AS total_worth,
  quantile_cont("finalWorth", 0.5) AS median_worth, 100.0 * avg("selfMade") AS self_made_pct
FROM features GROUP BY continent"""
)


def continent_worth_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per continent (unknown countries as 'Other'): n, total, median, self-made %."""
    out = summary.worth_summary(profile_features(spark, data_dir), ["continent"])
    return out.withColumn("n", F.col("n").cast("long"))


COUNTRY_WORTH_SUMMARY_SQL = with_features(
    """SELECT country, CAST(count(*) AS BIGINT) AS n, sum("finalWorth") AS total_worth,
  quantile_cont("finalWorth", 0.5) AS median_worth
FROM features WHERE country IS NOT NULL GROUP BY country"""
)


def country_worth_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per non-null country: n, total worth and median worth (millions)."""
    out = summary.worth_summary(profile_features(spark, data_dir), ["country"], stats=("n", "total_worth", "median_worth"))
    return out.withColumn("n", F.col("n").cast("long"))


COUNTRY_TOTALS_ISO3_SQL = with_explorer(
    """SELECT e.country, r.iso3, CAST(count(*) AS BIGINT) AS n, sum(e."finalWorth") AS total_worth_b
FROM explorer e JOIN country_ref r ON e.country = r.country
WHERE r.continent IS NOT NULL
GROUP BY e.country, r.iso3"""
)


def iso3_totals_of(table: DataFrame, country_ref: DataFrame) -> DataFrame:
    """Per country in the continent lookup: n and total worth with ISO-3 code."""
    totals = summary.worth_summary(table, ["country"], stats=("n", "total_worth"))
    ref = country_ref.where(F.col("continent").isNotNull()).select("country", "iso3")
    joined = totals.join(ref, "country", "inner")
    return joined.select("country", "iso3", F.col("n").cast("long").alias("n"), F.col("total_worth").alias("total_worth_b"))


def country_totals_iso3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map table: per country in the continent lookup, n and total worth (billions)
    with its ISO-3 code; other and null countries are dropped."""
    return iso3_totals_of(explorer_table(spark, data_dir), read_country_ref(spark, data_dir))


SELFMADE_SHARE_BY_AGE_GROUP_SQL = with_features(
    """SELECT age_group, CAST(count(*) AS BIGINT) AS n, 100.0 * avg("selfMade") AS self_made_pct,
  quantile_cont("finalWorth", 0.5) AS median_worth
FROM features WHERE age_group IS NOT NULL GROUP BY age_group"""
)


def selfmade_share_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per age group: n, self-made % and median worth."""
    out = summary.worth_summary(profile_features(spark, data_dir), ["age_group"], stats=("n", "self_made_pct", "median_worth"))
    return out.withColumn("n", F.col("n").cast("long"))


GENDER_BREAKDOWN_SQL = with_features(
    f"""SELECT gender, CAST(count(*) AS BIGINT) AS n, quantile_cont("finalWorth", 0.5) AS median_worth,
  {round_even_sql('100.0 * avg("selfMade")', 1)} AS self_made_pct
FROM features WHERE gender IS NOT NULL GROUP BY gender"""
)


def gender_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per gender: n, median worth and self-made % (1 dp, half-to-even)."""
    out = summary.worth_summary(profile_features(spark, data_dir), ["gender"], stats=("n", "median_worth", "self_made_pct"))
    return out.select("gender", F.col("n").cast("long").alias("n"), "median_worth", F.bround("self_made_pct", 1).alias("self_made_pct"))


SELF_MADE_COMPARISON_SQL = with_features(
    """SELECT "selfMade", CASE WHEN "selfMade" = 1 THEN 'Self-Made' ELSE 'Inherited' END AS label,
  CAST(count(*) AS BIGINT) AS n, avg("finalWorth") AS mean_worth, quantile_cont("finalWorth", 0.5) AS median_worth
FROM features GROUP BY "selfMade\""""
)


def self_made_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and median worth of self-made against inherited people."""
    out = summary.worth_summary(profile_features(spark, data_dir), ["selfMade"], stats=("n", "mean_worth", "median_worth"))
    label = F.when(F.col("selfMade") == 1, "Self-Made").otherwise("Inherited")
    return out.select("selfMade", label.alias("label"), F.col("n").cast("long").alias("n"), "mean_worth", "median_worth")


TOP_CATEGORIES_BY_MEDIAN_SQL = with_features(
    """SELECT CAST(row_number() OVER (ORDER BY median_worth DESC, category ASC) AS INTEGER) AS position,
  category, median_worth, mean_worth, n
FROM (SELECT category, quantile_cont("finalWorth", 0.5) AS median_worth, avg("finalWorth") AS mean_worth,
             CAST(count(*) AS BIGINT) AS n
      FROM features WHERE category IS NOT NULL GROUP BY category)
ORDER BY median_worth DESC, category ASC LIMIT 15"""
)


def top_categories_by_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 categories with the highest median worth."""
    stats = summary.worth_summary(profile_features(spark, data_dir), ["category"], stats=("median_worth", "mean_worth", "n"))
    top = summary.with_position(stats, [F.col("median_worth").desc(), F.col("category").asc()], 15)
    return top.select("position", "category", "median_worth", "mean_worth", F.col("n").cast("long").alias("n"))


MOST_FREQUENT_CATEGORIES_SQL = with_explorer(
    """SELECT CAST(row_number() OVER (ORDER BY n DESC, category ASC) AS INTEGER) AS position, category, n
FROM (SELECT category, CAST(count(*) AS BIGINT) AS n FROM explorer WHERE category IS NOT NULL GROUP BY category)
ORDER BY n DESC, category ASC LIMIT 12"""
)


def most_frequent_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 12 most common categories."""
    out = summary.most_frequent(explorer_table(spark, data_dir), "category", 12)
    return out.select("position", "category", F.col("n").cast("long").alias("n"))


ROWS_OF_TOP_CATEGORIES_SQL = with_features(
    """SELECT person_id, edition, category, "finalWorth" FROM features
WHERE category IN (SELECT category FROM features WHERE category IS NOT NULL
                   GROUP BY category ORDER BY count(*) DESC, category ASC LIMIT 8)"""
)


def rows_of_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the eight most frequent categories (input of the ANOVA)."""
    feats = profile_features(spark, data_dir)
    return summary.rows_of_most_frequent(feats, "category", 8).select("person_id", "edition", "category", "finalWorth")


GENDER_SELFMADE_CROSSTAB_SQL = with_features(
    """SELECT gender, CAST(count(*) FILTER (WHERE "selfMade" = 0) AS BIGINT) AS inherited,
  CAST(count(*) FILTER (WHERE "selfMade" = 1) AS BIGINT) AS self_made
FROM features WHERE gender IS NOT NULL GROUP BY gender"""
)


def gender_selfmade_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gender by self-made flag, zero-filled."""
    return summary.crosstab_counts(profile_features(spark, data_dir), "gender", "selfMade", [0, 1], ["inherited", "self_made"])


GENDER_SELFMADE_HIERARCHY_SQL = with_explorer(
    """SELECT gender, "selfMade", false AS is_subtotal, CAST(count(*) AS BIGINT) AS n
FROM explorer WHERE gender IS NOT NULL GROUP BY gender, "selfMade"
UNION ALL
SELECT gender, CAST(NULL AS INTEGER), true, CAST(count(*) AS BIGINT) FROM explorer WHERE gender IS NOT NULL GROUP BY gender"""
)


def gender_selfmade_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per gender and flag, with per-gender subtotals (sunburst table)."""
    return summary.hierarchy_counts(explorer_table(spark, data_dir), "gender", "selfMade")


# --------------------------------------------------------------------------
# Column profiles and distributions
# --------------------------------------------------------------------------

# Spark SQL type names of the delivered list's columns, in file order.
PROFILE_RAW_TYPES = [
    ("rank", "bigint"), ("finalWorth", "string"), ("category", "string"), ("personName", "string"),
    ("age", "string"), ("country", "string"), ("city", "string"), ("source", "string"),
    ("industries", "string"), ("countryOfCitizenship", "string"), ("organization", "string"),
    ("selfMade", "string"), ("status", "string"), ("gender", "string"), ("birthDate", "string"),
    ("lastName", "string"), ("firstName", "string"), ("title", "string"), ("date", "string"),
    ("state", "string"), ("residenceStateRegion", "string"), ("birthYear", "string"),
    ("birthMonth", "double"), ("birthDay", "double"), ("person_id", "bigint"), ("edition", "int"),
    ("ingested_at", "timestamp"),
]

MISSING_VALUE_PROFILE_SQL = "SELECT * FROM (\n" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, CAST(count(*) - count("{c}") AS BIGINT) AS null_count,
  {round_even_sql(f'100.0 * (count(*) - count("{c}")) / count(*)', 2)} AS null_pct, '{t}' AS data_type,
  CAST(count(DISTINCT "{c}") AS BIGINT) AS distinct_count FROM profiles"""
    for c, t in PROFILE_RAW_TYPES
) + "\n) WHERE null_pct > 0"


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count, null %, type and distinct count of each raw column with nulls."""
    return dist.missing_profile(read_profiles(spark, data_dir, check=False))


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact null counts and approximate distinct counts of every raw column."""
    return dist.approx_distinct_profile(read_profiles(spark, data_dir, check=False), rsd=0.01)


DESCRIBE_COLUMNS = ["finalWorth", "age", "wealth_per_decade"]
DESCRIBE_NUMERIC_COLUMNS_SQL = with_features(
    "\nUNION ALL\n".join(
        f"""SELECT '{c}' AS column_name, CAST(count("{c}") AS BIGINT) AS n, avg("{c}") AS mean,
  stddev_samp("{c}") AS std, min("{c}") AS min,
  {', '.join(f'quantile_cont("{c}", {q}) AS p{int(round(q * 100))}' for q in dist.DESCRIBE_PERCENTILES)},
  max("{c}") AS max
FROM features"""
        for c in DESCRIBE_COLUMNS
    )
)


def describe_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample std, extremes and seven exact percentiles of worth,
    age and wealth per decade."""
    return dist.describe(profile_features(spark, data_dir), DESCRIBE_COLUMNS)


def _skew_sql(col: str) -> str:
    return f"""(SELECT CASE WHEN count(*) >= 3 AND avg(power(x - m, 2)) > 0
    THEN sqrt(count(*) * (count(*) - 1.0)) / (count(*) - 2.0) * avg(power(x - m, 3)) / power(avg(power(x - m, 2)), 1.5) END
  FROM (SELECT {col} AS x, avg({col}) OVER () AS m FROM features WHERE {col} IS NOT NULL))"""


WORTH_SKEWNESS_SQL = with_features(
    f"SELECT {_skew_sql('\"finalWorth\"')} AS skew_worth, {_skew_sql('log_worth')} AS skew_log_worth"
)


def worth_skewness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bias-adjusted skewness of raw and of log worth."""
    return dist.bias_adjusted_skewness(profile_features(spark, data_dir), {"skew_worth": "finalWorth", "skew_log_worth": "log_worth"})


def _histogram_sql(source: str, measures: dict[str, str], bins: int, group: str | None, with_measure: bool = True) -> str:
    g = f"{group}, " if group else ""
    long = "\nUNION ALL\n".join(
        f"SELECT {g}'{m}' AS measure, CAST({e} AS DOUBLE) AS v FROM {source} WHERE {e} IS NOT NULL" for m, e in measures.items()
    )
    groups = f"(SELECT DISTINCT {g}measure FROM long)" if group else "(SELECT DISTINCT measure FROM long)"
    return f"""long AS ({long}),
ranges AS (
  SELECT measure, CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
    (CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END - CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END) / {bins}.0 AS w
  FROM long GROUP BY measure
),
b0 AS (SELECT l.*, r.lo, r.w, least(greatest(CAST(floor((v - lo) / w) AS INTEGER), 0), {bins - 1}) AS b FROM long l JOIN ranges r USING (measure)),
b1 AS (SELECT * REPLACE (CASE WHEN b > 0 AND v < lo + b * w THEN b - 1 ELSE b END AS b) FROM b0),
b2 AS (SELECT * REPLACE (CASE WHEN b < {bins - 1} AND v >= lo + (b + 1) * w THEN b + 1 ELSE b END AS b) FROM b1),
counts AS (SELECT {g}measure, b AS bin, count(*) AS n FROM b2 GROUP BY ALL),
grid AS (SELECT {g}g.measure, r.lo, r.w, CAST(bin.range AS INTEGER) AS bin FROM {groups} g JOIN ranges r USING (measure), range({bins}) bin)
SELECT {g}{"grid.measure, " if with_measure else ""}grid.bin, lo + bin * w AS bin_lo, lo + (bin + 1) * w AS bin_hi, CAST(coalesce(counts.n, 0) AS BIGINT) AS n
FROM grid LEFT JOIN counts USING ({g}measure, bin)"""


WORTH_HISTOGRAM_SQL = with_features(
    ", " + _histogram_sql("features", {"finalWorth": '"finalWorth"', "log_worth": "log_worth"}, 60, None)
)


def worth_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixty equal-width bins of raw and of log worth, empty bins included."""
    feats = profile_features(spark, data_dir)
    return dist.histogram(feats, {"finalWorth": F.col("finalWorth"), "log_worth": F.col("log_worth")}, 60)


LOG_WORTH_HISTOGRAM_BY_SELFMADE_SQL = with_explorer(
    ", " + _histogram_sql("explorer", {"log_worth": "log_worth"}, 50, '"selfMade"', with_measure=False)
)


def log_worth_histogram_by_selfmade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifty shared bins of log worth (from billions), per self-made flag."""
    hist = dist.histogram(explorer_table(spark, data_dir), {"log_worth": F.col("log_worth")}, 50, group="selfMade")
    return hist.select("selfMade", "bin", "bin_lo", "bin_hi", "n")


def _kde_sql(source: str, value: str, group: str | None, points: int = 200) -> str:
    g = f"{group}, " if group else ""
    gk = f"USING ({group})" if group else "ON true"
    return f"""vals AS (SELECT {g}CAST({value} AS DOUBLE) AS v FROM {source} WHERE {value} IS NOT NULL),
stats AS (SELECT {g}count(*) AS n, stddev_samp(v) AS s, min(v) AS lo, max(v) AS hi FROM vals GROUP BY ALL),
grid AS (SELECT {g}CAST(p.range AS INTEGER) AS point, lo + p.range * (hi - lo) / {points - 1}.0 AS x,
                s * power(n, -0.2) AS h, n, s FROM stats, range({points}) p),
dens AS (SELECT {g}point, sum(exp(-power(x - v, 2) / (2 * h * h))) AS k FROM grid JOIN vals {gk} GROUP BY ALL)
SELECT {g}point, x, CASE WHEN n >= 2 AND s > 0 THEN coalesce(k, 0) / (n * h * sqrt(2 * pi())) END AS density
FROM grid LEFT JOIN dens USING ({g}point)"""


LOG_WORTH_DENSITY_SQL = with_features(", " + _kde_sql("features", "log_worth", None))


def log_worth_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of log worth at 200 points."""
    return dist.gaussian_kde(profile_features(spark, data_dir), "log_worth", None, 200)


AGE_DENSITY_BY_SELFMADE_SQL = with_features(", " + _kde_sql("features", "age", '"selfMade"'))


def age_density_by_selfmade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of age at 200 points per self-made flag."""
    return dist.gaussian_kde(profile_features(spark, data_dir), "age", "selfMade", 200)


def _box_sql(source: str, value: str, group: str) -> str:
    return f"""SELECT {group}, CAST(count(*) AS BIGINT) AS n, q1, med AS median, q3, q3 - q1 AS iqr,
  min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
  max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  CAST(count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS BIGINT) AS n_outliers
FROM (SELECT {group}, CAST({value} AS DOUBLE) AS v,
        quantile_cont({value}, 0.25) OVER (PARTITION BY {group}) AS q1,
        quantile_cont({value}, 0.5) OVER (PARTITION BY {group}) AS med,
        quantile_cont({value}, 0.75) OVER (PARTITION BY {group}) AS q3
      FROM {source} WHERE {value} IS NOT NULL AND {group} IS NOT NULL)
GROUP BY {group}, q1, med, q3"""


AGE_BOX_STATS_BY_SELFMADE_SQL = with_features(_box_sql("features", "age", '"selfMade"'))


def age_box_stats_by_selfmade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of age per self-made flag."""
    return dist.box_stats(profile_features(spark, data_dir), "age", "selfMade")


LOG_WORTH_BOX_STATS_BY_AGE_GROUP_SQL = with_features(_box_sql("features", "log_worth", "age_group"))


def log_worth_box_stats_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of log worth per age group."""
    return dist.box_stats(profile_features(spark, data_dir), "log_worth", "age_group")


CORRELATION_COLUMNS = ["finalWorth", "age", "selfMade", "birthMonth", "birthDay", "log_worth", "wealth_per_decade"]
NUMERIC_CORRELATIONS_SQL = with_features(
    "\nUNION ALL\n".join(
        f"""SELECT '{a}' AS col_a, '{b}' AS col_b, CAST(regr_count("{a}", "{b}") AS BIGINT) AS n_pairs,
  CASE WHEN regr_count("{a}", "{b}") >= 2 AND regr_sxx("{a}", "{b}") > 0 AND regr_syy("{a}", "{b}") > 0
       THEN least(1.0, greatest(-1.0, regr_sxy("{a}", "{b}") / sqrt(regr_sxx("{a}", "{b}") * regr_syy("{a}", "{b}")))) END AS corr
FROM features"""
        for i, a in enumerate(CORRELATION_COLUMNS)
        for b in CORRELATION_COLUMNS[:i]
    )
)


def numeric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise-complete Pearson correlations, strict lower triangle."""
    return dist.pairwise_correlations(profile_features(spark, data_dir), CORRELATION_COLUMNS)


APPROX_QUANTILES = [0.01, 0.05, 0.10, 0.25, 0.50, 0.75, 0.90, 0.95, 0.99]


def approx_worth_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate worth percentiles with rank error at most n/10000."""
    return dist.approx_quantiles(profile_features(spark, data_dir), "finalWorth", APPROX_QUANTILES, accuracy=10_000)


def approx_median_worth_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median worth per category with rank error at most n/10000."""
    out = dist.approx_median_by(profile_features(spark, data_dir), "category", "finalWorth", accuracy=10_000)
    return out.withColumn("n", F.col("n").cast("long"))


__all__ = [name for name in dir() if not name.startswith("_")] + ["PROFILE_STRING_COLUMNS"]


RICHEST_PEOPLE_SQL = with_explorer(
    f"""SELECT CAST(row_number() OVER (ORDER BY "finalWorth" DESC, "personName", person_id, edition) AS INTEGER) AS position,
  "personName" AS name, printf('$%.1fB', {round_even_sql('"finalWorth"', 1)}) AS net_worth, category, country,
  CASE WHEN "selfMade" = 1 THEN 'Yes' ELSE 'No' END AS self_made, age, "finalWorth" AS worth_b
FROM explorer ORDER BY "finalWorth" DESC, "personName", person_id, edition LIMIT 10"""
)


def richest_of(table: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` richest rows formatted for display: worth as '$x.xB', the flag
    as Yes/No; ties broken by name and key."""
    order = [F.col("finalWorth").desc(), F.col("personName").asc(), F.col("person_id").asc(), F.col("edition").asc()]
    top = summary.with_position(table, order, k)
    return top.select(
        "position",
        F.col("personName").alias("name"),
        F.format_string("$%.1fB", F.bround("finalWorth", 1)).alias("net_worth"),
        "category",
        "country",
        F.when(F.col("selfMade") == 1, "Yes").otherwise("No").alias("self_made"),
        "age",
        F.col("finalWorth").alias("worth_b"),
    )


def richest_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten richest rows of the explorer table (billions), for display."""
    return richest_of(explorer_table(spark, data_dir), 10)


# --------------------------------------------------------------------------
# People across editions
# --------------------------------------------------------------------------


_CURRENT_SQL = """, current AS (
  SELECT * EXCLUDE (place) FROM (
    SELECT *, count(*) OVER (PARTITION BY person_id, edition) AS n_deliveries,
      row_number() OVER (PARTITION BY person_id, edition ORDER BY ingested_at DESC, "finalWorth" DESC) AS place
    FROM clean_profiles) WHERE place = 1
)"""
CURRENT_LIST_ENTRIES_SQL = with_features(_CURRENT_SQL + "SELECT * FROM current")
WORTH_CHANGE_BY_PERSON_SQL = with_features(
    _CURRENT_SQL
    + """
SELECT person_id, edition, prev_edition, "personName", prev_worth, worth, worth - prev_worth AS change,
  CASE WHEN prev_worth <> 0 THEN 100 * (worth - prev_worth) / prev_worth END AS change_pct
FROM (SELECT person_id, edition, "personName", "finalWorth" AS worth, lag(edition) OVER w AS prev_edition, lag("finalWorth") OVER w AS prev_worth
      FROM current WINDOW w AS (PARTITION BY person_id ORDER BY edition))
WHERE prev_edition IS NOT NULL"""
)
WEALTH_TO_GDP_BY_COUNTRY_SQL = with_features(
    _CURRENT_SQL
    + f"""
SELECT edition, country, n_people, total_worth, gdp_usd, 100 * total_worth * 1e6 / nullif(gdp_usd, 0) AS worth_gdp_pct,
  1e6 * n_people / nullif(population_country, 0) AS people_per_million
FROM (SELECT edition, country, count(*) AS n_people, sum("finalWorth") AS total_worth FROM current GROUP BY ALL)
JOIN (SELECT country, population_country, {decimal_sql("regexp_replace(gdp_country, '[$,]', '', 'g')")} AS gdp_usd FROM country_ref) USING (country)"""
)


def current_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per person and edition (lazy): the latest delivery, then the
    largest worth, with the number of deliveries."""
    clean = cleaned_profiles(spark, data_dir)
    newest = clean.groupBy("person_id", "edition").agg(
        F.max_by(F.struct(*clean.columns), F.struct("ingested_at", "finalWorth")).alias("entry"), F.count(F.lit(1)).alias("n_deliveries")
    )
    return newest.select("entry.*", "n_deliveries")


def current_list_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the list with late corrections in place of earlier deliveries."""
    return write_job_table(current_entries(spark, data_dir), "current_list_entries")


def worth_change_by_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person's change in worth since the last edition that lists them."""
    earlier = Window.partitionBy("person_id").orderBy("edition")
    rows = current_entries(spark, data_dir).select("person_id", "edition", "personName", F.col("finalWorth").alias("worth"))
    rows = rows.withColumns({"prev_edition": F.lag("edition").over(earlier), "prev_worth": F.lag("worth").over(earlier)})
    change = F.col("worth") - F.col("prev_worth")
    return rows.where("prev_edition IS NOT NULL").select(
        "person_id", "edition", "prev_edition", "personName", "prev_worth", "worth", change.alias("change"),
        F.when(F.col("prev_worth") != 0, 100 * change / F.col("prev_worth")).alias("change_pct"),
    )


def wealth_to_gdp_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed worth against the GDP, and listed people against the population,
    of each country and edition."""
    people = current_entries(spark, data_dir).groupBy("edition", "country").agg(
        F.count(F.lit(1)).alias("n_people"), F.sum("finalWorth").alias("total_worth")
    )
    gdp = parse_decimal(F.regexp_replace("gdp_country", "[$,]", ""))
    ref = read_country_ref(spark, data_dir).select("country", gdp.alias("gdp_usd"), "population_country")
    return people.join(ref, "country").select(
        "edition", "country", "n_people", "total_worth", "gdp_usd",
        F.when(F.col("gdp_usd") != 0, 100 * F.col("total_worth") * 1e6 / F.col("gdp_usd")).alias("worth_gdp_pct"),
        F.when(F.col("population_country") != 0, 1e6 * F.col("n_people") / F.col("population_country")).alias("people_per_million"),
    )
