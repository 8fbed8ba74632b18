"""SQL restatements over the raw tables, used to test the Spark jobs.

These are DuckDB statements over views named like the tables (``profiles``,
``country_ref``, ``score_requests``, ``prediction_log``).  They restate what
each job returns in plain SQL; the Spark jobs are tested against them.  This
module builds the shared common-table expressions: the cleaned list, its
features, and the explorer table in billions.
"""

from __future__ import annotations

from opulens.functions.derive import AGE_BINS
from opulens.functions.text import DECIMAL_PATTERN, STRIP_PATTERN

# String columns of the delivered list that cleaning strips.
PROFILE_STRING_COLUMNS = [
    "category", "personName", "country", "city", "source", "industries", "countryOfCitizenship",
    "organization", "status", "gender", "birthDate", "lastName", "firstName", "title", "date",
    "state", "residenceStateRegion",
]


def strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '{STRIP_PATTERN}', '', 'g')"


def decimal_sql(expr: str) -> str:
    s = strip_sql(f"CAST({expr} AS VARCHAR)")
    return f"CASE WHEN regexp_matches({s}, '{DECIMAL_PATTERN}') THEN CAST({s} AS DOUBLE) END"


def flag_sql(expr: str) -> str:
    s = f"lower({strip_sql(f'CAST({expr} AS VARCHAR)')})"
    return f"CAST(CASE WHEN {s} IN ('true', '1') THEN 1 WHEN {s} IN ('false', '0') THEN 0 ELSE 1 END AS INTEGER)"


def age_group_sql(expr: str) -> str:
    whens = " ".join(f"WHEN {expr} >= {lo} AND {expr} < {hi} THEN '{label}'" for lo, hi, label in AGE_BINS)
    return f"CASE {whens} END"


CLEAN_CTE = f"""
__parsed AS (
  SELECT * REPLACE (
    {decimal_sql('"finalWorth"')} AS "finalWorth",
    {decimal_sql('"age"')} AS "age",
    {decimal_sql('"birthYear"')} AS "birthYear")
  FROM profiles
),
__kept AS (SELECT * FROM __parsed WHERE "finalWorth" IS NOT NULL),
__group_median AS (
  SELECT category AS __cat, quantile_cont(age, 0.5) AS __gm
  FROM __kept WHERE category IS NOT NULL AND age IS NOT NULL GROUP BY category
),
__filled_by_group AS (
  SELECT __kept.* REPLACE (coalesce(__kept.age, __group_median.__gm) AS age)
  FROM __kept LEFT JOIN __group_median ON __kept.category = __group_median.__cat
),
__filled AS (
  SELECT * REPLACE (coalesce(age, (SELECT quantile_cont(age, 0.5) FROM __filled_by_group)) AS age)
  FROM __filled_by_group
),
__flagged AS (SELECT * REPLACE ({flag_sql('"selfMade"')} AS "selfMade") FROM __filled),
__stripped AS (
  SELECT * REPLACE ({", ".join(f'{strip_sql(chr(34) + c + chr(34))} AS "{c}"' for c in PROFILE_STRING_COLUMNS)})
  FROM __flagged
),
clean_profiles AS (SELECT DISTINCT * FROM __stripped)"""


def _features_from(source: str, name: str) -> str:
    return f"""
{name} AS (
  SELECT s.*,
    ln(1 + s."finalWorth") AS log_worth,
    {age_group_sql('s.age')} AS age_group,
    CASE WHEN s.age IS NULL OR s.age = 0 THEN NULL ELSE s."finalWorth" / (s.age / 10) END AS wealth_per_decade,
    coalesce(r.continent, 'Other') AS continent
  FROM {source} s LEFT JOIN country_ref r ON s.country = r.country
)"""


FEATURES_CTE = CLEAN_CTE + "," + _features_from("clean_profiles", "features")

EXPLORER_CTE = (
    CLEAN_CTE
    + """,
__billions AS (SELECT * REPLACE ("finalWorth" / 1000.0 AS "finalWorth") FROM clean_profiles),"""
    + _features_from("__billions", "explorer")
)


def with_features(select: str) -> str:
    """A statement over the ``features`` CTE (the cleaned list in millions)."""
    return f"WITH {FEATURES_CTE}\n{select}"


def with_explorer(select: str) -> str:
    """A statement over the ``explorer`` CTE (the cleaned list in billions)."""
    return f"WITH {EXPLORER_CTE}\n{select}"


def gini_sql(source: str, value: str, keys: list[str]) -> str:
    """Gini of |value| per group over rank positions, as a subquery."""
    k = ", ".join(keys)
    part = f"PARTITION BY {k}" if keys else ""
    sel = f"{k}, " if keys else ""
    grp = f"GROUP BY {k}" if keys else ""
    return f"""(
  SELECT {sel}count(*) AS n,
    CASE WHEN count(*) = 0 OR sum(v) = 0 THEN 0.0
         ELSE 2.0 * sum(i * v) / (count(*) * sum(v)) - (count(*) + 1.0) / count(*) END AS gini
  FROM (SELECT {sel}abs({value}) AS v, row_number() OVER ({part} ORDER BY abs({value})) AS i
        FROM {source} WHERE {value} IS NOT NULL {''.join(f' AND {x} IS NOT NULL' for x in keys)})
  {grp})"""


def top_share_sql(source: str, value: str, keys: list[str], pct: float = 1.0) -> str:
    """Share (%) of the k = max(1, floor(pct/100*n)) largest values per group, as a subquery."""
    k = ", ".join(keys)
    part = f"PARTITION BY {k}" if keys else ""
    sel = f"{k}, " if keys else ""
    grp = f"GROUP BY {k}" if keys else ""
    return f"""(
  SELECT {sel}count(*) AS n, max(kk) AS k,
    CASE WHEN sum(v) = 0 THEN NULL ELSE 100.0 * sum(CASE WHEN r <= kk THEN v ELSE 0 END) / sum(v) END AS top_share_pct
  FROM (SELECT {sel}{value} AS v,
          row_number() OVER ({part} ORDER BY {value} DESC) AS r,
          greatest(1, CAST(floor({pct / 100.0} * count(*) OVER ({part})) AS BIGINT)) AS kk
        FROM {source} WHERE {value} IS NOT NULL {''.join(f' AND {x} IS NOT NULL' for x in keys)})
  {grp})"""


def round_even_sql(expr: str, digits: int) -> str:
    """Half-to-even rounding of a double's shortest decimal form, as Spark's
    ``bround`` does."""
    return f"CAST(round_even(CAST(CAST(({expr}) AS VARCHAR) AS DECIMAL(38, 17)), {digits}) AS DOUBLE)"
