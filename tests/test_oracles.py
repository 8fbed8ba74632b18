"""Each job against its SQL restatement, run by DuckDB over the same files.

Runs on the smallest scale and on the odd-rows copy (nulls, repeated rows and
repeated keys)."""

from __future__ import annotations

import os

import pytest

from oracle import assert_same_rows, duckdb_frame
from opulens.plans import drift, hypotheses, modeling, monitoring, profiles, requests

MODULES = [profiles, monitoring, requests, modeling, drift]


def _cases():
    cases = []
    for mod in MODULES:
        for name in dir(mod):
            if name.endswith("_SQL") and not name.endswith("_STATISTIC_SQL"):
                job = name[: -len("_SQL")].lower()
                if callable(getattr(mod, job, None)):
                    cases.append(pytest.param(mod, job, name, id=job))
    return cases


#: Where several rows tie, these jobs may keep any of them; the odd rows have such ties.
OPEN_TIES = {"current_list_entries", "worth_change_by_person", "wealth_to_gdp_by_country"}


def _folders():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        return []
    return [f for f in ("sf0.001", "odd") if os.path.isdir(os.path.join(root, f))] or ["sf0.001"]


@pytest.mark.parametrize("folder", _folders())
@pytest.mark.parametrize("mod,job,sql_name", _cases())
def test_job_matches_sql(spark, folder, mod, job, sql_name):
    if folder == "odd" and job in OPEN_TIES:
        pytest.skip("the result is open where rows tie")
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = getattr(mod, job)(spark, data_dir)
    expected = duckdb_frame(getattr(mod, sql_name), data_dir)
    assert_same_rows(got, expected, rel=1e-9, abs_tol=1e-9)


@pytest.mark.parametrize(
    "job,sql_name",
    [
        ("levene_worth_by_selfmade", "LEVENE_WORTH_BY_SELFMADE_STATISTIC_SQL"),
        ("anova_worth_top_categories", "ANOVA_WORTH_TOP_CATEGORIES_STATISTIC_SQL"),
    ],
)
def test_test_statistics_match_sql(spark, small_dir, job, sql_name):
    got = getattr(hypotheses, job)(spark, small_dir).select("statistic", "df1", "df2")
    expected = duckdb_frame(getattr(hypotheses, sql_name), small_dir)
    assert_same_rows(got, expected, rel=1e-9, abs_tol=1e-9)
