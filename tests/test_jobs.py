"""Laws of the jobs that train and use models, on the smallest tables."""

from __future__ import annotations

import math
import os
from bisect import bisect_left, bisect_right

import pytest

from opulens.operators.boosting import BoostSettings
from opulens.plans import monitoring, profiles
from opulens.sources.tables import read_profiles

QUICK = BoostSettings(max_iter=6, max_depth=3)


def test_approximate_profiles_stay_within_their_error(spark, small_dir):
    listed = profiles.profile_features(spark, small_dir).toPandas()
    worth = sorted(listed["finalWorth"])
    for r in profiles.approx_worth_quantiles(spark, small_dir).collect():
        low, high = bisect_left(worth, r["value"]) + 1, bisect_right(worth, r["value"])
        assert r["value"] in worth and low - 1.5 <= r["q"] * len(worth) <= high + 1.5
    medians = {r["category"]: r for r in profiles.approx_median_worth_by_category(spark, small_dir).collect()}
    assert set(medians) == set(listed["category"].dropna())
    for category, rows in listed.groupby("category"):
        values = sorted(rows["finalWorth"])
        assert medians[category]["n"] == len(values)
        assert bisect_left(values, medians[category]["median_worth"]) - 1 <= len(values) / 2 <= bisect_right(values, medians[category]["median_worth"]) + 1
    raw = read_profiles(spark, small_dir)
    for r in profiles.approx_distinct_profile(spark, small_dir).collect():
        exact = raw.select(r["column_name"]).na.drop().distinct().count()
        assert abs(r["approx_distinct"] - exact) <= 1 + 0.05 * exact


def test_months_do_not_follow_the_session_time_zone(spark, small_dir):
    before = spark.conf.get("spark.sql.session.timeZone")
    expected = sorted(map(tuple, monitoring.segment_drift_by_month(spark, small_dir).collect()))
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert sorted(map(tuple, monitoring.segment_drift_by_month(spark, small_dir).collect())) == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
