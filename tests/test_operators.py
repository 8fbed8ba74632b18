"""Operators on small literal tables with known answers, including edge cases."""

from __future__ import annotations

import math
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from opulens.functions.derive import age_group, probability_band, segment_name, wealth_per_decade
from opulens.functions.distributions import chi2_sf, f_sf, t_two_sided
from opulens.functions.text import STRIP_PATTERN, WHITESPACE, parse_decimal, parse_flag, strip_ws
from opulens.operators import distribution as dist
from opulens.operators import hypothesis as hyp
from opulens.operators import inequality as ineq
from opulens.operators.cleaning import clean_profiles, impute_group_median
from opulens.operators.encoding import CategoryEncoder, CategoryEncoderModel
from opulens.operators.features import rescale
from opulens.operators.lookup import join_groups
from opulens.operators.ordered import with_prefix
from opulens.operators.scaling import PopulationScaler


def test_parse_decimal(spark):
    # Made-up worth text for the test, deliberately malformed in several ways.
    vals = ["2300", " 2300.0 ", "2.3000e+03", " 2300\t", "2,300", "$1.2B", "unknown", "NaN", "", "-", None, "+5", ".5"]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    got = [r[0] for r in df.select(parse_decimal("s")).collect()]
    assert got == [2300.0, 2300.0, 2300.0, 2300.0, None, None, None, None, None, None, None, 5.0, 0.5]


def test_flags_and_strip(spark):
    # Made-up flag and padded text values for the test.
    df = spark.createDataFrame([("TRUE",), ("False",), ("1",), ("0",), (None,), (" true ",), ("yes",)], "s string")
    assert [r[0] for r in df.select(parse_flag("s")).collect()] == [1, 0, 1, 0, 1, 1, 1]
    df = spark.createDataFrame([("\ta ",), ("　b c ",), (None,)], "s string")
    assert [r[0] for r in df.select(strip_ws("s")).collect()] == ["a", "b c", None]


def test_strip_agrees_with_the_pattern(spark):
    assert all(c.isspace() for c in WHITESPACE) and len(WHITESPACE) == sum(chr(i).isspace() for i in range(0x110000))
    texts = [t for c in WHITESPACE for t in (c, f"{c}{c}é{c}b{c}", f"a{c}\n", f"\u200b{c}")]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    rows = df.select("s", strip_ws("s").alias("got"), F.regexp_replace("s", STRIP_PATTERN, "").alias("pattern")).collect()
    assert all(r.got == r.pattern == r.s.strip() for r in rows)


def test_strip_then_dedupe(spark):
    # Two made-up rows that differ only by edge white space.
    df = spark.createDataFrame(
        [("a", "1000", "Tech\t", "US", "50", "M", "TRUE"), ("a", "1000", "Tech ", "US", "50", "M", "TRUE")],
        "personName string, finalWorth string, category string, country string, age string, gender string, selfMade string",
    )
    assert clean_profiles(df).count() == 1


def test_group_median_imputation(spark):
    rows = [("A", 10.0), ("A", 20.0), ("A", None), ("A", None), ("B", 100.0), ("C", None)]
    df = spark.createDataFrame(rows, "category string, age double")
    got = sorted((r.category, r.age) for r in impute_group_median(df, "age", "category").collect())
    # A's nulls get 15; C gets the median after the group fill (15, not 20).
    assert got == [("A", 10.0), ("A", 15.0), ("A", 15.0), ("A", 20.0), ("B", 100.0), ("C", 15.0)]


def test_null_category_keeps_observed_age(spark):
    df = spark.createDataFrame([(None, 50.0), ("A", None), ("A", 30.0)], "category string, age double")
    got = sorted((r.category or "", r.age) for r in impute_group_median(df, "age", "category").collect())
    assert got == [("", 50.0), ("A", 30.0), ("A", 30.0)]


def test_age_groups_and_wealth_per_decade(spark):
    ages = [0.0, 39.9, 40.0, 55.0, 65.0, 80.0, 120.0, -1.0]
    df = spark.createDataFrame([(a,) for a in ages], "age double")
    assert [r[0] for r in df.select(age_group("age")).collect()] == ["<40", "<40", "40-54", "55-64", "65-79", "80+", None, None]
    df = spark.createDataFrame([(1000.0, 0.0), (5000.0, 52.0)], "w double, a double")
    got = [r[0] for r in df.select(wealth_per_decade("w", "a")).collect()]
    assert got[0] is None and math.isclose(got[1], 961.538462, rel_tol=1e-8)


def test_bands_and_segment_names(spark):
    df = spark.createDataFrame([(0.6, 0), (0.35, 5), (0.349, 7)], "p double, c int")
    rows = df.select(probability_band("p"), segment_name("c")).collect()
    assert [tuple(r) for r in rows] == [("high", "Emerging Wealth"), ("medium", "Centibillionaire"), ("low", "Wealth Segment 7")]


def test_encoder_unseen_and_null(spark, tmp_path):
    fit = spark.createDataFrame([("China",), ("India",), (None,)], "country string")
    model = CategoryEncoder(inputCols=["country"]).fit(fit)
    apply = spark.createDataFrame([("China",), ("India",), (None,), ("Peru",)], "country string")
    got = {r.country: r.country_enc for r in model.transform(apply).collect()}
    assert got == {"China": 0.0, "India": 1.0, None: 2.0, "Peru": -1.0}
    path = str(tmp_path / "enc")
    model.write().save(path)
    again = CategoryEncoderModel.read().session(spark).load(path)
    assert {r.country: r.country_enc for r in again.transform(apply).collect()} == got


def test_unfitted_encoder_raises(spark):
    with pytest.raises(RuntimeError):
        CategoryEncoderModel(None).transform(spark.createDataFrame([("a",)], "c string"))


def test_gini_examples(spark):
    def g(vals):
        df = spark.createDataFrame([(v,) for v in vals], "x double") if vals else spark.createDataFrame([], "x double")
        return ineq.gini(df, "x").first()["gini"]

    assert math.isclose(g([1.0, 2.0, 3.0, 4.0]), 0.25)
    assert g([5.0, 5.0, 5.0]) == pytest.approx(0.0, abs=1e-12)
    assert g([0.0, 0.0]) == 0.0
    assert g([]) == 0.0


def test_gini_by_group_matches_rank_formula(spark):
    import random

    rnd = random.Random(7)
    rows = [(rnd.choice("abc"), float(rnd.choice([1, 2, 2, 3, 10, 10, 50]))) for _ in range(300)]
    df = spark.createDataFrame(rows, "g string, x double").repartition(5)
    got = {r.g: r.gini for r in ineq.gini(df, "x", ["g"]).collect()}
    for key in "abc":
        v = sorted(x for k, x in rows if k == key)
        n = len(v)
        expected = 2 * sum((i + 1) * x for i, x in enumerate(v)) / (n * sum(v)) - (n + 1) / n
        assert math.isclose(got[key], expected, rel_tol=1e-12)


def test_top_shares(spark):
    df = spark.createDataFrame([(1.0,), (1.0,), (4.0,), (4.0,)], "x double")
    row = ineq.top_share_by_count(df, "x", 1.0).first()
    assert row.k == 1 and math.isclose(row.top_share_pct, 40.0)
    q = ineq.top_share_by_quantile(df, "x", [0.99]).first()
    assert math.isclose(q.share_pct, 80.0)


def test_lorenz_laws(spark):
    df = spark.createDataFrame([(3.0,), (1.0,), (1.0,), (5.0,)], "x double")
    pts = sorted((r.i, r.pop_share, r.worth_share) for r in ineq.lorenz_curve(df, "x").collect())
    assert pts[0] == (0, 0.0, 0.0) and math.isclose(pts[-1][2], 1.0)
    assert all(b[2] >= a[2] for a, b in zip(pts, pts[1:]))
    assert all(w <= p + 1e-12 for _, p, w in pts)


def test_tail_probabilities():
    assert math.isclose(t_two_sided(1.0, 1.0), 0.5, rel_tol=1e-12)
    assert math.isclose(chi2_sf(5.4, 1), math.erfc(math.sqrt(2.7)), rel_tol=1e-10)
    assert math.isclose(f_sf(1.0, 2.0, 2.0), 0.5, rel_tol=1e-12)
    assert math.isclose(chi2_sf(2.0, 2), math.exp(-1.0), rel_tol=1e-12)


def test_chi_squared_yates(spark):
    ct = spark.createDataFrame([("a", 10, 20), ("b", 20, 10)], "g string, x long, y long")
    row = hyp.chi_squared_independence(ct, "g", ["x", "y"]).first()
    assert math.isclose(row.statistic, 5.4) and row.df == 1
    assert math.isclose(row.p_value, math.erfc(math.sqrt(2.7)), rel_tol=1e-9)


def test_anova_and_t(spark):
    rows = [("a", 1.0), ("a", 2.0), ("a", 3.0), ("b", 4.0), ("b", 5.0), ("b", 7.0)]
    df = spark.createDataFrame(rows, "g string, x double")
    row = hyp.one_way_anova(df, "x", "g").first()
    # SSB = 3*(2-11/3)^2 + 3*(16/3-11/3)^2, SSW = 2 + 14/3.
    ssb = 3 * (2 - 11 / 3) ** 2 + 3 * (16 / 3 - 11 / 3) ** 2
    ssw = 2 + 14 / 3
    assert math.isclose(row.statistic, (ssb / 1) / (ssw / 4))
    t = hyp.two_sample_t(df.withColumn("f", (F.col("g") == "b").cast("int")), "x", "f").first()
    assert t.variant in ("pooled", "welch") and 0 <= t.p_value <= 1


def test_constant_columns(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    corr = dist.pairwise_correlations(df, ["a", "b"]).first()
    assert corr.corr is None and corr.n_pairs == 3
    model = PopulationScaler(inputCols=["a", "b"]).fit(df)
    out = model.transform(df).collect()
    assert all(r.b_z == 0.0 for r in out)
    assert math.isclose(sum(r.a_z ** 2 for r in out) / 3, 1.0)


def test_histogram_counts_sum(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 2, 3, 10]], "x double")
    h = dist.histogram(df, {"x": F.col("x")}, 60).collect()
    assert len(h) == 60 and sum(r.n for r in h) == 5
    same = spark.createDataFrame([(7.0,), (7.0,)], "x double")
    h = dist.histogram(same, {"x": F.col("x")}, 60).orderBy("bin").collect()
    assert math.isclose(h[0].bin_lo, 6.5) and math.isclose(h[-1].bin_hi, 7.5) and sum(r.n for r in h) == 2


def test_request_rules(spark):
    from opulens.operators.validation import validate_requests

    # Made-up requests for the test: one valid, then one broken field each.
    rows = [
        (5.2, 52.0, "Technology", "United States", "M"),
        (None, 52.0, "Technology", "United States", "M"),
        (-1.0, 52.0, "Technology", "United States", "M"),
        (0.0, 52.0, "Technology", "United States", "M"),
        (5.2, 52.0, "Technology", "United States", "X"),
        (5.2, 52.0, "  ", "United States", "M"),
        (5.2, 200.0, "Technology", "United States", "M"),
        (5.2, 52.0, "Astrology", "Wakanda", "M"),
        (5.2, 52.0, "Technology", " United States ", " M"),
    ]
    df = spark.createDataFrame(rows, "finalWorth double, age double, category string, country string, gender string")
    out = validate_requests(df).collect()
    assert [r.errors for r in out] == [[], ["finalWorth"], ["finalWorth"], ["finalWorth"], ["gender"], ["category"], ["age"], [], ["gender"]]
    assert out[8].country == "United States" and out[0].accepted and not out[1].accepted


def test_required_columns_and_csv_round_trip(spark, tmp_path):
    from opulens.operators.cleaning import clean_profiles
    from opulens.sources.tables import read_profiles_csv, require_columns

    # Made-up list rows for the test; the second has unparseable worth and age.
    df = spark.createDataFrame(
        [("P0", "1000", "Tech", "US", "40", "M", "1", "x"), ("P1", "NA", "Tech", "US", "", "F", "0", "y")],
        "personName string, finalWorth string, category string, country string, age string, gender string, selfMade string, extra string",
    )
    with pytest.raises(ValueError, match="missing required columns \\['selfMade'\\]"):
        require_columns(df.drop("selfMade"))
    require_columns(df)
    path = str(tmp_path / "list.csv")
    df.coalesce(1).write.option("header", True).csv(path)
    back = read_profiles_csv(spark, path)
    assert back.count() == 2 and back.where("finalWorth IS NULL").count() == 1
    assert clean_profiles(back).count() == 1
    with pytest.raises(FileNotFoundError):
        read_profiles_csv(spark, str(tmp_path / "absent.csv"))


def test_bundle_names_missing_artifacts(spark, tmp_path):
    from opulens.sources.bundle import load_bundle

    (tmp_path / "b" / "classifier").mkdir(parents=True)
    with pytest.raises(FileNotFoundError) as err:
        load_bundle(spark, str(tmp_path / "b"))
    for name in ("regressor", "segments", "encoder", "metrics", "manifest"):
        assert name in str(err.value)


def test_vocabulary_binary_order(spark):
    from opulens.operators.encoding import fit_vocabulary

    # Made-up values that share long prefixes, differ past the seventh byte, or
    # hold non-ASCII and control characters.
    values = ["b", "a", "ab", "", "\x00", "\u00e9", "Z", "a\x00", "abcdefgh1", "abcdefgh0", "\u3000x", None]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = {r.value: r.code for r in fit_vocabulary(df, ["s"]).collect()}
    expected = sorted({v if v is not None else "nan" for v in values})
    assert got == {v: i for i, v in enumerate(expected)}


def test_density_and_tests_without_spread(spark):
    same = spark.createDataFrame([(5.0, "a"), (5.0, "a"), (1.0, "b"), (2.0, "b")], "v double, g string")
    rows = dist.gaussian_kde(same, "v", "g", points=3).collect()
    assert [r["density"] is None for r in sorted(rows, key=lambda r: (r["g"], r["point"]))] == [True] * 3 + [False] * 3


def test_chi_squared_with_an_empty_column(spark):
    ct = spark.createDataFrame([("F", 3, 0), ("M", 4, 0)], "gender string, a long, b long")
    assert hyp.chi_squared_independence(ct, "gender", ["a", "b"]).first()["statistic"] is None


def test_worth_in_billions_is_divided(spark):
    got = rescale(spark.createDataFrame([(1650.0,), (2350.0,)], "w double"), "w", 1000).collect()
    assert [r["w"] for r in got] == [1650.0 / 1000, 2350.0 / 1000]


def test_large_group_spreads_over_tasks(spark):
    rows = spark.range(20_000).select(F.lit("one").alias("g"), F.col("id").alias("v"), F.lit(1).alias("n"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    keep = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        got = with_prefix(rows, ["g"], "v", ["n"])
        assert got.where("n_before <> v OR n_total <> 20000").count() == 0
        tasks = got.groupBy(F.spark_partition_id()).count().collect()
        assert len(tasks) >= 3 and max(r["count"] for r in tasks) < 12_000
    finally:
        for k, v in keep.items():
            spark.conf.set(k, v)


def test_t_by_hand(spark):
    # Equal spreads: pooled, (2 - 3) / sqrt(1 * (1/3 + 1/3)) with 4 degrees of freedom.
    rows = [(1, x) for x in (1.0, 2.0, 3.0)] + [(0, x) for x in (2.0, 3.0, 4.0)]
    t = hyp.two_sample_t(spark.createDataFrame(rows, "f int, x double"), "x", "f").first()
    assert t.variant == "pooled" and t.df == 4
    assert math.isclose(t.statistic, -math.sqrt(1.5)) and math.isclose(t.p_value, 0.28786413472669, rel_tol=1e-9)

    # A hundred times the spread: Welch.
    wide, narrow = (-50.0, -40.0, -30.0, 30.0, 40.0, 50.0), (0.5, 0.6, 0.7, 1.3, 1.4, 1.5)
    t = hyp.two_sample_t(spark.createDataFrame([(1, x) for x in wide] + [(0, x) for x in narrow], "f int, x double"), "x", "f").first()
    a, b = statistics.variance(wide) / 6, statistics.variance(narrow) / 6
    assert t.variant == "welch" and math.isclose(t.statistic, -1 / math.sqrt(a + b), rel_tol=1e-9)
    assert math.isclose(t.df, (a + b) ** 2 / (a**2 / 5 + b**2 / 5), rel_tol=1e-9)


def test_levene_and_box_statistics_with_repeated_values(spark):
    values = {"a": [1.0, 1.0, 1.0, 2.0, 5.0, 40.0], "b": [3.0, 3.0, 4.0, 8.0, 8.0]}
    df = spark.createDataFrame([(g, x) for g, xs in values.items() for x in [*xs, None]] + [(None, 7.0)], "g string, x double")
    z = [(g, abs(x - statistics.median(xs))) for g, xs in values.items() for x in xs]
    expected = hyp.one_way_anova(spark.createDataFrame(z, "g string, z double"), "z", "g").first()
    found = hyp.levene_median(df, "x", "g").first()
    assert math.isclose(found.statistic, expected.statistic, rel_tol=1e-9) and (found.df1, found.df2) == (1, 9)

    box = {r.g: r for r in dist.box_stats(df, "x", "g").collect()}
    assert set(box) == {"a", "b"} and (box["a"].n, box["b"].n) == (6, 5)
    assert (box["a"].q1, box["a"].median, box["a"].q3) == (1.0, 1.5, 4.25)
    assert (box["a"].lower_whisker, box["a"].upper_whisker, box["a"].n_outliers) == (1.0, 5.0, 1)
    assert (box["b"].lower_whisker, box["b"].upper_whisker, box["b"].n_outliers) == (3.0, 8.0, 0)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_groups_join_alike_by_broadcast_and_by_salt(spark, how):
    rows = spark.createDataFrame([("a", i) for i in range(300)] + [("b", 1), ("b", 1), ("z", 2), (None, 3)], "g string, n int")
    groups = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("c", 3.0)], "g string, v double")
    key = lambda r: (r.g or "", r.n)
    small, salted = (sorted(join_groups(rows, groups, ["g"], how, limit=n).collect(), key=key) for n in (1 << 20, 0))
    assert small == salted and len(small) == (302 if how == "inner" else 304)


def test_missing_profile_lists_only_columns_with_nulls(spark):
    df = spark.createDataFrame([(1, "a", None), (2, None, None), (3, "a", None)], "n int, s string, v double")
    got = {r.column_name: (r.null_count, r.distinct_count) for r in dist.missing_profile(df).collect()}
    assert got == {"s": (1, 1), "v": (3, 0)}
    assert dist.missing_profile(df.select("n")).count() == 0
