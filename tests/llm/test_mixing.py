"""Budgets by hand-computed trees, and the rows that they draw."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from opulens.llm.mixing import leaf_budgets, least_budgets, mix_sources


def test_shortage_goes_to_siblings_before_ancestors():
    tokens = {("a", "x"): 10.0, ("a", "y"): 1000.0, ("b", "z"): 1000.0}
    weights = {("a",): 1, ("b",): 1, ("a", "x"): 1, ("a", "y"): 1, ("b", "z"): 1}
    assert leaf_budgets(tokens, weights, 400, 1) == {("a", "x"): 10, ("a", "y"): 190, ("b", "z"): 200}
    # The branch a as a whole is short: the rest goes to b.
    assert leaf_budgets({("a", "x"): 10.0, ("a", "y"): 20.0, ("b", "z"): 1000.0}, weights, 400, 2) == {("a", "x"): 20, ("a", "y"): 40, ("b", "z"): 340}
    assert leaf_budgets(tokens, weights | {("b",): 0}, 400, 1)["b", "z"] == 0
    assert sum(leaf_budgets(tokens, weights, 1e9, 3).values()) == 3 * 2010


def test_least_budget_passes_shortages_on():
    tokens = {("a", "x"): 10.0, ("a", "y"): 100.0, ("b", "z"): 300.0}
    weights = {("a",): 1, ("b",): 1, ("a", "x"): 1, ("a", "y"): 1, ("b", "z"): 1}
    # Branch a is due 300 too; x can give 20 and y 200, so b takes over nothing.
    assert {p: round(b, 3) for p, b in least_budgets(tokens, weights, 2).items()} == {("a", "x"): 20, ("a", "y"): 200, ("b", "z"): 300}
    # x can't use its half of 150, so y gets what it needs from a smaller budget.
    even = least_budgets({("x",): 10.0, ("y",): 140.0}, {("x",): 1, ("y",): 1}, 3)
    assert {p: round(b, 3) for p, b in even.items()} == {("x",): 30, ("y",): 140}
    unweighted = least_budgets({("x",): 10.0, ("y",): 20.0}, {("x",): 1, ("y",): 0}, 3)
    assert {p: round(b, 3) for p, b in unweighted.items()} == {("x",): 10, ("y",): 20}


def test_rows_follow_the_budget(spark):
    rows = [(i, "word" * 5, "web" if i % 3 else None, "n") for i in range(3000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, epoch string").repartition(7)
    levels = [F.col("source")]
    got = mix_sources(df, levels, weights={("web",): 1, (None,): 3}, budget=10_000, epoch="turn").collect()
    taken = Counter(r["source"] for r in got)
    assert abs(taken["web"] - 500) <= 1 and abs(taken[None] - 1500) <= 1
    times = Counter(r["doc_id"] for r in got if r["source"] is None)
    assert set(times.values()) == {1, 2} and len(times) == 1000
    again = mix_sources(df.repartition(3), levels, weights={("web",): 1, (None,): 3}, budget=10_000, epoch="turn").collect()
    assert sorted(map(str, got)) == sorted(map(str, again))


def test_without_a_budget_no_row_is_lost(spark):
    rows = [(i, "x" * 40, "large" if i % 10 else "small") for i in range(1000)] + [(None, None, None), (5, "", "small")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = Counter((r["doc_id"], r["source"]) for r in mix_sources(df, [F.col("source")], temperature=0.5).collect())
    assert set(got) == {(r[0], r[2]) for r in rows}
    assert max(n for (_, s), n in got.items() if s == "large") == 1 and min(n for (_, s), n in got.items() if s == "small") > 1
    assert mix_sources(df.limit(0), [F.col("source")]).count() == 0


def test_long_rows_do_not_cost_the_budget(spark):
    # Made-up leaves of a few long rows each, and columns named like inner ones.
    rows = [(i, "x" * (4 * (1 + i * 37 % 400)), f"s{i % 40}", "a", "b", "c") for i in range(1200)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, rest string, whole string, cut string")
    total = sum(1 + i * 37 % 400 for i in range(1200))
    got = mix_sources(df, [F.col("source")], budget=total / 2)
    assert got.columns == df.columns and got.where("rest = 'a' AND whole = 'b' AND cut = 'c'").count() == got.count()
    assert abs(got.agg(F.sum(F.length("text") / 4)).first()[0] - total / 2) < 0.02 * total
