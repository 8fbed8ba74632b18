"""Inequality of a measure: Gini, Lorenz curve and top shares, overall or per group.

All of them work on value counts, ``(group, value, m)``, and the ordered prefix
of ``operators.ordered``.  With ``b`` rows below a value ``v`` that occurs ``m``
times, the rows of that value hold ranks ``b+1 .. b+m`` and add
``v * (m*b + m*(m+1)/2)`` to Gini's ``sum(i * v_i)``, which makes the order of
tied values irrelevant.  Products are taken in doubles so that they cannot
overflow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opulens.operators.ordered import exact_quantiles, value_counts, with_prefix
from opulens.sources.storage import materialize

LORENZ_CHUNK = 50_000


def _d(c: str):
    return F.col(c).cast("double")


def _abs_counts(df: DataFrame, value: str, keys: list[str], counted: bool) -> DataFrame:
    if counted:
        # Already (keys, value, m): fold signed values onto their magnitude.
        return df.groupBy(*keys, F.abs(F.col(value)).alias("v")).agg(F.sum("m").alias("m"))
    return value_counts(df, keys, F.abs(F.col(value)).cast("double"))


def _signed_counts(df: DataFrame, value: str, keys: list[str], counted: bool) -> DataFrame:
    if counted:
        return df.select(*keys, F.col(value).alias("v"), "m")
    return value_counts(df, keys, F.col(value).cast("double"))


def gini(df: DataFrame, value: str, keys: list[str] | None = None, counted: bool = False) -> DataFrame:
    """Gini coefficient of ``|value|`` per group: one row per group with
    ``n`` and ``gini``; 0 when the group has no values or all are 0.

    With ``counted``, ``df`` already holds value counts ``(keys, value, m)``."""
    keys = keys or []
    vc = _abs_counts(df, value, keys, counted)
    ranked = with_prefix(vc, keys, "v", ["m"])
    agg = ranked.groupBy(*keys).agg(
        F.coalesce(F.sum("m"), F.lit(0)).cast("long").alias("n"),
        F.sum(F.col("v") * _d("m")).alias("__s"),
        F.sum(F.col("v") * (_d("m") * _d("m_before") + _d("m") * (_d("m") + 1.0) / 2.0)).alias("__siv"),
    )
    g = F.when((F.col("n") == 0) | (F.col("__s") == 0), F.lit(0.0)).otherwise(
        2.0 * F.col("__siv") / (_d("n") * F.col("__s")) - (_d("n") + 1.0) / _d("n")
    )
    # Without keys this is a global aggregate: one row even for empty input.
    return agg.select(*keys, "n", F.coalesce(g, F.lit(0.0)).alias("gini"))


def top_share_by_count(
    df: DataFrame, value: str, pct: float = 1.0, keys: list[str] | None = None, counted: bool = False
) -> DataFrame:
    """Share (%) of the total held by the ``k = max(1, floor(pct/100 * n))``
    largest values, per group.  Ties at the boundary contribute the part of
    their group that fits, so the order of equal values does not matter.
    Columns: keys, ``n``, ``k``, ``top_share_pct`` (null when the sum is 0)."""
    keys = keys or []
    vc = _signed_counts(df, value, keys, counted)
    ranked = with_prefix(vc, keys, "v", ["m"])
    k = F.greatest(F.lit(1), F.floor(F.lit(pct / 100.0) * _d("m_total"))).cast("long")
    after = F.col("m_total") - F.col("m_before") - F.col("m")
    take = F.greatest(F.lit(0), F.least(F.col("m"), k - after))
    agg = ranked.groupBy(*keys).agg(
        F.coalesce(F.sum("m"), F.lit(0)).alias("n"),
        F.coalesce(F.first(k), F.lit(1)).cast("long").alias("k"),
        F.sum(F.col("v") * _d("m")).alias("__total"),
        F.sum(F.col("v") * take.cast("double")).alias("__top"),
    )
    share = F.when(F.col("__total") == 0, F.lit(None)).otherwise(100.0 * F.col("__top") / F.col("__total"))
    return agg.select(*keys, F.col("n").cast("long").alias("n"), "k", share.alias("top_share_pct"))


def top_share_by_quantile(df: DataFrame, value: str, quantiles: list[float]) -> DataFrame:
    """Share (%) of the total held by values at or above each exact quantile
    (linear interpolation at ``q * (n - 1)``); ties at the threshold count in.
    One row per quantile: ``q``, ``threshold``, ``n_at_or_above``, ``share_pct``."""
    vals = df.where(F.col(value).isNotNull()).select(F.col(value).cast("double").alias("v"))
    names = {f"q{i}": q for i, q in enumerate(quantiles)}
    # The thresholds are one aggregated array, read as a scalar subquery.
    thresholds = materialize(exact_quantiles(vals, [], "v", names).select(F.array(*names).alias("t"))).scalar()
    aggs = [F.sum("v").alias("__total")]
    for i, _ in enumerate(quantiles):
        t = F.element_at(thresholds, i + 1)
        aggs += [
            F.count_if(F.col("v") >= t).alias(f"__n{i}"),
            F.sum(F.when(F.col("v") >= t, F.col("v")).otherwise(0.0)).alias(f"__top{i}"),
        ]
    one = vals.agg(*aggs).withColumn("__t", thresholds)
    rows = F.array(
        *[
            F.struct(
                F.lit(float(q)).alias("q"),
                F.element_at(F.col("__t"), i + 1).alias("threshold"),
                F.col(f"__n{i}").cast("long").alias("n_at_or_above"),
                F.when(F.col("__total") == 0, F.lit(None))
                .otherwise(100.0 * F.col(f"__top{i}") / F.col("__total"))
                .cast("double")
                .alias("share_pct"),
            )
            for i, q in enumerate(quantiles)
        ]
    )
    return one.select(F.inline(rows))


def lorenz_curve(df: DataFrame, value: str) -> DataFrame:
    """One row per i = 0..n of ``|value|`` sorted ascending: ``pop_share = i/n``
    and ``worth_share`` = cumulative share of the total (null when it is 0).

    The rows of each distinct value are generated in chunks of at most
    LORENZ_CHUNK, spread over tasks, so a value repeated a billion times never
    materialises in one array.
    """
    vc = value_counts(df, [], F.abs(F.col(value)).cast("double"), extra={"vm": F.sum(F.abs(F.col(value)).cast("double"))})
    ranked = with_prefix(vc, [], "v", ["m", "vm"])
    chunk = F.lit(LORENZ_CHUNK)
    chunks = ranked.select(
        "v",
        "m_before",
        "vm_before",
        F.col("m_total").alias("n"),
        F.col("vm_total").alias("s"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("m") - 1) / chunk).cast("long"))).alias("__c"),
        "m",
    )
    spread = chunks.repartition("v", "__c")
    rows = spread.select(
        "v",
        "m_before",
        "vm_before",
        "n",
        "s",
        F.explode(
            F.sequence(F.col("__c") * chunk + 1, F.least(F.col("m"), (F.col("__c") + 1) * chunk))
        ).alias("__j"),
    )
    points = rows.select(
        (F.col("m_before") + F.col("__j")).alias("i"),
        (F.col("m_before") + F.col("__j")).cast("double") / F.col("n").cast("double"),
        F.when(F.col("s") == 0, F.lit(None)).otherwise(
            (F.col("vm_before") + F.col("v") * F.col("__j").cast("double")) / F.col("s")
        ),
    ).toDF("i", "pop_share", "worth_share")
    total = vc.agg(F.sum("vm").alias("s"))
    origin = total.select(
        F.lit(0).cast("long").alias("i"),
        F.lit(0.0).alias("pop_share"),
        F.when(F.coalesce(F.col("s"), F.lit(0.0)) == 0, F.lit(None)).otherwise(F.lit(0.0)).cast("double").alias("worth_share"),
    )
    return origin.unionByName(points)


def concentration(df: DataFrame, value: str, keys: list[str], pct: float = 1.0) -> DataFrame:
    """Per group: ``gini`` of |value| and ``top_share_pct`` of the largest pct%.

    Both come from one checkpointed value-count table, so the input is read once.
    """
    vc = materialize(value_counts(df, keys, F.col(value).cast("double"), name=value))
    g = gini(vc, value, keys, counted=True).select(*keys, "gini")
    t = top_share_by_count(vc, value, pct, keys, counted=True).select(*keys, "top_share_pct")
    if not keys:
        return g.withColumn("top_share_pct", t.select("top_share_pct").scalar())
    return g.join(t, on=keys, how="full")


def lorenz_grid(df: DataFrame, value: str, steps: int) -> DataFrame:
    """The Lorenz curve of ``|value|`` at ``steps + 1`` even population shares.

    Equal values form one straight piece of the curve, so each distinct value
    yields the steps that fall into its piece.  ``worth_share`` is null when
    there are no values or their total is 0."""
    worth = F.abs(F.col(value)).cast("double")
    ranked = with_prefix(value_counts(df, [], worth, extra={"vm": F.sum(worth)}), [], "v", ["m", "vm"])
    first = F.ceil(F.col("m_before") * steps / F.col("m_total"))
    last = F.ceil((F.col("m_before") + F.col("m")) * steps / F.col("m_total")) - 1
    pieces = ranked.withColumns({"first": first, "last": last}).where("first <= last").withColumn("step", F.explode(F.sequence("first", "last")))
    share = (F.col("vm_before") + (F.col("step") * F.col("m_total") / steps - F.col("m_before")) * F.col("v")) / F.col("vm_total")
    points = pieces.where("vm_total > 0").select(F.col("step").alias("at"), share.alias("worth_share"))
    end = ranked.where("vm_total > 0").agg(F.max(F.lit(1.0)).alias("worth_share")).select(F.lit(steps).cast("long").alias("at"), "worth_share")
    grid = df.sparkSession.range(steps + 1)
    return grid.join(points.unionByName(end), F.col("id") == F.col("at"), "left").select(
        F.col("id").cast("int").alias("step"), (F.col("id") / steps).alias("pop_share"), "worth_share"
    )
