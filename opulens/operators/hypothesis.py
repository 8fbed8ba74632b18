"""Hypothesis tests as aggregations.

Spark reduces the rows to per-group moments (one row per group), a second
small aggregation gives the statistic, and the tail probability is computed on
that single row.  Each test returns one row: the statistic, its degrees of
freedom, ``p_value`` and ``significant`` (p < alpha).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opulens.functions.distributions import chi2_upper_tail, f_upper_tail, t_two_sided_p
from opulens.operators.lookup import join_groups
from opulens.operators.ordered import counted_quantiles, value_counts
from opulens.sources.storage import materialize

ALPHA = 0.05


def _group_moments(df: DataFrame, value: str, group: str) -> DataFrame:
    vals = df.where(F.col(value).isNotNull() & F.col(group).isNotNull())
    return vals.groupBy(group).agg(
        F.count(F.lit(1)).cast("double").alias("n"),
        F.avg(F.col(value).cast("double")).alias("mean"),
        F.var_pop(F.col(value).cast("double")).alias("vp"),
    )


def one_way_anova(df: DataFrame, value: str, group: str, null_when_no_within: bool = True) -> DataFrame:
    """F = (SSB / (k-1)) / (SSW / (N-k)) across the groups of ``group``.

    All outputs are null when there are fewer than two groups or, by default,
    when SSW is 0.
    """
    return _anova_of_moments(_group_moments(df, value, group), null_when_no_within)


def _anova_of_moments(moments: DataFrame, null_when_no_within: bool) -> DataFrame:
    """``one_way_anova`` from each group's ``n``, ``mean`` and population
    variance ``vp``."""
    moments = materialize(moments)
    grand = moments.agg((F.sum(F.col("n") * F.col("mean")) / F.sum("n"))).scalar()
    tot = moments.agg(
        F.count(F.lit(1)).cast("double").alias("k"),
        F.sum("n").alias("N"),
        F.sum(F.col("n") * F.pow(F.col("mean") - grand, 2)).alias("ssb"),
        F.sum(F.col("n") * F.col("vp")).alias("ssw"),
    )
    valid = (F.col("k") >= 2) & (F.col("N") > F.col("k"))
    if null_when_no_within:
        valid = valid & (F.col("ssw") > 0)
    stat = F.when(valid, (F.col("ssb") / (F.col("k") - 1)) / (F.col("ssw") / (F.col("N") - F.col("k"))))
    out = tot.select(
        stat.alias("statistic"),
        F.when(valid, F.col("k") - 1).alias("df1"),
        F.when(valid, F.col("N") - F.col("k")).alias("df2"),
    )
    out = out.withColumn("p_value", f_upper_tail(F.col("statistic"), F.col("df1"), F.col("df2")))
    return out.withColumn("significant", F.col("p_value") < ALPHA)


def levene_median(df: DataFrame, value: str, group: str) -> DataFrame:
    """Levene's test centred on group medians (Brown-Forsythe): the one-way
    ANOVA of |x - median of its group|."""
    counts = materialize(value_counts(df, [group], F.col(value).cast("double")))
    medians = counted_quantiles(counts, [group], {"__med": 0.5})
    # Only distinct values meet the medians, not the rows of a large group.
    z = join_groups(counts, medians, [group]).select(group, "m", F.abs(F.col("v") - F.col("__med")).alias("z"))
    mean = F.sum(F.col("m") * F.col("z")) / F.sum("m")
    squares = F.sum(F.col("m") * F.col("z") * F.col("z")) / F.sum("m")
    moments = z.groupBy(group).agg(
        F.sum("m").cast("double").alias("n"),
        mean.alias("mean"),
        # Rounding must not give equal distances a variance.
        F.when(F.min("z") == F.max("z"), 0.0).otherwise(F.greatest(squares - mean * mean, F.lit(0.0))).alias("vp"),
    )
    return _anova_of_moments(moments, null_when_no_within=True)


def two_sample_t(df: DataFrame, value: str, group: str, first=1, second=0) -> DataFrame:
    """Two-sided t-test of mean(first) - mean(second).

    Pooled variance when Levene's median test gives p > 0.05, otherwise
    Welch's test with Welch-Satterthwaite degrees of freedom.  Columns:
    ``variant``, ``statistic``, ``df``, ``p_value``, ``significant``.
    """
    levene_p = levene_median(df, value, group).select("p_value").scalar()
    v = F.col(value).cast("double")
    g = F.col(group)
    stats = df.where(v.isNotNull()).agg(
        F.count_if(g == first).cast("double").alias("n1"),
        F.avg(F.when(g == first, v)).alias("m1"),
        F.var_samp(F.when(g == first, v)).alias("s1"),
        F.count_if(g == second).cast("double").alias("n0"),
        F.avg(F.when(g == second, v)).alias("m0"),
        F.var_samp(F.when(g == second, v)).alias("s0"),
    )
    n1, n0, m1, m0, s1, s0 = (F.col(c) for c in ("n1", "n0", "m1", "m0", "s1", "s0"))
    pooled = levene_p > F.lit(ALPHA)
    sp2 = ((n1 - 1) * s1 + (n0 - 1) * s0) / (n1 + n0 - 2)
    t_pooled = (m1 - m0) / F.sqrt(sp2 * (1 / n1 + 1 / n0))
    se2 = s1 / n1 + s0 / n0
    t_welch = (m1 - m0) / F.sqrt(se2)
    df_welch = F.pow(se2, 2) / (F.pow(s1 / n1, 2) / (n1 - 1) + F.pow(s0 / n0, 2) / (n0 - 1))
    out = stats.select(
        F.when(pooled, F.lit("pooled")).otherwise(F.lit("welch")).alias("variant"),
        F.when(pooled, t_pooled).otherwise(t_welch).alias("statistic"),
        F.when(pooled, n1 + n0 - 2).otherwise(df_welch).alias("df"),
    )
    out = out.withColumn("p_value", t_two_sided_p(F.col("statistic"), F.col("df")))
    return out.withColumn("significant", F.col("p_value") < ALPHA)


def chi_squared_independence(crosstab: DataFrame, row: str, cells: list[str]) -> DataFrame:
    """Chi-squared test of independence on a zero-filled contingency table with
    one row per ``row`` value and one count column per level of ``cells``.

    E = row total * column total / N; with one degree of freedom each |O - E|
    is first reduced by 0.5, not below 0 (Yates).  All null when df = 0 or when a
    row or column is empty.
    """
    ct = materialize(crosstab.select(row, *[F.col(c).cast("double").alias(c) for c in cells]))
    totals = ct.agg(
        F.count(F.lit(1)).alias("r"),
        *[F.sum(c).alias(f"__col_{c}") for c in cells],
    )
    r = totals.select("r").scalar()
    col_tot = {c: totals.select(f"__col_{c}").scalar() for c in cells}
    n = sum(col_tot.values(), F.lit(0.0))
    dof = (r - 1) * (len(cells) - 1)
    row_tot = sum((F.col(c) for c in cells), F.lit(0.0))
    terms = []
    for c in cells:
        e = row_tot * col_tot[c] / F.nullif(n, F.lit(0.0))
        dev = F.abs(F.col(c) - e)
        dev = F.when(dof == 1, F.greatest(dev - 0.5, F.lit(0.0))).otherwise(dev)
        terms.append(F.pow(dev, 2) / F.nullif(e, F.lit(0.0)))
    cell = sum(terms[1:], terms[0])
    stat = ct.agg(F.when(F.count_if(cell.isNull()) == 0, F.sum(cell)).alias("__stat"))
    out = stat.select(
        F.when(dof > 0, F.col("__stat")).alias("statistic"),
        F.when((dof > 0) & F.col("__stat").isNotNull(), dof).cast("long").alias("df"),
    )
    out = out.withColumn("p_value", chi2_upper_tail(F.col("statistic"), F.col("df")))
    return out.withColumn("significant", F.col("p_value") < ALPHA)
