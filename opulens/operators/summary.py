"""Grouped summaries, frequency rankings, crosstabs and hierarchies.

Grouped operators leave out rows whose group key is null.  Medians are exact and
come from ordered value counts, so no task holds all values of a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opulens.operators.ordered import exact_quantiles


def _not_null(df: DataFrame, keys: list[str]) -> DataFrame:
    for k in keys:
        df = df.where(F.col(k).isNotNull())
    return df


def worth_summary(
    df: DataFrame,
    keys: list[str],
    worth: str = "finalWorth",
    flag: str = "selfMade",
    stats: tuple[str, ...] = ("n", "total_worth", "median_worth", "self_made_pct"),
) -> DataFrame:
    """Per group: any of ``n``, ``total_worth``, ``mean_worth``, ``median_worth``
    and ``self_made_pct`` (100 * mean of the 0/1 flag), in the order asked."""
    exprs: dict[str, Column] = {
        "n": F.count(F.lit(1)),
        "total_worth": F.sum(F.col(worth).cast("double")),
        "mean_worth": F.avg(worth),
        "self_made_pct": 100.0 * F.avg(F.col(flag).cast("double")),
    }
    out = _not_null(df, keys).groupBy(*keys).agg(*[exprs[s].alias(s) for s in stats if s in exprs])
    if "median_worth" in stats:
        out = out.join(exact_quantiles(df, keys, worth, {"median_worth": 0.5}), keys, "left")
    return out.select(*keys, *stats)


def with_position(df: DataFrame, order: list[Column], limit: int | None, name: str = "position") -> DataFrame:
    """Keep the first ``limit`` rows in ``order`` (which must be total) and number
    them from 1.  Spark plans the limit as a top-k per task; the window only
    sees the ``limit`` survivors."""
    top = df.orderBy(*order)
    if limit is not None:
        top = top.limit(limit)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def most_frequent(df: DataFrame, col: str, k: int) -> DataFrame:
    """The ``k`` most frequent non-null values of ``col``: position, value, n;
    ties broken by value in binary order."""
    counts = _not_null(df, [col]).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    ranked = with_position(counts, [F.col("n").desc(), F.col(col).asc()], k)
    return ranked.select("position", col, "n")


def rows_of_most_frequent(df: DataFrame, col: str, k: int) -> DataFrame:
    """Rows whose ``col`` is one of its ``k`` most frequent values.

    The top-k table has at most ``k`` rows, so it is broadcast into a semi-join.
    """
    top = most_frequent(df, col, k).select(col)
    return df.join(F.broadcast(top), on=col, how="left_semi")


def crosstab_counts(df: DataFrame, row: str, col: str, values: list, names: list[str]) -> DataFrame:
    """Counts of ``row`` by ``col``, one row per non-null ``row`` value and one
    column per listed ``col`` value (renamed to ``names``), zero-filled."""
    counts = (
        _not_null(df, [row])
        .groupBy(row)
        .agg(*[F.count_if(F.col(col) == F.lit(v)).alias(n) for v, n in zip(values, names)])
    )
    return counts.select(row, *[F.col(n).cast("long").alias(n) for n in names])


def hierarchy_counts(df: DataFrame, outer: str, inner: str) -> DataFrame:
    """Counts per (outer, inner) pair plus one subtotal row per outer value
    (inner null, ``is_subtotal`` true).  Rows with a null outer key are left out."""
    rolled = (
        _not_null(df, [outer])
        .rollup(outer, inner)
        .agg(F.count(F.lit(1)).alias("n"), F.grouping_id().alias("__gid"))
        .where(F.col(outer).isNotNull())
    )
    # grouping_id: 0 = both keys, 1 = inner rolled up, 3 = grand total.
    return rolled.where(F.col("__gid") < 3).select(
        outer, inner, (F.col("__gid") == 1).alias("is_subtotal"), F.col("n").cast("long").alias("n")
    )
