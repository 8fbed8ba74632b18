"""Ordered prefix sums without a window over a whole group.

Gini, Lorenz curves, top shares, exact ROC-AUC and hash-ranked splits all need,
for each value, how many rows (or how much of a measure) come before it in
sorted order.  A window ``partitionBy(group).orderBy(value)`` would send a
whole group, possibly a third of the table, to one task.  Instead the rows are
cut into blocks that follow the order, and then:

1. a window partitioned by (group, block) gives the prefix inside a block;
2. the block totals, one row per (group, block), get their own small prefix
   and are joined back as offsets.

``with_prefix`` makes the blocks by range-partitioning on (group, value), so a
large group spans many partitions whatever its values are.  Callers whose order
has natural blocks (the high bits of a hash, runs of turn numbers) pass them to
``prefix_by_block`` and need no range partitioning.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opulens.sources.storage import materialize


def value_counts(df: DataFrame, keys: list[str], value: Column, name: str = "v", extra: dict | None = None) -> DataFrame:
    """One row per (keys, value) over non-null values, with ``m`` = rows and any
    extra aggregates.  Rows with a null key are left out."""
    rows = df.where(value.isNotNull())
    for k in keys:
        rows = rows.where(F.col(k).isNotNull())
    aggs = [F.count(F.lit(1)).alias("m")] + [expr.alias(n) for n, expr in (extra or {}).items()]
    return rows.groupBy(*keys, value.alias(name)).agg(*aggs)


def prefix_by_block(df: DataFrame, keys: list[str], block: str, order: list, cols: list[str]) -> DataFrame:
    """Add ``<c>_before`` and ``<c>_total`` for each column ``c`` of ``cols``.

    ``block`` must not decrease along ``order`` within a group; no window task
    then holds more than one (group, block).  Null keys form a group."""
    inside = Window.partitionBy(*keys, block).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    rows = df.withColumns({f"__{c}_in": F.coalesce(F.sum(c).over(inside), F.lit(0)) for c in cols})

    on = [*keys, block]
    totals = df.groupBy(*on).agg(*[F.sum(c).alias(f"__{c}_bt") for c in cols])
    earlier = Window.partitionBy(*keys).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    group = Window.partitionBy(*keys)
    offsets = totals.select(
        *[F.col(k).alias(f"__on_{i}") for i, k in enumerate(on)],
        *[F.coalesce(F.sum(f"__{c}_bt").over(earlier), F.lit(0)).alias(f"__{c}_off") for c in cols],
        *[F.sum(f"__{c}_bt").over(group).alias(f"{c}_total") for c in cols],
    )
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"__on_{i}")) for i, k in enumerate(on)])
    out = rows.join(offsets, same, "inner")
    out = out.withColumns({f"{c}_before": F.col(f"__{c}_in") + F.col(f"__{c}_off") for c in cols})
    return out.drop(*[f"__on_{i}" for i in range(len(on))], *[f"__{c}_{s}" for c in cols for s in ("in", "off")])


def with_prefix(
    df: DataFrame,
    keys: list[str],
    order: str,
    cols: list[str],
    *,
    tiebreak: list[str] | None = None,
) -> DataFrame:
    """Add ``<c>_before`` and ``<c>_total`` for each column ``c`` of ``cols``.

    ``<c>_before`` sums ``c`` over the rows of the same ``keys`` that sort
    before the row by ``order`` (then ``tiebreak``); ``<c>_total`` is the group
    total.  Without ``tiebreak``, rows should be distinct in (keys, order).
    Rows with a null key or order value are left out.

    The rows are range-partitioned by (keys, order, tiebreak) into as many
    partitions as ``spark.sql.shuffle.partitions`` says.  The partition number
    serves as the block, and is checkpointed with the rows so that a retried
    task sees the same blocks.
    """
    by = [*keys, order, *(tiebreak or [])]
    work = df.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in [*keys, order]]))
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(work.repartitionByRange(parts, *by).withColumn("__block", F.spark_partition_id()))
    return prefix_by_block(ranged, keys, "__block", [order, *(tiebreak or [])], cols).drop("__block")


def exact_quantiles(df: DataFrame, keys: list[str], value: str, quantiles: dict[str, float]) -> DataFrame:
    """Exact quantiles with linear interpolation at ``q * (n - 1)`` per group,
    from value counts and their ordered prefix, so no group's values are held
    by one task.  ``quantiles`` maps output names to fractions."""
    return counted_quantiles(value_counts(df, keys, F.col(value).cast("double")), keys, quantiles)


def counted_quantiles(counts: DataFrame, keys: list[str], quantiles: dict[str, float]) -> DataFrame:
    """``exact_quantiles`` of a table that ``value_counts`` made."""
    ranked = with_prefix(counts, keys, "v", ["m"])
    n = F.col("m_total").cast("double")
    aggs = []
    for name, q in quantiles.items():
        pos = F.lit(float(q)) * (n - 1.0)
        lo, hi = F.floor(pos), F.ceil(pos)
        start, stop = F.col("m_before"), F.col("m_before") + F.col("m")
        aggs += [
            F.max(F.when((start <= lo) & (lo < stop), F.col("v"))).alias(f"__lo_{name}"),
            F.max(F.when((start <= hi) & (hi < stop), F.col("v"))).alias(f"__hi_{name}"),
            F.max(pos - lo).alias(f"__f_{name}"),
        ]
    out = ranked.groupBy(*keys).agg(*aggs)
    return out.select(
        *keys,
        *[
            (F.col(f"__lo_{nm}") + F.col(f"__f_{nm}") * (F.col(f"__hi_{nm}") - F.col(f"__lo_{nm}"))).alias(nm)
            for nm in quantiles
        ],
    )
