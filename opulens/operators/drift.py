"""How far groups of rows have moved from a reference table.

Numbers are compared by the largest gap between the two cumulative shares (the
Kolmogorov-Smirnov distance), text by half the sum of all differences in share
(the total variation distance).  Both work on value counts, so their cost
follows the number of different values.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opulens.operators.lookup import join_groups
from opulens.operators.ordered import with_prefix


def _counts(df: DataFrame, keys: list[str], columns: list[str], n: str) -> DataFrame:
    """(keys, feature, v, ``n``): how often each column has each value."""
    parts = [df.groupBy(*keys, F.col(c).alias("v")).agg(F.count(F.lit(1)).alias(n)).withColumn("feature", F.lit(c)) for c in columns]
    return reduce(DataFrame.unionByName, parts)


def cumulative_distance(rows: DataFrame, group: str, reference: DataFrame, columns: list[str]) -> DataFrame:
    """(group, feature, distance): per numeric column the largest gap, over all
    x, between the share of the group's rows up to x and that of the reference's.

    Nulls are left out.  A group, or a reference, without any value has no row.

    The gap is widest right at one of the group's values or just before it.  So
    the reference's running total, taken once over the merged values of both
    sides, is needed at the groups' values only."""
    ours = _counts(rows, [group], columns, "n").where("v IS NOT NULL")
    theirs = _counts(reference, [], columns, "m").where("v IS NOT NULL")
    merged = ours.unionByName(theirs, allowMissingColumns=True).groupBy("feature", "v").agg(
        F.coalesce(F.sum("m"), F.lit(0)).alias("m"),
        # One entry per group.
        F.collect_list(F.when(F.col("n").isNotNull(), F.struct(F.col(group).alias("g"), "n"))).alias("groups"),
    )
    placed = with_prefix(merged, ["feature"], "v", ["m"]).select("feature", "v", "m", "m_before", "m_total", F.inline("groups"))
    placed = with_prefix(placed, ["feature", "g"], "v", ["n"]).where("m_total > 0")
    before = F.abs(F.col("n_before") / F.col("n_total") - F.col("m_before") / F.col("m_total"))
    after = F.abs((F.col("n_before") + F.col("n")) / F.col("n_total") - (F.col("m_before") + F.col("m")) / F.col("m_total"))
    return placed.groupBy(F.col("g").alias(group), "feature").agg(F.max(F.greatest(before, after)).alias("distance"))


def share_distance(rows: DataFrame, group: str, reference: DataFrame, columns: list[str]) -> DataFrame:
    """(group, feature, distance): per text column half the sum, over all values,
    of the difference between the value's share in the group and in the
    reference.  Null counts as a value.  An empty reference gives no rows."""
    marked = lambda counts: counts.withColumns({"missing": F.col("v").isNull(), "v": F.coalesce("v", F.lit(""))})
    ours, theirs = marked(_counts(rows, [group], columns, "n")), marked(_counts(reference, [], columns, "m"))
    # Every row has a value, null included, so one column gives the totals.
    size = ours.where(F.col("feature") == columns[0]).groupBy(group).agg(F.sum("n").alias("n_total"))
    whole = theirs.where(F.col("feature") == columns[0]).agg(F.sum("m").alias("m_total"))
    shared = join_groups(join_groups(ours, theirs, ["feature", "missing", "v"], "left"), size, [group])
    p, q = F.col("n") / F.col("n_total"), F.coalesce("m", F.lit(0)) / whole.scalar()
    # Values that the group lacks differ by their whole share.
    distance = (F.sum(F.abs(p - q)) + 1 - F.sum(q)) / 2
    return shared.groupBy(group, "feature").agg(F.greatest(F.lit(0.0), F.least(F.lit(1.0), distance)).alias("distance")).where("distance IS NOT NULL")
