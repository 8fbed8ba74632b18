"""Distribution tables: describes, skewness, histograms, kernel densities, box
statistics, correlations and column profiles.

Each is one or two aggregations.  Values that several rows need (a range, a
quartile) are read as scalar subqueries or joined from per-group tables with
one row per group, never gathered to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opulens.operators.lookup import join_groups
from opulens.operators.ordered import counted_quantiles, exact_quantiles, value_counts
from opulens.sources.storage import materialize

DESCRIBE_PERCENTILES = [0.05, 0.25, 0.5, 0.75, 0.90, 0.95, 0.99]


def _stack(one_row: DataFrame, structs: list[Column]) -> DataFrame:
    return one_row.select(F.inline(F.array(*structs)))


def describe(df: DataFrame, cols: list[str], percentiles: list[float] = DESCRIBE_PERCENTILES) -> DataFrame:
    """One row per column: n, mean, std (sample), min, exact interpolated
    percentiles p5..p99, max, over that column's non-null values."""
    stats = ("n", F.count), ("mean", F.avg), ("std", F.stddev_samp), ("min", F.min), ("max", F.max)
    one = df.agg(*[f(F.col(c).cast("double")).alias(f"{name}{i}") for i, c in enumerate(cols) for name, f in stats])
    summary = _stack(one, [F.struct(F.lit(c).alias("column_name"), *[F.col(f"{name}{i}").alias(name) for name, _ in stats]) for i, c in enumerate(cols)])
    names = {f"p{int(round(p * 100))}": p for p in percentiles}
    stacked = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in cols])))
    placed = exact_quantiles(stacked, ["column_name"], "value", names)
    return summary.join(placed, "column_name", "left").select("column_name", "n", "mean", "std", "min", *names, "max")


def bias_adjusted_skewness(df: DataFrame, cols: dict[str, str]) -> DataFrame:
    """One row with, per output name, sqrt(n(n-1))/(n-2) * m3 / m2^1.5 of the
    source column; null when n < 3 or the column is constant."""
    aggs = []
    for i, src in enumerate(cols.values()):
        v = F.col(src).cast("double")
        aggs += [F.count(v).alias(f"n{i}"), F.skewness(v).alias(f"g{i}"), F.var_pop(v).alias(f"m2_{i}")]
    one = df.agg(*aggs)
    outs = []
    for i, name in enumerate(cols):
        n = F.col(f"n{i}").cast("double")
        adj = F.col(f"g{i}") * F.sqrt(n * (n - 1.0)) / (n - 2.0)
        outs.append(F.when((n >= 3) & (F.col(f"m2_{i}") > 0), adj).alias(name))
    return one.select(*outs)


def _bin_of(v: Column, lo: Column, width: Column, bins: int) -> Column:
    """Bin index with bin i = [lo + i*w, lo + (i+1)*w), the last bin closed."""
    raw = F.floor((v - lo) / width).cast("int")
    b = F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1))
    # Correct floating-point rounding so that bin_lo <= v < bin_hi holds exactly.
    b = F.when((b > 0) & (v < lo + b.cast("double") * width), b - 1).otherwise(b)
    b = F.when((b < bins - 1) & (v >= lo + (b + 1).cast("double") * width), b + 1).otherwise(b)
    return b


def _range_of(lo: Column, hi: Column, bins: int) -> tuple[Column, Column]:
    lo2 = F.when(lo == hi, lo - 0.5).otherwise(lo)
    hi2 = F.when(lo == hi, hi + 0.5).otherwise(hi)
    return lo2, (hi2 - lo2) / F.lit(float(bins))


def histogram(df: DataFrame, measures: dict[str, Column], bins: int, group: str | None = None) -> DataFrame:
    """Equal-width histograms with empty bins kept.

    For each named measure, the range is its min and max over non-null values
    (widened by 0.5 each way when they are equal), shared by all groups.  One
    row per measure (or group) and bin: ``bin_lo``, ``bin_hi``, ``n``.
    """
    key = [group] if group else []
    long = df.select(
        *key,
        F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), e.cast("double").alias("v")) for m, e in measures.items()])).alias("__mv"),
    ).select(*key, "__mv.measure", "__mv.v").where(F.col("v").isNotNull())
    ranges = long.groupBy("measure").agg(F.min("v").alias("__lo"), F.max("v").alias("__hi"))
    lo, width = _range_of(F.col("__lo"), F.col("__hi"), bins)
    ranges = ranges.select("measure", lo.alias("__lo"), width.alias("__w"))
    # One row per measure: a few rows, broadcast.
    binned = long.join(F.broadcast(ranges), "measure").withColumn("bin", _bin_of(F.col("v"), F.col("__lo"), F.col("__w"), bins))
    counts = binned.groupBy(*key, "measure", "bin").agg(F.count(F.lit(1)).alias("n"))
    groups = long.select(*key, "measure").distinct() if group else ranges.select("measure")
    grid = groups.join(F.broadcast(ranges), "measure").withColumn(
        "bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))
    )
    out = grid.join(counts, on=[*key, "measure", "bin"], how="left")
    return out.select(
        *key,
        "measure",
        "bin",
        (F.col("__lo") + F.col("bin").cast("double") * F.col("__w")).alias("bin_lo"),
        (F.col("__lo") + (F.col("bin") + 1).cast("double") * F.col("__w")).alias("bin_hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
    )


def gaussian_kde(df: DataFrame, value: str, group: str | None = None, points: int = 200) -> DataFrame:
    """Gaussian kernel density with Scott's bandwidth h = s * n^(-1/5), evaluated
    at ``points`` equally spaced x from min to max, per group.

    Values are reduced to distinct (value, count) first; each distinct value
    meets the group's fixed grid of ``points`` x, so the work grows with the
    number of distinct values times ``points``.  Null density when n < 2 or s = 0.
    """
    key = [group] if group else ["__all"]
    vals = df.where(F.col(value).isNotNull())
    if group is None:
        vals = vals.withColumn("__all", F.lit(0))
    vals = vals.select(*key, F.col(value).cast("double").alias("v"))
    for k in key:
        vals = vals.where(F.col(k).isNotNull())
    stats = vals.groupBy(*key).agg(
        F.count(F.lit(1)).alias("__n"), F.stddev_samp("v").alias("__s"), F.min("v").alias("__lo"), F.max("v").alias("__hi")
    )
    h = F.col("__s") * F.pow(F.col("__n").cast("double"), F.lit(-0.2))
    step = F.when(F.lit(points) > 1, (F.col("__hi") - F.col("__lo")) / F.lit(float(max(points - 1, 1)))).otherwise(0.0)
    grid = stats.withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(points - 1)))).select(
        *key, "point", (F.col("__lo") + F.col("point").cast("double") * step).alias("x"), h.alias("__h"), "__n", "__s"
    )
    counts = vals.groupBy(*key, "v").agg(F.count(F.lit(1)).alias("__m"))
    # A group's grid is one array, so that each distinct value joins one row.
    grids = grid.groupBy(*key).agg(F.collect_list(F.struct("point", "x", "__h")).alias("__grid"))
    pairs = join_groups(counts, grids, key).select(*key, "v", "__m", F.inline("__grid"))
    kernel = F.col("__m") * F.exp(-F.pow(F.col("x") - F.col("v"), 2) / F.nullif(2.0 * F.col("__h") * F.col("__h"), F.lit(0.0)))
    dens = pairs.groupBy(*key, "point").agg(F.sum(kernel).alias("__k"))
    out = grid.join(dens, on=[*key, "point"], how="left")
    norm = F.col("__n").cast("double") * F.col("__h") * F.lit(math.sqrt(2.0 * math.pi))
    density = F.when((F.col("__n") >= 2) & (F.col("__s") > 0), F.coalesce(F.col("__k"), F.lit(0.0)) / F.nullif(norm, F.lit(0.0)))
    return out.select(*([group] if group else []), "point", "x", density.alias("density"))


def box_stats(df: DataFrame, value: str, group: str) -> DataFrame:
    """Box-plot statistics per non-null group over non-null values: n, exact
    quartiles, iqr, whiskers at the furthest values within 1.5 IQR, outliers."""
    counts = materialize(value_counts(df, [group], F.col(value).cast("double")))
    quart = counted_quantiles(counts, [group], {"q1": 0.25, "median": 0.5, "q3": 0.75}).withColumn("iqr", F.col("q3") - F.col("q1"))
    lo_fence = F.col("q1") - 1.5 * F.col("iqr")
    hi_fence = F.col("q3") + 1.5 * F.col("iqr")
    # Only distinct values meet the quartiles, not the rows of a large group.
    joined = join_groups(counts, quart, [group])
    # No value lies between a fence and its whisker, so outliers are exactly
    # the values outside the fences: one pass.
    agg = joined.groupBy(group, "q1", "median", "q3", "iqr").agg(
        F.sum("m").alias("n"),
        F.min(F.when(F.col("v") >= lo_fence, F.col("v"))).alias("lower_whisker"),
        F.max(F.when(F.col("v") <= hi_fence, F.col("v"))).alias("upper_whisker"),
        F.sum(F.when((F.col("v") < lo_fence) | (F.col("v") > hi_fence), F.col("m")).otherwise(0)).alias("n_outliers"),
    )
    return agg.select(
        group,
        F.col("n").cast("long").alias("n"),
        "q1",
        "median",
        "q3",
        "iqr",
        "lower_whisker",
        "upper_whisker",
        F.col("n_outliers").cast("long").alias("n_outliers"),
    )


def pairwise_correlations(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson correlation for each pair (col_a after col_b in ``cols``) over
    rows where both are non-null, in one pass.  Null when fewer than two such
    rows or either side is constant there."""
    aggs = []
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[:i]]
    for j, (a, b) in enumerate(pairs):
        y, x = F.col(a).cast("double"), F.col(b).cast("double")
        aggs += [
            F.regr_count(y, x).alias(f"n{j}"),
            F.regr_sxx(y, x).alias(f"sxx{j}"),
            F.regr_syy(y, x).alias(f"syy{j}"),
            F.regr_sxy(y, x).alias(f"sxy{j}"),
        ]
    one = df.agg(*aggs)
    structs = []
    for j, (a, b) in enumerate(pairs):
        valid = (F.col(f"n{j}") >= 2) & (F.col(f"sxx{j}") > 0) & (F.col(f"syy{j}") > 0)
        r = F.col(f"sxy{j}") / F.sqrt(F.col(f"sxx{j}") * F.col(f"syy{j}"))
        structs.append(
            F.struct(
                F.lit(a).alias("col_a"),
                F.lit(b).alias("col_b"),
                F.col(f"n{j}").cast("long").alias("n_pairs"),
                F.when(valid, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), r))).alias("corr"),
            )
        )
    return _stack(one, structs)


def _as_text(field: T.StructField) -> Column:
    """A column's values as text that differs where the values do."""
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
        return F.when(c.isNotNull(), F.to_json(F.struct(c)))
    if isinstance(field.dataType, T.BinaryType):
        return F.hex(c)
    if isinstance(field.dataType, T.TimestampType):
        return F.unix_micros(c).cast("string")
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        return (c + 0.0).cast("string")  # a negative zero equals zero
    return c.cast("string")


def _distinct_in_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per batch and column: the distinct values, and the number of nulls."""
    for batch in batches:
        for i, column in enumerate(batch.columns):
            values = column.drop_null().unique()
            texts = pa.concat_arrays([values, pa.nulls(1, values.type)])
            n = len(texts)
            counts = pa.array([0] * (n - 1) + [column.null_count], pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array([i] * n, pa.int32()), texts, counts], names=["i", "v", "nulls"])


def missing_profile(df: DataFrame) -> DataFrame:
    """Per column with nulls (rounded null % above 0): null_count, null_pct
    (2 dp, half-to-even), Spark SQL type name and exact distinct non-null count.

    Every batch of rows is reduced to the distinct values of each column before
    they are stacked into (column, value) rows, so no row is copied per column.
    Only columns with nulls take part."""
    nulls = df.agg(F.count(F.lit(1)), *[F.count_if(F.col(f"`{f.name}`").isNull()) for f in df.schema.fields]).first()
    fields = [f for f, n in zip(df.schema.fields, nulls[1:]) if n]
    if not fields:
        return df.sparkSession.createDataFrame([], "column_name string, null_count long, null_pct double, data_type string, distinct_count long")
    texts = df.select(*[_as_text(f).alias(f"c{i}") for i, f in enumerate(fields)])
    stacked = texts.mapInArrow(_distinct_in_batches, "i int, v string, nulls long")
    counts = stacked.groupBy("i", "v").agg(F.sum("nulls").alias("nulls")).groupBy("i").agg(F.sum("nulls").alias("nulls"), F.count("v").alias("values"))
    pick = lambda values: F.element_at(F.array(*[F.lit(v) for v in values]), F.col("i") + 1)
    return counts.select(
        pick([f.name for f in fields]).alias("column_name"),
        F.col("nulls").alias("null_count"),
        F.bround(100.0 * F.col("nulls") / F.lit(nulls[0]), 2).alias("null_pct"),
        pick([f.dataType.simpleString() for f in fields]).alias("data_type"),
        F.col("values").alias("distinct_count"),
    ).where("null_pct > 0")


def approx_distinct_profile(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per column: exact null count and HyperLogLog++ estimate of the number of
    distinct non-null values.

    Each value is replaced by its 64-bit hash and the columns are stacked into
    (column, hash) rows, so one sketch per column is merged map-side; no
    distinct values are shuffled.  With ``rsd=0.01`` the relative standard
    error is about 1%.
    """
    fields = df.schema.fields
    stacked = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(f.name).alias("column_name"),
                        F.when(F.col(f"`{f.name}`").isNotNull(), F.xxhash64(F.col(f"`{f.name}`"))).alias("h"),
                    )
                    for f in fields
                ]
            )
        ).alias("__c")
    ).select("__c.column_name", "__c.h")
    return stacked.groupBy("column_name").agg(
        F.count_if(F.col("h").isNull()).cast("long").alias("null_count"),
        F.approx_count_distinct("h", rsd).cast("long").alias("approx_distinct"),
    )


def approx_quantiles(df: DataFrame, value: str, quantiles: list[float], accuracy: int = 10_000) -> DataFrame:
    """Greenwald-Khanna style quantiles: each returned value is an input value
    whose rank is within n/accuracy of q*n.  One row per q."""
    one = df.where(F.col(value).isNotNull()).agg(
        F.percentile_approx(F.col(value).cast("double"), [float(q) for q in quantiles], accuracy).alias("__v")
    )
    return _stack(
        one, [F.struct(F.lit(float(q)).alias("q"), F.element_at("__v", i + 1).alias("value")) for i, q in enumerate(quantiles)]
    )


def approx_median_by(df: DataFrame, group: str, value: str, accuracy: int = 10_000) -> DataFrame:
    """Per non-null group: n and an approximate median (rank error n/accuracy)."""
    return (
        df.where(F.col(group).isNotNull())
        .groupBy(group)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx(F.col(value).cast("double"), 0.5, accuracy).alias("median_worth"),
        )
    )
