"""Derived feature and display expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age bins: left-closed [lower, upper) with their labels, in ascending order.
AGE_BINS = [(0, 40, "<40"), (40, 55, "40-54"), (55, 65, "55-64"), (65, 80, "65-79"), (80, 120, "80+")]
AGE_GROUP_ORDER = [label for _, _, label in AGE_BINS]

# Display names of wealth segments, from the least to the most wealthy.
SEGMENT_NAMES = [
    "Emerging Wealth",
    "Mid-Tier Magnate",
    "Upper Echelon",
    "Ultra-High Net Worth",
    "Mega Billionaire",
    "Centibillionaire",
]

# Probability bands of the self-made gauge: lower bound (inclusive) and name.
PROBABILITY_BANDS = [(0.6, "high"), (0.35, "medium")]
LOWEST_BAND = "low"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def log_worth(worth: Column | str) -> Column:
    """ln(1 + worth)."""
    return F.log1p(_col(worth))


def age_group(age: Column | str) -> Column:
    """Label of the left-closed age bin; null below 0, from 120 up and for null."""
    a = _col(age)
    expr = None
    for lo, hi, label in AGE_BINS:
        cond = (a >= lo) & (a < hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def wealth_per_decade(worth: Column | str, age: Column | str) -> Column:
    """worth / (age / 10); null when age is 0 or null."""
    return F.try_divide(_col(worth), _col(age) / F.lit(10.0))


def probability_band(prob: Column | str) -> Column:
    """'high' from 0.6, 'medium' from 0.35, otherwise 'low'."""
    p = _col(prob)
    expr = None
    for lower, name in PROBABILITY_BANDS:
        cond = p >= lower
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(LOWEST_BAND))


def probability_pct(prob: Column | str) -> Column:
    """100 * probability rounded half-to-even to one decimal."""
    return F.bround(_col(prob) * 100.0, 1)


def segment_name(cluster: Column | str) -> Column:
    """Display name of a segment id: the id-th entry of SEGMENT_NAMES, else
    'Wealth Segment <id>'."""
    c = _col(cluster)
    names = F.array(*[F.lit(n) for n in SEGMENT_NAMES])
    by_position = F.when((c >= 0) & (c < len(SEGMENT_NAMES)), F.try_element_at(names, c.cast("int") + 1))
    return F.coalesce(by_position, F.concat(F.lit("Wealth Segment "), c.cast("string")))


def utc_month(instant: Column) -> Column:
    """First day of an instant's calendar month in UTC, whatever the session's
    time zone."""
    return F.trunc(F.date_from_unix_date(F.floor(F.unix_seconds(instant) / 86400).cast("int")), "month")
