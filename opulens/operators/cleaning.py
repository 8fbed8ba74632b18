"""Cleaning the delivered list: types, null targets, imputation, flags, white
space and exact repeats.

All steps are declarative DataFrame transformations.  Group medians are exact
(``percentile`` keeps one count per distinct value and combines map-side), and
are joined back instead of computed over a row-level window, so a category
holding a third of the rows never lands in one task.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opulens.functions.text import parse_decimal, parse_flag, strip_ws
from opulens.operators.lookup import join_groups

log = logging.getLogger(__name__)

NUMERIC_TEXT_COLUMNS = ["finalWorth", "age", "birthYear"]


def coerce_numeric(df: DataFrame, cols: list[str] = NUMERIC_TEXT_COLUMNS) -> DataFrame:
    """Parse the listed columns that exist into doubles; unparseable text is null."""
    present = [c for c in cols if c in df.columns]
    return df.withColumns({c: parse_decimal(c) for c in present}) if present else df


def drop_null_rows(df: DataFrame, col: str, observation: Observation | None = None) -> DataFrame:
    """Remove rows whose ``col`` is null.

    With an ``Observation``, the number of dropped rows is available as
    ``observation.get['dropped']`` after the first action on the result.
    """
    if observation is not None:
        df = df.observe(observation, F.count_if(F.col(col).isNull()).alias("dropped"), F.count(F.lit(1)).alias("rows_in"))
    return df.where(F.col(col).isNotNull())


def impute_group_median(df: DataFrame, value: str, group: str) -> DataFrame:
    """Fill only the nulls of ``value``.

    First with the exact interpolated median of the non-null values of the same
    non-null ``group``; then the nulls left (null group, or a group without
    values) with the median of the whole column as filled so far.  Observed
    values are never replaced.
    """
    medians = (
        df.where(F.col(group).isNotNull() & F.col(value).isNotNull())
        .groupBy(group)
        .agg(F.percentile(value, 0.5).alias("__group_median"))
    )
    filled = join_groups(df, medians, [group], "left").withColumn(
        value, F.coalesce(F.col(value), F.col("__group_median"))
    )
    # The overall median is a scalar subquery: one aggregated value, no join.
    overall = filled.agg(F.percentile(value, 0.5)).scalar()
    filled = filled.withColumn(value, F.coalesce(F.col(value), overall))
    return filled.select(*df.columns)


def parse_flag_column(df: DataFrame, col: str, default: int = 1) -> DataFrame:
    return df.withColumn(col, parse_flag(col, default)) if col in df.columns else df


def strip_strings(df: DataFrame) -> DataFrame:
    """Strip leading and trailing Unicode white space from every string column."""
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: strip_ws(c) for c in cols}) if cols else df


def clean_profiles(
    df: DataFrame,
    *,
    target: str = "finalWorth",
    impute: str = "age",
    impute_by: str = "category",
    flag: str = "selfMade",
    flag_default: int = 1,
    observation: Observation | None = None,
) -> DataFrame:
    """Clean a raw list, in this order:

    1. ``finalWorth``, ``age``, ``birthYear`` become doubles (plain decimals only);
    2. rows with a null target are dropped (counted through ``observation``);
    3. null ages are imputed by raw-category median, then by the overall median;
    4. the self-made flag becomes 0/1, unknown text giving ``flag_default``;
    5. every string column is stripped of Unicode white space;
    6. exact duplicate rows are removed, nulls comparing equal.

    Imputation runs before stripping and de-duplication, so padded category
    spellings form their own groups and repeated rows weigh on the medians.
    Column names and order are kept.
    """
    out = coerce_numeric(df)
    out = drop_null_rows(out, target, observation)
    if impute in out.columns and impute_by in out.columns:
        out = impute_group_median(out, impute, impute_by)
    out = parse_flag_column(out, flag, flag_default)
    out = strip_strings(out)
    return out.dropDuplicates()


def complete_cases(df: DataFrame, cols: list[str], observation: Observation | None = None) -> DataFrame:
    """Project the listed columns that exist and keep rows without a null in any.

    With an ``Observation``, ``dropped`` and ``rows_in`` are reported after the
    first action.
    """
    present = [c for c in cols if c in df.columns]
    out = df.select(*present)
    if observation is not None:
        any_null = F.lit(False)
        for c in present:
            any_null = any_null | F.col(c).isNull()
        out = out.observe(observation, F.count_if(any_null).alias("dropped"), F.count(F.lit(1)).alias("rows_in"))
    return out.na.drop(how="any", subset=present)
