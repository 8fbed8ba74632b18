"""Derived model features and the country lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opulens.functions.derive import age_group, log_worth, wealth_per_decade

MILLIONS_PER_BILLION = 1000.0
OTHER_CONTINENT = "Other"

FEATURE_COLUMNS = ["log_worth", "age_group", "wealth_per_decade", "continent"]


def rescale(df: DataFrame, col: str, divisor: float) -> DataFrame:
    """Divide ``col`` by ``divisor``; use before deriving features from it."""
    return df.withColumn(col, F.col(col) / F.lit(float(divisor)))


def add_continent(df: DataFrame, country_ref: DataFrame, country: str = "country", out: str = "continent") -> DataFrame:
    """Look the exact (case-sensitive) country up in ``country_ref``.

    Unknown and null countries, and countries whose continent is null, get
    'Other'.  Spark broadcasts the lookup as long as its file is small.
    """
    ref = country_ref.select(F.col("country").alias("__ref_country"), F.col("continent").alias("__ref_continent"))
    joined = df.join(ref, F.col(country) == F.col("__ref_country"), "left")
    return joined.withColumn(out, F.coalesce(F.col("__ref_continent"), F.lit(OTHER_CONTINENT))).drop(
        "__ref_country", "__ref_continent"
    )


def add_features(
    df: DataFrame,
    country_ref: DataFrame,
    *,
    worth: str = "finalWorth",
    age: str = "age",
    country: str = "country",
) -> DataFrame:
    """Append log_worth, age_group, wealth_per_decade and continent; keeps every row."""
    out = df.withColumns(
        {
            "log_worth": log_worth(worth),
            "age_group": age_group(age),
            "wealth_per_decade": wealth_per_decade(worth, age),
        }
    )
    return add_continent(out, country_ref, country)
