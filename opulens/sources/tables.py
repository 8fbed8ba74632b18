"""Reading the raw tables of a data folder.

A data folder holds one Parquet file (or folder) per table:
``profiles``, ``country_ref``, ``score_requests`` and ``prediction_log``.
Readers return lazy DataFrames, so Catalyst prunes columns and pushes filters
into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opulens.functions.text import STRIP_PATTERN

# Columns every list must carry; extra columns pass through.
REQUIRED_PROFILE_COLUMNS = ["personName", "finalWorth", "category", "country", "age", "gender", "selfMade"]

# Tokens a CSV export may use for a missing value; they become null on read.
CSV_NULL_TOKENS = ["", "NA", "N/A", "NaN", "nan", "null", "NULL", "None", "#N/A", "n/a", "<NA>"]


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    path = table_path(data_dir, name)
    if not path.startswith(("hdfs:", "s3", "gs:", "abfs", "file:", "dbfs:")) and not os.path.exists(path):
        raise FileNotFoundError(f"table {name!r} not found at {path}")
    return spark.read.parquet(path)


def require_columns(df: DataFrame, required: list[str] = REQUIRED_PROFILE_COLUMNS) -> DataFrame:
    """Fail before reading any data when a required column is absent.

    The message names the missing and the available columns, both sorted.  Only
    the schema is inspected, so no Spark job runs.
    """
    missing = sorted(set(required) - set(df.columns))
    if missing:
        raise ValueError(f"missing required columns {missing}; available columns {sorted(df.columns)}")
    return df


def read_profiles(spark: SparkSession, data_dir: str, check: bool = True) -> DataFrame:
    df = read_table(spark, data_dir, "profiles")
    return require_columns(df) if check else df


def read_country_ref(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "country_ref")


def read_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_requests")


def read_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prediction_log")


def read_profiles_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read a delivered CSV export of the list: header row, every column as text.

    Missing-value tokens become null.  ``multi_line`` accepts quoted newlines but
    stops Spark from splitting a file across tasks, so it is off by default.
    Types are decided by cleaning, not by inference.
    """
    if not path.startswith(("hdfs:", "s3", "gs:", "abfs", "file:", "dbfs:")) and not os.path.exists(path):
        raise FileNotFoundError(f"no file at {path}")
    df = spark.read.csv(path, header=True, inferSchema=False, escape='"', multiLine=multi_line)
    tokens = F.array(*[F.lit(t) for t in CSV_NULL_TOKENS])
    return df.select(
        *[
            F.when(F.array_contains(tokens, F.regexp_replace(F.col(f"`{c}`"), STRIP_PATTERN, "")), None)
            .otherwise(F.col(f"`{c}`"))
            .alias(c)
            for c in df.columns
        ]
    )
