"""Validation of scoring requests.

Each rule is one column expression, so a request table is split into accepted
and rejected rows in a single pass with no shuffle; the same function serves
batch tables and streams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opulens.functions.text import strip_ws

MAX_AGE = 130
GENDERS = ["M", "F"]


def request_rules(worth: str = "finalWorth", age: str = "age", gender: str = "gender",
                  category: str = "category", country: str = "country") -> list[tuple[str, Column]]:
    """(rule name, failure condition) in reporting order."""
    w, a, g = F.col(worth), F.col(age), F.col(gender)

    def blank(c: str) -> Column:
        return F.col(c).isNull() | (strip_ws(c) == "")

    return [
        ("finalWorth", w.isNull() | F.isnan(w) | (w <= 0)),
        ("age", a.isNull() | F.isnan(a) | (a <= 0) | (a >= MAX_AGE)),
        ("gender", g.isNull() | ~g.isin(*GENDERS)),
        ("category", blank(category)),
        ("country", blank(country)),
    ]


def validate_requests(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Add ``errors`` (failed rule names in order, empty when valid) and
    ``accepted``; strip category and country, leave other columns as read."""
    errors = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in request_rules()]), lambda e: e.isNotNull()
    )
    out = df.withColumns({"errors": errors}).withColumns(
        {"accepted": F.size("errors") == 0, "category": strip_ws("category"), "country": strip_ws("country")}
    )
    if keep is not None:
        out = out.select(*keep, "accepted", "errors")
    return out


def rule_failures(validated: DataFrame, by: list[str]) -> DataFrame:
    """Rows failing each rule per group: n_rows, distinct requests and clients."""
    failed = validated.where(~F.col("accepted")).select(*by, "request_id", "client_id", F.explode("errors").alias("rule"))
    return failed.groupBy(*by, "rule").agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.count_distinct("request_id").cast("long").alias("n_requests"),
        F.count_distinct("client_id").cast("long").alias("n_clients"),
    )
