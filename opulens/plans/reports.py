"""Report jobs that derive their input once and compute many tables from it.

Each report writes its derived table, computes every section from the written
copy (so the cleaning runs once, however many sections read it), writes each
section, and returns an index: one row per section with its row count and
where it was written.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opulens.operators import distribution as dist
from opulens.operators import hypothesis as hyp
from opulens.operators import inequality as ineq
from opulens.operators import summary
from opulens.plans.profiles import (
    DESCRIBE_COLUMNS,
    explorer_table,
    iso3_totals_of,
    kpis_of,
    profile_features,
    richest_of,
)
from opulens.sources.storage import new_output_path, write_table
from opulens.sources.tables import read_country_ref, read_profiles


def _write_sections(spark: SparkSession, root: str, sections: dict[str, DataFrame]) -> DataFrame:
    """Write the sections concurrently (they are independent jobs over the same
    written table) and return the index in section order."""

    def write(item):
        name, df = item
        path = os.path.join(root, name)
        return name, write_table(df, path).count(), path

    with ThreadPoolExecutor(max_workers=4) as pool:
        index = list(pool.map(write, sections.items()))
    return spark.createDataFrame(index, "section string, n_rows long, path string")


def explorer_dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, rescale to billions and derive once; then every explorer table:
    headline figures, ISO-3 map totals, gender/flag hierarchy, log-worth
    histogram by flag, most frequent categories and the richest people."""
    root = new_output_path(spark, "explorer_dashboard_refresh")
    table = write_table(explorer_table(spark, data_dir), os.path.join(root, "explorer"))
    sections = {
        "explorer_kpis": kpis_of(table),
        "country_totals_iso3": iso3_totals_of(table, read_country_ref(spark, data_dir)),
        "gender_selfmade_hierarchy": summary.hierarchy_counts(table, "gender", "selfMade"),
        "log_worth_histogram_by_selfmade": dist.histogram(table, {"log_worth": F.col("log_worth")}, 50, group="selfMade")
        .select("selfMade", "bin", "bin_lo", "bin_hi", "n"),
        "most_frequent_categories": summary.most_frequent(table, "category", 12),
        "richest_people": richest_of(table, 10),
    }
    return _write_sections(spark, root, sections)


def eda_notebook_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exploratory report: raw missing-value profile, describes, skewness,
    inequality shares and the four hypothesis tests, from one feature table."""
    root = new_output_path(spark, "eda_notebook_report")
    feats = write_table(profile_features(spark, data_dir), os.path.join(root, "features"))
    crosstab = summary.crosstab_counts(feats, "gender", "selfMade", [0, 1], ["inherited", "self_made"])
    sections = {
        "missing_value_profile": dist.missing_profile(read_profiles(spark, data_dir, check=False)),
        "describe_numeric_columns": dist.describe(feats, DESCRIBE_COLUMNS),
        "worth_skewness": dist.bias_adjusted_skewness(feats, {"skew_worth": "finalWorth", "skew_log_worth": "log_worth"}),
        "gini_coefficient": ineq.gini(feats, "finalWorth"),
        "top_share_by_count": ineq.top_share_by_count(feats, "finalWorth", 1.0),
        "top_share_by_quantile": ineq.top_share_by_quantile(feats, "finalWorth", [0.99, 0.90]),
        "levene_worth_by_selfmade": hyp.levene_median(feats, "finalWorth", "selfMade"),
        "ttest_worth_by_selfmade": hyp.two_sample_t(feats, "finalWorth", "selfMade", first=1, second=0),
        "anova_worth_top_categories": hyp.one_way_anova(
            summary.rows_of_most_frequent(feats, "category", 8), "finalWorth", "category"
        ),
        "chi_squared_gender_selfmade": hyp.chi_squared_independence(crosstab, "gender", ["inherited", "self_made"]),
        "gender_selfmade_crosstab": crosstab,
    }
    return _write_sections(spark, root, sections)
