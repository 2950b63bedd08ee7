"""Profile column values by label across all sites.

Both jobs use fixed-size sketches, so each task shuffles one small summary per label
regardless of cardinality.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gasboard.functions.cells import normalize_label
from gasboard.operators.reports import column_values
from gasboard.sources.tables import read_table

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_REGISTER_BITS = 14

# Tracking this many values keeps each count's error within 0.2% of the label's total.
_TRACKED_VALUES = 2000
# Halfway between the 5% frequency that must be reported and the 4% that must not.
_MIN_FREQUENCY = 0.045


def _explode_column_values(reports: DataFrame) -> DataFrame:
    """Return one row per value, or a single row with a null ``cell`` for an empty column."""
    columns = column_values(reports, "endpoint_id")
    return columns.withColumn("label_key", normalize_label("col_name")).select(
        "label_key", "endpoint_id", F.explode_outer("values").alias("cell")
    )


def profile_columns(reports: DataFrame) -> DataFrame:
    """Count each label's values, and estimate its distinct value and endpoint counts."""

    def approx_distinct(column: str):
        return F.hll_sketch_estimate(F.hll_sketch_agg(column, _REGISTER_BITS))

    return (
        _explode_column_values(reports)
        .groupBy("label_key")
        .agg(
            F.count("cell").alias("n_values"),
            F.max(F.length("cell")).alias("max_length"),
            approx_distinct("cell").alias("approx_values"),
            approx_distinct("endpoint_id").alias("approx_endpoints"),
        )
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every label in the parsed reports."""
    return profile_columns(read_table(spark, data_dir, "parsed_reports"))


def find_frequent_values(reports: DataFrame) -> DataFrame:
    """Find values with a frequency of about 5% or more per label, e.g. codes and placeholders."""
    top_k = F.call_function(
        "approx_top_k",
        F.col("cell"),
        F.lit(int(1 / _MIN_FREQUENCY) + 1),
        F.lit(_TRACKED_VALUES),
    )
    return (
        _explode_column_values(reports)
        .filter("cell IS NOT NULL")
        .groupBy("label_key")
        .agg(F.count("*").alias("n_values"), top_k.alias("most"))
        .select("label_key", "n_values", F.inline("most").alias("cell", "approx_count"))
        .filter(F.col("approx_count") >= F.col("n_values") * _MIN_FREQUENCY)
        .select("label_key", "cell", "n_values", "approx_count")
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the most frequent values for every label in the parsed reports."""
    return find_frequent_values(read_table(spark, data_dir, "parsed_reports"))
