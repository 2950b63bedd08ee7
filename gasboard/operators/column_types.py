"""Infer a data type for each report column. Cells remain strings until a caller requests types."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gasboard.operators.reports import column_values
from gasboard.sources.tables import read_table

# Spark's casts alone are too lenient: they parse "12F" as a number and "Y" as true.
_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_DECIMAL_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"
_BOOLEAN_PATTERN = r"(?i)\A(?:true|false)\z"

# Candidate non-string types, narrowest first, each with a predicate that validates a value.
_TYPE_CHECKS = {
    "bigint": lambda value: value.rlike(_INTEGER_PATTERN)
    & value.try_cast("bigint").isNotNull(),
    "double": lambda value: value.rlike(_DECIMAL_PATTERN),
    "boolean": lambda value: value.rlike(_BOOLEAN_PATTERN),
}


def _check_type_compatibility(reports: DataFrame, keys: Sequence[str]) -> DataFrame:
    type_flags = (
        F.forall("values", check).alias(f"fits_{name}")
        for name, check in _TYPE_CHECKS.items()
    )
    n_values = F.size("values").cast("long").alias("n_values")
    return column_values(reports, *keys).select(
        *keys, "col_name", "col_pos", n_values, *type_flags
    )


def _narrowest_type() -> Column:
    data_type = F.when(F.col("n_values") == 0, "string")
    for name in _TYPE_CHECKS:
        data_type = data_type.when(F.col(f"fits_{name}"), name)
    return data_type.otherwise("string").alias("data_type")


def infer_common_types(reports: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Infer each column's narrowest common type across reports with the same ``keys``."""
    column_stats = (
        _check_type_compatibility(reports, keys)
        .groupBy(*keys, "col_name")
        .agg(
            F.min("col_pos").alias("col_pos"),
            F.sum("n_values").alias("n_values"),
            *(
                F.bool_and(f"fits_{name}").alias(f"fits_{name}")
                for name in _TYPE_CHECKS
            ),
        )
    )
    return column_stats.select(
        *keys, "col_name", "col_pos", _narrowest_type(), "n_values"
    )


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer bigint, double, boolean or string for each column of each report, without a shuffle."""
    column_stats = _check_type_compatibility(
        read_table(spark, data_dir, "parsed_reports"), ["report_id"]
    )
    return column_stats.select("report_id", "col_name", _narrowest_type(), "n_values")
