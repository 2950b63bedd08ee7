"""Store report rows in a Spark catalog table for SQL access."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gasboard.operators.reports import clean_reports, explode_report_rows


def append_reports(reports: DataFrame, table: str, path: str | None = None) -> None:
    """Append report rows to a catalog table, creating it (at ``path``) on the first load.

    The table has the metadata columns of ``reports``, ``row_idx``, and a ``cells`` map from
    label to text: ``SELECT cells['Loc'] FROM ...``. This lets a load introduce any labels, even
    ones that differ only in case, without rewriting existing rows.
    """
    columns = [name for name in reports.columns if name != "data_rows"]
    rows = explode_report_rows(clean_reports(reports), *columns)
    labels = F.slice("col_names", 1, F.size("cells"))
    labelled_rows = rows.withColumn("cells", F.map_from_arrays(labels, "cells")).drop(
        "col_names"
    )
    write_options = {"path": path} if path else {}
    labelled_rows.write.saveAsTable(
        table, format="parquet", mode="append", **write_options
    )


def table_values(spark: SparkSession, table: str) -> DataFrame:
    """Read a catalog table as one row per non-null value, with its ``col_name`` and ``cell``."""
    entries = spark.table(table).select(
        "*", F.explode("cells").alias("col_name", "cell")
    )
    return entries.filter("cell IS NOT NULL").drop("cells")
