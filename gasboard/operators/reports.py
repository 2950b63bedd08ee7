"""Clean parsed reports and explode them into rows, columns and cells.

A report is one row with its labels in ``col_names`` and its rows in ``data_rows``. Labels are
stored as data rather than in the Spark schema, so one job handles any number of layouts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gasboard.functions.cells import (
    MISSING_TOKENS,
    UNNAMED,
    count_rows,
    is_value,
    array_indices,
    value_of,
)
from gasboard.operators.grouping import join_summary
from gasboard.sources.catalog import Catalog
from gasboard.sources.protocols import ALL_PROTOCOLS
from gasboard.sources.tables import read_table


def explode_report_rows(reports: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``columns`` with ``row_idx`` and ``cells`` for each row of each report."""
    projected = reports.select(*columns, "data_rows")
    # posexplode_outer keeps Catalyst from inferring a filter that would compute the rows twice.
    rows = projected.select(
        "*", F.posexplode_outer("data_rows").alias("row_idx", "cells")
    )
    return rows.filter("row_idx IS NOT NULL").drop("data_rows")


def explode_row_cells(rows: DataFrame) -> DataFrame:
    """Explode ``col_names`` and ``cells`` into one ``(col_pos, col_name, cell)`` row per label."""
    exploded = rows.select(
        "*", F.posexplode_outer("col_names").alias("col_pos", "col_name")
    )
    return (
        exploded.filter("col_pos IS NOT NULL")
        .withColumn("cell", F.get("cells", F.col("col_pos")))
        .drop("col_names", "cells")
    )


def explode_report_columns(reports: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` with ``col_pos``, ``col_name`` and ``cells`` for each report column."""

    def build_column_struct(label: Column, position: Column) -> Column:
        cells = F.transform("data_rows", lambda row: F.get(row, position))
        return F.struct(
            position.alias("col_pos"), label.alias("col_name"), cells.alias("cells")
        )

    return reports.select(
        *columns, F.inline(F.transform("col_names", build_column_struct))
    )


def column_values(reports: DataFrame, *columns: str) -> DataFrame:
    """Like ``explode_report_columns``, but return only the non-missing cells, as ``values``."""
    exploded = explode_report_columns(reports, *columns)
    return exploded.withColumn("values", F.filter("cells", is_value)).drop("cells")


def clean_reports(reports: DataFrame, drop_unnamed: Column | bool = False) -> DataFrame:
    """Replace missing-value tokens with nulls.

    Where ``drop_unnamed`` is true, columns whose label starts with ``Unnamed`` are dropped, even
    if they contain data. ``col_positions`` holds the original positions of the remaining columns.

    Short rows are not padded, and their missing cells are treated as null. With padding, a single
    cell far outside a sheet's data range could exhaust memory.
    """

    def should_keep_column(position: Column) -> Column:
        return ~(F.lit(drop_unnamed) & F.get("col_names", position).startswith(UNNAMED))

    def clean_row(row: Column) -> Column:
        cells = F.filter(
            row, lambda _, idx: (idx < F.size("col_names")) & should_keep_column(idx)
        )
        return F.transform(cells, value_of)

    return (
        reports.withColumn(
            "col_positions",
            F.filter(array_indices(F.col("col_names")), should_keep_column),
        )
        .withColumn("data_rows", F.transform("data_rows", clean_row))
        .withColumn(
            "col_names",
            F.transform("col_positions", lambda idx: F.get("col_names", idx)),
        )
    )


def non_null_indicators(reports: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``columns`` with ``col_pos``, ``col_name`` and a ``filled`` flag to sum by label.

    Each label gets one row with ``filled = 0``, plus one with ``filled = 1`` per non-missing value.
    """

    def get_value_positions(row: Column) -> Column:
        return F.array_compact(
            F.transform(row, lambda cell, idx: F.when(is_value(cell), idx))
        )

    value_positions = F.flatten(F.transform("data_rows", get_value_positions))
    entries = F.posexplode(F.concat(array_indices(F.col("col_names")), value_positions))
    return reports.select("*", entries.alias("entry_no", "col_pos")).select(
        *columns,
        "col_pos",
        F.get("col_names", F.col("col_pos")).alias("col_name"),
        (F.col("entry_no") >= F.size("col_names")).cast("int").alias("filled"),
    )


def count_non_null(reports: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count non-null values per label in each ``by`` group, with the group's total row count."""
    grouped = non_null_indicators(reports, *by).groupBy(*by, "col_name")
    label_counts = grouped.agg(F.sum("filled").alias("non_null"))
    row_counts = reports.groupBy(*by).agg(
        F.sum(count_rows("data_rows")).alias("n_rows")
    )
    return join_summary(label_counts, row_counts, by).select(
        *by, "col_name", "n_rows", "non_null"
    )


def non_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-null values in each column of each batch of parsed reports."""
    return count_non_null(read_table(spark, data_dir, "parsed_reports"), ["batch_id"])


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens that ``clean_reports`` replaces with nulls, by endpoint and label."""
    columns = explode_report_columns(
        read_table(spark, data_dir, "parsed_reports"), "endpoint_id"
    )

    def count_token(token: Column) -> Column:
        n_cells = F.size("tokens") - F.size(F.array_remove("tokens", token))
        return F.struct(token.alias("token"), n_cells.alias("n_cells"))

    return (
        columns.withColumn(
            "tokens", F.filter("cells", lambda cell: cell.isin(*MISSING_TOKENS))
        )
        .select(
            "endpoint_id",
            "col_name",
            F.inline(F.transform(F.array_distinct("tokens"), count_token)),
        )
        .groupBy("endpoint_id", "col_name", "token")
        .agg(F.sum("n_cells").alias("n_cells"), F.count("*").alias("n_reports"))
    )


def normalize_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every parsed report cell, with short rows padded and missing-value tokens as nulls."""
    reports = clean_reports(read_table(spark, data_dir, "parsed_reports"))
    return explode_row_cells(explode_report_rows(reports, "report_id", "col_names"))


def unnamed_column_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the unnamed columns dropped from index sites' reports and count the values lost."""
    affected = read_table(spark, data_dir, "parsed_reports").filter(
        F.exists("col_names", lambda label: label.startswith(UNNAMED))
    )
    reports = ALL_PROTOCOLS.select(
        Catalog.read(spark, data_dir).with_site(affected)
    ).filter(ALL_PROTOCOLS.choose(lambda protocol: protocol.drops_unnamed))
    return (
        column_values(reports, "report_id", "endpoint_id")
        .filter(F.col("col_name").startswith(UNNAMED))
        .select(
            "report_id",
            "col_pos",
            "endpoint_id",
            "col_name",
            F.size("values").cast("long").alias("n_lost"),
            F.get("values", 0).alias("first_lost"),
        )
    )
