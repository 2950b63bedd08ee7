"""Flatten sheets that are stored row by row, without collecting a whole sheet into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gasboard.functions.grids import (
    DEFAULT_LAYOUT,
    SheetLayout,
    flatten_cells,
    flatten_labels,
    build_metadata_pairs,
)
from gasboard.operators.replies import SplitResult
from gasboard.operators.reports import explode_row_cells
from gasboard.sources.tables import read_table
from gasboard.workspace import get_target_parallelism

_ROWS_PER_BLOCK = 10_000


def row_width() -> Column:
    """Return the cell count through a row's last non-empty cell, or null for an empty row."""
    return F.array_max(
        F.transform("cells", lambda cell, idx: F.when(cell != "", idx + 1))
    )


def sheet_height(width: Column) -> Column:
    """Return an aggregate for the row count through the last row with a non-null ``width``."""
    return F.coalesce(F.max(F.when(width.isNotNull(), F.col("row_idx") + 1)), F.lit(0))


def summarize_sheets(
    sheet_rows: DataFrame, layout: SheetLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return each sheet's ``n_details``, ``width``, ``header`` and ``info`` metadata pairs."""
    top_rows = {
        "labels": layout.info_label_row,
        "values": layout.info_value_row,
        "header": layout.header_row,
    }
    annotated_rows = sheet_rows.withColumn("width", row_width()).withColumns(
        {
            name: F.when(F.col("row_idx") == idx, F.col("cells"))
            for name, idx in top_rows.items()
        }
    )
    summaries = annotated_rows.groupBy("sheet_id").agg(
        layout.count_details(sheet_height(F.col("width"))).alias("n_details"),
        F.max("width").alias("width"),
        *(F.first(name, ignorenulls=True).alias(name) for name in top_rows),
    )
    metadata = build_metadata_pairs(F.col("labels"), F.col("values"))
    return summaries.select(
        "sheet_id", "n_details", "width", "header", metadata.alias("info")
    )


def _explode_detail_indices(summaries: DataFrame) -> DataFrame:
    """Repeat each summary once per detail row, repartitioning long sheets across tasks."""
    last_idx = F.col("n_details") - 1
    blocks = summaries.withColumn(
        "block", F.explode(F.sequence(F.lit(0), last_idx, F.lit(_ROWS_PER_BLOCK)))
    ).repartition(get_target_parallelism(summaries.sparkSession), "sheet_id", "block")
    row_indices = F.sequence(
        "block", F.least(last_idx, F.col("block") + _ROWS_PER_BLOCK - 1)
    )
    return blocks.withColumn("row_idx", F.explode(row_indices))


def flatten(sheet_rows: DataFrame, layout: SheetLayout = DEFAULT_LAYOUT) -> SplitResult:
    """Flatten sheets into ``(sheet_id, row_idx, col_names, cells)``.

    Drops the top rows and footer, and prepends the sheet's metadata to each detail row,
    including empty and missing rows. A sheet without detail rows fails with ``short_sheet``.
    """
    summaries = summarize_sheets(sheet_rows, layout)
    labels = flatten_labels(F.col("info"), F.col("header"), F.col("width"))
    row_spine = _explode_detail_indices(
        summaries.filter("n_details > 0").withColumn("col_names", labels)
    )
    details = (
        sheet_rows.filter(F.col("row_idx") >= layout.first_detail_row)
        .select(
            "sheet_id",
            (F.col("row_idx") - layout.first_detail_row).alias("row_idx"),
            "cells",
        )
        .dropDuplicates(["sheet_id", "row_idx"])
    )
    rows = row_spine.join(details, ["sheet_id", "row_idx"], "left").select(
        "sheet_id",
        "row_idx",
        "col_names",
        flatten_cells(F.col("info"), F.col("cells")).alias("cells"),
    )
    short_sheets = summaries.filter("n_details = 0")
    return SplitResult(
        rows, short_sheets.select("sheet_id", F.lit("short_sheet").alias("error_code"))
    )


def sheet_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each sheet's metadata, such as carrier and gas day."""
    is_metadata = F.col("row_idx").isin(
        DEFAULT_LAYOUT.info_label_row, DEFAULT_LAYOUT.info_value_row
    )
    summaries = summarize_sheets(
        read_table(spark, data_dir, "sheet_rows").filter(is_metadata)
    )
    pairs = summaries.select("sheet_id", F.posexplode("info").alias("col_pos", "pair"))
    return pairs.select("sheet_id", "col_pos", "pair.*")


def flatten_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every sheet that has detail rows and list its cells."""
    return explode_row_cells(
        flatten(read_table(spark, data_dir, "sheet_rows")).succeeded
    )
