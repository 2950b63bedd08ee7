"""Expressions that flatten a sheet's cell grid into a tabular report.

A sheet starts with a row of metadata labels (carrier, gas day) and a row of their
values. These are followed by the header row, the detail rows and a footer.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from gasboard.functions.binding import let
from gasboard.functions.cells import (
    label_or_unnamed,
    array_index_of,
    report,
    deduplicate_labels,
    value_of,
)
from gasboard.functions.workbooks import read_first_sheet


@dataclass(frozen=True)
class SheetLayout:
    """Row layout of a sheet. Row indexes are zero-based."""

    info_label_row: int = 0
    info_value_row: int = 1
    header_row: int = 3
    footer_rows: int = 4

    @property
    def first_detail_row(self) -> int:
        return self.header_row + 1

    def count_details(self, n_rows: Column) -> Column:
        """Count the detail rows of a sheet with ``n_rows`` rows in total."""
        return F.greatest(n_rows - self.first_detail_row - self.footer_rows, F.lit(0))


DEFAULT_LAYOUT = SheetLayout()


def build_metadata_pairs(labels: Column, values: Column) -> Column:
    """Pair metadata labels with their values as ``array<struct<col_name, cell>>``.

    Values without a label are dropped. A duplicate label keeps its first position and
    takes its last value.
    """

    def build_pair(label: Column) -> Column:
        last_idx = F.size(labels) - 1 - array_index_of(F.reverse(labels), label)
        return F.struct(
            label.alias("col_name"), value_of(F.get(values, last_idx)).alias("cell")
        )

    distinct_labels = F.array_distinct(F.array_compact(F.transform(labels, value_of)))
    return F.transform(F.coalesce(distinct_labels, F.array()), build_pair)


def flatten_labels(metadata: Column, header: Column, n_cols: Column) -> Column:
    """Build the output column names: the metadata labels, then one per sheet column."""
    detail_labels = F.transform(
        F.sequence(F.lit(0), n_cols - 1),
        lambda idx: label_or_unnamed(value_of(F.get(header, idx)), idx),
    )
    return deduplicate_labels(F.concat(metadata["col_name"], detail_labels))


def flatten_cells(metadata: Column, cells: Column) -> Column:
    """Prepend the metadata values to a detail row, which may be null."""
    return F.concat(
        metadata["cell"], F.transform(F.coalesce(cells, F.array()), value_of)
    )


def read_workbook(body: Column, layout: SheetLayout = DEFAULT_LAYOUT) -> Column:
    """Flatten a workbook's first sheet into ``struct<col_names, data_rows, error_code>``.

    The error code is ``bad_workbook`` if the body is unreadable, or ``short_sheet`` if
    the sheet has no detail rows.
    """

    def flatten(grid: Column) -> Column:
        n_details = layout.count_details(F.size(grid))
        detail_rows = F.slice(grid, layout.first_detail_row + 1, n_details)
        n_cols = F.array_max(F.transform(grid, lambda cells: F.size(cells)))
        return let(
            build_metadata_pairs(
                F.get(grid, layout.info_label_row), F.get(grid, layout.info_value_row)
            ),
            lambda metadata: report(
                flatten_labels(metadata, F.get(grid, layout.header_row), n_cols),
                F.transform(detail_rows, lambda cells: flatten_cells(metadata, cells)),
                F.when(grid.isNull(), "bad_workbook").when(
                    n_details == 0, "short_sheet"
                ),
            ),
        )

    return let(read_first_sheet(body), flatten)
