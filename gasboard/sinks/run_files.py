"""CSV files of stacked reports, for people and tools that expect files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gasboard.functions.delimited import csv_line
from gasboard.functions.file_names import escape_name, file_name
from gasboard.operators.stacking import align_rows_to_header
from gasboard.sinks.files import write_files

# Rows are padded to the file's width in pieces of about so many cells.
_CELLS_PER_CHUNK = 100_000


def _file_window(per: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*per).orderBy("endpoint_id")


def _full_file_window(per: Sequence[str]) -> WindowSpec:
    return _file_window(per).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def file_path(per: Sequence[str]) -> Column:
    """Return ``<gas day>/<owner>/<file name>`` for the reports that are equal in ``per``.

    The owner is the first of those columns, and the name tells when their last run started.
    """
    started_at = F.max("started_at").over(_full_file_window(per))
    name = escape_name(file_name("site_name", "post_date", started_at))
    return F.concat_ws("/", "post_date", per[0], name)


def write_report_files(
    reports: DataFrame, per: Sequence[str], folder: str
) -> DataFrame:
    """Stack the reports that are equal in ``per`` by label, into the file at ``relative_path``.

    Files are UTF-8, with a header and the rows in endpoint order; a stack without columns gets
    none. They are written when the returned ``(*per, relative_path, path, n_bytes)`` is computed.
    """
    # A file is written by one task, so its header is found there too, on the same shuffle.
    header = F.array_distinct(
        F.flatten(F.collect_list("col_names").over(_full_file_window(per)))
    )
    n_rows = F.ceil(_CELLS_PER_CHUNK / F.size("header")).cast("int")
    first_rows = F.sequence(F.lit(1), F.greatest(F.size("data_rows"), F.lit(1)), n_rows)
    opens_file = (F.col("report_no") == 1) & (F.col("first_row") == 1)
    lines = F.transform(align_rows_to_header(F.col("header")), csv_line)
    text = F.concat_ws("", F.when(opens_file, csv_line(F.col("header"))), lines)
    pieces = (
        reports.withColumns(
            {"header": header, "report_no": F.row_number().over(_file_window(per))}
        )
        .filter(F.size("header") > 0)
        .withColumn("first_row", F.explode_outer(first_rows))
        .withColumn("data_rows", F.slice("data_rows", F.col("first_row"), n_rows))
        .withColumn("piece_no", F.struct("report_no", "first_row"))
        .withColumn("content", text.cast("binary"))
    )
    return write_files(pieces, folder, per)
