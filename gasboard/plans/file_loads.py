"""Jobs that process folders of saved CSV output and downloaded workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gasboard.functions.binding import expand
from gasboard.functions.cells import count_rows, count_values
from gasboard.functions.charsets import decode_utf8
from gasboard.functions.grids import DEFAULT_LAYOUT, SheetLayout, read_workbook
from gasboard.operators.grouping import join_summary
from gasboard.operators.replies import split_failures
from gasboard.operators.reports import (
    clean_reports,
    explode_report_rows,
    explode_row_cells,
)
from gasboard.operators.saved_files import SAVE_ORDER, SITE_DAY_KEY, parse_saved_files
from gasboard.sinks.store import Replace, Store
from gasboard.sources.folders import read_files
from gasboard.sources.tables import read_table
from gasboard.workspace import materialize, temporary_stages


def _store_with_quarantine(parsed: DataFrame, destination: Store) -> None:
    staged = destination.stage(
        Replace("reports", clean_reports(parsed).drop("col_positions"))
    )
    failed = split_failures(staged.read("reports")).failed
    quarantine = failed.select("relative_path", "file_name", "error_code")
    destination.publish(staged.stage(Replace("quarantine", quarantine)))


@temporary_stages()
def load_csv_folder(folder: str, destination: Store) -> None:
    """Load a folder of saved CSV files into ``reports``, using each file's own header.

    Unrecognized and unreadable files are listed in ``quarantine`` with an error code.
    """
    files = read_files(destination.spark, folder)
    decoded = files.withColumn("csv_text", decode_utf8(F.col("content"))).drop(
        "content"
    )
    _store_with_quarantine(parse_saved_files(decoded).drop("csv_text"), destination)


def read_saved_values(store: Store) -> DataFrame:
    """Return the non-null cells of loaded or compacted files with their file, row and label."""
    rows = explode_report_rows(
        store.read("reports"), *SITE_DAY_KEY, *SAVE_ORDER, "col_names"
    )
    cells = explode_row_cells(rows).filter("cell IS NOT NULL")
    return cells.select(
        "file_name", "row_idx", "col_name", *SITE_DAY_KEY, "saved_at", "cell"
    )


@temporary_stages()
def compact_files(files: DataFrame, destination: Store) -> None:
    """Deduplicate and compact ``(file_name, csv_text)`` into ``reports`` by gas day and site.

    ``verdicts`` marks each file as ``kept``, as a ``duplicate`` of an earlier file for the
    same site and day, or with its error code. Reruns with different content are all kept,
    because file names do not identify the cycle. The source files are not modified.
    """
    parsed = parse_saved_files(files.select("file_name", "csv_text"))
    parsed = materialize(
        parsed.withColumn("digest", F.sha2("csv_text", 256)).drop("csv_text")
    )
    dedup_key = [*SITE_DAY_KEY, "digest"]
    originals = (
        split_failures(parsed)
        .succeeded.groupBy(*dedup_key)
        .agg(F.min_by("file_name", F.struct(*SAVE_ORDER)).alias("original"))
    )
    dedup_status = F.when(F.col("file_name") == F.col("original"), "kept").otherwise(
        "duplicate"
    )
    classified = join_summary(parsed, originals, dedup_key, "left").withColumn(
        "verdict", F.coalesce("error_code", dedup_status)
    )
    deduplicated = clean_reports(classified.filter("verdict = 'kept'")).select(
        *SITE_DAY_KEY, *SAVE_ORDER, "col_names", "data_rows"
    )
    destination.commit(
        Replace("reports", deduplicated, "post_date", ["site_name", *SAVE_ORDER]),
        Replace(
            "verdicts",
            classified.select("file_name", *SITE_DAY_KEY, "verdict", "original"),
        ),
        concurrently=True,
    )


def compact_saved_files(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Compact the saved files and return each file's ``verdict`` and stored row count."""
    store = Store(spark, destination)
    compact_files(read_table(spark, data_dir, "saved_files"), store)
    counts = store.read("reports").select(
        "file_name", count_rows("data_rows").alias("count")
    )
    return (
        store.read("verdicts")
        .join(counts, "file_name", "left")
        .select(
            "file_name", *SITE_DAY_KEY, "verdict", F.zeroifnull("count").alias("n_rows")
        )
    )


@temporary_stages()
def load_workbooks(
    folder: str, destination: Store, layout: SheetLayout = DEFAULT_LAYOUT
) -> None:
    """Flatten a folder of workbooks into ``reports``.

    Writes one row per file with its row and value counts. Empty and invalid files are also
    listed in ``quarantine``.
    """
    files = read_files(destination.spark, folder)
    parsed = expand(files, read_workbook(F.col("content"), layout)).withColumns(
        {"n_rows": count_rows("data_rows"), "n_values": count_values("data_rows")}
    )
    _store_with_quarantine(parsed.drop("content"), destination)
