"""Output tables and files for loads and backfills.

These tables are updated in a single commit:

- ``reports``: the labels and rows of each report, by gas day and site.
- ``errors``: each failed request with its error code and step.
- ``manifest``: every request with its outcome, its counts and the ``load_no`` that produced them.
- ``column_counts``: non-null counts per column for the data added by the commit.

CSV files are derived only from committed reports, and each has a fixed path, so readers never
see duplicate files or output from an aborted load. The ``files`` table lists them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gasboard.functions.binding import expand
from gasboard.functions.charsets import decode_utf8
from gasboard.functions.delimited import read_delimited
from gasboard.functions.file_names import extract_name_from_path
from gasboard.operators.outcomes import REPORT_CONTENT, REQUEST_DETAILS
from gasboard.operators.replies import split_failures
from gasboard.operators.reports import count_non_null
from gasboard.sinks.run_files import file_path, write_report_files
from gasboard.sinks.store import Append, Replace, Store, get_partition_values
from gasboard.sources.folders import with_content

CSV_FOLDER = "csv"

# Grouping keys for files and their counts: run for loads, site and gas day for backfills.
PER_RUN = ["run_id"]
PER_SITE_DAY = ["site_id", "post_date"]


def build_error_rows(outcomes: DataFrame) -> DataFrame:
    """Return the rows of the ``errors`` table."""
    return split_failures(outcomes).failed.select(
        *REQUEST_DETAILS, "error_code", "failed_step"
    )


def stage_outcomes(
    outcomes: DataFrame, destination: Store, keys: list[str], again: bool = False
) -> Store:
    """Stage the outcomes and return the uncommitted store. ``outcomes`` must be read from files.

    Set ``again`` for retried requests: their outcomes are upserted over the recorded failures,
    preserving ``first_error`` in the manifest.
    """
    write_op = Append
    load_no = F.lit(destination.version + 1)
    manifest = outcomes.drop(*REPORT_CONTENT).withColumn("load_no", load_no)
    if again and destination.has("manifest"):
        write_op = Replace
        join_key = [*keys, "endpoint_id"]
        existing = destination.read("manifest")
        manifest = (
            manifest.join(existing.select(*join_key, "first_error"), join_key, "left")
            .withColumn("first_error", F.coalesce("first_error", "error_code"))
            .unionByName(existing.join(manifest, join_key, "anti"))
            .select(*existing.columns)
        )
    else:
        manifest = manifest.withColumn("first_error", F.col("error_code"))
    reports = outcomes.filter("error_code IS NULL")
    return destination.stage(
        Append("reports", reports, "post_date", ["site_name", "endpoint_id"]),
        write_op("errors", build_error_rows(manifest)),
        write_op("manifest", manifest),
        Append("column_counts", count_non_null(reports, keys)),
        concurrently=True,
    )


def get_file_grouping_keys(store: Store) -> list[str]:
    """Return the store's grouping keys: ``PER_RUN`` for loads, ``PER_SITE_DAY`` for a backfill."""
    return PER_RUN if "run_id" in store.read("column_counts").columns else PER_SITE_DAY


def save_new_files(destination: Store) -> None:
    """Write CSV files for the reports committed since ``files`` was last updated.

    A file that gains a report from a successful retry is overwritten at its existing path. If
    interrupted, the next call rewrites the same files.
    """
    files_version = destination.changed_in("files")
    keys = get_file_grouping_keys(destination)
    if files_version > destination.changed_in("reports"):
        return
    path = file_path(keys)
    if files_version:
        is_new = F.col("error_code").isNull() & (F.col("load_no") > files_version)
        added = destination.read("manifest").filter(is_new)
        saved = destination.read("files")
        pending = (
            added.select(*keys)
            .distinct()
            .join(saved.select(*keys, "relative_path"), keys, "left")
        )
        reports = destination.read(
            "reports", get_partition_values(added, "post_date")
        ).join(pending, keys)
        path = F.coalesce("relative_path", path)
    else:
        reports = destination.read("reports")
    folder = f"{destination.root}/{CSV_FOLDER}"
    written = write_report_files(
        reports.withColumn("relative_path", path), keys, folder
    )
    file_name = extract_name_from_path(F.col("relative_path")).alias("file_name")
    files = written.select(*keys, file_name, "relative_path", "path", "n_bytes")
    if files_version:
        files = files.unionByName(saved.join(added, keys, "anti"))
    destination.commit(Replace("files", files))


def read_saved_files(store: Store) -> DataFrame:
    """Return ``files`` with ``col_names`` and ``data_rows`` parsed from each file's contents."""
    files = with_content(store.read("files"), f"{store.root}/{CSV_FOLDER}")
    return expand(files, read_delimited(decode_utf8(F.col("content")), F.lit(",")))
