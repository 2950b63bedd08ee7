"""Main ingestion job: load runs from an archive or live sites and store the results.

See ``sinks.loaded_tables`` for the output tables and files.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gasboard.functions.cells import count_rows
from gasboard.operators.outcomes import DOWNLOAD_DETAILS, read_outcomes
from gasboard.operators.planning import REQUEST_KEY, valid_requests
from gasboard.operators.reports import explode_report_rows, explode_row_cells
from gasboard.operators.sessions import as_replies, run_sessions
from gasboard.sinks.loaded_tables import (
    PER_RUN,
    read_saved_files,
    save_new_files,
    stage_outcomes,
)
from gasboard.sinks.named_tables import append_reports
from gasboard.sinks.store import Store
from gasboard.sources.catalog import CATALOG_TABLES, Catalog
from gasboard.sources.protocols import (
    ALL_PROTOCOLS,
    CSV_INDEX,
    CSV_SESSION,
    CUSTOM,
    TSV_FORM,
    XLSX_POSTBACK,
    Protocol,
    ProtocolRegistry,
)
from gasboard.sources.tables import validate_schema, read_checked
from gasboard.sources.transports import Transport
from gasboard.workspace import materialize, run_concurrently, temporary_stages

ARCHIVE_FOLDER = "archive"


def load_outcomes(
    runs: DataFrame,
    catalog: Catalog,
    source: DataFrame | Transport,
    destination: Store,
    protocols: ProtocolRegistry = ALL_PROTOCOLS,
) -> DataFrame:
    """Return the request outcomes for ``runs`` from archived replies.

    If ``source`` is a transport, the replies are first fetched into the destination's archive.
    """
    if not isinstance(source, DataFrame):
        archive = Store(destination.spark, f"{destination.root}/{ARCHIVE_FOLDER}")
        requests = valid_requests(runs, catalog, protocols)
        source = as_replies(run_sessions(requests, source, archive, protocols))
    return read_outcomes(runs, catalog, source, protocols)


def filter_source_by_runs(
    source: DataFrame | Transport, runs: DataFrame
) -> DataFrame | Transport:
    """Filter archived replies to ``runs`` to avoid shuffling unneeded response bodies."""
    if isinstance(source, DataFrame):
        return source.join(runs.select("run_id"), "run_id", "semi")
    return source


@temporary_stages()
def stage_runs(
    runs: DataFrame,
    catalog: Catalog,
    source: DataFrame | Transport,
    destination: Store,
    *,
    protocols: ProtocolRegistry = ALL_PROTOCOLS,
) -> Store:
    """Stage the ``load_runs`` tables and return the staged store, not yet visible to readers."""
    validate_schema(runs, "scrape_runs")
    if destination.has("manifest"):
        runs = materialize(runs.join(destination.read("manifest"), "run_id", "anti"))
        if runs.isEmpty():
            return destination.stage()
        source = filter_source_by_runs(source, runs)
        if isinstance(source, DataFrame):
            # Computing outcomes scans the replies up to three times. Materialize them so the full
            # archive, which also holds every committed run's replies, is scanned only once.
            source = materialize(validate_schema(source, "replies"))

    outcomes = load_outcomes(runs, catalog, source, destination, protocols)
    return stage_outcomes(materialize(outcomes), destination, PER_RUN)


def load_runs(
    runs: DataFrame,
    catalog: Catalog,
    source: DataFrame | Transport,
    destination: Store,
    *,
    protocols: ProtocolRegistry = ALL_PROTOCOLS,
    save_files: bool = False,
) -> None:
    """Load runs and add their reports, errors and manifest entries to ``destination``.

    ``source`` is a table of archived replies, or a transport that fetches them. Only
    sites using the given ``protocols`` are loaded. Runs already in the manifest are not
    fetched or parsed again, so an interrupted job can be safely restarted.
    With ``save_files``, a CSV file is then written for every committed run that lacks one.
    """
    destination.publish(
        stage_runs(runs, catalog, source, destination, protocols=protocols)
    )
    if save_files:
        save_new_files(destination)


def export_reports(store: Store, table: str) -> None:
    """Append committed report rows to a named table, skipping requests already exported."""
    columns = [
        *REQUEST_KEY,
        "site_name",
        "post_date",
        "cycle_no",
        "col_names",
        "data_rows",
    ]
    reports = store.read("reports").select(*columns)
    if store.spark.catalog.tableExists(table):
        exported = store.spark.table(table).select(*REQUEST_KEY).distinct()
        reports = reports.join(exported, REQUEST_KEY, "anti")
    append_reports(reports, table)


def read_archive(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Catalog, DataFrame]:
    """Read the runs, catalog and replies from ``data_dir`` and validate their schemas."""
    tables = ["scrape_runs", *CATALOG_TABLES, "replies"]
    runs, *catalog, replies = run_concurrently(
        spark, partial(read_checked, spark, data_dir), tables
    )
    return runs, Catalog(*catalog), replies


def read_stored_cells(store: Store) -> DataFrame:
    """Return one row per stored cell, with ``col_pos`` as its position in the source document."""
    report_columns = [*REQUEST_KEY, "post_date", "cycle_no"]
    cells = explode_row_cells(
        explode_report_rows(
            store.read("reports"), *report_columns, "col_names", "col_positions"
        )
    )
    col_pos = F.get("col_positions", F.col("col_pos")).alias("col_pos")
    return cells.select(*report_columns, "row_idx", col_pos, "col_name", "cell")


def read_stored_reports(store: Store) -> DataFrame:
    """Return the stored reports in the ``parsed_reports`` schema for data quality checks."""
    ids = {"report_id": F.xxhash64(*REQUEST_KEY), "batch_id": F.col("run_id")}
    return validate_schema(store.read("reports").withColumns(ids), "parsed_reports")


def read_stored_manifest(store: Store) -> DataFrame:
    """Return every committed request with its outcome and counts."""
    metadata_columns = [
        "site_id",
        "started_at",
        *DOWNLOAD_DETAILS,
        "load_no",
        "first_error",
    ]
    return store.read("manifest").drop(*metadata_columns)


def summarize_stored_runs(store: Store) -> DataFrame:
    """Count requests, errors and report rows per committed run to reconcile the three tables."""
    request_counts = (
        store.read("manifest")
        .groupBy("run_id", "load_no")
        .agg(F.count("*").alias("n_requests"))
    )
    error_counts = (
        store.read("errors").groupBy("run_id").agg(F.count("*").alias("n_failed"))
    )
    n_rows = F.sum(count_rows("data_rows")).alias("n_rows")
    row_counts = store.read("reports").groupBy("run_id").agg(n_rows)
    return (
        request_counts.join(error_counts, "run_id", "left")
        .join(row_counts, "run_id", "left")
        .fillna(0)
    )


def _load_protocol_cells(
    spark: SparkSession, data_dir: str, destination: str | None, protocol: Protocol
) -> DataFrame:
    store = Store(spark, destination)
    load_runs(
        *read_archive(spark, data_dir),
        store,
        protocols=ProtocolRegistry(protocol),
        save_files=True,
    )
    return read_stored_cells(store)


def tsv_form_reports(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Load reports from sites that return TSV in response to a single form POST."""
    return _load_protocol_cells(spark, data_dir, destination, TSV_FORM).drop("cycle_no")


def csv_session_reports(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Load reports from sites that return CSV after three successful calls in one session."""
    return _load_protocol_cells(spark, data_dir, destination, CSV_SESSION)


def csv_index_reports(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Load reports from sites that list postings on an index page, dropping unnamed columns."""
    return _load_protocol_cells(spark, data_dir, destination, CSV_INDEX)


def xlsx_postback_reports(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Load and flatten the delivery and receipt workbooks served through a postback form."""
    return _load_protocol_cells(spark, data_dir, destination, XLSX_POSTBACK)


def custom_source_reports(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Load reports from sites configured with only a URL, a delimiter and lines to skip."""
    return _load_protocol_cells(spark, data_dir, destination, CUSTOM).drop("cycle_no")


def load_all_sources(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Load the runs of all sites from the archive and return each request's outcome."""
    store = Store(spark, destination)
    load_runs(*read_archive(spark, data_dir), store)
    return read_stored_manifest(store)


def save_run_files(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Save one CSV file per run, then read the files back and return their non-empty cells."""
    store = Store(spark, destination)
    load_runs(*read_archive(spark, data_dir), store, save_files=True)
    parsed = read_saved_files(store)
    cells = explode_row_cells(
        explode_report_rows(parsed, "run_id", "file_name", "col_names")
    ).filter("cell != ''")
    line_no = F.col("row_idx").cast("long").alias("line_no")
    return cells.select("run_id", "file_name", line_no, "col_pos", "col_name", "cell")
