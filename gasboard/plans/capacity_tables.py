"""Jobs that build and maintain typed capacity tables, partitioned by gas day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gasboard.operators.grouping import join_summary, latest_per_key
from gasboard.operators.harmonizing import (
    FIELDS,
    QUANTITIES,
    filter_accepted,
    harmonize,
    label_usage,
    filter_quarantined,
)
from gasboard.operators.outcomes import read_outcomes
from gasboard.operators.readings import (
    MEASURES,
    POINT_SLOT_KEY,
    SLOT_KEY,
    current_readings,
    read_history,
    with_default_cycle,
)
from gasboard.plans.loading import read_archive
from gasboard.sinks.loaded_tables import build_error_rows
from gasboard.sinks.store import Append, Replace, Store, get_partition_values
from gasboard.sources.catalog import Catalog
from gasboard.sources.tables import validate_schema, read_table
from gasboard.workspace import get_target_parallelism, materialize, temporary_stages

CAPACITY = "capacity"
_REPORT_DETAILS = ["report_id", *SLOT_KEY, "fetched_at"]
_MERGE_COLUMNS = ["fetched_at", *MEASURES]


@temporary_stages()
def publish_harmonized(
    reports: DataFrame, aliases: DataFrame, destination: Store
) -> None:
    """Harmonize parsed reports and write ``typed_rows``, ``quarantine`` and ``unknown_labels``."""
    rows = materialize(harmonize(reports, aliases, *_REPORT_DETAILS))
    unknown_labels = (
        label_usage(reports, aliases).filter("field_name IS NULL").drop("field_name")
    )
    destination.commit(
        Replace("typed_rows", filter_accepted(rows)),
        Replace("quarantine", filter_quarantined(rows)),
        Replace("unknown_labels", unknown_labels),
    )


def harmonize_reports(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Map all parsed reports to the common schema and return accepted and quarantined rows."""
    store = Store(spark, destination)
    reports = read_table(spark, data_dir, "parsed_reports")
    publish_harmonized(reports, read_table(spark, data_dir, "label_aliases"), store)
    rows = store.read("typed_rows").unionByName(
        store.read("quarantine"), allowMissingColumns=True
    )
    return rows.select("report_id", "row_idx", *FIELDS, "problem")


def _with_version_columns(rows: DataFrame, destination: Store) -> DataFrame:
    version = F.lit(destination.version + 1)
    return rows.withColumns({"inserted_in": version, "changed_in": version})


def seed_capacity(history: DataFrame, destination: Store) -> None:
    """Initialize the ``capacity`` table from ``history`` for later ``merge_reports`` upserts."""
    rows = current_readings(history, *MEASURES).select(*POINT_SLOT_KEY, *_MERGE_COLUMNS)
    destination.commit(
        Replace(CAPACITY, _with_version_columns(rows, destination), "post_date")
    )


@temporary_stages()
def merge_reports(reports: DataFrame, aliases: DataFrame, destination: Store) -> None:
    """Upsert parsed reports into ``capacity`` and append invalid rows to ``quarantine``.

    A row is replaced only by one that was fetched strictly later, so the merge is
    idempotent. Only the affected gas day partitions are rewritten. ``inserted_in`` and
    ``changed_in`` record the commit versions that inserted and last changed each row.
    """
    rows = materialize(harmonize(reports, aliases, *_REPORT_DETAILS))
    days = get_partition_values(filter_accepted(rows), "post_date")
    incoming = _with_version_columns(
        with_default_cycle(filter_accepted(rows)), destination
    )
    if destination.has(CAPACITY):
        incoming = incoming.unionByName(
            destination.read(CAPACITY, days), allowMissingColumns=True
        )
    merged = latest_per_key(
        # Break ties on fetch time in favor of the existing row.
        incoming.withColumn("is_stored", F.col("report_id").isNull()),
        POINT_SLOT_KEY,
        ["fetched_at", "is_stored", "report_id", "row_idx"],
        [*MEASURES, "changed_in"],
        inserted_in=F.min("inserted_in"),
    ).select(*POINT_SLOT_KEY, *_MERGE_COLUMNS, "inserted_in", "changed_in")

    quarantined = filter_quarantined(rows)
    if destination.has("quarantine"):
        quarantined = quarantined.join(
            destination.read("quarantine"), ["report_id", "row_idx"], "anti"
        )
    destination.commit(
        Replace(CAPACITY, merged, "post_date", partitions=days),
        Append("quarantine", quarantined),
        concurrently=True,
    )


def read_last_merge(store: Store) -> DataFrame:
    """Read ``capacity`` with a ``merge_action`` column giving the last merge's effect per row."""
    action = (
        F.when(F.col("inserted_in") == store.version, "inserted")
        .when(F.col("changed_in") == store.version, "updated")
        .otherwise("kept")
    )
    return store.read(CAPACITY).select(
        *POINT_SLOT_KEY, *_MERGE_COLUMNS, action.alias("merge_action")
    )


def merge_capacity_history(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Merge the parsed reports into the current state of the history, and return the table."""
    store = Store(spark, destination)
    if not store.has(CAPACITY):
        seed_capacity(read_history(spark, data_dir), store)
    reports = read_table(spark, data_dir, "parsed_reports")
    merge_reports(reports, read_table(spark, data_dir, "label_aliases"), store)
    return read_last_merge(store)


def _keep_latest_reports(rows: DataFrame) -> DataFrame:
    """Return each slot's latest fetch, deduplicated and partitioned by gas day in one shuffle.

    A slot is normally processed by one task. To limit skew, the latest fetch is precomputed for
    the N largest slots, where N is the task count, so they can be split by ``reading_id``.
    No other slot can hold more than 1/N of the rows.
    """
    report_key = [*SLOT_KEY, "fetched_at"]
    value_columns = rows.drop(*report_key).columns
    rows = rows.dropna(subset=report_key)
    largest_slots = (
        rows.groupBy(*SLOT_KEY)
        .agg(F.max("fetched_at").alias("last_fetch"), F.count("*").alias("n_rows"))
        .orderBy(F.desc("n_rows"), *SLOT_KEY)
        .limit(get_target_parallelism(rows.sparkSession))
        .drop("n_rows")
    )
    partition_keys = ["post_date", "endpoint_id", "cycle_no", "piece"]
    latest_first = Window.partitionBy(*partition_keys).orderBy(
        F.desc("fetched_at"), *value_columns
    )
    running_window = latest_first.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_latest = F.col("fetched_at") == F.max("fetched_at").over(running_window)
    is_first_occurrence = F.row_number().over(latest_first) == F.rank().over(
        latest_first
    )
    return (
        join_summary(rows, largest_slots, SLOT_KEY, "left")
        .filter("last_fetch IS NULL OR fetched_at = last_fetch")
        .withColumn(
            "piece", F.when(F.col("last_fetch").isNotNull(), F.col("reading_id"))
        )
        .repartitionByRange(*partition_keys)
        .withColumn("survives", is_latest & is_first_occurrence)
        .filter("survives")
        .select(*report_key, *value_columns)
    )


def replace_reports(batch: DataFrame, destination: Store) -> None:
    """Load a batch into ``readings``, keeping only the latest report for each slot, in full.

    Meters missing from a refetch are deleted, and late-arriving older reports are ignored.
    Only the batch's gas day partitions are rewritten, and the operation is idempotent.
    """
    batch = with_default_cycle(validate_schema(batch, "capacity_history"))
    days = (
        get_partition_values(batch, "post_date") if destination.has("readings") else []
    )
    latest_rows = _keep_latest_reports(destination.with_stored(batch, "readings", days))
    destination.commit(
        Replace("readings", latest_rows, "post_date", partitions=days, arranged=True)
    )


@temporary_stages()
def rebuild_capacity(
    runs: DataFrame,
    catalog: Catalog,
    replies: DataFrame,
    aliases: DataFrame,
    destination: Store,
) -> None:
    """Rebuild the ``capacity``, ``errors`` and ``quarantine`` tables from raw replies.

    Keeps the latest run's valid row for each point, gas day and cycle. The commit is atomic:
    readers see the old tables until all three new ones are complete.
    """
    outcomes = materialize(read_outcomes(runs, catalog, replies))
    reports = outcomes.filter("error_code IS NULL")
    rows = materialize(harmonize(reports, aliases, "run_id", *SLOT_KEY, "started_at"))
    value_columns = ["loc_name", *QUANTITIES]
    latest_rows = latest_per_key(
        with_default_cycle(filter_accepted(rows)),
        POINT_SLOT_KEY,
        ["started_at", "run_id", "row_idx"],
        value_columns,
    )
    destination.commit(
        Replace(
            CAPACITY,
            latest_rows.select(*POINT_SLOT_KEY, "run_id", *value_columns),
            "post_date",
        ),
        Replace("errors", build_error_rows(outcomes)),
        Replace("quarantine", filter_quarantined(rows)),
        concurrently=True,
    )


def refresh_capacity_table(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Rebuild one typed capacity table for all sites from the archive, and return it."""
    store = Store(spark, destination)
    aliases = read_table(spark, data_dir, "label_aliases")
    rebuild_capacity(*read_archive(spark, data_dir), aliases, store)
    return store.read(CAPACITY)
