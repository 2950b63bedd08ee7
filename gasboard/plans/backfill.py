"""Backfill a range of past gas days and queue failed requests for retry."""

from __future__ import annotations

import uuid
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gasboard.functions.cells import count_rows
from gasboard.operators.grouping import latest_per_key
from gasboard.operators.outcomes import read_outcomes
from gasboard.operators.planning import (
    BACKFILL_DAYS,
    BACKFILL_END,
    DEFAULT_CYCLE,
    REQUEST_KEY,
    build_runs,
    plan_daily_runs,
    date_range,
    plan_requests,
)
from gasboard.operators.readings import read_history
from gasboard.operators.reports import non_null_indicators
from gasboard.plans.loading import filter_source_by_runs, load_outcomes, read_archive
from gasboard.sinks import loaded_tables
from gasboard.sinks.store import Replace, Store, get_partition_values
from gasboard.sources.catalog import Catalog
from gasboard.sources.protocols import ALL_PROTOCOLS, ProtocolRegistry
from gasboard.sources.tables import SCHEMAS, validate_schema, read_table
from gasboard.sources.transports import Transport
from gasboard.workspace import materialize, temporary_stages

_DAY_KEY = ["endpoint_id", "post_date"]
_SITE_COLUMNS = ["site_id", "site_name", "web_url"]


def _is_default_cycle() -> Column:
    return F.col("cycle_no").isNull() | (F.col("cycle_no") == DEFAULT_CYCLE)


def _select_daily_outcomes(outcomes: DataFrame, expected_days: DataFrame) -> DataFrame:
    """Select the latest success per expected endpoint and day, or else the latest failure."""
    flagged = outcomes.withColumn("succeeded", F.col("error_code").isNull())
    selected = materialize(
        latest_per_key(flagged, _DAY_KEY, ["succeeded", "started_at", "run_id"])
    )
    zero = F.lit(0).cast("long")
    missing_days = expected_days.join(selected, _DAY_KEY, "anti").withColumns(
        {"error_code": F.lit("no_response"), "n_rows": zero, "n_values": zero}
    )
    return outcomes.join(selected, REQUEST_KEY, "semi").unionByName(
        missing_days, allowMissingColumns=True
    )


@temporary_stages()
def backfill(
    runs: DataFrame,
    catalog: Catalog,
    source: DataFrame | Transport,
    destination: Store,
    last_day: date,
    days_back: int = BACKFILL_DAYS,
    *,
    days_per_commit: int = 31,
    protocols: ProtocolRegistry = ALL_PROTOCOLS,
    save_files: bool = False,
    retry_failed: bool = False,
) -> DataFrame:
    """Store one default-cycle report per endpoint for ``last_day`` and the days before it.

    ``runs`` holds the candidate runs, from the archive or from ``plan_daily_runs`` for a transport.
    Writes the same tables as a load, with one request per endpoint and day, plus one CSV file
    per site and day if ``save_files`` is set. Returns each day's outcome.

    Days are committed in batches, oldest first, and a restart resumes with the pending days.
    With ``retry_failed``, days that ended in an error are also treated as pending.
    """
    dates = date_range(last_day, days_back)
    batch_expr = F.floor(
        (F.datediff("post_date", F.lit(last_day)) + days_back) / days_per_commit
    )
    pending_days = protocols.select(catalog.site_endpoints()).select(
        *_SITE_COLUMNS, "endpoint_id", F.explode(dates).alias("post_date")
    )
    if destination.has("manifest"):
        completed_days = destination.read("manifest")
        if retry_failed:
            completed_days = completed_days.filter("error_code IS NULL")
        pending_days = pending_days.join(completed_days, _DAY_KEY, "anti")
    pending_days = materialize(pending_days)
    candidates = materialize(
        plan_requests(runs, catalog, protocols)
        .filter(_is_default_cycle())
        .join(pending_days, _DAY_KEY, "semi")
        .select(*SCHEMAS["scrape_runs"], "endpoint_id")
    )
    pending_batches = sorted(
        get_partition_values(pending_days.withColumn("group", batch_expr), "group")
    )
    if not pending_batches and not destination.has("manifest"):
        # There are no endpoints, but readers still expect the tables to exist.
        pending_batches = [0]

    # Read an archive once for all batches; fetch from live sites one batch at a time.
    archived = None
    if pending_batches and isinstance(source, DataFrame):
        archived = read_outcomes(
            candidates, catalog, filter_source_by_runs(source, candidates), protocols
        )
        archived = materialize(
            archived.withColumn("group", batch_expr), partition_by="group"
        )
    for batch_no in pending_batches:
        if archived is None:
            batch_runs = candidates.filter(batch_expr == batch_no)
            outcomes = materialize(
                load_outcomes(batch_runs, catalog, source, destination, protocols)
            )
        else:
            outcomes = archived.filter(F.col("group") == batch_no).drop("group")
        daily_outcomes = _select_daily_outcomes(
            outcomes, pending_days.filter(batch_expr == batch_no)
        )
        file_keys = loaded_tables.PER_SITE_DAY
        destination.publish(
            loaded_tables.stage_outcomes(
                daily_outcomes, destination, file_keys, retry_failed
            )
        )
    if save_files:
        loaded_tables.save_new_files(destination)
    manifest = destination.read("manifest").filter(
        F.array_contains(dates, F.col("post_date"))
    )
    return manifest.select(*_DAY_KEY, "run_id", "error_code", "n_rows")


def backfill_reports(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    last_day: date = BACKFILL_END,
    days_back: int = BACKFILL_DAYS,
) -> DataFrame:
    """Backfill every endpoint from the archive and return each day's outcome."""
    return backfill(
        *read_archive(spark, data_dir), Store(spark, destination), last_day, days_back
    )


def backfill_files(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    last_day: date = BACKFILL_END,
    days_back: int = BACKFILL_DAYS,
) -> DataFrame:
    """Backfill to one CSV file per site and gas day, and return non-null counts per column."""
    store = Store(spark, destination)
    backfill(
        *read_archive(spark, data_dir), store, last_day, days_back, save_files=True
    )
    file_keys = loaded_tables.PER_SITE_DAY
    n_rows = count_rows("data_rows").alias("n_rows")
    return (
        non_null_indicators(
            loaded_tables.read_saved_files(store), *file_keys, "file_name", n_rows
        )
        .groupBy(*file_keys, "col_pos", "file_name", "col_name", "n_rows")
        .agg(F.sum("filled").alias("non_null"))
    )


def backfill_dates(
    spark: SparkSession,
    data_dir: str,
    last_day: date = BACKFILL_END,
    days_back: int = BACKFILL_DAYS,
) -> DataFrame:
    """Return the planned runs for a backfill from live sites, one per site and gas day."""
    runs = plan_daily_runs(
        read_table(spark, data_dir, "sites"),
        last_day,
        days_back,
        job_id=f"backfill-{last_day}",
        started_at=datetime.combine(last_day, time(), UTC),
    )
    return validate_schema(runs, "scrape_runs")


def find_missing_date_ranges(
    endpoints: DataFrame,
    history: DataFrame,
    last_day: date,
    days_back: int = BACKFILL_DAYS,
) -> DataFrame:
    """Return each endpoint's date ranges in the backfill period with no default-cycle reading."""
    first_day = last_day - timedelta(days_back)
    covered_days = (
        history.filter(
            F.col("post_date").between(first_day, last_day) & _is_default_cycle()
        )
        .select(*_DAY_KEY)
        .distinct()
        .groupBy("endpoint_id")
        .agg(F.sort_array(F.collect_list("post_date")).alias("days"))
    )
    days = F.coalesce("days", F.array())
    gaps = F.zip_with(
        F.array_prepend(days, first_day - timedelta(1)),
        F.array_append(days, last_day + timedelta(1)),
        lambda prev_day, next_day: F.struct(
            F.date_add(prev_day, 1).alias("gap_start"),
            F.date_sub(next_day, 1).alias("gap_end"),
        ),
    )
    return (
        endpoints.join(covered_days, "endpoint_id", "left")
        .select("endpoint_id", F.inline(gaps))
        .withColumn("n_days", F.datediff("gap_end", "gap_start") + 1)
        .filter("n_days > 0")
    )


def backfill_gaps(
    spark: SparkSession,
    data_dir: str,
    last_day: date = BACKFILL_END,
    days_back: int = BACKFILL_DAYS,
) -> DataFrame:
    """Return the ranges of gas days that still need backfilling for each endpoint."""
    endpoints = read_table(spark, data_dir, "endpoints")
    return find_missing_date_ranges(
        endpoints, read_history(spark, data_dir), last_day, days_back
    )


def find_failed_slots(manifest: DataFrame) -> DataFrame:
    """Return each endpoint, gas day and cycle (0 for none) whose requests all failed.

    Requests for a nonexistent cycle are excluded because they are not retryable.
    """
    attempts = manifest.filter(~F.col("error_code").eqNullSafe("bad_cycle")).fillna(
        {"cycle_no": 0}
    )
    slots = latest_per_key(
        attempts,
        [*_DAY_KEY, "cycle_no"],
        ["started_at", "run_id"],
        ["site_id", "error_code"],
        n_tries=F.count("*"),
        n_failed=F.count("error_code"),
        first_tried_at=F.min("started_at"),
    )
    return slots.filter("n_failed = n_tries").select(
        "site_id",
        *_DAY_KEY,
        "cycle_no",
        "n_tries",
        "first_tried_at",
        F.col("run_id").alias("last_run_id"),
        F.col("error_code").alias("last_error"),
    )


def queue_retries(manifest: DataFrame, destination: Store) -> DataFrame:
    """Write and return the ``retry_runs`` table, which can be passed to ``load_runs``."""
    failed_slots = find_failed_slots(manifest).withColumn(
        "cycle_no", F.nullifzero("cycle_no")
    )
    runs = build_runs(
        failed_slots, job_id=str(uuid.uuid4()), started_at=datetime.now(UTC)
    )
    destination.commit(Replace("retry_runs", runs))
    return destination.read("retry_runs")


def retry_queue(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Queue retries for reports whose archived requests all failed."""
    outcomes = read_outcomes(*read_archive(spark, data_dir))
    queue = queue_retries(outcomes, Store(spark, destination))
    return queue.fillna({"cycle_no": 0}).drop(
        "site_id", "run_id", "job_id", "started_at"
    )
