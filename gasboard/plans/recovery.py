"""Repair a destination by retrying only its failed requests."""

from __future__ import annotations

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gasboard.functions.cells import count_rows
from gasboard.operators.planning import REQUEST_KEY, build_runs
from gasboard.plans.loading import filter_source_by_runs, load_outcomes
from gasboard.sinks.loaded_tables import (
    save_new_files,
    get_file_grouping_keys,
    stage_outcomes,
)
from gasboard.sinks.store import Store
from gasboard.sources.catalog import Catalog
from gasboard.sources.protocols import ALL_PROTOCOLS, ProtocolRegistry
from gasboard.sources.transports import Transport
from gasboard.workspace import materialize, temporary_stages


@temporary_stages()
def recover_failed(
    destination: Store,
    catalog: Catalog,
    source: DataFrame | Transport,
    *,
    protocols: ProtocolRegistry = ALL_PROTOCOLS,
    save_files: bool = False,
) -> None:
    """Retry the failed requests of a load or backfill against an archive or live sites.

    Recovered reports are added to ``reports``, and ``errors`` and ``manifest`` are updated.
    Successful requests and requests for a nonexistent cycle are skipped.
    """
    failed = destination.read("errors").filter("error_code != 'bad_cycle'")
    # A backfill also records errors for days that never had a run.
    job_metadata = {"job_id": str(uuid.uuid4()), "started_at": datetime.now(UTC)}
    new_runs = build_runs(failed.filter("run_id IS NULL"), **job_metadata)
    runs = failed.filter("run_id IS NOT NULL").unionByName(new_runs)
    if not runs.isEmpty():
        outcomes = load_outcomes(
            runs, catalog, filter_source_by_runs(source, runs), destination, protocols
        )
        file_keys = get_file_grouping_keys(destination)
        destination.publish(
            stage_outcomes(materialize(outcomes), destination, file_keys, again=True)
        )
    if save_files:
        save_new_files(destination)


def recovery_log(store: Store) -> DataFrame:
    """Return each request with its first and current error and the load in which it succeeded."""
    row_counts = (
        store.read("reports")
        .groupBy(*REQUEST_KEY)
        .agg(F.sum(count_rows("data_rows")).alias("n"))
    )
    return (
        store.read("manifest")
        .join(row_counts, REQUEST_KEY, "left")
        .select(
            *REQUEST_KEY,
            "post_date",
            "cycle_no",
            "first_error",
            "error_code",
            F.when(F.col("error_code").isNull(), F.col("load_no")).alias("loaded_in"),
            F.zeroifnull("n").alias("n_rows"),
        )
    )
