"""Latest-state, point-in-time and change-tracking queries over the capacity history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gasboard.functions.cells import blank_to_null, normalize_label
from gasboard.operators.grouping import join_summary, latest_per_key
from gasboard.operators.ordering import with_prefix_max, with_previous
from gasboard.operators.readings import (
    FETCH_ORDER,
    MEASURES,
    POINT_KEY,
    POINT_SLOT_KEY,
    SLOT_KEY,
    current_readings,
    daily_readings,
    point_day_window,
    point_readings,
    read_history,
    with_default_cycle,
)
from gasboard.sinks.store import Replace, Store
from gasboard.sources.tables import read_table

CYCLE_NAMES = {
    1: "timely",
    2: "evening",
    3: "intraday_1",
    4: "intraday_2",
    5: "intraday_3",
}


def newest_figures(history: DataFrame) -> DataFrame:
    """Return the latest reading for each point, gas day and cycle."""
    readings = point_readings(history)
    n_versions = F.size(F.collect_set("reading_id")).cast("long")
    latest = latest_per_key(
        readings, POINT_SLOT_KEY, FETCH_ORDER, MEASURES, n_versions=n_versions
    )
    return latest.select(
        *POINT_SLOT_KEY, "reading_id", "fetched_at", *MEASURES, "n_versions"
    )


def current_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest readings in the stored history."""
    return newest_figures(read_history(spark, data_dir))


def build_attribute_versions(history: DataFrame) -> DataFrame:
    """Build SCD Type 2 versions of each point's name, zone and design capacity.

    Missing attributes are forward-filled. ``valid_to`` is exclusive.
    """
    attributes = ["loc_name", "loc_zone", "design_cap"]
    day_window = point_day_window()
    current = F.struct(*attributes)
    return (
        daily_readings(history, *attributes)
        .withColumn("loc_name", blank_to_null(normalize_label("loc_name")))
        .withColumns(
            {
                name: F.last(name, ignorenulls=True).over(day_window)
                for name in attributes
            }
        )
        .withColumn("unchanged", current.eqNullSafe(F.lag(current).over(day_window)))
        .filter("NOT unchanged")
        .select(
            *POINT_KEY,
            F.row_number().over(day_window).alias("version_no"),
            F.col("post_date").alias("valid_from"),
            F.lead("post_date").over(day_window).alias("valid_to"),
            *attributes,
        )
    )


def point_versions(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Overwrite the table of point attribute versions and return it."""
    store = Store(spark, destination)
    store.commit(
        Replace(
            "point_versions", build_attribute_versions(read_history(spark, data_dir))
        )
    )
    return store.read("point_versions")


def find_revised_readings(history: DataFrame) -> DataFrame:
    """List readings whose measures changed between consecutive fetches of a report."""
    readings = point_readings(history)
    # Most slots are fetched once; filter them out early to avoid shuffling their readings.
    refetched_slots = (
        readings.groupBy(*SLOT_KEY)
        .agg((F.min("fetched_at") < F.max("fetched_at")).alias("refetched"))
        .filter("refetched")
    )
    fetches = latest_per_key(
        join_summary(readings, refetched_slots, SLOT_KEY, "semi"),
        [*POINT_SLOT_KEY, "fetched_at"],
        ["reading_id"],
        MEASURES,
    )
    measures = F.struct(*MEASURES).alias("figures")
    return (
        with_previous(
            fetches,
            POINT_SLOT_KEY,
            ["fetched_at"],
            "old",
            F.struct("fetched_at", measures),
        )
        .filter(F.col("old.figures") != measures)
        .select(
            *POINT_SLOT_KEY,
            "fetched_at",
            F.col("old.fetched_at").alias("old_fetched_at"),
            *MEASURES,
            *(F.col(f"old.figures.{name}").alias(f"old_{name}") for name in MEASURES),
        )
    )


def capacity_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List readings in the stored history that were revised by a refetch."""
    return find_revised_readings(read_history(spark, data_dir))


def get_latest_reports_as_of(history: DataFrame, lookups: DataFrame) -> DataFrame:
    """As-of join each ``(run_id, endpoint_id, as_of)`` to the latest report loaded by then.

    Loads and lookups are unioned into one timeline per endpoint, where a running maximum
    forward-fills the latest report. This avoids a range join of lookups to earlier loads.
    """
    report_key = [*SLOT_KEY, "fetched_at"]
    # One row per load timestamp: a report can be loaded in parts, though it rarely is.
    load_window = Window.partitionBy(*report_key).orderBy("loaded_at")
    state = F.struct(
        F.col("post_date").alias("known_date"),
        F.col("cycle_no").alias("known_cycle"),
        F.col("fetched_at").alias("known_fetched_at"),
        F.sum("n_loaded").over(load_window).alias("n_readings"),
        F.sum("available").over(load_window).alias("available_total"),
    )
    loads = (
        with_default_cycle(history)
        .select(*report_key, "loaded_at", "reading_id", "available_cap")
        .distinct()
        .groupBy(*report_key, "loaded_at")
        .agg(F.count("*").alias("n_loaded"), F.sum("available_cap").alias("available"))
        .select("endpoint_id", F.col("loaded_at").alias("as_of"), state.alias("state"))
        .groupBy("endpoint_id", "as_of")
        .agg(F.max("state").alias("state"))
    )
    # Loads have a null run_id, which sorts first, so lookups see loads with the same timestamp.
    timeline = loads.unionByName(lookups, allowMissingColumns=True)
    return (
        with_prefix_max(
            timeline, ["endpoint_id"], ["as_of", "run_id"], "known", F.col("state")
        )
        .filter("run_id IS NOT NULL")
        .select("run_id", "endpoint_id", "known.*")
        .fillna({"n_readings": 0})
    )


def get_latest_reports_at_run_start(
    history: DataFrame, runs: DataFrame, endpoints: DataFrame
) -> DataFrame:
    """Return each endpoint's latest report as of each run's start time."""
    lookups = runs.join(endpoints, "site_id").select(
        "run_id", "endpoint_id", F.col("started_at").alias("as_of")
    )
    return get_latest_reports_as_of(history, lookups)


def capacity_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reports as of the start of each stored run."""
    runs = read_table(spark, data_dir, "scrape_runs")
    endpoints = read_table(spark, data_dir, "endpoints")
    return get_latest_reports_at_run_start(
        read_history(spark, data_dir), runs, endpoints
    )


def quantities_by_cycle(history: DataFrame) -> DataFrame:
    """Pivot scheduled quantities by cycle for each point and gas day, and summarize the changes."""
    history = history.filter(F.col("cycle_no").isin(*CYCLE_NAMES))
    cycle_aggs = (
        F.max(F.when(F.col("cycle_no") == cycle_no, F.col("scheduled_qty"))).alias(name)
        for cycle_no, name in CYCLE_NAMES.items()
    )
    pivoted = (
        current_readings(history, "scheduled_qty")
        .groupBy(*POINT_KEY, "post_date")
        .agg(*cycle_aggs)
    )

    cycle_cols = list(CYCLE_NAMES.values())
    change_flags = (
        F.when(F.col(name) != F.coalesce(*reversed(cycle_cols[:index])), 1).otherwise(0)
        for index, name in enumerate(cycle_cols[1:], start=1)
    )
    return pivoted.withColumns(
        {
            "net_change": F.coalesce(*reversed(cycle_cols)) - F.coalesce(*cycle_cols),
            "n_changes": sum(change_flags),
        }
    )


def cycle_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare scheduled quantities across nomination cycles in the stored history."""
    return quantities_by_cycle(read_history(spark, data_dir))
