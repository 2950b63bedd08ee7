"""Append loaded reports to the readings history used by analytics, models and streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gasboard.operators.harmonizing import (
    filter_accepted,
    harmonize,
    filter_quarantined,
)
from gasboard.operators.ordering import with_prefix_sum
from gasboard.operators.planning import REQUEST_KEY
from gasboard.plans.loading import load_runs, read_archive
from gasboard.sinks.store import Append, Store
from gasboard.sources.tables import validate_schema, read_table
from gasboard.workspace import materialize, temporary_stages

HISTORY = "capacity_history"
_FED_REPORTS_TABLE = "fed_reports"


def _reserve_ids(store: Store) -> DataFrame:
    """Reserve a range of reading IDs, starting at ``first_id``, for each unprocessed report."""
    row_counts = (
        store.read("reports").filter("n_rows > 0").select(*REQUEST_KEY, "n_rows")
    )
    n_reserved = 0
    if store.has(_FED_REPORTS_TABLE):
        row_counts = row_counts.join(
            store.read(_FED_REPORTS_TABLE), REQUEST_KEY, "anti"
        )
        n_reserved = store.read(_FED_REPORTS_TABLE).agg(F.sum("n_rows")).first()[0] or 0
    row_counts = row_counts.withColumn("feed_no", F.lit(store.version + 1))
    offsets = with_prefix_sum(
        row_counts, ["feed_no"], REQUEST_KEY, "first_id", F.col("n_rows")
    )
    return offsets.withColumn("first_id", F.col("first_id") + n_reserved + 1)


@temporary_stages()
def feed_history(store: Store, aliases: DataFrame) -> None:
    """Incrementally append newly loaded reports to the store's ``capacity_history``.

    Each report is processed once, and every refetch is kept. Rows get consecutive IDs, so
    rows routed to ``history_quarantine`` leave gaps in the sequence.
    """
    staged = store.stage(Append(_FED_REPORTS_TABLE, _reserve_ids(store)))
    reports = store.read("reports").join(
        staged.read_added(_FED_REPORTS_TABLE), REQUEST_KEY
    )
    metadata_columns = [*REQUEST_KEY, "post_date", "cycle_no", "fetched_at", "first_id"]
    rows = materialize(harmonize(reports, aliases, *metadata_columns)).withColumns(
        {
            "reading_id": F.col("first_id") + F.col("row_idx"),
            "loaded_at": F.current_timestamp(),
        }
    )
    store.publish(
        staged.stage(
            Append(
                HISTORY, validate_schema(filter_accepted(rows), HISTORY), "post_date"
            ),
            Append("history_quarantine", filter_quarantined(rows).drop("first_id")),
            concurrently=True,
        )
    )


def archive_readings(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Load the archive, append its reports to the readings history, and return the history.

    The result can be passed as ``history`` to the analytics, checks and models.
    """
    store = Store(spark, destination)
    load_runs(*read_archive(spark, data_dir), store)
    feed_history(store, read_table(spark, data_dir, "label_aliases"))
    return store.read(HISTORY).drop("loaded_at")
