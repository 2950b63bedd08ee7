"""Migrate legacy CSV output to typed capacity rows.

Legacy files concatenate several endpoints' reports without an endpoint ID, and their meter codes
may have been coerced to numbers. Both are recovered by matching against the points in the history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gasboard.operators.grouping import join_summary
from gasboard.operators.harmonizing import (
    FIELDS,
    filter_accepted,
    harmonize,
    filter_quarantined,
)
from gasboard.operators.readings import POINT_KEY, read_history
from gasboard.operators.replies import split_failures
from gasboard.operators.saved_files import parse_saved_files
from gasboard.sinks.store import Replace, Store
from gasboard.sources.catalog import Catalog
from gasboard.sources.tables import read_table
from gasboard.workspace import materialize, temporary_stages

_JOIN_KEYS = ["site_name", "flow_ind", "bare_code"]


def _normalize_loc_code() -> Column:
    """Strip leading zeros and a trailing ``.0`` from ``loc`` so text and numeric codes match."""
    return F.regexp_replace(F.regexp_replace("loc", r"\.0\z", ""), r"\A0+", "")


@temporary_stages()
def migrate_files(
    files: DataFrame,
    aliases: DataFrame,
    catalog: Catalog,
    history: DataFrame,
    destination: Store,
) -> None:
    """Parse ``(file_name, csv_text)`` into ``typed_rows``, partitioned by gas day.

    A row matching exactly one point of its site takes that point's endpoint and code. Other rows
    go to ``quarantine`` as ``unknown_point`` or ``ambiguous``, unless ``problem`` is already set.
    ``unreadable_files`` lists unrecognized and corrupt files.
    """
    readable, unreadable = split_failures(
        materialize(parse_saved_files(files).drop("csv_text"))
    )
    point_lookup = (
        catalog.with_site(history.select(*POINT_KEY).distinct())
        .withColumn("bare_code", _normalize_loc_code())
        .groupBy(*_JOIN_KEYS)
        .agg(
            F.count("*").alias("n_matches"), F.min(F.struct(*POINT_KEY)).alias("point")
        )
    )
    rows = harmonize(
        readable, aliases, "file_name", "site_name", "post_date", stacked=True
    )
    n_matches = F.zeroifnull("n_matches")
    point = F.when(n_matches == 1, F.col("point"))
    match_error = F.when(n_matches == 0, "unknown_point").when(
        n_matches > 1, "ambiguous"
    )
    resolved_columns = {
        "endpoint_id": point["endpoint_id"],
        "loc": F.coalesce(point["loc"], "loc"),
        "n_matches": n_matches,
        "problem": F.coalesce("problem", match_error),
    }
    joined = join_summary(
        rows.withColumn("bare_code", _normalize_loc_code()),
        point_lookup,
        _JOIN_KEYS,
        "left",
    )
    rows = materialize(joined.withColumns(resolved_columns).drop("bare_code", "point"))
    destination.commit(
        Replace("typed_rows", filter_accepted(rows), "post_date", ["endpoint_id"]),
        Replace("quarantine", filter_quarantined(rows)),
        Replace("unreadable_files", unreadable.select("file_name", "error_code")),
        concurrently=True,
    )


def migrate_saved_files(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Migrate the saved files and return the accepted and quarantined rows."""
    store = Store(spark, destination)
    files, aliases = (
        read_table(spark, data_dir, name) for name in ("saved_files", "label_aliases")
    )
    catalog = Catalog.read(spark, data_dir)
    history = read_history(spark, data_dir)
    migrate_files(files, aliases, catalog, history, store)
    rows = store.read("typed_rows").unionByName(
        store.read("quarantine"), allowMissingColumns=True
    )
    lineage_columns = ["file_name", "row_idx", "post_date", "endpoint_id"]
    return rows.select(*lineage_columns, *FIELDS, "n_matches", "problem")
