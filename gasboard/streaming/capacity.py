"""Track the capacity of each point from a stream of readings."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gasboard.functions.dates import utc_date
from gasboard.operators.grouping import latest_per_key
from gasboard.operators.readings import FETCH_ORDER, MEASURES, POINT_KEY, point_readings
from gasboard.sinks.store import Store
from gasboard.streaming.batches import KeyedTable, start, start_upserts
from gasboard.workspace import materialize

# A point's latest reading is the maximum by these columns.
_RECENCY_ORDER = ["post_date", "cycle_no", *FETCH_ORDER]
_READING_COLUMNS = [*_RECENCY_ORDER, "available_cap"]
_WEEK = "fetch_week"
# Window partition key for ordering readings per point and week. The hash comes first because
# sorting is much faster when the leading column distinguishes the groups.
_POINT_WEEK_KEY = ["week_hash", *POINT_KEY, _WEEK]

LATEST_CAPACITY = KeyedTable("latest_capacity", POINT_KEY)

# Accepted readings (neither duplicate nor stale) with their predecessors, and the latest per point.
_TIMELINE = KeyedTable("timeline", [*POINT_KEY, "reading_id"], partition_by=_WEEK)
_NEWEST_READINGS = KeyedTable("newest_readings", POINT_KEY)
# A retracted alert is stored as a tombstone: a row whose ``alert`` is null.
ALERTS = KeyedTable("alerts", [*POINT_KEY, "reading_id"], partition_by=_WEEK)


def track_latest(
    readings: DataFrame, destination: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``latest_capacity`` with each point's measures for its latest day and cycle."""
    latest_df = latest_per_key(
        point_readings(readings), POINT_KEY, _RECENCY_ORDER, MEASURES
    )
    return start_upserts(latest_df, destination, LATEST_CAPACITY, interval)


def latest_capacity(store: Store) -> DataFrame:
    """Read the table maintained by ``track_latest``."""
    columns = ["post_date", "cycle_no", "reading_id", "fetched_at", *MEASURES]
    return LATEST_CAPACITY.read(store).select(*POINT_KEY, *columns)


def _week_start(timestamp_col: str) -> Column:
    return F.trunc(utc_date(timestamp_col), "week")


def _with_week_keys(readings: DataFrame) -> DataFrame:
    with_week_df = readings.withColumn(_WEEK, _week_start("fetched_at"))
    return with_week_df.withColumn("week_hash", F.xxhash64(*POINT_KEY, _WEEK))


def _build_timeline(readings: DataFrame, weekly_max_df: DataFrame) -> DataFrame:
    """Return the accepted ``replayed`` readings, each with its ``previous`` accepted reading.

    ``weekly_max_df`` must include the latest reading per point and week. Each week is seeded with
    the latest reading of all earlier weeks, so weeks can be replayed in parallel in one shuffle.
    """
    reading = F.struct(*_READING_COLUMNS)
    frame = (Window.unboundedPreceding, -1)
    prior_weeks = Window.partitionBy(*POINT_KEY).orderBy(_WEEK).rowsBetween(*frame)
    seed_df = (
        weekly_max_df.groupBy(*_POINT_WEEK_KEY)
        .agg(F.max(reading).alias("peak"))
        .withColumn("opener", F.max("peak").over(prior_weeks))
        .filter("opener IS NOT NULL")
        .select(*_POINT_WEEK_KEY, "opener.*", F.lit(False).alias("replayed"))
    )
    prior_rows = (
        Window.partitionBy(*_POINT_WEEK_KEY).orderBy(*FETCH_ORDER).rowsBetween(*frame)
    )
    return (
        readings.unionByName(seed_df)
        .withColumn("previous", F.max(reading).over(prior_rows))
        # Duplicates and stale readings (older day or cycle than a prior one) never become valid.
        .filter(
            F.col("replayed")
            & (F.col("previous").isNull() | (reading > F.col("previous")))
        )
        .select(*POINT_KEY, *_READING_COLUMNS, "previous", _WEEK)
    )


def _with_tombstones(alerts_df: DataFrame, prior_alerts_df: DataFrame) -> DataFrame:
    """Add a tombstone (null ``alert``) for each prior alert that the replay did not raise again."""
    is_raised = F.col("alert").isNotNull()
    raised_count = F.count(F.when(is_raised, F.col("reading_id")))
    return (
        alerts_df.unionByName(prior_alerts_df.drop("alert"), allowMissingColumns=True)
        .withColumn("times_raised", raised_count.over(Window.partitionBy(*ALERTS.keys)))
        .filter(is_raised | (F.col("times_raised") == 0))
        .drop("times_raised")
    )


def _update_alerts(batch: DataFrame, store: Store) -> Store:
    """Recompute alerts for each point from its earliest reading in the batch (``since``).

    The preceding reading is either the predecessor of the first stored reading in the replay
    range or the point's latest reading, so partitions for earlier weeks are never read.
    """
    reading = F.struct(*_READING_COLUMNS)
    fetch_order = F.struct(*FETCH_ORDER)
    is_replayed = fetch_order >= F.col("since")
    readings = _with_week_keys(batch).withColumn("replayed", F.lit(True))
    agg_exprs = F.min(fetch_order).alias("since"), F.max(reading).alias("peak")
    weekly_df = materialize(readings.groupBy(*_POINT_WEEK_KEY).agg(*agg_exprs))
    weekly_max_df = weekly_df.select(*_POINT_WEEK_KEY, "peak.*")
    weeks = []
    if store.has(_TIMELINE.name):
        points_df = materialize(
            weekly_df.groupBy(*POINT_KEY).agg(F.min("since").alias("since"))
        )
        (first_week,) = points_df.agg(F.min(_week_start("since.fetched_at"))).first()
        if first_week is None:
            return store
        weeks = [
            week for week in store.partitions(_TIMELINE.name) if week >= str(first_week)
        ]
        prior_latest_df = store.read(_NEWEST_READINGS.name).withColumn(
            "is_last", F.lit(True)
        )
        stored_df = store.read(_TIMELINE.name, weeks).unionByName(
            prior_latest_df, allowMissingColumns=True
        )
        stored_df = stored_df.join(points_df, POINT_KEY).filter(
            F.col("is_last") | is_replayed
        )
        with_predecessors = F.inline(F.array_compact(F.array(reading, "previous")))
        history_df = stored_df.select(*POINT_KEY, "since", with_predecessors)
        history_df = materialize(
            _with_week_keys(history_df)
            .withColumn("replayed", is_replayed)
            .drop("since")
        )
        readings = readings.unionByName(history_df)
        weekly_max_df = weekly_max_df.unionByName(history_df.drop("replayed"))

    is_full = F.col("available_cap") <= 0
    was_full = F.col("previous.available_cap") <= 0
    # Only these readings can raise an alert. Cluster them within each file so that the scan
    # below can use Parquet statistics to skip all other pages.
    is_candidate = is_full | was_full
    timeline_df = _build_timeline(readings, weekly_max_df).hint("rebalance", _WEEK)
    timeline_df = timeline_df.sortWithinPartitions(_WEEK, is_candidate, *_TIMELINE.keys)
    staged_store = store.stage(
        replace(_TIMELINE.upsert(timeline_df, store), arranged=True)
    )
    candidates_df = staged_store.read_added(_TIMELINE.name).filter(is_candidate)
    transitions_df = candidates_df.filter(
        is_full != F.coalesce(was_full, F.lit(False))
    ).drop("previous")
    alerts_df = transitions_df.withColumn(
        "alert", F.when(is_full, "full").otherwise("reopened")
    )
    if weeks:
        prior_alerts_df = (
            ALERTS.read(store, weeks)
            .filter("alert IS NOT NULL")
            .join(points_df, POINT_KEY)
        )
        alerts_df = _with_tombstones(
            alerts_df, prior_alerts_df.filter(is_replayed).drop("since")
        )
    latest_df = latest_per_key(
        weekly_max_df, POINT_KEY, _RECENCY_ORDER, ["available_cap"]
    )
    upserts = ALERTS.upsert(alerts_df, store), _NEWEST_READINGS.upsert(latest_df, store)
    return staged_store.stage(*upserts, concurrently=True)


def watch_capacity(
    readings: DataFrame, destination: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``alerts`` with the readings at which a point became full or reopened.

    Readings are processed in fetch order. A late-arriving reading triggers a replay of its
    point from that position, which corrects the point's alerts.
    """
    valid_df = point_readings(readings).dropna(subset=["endpoint_id", "available_cap"])
    valid_df = valid_df.select(*POINT_KEY, *_READING_COLUMNS)
    return start(
        valid_df,
        destination,
        _update_alerts,
        interval,
        [_TIMELINE, _NEWEST_READINGS, ALERTS],
    )


def read_capacity_alerts(store: Store) -> DataFrame:
    """Read the alerts raised by ``watch_capacity``, excluding retracted ones."""
    columns = ["post_date", "fetched_at", "available_cap", "alert"]
    return (
        ALERTS.read(store)
        .filter("alert IS NOT NULL")
        .select("reading_id", *POINT_KEY, *columns)
    )
