"""Monitor the collector's sessions, unanswered runs and host health."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gasboard.functions.dates import utc_hour
from gasboard.functions.replies import ATTEMPT_ORDER, is_usable, reply_error
from gasboard.operators.planning import REQUEST_KEY
from gasboard.sinks.store import Append, Replace, Store, get_partition_values
from gasboard.sources.catalog import Catalog
from gasboard.streaming.batches import (
    FETCH_DATE,
    KeyedTable,
    start,
    start_upserts,
    filter_new_replies,
)
from gasboard.workspace import materialize

RESPONSE_TIMEOUT = timedelta(minutes=10)

SESSIONS = KeyedTable("sessions", REQUEST_KEY)
WATCHED_RUNS = KeyedTable("watched_runs", ["run_id"], preferred=["answered"])

_RUN_DETAILS = ["site_id", "job_id", "started_at", "deadline"]


def track_sessions(
    replies: DataFrame, catalog: Catalog, destination: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``sessions`` with each request's outcome: complete, failed or open.

    The latest attempt at each step wins, so a late retry can change an outcome either way.
    The state schema is sized for the maximum step count across sites. If that count changes, the
    stream needs a new destination.
    """
    (max_steps,) = catalog.sites.agg(F.max(F.size("url_templates"))).first()
    attempt = F.struct(*ATTEMPT_ORDER, "step", is_usable().alias("usable"))
    latest_attempts = [
        F.max(F.when(F.col("step") == i, attempt)) for i in range(max_steps or 1)
    ]
    progress_cols = {
        "n_seen": F.size("steps"),
        "failed_step": F.array_min(
            F.filter("steps", lambda step: ~step["usable"])["step"]
        ),
        "last_fetched_at": F.array_max("steps.fetched_at"),
    }
    outcome = (
        F.when(F.col("failed_step").isNotNull(), "failed")
        .when(F.col("n_seen") == F.col("n_steps"), "complete")
        .otherwise("open")
    )
    sessions_df = (
        catalog.with_site(replies)
        .withColumn("n_steps", F.size("url_templates"))
        .filter("step >= 0 AND step < n_steps")
        .groupBy(*REQUEST_KEY)
        .agg(
            F.max("n_steps").alias("n_steps"),
            F.array_compact(F.array(latest_attempts)).alias("steps"),
        )
        .withColumns(progress_cols)
        .withColumn("outcome", outcome)
    )
    return start_upserts(sessions_df.drop("steps"), destination, SESSIONS, interval)


def read_session_outcomes(store: Store) -> DataFrame:
    """Read the outcome of each request processed by ``track_sessions``."""
    columns = ["n_steps", "n_seen", "failed_step", "outcome", "last_fetched_at"]
    return SESSIONS.read(store).select(*REQUEST_KEY, *columns)


def watch_runs(
    runs: DataFrame,
    replies: DataFrame,
    destination: str,
    interval: str | None = None,
    answer_time: timedelta = RESPONSE_TIMEOUT,
) -> StreamingQuery:
    """Record in ``watched_runs`` whether each run got a usable reply within ``answer_time``.

    Matching uses event time, so a reply fetched in time counts even if it arrives late or before
    its run. With tumbling windows of length ``answer_time``, a run's timeout spans the end of one
    window and the start of the next, so state needs only each window's first and last reply.
    """

    def window_start(timestamp_col: str) -> Column:
        window_micros = F.lit(answer_time // timedelta(microseconds=1))
        return F.unix_micros(timestamp_col) - F.pmod(
            F.unix_micros(timestamp_col), window_micros
        )

    run_windows_df = runs.withColumn(
        "deadline", F.col("started_at") + answer_time
    ).select(
        "run_id",
        F.struct(*_RUN_DETAILS).alias("run"),
        F.explode(F.array(window_start("started_at"), window_start("deadline"))).alias(
            "period"
        ),
    )
    usable_replies_df = replies.filter(is_usable()).select(
        "run_id", "fetched_at", window_start("fetched_at").alias("period")
    )
    is_answered = F.exists(
        "moments", lambda ts: ts.between(F.col("started_at"), F.col("deadline"))
    )
    run_status_df = (
        run_windows_df.unionByName(usable_replies_df, allowMissingColumns=True)
        .groupBy("run_id", "period")
        .agg(
            F.max("run").alias("run"),
            F.array(F.min("fetched_at"), F.max("fetched_at")).alias("moments"),
        )
        .filter("run IS NOT NULL")
        .select("run_id", "run.*", "moments")
        .withColumn("answered", F.coalesce(is_answered, F.lit(False)))
    )
    return start_upserts(
        run_status_df.drop("moments"), destination, WATCHED_RUNS, interval
    )


def read_run_alerts(store: Store, now: datetime | None = None) -> DataFrame:
    """Return unanswered runs overdue at ``now``. Omit ``now`` once input ends to get them all.

    Deadlines are checked at read time, so alerts still fire when both streams are idle.
    """
    unanswered_df = (
        WATCHED_RUNS.read(store).filter("NOT answered").select("run_id", *_RUN_DETAILS)
    )
    return (
        unanswered_df if now is None else unanswered_df.filter(F.col("deadline") < now)
    )


def _update_host_hours(batch: DataFrame, store: Store) -> Store:
    replies = materialize(filter_new_replies(batch, store, "counted_replies"))
    dates = get_partition_values(replies, FETCH_DATE)
    additive_metrics = {
        "n_calls": F.lit(1),
        "n_transport": F.col("error_code").eqNullSafe("transport"),
        "n_http": F.col("error_code").eqNullSafe("http_status"),
        "n_timed": F.col("elapsed_ms").isNotNull(),
        "total_elapsed_ms": F.col("elapsed_ms"),
    }
    increments_df = replies.select(
        FETCH_DATE,
        "host",
        utc_hour("fetched_at").alias("hour_start"),
        *(value.cast("long").alias(name) for name, value in additive_metrics.items()),
        F.col("elapsed_ms").alias("max_elapsed_ms"),
    )
    hourly_df = (
        store.with_stored(increments_df, "host_hours", dates)
        .groupBy(FETCH_DATE, "host", "hour_start")
        .agg(
            *(F.sum(name).alias(name) for name in additive_metrics),
            F.max("max_elapsed_ms").alias("max_elapsed_ms"),
        )
    )
    return store.stage(
        Append("counted_replies", replies.select("reply_id", FETCH_DATE), FETCH_DATE),
        Replace("host_hours", hourly_df, FETCH_DATE, partitions=dates),
        concurrently=True,
    )


def track_hosts(
    replies: DataFrame,
    endpoints: DataFrame,
    destination: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``host_hours`` by aggregating deduplicated replies per host and fetch hour."""
    calls_df = replies.join(endpoints, "endpoint_id").select(
        "host", *ATTEMPT_ORDER, "elapsed_ms", reply_error().alias("error_code")
    )
    return start(calls_df, destination, _update_host_hours, interval)


def read_host_health(store: Store) -> DataFrame:
    """Return call counts, failure counts and latency per host and UTC hour."""
    avg_latency = F.try_divide("total_elapsed_ms", "n_timed").alias("avg_elapsed_ms")
    return store.read("host_hours").select(
        "host",
        "hour_start",
        "n_calls",
        "n_transport",
        "n_http",
        avg_latency,
        "max_elapsed_ms",
    )
