"""Quality checks on HTTP calls: outages, host load and unexpected response bodies."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gasboard.functions.binding import expand, let
from gasboard.functions.dates import utc_date
from gasboard.functions.replies import ATTEMPT_ORDER, is_usable
from gasboard.operators.ordering import with_prefix_sum
from gasboard.operators.replies import reply_text
from gasboard.sources.tables import read_table

_LOAD_WINDOW = timedelta(seconds=60)
_ZIP_SIGNATURE = b"PK\x03\x04"


def find_outages(replies: DataFrame, min_failures: int = 2) -> DataFrame:
    """Find periods of consecutive failed calls per endpoint, with their recovery times."""
    calls = replies.select(
        "endpoint_id", *ATTEMPT_ORDER, "run_id", is_usable().cast("int").alias("ok")
    ).distinct()
    is_failure = F.col("ok") == 0
    return (
        with_prefix_sum(calls, ["endpoint_id"], ATTEMPT_ORDER, "n_ok", F.col("ok"))
        # Gaps and islands: consecutive failures and the next success share a prior success count.
        .groupBy("endpoint_id", "n_ok")
        .agg(
            F.min_by("reply_id", F.struct(*ATTEMPT_ORDER)).alias("first_reply_id"),
            F.min("fetched_at").alias("failed_from"),
            F.max(F.when(is_failure, F.col("fetched_at"))).alias("failed_until"),
            F.count_if(is_failure).alias("n_failed"),
            F.count_distinct(F.when(is_failure, F.col("run_id"))).alias("n_runs"),
            F.max(F.when(~is_failure, F.col("fetched_at"))).alias("recovered_at"),
        )
        .filter(F.col("n_failed") >= min_failures)
        .select(
            "first_reply_id",
            "endpoint_id",
            "failed_from",
            "failed_until",
            "n_failed",
            "n_runs",
            "recovered_at",
        )
    )


def outage_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the outages in the archived replies."""
    return find_outages(read_table(spark, data_dir, "replies"))


def measure_host_load(replies: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Compute total calls, throttled calls and peak calls per minute for each host and day.

    Each call emits a +1 event when it is made and a -1 event 60 seconds later, so the
    sliding-window load is a running sum and needs no self-join.
    """
    totals = [F.sum(name).alias(name) for name in ("n_calls", "n_throttled", "n_bytes")]
    fetched_at = F.col("fetched_at")
    throttled = F.col("status").eqNullSafe(429).cast("int")
    events = F.stack(
        F.lit(2),
        *(fetched_at, F.lit(1), F.lit(1), throttled, F.zeroifnull("size")),
        *(fetched_at + _LOAD_WINDOW, F.lit(-1), F.lit(0), F.lit(0), F.lit(0)),
    )
    load_deltas = (
        replies.select(
            "endpoint_id", *ATTEMPT_ORDER, "status", F.length("body").alias("size")
        )
        .distinct()
        .join(endpoints, "endpoint_id")
        .select(
            "host", events.alias("at", "change", "n_calls", "n_throttled", "n_bytes")
        )
        .groupBy("host", "at")
        .agg(F.sum("change").alias("change"), *totals)
    )
    load = F.col("load_before") + F.col("change")
    return (
        with_prefix_sum(load_deltas, ["host"], ["at"], "load_before", F.col("change"))
        .filter("n_calls > 0")
        .groupBy("host", utc_date("at").alias("call_date"))
        .agg(
            *totals,
            F.max(load).alias("peak_calls"),
            F.min_by("at", F.struct(-load, "at")).alias("peak_at"),
        )
    )


def host_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the load that the archived calls put on each host."""
    endpoints = read_table(spark, data_dir, "endpoints")
    return measure_host_load(read_table(spark, data_dir, "replies"), endpoints)


def find_unexpected_bodies(replies: DataFrame) -> DataFrame:
    """Find successful downloads in an unexpected format, such as error pages with status 200."""
    downloads = replies.filter(
        F.col("body_kind").isin("csv", "tsv", "custom", "xlsx") & is_usable()
    )
    text_kind = let(
        reply_text(),
        lambda text: F.when(text.rlike(r"\A[ \t\r\n]*+\z"), "empty")
        .when(text.rlike(r"(?i)\A[ \t\r\n]*+<(?:!doctype )?html"), "html")
        .otherwise("text"),
    )
    found_kind = F.when(F.startswith("body", F.lit(_ZIP_SIGNATURE)), "zip").otherwise(
        text_kind
    )
    expected_kind = F.when(F.col("body_kind") == "xlsx", "zip").otherwise("text")
    return (
        expand(downloads, F.struct(found_kind.alias("found_kind")))
        .filter(F.col("found_kind") != expected_kind)
        .select("reply_id", "run_id", "endpoint_id", "body_kind", "found_kind")
        .distinct()
    )


def unexpected_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the archived downloads whose body does not match the expected report format."""
    return find_unexpected_bodies(read_table(spark, data_dir, "replies"))
