"""Shared views of the append-only capacity history.

A point is one of an endpoint's meters in one flow direction. A slot is an endpoint's report
for one gas day and cycle, which may have been fetched several times. A line is a group of
endpoints with the same site and endpoint code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from gasboard.operators.grouping import join_summary, latest_per_key
from gasboard.sources.tables import read_table

POINT_KEY = ["endpoint_id", "loc", "flow_ind"]
SLOT_KEY = ["endpoint_id", "post_date", "cycle_no"]
POINT_SLOT_KEY = [*POINT_KEY, "post_date", "cycle_no"]
FETCH_ORDER = ["fetched_at", "reading_id"]
MEASURES = ["operating_cap", "scheduled_qty", "available_cap"]

# Sentinel cycle number for sites that do not use cycles.
NO_CYCLE = 0


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "capacity_history")


def with_default_cycle(df: DataFrame) -> DataFrame:
    """Fill a null ``cycle_no`` with ``NO_CYCLE`` so that it can be used in a key."""
    return df.fillna({"cycle_no": NO_CYCLE})


def point_readings(history: DataFrame) -> DataFrame:
    """Return the readings with a non-null ``loc`` and ``flow_ind``, filling null cycles."""
    return with_default_cycle(
        history.filter("loc IS NOT NULL AND flow_ind IS NOT NULL")
    )


def current_readings(history: DataFrame, *columns: str) -> DataFrame:
    """Return the most recently fetched reading for each point, gas day and cycle."""
    return latest_per_key(point_readings(history), POINT_SLOT_KEY, FETCH_ORDER, columns)


def daily_readings(history: DataFrame, *columns: str) -> DataFrame:
    """Return the final reading per point and gas day: the latest fetch of the last cycle."""
    order = ["cycle_no", *FETCH_ORDER]
    return latest_per_key(
        point_readings(history), [*POINT_KEY, "post_date"], order, columns
    ).drop(*order)


def point_day_window() -> WindowSpec:
    """Return a window over each point's daily readings, with range frames measured in days.

    A partition holds at most one row per calendar day, however many raw readings the point has.
    """
    return Window.partitionBy(*POINT_KEY).orderBy(F.unix_date("post_date"))


def lookback_start_date(history: DataFrame, n_days: int) -> Column:
    """Return the start of the ``n_days`` lookback period ending on the latest gas day."""
    return history.select(F.date_sub(F.max("post_date"), n_days - 1)).scalar()


def readings_with_utilization(history: DataFrame) -> DataFrame:
    """Return daily readings with a defined ``utilization`` (``scheduled_qty / operating_cap``)."""
    return (
        daily_readings(history, "operating_cap", "scheduled_qty")
        .filter("operating_cap > 0 AND scheduled_qty IS NOT NULL")
        .withColumn("utilization", F.try_divide("scheduled_qty", "operating_cap"))
    )


def endpoint_lines(endpoints: DataFrame) -> DataFrame:
    """Return ``(endpoint_id, line_id)``, where ``line_id`` is the line's minimum endpoint ID."""
    line_key = ["site_id", "endpoint_code"]
    lines = endpoints.groupBy(*line_key).agg(F.min("endpoint_id").alias("line_id"))
    return join_summary(endpoints, lines, line_key).select("endpoint_id", "line_id")
