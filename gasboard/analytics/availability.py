"""Daily available capacity, zero-capacity periods and capacity cuts per point."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gasboard.operators.readings import (
    POINT_KEY,
    daily_readings,
    point_day_window,
    read_history,
)


def forward_fill_capacity(history: DataFrame) -> DataFrame:
    """Return each point's available capacity for every day from its first reading to its last.

    Missing values are forward-filled; ``age_days`` is the age of the last reported value.
    """
    day_window = point_day_window()
    reported_date = F.when(F.col("available_cap").isNotNull(), F.col("post_date"))
    intervals = daily_readings(history, "available_cap").select(
        *POINT_KEY,
        F.col("post_date").alias("first_day"),
        F.coalesce(
            F.date_sub(F.lead("post_date").over(day_window), 1), "post_date"
        ).alias("last_day"),
        F.last("available_cap", ignorenulls=True)
        .over(day_window)
        .alias("available_cap"),
        F.max(reported_date).over(day_window).alias("stated_on"),
    )
    return intervals.withColumn(
        "post_date", F.explode(F.sequence("first_day", "last_day"))
    ).select(
        *POINT_KEY,
        "post_date",
        "available_cap",
        F.datediff("post_date", "stated_on").alias("age_days"),
        F.avg("available_cap").over(day_window.rowsBetween(-6, 0)).alias("avg_7d"),
    )


def daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the forward-filled daily capacity series from the stored history."""
    return forward_fill_capacity(read_history(spark, data_dir))


def find_zero_capacity_periods(history: DataFrame) -> DataFrame:
    """Find periods of consecutive gas days on which a point had no available capacity."""
    day_window = point_day_window()
    return (
        daily_readings(history, "available_cap", "operating_cap")
        .withColumn("is_newest", F.lead("post_date").over(day_window).isNull())
        .filter("available_cap <= 0")
        # Gaps and islands: date minus row number is constant across consecutive days.
        .withColumn("spell", F.unix_date("post_date") - F.row_number().over(day_window))
        .groupBy(*POINT_KEY, "spell")
        .agg(
            F.min("post_date").alias("spell_start"),
            F.max("post_date").alias("spell_end"),
            F.count("*").cast("int").alias("n_days"),
            F.count_if(F.col("operating_cap") == 0).cast("int").alias("n_shut"),
            F.bool_or("is_newest").alias("ongoing"),
        )
        .drop("spell")
    )


def full_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the zero-capacity periods in the stored history."""
    return find_zero_capacity_periods(read_history(spark, data_dir))


def find_capacity_cuts(history: DataFrame, lookback_days: int = 30) -> DataFrame:
    """List the days on which operating capacity was below its trailing maximum, with the reason."""
    lookback_window = point_day_window().rangeBetween(-lookback_days, -1)
    return (
        daily_readings(history, "operating_cap", "qty_reason")
        .withColumn("normal_cap", F.max("operating_cap").over(lookback_window))
        .filter("operating_cap < normal_cap")
        .withColumn("lost_cap", F.col("normal_cap") - F.col("operating_cap"))
        .select(
            *POINT_KEY,
            "post_date",
            "operating_cap",
            "normal_cap",
            "lost_cap",
            "qty_reason",
        )
    )


def capacity_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the capacity cuts in the stored history, using a 30-day lookback."""
    return find_capacity_cuts(read_history(spark, data_dir))
