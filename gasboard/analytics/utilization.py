"""Capacity utilization: scheduled quantity divided by operating capacity, not capped."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gasboard.operators.readings import (
    POINT_KEY,
    lookback_start_date,
    readings_with_utilization,
    read_history,
)
from gasboard.sources.tables import read_table

# The relative rank error of each quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 1000


def _total_aggregates() -> list[Column]:
    return [
        F.count("*").alias("n_readings"),
        F.sum("scheduled_qty").alias("scheduled_total"),
        F.sum("operating_cap").alias("operating_total"),
    ]


def _utilization() -> Column:
    return F.try_divide("scheduled_total", "operating_total")


def roll_up_utilization(history: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Aggregate monthly utilization by flow direction: per endpoint, per site and overall."""
    group_cols = ["month_start", "flow_ind"]
    measures = ["n_readings", "scheduled_total", "operating_total"]
    grains = F.create_map(
        F.lit("endpoint"),
        "endpoint_id",
        F.lit("site"),
        "site_id",
        F.lit("all"),
        F.lit(0),
    )
    return (
        readings_with_utilization(history)
        .withColumn("month_start", F.trunc("post_date", "month"))
        .groupBy("endpoint_id", *group_cols)
        .agg(*_total_aggregates())
        .join(endpoints, "endpoint_id")
        .select(F.explode(grains).alias("grain", "grain_id"), *group_cols, *measures)
        .groupBy("grain", "grain_id", *group_cols)
        .agg(*(F.sum(measure).alias(measure) for measure in measures))
        .withColumn("utilization", _utilization())
    )


def utilization_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly utilization from the stored history."""
    endpoints = read_table(spark, data_dir, "endpoints")
    return roll_up_utilization(read_history(spark, data_dir), endpoints)


def rank_points(
    history: DataFrame, endpoints: DataFrame, top_n: int = 10, n_days: int = 30
) -> DataFrame:
    """Rank each site's ``top_n`` points by utilization over the last ``n_days`` gas days."""
    recent = history.filter(F.col("post_date") >= lookback_start_date(history, n_days))
    # The rank filter lets Spark keep only each task's top N points before the shuffle.
    rank_window = Window.partitionBy("site_id").orderBy(
        F.desc("utilization"), *POINT_KEY
    )
    return (
        readings_with_utilization(recent)
        .groupBy(*POINT_KEY)
        .agg(*_total_aggregates())
        .withColumn("utilization", _utilization())
        .join(endpoints, "endpoint_id")
        .withColumn("rank_no", F.row_number().over(rank_window))
        .filter(F.col("rank_no") <= top_n)
        .select(
            "site_id",
            "rank_no",
            *POINT_KEY,
            F.col("n_readings").alias("n_days"),
            "utilization",
        )
    )


def tightest_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each site's ten most utilized points in the last 30 days of the stored history."""
    return rank_points(
        read_history(spark, data_dir), read_table(spark, data_dir, "endpoints")
    )


def estimate_quantiles(history: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of daily point utilization per endpoint."""
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        "utilization", [pct / 100 for pct in percentiles], _QUANTILE_ACCURACY
    )
    quantile_cols = (
        quantiles[index].alias(f"p{pct}") for index, pct in enumerate(percentiles)
    )
    readings = readings_with_utilization(history)
    return readings.groupBy("endpoint_id").agg(
        F.count("*").alias("n_readings"), *quantile_cols
    )


def approx_utilization_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the utilization quantiles of the stored history."""
    return estimate_quantiles(read_history(spark, data_dir))
