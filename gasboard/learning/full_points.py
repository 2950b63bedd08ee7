"""Predict the probability that a point has no available capacity on the next gas day."""

from __future__ import annotations

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gasboard.functions.dates import is_weekend
from gasboard.functions.statistics import clip
from gasboard.learning.fitting import linear_score, publish_model, build_training_set
from gasboard.operators.readings import (
    POINT_KEY,
    daily_readings,
    lookback_start_date,
    point_day_window,
    read_history,
)
from gasboard.sinks.store import Store
from gasboard.workspace import materialize

TEST_DAYS = 14


def _build_features() -> list[Column]:
    """Build features from the calendar and the point's prior readings only, to avoid leakage."""
    day_window = point_day_window()
    prior_days = day_window.rowsBetween(Window.unboundedPreceding, -1)
    is_full = F.col("is_full").cast("double")
    weekend = is_weekend("post_date")

    def day_type_avg(value: Column, day: Column) -> Column:
        weekend_avg = F.avg(F.when(weekend, value)).over(prior_days)
        weekday_avg = F.avg(F.when(~weekend, value)).over(prior_days)
        same_type_avg = F.when(is_weekend(day), weekend_avg).otherwise(weekday_avg)
        return F.coalesce(same_type_avg, weekday_avg, weekend_avg)

    today = F.col("post_date")
    yesterday = F.date_sub("post_date", 1)
    was_full = F.lag(is_full).over(day_window)
    prev_headroom = F.lag("headroom").over(day_window)
    avg_headroom = day_type_avg(F.col("headroom"), today)
    expected_change = avg_headroom - day_type_avg(F.col("headroom"), yesterday)
    return [
        was_full,
        F.avg(is_full).over(day_window.rowsBetween(-3, -1)),
        day_type_avg(is_full, today),
        day_type_avg(is_full, yesterday),
        F.sqrt(F.abs(prev_headroom)) * F.signum(prev_headroom),
        clip(prev_headroom + expected_change, -0.1, 0.2),
        clip(avg_headroom, -0.1, 0.3),
    ]


def predict_last_days(history: DataFrame, destination: Store) -> DataFrame:
    """Train a logistic regression and make day-ahead predictions for the last 14 gas days.

    Those days are held out from training. The model is published with its mean squared error
    and that of a persistence (no-change) baseline.
    """
    capacity = F.greatest("operating_cap", F.abs("available_cap"), F.lit(1))
    features = _build_features()
    examples = materialize(
        daily_readings(history, "operating_cap", "available_cap")
        .filter("available_cap IS NOT NULL")
        .withColumn("is_full", F.col("available_cap") <= 0)
        .withColumn("headroom", F.col("available_cap") / capacity)
        .select(
            *POINT_KEY,
            "post_date",
            "is_full",
            F.lag("is_full").over(point_day_window()).alias("was_full"),
            F.datediff("post_date", F.lag("post_date").over(point_day_window())).alias(
                "gap"
            ),
            (F.col("post_date") >= lookback_start_date(history, TEST_DAYS)).alias(
                "is_test"
            ),
            F.array(*features).alias("inputs"),
            F.col("is_full").cast("double").alias("label"),
        )
        .filter("gap = 1")
    )
    training = build_training_set(
        examples.filter("NOT is_test"), len(features), (0.0, 1.0)
    )
    # With few features, the IRLS solver needs far fewer iterations than gradient descent.
    model = GeneralizedLinearRegression(family="binomial", regParam=1e-4, tol=0.01).fit(
        training
    )
    probability = 1 / (1 + F.exp(-linear_score(model)))
    predictions = examples.filter("is_test").select(
        *POINT_KEY,
        "post_date",
        "is_full",
        "was_full",
        F.round(probability, 6).alias("p_full"),
    )
    actual = F.col("is_full").cast("double")
    metrics = predictions.agg(
        F.count("*").alias("n_predictions"),
        F.avg((F.col("p_full") - actual) ** 2).alias("model_error"),
        F.avg((F.col("was_full").cast("double") - actual) ** 2).alias("naive_error"),
    )
    publish_model(model, metrics, destination)
    return predictions


def predict_full_points(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Return full-capacity predictions and actual outcomes for the last 14 days of history."""
    return predict_last_days(read_history(spark, data_dir), Store(spark, destination))
