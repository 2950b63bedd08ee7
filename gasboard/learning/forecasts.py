"""Forecast each point's scheduled quantity one week ahead.

The forecast starts from the point's weekday or weekend baseline. A single regression across
all points learns how much of a recent deviation from the baseline persists, and for how long.
The history is split into weeks, and each week's features use only earlier weeks to avoid
leakage. The last week is held out for evaluation.
"""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gasboard.functions.binding import expand
from gasboard.functions.dates import is_weekend
from gasboard.functions.statistics import array_median, clip
from gasboard.learning.fitting import linear_score, publish_model, build_training_set
from gasboard.operators.readings import (
    POINT_KEY,
    daily_readings,
    lookback_start_date,
    read_history,
)
from gasboard.sinks.store import Store
from gasboard.workspace import materialize

HORIZON_DAYS = 7
_RECENT_WEEKS = 4
# Fraction of a deviation retained per day in the exponentially decayed features.
_DAILY_DECAY = 0.7
_N_INPUTS = 4


def _baseline_for_day(date: Column) -> Column:
    weekend = F.col("weekend_level")
    weekday = F.col("working_level")
    return F.when(is_weekend(date), F.coalesce(weekend, weekday)).otherwise(
        F.coalesce(weekday, weekend)
    )


def _scaled_deviation(reading: Column) -> Column:
    """Return a reading's deviation from its baseline, scaled to be comparable across points.

    The result is clipped so that a value in the wrong unit cannot dominate the fit.
    """
    return clip(
        (reading["qty"] - _baseline_for_day(reading["post_date"])) / F.col("scale"),
        -0.5,
        0.5,
    )


def _build_weekly_examples(history: DataFrame) -> DataFrame:
    """Return each daily reading with features from earlier weeks. The latest week is week 0."""
    day_offset = F.datediff("post_date", lookback_start_date(history, HORIZON_DAYS))
    window = Window.partitionBy(*POINT_KEY).orderBy("week")
    recent = F.collect_list("readings").over(window.rowsBetween(-_RECENT_WEEKS, -1))
    weekly = (
        daily_readings(history, "scheduled_qty")
        .filter("scheduled_qty IS NOT NULL")
        .withColumns(
            {"week": F.floor(day_offset / HORIZON_DAYS), "qty": F.col("scheduled_qty")}
        )
        .repartition(*POINT_KEY)
        .groupBy(*POINT_KEY, "week")
        .agg(F.collect_list(F.struct("post_date", "qty")).alias("readings"))
        .withColumns(
            {"recent": F.flatten(recent), "last_week": F.lag("readings").over(window)}
        )
        .filter("last_week IS NOT NULL")
    )

    def median_qty(weekend: bool) -> Column:
        days = F.filter(
            "recent", lambda reading: is_weekend(reading["post_date"]) == weekend
        )
        return array_median(days["qty"])

    baselines = F.struct(
        median_qty(True).alias("weekend_level"),
        median_qty(False).alias("working_level"),
    )
    scale = F.greatest(F.abs("weekend_level"), F.abs("working_level"), F.lit(1.0))
    lag_features = F.struct(
        F.array_max("last_week").alias("last"),
        array_median(F.transform("last_week", _scaled_deviation)).alias(
            "week_deviation"
        ),
    )
    daily = expand(
        expand(weekly, baselines).withColumn("scale", scale), lag_features
    ).withColumn("reading", F.explode("readings"))
    decay = F.pow(_DAILY_DECAY, F.datediff("reading.post_date", "last.post_date"))
    deviations = [_scaled_deviation(F.col("last")), F.col("week_deviation")]
    return daily.select(
        *POINT_KEY,
        "reading.post_date",
        "week",
        "scale",
        F.col("reading.qty").alias("actual_qty"),
        F.col("last.qty").alias("naive_qty"),
        _baseline_for_day(F.col("reading.post_date")).alias("usual"),
        F.array(*deviations, *(deviation * decay for deviation in deviations)).alias(
            "inputs"
        ),
        _scaled_deviation(F.col("reading")).alias("label"),
    )


def forecast_last_week(history: DataFrame, destination: Store) -> DataFrame:
    """Train on all but the last seven gas days, forecast those days, and publish the model.

    The published metrics compare the model's mean absolute error with that of a naive
    forecast that repeats the last known quantity.
    """
    examples = materialize(_build_weekly_examples(history))
    regression = LinearRegression(solver="normal", fitIntercept=False, regParam=1e-6)
    model = regression.fit(
        build_training_set(examples.filter("week < 0"), _N_INPUTS, (-0.1, 0.1))
    )
    prediction = F.greatest(
        F.col("usual") + F.col("scale") * linear_score(model), F.lit(0.0)
    )
    forecasts = examples.filter("week = 0").select(
        *POINT_KEY,
        "post_date",
        "actual_qty",
        "naive_qty",
        F.round(prediction, 1).alias("forecast_qty"),
    )
    actual = F.col("actual_qty").cast("double")
    metrics = forecasts.agg(
        F.count("*").alias("n_forecasts"),
        F.avg(F.abs(F.col("forecast_qty") - actual)).alias("model_error"),
        F.avg(F.abs(F.col("naive_qty") - actual)).alias("naive_error"),
    )
    publish_model(model, metrics, destination)
    return forecasts


def forecast_scheduled_qty(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Backtest on the last seven days of history, returning forecasts alongside actuals."""
    return forecast_last_week(read_history(spark, data_dir), Store(spark, destination))
