"""Fit a baseline for each point and detect anomalous readings.

The baseline is the median of the point's daily values, computed separately for weekdays and
weekends. Spread is based on the median absolute deviation (MAD). Both are robust to outliers.

A baseline's ``basis`` indicates how much history supports it: ``day_type`` if there are enough
days of that type, or ``point`` if there are enough days overall. Otherwise it is ``pooled``,
combining the point's own median with the median relative spread of points with enough history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gasboard.functions.binding import let
from gasboard.functions.dates import is_weekend
from gasboard.functions.statistics import array_median
from gasboard.operators.readings import POINT_KEY, daily_readings, read_history
from gasboard.workspace import materialize

MEASURES = ["scheduled_qty", "operating_cap"]

# Minimum number of daily values needed to estimate the spread.
SPREAD_DAYS = 5

_DAY_TYPE_KEY = [*POINT_KEY, "weekend"]
# Scale factor from MAD to standard deviation for normally distributed data.
_SIGMAS_PER_MAD = 1.4826
# Lower bound on a point's spread, as a fraction of its operating capacity.
_MIN_SPREAD = 0.05
# A sign or unit correction explains an anomaly if the corrected value scores at most this.
_EXPLAINED_SCORE_THRESHOLD = 3.0


def _compute_baseline(values: Column, basis: Column) -> Column:
    def summarize(median: Column) -> Column:
        mad = array_median(F.transform(values, lambda value: F.abs(value - median)))
        spread = mad * _SIGMAS_PER_MAD
        return F.struct(
            median.alias("usual"), spread.alias("spread"), basis.alias("basis")
        )

    return F.when(F.size(values) > 0, let(array_median(values), summarize))


def fit_baselines(history: DataFrame) -> DataFrame:
    """Return ``<measure>_norm`` as ``struct<usual, spread, basis>`` per point and ``weekend``."""

    def fit_point_baseline(measure: str) -> Column:
        days = F.col(measure)
        same_type_days = F.filter(days, lambda day: day["weekend"] == F.col("weekend"))
        basis = (
            F.when(F.size(same_type_days) >= SPREAD_DAYS, "day_type")
            .when(F.size(days) >= SPREAD_DAYS, "point")
            .otherwise("pooled")
        )
        sample = F.when(basis == "day_type", same_type_days).otherwise(days)[measure]
        return let(sample, lambda values: _compute_baseline(values, basis)).alias(
            f"{measure}_norm"
        )

    def collect_non_null_days(measure: str) -> Column:
        day = F.struct(is_weekend("post_date").alias("weekend"), measure)
        return F.collect_list(F.when(F.col(measure).isNotNull(), day)).alias(measure)

    baselines = materialize(
        daily_readings(history, *MEASURES)
        .groupBy(*POINT_KEY)
        .agg(*map(collect_non_null_days, MEASURES))
        .withColumn("weekend", F.explode(F.lit([False, True])))
        .select(*_DAY_TYPE_KEY, *map(fit_point_baseline, MEASURES))
    )

    def with_pooled_spread(baseline: Column) -> Column:
        is_pooled = baseline["basis"] == "pooled"
        scale = F.abs(baseline["usual"])
        ratio = F.round(F.least(F.try_divide(baseline["spread"], scale), F.lit(1.0)), 2)
        median_ratio = (
            baselines.filter(~is_pooled & (scale > 0)).select(F.median(ratio)).scalar()
        )
        pooled = baseline.withField(
            "spread", F.greatest(baseline["spread"], median_ratio * scale)
        )
        return F.when(is_pooled, pooled).otherwise(baseline)

    baseline_cols = [f"{measure}_norm" for measure in MEASURES]
    return baselines.withColumns(
        {name: with_pooled_spread(F.col(name)) for name in baseline_cols}
    )


def score_readings(
    readings: DataFrame, baselines: DataFrame, min_score: float = 6.0
) -> DataFrame:
    """Return values whose absolute robust z-score against the baseline is at least ``min_score``.

    ``kind`` is ``sign_error`` or ``unit_error`` if flipping the sign or scaling by a power of ten
    brings the value into the normal range. Otherwise it is treated as a real ``upset``. Values
    with no baseline, such as readings that identify no point, are always returned as ``unscored``.
    """
    min_spread = F.greatest(F.abs("operating_cap_norm.usual") * _MIN_SPREAD, F.lit(1.0))
    measure_structs = (
        F.struct(
            F.lit(name).alias("measure"),
            F.col(name).alias("value"),
            F.col(f"{name}_norm.usual").alias("usual"),
            F.greatest(f"{name}_norm.spread", min_spread).alias("spread"),
            F.col(f"{name}_norm.basis").alias("basis"),
        )
        for name in MEASURES
    )

    def score(x: Column) -> Column:
        return F.abs(x - F.col("usual")) / F.col("spread")

    value = F.col("value").cast("double")
    exponent = F.round(F.log10(F.try_divide(value, "usual")))
    kind = (
        F.when(F.col("usual").isNull(), "unscored")
        .when(score(-value) <= _EXPLAINED_SCORE_THRESHOLD, "sign_error")
        .when(
            score(value / F.pow(10.0, exponent)) <= _EXPLAINED_SCORE_THRESHOLD,
            "unit_error",
        )
        .otherwise("upset")
    )
    readings_with_day_type = readings.withColumn("weekend", is_weekend("post_date"))
    return (
        readings_with_day_type.join(baselines, _DAY_TYPE_KEY, "left")
        .select(
            "reading_id", *POINT_KEY, "post_date", F.inline(F.array(*measure_structs))
        )
        .filter(
            value.isNotNull() & (F.col("usual").isNull() | (score(value) >= min_score))
        )
        .withColumns({"score": F.round(score(value), 3), "kind": kind})
        .drop("spread")
        .distinct()
    )


def unusual_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalies in the reading history using baselines fitted on that history."""
    history = read_history(spark, data_dir)
    return score_readings(history, fit_baselines(history))
