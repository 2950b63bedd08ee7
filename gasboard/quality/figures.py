"""Data quality checks on the readings stored by earlier loads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gasboard.functions.statistics import array_median
from gasboard.operators.grouping import join_summary
from gasboard.operators.ordering import with_preceding
from gasboard.operators.readings import (
    MEASURES,
    POINT_SLOT_KEY,
    SLOT_KEY,
    point_readings,
    read_history,
    with_default_cycle,
)


def _rule_violations() -> Column:
    """Return an array with one entry per row-level rule: its name if violated, otherwise null."""
    design, operating, scheduled, available = map(F.col, ["design_cap", *MEASURES])
    balance = operating.cast("decimal(20,0)") - scheduled
    rules = {
        "no_key": F.col("loc").isNull() | F.col("flow_ind").isNull(),
        "no_quantity": operating.isNull() | scheduled.isNull() | available.isNull(),
        "negative": F.least(design, operating, scheduled) < 0,
        "above_design": operating > design,
        "overscheduled": scheduled > operating,
        "bad_balance": (available != balance)
        & ~((available == 0) & (scheduled > operating)),
    }
    return F.array(*(F.when(is_violated, name) for name, is_violated in rules.items()))


def _find_duplicate_readings(history: DataFrame) -> DataFrame:
    key_cols = [*POINT_SLOT_KEY, "fetched_at"]
    readings = point_readings(history)
    duplicate_keys = (
        readings.groupBy(*key_cols)
        .agg((F.min("reading_id") < F.max("reading_id")).alias("repeated"))
        .filter("repeated")
    )
    return join_summary(readings, duplicate_keys, key_cols, "semi")


def check_rules(history: DataFrame) -> DataFrame:
    """Return one row per reading and violated rule (missing, inconsistent or duplicate data)."""
    row_checks = history.withColumn("rule_name", F.explode(_rule_violations()))
    duplicates = _find_duplicate_readings(history).withColumn(
        "rule_name", F.lit("listed_twice")
    )
    return (
        row_checks.filter("rule_name IS NOT NULL")
        .unionByName(duplicates)
        .select("reading_id", "rule_name", "endpoint_id", "post_date")
        .distinct()
    )


def capacity_rule_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every reading in the stored history."""
    return check_rules(read_history(spark, data_dir))


def find_short_reports(history: DataFrame, lookback: int = 7) -> DataFrame:
    """Flag reports with under half the median row count of the endpoint's previous ``lookback``.

    A low row count suggests a truncated download. At least three earlier reports are required.
    """
    row_counts = (
        with_default_cycle(history)
        .groupBy(*SLOT_KEY, "fetched_at")
        .agg(F.count_distinct("reading_id").alias("n_rows"))
    )
    order_cols = ["fetched_at", "post_date", "cycle_no"]
    return (
        with_preceding(
            row_counts, ["endpoint_id"], order_cols, "recent", F.col("n_rows"), lookback
        )
        .filter(F.size("recent") >= 3)
        .withColumn("usual_rows", array_median(F.col("recent")))
        .filter("n_rows * 2 < usual_rows")
        .drop("recent")
    )


def short_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the stored reports that have far fewer rows than the previous seven."""
    return find_short_reports(read_history(spark, data_dir))


def draw_sample(history: DataFrame, sample_size: int = 20, seed: int = 0) -> DataFrame:
    """Sample up to ``sample_size`` readings per endpoint for manual checks against the site.

    Sampling uses a seeded hash of the reading ID, so it is deterministic. ``weight`` is the
    number of readings that each sampled row represents.
    """
    columns = ["reading_id", "endpoint_id", "post_date", "loc", "available_cap"]
    readings = history.select(*columns).distinct()
    # Spark pushes down the row_number limit, so each task shuffles only its top rows per endpoint.
    sample_window = Window.partitionBy("endpoint_id").orderBy("lot", "reading_id")
    sampled = (
        readings.withColumn("lot", F.xxhash64("reading_id", F.lit(seed)))
        .withColumn("draw_no", F.row_number().over(sample_window))
        .filter(F.col("draw_no") <= sample_size)
    )
    weight = F.greatest(F.count("*") / sample_size, F.lit(1.0))
    weights = readings.groupBy("endpoint_id").agg(weight.alias("weight"))
    return sampled.join(weights, "endpoint_id").select(*columns, "weight")


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to 20 stored readings per endpoint."""
    return draw_sample(read_history(spark, data_dir))
