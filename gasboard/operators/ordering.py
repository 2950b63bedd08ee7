"""Ordered window operations that scale to groups of any size.

A window partitioned by endpoint puts that endpoint's entire history into one task. Instead,
these operators split the rows into range partitions of roughly equal size, ignoring group
boundaries. Windows run within each partition, and one summary row carries a group's state across
each partition boundary. ``order_by`` must be unique within a group, and ``keys`` must not be null.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gasboard.workspace import materialize

RANGE_PARTITION_ID = "_slice"


def with_range_partition_id(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add a range partition id that is non-decreasing in ``order_by``.

    Partition boundaries come from sampling, so the result is materialized: all downstream
    steps and task retries must see the same boundaries.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn(
            RANGE_PARTITION_ID, F.spark_partition_id()
        )
    )


def _with_prefix_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    value: Column,
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    df = with_range_partition_id(df, [*keys, *order_by])
    carry_window = (
        Window.partitionBy(*keys)
        .orderBy(RANGE_PARTITION_ID)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_df = (
        df.groupBy(*keys, RANGE_PARTITION_ID)
        .agg(aggregate(value).alias("_total"))
        .select(
            *keys,
            RANGE_PARTITION_ID,
            aggregate(F.col("_total")).over(carry_window).alias("_carried"),
        )
        .filter(F.col("_carried").isNotNull())
    )
    local_window = Window.partitionBy(*keys, RANGE_PARTITION_ID).orderBy(*order_by)
    local_prefix = aggregate(value).over(
        local_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        df.withColumn(output_col, local_prefix)
        .join(carry_df, [*keys, RANGE_PARTITION_ID], "left")
        .withColumn(output_col, combine(F.col("_carried"), F.col(output_col)))
        .drop(RANGE_PARTITION_ID, "_carried")
    )


def with_prefix_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    value: Column,
) -> DataFrame:
    """Add the sum of ``value`` over the preceding rows in the group; 0 for the first row."""
    return _with_prefix_aggregate(
        df,
        keys,
        order_by,
        output_col,
        value,
        F.sum,
        lambda a, b: F.zeroifnull(a) + F.zeroifnull(b),
    )


def with_prefix_max(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    value: Column,
) -> DataFrame:
    """Add the maximum non-null ``value`` over the preceding rows in the group."""
    return _with_prefix_aggregate(
        df, keys, order_by, output_col, value, F.max, F.greatest
    )


def with_preceding(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    value: Column,
    depth: int,
) -> DataFrame:
    """Add an array of the non-null ``value`` from up to ``depth`` preceding rows, oldest first."""

    def take_last(values: Column) -> Column:
        return F.slice(values, F.greatest(F.size(values) - depth, F.lit(0)) + 1, depth)

    local_window = (
        Window.partitionBy(*keys, RANGE_PARTITION_ID)
        .orderBy(*order_by)
        .rowsBetween(-depth, -1)
    )
    df = with_range_partition_id(df, [*keys, *order_by]).withColumn(
        output_col, F.collect_list(value).over(local_window)
    )
    tail = F.max_by(F.concat(output_col, F.array(value)), F.struct(*order_by))
    carry_window = (
        Window.partitionBy(*keys).orderBy(RANGE_PARTITION_ID).rowsBetween(-depth, -1)
    )
    carry_df = (
        df.groupBy(*keys, RANGE_PARTITION_ID)
        .agg(tail.alias("_tail"))
        .select(
            *keys,
            RANGE_PARTITION_ID,
            F.flatten(F.collect_list("_tail").over(carry_window)).alias("_carried"),
        )
        .filter(F.size("_carried") > 0)
    )
    return (
        df.join(carry_df, [*keys, RANGE_PARTITION_ID], "left")
        .withColumn(
            output_col,
            take_last(F.concat(F.coalesce("_carried", F.array()), output_col)),
        )
        .drop(RANGE_PARTITION_ID, "_carried")
    )


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    value: Column,
) -> DataFrame:
    """Add the previous row's non-null ``value``; null for the first row in a group."""
    return with_preceding(df, keys, order_by, output_col, value, 1).withColumn(
        output_col, F.get(output_col, 0)
    )
