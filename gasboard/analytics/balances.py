"""Reconcile scheduled gas receipts with scheduled deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gasboard.operators.planning import DEFAULT_CYCLE
from gasboard.operators.readings import (
    NO_CYCLE,
    current_readings,
    daily_readings,
    endpoint_lines,
    read_history,
)
from gasboard.sources.tables import read_table


def _filter_receipts_and_deliveries(history: DataFrame) -> DataFrame:
    return history.filter(F.col("flow_ind").isin("R", "D"))


def _sum_scheduled_qty(direction: str) -> Column:
    return F.sum(F.when(F.col("flow_ind") == direction, F.col("scheduled_qty")))


def compute_line_balances(history: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Compute each line's daily and cumulative net of scheduled receipts and deliveries."""
    lines = endpoint_lines(endpoints)
    line_window = Window.partitionBy("line_id").orderBy("post_date")
    measures = ["receipts", "deliveries", "n_unknown"]
    return (
        daily_readings(_filter_receipts_and_deliveries(history), "scheduled_qty")
        .groupBy("endpoint_id", "post_date")
        .agg(
            _sum_scheduled_qty("R").alias("receipts"),
            _sum_scheduled_qty("D").alias("deliveries"),
            F.count_if(F.col("scheduled_qty").isNull()).alias("n_unknown"),
        )
        .join(lines, "endpoint_id")
        .groupBy("line_id", "post_date")
        .agg(
            *(
                F.coalesce(F.sum(measure), F.lit(0)).alias(measure)
                for measure in measures
            )
        )
        .withColumn("net_qty", F.col("receipts") - F.col("deliveries"))
        .withColumn("running_net", F.sum("net_qty").over(line_window))
    )


def receipt_delivery_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every line's balance from the stored history."""
    return compute_line_balances(
        read_history(spark, data_dir), read_table(spark, data_dir, "endpoints")
    )


def compare_interconnects(history: DataFrame) -> DataFrame:
    """Compare scheduled deliveries and receipts at each interconnect, per gas day and cycle.

    Sites without cycles use the default cycle. A difference above 1% is flagged as a mismatch.
    """
    hub_slot_key = ["hub_code", "post_date", "cycle_no"]
    abs_difference = F.abs(F.col("difference").cast("decimal(20,0)"))
    max_abs_qty = F.greatest(F.abs("delivered"), F.abs("received"))
    return (
        current_readings(
            _filter_receipts_and_deliveries(history), "hub_code", "scheduled_qty"
        )
        .filter("hub_code IS NOT NULL AND scheduled_qty IS NOT NULL")
        .replace(NO_CYCLE, DEFAULT_CYCLE, ["cycle_no"])
        .groupBy(*hub_slot_key)
        .agg(
            F.count_distinct("endpoint_id").alias("n_endpoints"),
            _sum_scheduled_qty("D").alias("delivered"),
            _sum_scheduled_qty("R").alias("received"),
        )
        .filter("delivered IS NOT NULL AND received IS NOT NULL")
        .withColumn("difference", F.col("delivered") - F.col("received"))
        .withColumn("mismatch", abs_difference * 100 > max_abs_qty)
    )


def interconnect_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile carriers' scheduled quantities at every interconnect in the stored history."""
    return compare_interconnects(read_history(spark, data_dir))
