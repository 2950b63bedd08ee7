"""Graph analytics on transport lines connected by shared hubs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gasboard.operators.graphs import find_best_routes, with_component
from gasboard.operators.grouping import join_summary, latest_per_key
from gasboard.operators.readings import (
    POINT_KEY,
    daily_readings,
    endpoint_lines,
    lookback_start_date,
    read_history,
)
from gasboard.sources.tables import read_table
from gasboard.workspace import materialize

# Maximum number of lines at a hub for which line pairs are enumerated with a self-join.
SMALL_HUB_THRESHOLD = 32

_LINE_NODE, _HUB_NODE = "line ", "hub "


def _count_large_hub_neighbours(lines: DataFrame) -> DataFrame:
    """Count the other lines at any of a line's ``large_hubs`` without enumerating line pairs.

    From a line's largest hub to its smallest, each hub contributes the lines not found at an
    earlier hub. That depends only on which larger hubs the lines belong to, so they are counted
    by equivalence class. The largest hub has one class, the next at most two.
    """
    memberships = lines.select(
        "*", F.posexplode("large_hubs").alias("place", "hub_code")
    ).select(
        "line_id", "hub_code", F.slice("large_hubs", 1, F.col("place")).alias("larger")
    )
    # Materialize so both join sides come from a plain shuffle, where a skewed hub can be split.
    class_counts = materialize(memberships.groupBy("hub_code", "larger").count())
    class_increments = (
        class_counts.drop("count")
        .join(class_counts.withColumnRenamed("larger", "their_larger"), "hub_code")
        .filter(~F.arrays_overlap("larger", "their_larger"))
        .groupBy("hub_code", "larger")
        .agg(F.sum("count").alias("gain"))
    )
    line_increments = join_summary(
        memberships, class_increments, ["hub_code", "larger"]
    )
    return line_increments.groupBy("line_id").agg((F.sum("gain") - 1).alias("n_large"))


def count_neighbours(
    memberships: DataFrame, small_hub: int = SMALL_HUB_THRESHOLD
) -> DataFrame:
    """Compute each line's exact neighbour count from ``(line_id, hub_code)`` memberships.

    Only small hubs are self-joined, to add the neighbours that share no large hub.
    """
    with_hub_size = join_summary(
        memberships, memberships.groupBy("hub_code").count(), ["hub_code"]
    )
    is_large = F.col("count") > small_hub
    large_hubs = F.collect_list(F.when(is_large, F.struct("count", "hub_code")))
    lines = with_hub_size.groupBy("line_id").agg(
        F.sort_array(large_hubs, asc=False)["hub_code"].alias("large_hubs")
    )
    small_hub_lines = with_hub_size.filter(~is_large & (F.col("count") > 1)).join(
        lines, "line_id"
    )
    other_lines = small_hub_lines.select(
        "hub_code",
        F.col("line_id").alias("other"),
        F.col("large_hubs").alias("other_hubs"),
    )
    small_hub_counts = (
        small_hub_lines.join(other_lines, "hub_code")
        .filter(
            (F.col("line_id") != F.col("other"))
            & ~F.arrays_overlap("large_hubs", "other_hubs")
        )
        .groupBy("line_id")
        .agg(F.count_distinct("other").alias("n_small"))
    )
    n_neighbours = F.zeroifnull("n_large") + F.zeroifnull("n_small")
    return (
        lines.join(_count_large_hub_neighbours(lines), "line_id", "left")
        .join(small_hub_counts, "line_id", "left")
        .select("line_id", n_neighbours.alias("n_neighbours"))
    )


def find_networks(history: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Group lines into networks, the connected components formed by shared hubs."""
    lines = endpoint_lines(endpoints)
    hubs = history.select("endpoint_id", "hub_code").dropna().distinct()
    memberships = materialize(
        hubs.join(lines, "endpoint_id").drop("endpoint_id").distinct()
    )
    line_components = with_component(
        lines.select("line_id").distinct(), "line_id", memberships
    )
    networks = line_components.groupBy("component").agg(
        F.min("line_id").alias("network_id"), F.count("*").alias("n_lines")
    )
    return (
        join_summary(line_components, networks, ["component"])
        .join(count_neighbours(memberships), "line_id", "left")
        .select("line_id", "network_id", "n_lines", "n_neighbours")
        .fillna({"n_neighbours": 0})
    )


def interconnect_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the networks in the stored history."""
    return find_networks(
        read_history(spark, data_dir), read_table(spark, data_dir, "endpoints")
    )


def _build_spare_capacity_edges(
    history: DataFrame, lines: DataFrame, n_days: int
) -> DataFrame:
    """Return line-to-hub and hub-to-line edges, weighted by spare capacity.

    Keeping hubs as nodes avoids cross joining each hub's deliveries with its receipts.
    """
    recent = history.filter(
        (F.col("post_date") >= lookback_start_date(history, n_days))
        & F.col("flow_ind").isin("D", "R")
    )
    reported = daily_readings(recent, "hub_code", "available_cap").filter(
        "available_cap IS NOT NULL"
    )
    line_node = F.concat(F.lit(_LINE_NODE), "line_id")
    hub_node = F.concat(F.lit(_HUB_NODE), "hub_code")
    is_delivery = F.col("flow_ind") == "D"
    return (
        latest_per_key(
            reported, POINT_KEY, ["post_date"], ["hub_code", "available_cap"]
        )
        .filter("available_cap > 0 AND hub_code IS NOT NULL")
        .join(lines, "endpoint_id")
        .groupBy(
            F.when(is_delivery, line_node).otherwise(hub_node).alias("node"),
            F.when(is_delivery, hub_node).otherwise(line_node).alias("target"),
        )
        .agg(F.max("available_cap").alias("capacity"))
    )


def find_spare_routes(
    history: DataFrame, endpoints: DataFrame, n_days: int = 7
) -> DataFrame:
    """Find the widest-path spare capacity from the line with the most readings to each other line.

    Each point uses its latest available capacity within the last ``n_days``. A route's
    capacity is that of its bottleneck edge; ``min_hops`` is the length of the shortest route.
    """
    lines = endpoint_lines(endpoints)
    origin_line = (
        history.groupBy("endpoint_id")
        .agg(F.count_distinct("reading_id").alias("n_readings"))
        .join(lines, "endpoint_id")
        .groupBy("line_id")
        .agg(F.sum("n_readings").alias("n_readings"))
        .orderBy(F.desc("n_readings"), "line_id")
        .first()
    )
    origin_id = origin_line.line_id if origin_line else None
    edges = _build_spare_capacity_edges(history, lines, n_days)
    routes = find_best_routes(edges, f"{_LINE_NODE}{origin_id}")
    return routes.filter(
        F.col("node").startswith(_LINE_NODE) & (F.col("hops") > 0)
    ).select(
        F.replace("node", F.lit(_LINE_NODE)).try_cast("long").alias("line_id"),
        F.lit(origin_id).cast("long").alias("origin_id"),
        F.col("width").alias("spare_cap"),
        (F.col("hops") / 2).cast("int").alias("min_hops"),
    )


def spare_capacity_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the highest-capacity routes in the last seven days of the stored history."""
    endpoints = read_table(spark, data_dir, "endpoints")
    return find_spare_routes(read_history(spark, data_dir), endpoints)
