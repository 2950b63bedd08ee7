"""Entity resolution for meters whose codes and names change over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gasboard.functions.cells import normalize_label
from gasboard.operators.graphs import with_component
from gasboard.operators.grouping import join_summary
from gasboard.operators.readings import read_history
from gasboard.workspace import materialize


def identify_meters(history: DataFrame) -> DataFrame:
    """Assign one canonical ``meter_loc`` to an endpoint's codes linked transitively by name."""
    date_range_aggs = [
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
    ]
    code_name_pairs = materialize(
        history.filter("loc IS NOT NULL")
        .groupBy("endpoint_id", "loc", "loc_name")
        .agg(
            F.min("post_date").alias("first_day"), F.max("post_date").alias("last_day")
        )
        .withColumns(
            {
                "code": F.concat_ws("/", "endpoint_id", "loc"),
                "name": normalize_label("loc_name"),
            }
        )
    )
    codes = with_component(
        code_name_pairs.groupBy("code", "endpoint_id", "loc").agg(*date_range_aggs),
        "code",
        code_name_pairs.filter("name != ''").select("code", "endpoint_id", "name"),
    )
    meters = codes.groupBy("component").agg(
        F.min("loc").alias("meter_loc"), F.count("*").alias("n_codes"), *date_range_aggs
    )
    members = codes.select("component", "endpoint_id", "loc")
    return join_summary(members, meters, ["component"]).drop("component")


def point_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every meter in the stored history to its canonical identifier."""
    return identify_meters(read_history(spark, data_dir))
