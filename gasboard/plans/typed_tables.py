"""Publish each endpoint's reports with their original labels and a common inferred schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gasboard.functions.cells import is_value
from gasboard.operators.column_types import infer_common_types
from gasboard.operators.grouping import join_summary
from gasboard.operators.reports import explode_report_columns
from gasboard.operators.stacking import MAX_WIDE_COLUMNS, to_wide_table
from gasboard.sinks.store import Replace, Store
from gasboard.sources.tables import read_table

_VALUE_COLUMNS = {
    "bigint": "long_value",
    "double": "double_value",
    "boolean": "bool_value",
    "string": "text_value",
}


def publish_typed(reports: DataFrame, destination: Store) -> None:
    """Infer a schema per endpoint and write the ``schemas`` and ``reports`` tables."""
    destination.commit(
        Replace(
            "schemas",
            infer_common_types(reports, ["endpoint_id"]),
            sort_by=["endpoint_id"],
        ),
        Replace("reports", reports, sort_by=["endpoint_id"]),
    )


def endpoint_table(
    store: Store,
    endpoint_id: int,
    labels: list[str] | None = None,
    max_labels: int = MAX_WIDE_COLUMNS,
) -> DataFrame:
    """Return one endpoint's published rows as a wide table with one typed column per label.

    If ``labels`` is omitted, includes all labels and raises ``ValueError`` if there are more
    than ``max_labels``.
    """
    endpoint_filter = F.col("endpoint_id") == endpoint_id
    schema = (
        store.read("schemas").filter(endpoint_filter).orderBy("col_pos", "col_name")
    )
    if labels is not None:
        schema = schema.filter(F.col("col_name").isin(labels))
        max_labels = len(labels)
    fields = schema.take(max_labels + 1)
    if len(fields) > max_labels:
        raise ValueError(
            f"more than {max_labels} labels: name those wanted, or allow more"
        )
    keys = ["report_id", "post_date", "cycle_no"]
    types = {field.col_name: field.data_type for field in fields}
    return to_wide_table(
        store.read("reports").filter(endpoint_filter),
        keys,
        labels or list(types),
        types,
    )


def typed_cells(store: Store) -> DataFrame:
    """Return all published values, each cast into the value column for its inferred type.

    Types are looked up by endpoint and label.
    """
    types = F.map_from_entries(F.collect_list(F.struct("col_name", "data_type")))
    schemas = store.read("schemas").groupBy("endpoint_id").agg(types.alias("types"))
    reports = join_summary(store.read("reports"), schemas, ["endpoint_id"]).withColumn(
        "types", F.transform("col_names", lambda label: F.col("types")[label])
    )
    cells = explode_report_columns(reports, "report_id", "endpoint_id", "types").select(
        "*",
        F.get("types", F.col("col_pos")).alias("data_type"),
        F.posexplode("cells").alias("row_idx", "cell"),
    )
    value_columns = (
        F.when(F.col("data_type") == data_type, F.col("cell").cast(data_type)).alias(
            name
        )
        for data_type, name in _VALUE_COLUMNS.items()
    )
    return cells.filter(is_value(F.col("cell"))).select(
        "report_id", "row_idx", "col_name", "endpoint_id", "data_type", *value_columns
    )


def typed_report_tables(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Publish the parsed reports with inferred schemas and return their typed values."""
    store = Store(spark, destination)
    publish_typed(read_table(spark, data_dir, "parsed_reports"), store)
    return typed_cells(store)
