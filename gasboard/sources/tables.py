"""Input table schemas, with helpers to read the tables and validate them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    # One row per website.
    "sites": {
        "site_id": "bigint",
        "site_name": "string",
        "protocol": "string",
        "web_url": "string",
        "url_templates": "array<string>",
        "date_state": "string",
        "cycle_state": "string",
        "field_sep": "string",
        "skip_lines": "int",
    },
    # One row per report that a site offers.
    "endpoints": {
        "endpoint_id": "bigint",
        "site_id": "bigint",
        "endpoint_code": "string",
        "host": "string",
        "direction": "string",
    },
    # The code and label of each nomination cycle, per protocol.
    "cycle_codes": {
        "protocol": "string",
        "cycle_no": "int",
        "cycle_code": "string",
        "cycle_label": "string",
    },
    # Maps trimmed, lowercase report labels to canonical field names.
    "label_aliases": {
        "label_key": "string",
        "field_name": "string",
    },
    # One row per requested scrape of a site's reports for a gas day and cycle.
    "scrape_runs": {
        "run_id": "bigint",
        "job_id": "string",
        "site_id": "bigint",
        "post_date": "date",
        "cycle_no": "int",
        "started_at": "timestamp",
    },
    # The raw response archive: one row per HTTP call attempt. May contain duplicates.
    "replies": {
        "reply_id": "bigint",
        "run_id": "bigint",
        "endpoint_id": "bigint",
        "step": "int",
        "body_kind": "string",
        "url": "string",
        "status": "int",
        "content_type": "string",
        "body": "binary",
        "set_cookies": "array<struct<cookie_name:string,cookie_value:string>>",
        "transport_error": "string",
        "elapsed_ms": "int",
        "fetched_at": "timestamp",
        "archived_at": "timestamp",
    },
    # Workbook cell values, one row per sheet row.
    "sheet_rows": {
        "sheet_id": "bigint",
        "row_idx": "int",
        "endpoint_id": "bigint",
        "post_date": "date",
        "cycle_no": "int",
        "cells": "array<string>",
    },
    # Text reports parsed into cells, one row per report.
    "parsed_reports": {
        "report_id": "bigint",
        "batch_id": "bigint",
        "endpoint_id": "bigint",
        "post_date": "date",
        "cycle_no": "int",
        "fetched_at": "timestamp",
        "col_names": "array<string>",
        "data_rows": "array<array<string>>",
    },
    # CSV files saved by previous runs.
    "saved_files": {
        "file_name": "string",
        "modified_at": "timestamp",
        "csv_text": "string",
    },
    # Typed report rows appended by previous loads. May contain duplicates.
    "capacity_history": {
        "reading_id": "bigint",
        "endpoint_id": "bigint",
        "post_date": "date",
        "cycle_no": "int",
        "loc": "string",
        "loc_name": "string",
        "loc_zone": "string",
        "flow_ind": "string",
        "hub_code": "string",
        "design_cap": "bigint",
        "operating_cap": "bigint",
        "scheduled_qty": "bigint",
        "available_cap": "bigint",
        "qty_reason": "string",
        "fetched_at": "timestamp",
        "loaded_at": "timestamp",
    },
}


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong data type."""


def schema_ddl(table: str) -> str:
    """Return a table's declared schema as a DDL string."""
    return ", ".join(
        f"{name} {data_type}" for name, data_type in SCHEMAS[table].items()
    )


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet`` with its declared schema, without triggering a job."""
    return spark.read.schema(schema_ddl(table)).parquet(f"{data_dir}/{table}.parquet")


def read_checked(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table and validate its inferred schema against the declared schema."""
    return validate_schema(spark.read.parquet(f"{data_dir}/{table}.parquet"), table)


def validate_schema(df: DataFrame, table: str) -> DataFrame:
    """Select the columns of ``table`` from ``df``, or raise a SchemaError listing mismatches."""
    actual, expected = dict(df.dtypes), SCHEMAS[table]
    mismatches = [
        f"{name} should be {data_type} but is {actual.get(name, 'missing')}"
        for name, data_type in expected.items()
        if actual.get(name) != data_type
    ]
    if mismatches:
        raise SchemaError(f"{table}: {'; '.join(mismatches)}")
    return df if list(actual) == list(expected) else df.select(*expected)
