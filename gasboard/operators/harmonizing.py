"""Map site-specific column labels to a common, typed capacity schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gasboard.functions.binding import expand
from gasboard.functions.cells import (
    blank_to_null,
    normalize_label,
    parse_quantity,
    array_indices,
    value_of,
)
from gasboard.operators.reports import explode_report_rows
from gasboard.workspace import materialize

QUANTITIES = ["design_cap", "operating_cap", "scheduled_qty", "available_cap"]
FIELDS = [
    "loc",
    "flow_ind",
    "loc_name",
    "loc_zone",
    "hub_code",
    *QUANTITIES,
    "qty_reason",
]


def with_field_names(reports: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add ``field_names``: the canonical field for each column label, or null if unmapped.

    Aliases are joined to the distinct layouts, which are then joined back to the reports. The
    layouts are materialized first so Spark knows their size before deciding to shuffle reports.
    """
    ordered_fields = F.sort_array(F.collect_list(F.struct("col_pos", "field_name")))[
        "field_name"
    ]
    layouts = materialize(
        reports.select("col_names")
        .distinct()
        .select("col_names", F.posexplode("col_names").alias("col_pos", "col_name"))
        .join(aliases, normalize_label("col_name") == F.col("label_key"), "left")
        .groupBy("col_names")
        .agg(ordered_fields.alias("field_names"))
    )
    joined_df = reports.join(layouts, "col_names", "left")
    return joined_df.withColumn("field_names", F.coalesce("field_names", F.array()))


def harmonize(
    reports: DataFrame, aliases: DataFrame, *columns: str, stacked: bool = False
) -> DataFrame:
    """Return each report row with ``columns``, ``row_idx``, the ``FIELDS`` and a ``problem``.

    If several labels map to one field, the leftmost is used. For reports ``stacked`` from several
    layouts, the row's leftmost non-null value is used. ``problem`` is ``no_key`` if the meter or
    flow direction is missing, or ``bad_number`` if a quantity is not an integer. Only invalid
    rows retain their original ``col_names`` and ``cells``, for the quarantine.
    """

    def get_field_positions(field: str) -> Column:
        names = F.col("field_names")
        matches = F.filter(array_indices(names), lambda pos: F.get(names, pos) == field)
        return (matches if stacked else F.get(matches, 0)).alias(field)

    field_positions = F.struct(*map(get_field_positions, FIELDS)).alias("places")
    df = explode_report_rows(
        with_field_names(reports, aliases), *columns, "col_names", field_positions
    )

    def clean_cell(pos: Column) -> Column:
        return blank_to_null(F.trim(value_of(F.get("cells", pos))))

    def get_field_text(field: str) -> Column:
        positions = F.col("places")[field]
        return (
            F.get(F.array_compact(F.transform(positions, clean_cell)), 0)
            if stacked
            else clean_cell(positions)
        )

    df = expand(
        df,
        F.struct(*(get_field_text(field).alias(f"{field}_text") for field in FIELDS)),
    )
    typed_cols = {field: F.col(f"{field}_text") for field in FIELDS}
    typed_cols |= {field: parse_quantity(typed_cols[field]) for field in QUANTITIES}
    typed_cols["flow_ind"] = F.upper(typed_cols["flow_ind"])
    df = expand(
        df, F.struct(*(value.alias(field) for field, value in typed_cols.items()))
    )

    parse_failures = [
        F.col(f"{name}_text").isNotNull() & F.col(name).isNull() for name in QUANTITIES
    ]
    problem = F.when(F.col("loc").isNull() | F.col("flow_ind").isNull(), "no_key").when(
        F.greatest(*parse_failures), "bad_number"
    )
    raw_cols = (
        F.when(problem.isNotNull(), F.col(name)).alias(name)
        for name in ("col_names", "cells")
    )
    return df.select(*columns, "row_idx", *FIELDS, problem.alias("problem"), *raw_cols)


def filter_accepted(harmonized_df: DataFrame) -> DataFrame:
    """Return the harmonized rows that passed validation."""
    return harmonized_df.filter("problem IS NULL").drop("problem", "col_names", "cells")


def filter_quarantined(harmonized_df: DataFrame) -> DataFrame:
    """Return the harmonized rows that failed validation, with their original cells."""
    return harmonized_df.filter("problem IS NOT NULL")


def label_usage(reports: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return each ``label_key`` in use, with ``n_reports`` and its ``field_name`` if mapped."""
    label_keys = F.array_distinct(
        F.transform("col_names", lambda label: normalize_label(label))
    )
    used_labels = reports.select(F.explode(label_keys).alias("label_key"))
    counts = used_labels.groupBy("label_key").agg(F.count("*").alias("n_reports"))
    return counts.join(aliases, "label_key", "left")
