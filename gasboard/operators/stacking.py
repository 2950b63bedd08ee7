"""Union reports by column label, allowing their columns to differ in number and order."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gasboard.functions.binding import let
from gasboard.functions.cells import count_rows, array_index_of, value_of
from gasboard.operators.grouping import join_summary
from gasboard.operators.ordering import with_prefix_sum
from gasboard.operators.reports import explode_report_rows, explode_row_cells
from gasboard.sources.tables import read_table

MAX_WIDE_COLUMNS = 2000


def _first_label_occurrences(
    reports: DataFrame, by: Sequence[str], order: Sequence[str]
) -> DataFrame:
    labels = reports.select(
        *by, *order, F.posexplode("col_names").alias("col_pos", "col_name")
    )
    return labels.groupBy(*by, "col_name").agg(
        F.min(F.struct(*order, "col_pos")).alias("seen")
    )


def stack_headers(
    reports: DataFrame, by: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return each group's ``header``: the distinct labels of its reports, in first-seen order."""
    ordered_labels = F.sort_array(F.collect_list(F.struct("seen", "col_name")))[
        "col_name"
    ]
    return (
        _first_label_occurrences(reports, by, order)
        .groupBy(*by)
        .agg(ordered_labels.alias("header"))
    )


def align_rows_to_header(header: Column) -> Column:
    """Align a report's ``data_rows`` to ``header``, filling missing columns with nulls."""

    def reorder_cells(positions: Column) -> Column:
        return F.transform(
            "data_rows", lambda row: F.transform(positions, lambda idx: F.get(row, idx))
        )

    return let(
        F.transform(header, lambda label: array_index_of("col_names", label)),
        reorder_cells,
    )


def stack_reports(
    reports: DataFrame, by: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Union each group's rows under its combined ``col_names``, numbered by ``line_no``.

    Only the per-report row counts are sorted, so a group of any size stays distributed.
    """
    row_counts = reports.select(*by, *order, count_rows("data_rows").alias("n_rows"))
    offsets = with_prefix_sum(
        row_counts, by, order, "first_line", F.col("n_rows")
    ).drop("n_rows")
    headers = join_summary(offsets, stack_headers(reports, by, order), by)
    positions = F.transform(
        "header", lambda label: array_index_of("col_names", label)
    ).alias("places")
    join_keys = [*by, *order]
    return explode_report_rows(
        reports.join(headers, join_keys), *join_keys, "first_line", "header", positions
    ).select(
        *join_keys,
        (F.col("first_line") + F.col("row_idx")).alias("line_no"),
        F.col("header").alias("col_names"),
        F.transform("places", lambda idx: F.get("cells", idx)).alias("cells"),
    )


def distinct_labels(
    reports: DataFrame, order: Sequence[str], limit: int = MAX_WIDE_COLUMNS
) -> list[str]:
    """Return the distinct labels in first-seen order, raising if there are more than ``limit``."""
    label_rows = (
        _first_label_occurrences(reports, [], order).orderBy("seen").take(limit + 1)
    )
    if len(label_rows) > limit:
        raise ValueError(f"more than {limit} labels: name those wanted, or allow more")
    return [row.col_name for row in label_rows]


def column_names(labels: Iterable[str], reserved: Iterable[str]) -> list[str]:
    """Return a unique column name per label. Spark ignores case, so collisions get ``_1``, ``_2``."""
    used_names = {name.lower() for name in reserved}
    names = []
    for label in labels:
        candidates = itertools.chain(
            [label], (f"{label}_{suffix}" for suffix in itertools.count(1))
        )
        names.append(
            next(name for name in candidates if name.lower() not in used_names)
        )
        used_names.add(names[-1].lower())
    return names


def to_wide_table(
    reports: DataFrame,
    keys: Sequence[str],
    labels: Sequence[str] | None = None,
    types: Mapping[str, str] | None = None,
    max_labels: int = MAX_WIDE_COLUMNS,
) -> DataFrame:
    """Union reports into a wide table with ``keys``, ``row_idx`` and one column per label.

    If ``labels`` is omitted, runs a Spark job to discover them in ``keys`` order, and raises if
    there are more than ``max_labels``. Columns are strings unless overridden in ``types``.
    """
    labels = (
        distinct_labels(reports, keys, max_labels) if labels is None else list(labels)
    )
    header = F.lit(labels).cast("array<string>")
    positions = F.transform(
        header, lambda label: array_index_of("col_names", label)
    ).alias("places")
    names = column_names(labels, [*keys, "row_idx"])
    cells = (
        value_of(F.get("cells", F.col("places")[idx])).cast(
            (types or {}).get(label, "string")
        )
        for idx, label in enumerate(labels)
    )
    rows = explode_report_rows(reports, *keys, positions).select(
        *keys, "row_idx", *cells
    )
    return rows.toDF(*keys, "row_idx", *names)


def union_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the reports of each batch, returning one row per line and batch column."""
    reports = read_table(spark, data_dir, "parsed_reports")
    cells = explode_row_cells(
        stack_reports(reports, ["batch_id"], ["endpoint_id", "report_id"])
    )
    return cells.withColumn("cell", value_of(F.col("cell"))).select(
        "batch_id", "line_no", "col_pos", "report_id", "col_name", "cell"
    )
