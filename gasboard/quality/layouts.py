"""Detect schema drift in reports and cluster similar layouts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gasboard.functions.binding import expand
from gasboard.functions.cells import UNNAMED, normalize_label, array_index_of
from gasboard.operators.graphs import with_component
from gasboard.operators.grouping import join_summary
from gasboard.operators.ordering import with_previous
from gasboard.sources.tables import read_table
from gasboard.workspace import materialize


def _label_change(label: Column) -> Column:
    old_pos = array_index_of("old_names", label)
    new_pos = array_index_of("col_names", label)
    change_kind = (
        F.when(old_pos < 0, "added")
        .when(new_pos < 0, "removed")
        .when(
            array_index_of("shared_old", label) != array_index_of("shared_new", label),
            "moved",
        )
    )
    return F.struct(
        label.alias("col_name"),
        change_kind.alias("change_kind"),
        F.when(old_pos >= 0, old_pos).alias("old_pos"),
        F.when(new_pos >= 0, new_pos).alias("new_pos"),
    )


def find_drift(reports: DataFrame) -> DataFrame:
    """List the labels added, removed or moved since the endpoint's previous report.

    A label counts as moved if its position among the labels common to both reports changed.
    """
    layouts = reports.select("endpoint_id", "fetched_at", "report_id", "col_names")
    previous = F.struct(
        F.col("report_id").alias("previous_report_id"),
        F.col("col_names").alias("old_names"),
    )
    changed_layouts = (
        with_previous(
            layouts, ["endpoint_id"], ["fetched_at", "report_id"], "before", previous
        )
        .select("*", "before.*")
        .filter("old_names != col_names")
    )
    shared_labels = F.struct(
        F.array_intersect("old_names", "col_names").alias("shared_old"),
        F.array_intersect("col_names", "old_names").alias("shared_new"),
    )
    return (
        expand(changed_layouts, shared_labels)
        .select(
            "*",
            F.inline(
                F.transform(F.array_union("old_names", "col_names"), _label_change)
            ),
        )
        .filter("change_kind IS NOT NULL")
        .select(
            "report_id",
            "col_name",
            "endpoint_id",
            "previous_report_id",
            "change_kind",
            "old_pos",
            "new_pos",
        )
    )


def layout_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the layout changes in the parsed reports."""
    return find_drift(read_table(spark, data_dir, "parsed_reports"))


def group_layouts(reports: DataFrame) -> DataFrame:
    """Cluster similar layouts into families that can share one label mapping.

    A layout is the set of a report's named labels, ignoring case and surrounding spaces. Two
    layouts are similar if they overlap and each has at most one label that the other lacks.
    Removing at most one label from each then yields a common subset (``core``). Layouts are
    linked into connected components through these subsets, avoiding pairwise comparison.
    """
    named = F.filter("col_names", lambda label: ~label.startswith(UNNAMED))
    labels = F.sort_array(
        F.array_distinct(F.transform(named, lambda label: normalize_label(label)))
    )
    reports = reports.select("report_id", labels.alias("labels"))
    layouts = materialize(
        reports.groupBy("labels").agg(F.min("report_id").alias("layout_id"))
    )

    subsets = F.transform("labels", lambda label: F.array_remove("labels", label))
    match_keys = (
        layouts.select(
            "layout_id", F.explode(F.concat(F.array("labels"), subsets)).alias("core")
        )
        .filter(F.size("core") > 0)
        .withColumn("core", F.sha2(F.to_json("core"), 256))
    )
    clustered = with_component(layouts, "layout_id", match_keys)
    families = clustered.groupBy("component").agg(
        F.min("layout_id").alias("family_id"), F.count("*").alias("n_layouts")
    )
    return reports.join(
        join_summary(clustered, families, ["component"]), "labels"
    ).select("report_id", "layout_id", "family_id", "n_layouts")


def layout_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the layout and family of every parsed report."""
    return group_layouts(read_table(spark, data_dir, "parsed_reports"))
