"""Validate documents using their stated gas days and footer row counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gasboard.functions.cells import array_index_of
from gasboard.functions.dates import parse_date
from gasboard.functions.grids import DEFAULT_LAYOUT
from gasboard.operators.harmonizing import with_field_names
from gasboard.operators.sheets import row_width, sheet_height
from gasboard.sources.tables import read_table


def check_gas_days(reports: DataFrame, aliases: DataFrame) -> DataFrame:
    """Check that the dates in each report's gas-day column match the requested day."""
    report_key = ["report_id", "endpoint_id", "post_date"]
    reports = with_field_names(reports, aliases)
    day_counts = (
        reports.withColumn("day_pos", array_index_of("field_names", "gas_day"))
        .select(*report_key, "day_pos", F.explode_outer("data_rows").alias("cells"))
        .withColumn("day", parse_date(F.trim(F.get("cells", F.col("day_pos")))))
        .groupBy(*report_key, "day")
        .agg(F.count("day").alias("n_cells"))
    )
    is_wrong_day = F.col("day") != F.col("post_date")
    verdict = F.when(F.col("n_dated") == 0, "undated").when(
        F.col("n_wrong") > 0, "wrong_day"
    )
    return (
        day_counts.groupBy(*report_key)
        .agg(
            F.min_by("day", F.struct(-F.col("n_cells"), "day")).alias("stated_day"),
            F.sum("n_cells").alias("n_dated"),
            F.sum(F.when(is_wrong_day, F.col("n_cells")).otherwise(0)).alias("n_wrong"),
        )
        .withColumn("verdict", verdict.otherwise("ok"))
    )


def wrong_day_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the gas day of every parsed report."""
    aliases = read_table(spark, data_dir, "label_aliases")
    return check_gas_days(read_table(spark, data_dir, "parsed_reports"), aliases)


def check_footers(sheet_rows: DataFrame) -> DataFrame:
    """Reconcile each sheet's detail row count after flattening with its footer's ``Row count``.

    Flattening always drops four footer rows, so a shorter footer loses detail rows and a
    longer one leaves footer text in the data.
    """
    is_count_row = F.get("cells", 0).rlike(r"(?i)\A *row count *\z")
    stated_count = F.regexp_extract(F.get("cells", 1), r"\A *([0-9]{1,9}) *\z", 1)
    rows = sheet_rows.select(
        "sheet_id",
        "row_idx",
        row_width().alias("width"),
        F.when(is_count_row, F.col("row_idx")).alias("count_row"),
        F.when(is_count_row, stated_count.try_cast("int")).alias("stated"),
    )
    sheet_counts = rows.groupBy("sheet_id").agg(
        DEFAULT_LAYOUT.count_details(sheet_height(F.col("width"))).alias("kept_rows"),
        F.max_by("stated", "count_row").alias("stated_rows"),
    )
    verdict = (
        F.when(F.col("stated_rows").isNull(), "no_count")
        .when(F.col("kept_rows") < F.col("stated_rows"), "rows_lost")
        .when(F.col("kept_rows") > F.col("stated_rows"), "extra_rows")
    )
    return sheet_counts.withColumn("verdict", verdict.otherwise("ok"))


def sheet_footer_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the footer of every stored sheet."""
    return check_footers(read_table(spark, data_dir, "sheet_rows"))
