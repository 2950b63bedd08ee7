"""Validate site configuration in the catalog and compute request success metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gasboard.operators.outcomes import read_outcomes
from gasboard.plans.loading import read_archive
from gasboard.sources.catalog import Catalog
from gasboard.sources.protocols import (
    ALL_PROTOCOLS,
    CSV_INDEX,
    CSV_SESSION,
    XLSX_POSTBACK,
)

# Postback form values that select the delivery or receipt workbook.
DIRECTIONS = ("rbDelivery", "rbReceipt")


def _is_blank(text: Column | str) -> Column:
    return F.coalesce(F.trim(text), F.lit("")) == ""


def _lacks_placeholder(template: Column, placeholder: str) -> Column:
    return ~F.coalesce(template, F.lit("")).contains(placeholder)


def check_catalog(catalog: Catalog) -> DataFrame:
    """Return each endpoint's first configuration ``problem`` that blocks requests, or null."""
    protocol = F.col("protocol")
    templates = F.col("url_templates")
    n_steps = ALL_PROTOCOLS.choose(lambda spec: len(spec.steps))
    lacks_url = (F.size(templates) < n_steps) | F.exists(
        F.slice(templates, 1, n_steps), _is_blank
    )
    requires_cycle = protocol.isin(CSV_SESSION.name, CSV_INDEX.name, XLSX_POSTBACK.name)
    postback_problem = (
        F.when(_lacks_placeholder(F.col("date_state"), "{date}"), "no_date_state")
        .when(_lacks_placeholder(F.col("cycle_state"), "{cycle}"), "no_cycle_state")
        .when(
            F.col("direction").isNull() | ~F.col("direction").isin(*DIRECTIONS),
            "bad_direction",
        )
    )
    problem = (
        F.when(protocol.isNull(), "unknown_site")
        .when(_is_blank("host") | _is_blank("endpoint_code"), "no_address")
        .when(templates.isNull() | lacks_url, "no_url")
        .when(requires_cycle & F.col("cycles").isNull(), "no_cycles")
        .when(
            (protocol == CSV_INDEX.name)
            & _lacks_placeholder(F.get(templates, 1), "{seq}"),
            "no_seq_slot",
        )
        .when(protocol == XLSX_POSTBACK.name, postback_problem)
    )
    sites = catalog.sites.join(catalog.cycles(), "protocol", "left")
    endpoint_configs = catalog.endpoints.join(sites, "site_id", "left")
    return endpoint_configs.select(
        "endpoint_id", "site_id", "protocol", problem.alias("problem")
    )


def catalog_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the catalog in a data folder or JSON file without making any HTTP calls."""
    return check_catalog(Catalog.read(spark, data_dir))


def score_sites(manifest: DataFrame) -> DataFrame:
    """Compute the request success rate and latest report arrival per site and gas day.

    ``delay_seconds`` is the time from the start of the latest report's run to its arrival.
    """
    is_success = F.col("error_code").isNull()
    arrival = F.struct("archived_at", "reply_id", "run_id", "started_at")
    delay_micros = F.unix_micros("last.archived_at") - F.unix_micros("last.started_at")
    return (
        manifest.groupBy("site_id", "post_date", "site_name")
        .agg(
            F.count_distinct("run_id").alias("n_runs"),
            F.count("*").alias("n_requests"),
            F.count_if(is_success).alias("n_succeeded"),
            F.max(F.when(is_success, arrival)).alias("last"),
        )
        .withColumns(
            {
                "success_share": F.col("n_succeeded") / F.col("n_requests"),
                "last_run_id": F.col("last.run_id"),
                "last_arrived_at": F.col("last.archived_at"),
                "delay_seconds": delay_micros / 1e6,
            }
        )
        .drop("last")
    )


def site_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a scorecard per site and gas day from the archived request outcomes."""
    return score_sites(read_outcomes(*read_archive(spark, data_dir)))
