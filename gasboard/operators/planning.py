"""Plan scrape runs, their requests, and each request's URLs and form data.

A run queries one site for one gas day and cycle. A request pairs a run with one endpoint of
that site, and a call is one step of a request.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gasboard.functions.binding import expand
from gasboard.functions.dates import utc_date
from gasboard.operators.ordering import with_prefix_sum
from gasboard.sources.catalog import Catalog
from gasboard.sources.protocols import ALL_PROTOCOLS, ProtocolRegistry, page_result
from gasboard.sources.tables import validate_schema, read_table

REQUEST_KEY = ["run_id", "endpoint_id"]
DEFAULT_CYCLE = 1

# Default date range for backfill queries.
BACKFILL_END = date(2022, 8, 26)
BACKFILL_DAYS = 90


def date_range(end_date: date, days_back: int) -> Column:
    """Return an array of dates from ``days_back`` days before ``end_date`` through ``end_date``."""
    if days_back < 0:
        raise ValueError("days_back must not be negative")
    return F.sequence(F.lit(end_date - timedelta(days_back)), F.lit(end_date))


def plan_daily_runs(
    sites: DataFrame,
    end_date: date,
    days_back: int,
    *,
    job_id: str,
    started_at: datetime,
    cycle_no: int | None = None,
) -> DataFrame:
    """Plan one run per site for ``end_date`` and each of the preceding ``days_back`` days."""
    days = F.explode(date_range(end_date, days_back))
    run_params = sites.select(
        "site_id", days.alias("post_date"), F.lit(cycle_no).alias("cycle_no")
    )
    return build_runs(run_params, job_id=job_id, started_at=started_at)


def build_runs(
    run_params: DataFrame, *, job_id: str, started_at: datetime
) -> DataFrame:
    """Build runs from ``(site_id, post_date, cycle_no)``. Run IDs are deterministic per job."""
    return run_params.withColumn("cycle_no", F.col("cycle_no").cast("int")).withColumns(
        {
            "run_id": F.shiftrightunsigned(
                F.xxhash64(F.lit(job_id), "site_id", "post_date", "cycle_no"), 1
            ),
            "job_id": F.lit(job_id),
            "started_at": F.lit(started_at),
        }
    )


def with_default_gas_day(runs: DataFrame) -> DataFrame:
    """Fill a null ``post_date`` with the UTC date of ``started_at``."""
    return runs.withColumn("post_date", F.coalesce("post_date", utc_date("started_at")))


def plan_requests(
    runs: DataFrame, catalog: Catalog, protocols: ProtocolRegistry = ALL_PROTOCOLS
) -> DataFrame:
    """Expand runs into one request per endpoint, with the run, site and endpoint columns.

    A protocol without cycles ignores the run's cycle. Otherwise a null cycle defaults to
    ``DEFAULT_CYCLE``, and an unknown cycle sets ``error_code`` to ``bad_cycle``. Runs that have
    an ``endpoint_id`` column, such as those from a retry queue, request only that endpoint.
    """
    validate_schema(runs, "scrape_runs")
    join_keys = (
        ["site_id", "endpoint_id"] if "endpoint_id" in runs.columns else ["site_id"]
    )
    dated_runs = with_default_gas_day(runs).select(
        *join_keys, "run_id", "job_id", "post_date", "cycle_no", "started_at"
    )
    has_cycles = F.col("cycles").isNotNull()
    cycle_no = F.when(has_cycles, F.coalesce("cycle_no", F.lit(DEFAULT_CYCLE)))
    cycle = F.try_element_at("cycles", cycle_no)
    cycle_cols = {
        "cycle_no": cycle_no,
        "cycle_code": cycle["cycle_code"],
        "cycle_label": cycle["cycle_label"],
        "error_code": F.when(has_cycles & cycle.isNull(), "bad_cycle"),
    }
    return (
        dated_runs.join(protocols.select(catalog.sites), "site_id")
        .join(catalog.cycles(), "protocol", "left")
        .withColumns(cycle_cols)
        .drop("cycles")
        .join(catalog.endpoints, join_keys)
    )


def valid_requests(
    runs: DataFrame, catalog: Catalog, protocols: ProtocolRegistry = ALL_PROTOCOLS
) -> DataFrame:
    """Return the requests that have no planning error."""
    return (
        plan_requests(runs, catalog, protocols)
        .filter("error_code IS NULL")
        .drop("error_code")
    )


def read_requests(
    spark: SparkSession, data_dir: str, protocols: ProtocolRegistry = ALL_PROTOCOLS
) -> DataFrame:
    """Return the valid requests for all runs in ``data_dir``."""
    runs = read_table(spark, data_dir, "scrape_runs")
    return valid_requests(runs, Catalog.read(spark, data_dir), protocols)


def planned_calls(
    requests: DataFrame, protocols: ProtocolRegistry = ALL_PROTOCOLS
) -> DataFrame:
    """Return each request's calls, with only the values known before any page is parsed."""
    return expand(requests, page_result()).select(
        *REQUEST_KEY, F.inline(protocols.calls())
    )


def endpoint_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the endpoints to scrape, numbered in the order a site's reports are unioned."""
    catalog = Catalog.read(spark, data_dir)
    numbered = with_prefix_sum(
        catalog.endpoints, ["site_id"], ["endpoint_id"], "place", F.lit(1)
    )
    return (
        numbered.join(ALL_PROTOCOLS.select(catalog.sites), "site_id")
        .join(catalog.cycles(), "protocol", "left")
        .select(
            "endpoint_id",
            "site_name",
            "protocol",
            F.col("place").cast("int").alias("endpoint_pos"),
            "endpoint_code",
            "host",
            "direction",
            ALL_PROTOCOLS.choose(lambda protocol: protocol.steps[-1].body_kind).alias(
                "body_format"
            ),
            F.size("url_templates").alias("n_steps"),
            F.col("cycles").isNotNull().alias("takes_cycle"),
        )
    )


def request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every request with its resolved gas day and cycle."""
    runs = read_table(spark, data_dir, "scrape_runs")
    return plan_requests(runs, Catalog.read(spark, data_dir)).select(
        *REQUEST_KEY,
        "site_name",
        "protocol",
        "post_date",
        "cycle_no",
        "cycle_code",
        "cycle_label",
        "error_code",
    )


def request_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the HTTP method, URL and routing headers of every planned call."""
    headers = (
        F.col("headers")[name].alias(f"{name.lower()}_header")
        for name in ("Host", "Origin", "Referer")
    )
    calls = planned_calls(read_requests(spark, data_dir))
    return calls.select(*REQUEST_KEY, "step", "http_method", "url", *headers)


def request_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the form fields submitted by each request's first call, if any."""
    fields = F.explode(ALL_PROTOCOLS.call(0)["form"]).alias("field_name", "field_value")
    return read_requests(spark, data_dir).select(*REQUEST_KEY, fields)
