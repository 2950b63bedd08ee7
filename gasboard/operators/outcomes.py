"""Resolve each request to a parsed report or an error, using the archived replies.

Each reply body is shuffled once, in the aggregation that selects the latest attempt per call.
That aggregation does not depend on the catalog. The narrow request rows are then shuffled to
match the partitioning of the bodies.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gasboard.functions.binding import expand
from gasboard.functions.cells import count_rows
from gasboard.functions.replies import ATTEMPT_ORDER, reply_error
from gasboard.operators.planning import REQUEST_KEY, plan_requests
from gasboard.operators.replies import CALL_KEY, LAST_REPLY_COLUMNS, with_last_reply
from gasboard.operators.reports import clean_reports
from gasboard.sources.catalog import Catalog
from gasboard.sources.protocols import ALL_PROTOCOLS, ProtocolRegistry, page_result
from gasboard.sources.tables import validate_schema

REQUEST_DETAILS = [
    *REQUEST_KEY,
    "job_id",
    "site_id",
    "site_name",
    "web_url",
    "post_date",
    "cycle_no",
    "started_at",
]
DOWNLOAD_DETAILS = ["reply_id", "fetched_at", "archived_at"]
REPORT_CONTENT = ["col_names", "col_positions", "data_rows"]


def _failure_struct(step: Column | int | None, error: Column) -> Column:
    """Return ``struct<error_code, failed_step>``, or null if there is no error."""
    failed_step = F.lit(step).cast("int").alias("failed_step")
    return F.when(error.isNotNull(), F.struct(error.alias("error_code"), failed_step))


def _resolve_final_replies(
    first_replies: DataFrame, replies: DataFrame, protocols: ProtocolRegistry
) -> DataFrame:
    """Replace the first reply of each multi-step request with the reply to its final step.

    Parses the initial page and records the first ``failure`` before the final step. If the final
    step follows a link, only a reply from that URL is matched.
    """
    steps = range(1, protocols.most_steps)
    later_replies = replies.filter(F.col("step").between(steps[0], steps[-1]))
    attempt = F.struct(*ATTEMPT_ORDER, reply_error().alias("call_error"), "url")
    latest_attempts = later_replies.groupBy(*REQUEST_KEY).agg(
        F.array(
            [F.max(F.when(F.col("step") == step, attempt)) for step in steps]
        ).alias("decided")
    )
    failures = [
        F.col("failure"),
        _failure_struct(0, F.coalesce("call_error", "page_error")),
    ]
    for step in steps[:-1]:
        reply = F.get("decided", step - 1)
        error = F.when(reply.isNull(), "no_response").otherwise(reply["call_error"])
        failures.append(F.when(F.col("last_step") > step, _failure_struct(step, error)))
    final_url = F.get("decided", F.col("last_step") - 1)["url"]
    final_call_cols = {
        "failure": F.coalesce(*failures),
        "step": F.col("last_step"),
        "url": F.when(F.col("follows_link"), F.col("page_link")).otherwise(final_url),
    }
    pages = expand(first_replies, protocols.read_page()).drop("body")
    calls = (
        pages.join(latest_attempts, REQUEST_KEY, "left")
        .withColumns(final_call_cols)
        .drop(*LAST_REPLY_COLUMNS)
    )
    return with_last_reply(calls, later_replies, CALL_KEY).drop(
        "decided", "step", "url"
    )


def read_outcomes(
    runs: DataFrame,
    catalog: Catalog,
    replies: DataFrame,
    protocols: ProtocolRegistry = ALL_PROTOCOLS,
) -> DataFrame:
    """Return one row per request with its ``REQUEST_DETAILS`` and outcome.

    A successful request has the ``REPORT_CONTENT`` with missing values as nulls, the counts
    ``n_rows`` and ``n_values``, and the ``DOWNLOAD_DETAILS`` of the source reply. A failed request
    has the ``error_code`` and ``failed_step`` of its first error.
    """
    replies = validate_schema(replies, "replies")
    requests = plan_requests(runs, catalog, protocols).withColumns(
        {
            "last_step": protocols.choose(lambda protocol: len(protocol.steps) - 1),
            "follows_link": protocols.choose(
                lambda protocol: protocol.steps[-1].follows_link
            ),
            "drops_unnamed": protocols.choose(lambda protocol: protocol.drops_unnamed),
            "failure": _failure_struct(None, F.col("error_code")),
        }
    )
    first_replies = with_last_reply(requests, replies.filter("step = 0"), REQUEST_KEY)
    final_reply_dfs = []
    if protocols.fewest_steps == 1:
        final_reply_dfs.append(
            expand(first_replies.filter("last_step = 0"), page_result())
        )
    if protocols.most_steps > 1:
        final_reply_dfs.append(
            _resolve_final_replies(
                first_replies.filter("last_step > 0"), replies, protocols
            )
        )

    is_readable = F.col("failure").isNull() & F.col("call_error").isNull()
    report = F.when(is_readable, protocols.read_report()).alias("report")
    failure = _failure_struct(
        F.col("last_step"), F.coalesce("call_error", "report.error_code")
    )
    reports = expand(
        reduce(DataFrame.unionByName, final_reply_dfs), F.struct(report)
    ).withColumns(
        {
            "failure": F.coalesce("failure", failure),
            "col_names": F.col("report.col_names"),
            "data_rows": F.col("report.data_rows"),
        }
    )
    return clean_reports(reports, F.col("drops_unnamed")).select(
        *REQUEST_DETAILS,
        *DOWNLOAD_DETAILS,
        "failure.*",
        count_rows("report.data_rows").alias("n_rows"),
        count_rows(F.array_compact(F.flatten("data_rows"))).alias("n_values"),
        *REPORT_CONTENT,
    )
