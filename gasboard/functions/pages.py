"""Extract a posting URL or form state from a landing page for the follow-up request.

These expressions reference request columns such as ``post_date`` and ``host``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gasboard.functions.binding import let
from gasboard.functions.cells import array_index_of
from gasboard.functions.dates import format_us_date
from gasboard.functions.markup import inputs, links

# IDs of the hidden inputs that a postback must resubmit, mapped to internal field names.
STATE_INPUTS = {
    "__VIEWSTATE": "view_state",
    "__VIEWSTATEGENERATOR": "view_state_generator",
    "__EVENTVALIDATION": "event_validation",
    "__EVENTTARGET": "event_target",
    "__EVENTARGUMENT": "event_argument",
}


def fill_template(template: Column | str, **replacements: Column | str) -> Column:
    """Replace each ``{placeholder}`` literally, in argument order. Other braces are preserved."""
    for placeholder, value in replacements.items():
        template = F.replace(template, F.lit(f"{{{placeholder}}}"), value)
    return template


def step_url(step: Column | int) -> Column:
    """Return the URL for a request step, or null if the site has no template for it."""
    return fill_template(
        F.get("url_templates", step), host="host", code="endpoint_code"
    )


def download_url(seq_no: Column) -> Column:
    """Return the download URL for a posting on the request's site."""
    return fill_template(step_url(1), seq=seq_no)


def parse_sequence_no(href: Column) -> Column:
    """Extract the sequence number: the first run of digits in ``href``, with leading zeros."""
    return F.regexp_substr(href, F.lit("[0-9]+"))


def first_line(text: Column) -> Column:
    return F.substring_index(text, "\n", 1)


def matches_posting(link_text: Column, day_text: Column, cycle_label: Column) -> Column:
    """Check whether a link's first line contains the gas day and, after it, the cycle label."""
    line = first_line(link_text)
    after_day = F.substr(line, F.position(day_text, line) + F.length(day_text))
    return line.contains(day_text) & after_day.contains(cycle_label)


def find_posting(page: Column) -> Column:
    """Find the first link matching the request's gas day and cycle, ignoring later matches.

    Returns ``struct<anchor_pos, seq_no, download_url, error_code>``. The error code is
    ``no_posting`` if no link matches, or ``bad_href`` if its URL has no sequence number.
    """

    def find_first_match(context: Column) -> Column:
        def is_match(link: Column) -> Column:
            return matches_posting(link["text"], context["day"], F.col("cycle_label"))

        def to_result(position: Column) -> Column:
            seq_no = parse_sequence_no(F.get(context["links"], position)["href"])
            error = F.when(position < 0, "no_posting").when(seq_no.isNull(), "bad_href")
            return F.struct(
                F.when(position >= 0, position).alias("anchor_pos"),
                seq_no.alias("seq_no"),
                download_url(seq_no).alias("download_url"),
                error.alias("error_code"),
            )

        return let(
            array_index_of(F.transform(context["links"], is_match), F.lit(True)),
            to_result,
        )

    return let(
        F.struct(links(page).alias("links"), format_us_date("post_date").alias("day")),
        find_first_match,
    )


def read_form_state(page: Column) -> Column:
    """Extract the value of the first input matching each ID in ``STATE_INPUTS``.

    Returns ``struct<state, error_code>``, where ``state`` maps ID to value. If any input
    is missing, ``state`` is null and the error code is ``missing_form_field``.
    """
    ids = F.lit(list(STATE_INPUTS))

    def extract_state(fields: Column) -> Column:
        values = F.transform(
            ids, lambda x: F.get(fields["value"], array_index_of(fields["id"], x))
        )
        is_complete = F.size(F.array_except(ids, fields["id"])) == 0
        return F.struct(
            F.when(is_complete, F.map_from_arrays(ids, values)).alias("state"),
            F.when(~is_complete, "missing_form_field").alias("error_code"),
        )

    return let(inputs(page), extract_state)
