"""Protocols for downloading reports from sites. Add new protocols here.

A protocol declares its HTTP calls and the column expressions that parse the responses.
The expressions may use any column of a request: those of its run, site and endpoint,
``cycle_code`` and ``cycle_label``. Parsers can also use the response's ``content_type``, and
later steps can use the ``page_state`` extracted from the landing page.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gasboard.functions.binding import built_once, let
from gasboard.functions.charsets import decode_body
from gasboard.functions.dates import format_us_date
from gasboard.functions.delimited import read_delimited, skip_lines
from gasboard.functions.grids import read_workbook
from gasboard.functions.pages import (
    STATE_INPUTS,
    fill_template,
    find_posting,
    read_form_state,
    step_url,
)
from gasboard.sources.opening_pages import echo_form_state, follow_posting

Fields = Mapping[str, Column | str]
BodyReader = Callable[[Column], Column]
Completer = Callable[[dict, str], dict | None]


@dataclass(frozen=True)
class Step:
    """One HTTP call, to the site's URL template or, with ``follows_link``, to the page's link.

    Calls that depend on the landing page define ``complete``. During a session, this callback takes
    the planned call with its ``hints`` and the page text, and returns the call to send, or None to
    abort. A ``shared`` call has the same response for every request, so a job may cache it.
    """

    method: str
    body_kind: str
    headers: Callable[[], Fields] = dict
    form: Callable[[], Fields] = dict
    follows_link: bool = False
    complete: Completer | None = None
    hints: Callable[[], Fields] = dict
    shared: bool = False


@dataclass(frozen=True)
class Protocol:
    """How to fetch and parse a report from sites whose ``protocol`` column equals ``name``.

    ``read_report`` parses the last step's body into the struct of ``cells.report``.
    ``read_page`` parses the first step's body into the struct of ``page_result``.
    ``delimiter`` makes ``read_text`` ignore the site's ``field_sep`` and ``skip_lines``.
    """

    name: str
    steps: tuple[Step, ...]
    read_report: BodyReader
    read_page: BodyReader | None = None
    delimiter: str | None = None
    drops_unnamed: bool = False


def page_result(
    error: Column | None = None, link: Column | None = None, state: Column | None = None
) -> Column:
    """Build a landing page's parse result: an error, a link to follow, or form state to post."""
    return F.struct(
        F.lit(error).cast("string").alias("page_error"),
        F.lit(link).cast("string").alias("page_link"),
        F.lit(state).cast("map<string, string>").alias("page_state"),
    )


def decode_reply_body(body: Column) -> Column:
    """Decode a response body according to the row's ``content_type``."""
    return decode_body(body, F.col("content_type"))


def read_text(body: Column) -> Column:
    """Parse a delimited report using the request's ``field_sep`` and ``skip_lines``."""
    delimiter = F.substring(F.concat_ws("", "field_sep", F.lit(",")), 1, 1)
    return read_delimited(
        skip_lines(decode_reply_body(body), F.col("skip_lines")), delimiter
    )


def _read_index(body: Column) -> Column:
    posting = find_posting(decode_reply_body(body))
    return let(
        posting,
        lambda parsed: page_result(parsed["error_code"], link=parsed["download_url"]),
    )


def _read_form(body: Column) -> Column:
    form = read_form_state(decode_reply_body(body))
    return let(
        form, lambda parsed: page_result(parsed["error_code"], state=parsed["state"])
    )


def _day_form() -> Fields:
    day = format_us_date("post_date")
    # Field names must match the sites' download form exactly.
    return {"qry": "1", "B1": "Download", "frmEffectiveDt": day, "FRMENDDT": day}


def _day_form_headers() -> Fields:
    return {"Host": F.col("host"), "Origin": F.concat(F.lit("http://"), "host")}


def _query_form() -> Fields:
    day = format_us_date("post_date")
    # Field names must match the sites' query form exactly. Empty filters select all points.
    return {
        "MapID": "0",
        "submitflag": "true",
        "recordCount": "550",
        "recordLimit": "52000",
        "SSDStartDate": "06/15/2011",
        "tbGasFlowBeginDate": day,
        "tbGasFlowEndDate": day,
        "cycle": F.col("cycle_code"),
        "locationIDs": "",
        "reportType": "",
    }


def _session_headers() -> Fields:
    return {"Host": F.col("host"), "Referer": F.substring_index(step_url(0), "&", 1)}


def _query_headers() -> Fields:
    return {**_session_headers(), "Origin": F.concat(F.lit("https://"), "host")}


def _posting_hints() -> Fields:
    return {"day": format_us_date("post_date"), "cycle": F.col("cycle_label")}


def _postback_headers() -> Fields:
    return {"Referer": step_url(1)}


def _postback_form() -> Fields:
    date_state = fill_template(
        "date_state", date=F.date_format("post_date", "yyyy-M-dd")
    )
    cycle_state = fill_template("cycle_state", cycle="cycle_code")
    # Postback field names must match the page's control names exactly.
    return {
        **{input_id: F.col("page_state")[input_id] for input_id in STATE_INPUTS},
        "__ASYNCPOST": "true",
        "ctl00$WebSplitter1$tmpl1$ContentPlaceHolder1$HeaderBTN1$DownloadDDL": "EXCEL",
        "ctl00$WebSplitter1$tmpl1$ContentPlaceHolder1$HeaderBTN1$btnDownload.x": "50",
        "ctl00$WebSplitter1$tmpl1$ContentPlaceHolder1$HeaderBTN1$btnDownload.y": "11",
        "ctl00$WebSplitter1$tmpl1$ContentPlaceHolder1$location": F.col("direction"),
        "WebSplitter1_tmpl1_ContentPlaceHolder1_dtePickerBegin_clientState": date_state,
        "WebSplitter1_tmpl1_ContentPlaceHolder1_ddlCycleDD_clientState": cycle_state,
    }


TSV_FORM = Protocol(
    "tsv_form",
    (Step("POST", "tsv", _day_form_headers, _day_form),),
    read_text,
    delimiter="\t",
)
CSV_SESSION = Protocol(
    "csv_session",
    (
        Step("POST", "ack", _query_headers, _query_form),
        Step("GET", "ack", _session_headers),
        Step("GET", "csv", _session_headers),
    ),
    read_text,
    delimiter=",",
)
CSV_INDEX = Protocol(
    "csv_index",
    (
        Step("GET", "index", shared=True),
        Step(
            "GET",
            "csv",
            follows_link=True,
            complete=follow_posting,
            hints=_posting_hints,
        ),
    ),
    read_text,
    _read_index,
    delimiter=",",
    drops_unnamed=True,
)
XLSX_POSTBACK = Protocol(
    "xlsx_postback",
    (
        Step("GET", "form"),
        Step(
            "POST", "xlsx", _postback_headers, _postback_form, complete=echo_form_state
        ),
    ),
    read_workbook,
    _read_form,
)
# Fallback for sites with an undefined protocol: a single GET that returns delimited text.
CUSTOM = Protocol("custom", (Step("GET", "custom"),), read_text)

BUILT_IN = (TSV_FORM, CSV_SESSION, CSV_INDEX, XLSX_POSTBACK, CUSTOM)


def _as_map(fields: Fields) -> Column:
    pairs = [F.lit(item) for pair in fields.items() for item in pair]
    entries = F.create_map(*pairs).cast("map<string, string>")
    return (
        F.map_filter(entries, lambda _, value: value.isNotNull()) if fields else entries
    )


class ProtocolRegistry:
    """The protocols that a job supports. Each dispatch on protocol is a single CASE expression,
    so a job scans its input once regardless of the number of protocols.
    """

    def __init__(self, *protocols: Protocol):
        self._protocols = {protocol.name: protocol for protocol in protocols}
        self.fewest_steps = min(len(protocol.steps) for protocol in protocols)
        self.most_steps = max(len(protocol.steps) for protocol in protocols)

    def select(self, sites_df: DataFrame) -> DataFrame:
        """Filter to the sites that these protocols handle, and resolve their parsing options."""
        delimiter = self.choose(lambda protocol: protocol.delimiter)
        parse_options = {
            "field_sep": F.coalesce(delimiter, "field_sep"),
            "skip_lines": F.when(delimiter.isNull(), F.col("skip_lines")),
        }
        return sites_df.filter(self._handled_by(*self._protocols)).withColumns(
            parse_options
        )

    def completers(self) -> dict[tuple[str, int], Completer | None]:
        """Return each step's ``complete`` callback, keyed by protocol name and step number."""
        return {
            (name, step_no): step.complete
            for name, protocol in self._protocols.items()
            for step_no, step in enumerate(protocol.steps)
        }

    def choose(self, get_value: Callable[[Protocol], object]) -> Column:
        """Build a CASE expression that selects the literal or column for each row's protocol."""
        case_expr = F.when(F.lit(False), None)
        for name, protocol in self._protocols.items():
            if (value := get_value(protocol)) is not None:
                case_expr = case_expr.when(self._handled_by(name), value)
        return case_expr

    @built_once
    def call(self, step_no: int) -> Column:
        """Return ``struct<step, body_kind, http_method, url, headers, form, ...>``, or null."""

        def build_call(protocol: Protocol) -> Column | None:
            if step_no >= len(protocol.steps):
                return None
            step = protocol.steps[step_no]
            url = F.col("page_link") if step.follows_link else step_url(step_no)
            call = F.struct(
                F.lit(step_no).alias("step"),
                F.lit(step.body_kind).alias("body_kind"),
                F.lit(step.method).alias("http_method"),
                url.alias("url"),
                _as_map(step.headers()).alias("headers"),
                _as_map(step.form()).alias("form"),
                _as_map(step.hints()).alias("hints"),
                F.lit(step.shared).alias("shared"),
            )
            return F.when(url.isNotNull(), call) if step.follows_link else call

        return self.choose(build_call)

    def calls(self) -> Column:
        """Return all of a request's HTTP calls as an array."""
        return F.array_compact(F.array(*map(self.call, range(self.most_steps))))

    @built_once
    def read_page(self) -> Column:
        """Parse the ``body`` column as a landing page."""
        return self._read(lambda protocol: protocol.read_page).otherwise(page_result())

    @built_once
    def read_report(self) -> Column:
        """Parse the ``body`` column as a report."""
        return self._read(lambda protocol: protocol.read_report)

    @built_once
    def _handled_by(self, *names: str) -> Column:
        if CUSTOM.name not in names:
            return F.col("protocol").isin(*names)
        known_names = {*self._protocols, *(protocol.name for protocol in BUILT_IN)}
        return ~F.col("protocol").isin(sorted(known_names - set(names)))

    def _read(self, get_reader: Callable[[Protocol], BodyReader | None]) -> Column:
        protocols_by_reader: dict[BodyReader, list[str]] = {}
        for name, protocol in self._protocols.items():
            if reader := get_reader(protocol):
                protocols_by_reader.setdefault(reader, []).append(name)
        result = F.when(F.lit(False), None)
        for reader, names in protocols_by_reader.items():
            uses_reader = self._handled_by(*names)
            # Python UDFs are evaluated on every row, so null out the bodies of other protocols.
            result = result.when(
                uses_reader, reader(F.when(uses_reader, F.col("body")))
            )
        return result


ALL_PROTOCOLS = ProtocolRegistry(*BUILT_IN)
