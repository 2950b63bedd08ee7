"""Slow Python reference implementation of document parsing, sharing no code with the library."""

import codecs
import csv
import io
import itertools
import re
import zipfile
from collections import defaultdict
from datetime import UTC, date, datetime, timedelta
from email.message import Message
from functools import cache
from html.parser import HTMLParser
from unittest.mock import ANY
from xml.dom import minidom

import pyarrow.parquet as pq
from pandas._libs.parsers import STR_NA_VALUES

STATE_FIELD_IDS = [
    "__VIEWSTATE",
    "__VIEWSTATEGENERATOR",
    "__EVENTVALIDATION",
    "__EVENTTARGET",
    "__EVENTARGUMENT",
]
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

csv.field_size_limit(1 << 30)


class ScrapeError(Exception):
    """Raised for an invalid document or a failed HTTP call. The message is the error code."""


@cache
def table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def value(cell):
    return None if cell in STR_NA_VALUES else cell


def get_cell(row, position):
    return row[position] if position < len(row) else None


def get_call_error(reply):
    if reply is None:
        return "no_response"
    if reply["transport_error"] is not None or reply["status"] is None:
        return "transport"
    return "http_status" if 400 <= reply["status"] <= 599 else None


def read_distinct_replies(data_dir):
    return list(
        {reply["reply_id"]: reply for reply in table(data_dir, "replies")}.values()
    )


def read_usable_replies(data_dir, *kinds):
    usable = (
        reply for reply in read_distinct_replies(data_dir) if not get_call_error(reply)
    )
    return [reply for reply in usable if not kinds or reply["body_kind"] in kinds]


def decode(body, content_type):
    header = Message()
    header["Content-Type"] = content_type or "application/octet-stream"
    default_charset = "latin-1" if header.get_content_maintype() == "text" else "utf-8"
    try:
        charset = codecs.lookup(header.get_content_charset(default_charset)).name
    except LookupError:
        charset = "utf-8"
    return (
        (body or b"")
        .decode(charset, "replace")
        .removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}")
    )


def decode_reply(reply):
    return decode(reply["body"], reply["content_type"])


def deduplicate_labels(labels):
    unique_labels = []
    for label in labels:
        name, suffix = label, 0
        while name in unique_labels:
            suffix += 1
            name = f"{label}.{suffix}"
        unique_labels.append(name)
    return unique_labels


def build_header_labels(header):
    labels = [label or f"Unnamed: {pos}" for pos, label in enumerate(header)]
    seen = set()
    for pos in sorted(range(len(header)), key=lambda pos: not header[pos]):
        if labels[pos] in seen:
            candidates = (f"{labels[pos]}.{suffix}" for suffix in itertools.count(1))
            labels[pos] = next(name for name in candidates if name not in labels)
        seen.add(labels[pos])
    return labels


def parse_delimited_text(text, delimiter=","):
    """Parse delimited text into column labels and rows padded to the header width."""
    lines = [*io.StringIO(text, newline=""), "\n"]
    reader = csv.reader(lines, delimiter=delimiter)
    records, start = [], 0
    for record in reader:
        raw_record = "".join(lines[start : reader.line_num])
        start = reader.line_num
        if raw_record.strip("\r\n").strip(" " if delimiter == "\t" else " \t"):
            # Only a record with an unterminated quote can consume the trailing sentinel line.
            if start == len(lines):
                raise ScrapeError("bad_row")
            records.append(record)
    if not records:
        raise ScrapeError("empty_body")
    header, *rows = records
    if any(any(row[len(header) :]) for row in rows):
        raise ScrapeError("bad_row")
    labels = build_header_labels(header)
    return labels, [[get_cell(row, pos) for pos in range(len(labels))] for row in rows]


class Page(HTMLParser):
    def __init__(self, text):
        super().__init__()
        self.links = []
        self.inputs = {}
        self.in_link = False
        self.feed(text)
        self.close()

    def handle_starttag(self, tag, attrs):
        attributes = dict(reversed(attrs))
        if tag == "a":
            self.links.append([attributes.get("href"), ""])
            self.in_link = True
        elif tag == "input":
            self.inputs.setdefault(attributes.get("id"), attributes.get("value"))

    def handle_endtag(self, tag):
        self.in_link = self.in_link and tag != "a"

    def handle_data(self, data):
        if self.in_link:
            self.links[-1][1] += data

    def state(self):
        if not all(input_id in self.inputs for input_id in STATE_FIELD_IDS):
            raise ScrapeError("missing_form_field")
        return {input_id: self.inputs[input_id] for input_id in STATE_FIELD_IDS}

    def matches(self, request):
        pattern = (
            f".*{request['post_date']:%m/%d/%Y}.*{re.escape(request['cycle_label'])}"
        )
        return [
            (pos, *link)
            for pos, link in enumerate(self.links)
            if re.match(pattern, link[1])
        ]


def extract_first_digits(href):
    return next(iter(re.findall("[0-9]+", href or "")), None)


def _extract_text(element, tag):
    return "".join(
        node.data for el in element.getElementsByTagName(tag) for node in el.childNodes
    )


def read_sample_workbook(body):
    """Read a sample workbook into ``{(row, column): text}``, treating styles 1 and 2 as dates."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(body or b""))
    except zipfile.BadZipFile as error:
        raise ScrapeError("bad_workbook") from error

    def read_elements(part, tag):
        if f"xl/{part}" not in archive.namelist():
            return []
        return minidom.parseString(archive.read(f"xl/{part}")).getElementsByTagName(tag)

    shared_strings = [
        _extract_text(item, "t") for item in read_elements("sharedStrings.xml", "si")
    ]
    sheet_id = read_elements("workbook.xml", "sheet")[0].getAttribute("sheetId")
    grid = {}
    for cell in read_elements(f"worksheets/sheet{sheet_id}.xml", "c"):
        cell_type = cell.getAttribute("t")
        raw_value = _extract_text(cell, "v")
        ref = cell.getAttribute("r")
        if cell_type in ("s", "inlineStr"):
            text = (
                shared_strings[int(raw_value)]
                if raw_value
                else _extract_text(cell, "t")
            )
        elif cell_type == "e" or not raw_value:
            text = None
        elif cell_type == "b":
            text = str(raw_value == "1")
        elif cell.getAttribute("s") in ("1", "2"):
            text = str(
                datetime(1899, 12, 30)
                + timedelta(seconds=round(float(raw_value) * 86400))
            )
        else:
            text = repr(float(raw_value)).removesuffix(".0")
        if text:
            grid[int(ref[1:]) - 1, ord(ref[0]) - ord("A")] = text
    return grid


def flatten(grid):
    """Return a sheet's labels and rows, given its non-empty cells as ``{(row, column): text}``."""
    n_rows = max((row + 1 for row, _ in grid), default=0)
    if n_rows <= 8:
        raise ScrapeError("short_sheet")
    n_cols = max(column + 1 for _, column in grid)
    rows = [
        [value(grid.get((row, pos))) for pos in range(n_cols)] for row in range(n_rows)
    ]
    metadata = {
        label: cell for label, cell in zip(rows[0], rows[1], strict=True) if label
    }
    labels = [label or f"Unnamed: {pos}" for pos, label in enumerate(rows[3])]
    return deduplicate_labels([*metadata, *labels]), [
        [*metadata.values(), *row] for row in rows[4:-4]
    ]


def iter_cells(labels, rows):
    for row_idx, row in enumerate(rows):
        for col_pos, label in enumerate(labels):
            yield row_idx, col_pos, label, row[col_pos]


def count_non_null_values(rows):
    return sum(value(cell) is not None for row in rows for cell in row)


def build_step_url(request, step, seq_no="{seq}"):
    url = get_cell(request["url_templates"], step)
    replacements = {
        "{host}": request["host"],
        "{code}": request["endpoint_code"],
        "{seq}": seq_no,
    }
    for placeholder, text in replacements.items():
        url = url and url.replace(placeholder, text)
    return url


def get_latest_reply(request, step, url=ANY):
    attempts = (
        row for row in request["replies"] if row["step"] == step and url == row["url"]
    )
    return max(
        attempts, key=lambda row: (row["fetched_at"], row["reply_id"]), default=None
    )


def _iter_requests(data_dir):
    sites = {site["site_id"]: site for site in table(data_dir, "sites")}
    cycles = {
        (row["protocol"], row["cycle_no"]): row
        for row in table(data_dir, "cycle_codes")
    }
    endpoints = defaultdict(list)
    replies = defaultdict(list)
    for endpoint in table(data_dir, "endpoints"):
        endpoints[endpoint["site_id"]].append(endpoint)
    for reply in read_distinct_replies(data_dir):
        replies[reply["run_id"], reply["endpoint_id"]].append(reply)
    for run in table(data_dir, "scrape_runs"):
        for endpoint in endpoints[run["site_id"]] if run["site_id"] in sites else ():
            request = run | endpoint | sites[run["site_id"]]
            request["post_date"] = run["post_date"] or run["started_at"].date()
            request["replies"] = replies[run["run_id"], endpoint["endpoint_id"]]
            request["cycle_no"] = None
            if any(protocol == request["protocol"] for protocol, _ in cycles):
                request["cycle_no"] = 1 if run["cycle_no"] is None else run["cycle_no"]
                cycle = cycles.get((request["protocol"], request["cycle_no"]))
                request |= cycle or {"error_code": "bad_cycle"}
            yield defaultdict(lambda: None, request)


def _replay_request(request):
    """Return a request's labels and rows, updating ``request`` in place to record progress."""

    def require_reply(step, url=ANY):
        request["failed_step"] = step
        reply = get_latest_reply(request, step, url)
        if error := get_call_error(reply):
            raise ScrapeError(error)
        request.update(
            {name: reply[name] for name in ("reply_id", "fetched_at", "archived_at")}
        )
        return reply

    text = decode_reply(require_reply(0))
    match request["protocol"]:
        case "tsv_form":
            return parse_delimited_text(text, "\t")
        case "csv_session":
            require_reply(1)
            return parse_delimited_text(decode_reply(require_reply(2)))
        case "xlsx_postback":
            request["state"] = Page(text).state()
            return flatten(read_sample_workbook(require_reply(1)["body"]))
        case "csv_index":
            request["matches"] = Page(text).matches(request)
            if not request["matches"]:
                raise ScrapeError("no_posting")
            request["anchor_pos"], href, _ = request["matches"][0]
            request["seq_no"] = extract_first_digits(href)
            if not request["seq_no"]:
                raise ScrapeError("bad_href")
            request["download_url"] = build_step_url(request, 1, request["seq_no"])
            return parse_delimited_text(
                decode_reply(require_reply(1, request["download_url"]))
            )
    lines = list(io.StringIO(text, newline=""))[max(request["skip_lines"] or 0, 0) :]
    return parse_delimited_text("".join(lines), (request["field_sep"] or ",")[0])


@cache
def outcomes(data_dir, wait=timedelta.max):
    """Return every request as a dict, with its error or its ``labels`` and ``cells``.

    Replies archived more than ``wait`` after their run started are ignored.
    """
    requests = list(_iter_requests(data_dir))
    for request in requests:
        labels, rows, start = [], [], request["started_at"]
        request["replies"] = [
            r for r in request["replies"] if r["archived_at"] - start <= wait
        ]
        try:
            if not request["error_code"]:
                labels, rows = _replay_request(request)
                request["failed_step"] = None
        except ScrapeError as error:
            request["error_code"] = str(error)
        drop_unnamed = request["protocol"] == "csv_index"
        columns = [
            label
            for label in labels
            if not (drop_unnamed and label.startswith("Unnamed"))
        ]
        cells = [
            (*cell[:3], value(cell[3]))
            for cell in iter_cells(labels, rows)
            if cell[2] in columns
        ]
        n_values = sum(cell[3] is not None for cell in cells)
        request.update(labels=columns, cells=cells, n_rows=len(rows), n_values=n_values)
    return requests


def select_fields(record, field_names):
    return tuple(record[name] for name in field_names.split())


@cache
def saved_files(data_dir):
    """Return every saved file as a dict, with its parsed file name and its rows or error."""
    files = [defaultdict(lambda: None, file) for file in table(data_dir, "saved_files")]
    for file in files:
        pattern = r"(.+)_data_(\d{4}-\d\d-\d\d)_(\d{1,10})(?:\.(\d{1,6}))?\.csv"
        name_match = re.fullmatch(pattern, file["file_name"], re.ASCII | re.DOTALL)
        try:
            file["post_date"] = date.fromisoformat(name_match[2] if name_match else "")
            file["site_name"] = name_match[1]
            micros = int(name_match[3] + (name_match[4] or "").ljust(6, "0"))
            file["saved_at"] = EPOCH + timedelta(microseconds=micros)
            file["labels"], file["rows"] = parse_delimited_text(file["csv_text"])
        except ValueError:
            file["error_code"] = "bad_name"
        except ScrapeError as error:
            file["error_code"] = str(error)
    return sorted(
        files, key=lambda file: (file["saved_at"] or EPOCH, file["file_name"])
    )


@cache
def daily_readings(data_dir):
    def sort_key(row):
        return (
            row["post_date"],
            row["cycle_no"] or 0,
            row["fetched_at"],
            row["reading_id"],
        )

    rows = sorted(table(data_dir, "capacity_history"), key=sort_key)
    latest_by_key = {
        select_fields(row, "endpoint_id loc flow_ind post_date"): row for row in rows
    }
    return [row for key, row in latest_by_key.items() if None not in key]
