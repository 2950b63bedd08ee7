"""Brute-force expected results for queries that SQL cannot express, each named after its query."""

import itertools
import re
from collections import Counter, defaultdict
from datetime import date, timedelta

from tests import plain
from tests.plain import (
    ScrapeError,
    Page,
    outcomes,
    select_fields,
    decode_reply,
    read_usable_replies,
)

REQUEST_KEY = "run_id endpoint_id"
PROTOCOLS = ("tsv_form", "csv_session", "csv_index", "xlsx_postback")
QUANTITIES = ("design_cap", "operating_cap", "scheduled_qty", "available_cap")


def _valid_requests(data_dir, protocol=None):
    requests = (req for req in outcomes(data_dir) if req["error_code"] != "bad_cycle")
    return [req for req in requests if protocol in (None, req["protocol"])]


def _oldest_first(requests):
    return sorted(
        requests, key=lambda request: select_fields(request, "started_at run_id")
    )


def decode_replies(data_dir):
    for reply in read_usable_replies(data_dir):
        if reply["body_kind"] != "xlsx":
            text = decode_reply(reply)
            yield reply["reply_id"], text, text.count("\N{REPLACEMENT CHARACTER}")


def parse_delimited(data_dir):
    for reply in read_usable_replies(data_dir, "csv", "tsv"):
        try:
            report = plain.parse_delimited_text(
                decode_reply(reply), "\t" if reply["body_kind"] == "tsv" else ","
            )
            yield from (
                (reply["reply_id"], *cell, None) for cell in plain.iter_cells(*report)
            )
        except ScrapeError as error:
            yield reply["reply_id"], -1, -1, None, None, str(error)


def workbook_cells(data_dir):
    for reply in read_usable_replies(data_dir, "xlsx"):
        try:
            for position, cell in plain.read_sample_workbook(reply["body"]).items():
                yield reply["reply_id"], *position, cell, None
        except ScrapeError as error:
            yield reply["reply_id"], -1, -1, None, str(error)


def flatten_sheets(data_dir):
    grids = defaultdict(dict)
    for row in plain.table(data_dir, "sheet_rows"):
        for col_idx, cell in enumerate(row["cells"] or ()):
            if cell:
                grids[row["sheet_id"]][row["row_idx"], col_idx] = cell
    for sheet_id, grid in grids.items():
        if max(grid)[0] >= 8:
            yield from (
                (sheet_id, *cell) for cell in plain.iter_cells(*plain.flatten(grid))
            )


def unexpected_bodies(data_dir):
    for reply in read_usable_replies(data_dir, "csv", "tsv", "custom", "xlsx"):
        text = decode_reply(reply).lstrip(" \t\r\n").lower()
        detected_kind = (
            "html" if text.startswith(("<!doctype html", "<html")) else "text"
        )
        if not text:
            detected_kind = "empty"
        elif reply["body"].startswith(b"PK\x03\x04"):
            detected_kind = "zip"
        if detected_kind != ("zip" if reply["body_kind"] == "xlsx" else "text"):
            yield *select_fields(
                reply, "reply_id run_id endpoint_id body_kind"
            ), detected_kind


def page_anchors(data_dir):
    for reply in read_usable_replies(data_dir, "index"):
        for anchor_pos, link in enumerate(Page(decode_reply(reply)).links):
            yield reply["reply_id"], anchor_pos, *link


def form_state(data_dir):
    for reply in read_usable_replies(data_dir, "form"):
        try:
            yield reply["reply_id"], *Page(decode_reply(reply)).state().values(), None
        except ScrapeError as error:
            yield reply["reply_id"], *[None] * 5, str(error)


def postback_forms(data_dir):
    control_prefix = "ctl00$WebSplitter1$tmpl1$ContentPlaceHolder1$"
    client_prefix = "WebSplitter1_tmpl1_ContentPlaceHolder1_"
    for request in _valid_requests(data_dir, "xlsx_postback"):
        if not request["state"]:
            continue
        day, date_state, cycle_state = select_fields(
            request, "post_date date_state cycle_state"
        )
        form = request["state"] | {
            "__ASYNCPOST": "true",
            f"{control_prefix}HeaderBTN1$DownloadDDL": "EXCEL",
            f"{control_prefix}HeaderBTN1$btnDownload.x": "50",
            f"{control_prefix}HeaderBTN1$btnDownload.y": "11",
            f"{control_prefix}location": request["direction"],
            f"{client_prefix}dtePickerBegin_clientState": date_state
            and date_state.replace("{date}", f"{day.year}-{day.month}-{day.day:02}"),
            f"{client_prefix}ddlCycleDD_clientState": cycle_state
            and cycle_state.replace("{cycle}", request["cycle_code"]),
        }
        for name, value in form.items():
            if value is not None:
                yield *select_fields(request, REQUEST_KEY), name, value


def first_posting(data_dir):
    for request in _valid_requests(data_dir, "csv_index"):
        error = request["error_code"] if request["failed_step"] == 0 else None
        yield *select_fields(
            request, "run_id endpoint_id anchor_pos seq_no download_url"
        ), error


def match_postings(data_dir):
    for request in _valid_requests(data_dir, "csv_index"):
        for anchor_pos, href, text in request["matches"] or ():
            yield *select_fields(
                request, REQUEST_KEY
            ), anchor_pos, plain.extract_first_digits(href), text


def posting_catalog(data_dir):
    sites = {site["site_id"]: site for site in plain.table(data_dir, "sites")}
    url_templates = {
        endpoint["endpoint_id"]: plain.build_step_url(
            endpoint | sites[endpoint["site_id"]], 1
        )
        for endpoint in plain.table(data_dir, "endpoints")
        if endpoint["site_id"] in sites
    }
    downloads = {
        select_fields(r, "endpoint_id url")
        for r in read_usable_replies(data_dir)
        if r["step"] == 1
    }
    postings = defaultdict(dict)
    for reply in read_usable_replies(data_dir, "index"):
        for href, text in Page(decode_reply(reply)).links:
            if plain.extract_first_digits(href) and re.match(
                r".*\d\d/\d\d/\d{4}", text, re.ASCII
            ):
                pages = postings[reply["endpoint_id"], plain.extract_first_digits(href)]
                pages.setdefault(select_fields(reply, "fetched_at reply_id"), text)
    for (endpoint_id, seq_no), pages in postings.items():
        url = (url_templates.get(endpoint_id) or "").replace("{seq}", seq_no)
        page_stats = min(pages)[0], max(pages)[0], len(pages)
        yield endpoint_id, seq_no, pages[max(pages)], *page_stats, (
            endpoint_id,
            url,
        ) in downloads


def _replay_session(request):
    cookie_jar = {}
    n_steps = {"csv_session": 3, "xlsx_postback": 2}.get(request["protocol"], 1)
    urls = [plain.build_step_url(request, step) for step in range(n_steps)]
    for step, url in enumerate(urls):
        reply = url and plain.get_latest_reply(request, step, url)
        cookie_header = "; ".join(
            f"{name}={value}" for name, value in sorted(cookie_jar.items())
        )
        status, body = select_fields(reply, "status body") if reply else (None, None)
        yield step, url, cookie_header, status, (
            None if body is None else len(body)
        ), plain.get_call_error(reply)
        if plain.get_call_error(reply):
            return
        cookies = (
            tuple(cookie.values()) for cookie in reply["set_cookies"] or () if cookie
        )
        cookie_jar.update(cookie for cookie in cookies if None not in cookie)
        if step == 0 and request["protocol"] == "xlsx_postback":
            if set(plain.STATE_FIELD_IDS) - set(Page(decode_reply(reply)).inputs):
                return
        elif step == 0 and request["protocol"] == "csv_index":
            matches = Page(decode_reply(reply)).matches(request)
            seq_no = matches and plain.extract_first_digits(matches[0][1])
            if seq_no and plain.build_step_url(request, 1):
                urls.append(plain.build_step_url(request, 1, seq_no))


def fetch_sessions(data_dir):
    for request in _valid_requests(data_dir):
        yield from (
            (*select_fields(request, REQUEST_KEY), *call)
            for call in _replay_session(request)
        )


def _cells(requests, fields):
    return [
        (*select_fields(request, fields), *cell)
        for request in requests
        for cell in request["cells"]
    ]


def tsv_form_reports(data_dir):
    return _cells(_valid_requests(data_dir, "tsv_form"), "run_id endpoint_id post_date")


def csv_session_reports(data_dir):
    return _cells(
        _valid_requests(data_dir, "csv_session"),
        "run_id endpoint_id post_date cycle_no",
    )


def csv_index_reports(data_dir):
    return _cells(
        _valid_requests(data_dir, "csv_index"), "run_id endpoint_id post_date cycle_no"
    )


def xlsx_postback_reports(data_dir):
    return _cells(
        _valid_requests(data_dir, "xlsx_postback"),
        "run_id endpoint_id post_date cycle_no",
    )


def custom_source_reports(data_dir):
    custom_requests = [
        request
        for request in _valid_requests(data_dir)
        if request["protocol"] not in PROTOCOLS
    ]
    return _cells(custom_requests, "run_id endpoint_id post_date")


def load_all_sources(data_dir):
    request_fields = "run_id endpoint_id job_id site_name web_url post_date cycle_no"
    for request in outcomes(data_dir):
        yield select_fields(
            request, f"{request_fields} error_code failed_step n_rows n_values"
        )


def save_run_files(data_dir):
    requests_by_run = defaultdict(list)
    for request in sorted(
        outcomes(data_dir), key=lambda request: request["endpoint_id"]
    ):
        requests_by_run[
            select_fields(request, "run_id site_name post_date started_at")
        ].append(request)
    for (run_id, site_name, post_date, started_at), requests in requests_by_run.items():
        file_name = f"{site_name}_data_{post_date}_{started_at.timestamp()}.csv"
        header = list(
            dict.fromkeys(label for req in requests for label in req["labels"])
        )
        row_offset = 0
        for request in requests:
            for row_idx, _, label, cell in request["cells"]:
                if cell:
                    yield run_id, file_name, row_offset + row_idx, header.index(
                        label
                    ), label, cell
            row_offset += request["n_rows"]


def _backfilled_days(data_dir):
    best_requests = {}
    for request in sorted(
        _oldest_first(outcomes(data_dir)), key=lambda req: not req["error_code"]
    ):
        if request["cycle_no"] in (1, None):
            best_requests[select_fields(request, "endpoint_id post_date")] = request
    site_ids = {site["site_id"] for site in plain.table(data_dir, "sites")}
    for endpoint in sorted(
        plain.table(data_dir, "endpoints"), key=lambda row: row["endpoint_id"]
    ):
        for days_back in range(91) if endpoint["site_id"] in site_ids else ():
            key = endpoint["endpoint_id"], date(2022, 8, 26) - timedelta(days_back)
            yield key, best_requests.get(
                key, {"run_id": None, "error_code": "no_response", "n_rows": 0}
            )


def backfill_reports(data_dir):
    return [
        (*key, *select_fields(req, "run_id error_code n_rows"))
        for key, req in _backfilled_days(data_dir)
    ]


def backfill_files(data_dir):
    requests_by_file = defaultdict(list)
    for _, request in _backfilled_days(data_dir):
        if not request["error_code"]:
            requests_by_file[
                select_fields(request, "site_id post_date site_name")
            ].append(request)
    for (site_id, post_date, site_name), requests in requests_by_file.items():
        file_name = f"{site_name}_data_{post_date}_{max(req['started_at'] for req in requests).timestamp()}.csv"
        header = dict.fromkeys(label for req in requests for label in req["labels"])
        non_empty_counts = Counter(
            label for req in requests for _, _, label, cell in req["cells"] if cell
        )
        n_rows = sum(request["n_rows"] for request in requests)
        for col_pos, label in enumerate(header):
            yield site_id, post_date, col_pos, file_name, label, n_rows, non_empty_counts[
                label
            ]


def site_scorecard(data_dir):
    requests_by_site_day = defaultdict(list)
    for request in outcomes(data_dir):
        requests_by_site_day[
            select_fields(request, "site_id post_date site_name")
        ].append(request)
    for key, requests in requests_by_site_day.items():
        successful = [request for request in requests if not request["error_code"]]
        arrival = None, None, None
        if successful:
            latest = max(
                successful,
                key=lambda request: select_fields(request, "archived_at reply_id"),
            )
            delay = latest["archived_at"] - latest["started_at"]
            arrival = (
                *select_fields(latest, "run_id archived_at"),
                delay.total_seconds(),
            )
        n_runs = len({request["run_id"] for request in requests})
        yield *key, n_runs, len(requests), len(successful), len(successful) / len(
            requests
        ), *arrival


def retry_queue(data_dir):
    attempts_by_key = defaultdict(list)
    for request in _oldest_first(_valid_requests(data_dir)):
        attempts_by_key[
            *select_fields(request, "endpoint_id post_date"), request["cycle_no"] or 0
        ].append(request)
    for key, attempts in attempts_by_key.items():
        if all(request["error_code"] for request in attempts):
            yield *key, len(attempts), attempts[0]["started_at"], *select_fields(
                attempts[-1], "run_id error_code"
            )


def _quantity(text):
    if re.fullmatch(r"[+-]?(\d+|\d{1,3}(,\d{3})+)(\.0+)?", text, re.ASCII):
        number = int(text.split(".")[0].replace(",", ""))
        return number if -(2**63) <= number < 2**63 else None
    return None


def _typed_rows(data_dir):
    aliases = dict(
        tuple(alias.values()) for alias in plain.table(data_dir, "label_aliases")
    )
    for request in _oldest_first(outcomes(data_dir)):
        for row_idx, cells in itertools.groupby(request["cells"], lambda cell: cell[0]):
            row = defaultdict(lambda: None)
            for _, _, label, cell in cells:
                field = aliases.get(label.strip(" ").lower())
                row.setdefault(field, (cell or "").strip(" ") or None)
            raw_quantities = [row.get(field) for field in QUANTITIES]
            has_key = row.get("loc") and row.get("flow_ind")
            if has_key and all(
                _quantity(text) is not None for text in raw_quantities if text
            ):
                row |= {
                    field: row[field] and _quantity(row[field]) for field in QUANTITIES
                }
                yield request, row | {
                    "flow_ind": row["flow_ind"].upper(),
                    "row_idx": row_idx,
                }


def refresh_capacity_table(data_dir):
    latest_by_key = {}
    for request, row in _typed_rows(data_dir):
        point_key = request["endpoint_id"], *select_fields(row, "loc flow_ind")
        key = *point_key, request["post_date"], request["cycle_no"] or 0
        latest_by_key[key] = (
            *key,
            request["run_id"],
            row["loc_name"],
            *map(row.get, QUANTITIES),
        )
    return latest_by_key.values()


def archive_readings(data_dir):
    first_ids, next_id = {}, 1
    for *request, n_rows in sorted(
        select_fields(req, f"{REQUEST_KEY} n_rows") for req in outcomes(data_dir)
    ):
        first_ids[*request], next_id = next_id, next_id + n_rows
    for request, row in _typed_rows(data_dir):
        yield (
            first_ids[select_fields(request, REQUEST_KEY)] + row["row_idx"],
            *select_fields(request, "endpoint_id post_date cycle_no"),
            *select_fields(row, "loc loc_name loc_zone flow_ind hub_code"),
            *map(row.get, QUANTITIES),
            row["qty_reason"],
            request["fetched_at"],
        )


def migrate_saved_files(data_dir):
    def normalize_loc(code):
        return code.removesuffix(".0").lstrip("0")

    aliases = dict(
        tuple(alias.values()) for alias in plain.table(data_dir, "label_aliases")
    )
    site_names = dict(
        select_fields(site, "site_id site_name")
        for site in plain.table(data_dir, "sites")
    )
    site_ids = dict(
        select_fields(endpoint, "endpoint_id site_id")
        for endpoint in plain.table(data_dir, "endpoints")
    )
    points = defaultdict(set)
    for reading in plain.daily_readings(data_dir):
        endpoint_id, loc, flow_ind = select_fields(reading, "endpoint_id loc flow_ind")
        points[
            site_names.get(site_ids.get(endpoint_id)), normalize_loc(loc), flow_ind
        ].add((endpoint_id, loc))
    for file in plain.saved_files(data_dir):
        for row_idx, cells in enumerate(file["rows"] or ()):
            row = defaultdict(lambda: None)
            for label, cell in zip(file["labels"], cells, strict=True):
                field = aliases.get(label.strip(" ").lower())
                row[field] = row[field] or (plain.value(cell) or "").strip(" ") or None
            loc = row["loc"]
            flow_ind = row["flow_ind"] and row["flow_ind"].upper()
            matches = points[file["site_name"], loc and normalize_loc(loc), flow_ind]
            error_code = ("unknown_point", None, "ambiguous")[min(len(matches), 2)]
            if any(
                row[field] and _quantity(row[field]) is None for field in QUANTITIES
            ):
                error_code = "bad_number"
            yield (
                *(file["file_name"], row_idx, file["post_date"]),
                *(min(matches) if len(matches) == 1 else (None, loc)),
                *(flow_ind, *select_fields(row, "loc_name loc_zone hub_code")),
                *(row[field] and _quantity(row[field]) for field in QUANTITIES),
                *(
                    row["qty_reason"],
                    len(matches),
                    error_code if loc and flow_ind else "no_key",
                ),
            )


def compact_saved_files(data_dir):
    seen = set()
    for file in plain.saved_files(data_dir):
        dedup_key = select_fields(file, "site_name post_date csv_text")
        status = file["error_code"] or ("duplicate" if dedup_key in seen else "kept")
        seen.add(dedup_key)
        n_rows = len(file["rows"]) if status == "kept" else 0
        yield *select_fields(file, "file_name site_name post_date"), status, n_rows


def _row_counts(file):
    def normalize_cells(row):
        for label, cell in zip(file["labels"], row, strict=True):
            if plain.value(cell):
                yield label, cell[:-2] if re.fullmatch(r"-?[0-9]+\.0", cell) else cell

    return Counter(frozenset(normalize_cells(row)) for row in file["rows"])


def rerun_differences(data_dir):
    last_saved = {}
    for file in plain.saved_files(data_dir):
        if file["error_code"]:
            continue
        if previous := last_saved.get(select_fields(file, "site_name post_date")):
            new = _row_counts(file)
            old = _row_counts(previous)
            counts = (new & old).total(), (new - old).total(), (old - new).total()
            yield file["file_name"], previous["file_name"], *counts
        last_saved[select_fields(file, "site_name post_date")] = file


def near_duplicate_files(data_dir):
    files = (file for file in plain.saved_files(data_dir) if file["rows"])
    row_sets = {file["file_name"]: set(_row_counts(file)) for file in files}
    for a, b in itertools.combinations(sorted(row_sets), 2):
        similarity = len(row_sets[a] & row_sets[b]) / len(row_sets[a] | row_sets[b])
        if similarity >= 0.8:
            yield a, b, similarity
