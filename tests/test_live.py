"""Tests for live fetching. Sites and cookies are stubbed, so no network access is needed."""

import io
import itertools
import json
import uuid
from datetime import timedelta
from http.client import HTTPMessage
from types import SimpleNamespace

import pytest
import requests
from urllib3 import HTTPResponse

from gasboard.operators.outcomes import read_outcomes
from gasboard.operators.planning import plan_daily_runs, valid_requests
from gasboard.operators.sessions import call_log, fetched_runs, run_sessions
from gasboard.plans.loading import ARCHIVE_FOLDER, load_runs, read_stored_cells
from gasboard.sinks.store import Store
from gasboard.sources.protocols import (
    CSV_INDEX,
    CSV_SESSION,
    CUSTOM,
    XLSX_POSTBACK,
    ProtocolRegistry,
)
from gasboard.sources.transports import HttpSender, LiveTransport, Reply
from tests.builders import (
    DAY,
    NOON,
    assert_same_rows,
    make_catalog,
    form_page,
    sheet,
    sheet_xml,
    workbook,
)


def fetch_text(catalog, transport, archive, days_back=0, protocol=CUSTOM):
    runs_df = plan_daily_runs(
        catalog.sites, DAY, days_back, job_id="job", started_at=NOON
    )
    return run_sessions(
        valid_requests(runs_df, catalog), transport, archive, ProtocolRegistry(protocol)
    )


def test_every_protocol_is_fetched_archived_and_loaded(spark, store, tmp_path):
    xlsx_bytes = workbook(sheet_xml(sheet(["xlsx"], labels=["Loc"])))
    form_html = form_page(VIEWSTATE="v&amp;1")
    log_dir = tmp_path / "calls"
    log_dir.mkdir()

    def fake_send(call):
        (log_dir / uuid.uuid4().hex).write_text(json.dumps(call))
        bodies = {
            "ack": b"ready",
            "index": b"<a href='p?s=07'>08/05/2022 Intraday 3</a>",
            "form": form_html.encode(),
            "xlsx": xlsx_bytes,
        }
        body = bodies.get(call["body_kind"], f"Loc\n{call['body_kind']}".encode())
        return Reply(
            200, None, body, [("visit", f"{call['endpoint_id']}.{call['step']}")]
        )

    protocol_names = ["tsv_form", "csv_session", "csv_index", "xlsx_postback"]
    catalog = make_catalog(
        spark,
        [{"site_id": i, "protocol": name} for i, name in enumerate(protocol_names)],
        [{"site_id": i, "endpoint_id": i} for i in range(4)],
    )
    runs_df = plan_daily_runs(
        catalog.sites, DAY, 0, job_id="job", started_at=NOON, cycle_no=5
    )
    load_runs(runs_df, catalog, LiveTransport(fake_send, pause_seconds=0), store)

    cells_df = (
        read_stored_cells(store)
        .filter("col_name = 'Loc'")
        .select("endpoint_id", "cell")
    )
    assert_same_rows(cells_df, enumerate(["tsv", "csv", "csv", "xlsx"]))
    archived_runs_df, replies_df = fetched_runs(
        Store(spark, f"{store.root}/{ARCHIVE_FOLDER}")
    )
    assert replies_df.count() == 8
    assert_same_rows(
        read_outcomes(archived_runs_df, catalog, replies_df), store.read("reports")
    )

    logged_calls = [json.loads(path.read_text()) for path in log_dir.iterdir()]
    calls = {(call["endpoint_id"], call["step"]): call for call in logged_calls}
    assert len(logged_calls) == len(calls) == 8
    for (endpoint_id, step), call in calls.items():
        assert call["cookies"] == (
            {"visit": f"{endpoint_id}.{step - 1}"} if step else {}
        )
    assert calls[0, 0]["form"]["FRMENDDT"] == "08/05/2022"
    assert calls[1, 0]["form"]["cycle"] == "8"
    assert calls[1, 0]["headers"]["Origin"] == "https://north.example"
    assert calls[2, 1]["url"] == "https://north.example/1/07"
    assert calls[3, 1]["http_method"] == "POST"
    assert calls[3, 1]["form"]["__VIEWSTATE"] == "v&1"


def test_retries_only_transient_errors_and_archives_every_attempt(spark, store):
    statuses = {1: [None, 429, 200], 2: [404], 3: [500, 503, None]}

    def fake_send(call):
        if status := statuses[call["endpoint_id"]].pop(0):
            return Reply(status)
        raise TimeoutError("no answer")

    catalog = make_catalog(
        spark, [{}], [{"endpoint_id": endpoint_id} for endpoint_id in statuses]
    )
    attempts_df = fetch_text(catalog, LiveTransport(fake_send, pause_seconds=0), store)
    logged_calls = call_log(attempts_df.orderBy("endpoint_id", "fetched_at")).collect()
    assert [call.status for call in logged_calls] == [
        *statuses[1],
        *statuses[2],
        *statuses[3],
    ]
    assert [call.error_code for call in logged_calls[:3]] == [
        "transport",
        "http_status",
        None,
    ]
    assert attempts_df.select("reply_id").distinct().count() == 7


def test_unexpected_sender_error_is_isolated_and_not_retried(spark, store):
    def fake_send(call):
        if call["endpoint_id"] == 1:
            raise ValueError("no such host")
        return Reply(200)

    catalog = make_catalog(spark, [{}], [{}, {"endpoint_id": 2}])
    log_df = call_log(
        fetch_text(catalog, LiveTransport(fake_send, pause_seconds=0), store)
    )
    assert_same_rows(
        log_df.select("endpoint_id", "error_code"), [(1, "transport"), (2, None)]
    )


@pytest.mark.parametrize(
    "protocol", [CSV_SESSION, XLSX_POSTBACK], ids=lambda protocol: protocol.name
)
def test_request_steps_are_not_interleaved_with_other_calls(spark, store, protocol):
    page = form_page().encode()
    transport = LiveTransport(lambda call: Reply(200, None, page), 1, pause_seconds=0)
    catalog = make_catalog(spark, [{"protocol": protocol.name}])
    attempts = (
        fetch_text(catalog, transport, store, 90, protocol)
        .orderBy("fetched_at")
        .collect()
    )
    assert [attempt.step for attempt in attempts] == [*range(len(protocol.steps))] * 91


def test_91_day_job_fetches_each_index_page_once(spark, store, tmp_path):
    days = (DAY - timedelta(offset) for offset in range(91))
    index_page = "".join(
        f"<td><a href='{day:%j}'>{day:%m/%d/%Y} Timely</td>" for day in days
    ).encode()

    def fake_send(call):
        (tmp_path / f"{call['body_kind']}-{uuid.uuid4().hex}").touch()
        return Reply(200, None, index_page, [("visit", str(call["run_id"]))])

    endpoints = [{}, {"endpoint_id": 2, "endpoint_code": "spur"}]
    catalog = make_catalog(spark, [{"protocol": "csv_index"}], endpoints)
    attempts_df = fetch_text(
        catalog, LiveTransport(fake_send, pause_seconds=0), store, 90, CSV_INDEX
    )
    assert [len(list(tmp_path.glob(f"{kind}-*"))) for kind in ("index", "csv")] == [
        2,
        182,
    ]
    downloads = attempts_df.filter("step = 1").collect()
    assert len({download.url for download in downloads}) == 91
    assert all(
        download.cookies in ({}, {"visit": str(download.run_id)})
        for download in downloads
    )


def test_calls_to_same_host_are_rate_limited(spark, store):
    transport = LiveTransport(
        lambda call: Reply(200), connections_per_host=1, pause_seconds=0.05
    )
    attempts_df = fetch_text(make_catalog(spark, [{}]), transport, store, days_back=9)
    timestamps = sorted(attempt.fetched_at for attempt in attempts_df.collect())
    assert len(timestamps) == 10
    assert (
        min(b - a for a, b in itertools.pairwise(timestamps)).total_seconds() >= 0.049
    )


def test_http_sender_encodes_request_and_does_not_persist_cookies():
    sent_requests = []

    class StubAdapter(requests.adapters.HTTPAdapter):
        def send(self, request, timeout=None, **_):
            sent_requests.append((request, timeout))
            headers = HTTPMessage()
            headers["Set-Cookie"] = "lane=n2"
            raw_response = HTTPResponse(
                io.BytesIO(b"Loc\n1"),
                {"Content-Type": "text/csv"},
                status=200,
                preload_content=False,
                original_response=SimpleNamespace(msg=headers, isclosed=lambda: True),
            )
            return self.build_response(request, raw_response)

    sender = HttpSender(timeout_seconds=5, headers={"User-Agent": "tests"})
    sender.session.mount("https://", StubAdapter())
    call = {
        "http_method": "POST",
        "url": "https://north.example/q",
        "headers": {"Referer": "r"},
    }
    reply = sender(
        call | {"form": {"day": "08/05/2022", "all": ""}, "cookies": {"visit": "1"}}
    )
    sender(call | {"form": {}, "cookies": {}})

    assert reply == Reply(200, "text/csv", b"Loc\n1", [("lane", "n2")])
    (first_request, timeout), (second_request, _) = sent_requests
    assert (first_request.body, timeout) == ("day=08%2F05%2F2022&all=", 5)
    expected_headers = {"User-Agent": "tests", "Referer": "r", "Cookie": "visit=1"}
    assert expected_headers.items() <= first_request.headers.items()
    assert "Cookie" not in second_request.headers
