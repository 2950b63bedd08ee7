"""Tests for streaming jobs with late data, duplicates across batches, and restarts."""

import re
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from gasboard import workspace
from gasboard.sinks.store import Store
from gasboard.streaming import capacity, ingest, monitors
from gasboard.streaming.batches import read_stream
from tests.builders import (
    DAY,
    NORMAL_AND_SPARSE_COUNTS,
    NORMAL_AND_SPARSE_WORKBOOKS,
    NOON,
    assert_same_rows,
    make_catalog,
    make_df,
    after_noon,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a helper that appends source rows, restarts the job, and returns its output store."""

    def run(job, *static_inputs, **tables):
        for table, rows in tables.items():
            make_df(spark, table, *rows).write.parquet(
                str(tmp_path / table), mode="append"
            )
        streams = (read_stream(spark, str(tmp_path / table), table) for table in tables)
        job(*streams, *static_inputs, str(tmp_path / "destination")).awaitTermination()
        return Store(spark, str(tmp_path / "destination"))

    return run


@pytest.fixture
def deliver_and_crash(deliver, monkeypatch):
    original_publish = Store.publish

    def publish_then_crash(*args):
        original_publish(*args)
        raise InterruptedError("stopped before the progress was saved")

    def run(job, **tables):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(Store, "publish", publish_then_crash)
            deliver(job, **tables)

    return run


def test_ingests_downloads_exactly_once_despite_duplicates_and_crash(
    deliver, deliver_and_crash
):
    valid_reply = {"reply_id": 1, "body": b"A,B\n1,NA\n2,3"}
    failed_reply = {"reply_id": 2, "status": 500}
    deliver_and_crash(
        ingest.ingest_reports, replies=[valid_reply, valid_reply, failed_reply]
    )
    late_reply = {
        "reply_id": 3,
        "body_kind": "xlsx",
        "fetched_at": after_noon(days=-400),
    }
    store = deliver(
        ingest.ingest_reports,
        replies=[valid_reply, failed_reply, late_reply, {"body_kind": "ack"}],
    )

    assert_same_rows(
        ingest.summarize_ingested_reports(store).drop("run_id", "endpoint_id"),
        [(1, None, 2, 3), (2, "http_status", 0, 0), (3, "bad_workbook", 0, 0)],
    )
    assert_same_rows(store.read("errors").select("reply_id"), [(2,), (3,)])


def test_late_retry_can_fail_or_complete_session(spark, deliver):
    catalog = make_catalog(spark, [{"url_templates": ["first", "second"]}])
    batches = [
        ([{"step": 1}, {"step": 2}], (2, 1, None, "open")),
        ([{"status": 503, "fetched_at": after_noon(seconds=2)}], (2, 2, 0, "failed")),
        ([{"fetched_at": after_noon(seconds=1)}], (2, 2, 0, "failed")),
        ([{"fetched_at": after_noon(seconds=3)}], (2, 2, None, "complete")),
    ]
    for replies, expected in batches:
        store = deliver(monitors.track_sessions, catalog, replies=replies)
        assert [
            row[2:6] for row in monitors.read_session_outcomes(store).collect()
        ] == [expected]


def test_replies_match_runs_regardless_of_arrival_order(deliver):
    def get_alerted_run_ids(store, now=None):
        return sorted(
            run.run_id for run in monitors.read_run_alerts(store, now).collect()
        )

    early_reply = {"run_id": 3, "fetched_at": after_noon(minutes=10)}
    runs = [{"run_id": 1}, {"run_id": 2}]
    store = deliver(monitors.watch_runs, scrape_runs=runs, replies=[early_reply])
    assert get_alerted_run_ids(store, now=after_noon(minutes=9)) == []
    assert get_alerted_run_ids(store, now=after_noon(minutes=11)) == [1, 2]

    overdue_reply = {"run_id": 2, "fetched_at": after_noon(minutes=10, microseconds=1)}
    replies = [{"run_id": 1}, overdue_reply, {"run_id": 2, "status": 404}]
    deliver(monitors.watch_runs, scrape_runs=[{"run_id": 3}], replies=replies)
    store = deliver(
        monitors.watch_runs, scrape_runs=[{"run_id": 1}, {"run_id": 4}], replies=[]
    )
    assert get_alerted_run_ids(store) == [2, 4]


def test_late_reply_is_counted_once_in_its_event_time_hour(spark, deliver):
    endpoints_df = make_df(spark, "endpoints", {})
    first_batch = [
        {"reply_id": 1, "elapsed_ms": 10},
        {"reply_id": 2, "fetched_at": after_noon(days=9)},
    ]
    late_reply = {
        "reply_id": 3,
        "status": 429,
        "elapsed_ms": 31,
        "fetched_at": after_noon(minutes=59),
    }
    deliver(monitors.track_hosts, endpoints_df, replies=first_batch)
    store = deliver(
        monitors.track_hosts,
        endpoints_df,
        replies=[*first_batch, late_reply, {"endpoint_id": 9}],
    )
    assert_same_rows(
        monitors.read_host_health(store).drop("host"),
        [(NOON, 2, 0, 1, 20.5, 31), (after_noon(days=9), 1, 0, 0, None, None)],
    )


def test_refetch_of_older_day_does_not_overwrite_latest_capacity(
    deliver, deliver_and_crash
):
    first_batch = [{"available_cap": 5}, {"loc": "002"}]
    deliver_and_crash(capacity.track_latest, capacity_history=first_batch)
    older = {
        "post_date": DAY - timedelta(1),
        "fetched_at": after_noon(days=1),
        "available_cap": 6,
    }
    newer = {"loc": "002", "cycle_no": 2, "available_cap": 7}
    store = deliver(
        capacity.track_latest, capacity_history=[older, newer, {"loc": None}]
    )
    latest_df = capacity.latest_capacity(store).select(
        "loc", "cycle_no", "available_cap"
    )
    assert_same_rows(latest_df, [("001", 0, 5), ("002", 2, 7)])


def test_late_readings_update_alerts_in_event_time_order(deliver):
    def make_reading(day, available_cap, gas_day=None):
        return {
            "reading_id": day,
            "fetched_at": after_noon(days=day),
            "post_date": DAY + timedelta(gas_day or day),
            "available_cap": available_cap,
        }

    batches = [
        (
            [make_reading(0, 5), make_reading(30, 0), make_reading(40, 5)],
            {30: "full", 40: "reopened"},
        ),
        ([make_reading(10, -1), make_reading(30, 0)], {10: "full", 40: "reopened"}),
        ([make_reading(20, 0, gas_day=45)], {10: "full"}),
        (
            [make_reading(60, 0), make_reading(70, 9), make_reading(80, None)],
            {10: "full", 70: "reopened"},
        ),
    ]
    for readings, expected in batches:
        store = deliver(capacity.watch_capacity, capacity_history=readings)
        alerts_df = capacity.read_capacity_alerts(store).select("reading_id", "alert")
        assert_same_rows(alerts_df, expected.items())


def test_replays_weeks_of_readings_without_staging_batch(spark, deliver, monkeypatch):
    staged_row_counts = []
    remove_when_done = workspace._StagingFolder.remove_when_done

    def record_row_count(staging_folder):
        staged_row_counts.append(spark.read.parquet(staging_folder.uri).count())
        remove_when_done(staging_folder)

    def make_reading(hour):
        return {
            "reading_id": hour,
            "fetched_at": after_noon(hours=hour),
            "post_date": DAY + timedelta(0 if 250 <= hour < 650 else hour // 24),
            "available_cap": hour // 100 % 2,
        }

    monkeypatch.setattr(workspace._StagingFolder, "remove_when_done", record_row_count)
    readings = [make_reading(hour) for hour in range(900)]
    store = deliver(capacity.watch_capacity, capacity_history=readings + readings[::50])
    alerts_df = capacity.read_capacity_alerts(store).select("reading_id", "alert")
    expected = {0: "full", 100: "reopened", 200: "full", 700: "reopened", 800: "full"}
    assert_same_rows(alerts_df, expected.items())
    assert store.read("timeline").count() == 500
    assert sum(staged_row_counts) < 20


def test_alerts_scan_currently_or_previously_full_readings_once(
    deliver, writes, capsys
):
    def make_readings(hour):
        return [
            {
                "loc": str(i),
                "reading_id": 100 * hour + i,
                "fetched_at": after_noon(hours=hour),
                "available_cap": (i + hour) % 5,
            }
            for i in range(20)
        ]

    deliver(
        capacity.watch_capacity, capacity_history=make_readings(0) + make_readings(2)
    )
    store = deliver(capacity.watch_capacity, capacity_history=make_readings(1))
    [df for path, df in writes.items() if "/alerts/" in path][-1].explain("formatted")
    scan_filters = re.findall(
        r"PushedFilters: (.*)\nReadSchema: .*previous", capsys.readouterr().out
    )
    assert (
        len(scan_filters) == 1
        and "LessThanOrEqual(previous.available_cap,0)" in scan_filters[0]
    )

    (file,) = store.read_added("timeline").inputFiles()
    stored_rows = pq.read_table(file.removeprefix("file://")).to_pylist()
    full_flags = [
        min(row["available_cap"], row["previous"]["available_cap"]) <= 0
        for row in stored_rows
    ]
    assert full_flags == [False] * 24 + [True] * 16


def test_alerts_handle_null_keys_duplicate_ids_and_empty_batches(deliver):
    def make_reading(loc, reading_id, hour, available_cap):
        metadata = {"reading_id": reading_id, "fetched_at": after_noon(hours=hour)}
        return {"loc": loc, "available_cap": available_cap} | metadata

    null_key_readings = [
        make_reading("c", 9, 0, 0) | {key: None}
        for key in ("endpoint_id", "loc", "flow_ind")
    ]
    first_batch = [
        make_reading("a", 1, 2, 0),
        make_reading("a", 1, 3, 5),
        make_reading("b", None, 2, 0),
        *null_key_readings,
    ]
    late_batch = [
        make_reading("a", 2, 1, 0),
        make_reading("b", 3, 1, 5),
        make_reading("b", None, 2, 0),
    ]
    for readings in (first_batch, [], late_batch):
        store = deliver(capacity.watch_capacity, capacity_history=readings)
    assert_same_rows(
        capacity.read_capacity_alerts(store).select("loc", "reading_id", "alert"),
        [("a", 2, "full"), ("a", 1, "reopened"), ("b", None, "full")],
    )


def test_ingest_handles_sparse_sheet_with_distant_cell(deliver):
    replies = [
        {"body_kind": "xlsx", "body": workbook}
        for workbook in NORMAL_AND_SPARSE_WORKBOOKS
    ]
    summary_df = ingest.summarize_ingested_reports(
        deliver(ingest.ingest_reports, replies=replies)
    )
    assert_same_rows(summary_df.select("n_rows", "n_values"), NORMAL_AND_SPARSE_COUNTS)


def get_written_keys(store, key_col, *tables):
    return [
        row[key_col] for table in tables for row in store.read_added(table).collect()
    ]


@pytest.mark.parametrize(
    ("job", "tables", "n_rows"),
    [
        (capacity.track_latest, ["latest_capacity"], 1),
        (capacity.watch_capacity, ["timeline", "alerts", "newest_readings"], 5),
    ],
    ids=["latest", "alerts"],
)
def test_late_reading_writes_only_rows_for_affected_point(deliver, job, tables, n_rows):
    deliver(
        job, capacity_history=[{"loc": str(i), "available_cap": 0} for i in range(500)]
    )
    late_reading = {
        "loc": "7",
        "reading_id": 0,
        "fetched_at": after_noon(days=-30),
        "available_cap": 0,
    }
    assert (
        get_written_keys(deliver(job, capacity_history=[late_reading]), "loc", *tables)
        == ["7"] * n_rows
    )


def test_reply_upserts_only_affected_session(spark, deliver):
    catalog = make_catalog(spark, [{}])
    deliver(
        monitors.track_sessions, catalog, replies=[{"run_id": i} for i in range(500)]
    )
    store = deliver(
        monitors.track_sessions, catalog, replies=[{"run_id": 7, "step": 1}]
    )
    assert get_written_keys(store, "run_id", "sessions") == [7]


def test_reply_upserts_only_affected_run(deliver):
    deliver(
        monitors.watch_runs, scrape_runs=[{"run_id": i} for i in range(500)], replies=[]
    )
    store = deliver(monitors.watch_runs, scrape_runs=[], replies=[{"run_id": 7}])
    assert get_written_keys(store, "run_id", "watched_runs") == [7]
    assert monitors.read_run_alerts(store).count() == 499
