"""Tests for the output and restart behavior of the load and backfill jobs."""

import contextlib
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from gasboard.functions.binding import let
from gasboard.functions.cells import report
from gasboard.operators.outcomes import read_outcomes
from gasboard.operators.planning import plan_requests
from gasboard.operators.replies import split_calls_by_outcome
from gasboard.plans.backfill import backfill, backfill_dates, queue_retries
from gasboard.plans.history_feed import feed_history
from gasboard.plans.loading import (
    load_runs,
    read_archive,
    stage_runs,
    read_stored_cells,
    summarize_stored_runs,
)
from gasboard.plans.recovery import recover_failed, recovery_log
from gasboard.sinks.store import Store
from gasboard.sources.protocols import (
    CUSTOM,
    Protocol,
    ProtocolRegistry,
    Step,
    decode_reply_body,
)
from gasboard.sources.tables import SchemaError, read_table
from tests.builders import (
    DAY,
    NORMAL_AND_SPARSE_COUNTS,
    NORMAL_AND_SPARSE_WORKBOOKS,
    assert_same_rows,
    make_catalog,
    form_page,
    make_df,
    after_noon,
)

TEXT_ONLY_PROTOCOLS = ProtocolRegistry(CUSTOM)


@pytest.fixture
def catalog(spark):
    return make_catalog(spark, [{}], [{"endpoint_id": 1}, {"endpoint_id": 2}])


@pytest.fixture
def runs(spark):
    reruns = (
        {"run_id": run_id, "started_at": after_noon(seconds=run_id)}
        for run_id in (1, 2, 3)
    )
    return make_df(spark, "scrape_runs", *reruns)


@pytest.fixture
def replies(spark):
    return make_df(
        spark,
        "replies",
        {"endpoint_id": 2, "body": b'OAC,Loc,Zone\n30,003," x ""y"", z"\nN/A,004'},
        {"endpoint_id": 1, "body": b"Loc,OAC\n001,10"},
        {"run_id": 2, "endpoint_id": 1, "body": b"Loc\nNA\n001"},
        {"run_id": 2, "endpoint_id": 2, "body": b"Loc\n001\n002,surplus"},
        {"run_id": 3, "endpoint_id": 1, "status": 503, "body": b"Loc\n001"},
    )


def test_load_writes_files_errors_and_counts(runs, catalog, replies, store, tmp_path):
    load_runs(
        runs, catalog, replies, store, protocols=TEXT_ONLY_PROTOCOLS, save_files=True
    )

    saved_files = {file.name: file for file in tmp_path.rglob("*.csv")}
    assert {name: file.read_text() for name, file in saved_files.items()} == {
        "north_data_2022-08-05_1659700801.0.csv": (
            'Loc,OAC,Zone\n001,10,\n003,30," x ""y"", z"\n004,,\n'
        ),
        "north_data_2022-08-05_1659700802.0.csv": 'Loc\n""\n001\n',
    }
    paths_df = store.read("files").select("file_name", "path")
    assert_same_rows(
        paths_df, [(name, f"file:{file}") for name, file in saved_files.items()]
    )
    assert_same_rows(
        store.read("errors").select(
            "run_id", "endpoint_id", "error_code", "failed_step"
        ),
        [(2, 2, "bad_row", 0), (3, 1, "http_status", 0), (3, 2, "no_response", 0)],
    )
    assert_same_rows(
        store.read("column_counts"),
        [(1, "Loc", 3, 3), (1, "OAC", 3, 2), (1, "Zone", 3, 1), (2, "Loc", 2, 1)],
    )


def test_splits_successful_and_failed_calls(replies):
    succeeded_df, failed_df = split_calls_by_outcome(replies)
    assert succeeded_df.count() == 4
    assert failed_df.select("run_id", "error_code").collect() == [(3, "http_status")]


def test_restart_loads_only_uncommitted_runs(spark, runs, catalog, replies, store):
    load_runs(
        runs.filter("run_id != 2"),
        catalog,
        replies,
        store,
        protocols=TEXT_ONLY_PROTOCOLS,
    )
    stage_runs(runs, catalog, replies, store, protocols=TEXT_ONLY_PROTOCOLS)
    assert_same_rows(
        summarize_stored_runs(Store(spark, store.root)),
        [(1, 1, 2, 0, 3), (3, 1, 2, 2, 0)],
    )

    # Null out the bodies of committed runs so that reparsing them would change the result.
    modified_df = replies.withColumn(
        "body", F.when(F.col("run_id") == 2, F.col("body"))
    )
    for _ in range(2):
        load_runs(
            runs,
            catalog,
            modified_df,
            Store(spark, store.root),
            protocols=TEXT_ONLY_PROTOCOLS,
        )
    assert_same_rows(
        summarize_stored_runs(Store(spark, store.root)),
        [(1, 1, 2, 0, 3), (2, 2, 2, 1, 2), (3, 1, 2, 2, 0)],
    )


def test_restart_scans_archive_once(spark, small_dir, store, writes, capsys):
    runs_df, catalog, replies_df = read_archive(spark, small_dir)
    load_runs(runs_df.filter("run_id % 2 = 0"), catalog, replies_df, store)
    writes.clear()
    load_runs(runs_df, catalog, replies_df, store)
    for df in writes.values():
        df.explain("formatted")
    assert capsys.readouterr().out.count("/replies.parquet]") == 1


def test_restart_handles_null_keys_duplicates_and_runs_without_replies(
    spark, runs, catalog, store
):
    valid_reply = {"reply_id": 1, "run_id": 2, "body": b"Loc\n001\n002"}
    null_key_replies = [
        valid_reply | {"reply_id": 2, "body": b"Loc\n003", key: None}
        for key in ("run_id", "endpoint_id", "step")
    ]
    null_status_reply = {"reply_id": 3, "run_id": 2, "endpoint_id": 2, "status": None}
    replies_df = make_df(
        spark, "replies", valid_reply, valid_reply, *null_key_replies, null_status_reply
    )
    for max_run_id in (1, 2, 3):
        due_runs_df = runs.filter(F.col("run_id") <= max_run_id)
        load_runs(
            due_runs_df, catalog, replies_df, store, protocols=TEXT_ONLY_PROTOCOLS
        )
    assert_same_rows(
        summarize_stored_runs(store),
        [(1, 1, 2, 2, 0), (2, 2, 2, 1, 2), (3, 3, 2, 2, 0)],
    )


def test_files_are_written_once_and_only_for_committed_runs(
    spark, runs, catalog, replies, store, tmp_path
):
    def load_and_count_files(max_commits):
        class FailingStore(Store):
            def publish(self, draft, batch_id=None):
                if self.version == max_commits:
                    raise InterruptedError
                super().publish(draft, batch_id)

        with contextlib.suppress(InterruptedError):
            failing_store = FailingStore(spark, store.root)
            load_runs(
                runs,
                catalog,
                replies,
                failing_store,
                protocols=TEXT_ONLY_PROTOCOLS,
                save_files=True,
            )
        return len(list(tmp_path.rglob("*.csv")))

    assert [load_and_count_files(max_commits) for max_commits in (0, 1, 9)] == [0, 2, 2]
    assert Store(spark, store.root).read("files").count() == 2


def test_recovery_reprocesses_only_failed_requests(
    spark, runs, catalog, replies, store
):
    load_runs(
        runs,
        catalog,
        replies.filter("endpoint_id = 1"),
        store,
        protocols=TEXT_ONLY_PROTOCOLS,
    )
    for _ in range(2):
        recover_failed(
            store,
            catalog,
            replies.filter("endpoint_id = 2"),
            protocols=TEXT_ONLY_PROTOCOLS,
        )
    assert_same_rows(
        recovery_log(store).filter("run_id < 3").drop("post_date", "cycle_no"),
        [
            (1, 1, None, None, 1, 1),
            (1, 2, "no_response", None, 2, 2),
            (2, 1, None, None, 1, 2),
            (2, 2, "no_response", "bad_row", None, 0),
        ],
    )
    assert_same_rows(
        store.read("errors").select("run_id", "endpoint_id"), [(2, 2), (3, 1), (3, 2)]
    )


def test_load_handles_sparse_sheet_with_distant_cell(spark, store):
    replies = [
        reply | {"endpoint_id": endpoint_id}
        for endpoint_id, workbook in enumerate(NORMAL_AND_SPARSE_WORKBOOKS, start=1)
        for reply in ({"body": form_page().encode()}, {"step": 1, "body": workbook})
    ]
    catalog = make_catalog(
        spark, [{"protocol": "xlsx_postback"}], [{}, {"endpoint_id": 2}]
    )
    load_runs(
        make_df(spark, "scrape_runs", {}),
        catalog,
        make_df(spark, "replies", *replies),
        store,
    )
    assert_same_rows(
        store.read("manifest").select("n_rows", "n_values"), NORMAL_AND_SPARSE_COUNTS
    )
    assert store.read("column_counts").count() == 16_385


def test_history_feed_appends_each_report_once_with_new_ids(
    spark, runs, catalog, store
):
    reply_rows = (
        {"run_id": run_id, "body": b"Loc,Flow\n001,R\n002,\n003,d"} for run_id in (1, 2)
    )
    replies_df = make_df(spark, "replies", *reply_rows)
    alias_rows = [("loc", "loc"), ("flow", "flow_ind")]
    aliases_df = spark.createDataFrame(alias_rows, ["label_key", "field_name"])
    for run_filter in ("run_id = 2", "run_id <= 2", "run_id <= 2"):
        load_runs(
            runs.filter(run_filter),
            catalog,
            replies_df,
            store,
            protocols=TEXT_ONLY_PROTOCOLS,
        )
        feed_history(store, aliases_df)
    readings_df = store.read("capacity_history").select("reading_id", "loc")
    assert_same_rows(readings_df, [(1, "001"), (3, "003"), (4, "001"), (6, "003")])
    quarantine_df = store.read("history_quarantine").select("run_id", "problem")
    assert_same_rows(quarantine_df, [(1, "no_key"), (2, "no_key")])


def test_schema_error_lists_mismatched_columns(runs, catalog, replies, store):
    invalid_df = replies.drop("status").withColumn("body", F.lit("text"))
    message = "replies: status should be int but is missing; body should be binary but is string"
    with pytest.raises(SchemaError, match=message):
        load_runs(runs, catalog, invalid_df, store)
    assert store.version == 0


def test_new_protocol_requires_no_library_changes(spark, store):
    def read_json(body):
        schema = "labels array<string>, rows array<array<string>>"
        return let(
            F.from_json(decode_reply_body(body), schema),
            lambda doc: report(
                doc["labels"], doc["rows"], F.when(doc["rows"].isNull(), "bad_json")
            ),
        )

    json_protocol = Protocol("json_feed", (Step("GET", "json"),), read_json)
    catalog = make_catalog(
        spark,
        [{"protocol": "json_feed"}, {"site_id": 2}],
        [{"endpoint_id": 1}, {"endpoint_id": 2}, {"endpoint_id": 3, "site_id": 2}],
    )
    replies_df = make_df(
        spark,
        "replies",
        {"body": b'{"labels": ["Loc", "OAC"], "rows": [["007", "N/A"]]}'},
        {"endpoint_id": 2, "body": b"<html>"},
        {"run_id": 2, "endpoint_id": 3, "body": b"Loc\n008"},
    )
    runs_df = make_df(spark, "scrape_runs", {}, {"run_id": 2, "site_id": 2})
    load_runs(
        runs_df,
        catalog,
        replies_df,
        store,
        protocols=ProtocolRegistry(json_protocol, CUSTOM),
    )
    assert_same_rows(
        read_stored_cells(store).select("endpoint_id", "col_name", "cell"),
        [(1, "Loc", "007"), (1, "OAC", None), (3, "Loc", "008")],
    )
    assert store.read("errors").select("endpoint_id", "error_code").collect() == [
        (2, "bad_json")
    ]


def test_retry_queue_requests_only_missing_endpoint(runs, catalog, replies, store):
    outcomes_df = read_outcomes(
        runs.filter("run_id > 1"), catalog, replies, TEXT_ONLY_PROTOCOLS
    )
    requests_df = plan_requests(queue_retries(outcomes_df, store), catalog)
    assert requests_df.select("endpoint_id", "post_date", "error_code").collect() == [
        (2, DAY, None)
    ]


def test_interrupted_backfill_resumes_unfinished_days(
    spark, runs, catalog, replies, store
):
    day_before = DAY - timedelta(1)
    runs = runs.withColumn(
        "post_date", F.when(F.col("run_id") == 1, day_before).otherwise(DAY)
    )
    options = {"days_back": 1, "days_per_commit": 1, "protocols": TEXT_ONLY_PROTOCOLS}

    class FailingStore(Store):
        def publish(self, draft, batch_id=None):
            if self.version:
                raise InterruptedError
            super().publish(draft, batch_id)

    with pytest.raises(InterruptedError):
        backfill(
            runs, catalog, replies, FailingStore(spark, store.root), DAY, **options
        )
    reopened_store = Store(spark, store.root)
    result_df = backfill(
        runs, catalog, replies.filter("run_id > 1"), reopened_store, DAY, **options
    )

    assert_same_rows(
        result_df,
        [
            (1, day_before, 1, None, 1),
            (2, day_before, 1, None, 2),
            (1, DAY, 2, None, 2),
            (2, DAY, 3, "no_response", 0),
        ],
    )
    reports_df = reopened_store.read("reports").select(
        "endpoint_id", "post_date", F.size("data_rows")
    )
    assert_same_rows(reports_df, [(1, day_before, 1), (2, day_before, 2), (1, DAY, 2)])
    errors_df = reopened_store.read("errors").select(
        "endpoint_id", "post_date", "run_id", "error_code"
    )
    assert errors_df.collect() == [(2, DAY, 3, "no_response")]


def test_backfill_retries_failed_days_and_keeps_one_file_per_day(
    spark, runs, catalog, replies, store, tmp_path
):
    options = {"days_back": 0, "protocols": TEXT_ONLY_PROTOCOLS, "save_files": True}
    backfill(runs, catalog, replies.filter("endpoint_id = 2"), store, DAY, **options)
    result_df = backfill(
        runs, catalog, replies, store, DAY, retry_failed=True, **options
    )

    assert_same_rows(result_df, [(1, DAY, 2, None, 2), (2, DAY, 1, None, 2)])
    (file,) = tmp_path.rglob("*.csv")
    assert file.read_text() == 'Loc,OAC,Zone\n,,\n001,,\n003,30," x ""y"", z"\n004,,\n'
    assert store.read("files").select("n_bytes").collect() == [(file.stat().st_size,)]
    assert store.read("errors").isEmpty()
    counts_df = (
        store.read("column_counts").groupBy("site_id", "col_name").sum("non_null")
    )
    assert_same_rows(counts_df, [(1, "Loc", 3), (1, "OAC", 1), (1, "Zone", 1)])


def test_backfill_schedules_91_days_per_site(spark, small_dir):
    runs = backfill_dates(spark, small_dir, DAY).collect()
    site_ids = [
        site.site_id for site in read_table(spark, small_dir, "sites").collect()
    ]
    expected = [
        (site_id, DAY - timedelta(offset))
        for site_id in site_ids
        for offset in range(91)
    ]
    assert_same_rows([(run.site_id, run.post_date) for run in runs], expected)
    assert len({run.run_id for run in runs}) == len(runs)
