"""Tests for the CLI. The HTTP sender is stubbed, so no network access is needed."""

import re
from pathlib import Path

import pytest

from gasboard import cli
from gasboard.sinks.store import Store
from gasboard.sources.transports import Reply
from tests.builders import CYCLE_CODES, DAY, make_df, after_noon, write_tables


@pytest.fixture
def data(spark, tmp_path):
    return write_tables(
        tmp_path,
        sites=[{}, {"site_id": 2, "site_name": "south"}],
        endpoints=[{}, {"endpoint_id": 2}, {"endpoint_id": 3, "site_id": 2}],
        scrape_runs=[{}],
        replies=[{"body": b"Loc\n007"}],
    )


@pytest.fixture(autouse=True)
def made_up_site(monkeypatch):
    monkeypatch.setattr(
        cli, "HttpSender", lambda *_: lambda call: Reply(200, None, b"Loc\n008")
    )


def test_retry_after_load_adds_missing_report_to_table_and_file(
    spark, data, store, tmp_path, capsys
):
    output_args = ["--save-files", "--table", "cli_reports"]
    cli.main(["load", data, store.root, *output_args])
    assert "no_response" in capsys.readouterr().out
    cli.main(["retry", data, store.root, *output_args])
    reports_df = spark.sql(
        "SELECT endpoint_id, cells['Loc'] FROM cli_reports ORDER BY 1"
    )
    assert reports_df.collect() == [(1, "007"), (2, "008")]
    (csv_path,) = tmp_path.rglob("north_data_2022-08-05_*.csv")
    assert csv_path.read_text() == "Loc\n007\n008\n"


def test_loaded_data_feeds_analytics_and_quality_checks(spark, store, tmp_path):
    aliases = {"loc": "loc", "flow": "flow_ind", "oac": "available_cap"}
    data_dir = write_tables(
        tmp_path,
        sites=[{}],
        endpoints=[{}],
        label_aliases=[
            {"label_key": key, "field_name": name} for key, name in aliases.items()
        ],
        scrape_runs=[{}, {"run_id": 2}],
        replies=[
            {"body": b"Loc,Flow,OAC\n007,R,5"},
            {
                "run_id": 2,
                "fetched_at": after_noon(hours=1),
                "body": b"Loc,Flow,OAC,Note\n007,R,6,x",
            },
        ],
    )
    cli.main(["load", data_dir, store.root, "--feed-history"])

    def analyze(function, *columns):
        cli.main(
            [
                "analyze",
                function,
                data_dir,
                store.root,
                "--output",
                str(tmp_path / function),
            ]
        )
        return spark.read.parquet(str(tmp_path / function)).select(*columns).collect()

    assert analyze(
        "analytics.history.newest_figures", "available_cap", "n_versions"
    ) == [(6, 2)]
    assert analyze("quality.layouts.find_drift", "col_name", "change_kind") == [
        ("Note", "added")
    ]


def test_failed_backfill_days_can_be_retried(spark, data, store):
    cli.main(["backfill", data, store.root, "--day", str(DAY), "--days-back", "0"])
    cli.main(["retry", data, store.root, "--pause", "0"])
    reopened_store = Store(spark, store.root)
    reports_df = reopened_store.read("reports").select("endpoint_id", "data_rows")
    assert sorted(reports_df.collect()) == [
        (1, [["007"]]),
        (2, [["008"]]),
        (3, [["008"]]),
    ]
    assert (
        reopened_store.read("errors").isEmpty()
        and reopened_store.read("manifest").count() == 3
    )


def test_check_reports_each_catalog_validation_error(spark, tmp_path, capsys):
    postback = {
        "protocol": "xlsx_postback",
        "date_state": "{date}",
        "cycle_state": "{cycle}",
    }
    cases = {
        "unknown_site": ({"site_id": 99}, {}),
        "no_address": ({}, {"host": " "}),
        "no_url": ({"protocol": "csv_index", "url_templates": ["page"]}, {}),
        "no_cycles": ({"protocol": "csv_session"}, {}),
        "no_seq_slot": (
            {"protocol": "csv_index", "url_templates": ["page", "file"]},
            {},
        ),
        "no_date_state": (postback | {"date_state": None}, {}),
        "no_cycle_state": (postback | {"cycle_state": "1"}, {}),
        "bad_direction": (postback, {}),
        None: (postback, {"direction": "rbReceipt"}),
    }
    indexed_cases = list(enumerate(cases.values()))
    data_dir = write_tables(
        tmp_path,
        sites=[{"site_id": i} | site for i, (site, _) in indexed_cases],
        endpoints=[
            {"site_id": i, "endpoint_id": i} | endpoint
            for i, (_, endpoint) in indexed_cases
        ],
        cycle_codes=[code for code in CYCLE_CODES if code["protocol"] != "csv_session"],
    )
    with pytest.raises(SystemExit, match="problem: 8"):
        cli.main(["check", data_dir])
    reported_errors = re.findall(
        r"^\|\d.*\|(\w+) *\|$", capsys.readouterr().out, re.MULTILINE
    )
    assert reported_errors == list(cases)[:-1]


def test_live_backfill_fetches_selected_site_and_day(spark, data, store):
    date_args = ["--day", str(DAY), "--days-back", "0"]
    cli.main(["backfill", data, store.root, "--live", "--site", "south", *date_args])
    (report,) = Store(spark, store.root).read("reports").collect()
    assert (report.endpoint_id, report.post_date, report.data_rows) == (
        3,
        DAY,
        [["008"]],
    )


def test_example_catalog_covers_every_protocol(spark, store):
    catalog_path = Path(__file__).parent.parent / "examples" / "catalog.json"
    cli.main(["collect", str(catalog_path), store.root, "--cycle", "5", "--pause", "0"])
    manifest_df = Store(spark, store.root).read("manifest")
    assert {
        (row.site_name, row.cycle_no, row.error_code) for row in manifest_df.collect()
    } == {
        ("storage.boards", None, None),
        ("coastline", 5, None),
        ("valley", 5, "no_posting"),
        ("highland", 5, "missing_form_field"),
        # This site skips the first two lines, and the stub response has only two.
        ("delta", None, "empty_body"),
    }


def test_folder_load_prints_file_outcomes(store, tmp_path, capsys):
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "empty.xlsx").touch()
    cli.main(["folder", "xlsx", str(tmp_path / "files"), store.root])
    assert "bad_workbook" in capsys.readouterr().out


@pytest.fixture(scope="module")
def arriving_data(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("arriving")
    for table in ("sites", "endpoints", "scrape_runs", "replies", "capacity_history"):
        df = make_df(spark, table, {"status": 503, "available_cap": 0})
        df.write.parquet(str(folder / f"{table}.parquet"))
    make_df(spark, "cycle_codes").write.parquet(str(folder / "cycle_codes.parquet"))
    return str(folder)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        ("reports", "errors"),
        ("sessions", "sessions"),
        ("unanswered", "watched_runs"),
        ("hosts", "host_hours"),
        ("latest", "latest_capacity"),
        ("alerts", "alerts"),
    ],
)
def test_stream_processes_available_data_and_stops(
    spark, arriving_data, store, job, table
):
    cli.main(["stream", arriving_data, store.root, "--job", job])
    assert Store(spark, store.root).read(table).count() == 1


def test_query_is_resolved_by_dotted_path(spark, data, tmp_path):
    output_path = str(tmp_path / "result")
    cli.main(
        ["query", "operators.planning.request_plan", data, "--output", output_path]
    )
    assert spark.read.parquet(output_path).count() == 2


def test_rejects_unknown_site_and_query_names(data, store):
    with pytest.raises(SystemExit, match="unknown site: west"):
        cli.main(["collect", data, store.root, "--site", "west"])
    with pytest.raises(SystemExit):
        cli.main(["query", "analytics.nothing", data])
