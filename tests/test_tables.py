"""Tests for the jobs that maintain typed, wide, named and compacted tables."""

import re
from datetime import timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F

from gasboard.operators.harmonizing import with_field_names
from gasboard.operators.stacking import distinct_labels, to_wide_table
from gasboard.plans.capacity_tables import (
    read_last_merge,
    merge_reports,
    publish_harmonized,
    rebuild_capacity,
    replace_reports,
    seed_capacity,
)
from gasboard.plans.reply_archive import compact_replies, restore_replies
from gasboard.plans.typed_tables import endpoint_table, publish_typed
from gasboard.sinks.named_tables import append_reports, table_values
from gasboard.sources.tables import read_table
from tests.builders import DAY, assert_same_rows, make_catalog, make_df, after_noon

LABELS = ["Loc", "Flow", "OAC"]


@pytest.fixture
def aliases(spark):
    field_by_label = {"loc": "loc", "flow": "flow_ind", "oac": "available_cap"}
    return spark.createDataFrame(
        field_by_label.items(), "label_key string, field_name string"
    )


def report(labels, *rows, **overrides):
    return {"col_names": labels, "data_rows": rows, **overrides}


def test_wide_table_matches_pandas_concat(spark):
    report_data = [
        (["Loc", "OAC"], [["1", "10"]] * 2),
        (["Note"], []),
        (["Z", "Loc"], [["z", "3"]]),
    ]
    reports_df = make_df(
        spark,
        "parsed_reports",
        *(report(labels, *rows) for labels, rows in report_data)
    )
    wide_pdf = (
        to_wide_table(reports_df, ["report_id"])
        .orderBy("report_id", "row_idx")
        .toPandas()
    )
    expected_pdf = pd.concat(
        [pd.DataFrame(rows, columns=labels) for labels, rows in report_data]
    )
    assert (
        wide_pdf.iloc[:, 2:]
        .fillna("")
        .equals(expected_pdf.reset_index(drop=True).fillna(""))
    )


def test_ambiguous_labels_get_unique_column_names(spark):
    labels = ["Loc", "LOC", "loc_1", "a`b.c", "Row_Idx"]
    reports_df = make_df(
        spark, "parsed_reports", report(labels, ["1", "2", "3", "4", "N/A"])
    )
    wide_df = to_wide_table(reports_df, ["report_id"])
    assert wide_df.columns[2:] == ["Loc", "LOC_1", "loc_1_1", "a`b.c", "Row_Idx_1"]
    assert wide_df.collect() == [(1, 0, "1", "2", "3", "4", None)]
    with pytest.raises(ValueError, match="more than 4 labels"):
        distinct_labels(reports_df, ["report_id"], limit=4)


def test_endpoint_table_infers_types_across_its_reports(spark, store):
    labels = ["Loc", "Share", "Firm", "Code"]
    reports_df = make_df(
        spark,
        "parsed_reports",
        report(labels, ["007", "1", "TRUE", "12"]),
        report(labels, [" 8 ", "2.5e0", "N/A", "12F"]),
        report(labels, ["x", "x", "x", "x"], endpoint_id=2),
    )
    publish_typed(reports_df, store)
    typed_df = endpoint_table(store, 1).select(*labels)
    assert [data_type for _, data_type in typed_df.dtypes] == [
        "bigint",
        "double",
        "boolean",
        "string",
    ]
    assert_same_rows(typed_df, [(7, 1.0, True, "12"), (8, 2.5, None, "12F")])
    with pytest.raises(ValueError, match="more than 3 labels"):
        endpoint_table(store, 1, max_labels=3)
    assert endpoint_table(store, 1, labels[1:2], max_labels=3).dtypes[-1] == (
        labels[1],
        "double",
    )


def test_named_table_accepts_new_labels(spark):
    first_report = report(["Loc"], ["1"])
    second_report = report(["LOC", "row_idx", "a.b"], ["2", "NA", "3"])
    for batch in ([], [first_report], [second_report]):
        append_reports(make_df(spark, "parsed_reports", *batch), "growing_reports")
    values_df = table_values(spark, "growing_reports").select(
        "row_idx", "col_name", "cell"
    )
    assert_same_rows(values_df, [(0, "Loc", "1"), (0, "LOC", "2"), (0, "a.b", "3")])


def test_quarantines_invalid_rows_with_raw_cells_and_lists_unknown_labels(
    spark, aliases, store
):
    rows = [["007", " r", "1,200", "x"], ["N/A", "R", "1"], ["008", "D", " 12F"]]
    reports_df = make_df(
        spark, "parsed_reports", report([*LABELS, " Mystery"], *rows, cycle_no=2)
    )
    publish_harmonized(reports_df, aliases, store)
    typed_df = store.read("typed_rows").select(
        "post_date", "cycle_no", "loc", "available_cap"
    )
    assert typed_df.collect() == [(DAY, 2, "007", 1200)]
    quarantine_df = store.read("quarantine").select("problem", "cells")
    assert_same_rows(quarantine_df, [("no_key", rows[1]), ("bad_number", rows[2])])
    assert store.read("unknown_labels").collect() == [("mystery", 1)]


def test_every_report_gets_one_field_name_per_label(spark, aliases):
    cases = {(): [], (" LOC ", "Mystery", "oac"): ["loc", None, "available_cap"]}
    reports_df = make_df(
        spark, "parsed_reports", *(report(list(labels)) for labels in cases)
    )
    mapped_df = with_field_names(reports_df, aliases).select("col_names", "field_names")
    assert_same_rows(mapped_df, cases.items())


def test_merge_is_idempotent_and_preserves_other_date_partitions(spark, aliases, store):
    other_day = DAY - timedelta(1)
    history_df = make_df(
        spark,
        "capacity_history",
        {"loc": "same", "available_cap": 1},
        {"loc": "older", "available_cap": 1, "fetched_at": after_noon(hours=-1)},
        {"loc": "other", "available_cap": 1, "post_date": other_day},
    )
    rows = [
        ["same", "D", "2"],
        ["older", "D", ""],
        ["new", "D", "2"],
        ["bad", "D", "x"],
    ]
    reports_df = make_df(spark, "parsed_reports", report(LABELS, *rows))
    expected_rows = [("same", 1), ("older", None), ("other", 1), ("new", 2)]
    seed_capacity(history_df, store)
    untouched_files = store.read("capacity", [other_day]).inputFiles()

    for expected_actions in (["kept", "updated", "kept", "inserted"], ["kept"] * 4):
        merge_reports(reports_df, aliases, store)
        assert_same_rows(
            read_last_merge(store).select("loc", "available_cap", "merge_action"),
            [
                (*row, action)
                for row, action in zip(expected_rows, expected_actions, strict=True)
            ],
        )
    assert store.read("capacity", [other_day]).inputFiles() == untouched_files
    assert store.read("quarantine").select("loc").collect() == [("bad",)]


def test_refetch_replaces_entire_report_regardless_of_arrival_order(spark, store):
    old = {"fetched_at": after_noon(hours=1)}
    new = {"fetched_at": after_noon(hours=2)}
    batches = [
        [
            old | {"reading_id": 1, "loc": "withdrawn"},
            old | {"reading_id": 2, "cycle_no": 2},
        ],
        [new | {"reading_id": 3}],
        [
            new | {"reading_id": 3},
            new | {"reading_id": 4, "loc": None},
            {"reading_id": 5},
        ],
    ]
    for batch in [*batches, batches[0]]:
        replace_reports(make_df(spark, "capacity_history", *batch), store)
    assert_same_rows(store.read("readings").select("reading_id"), [(2,), (3,), (4,)])


def test_replace_reports_shuffles_readings_once(spark, store, writes, capsys):
    readings = [
        {"post_date": DAY + timedelta(i % 10), "endpoint_id": i} for i in range(200)
    ]
    for hours in (1, 2):
        batch = [
            reading | {"fetched_at": after_noon(hours=hours)} for reading in readings
        ]
        replace_reports(make_df(spark, "capacity_history", *batch), store)
    assert len(writes) == 2
    for df in writes.values():
        df.explain("formatted")
        exchange_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
        assert sum("loc_name" in columns for columns in exchange_inputs) == 1
    # A date partition gets a second file only if it spans a boundary between the four tasks.
    assert len(store.read("readings").inputFiles()) <= 10 + 3


def test_replace_reports_splits_large_report_across_tasks(spark, store, writes):
    large_report = [{"fetched_at": after_noon(hours=i % 2)} for i in range(2000)]
    small_reports = [{"endpoint_id": i} for i in range(2, 102)]
    replace_reports(
        make_df(spark, "capacity_history", *large_report, *small_reports), store
    )
    (written_df,) = writes.values()
    partition_counts = written_df.groupBy(F.spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_counts) < 600
    expected_ids = [*range(2, 2001, 2), *range(2001, 2101)]
    assert_same_rows(store.read("readings").select("reading_id"), zip(expected_ids))


def test_replace_reports_handles_null_keys_duplicate_ids_and_empty_batches(
    spark, store
):
    def make_readings(endpoint_id):
        latest = {
            "endpoint_id": endpoint_id,
            "reading_id": 1,
            "fetched_at": after_noon(hours=1),
        }
        null_key_readings = [
            latest | {key: None} for key in ("endpoint_id", "post_date", "fetched_at")
        ]
        overrides = [
            {"cycle_no": 0},
            {"loc": None},
            {"loc": None},
            {"reading_id": None},
        ]
        return [
            latest,
            *null_key_readings,
            *(latest | override for override in overrides),
            {"endpoint_id": endpoint_id, "loc": "x"},
        ]

    readings = [reading for i in range(10) for reading in make_readings(i)]
    for batch in ([], readings, [], readings[::2]):
        replace_reports(make_df(spark, "capacity_history", *batch), store)
    assert_same_rows(
        store.read("readings").select("endpoint_id", "cycle_no", "reading_id", "loc"),
        [
            (i, 0, *row)
            for i in range(10)
            for row in [(1, "001"), (1, None), (None, "001")]
        ],
    )


def test_rebuild_overwrites_capacity_errors_and_quarantine_tables(
    spark, aliases, store
):
    runs_df = make_df(
        spark, "scrape_runs", {}, {"run_id": 2, "started_at": after_noon(hours=1)}
    )
    replies_df = make_df(
        spark, "replies", {"body": b"Loc,Flow,OAC\n007,R,5\n007,R,oops"}
    )
    for _ in range(2):
        rebuild_capacity(runs_df, make_catalog(spark, [{}]), replies_df, aliases, store)
    assert store.read("capacity").select("loc", "available_cap").collect() == [
        ("007", 5)
    ]
    assert store.read("errors").select("run_id", "error_code").collect() == [
        (2, "no_response")
    ]
    assert store.read("quarantine").select("row_idx", "problem").collect() == [
        (1, "bad_number")
    ]


def test_compacted_archive_restores_all_replies_without_cookies(spark, odd_dir, store):
    replies_df = read_table(spark, odd_dir, "replies")
    compact_replies(replies_df, store)
    assert "set_cookies" not in store.read("replies").columns
    distinct_bodies_df = replies_df.select("body").dropna().distinct()
    assert_same_rows(store.read("bodies").select("body"), distinct_bodies_df)
    restored_df = restore_replies(store).drop("set_cookies")
    assert_same_rows(restored_df, replies_df.drop("set_cookies").distinct())
