"""Tests for jobs that read and write folders of files. The corrupt files are synthetic."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from gasboard.plans.file_loads import (
    compact_files,
    load_csv_folder,
    load_workbooks,
    read_saved_values,
)
from gasboard.sinks.files import write_files
from gasboard.sources.folders import list_files, read_files, with_content
from tests.builders import (
    DAY,
    NORMAL_AND_SPARSE_COUNTS,
    NORMAL_AND_SPARSE_WORKBOOKS,
    assert_same_rows,
    make_df,
    sheet,
    sheet_xml,
    workbook,
)

CHUNK_SCHEMA = "relative_path string, piece_no int, content binary"


def lay_out(folder, files):
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def test_files_round_trip_regardless_of_name_and_size(spark, tmp_path):
    folder = str(tmp_path / "a folder [1]")
    single_chunk_files = [
        ("_empty", b""),
        ("x/y/.hidden.gz", b"\x00\xff"),
        ("day=1/é *.csv", b"a"),
    ]
    chunks = [(name, 0, content) for name, content in single_chunk_files]
    chunks += [("long", i, b"%d," % i) for i in reversed(range(12))]
    assert write_files(spark.createDataFrame(chunks, CHUNK_SCHEMA), folder).count() == 4
    files_df = read_files(spark, folder).select("relative_path", "content")
    assert_same_rows(
        files_df, [*single_chunk_files, ("long", b"0,1,2,3,4,5,6,7,8,9,10,11,")]
    )


def test_write_files_rejects_path_traversal(spark, tmp_path):
    chunks_df = spark.createDataFrame([("a/../../outside", 0, b"x")], CHUNK_SCHEMA)
    with pytest.raises(PySparkException, match="leaves the folder"):
        write_files(chunks_df, str(tmp_path / "inside")).collect()


def test_csv_files_are_parsed_with_per_file_headers_or_quarantined(store, tmp_path):
    files = {
        "a_data_2022-08-05_1.5.csv": b"Loc,OAC\n007,1200.0",
        "old/a_data_2022-08-05_2.csv": b"OAC,Loc\nN/A,008",
        "a_data_2022-08-05_3.csv": b"",
        "a_data_2022-08-05_4.csv": b'Loc\n"cut off',
        "a_data_2022-02-30_5.csv": b"Loc\n009",
    }
    load_csv_folder(lay_out(tmp_path / "saved", files), store)
    assert_same_rows(
        read_saved_values(store).select("site_name", "post_date", "col_name", "cell"),
        [
            ("a", DAY, "Loc", "007"),
            ("a", DAY, "OAC", "1200.0"),
            ("a", DAY, "Loc", "008"),
        ],
    )
    expected_errors = zip(
        list(files)[2:], ["empty_body", "bad_row", "bad_name"], strict=True
    )
    assert_same_rows(
        store.read("quarantine").select("file_name", "error_code"), expected_errors
    )


def test_compaction_is_idempotent(spark, store):
    csv_texts = {"9": "Loc\n1\n1", "10": "Loc\n1\n1", "11": "Loc\n2"}
    rows = (
        {"file_name": f"a_data_{DAY}_{ts}.csv", "csv_text": text}
        for ts, text in csv_texts.items()
    )
    files_df = make_df(spark, "saved_files", *rows)
    for _ in range(2):
        compact_files(files_df, store)
        assert_same_rows(
            read_saved_values(store).select("file_name", "cell"),
            [*[(f"a_data_{DAY}_9.csv", "1")] * 2, (f"a_data_{DAY}_11.csv", "2")],
        )


def test_every_workbook_is_loaded_or_quarantined(store, tmp_path):
    files = {
        "2022/good.xlsx": workbook(sheet_xml(sheet(["1", "NA"]))),
        "2022/short.xlsx": workbook(sheet_xml(sheet())),
        "empty.xlsx": b"",
        "page.xlsx": b"<html>",
    }
    load_workbooks(lay_out(tmp_path / "downloads", files), store)
    loaded_df = store.read("reports").filter("error_code IS NULL")
    assert loaded_df.select(
        "file_name", "col_names", "data_rows", "n_values"
    ).collect() == [("good.xlsx", ["TSP", "Loc", "OAC"], [["007", "1", None]], 2)]
    expected_errors = zip(
        list(files)[1:], ["short_sheet", "bad_workbook", "bad_workbook"], strict=True
    )
    assert_same_rows(
        store.read("quarantine").select("relative_path", "error_code"), expected_errors
    )


def test_sparse_sheet_with_distant_cell_does_not_fail_load(store, tmp_path):
    files = {
        f"{i}.xlsx": content for i, content in enumerate(NORMAL_AND_SPARSE_WORKBOOKS)
    }
    load_workbooks(lay_out(tmp_path / "downloads", files), store)
    assert_same_rows(
        store.read("reports").select("n_rows", "n_values"), NORMAL_AND_SPARSE_COUNTS
    )


def test_flat_folder_partition_count_scales_with_size(spark, tmp_path):
    folder = lay_out(tmp_path / "flat", {str(i): bytes(100_000) for i in range(60)})
    files_df = with_content(list_files(spark, folder), folder, bytes_per_task=1 << 20)
    partition_sizes = (
        files_df.groupBy(F.spark_partition_id())
        .agg(F.sum(F.length("content")))
        .collect()
    )
    assert (
        len(partition_sizes) == 10
        and sum(n_bytes for _, n_bytes in partition_sizes) == 6_000_000
    )
