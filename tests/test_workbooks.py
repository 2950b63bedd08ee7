"""Tests for workbook parsing and sheet flattening. Corrupt files are synthetic."""

from pyspark.sql import functions as F

from gasboard.functions.grids import SheetLayout, read_workbook
from gasboard.functions.workbooks import read_first_sheet
from gasboard.operators.sheets import flatten
from tests.builders import (
    assert_same_rows,
    evaluate,
    make_df,
    sheet,
    sheet_xml,
    workbook,
)

STYLES_XML = r"""
<numFmts>
  <numFmt numFmtId="164" formatCode="yyyy\-mm\-dd hh:mm"/>
  <numFmt numFmtId="165" formatCode="[Red]#,##0 &quot;Dth&quot;"/>
</numFmts>
<cellStyleXfs><xf numFmtId="14"/></cellStyleXfs>
<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>
"""
SHARED_STRINGS_XML = (
    "<si><t> a </t></si><si><r><t>00</t></r><r><t>7</t></r><rPh><t>hint</t></rPh></si>"
)


def read_first_sheets(spark, bodies):
    return evaluate(spark, "body binary", zip(bodies), read_first_sheet(F.col("body")))


def test_read_first_sheet_converts_each_cell_type_to_string_or_null(spark):
    cases = {
        '<c t="s"><v>0</v></c>': " a ",
        '<c t="s"><v>1</v></c>': "007",
        '<c t="e"><v>#DIV/0!</v></c>': None,
        '<c t="inlineStr"><is><t></t></is></c>': None,
        '<c s="1"/>': None,
        '<c s="1"><v>9999999999</v></c>': None,
        "<c><v>402000.0</v></c>": "402000",
        "<c><v>-0.0</v></c>": "0",
        "<c><v>1.2E+7</v></c>": "12000000",
        "<c><v>0.10000000000000001</v></c>": "0.1",
        "<c><v>1.5E-7</v></c>": "0.00000015",
        '<c t="b"><v>0</v></c>': "False",
        '<c s="1"><v>44778</v></c>': "2022-08-05 00:00:00",
        '<c s="2"><v>44778.9999999</v></c>': "2022-08-06 00:00:00",
        '<c s="3"><f>1+1</f><v>2</v></c>': "2",
        '<c t="str"><f>A1</f><v>1.50</v></c>': "1.50",
    }
    body = workbook(
        f"<sheetData><row>{''.join(cases)}</row></sheetData>",
        SHARED_STRINGS_XML,
        STYLES_XML,
    )
    assert read_first_sheets(spark, [body]) == [[list(cases.values())]]


def test_read_first_sheet_preserves_sparse_cell_positions(spark):
    rows_xml = (
        '<row r="3"><c r="AB3" s="1"><v>1</v></c></row><row r="9"><c r="A9"/></row>'
    )
    body = workbook(
        rows_xml, styles=STYLES_XML, properties='<workbookPr date1904="1"/>'
    )
    assert read_first_sheets(spark, [body]) == [
        [[], [], [*[None] * 27, "1904-01-02 00:00:00"]]
    ]


def test_read_first_sheet_returns_null_for_corrupt_workbooks(spark):
    valid_body = workbook(sheet_xml(sheet(["1", "2"])))
    bodies = [
        *(
            None,
            b"",
            b"<html>",
            valid_body[:-30],
            valid_body[:60] + b"\xff" * 40 + valid_body[100:],
        ),
        workbook("<row><c>"),
        workbook('<row><c t="s"><v>9</v></c></row>'),
        workbook('<row r="9999999999"><c><v>1</v></c></row>'),
    ]
    assert read_first_sheets(spark, bodies) == [None] * len(bodies)


def test_read_workbook_prepends_metadata_to_each_detail_row(spark):
    rows = sheet(["101", "600", "x"], [], ["102", "N/A"], labels=["TSP", "OAC"])
    rows[:2] = [["TSP", None, "Name", "TSP"], ["1", "unlabelled", "NA", "007"]]
    bodies = [workbook(sheet_xml(sheet_rows)) for sheet_rows in (rows, sheet(), [])]
    assert evaluate(
        spark, "body binary", zip([*bodies, b"x"]), read_workbook(F.col("body"))
    ) == [
        (
            ["TSP", "Name", "TSP.1", "OAC", "Unnamed: 2", "Unnamed: 3"],
            [
                ["007", None, "101", "600", "x"],
                ["007", None],
                ["007", None, "102", None],
            ],
            None,
        ),
        (None, None, "short_sheet"),
        (None, None, "short_sheet"),
        (None, None, "bad_workbook"),
    ]


def test_flatten_handles_long_and_short_sheets_in_one_job(spark):
    long_sheet = {2: ["Loc"], 3: ["first"], 25_002: ["last"], 25_003: ["End"]}
    rows = [
        {"row_idx": row_idx, "cells": cells} for row_idx, cells in long_sheet.items()
    ]
    sheet_rows_df = make_df(
        spark, "sheet_rows", *rows, *rows, {"sheet_id": 2, "row_idx": 20}
    )
    flat_df, errors_df = flatten(
        sheet_rows_df, SheetLayout(header_row=2, footer_rows=1)
    )
    expected_cells = {0: ["first"], 24_999: ["last"]}
    assert_same_rows(
        flat_df, [(1, i, ["Loc"], expected_cells.get(i, [])) for i in range(25_000)]
    )
    assert errors_df.collect() == [(2, "short_sheet")]
