"""Decoding and delimited text. The damaged inputs are made up for these tests."""

import io
import random
from datetime import UTC, date, datetime

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gasboard.functions.cells import MISSING_TOKENS, parse_quantity
from gasboard.functions.charsets import decode_body, decode_page
from gasboard.functions.delimited import csv_line, read_delimited, skip_lines
from gasboard.functions.file_names import file_name, parse_file_name
from tests import plain
from tests.builders import evaluate

REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"


def decode_with_spark(spark, replies):
    text = decode_body(F.col("body"), F.col("content_type"))
    return evaluate(spark, "body binary, content_type string", replies, text)


def parse_with_spark(spark, documents):
    """Return each document's error code, or its labels and padded rows."""
    reader = read_delimited(F.col("text"), F.col("delimiter"))
    reports = evaluate(spark, "text string, delimiter string", documents, reader)
    return [
        error or (labels, [row + [None] * (len(labels) - len(row)) for row in rows])
        for labels, rows, error in reports
    ]


def parse_with_reference(text, delimiter):
    try:
        return plain.parse_delimited_text(text, delimiter)
    except plain.ScrapeError as failure:
        return str(failure)


def test_the_declared_character_set_decides(spark):
    cases = {
        (b"\xe9", "text/csv"): "é",
        (b"\xc3\xa9", "text/csv"): "Ã©",
        (b"\xc3\xa9", None): "é",
        (b"\xe9", "application/octet-stream"): REPLACEMENT_CHAR,
        (
            b"\x80\x81",
            "text/plain; CharSet = 'Windows-1252' ; x=1",
        ): f"€{REPLACEMENT_CHAR}",
        (b"\xc3\xa9", "text/plain; charset=site-default"): "é",
        (b"\xc3\xa9", "text/plain; not-a-charset=utf-8"): "Ã©",
        (b"\xef\xbb\xbf\xef\xbb\xbfa\r\n", None): "\N{ZERO WIDTH NO-BREAK SPACE}a\r\n",
        (b"\xfe\xff\x00a", "text/plain; charset=UTF-16"): "a",
        (None, "text/csv"): "",
    }
    assert decode_with_spark(spark, cases) == list(cases.values())


def test_any_bytes_decode_as_in_python(spark):
    chance = random.Random(0)
    awkward = b"a\n\x00$\\\x80\x81\x9f\xa0\xbf\xc2\xd8\xdc\xe0\xed\xf0\xf4"
    marks = {"utf-16": [b"\xff\xfe", b"\xfe\xff"], "utf-8": [b"", b"\xef\xbb\xbf"]}
    replies = [
        (
            mark + bytes(chance.choices(awkward, k=chance.randrange(9))),
            f"text/csv; charset={name}",
        )
        for name in (
            "utf-8",
            "utf-16",
            "utf-16le",
            "utf-16be",
            "cp1252",
            "us-ascii",
            "latin1",
        )
        for mark in marks.get(name, [b""])
        for _ in range(400)
    ]
    expected = [plain.decode(*reply) for reply in replies]
    assert (
        decode_with_spark(spark, replies)
        == expected
        == [decode_page(*reply) for reply in replies]
    )


def test_each_rule_of_delimited_text(spark):
    cases = {
        "Loc,,Loc,\n1,x,2,": (
            ["Loc", "Unnamed: 1", "Loc.1", "Unnamed: 3"],
            [["1", "x", "2", ""]],
        ),
        "A,A.1,A,A.1": (["A", "A.1", "A.2", "A.1.1"], []),
        "A,A,A.1": (["A", "A.2", "A.1"], []),
        ",Unnamed: 0": (["Unnamed: 0.1", "Unnamed: 0"], []),
        "\t\nA\n \t \n1": (["A"], [["1"]]),
        'A,B\n"x ""y"", z","1\n2"': (["A", "B"], [['x "y", z', "1\n2"]]),
        'A,B\r12" line, "x"\r\n': (["A", "B"], [['12" line', ' "x"']]),
        'A,B,C\nN/A,007,"1,200"': (["A", "B", "C"], [["N/A", "007", "1,200"]]),
        "\n  \nA,B\n\n1": (["A", "B"], [["1", None]]),
        'A,B\n1,2,,""': (["A", "B"], [["1", "2"]]),
        'A\n""\n" "\n': (["A"], [[""], [" "]]),
        "A,B\n1,2\n3,4,5": "bad_row",
        'A,B\n1,"2\n3,4': "bad_row",
        'A\n"x""': "bad_row",
        "": "empty_body",
        " \r\n": "empty_body",
    }
    assert parse_with_spark(spark, [(text, ",") for text in cases]) == list(
        cases.values()
    )


def test_any_text_parses_as_with_the_csv_module(spark):
    chance = random.Random(0)
    documents = [
        (
            "".join(chance.choices(f'{sep * 3}"""\n\n\r ab,', k=chance.randrange(14))),
            sep,
        )
        for sep in ",\t;|.^]\\-&$d1§😀 "
        for _ in range(1000)
    ]
    assert parse_with_spark(spark, documents) == [
        parse_with_reference(*document) for document in documents
    ]


def test_very_long_fields_and_lines_are_read_whole(spark):
    remark = 'a "b",\n' * 200_000
    quoted = remark.replace('"', '""')
    documents = [
        (f'A\n{" " * 500_000}\n"{quoted}"', ","),
        ("A\n1" + ',""' * 200_000, ","),
    ]
    assert parse_with_spark(spark, documents) == [(["A"], [[remark]]), (["A"], [["1"]])]


CELL_STRATEGY = st.none() | st.text(
    ' ,"\r\n\tab0é😀\N{ZERO WIDTH NO-BREAK SPACE}', min_size=1, max_size=4
)
TABLE_STRATEGY = st.integers(1, 3).flatmap(
    lambda width: st.lists(
        st.lists(CELL_STRATEGY, min_size=width, max_size=width), min_size=1, max_size=4
    )
)


@settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(tables=st.lists(TABLE_STRATEGY, min_size=40, max_size=40))
def test_pandas_reads_written_lines_back_unchanged(spark, tables):
    text = F.array_join(F.transform("rows", csv_line), "")
    texts = evaluate(
        spark, "rows array<array<string>>", [(rows,) for rows in tables], text
    )
    for rows, written in zip(tables, texts, strict=True):
        read = pd.read_csv(
            io.StringIO(written), header=None, dtype=str, na_filter=False
        )
        assert read.values.tolist() == [[cell or "" for cell in row] for row in rows]


def test_skipped_lines_count_blanks_and_ignore_quotes(spark):
    text = '# "open\r\n\rA\n1'
    counts = [None, -1, 0, 1, 2, 4, 2**31 - 1]
    rest = skip_lines(F.lit(text), F.col("count"))
    assert evaluate(spark, "count int", [(count,) for count in counts], rest) == [
        *(text, text, text),
        *("\rA\n1", "A\n1", "", ""),
    ]


def test_missing_value_tokens_are_those_of_pandas():
    assert sorted(MISSING_TOKENS) == sorted(plain.STR_NA_VALUES)


def test_quantities_are_whole_numbers_within_64_bits(spark):
    cases = {"007": 7, "+1,200": 1200, "-1200.00": -1200, str(-(2**63)): -(2**63)}
    cases |= dict.fromkeys(
        ["1,20", "1200,000", "1.5", "1e3", "(5)", "12F", "5\n", str(2**63)]
    )
    numbers = evaluate(spark, "text string", zip(cases), parse_quantity(F.col("text")))
    assert numbers == list(cases.values())


def test_file_names_are_exact_to_the_microsecond(spark):
    saves = [
        ("a_data_b", date(2022, 8, 5), datetime(2022, 8, 5, 0, 0, 0, micros, UTC))
        for micros in (0, 1, 120_000)
    ]
    schema = "site string, day date, saved timestamp"
    name = file_name("site", "day", "saved")
    assert evaluate(spark, schema, saves, name) == [
        f"a_data_b_data_2022-08-05_1659657600.{decimals}.csv"
        for decimals in ("0", "000001", "12")
    ]
    same = parse_file_name(name) == F.struct("site", "day", "saved")
    assert evaluate(spark, schema, saves, same) == [True] * 3
