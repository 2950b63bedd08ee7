"""Helpers for building small synthetic inputs and comparing results regardless of row order."""

import io
import zipfile
from collections import Counter
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gasboard.sources.catalog import Catalog
from gasboard.sources.tables import SCHEMAS, schema_ddl
from gasboard.sql_checks import get_query_sql
from tests.plain import STATE_FIELD_IDS

DAY = date(2022, 8, 5)
NOON = datetime(2022, 8, 5, 12, tzinfo=UTC)

CYCLE_LABELS = ["Timely", "Evening", "Intraday 1", "Intraday 2", "Intraday 3"]
CYCLE_CODES = [
    {
        "protocol": protocol,
        "cycle_no": cycle_no,
        "cycle_code": (
            "8" if (protocol, cycle_no) == ("csv_session", 5) else str(cycle_no)
        ),
        "cycle_label": label,
    }
    for protocol in ("csv_session", "csv_index", "xlsx_postback")
    for cycle_no, label in enumerate(CYCLE_LABELS, start=1)
]

DEFAULTS = {
    "site_id": 1,
    "site_name": "north",
    "protocol": "custom",
    "web_url": "https://north.example/",
    "url_templates": [
        "https://{host}/0/{code}",
        "https://{host}/1/{seq}",
        "https://{host}/2",
    ],
    "endpoint_id": 1,
    "endpoint_code": "main",
    "host": "north.example",
    "run_id": 1,
    "job_id": "job",
    "post_date": DAY,
    "step": 0,
    "body_kind": "csv",
    "url": "https://north.example/0/main",
    "status": 200,
    "sheet_id": 1,
    "batch_id": 1,
    "loc": "001",
    "flow_ind": "D",
    **dict.fromkeys(
        ["started_at", "fetched_at", "archived_at", "loaded_at", "modified_at"], NOON
    ),
}


def after_noon(**duration):
    return NOON + timedelta(**duration)


def make_arrow_table(table, rows):
    """Build an Arrow table with defaults. Reply, report and reading IDs auto-increment from 1."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl(table)))
    records = [
        DEFAULTS | dict.fromkeys(["reply_id", "report_id", "reading_id"], row_id) | row
        for row_id, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(spark, table, *rows):
    return spark.createDataFrame(make_arrow_table(table, rows), schema_ddl(table))


def make_catalog(spark, sites, endpoints=({},)):
    return Catalog(
        make_df(spark, "sites", *sites),
        make_df(spark, "endpoints", *endpoints),
        make_df(spark, "cycle_codes", *CYCLE_CODES),
    )


def write_tables(folder, **tables):
    """Write every table to ``folder`` as Parquet, leaving unspecified tables empty."""
    for table in SCHEMAS:
        pq.write_table(
            make_arrow_table(table, tables.get(table, ())), folder / f"{table}.parquet"
        )
    return str(folder)


def _comparable(value):
    if isinstance(value, float):
        return float(f"{value:.10g}")
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(_comparable, value)) if isinstance(value, list | tuple) else value


def to_multiset(rows):
    """Convert a DataFrame, an Arrow table or tuples to a multiset of rows."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns), strict=True)
    return Counter(map(_comparable, rows))


def assert_same_rows(actual, expected):
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not unexpected and not missing
    ), f"surplus {unexpected[:3]}, missing {missing[:3]}"


def run_duckdb_query(sql, data_dir):
    with duckdb.connect() as conn:
        for file in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(file)).create_view(file.stem)
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(spark, query, data_dir):
    actual = query(spark, data_dir)
    expected = run_duckdb_query(get_query_sql(query), data_dir)
    assert actual.columns == expected.column_names
    assert_same_rows(actual, expected)


def evaluate(spark, schema, rows, expression):
    """Evaluate an expression for each row and return the values in input order."""
    indexed_rows = [(index, *row) for index, row in enumerate(rows)]
    result_df = spark.createDataFrame(indexed_rows, f"number int, {schema}").select(
        "number", expression
    )
    return [row[1] for row in sorted(result_df.collect(), key=lambda row: row.number)]


def form_page(**values):
    """Build an HTML page with the five form state inputs. Pass None to omit an input."""
    state = dict.fromkeys(STATE_FIELD_IDS, "") | {
        f"__{name}": value for name, value in values.items()
    }
    return "".join(
        f'<input id="{field_id}" value="{value}">'
        for field_id, value in state.items()
        if value is not None
    )


def sheet_xml(rows):
    """Serialize rows of strings as worksheet XML, omitting null cells."""

    def render_cell(row_no, col_index, text):
        address = f"{chr(ord('A') + col_index)}{row_no}"
        return f'<c r="{address}" t="inlineStr"><is><t>{escape(text)}</t></is></c>'

    return "".join(
        f'<row r="{row_no}">'
        + "".join(
            render_cell(row_no, *item)
            for item in enumerate(row or ())
            if item[1] is not None
        )
        + "</row>"
        for row_no, row in enumerate(rows, start=1)
    )


def workbook(sheet_data, shared_strings="", styles="", properties=""):
    """Build XLSX bytes for a workbook whose first tab is stored as ``sheet2.xml``."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

    def render_relationships(*relationships):
        elements = (
            f'<Relationship Id="rId{rel_id}" Type="{rels_ns}/{rel_type}" Target="{target}"/>'
            for rel_id, (rel_type, target) in enumerate(relationships, start=1)
        )
        return f"<Relationships>{''.join(elements)}</Relationships>"

    tabs_xml = '<sheets><sheet sheetId="2" r:id="rId2"/><sheet sheetId="1" r:id="rId1"/></sheets>'
    parts = {
        "_rels/.rels": render_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook {main_xmlns} xmlns:r="{rels_ns}">{properties}{tabs_xml}</workbook>',
        "xl/_rels/workbook.xml.rels": render_relationships(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("sharedStrings", "sharedStrings.xml"),
            ("styles", "styles.xml"),
        ),
        "xl/worksheets/sheet1.xml": f"<worksheet {main_xmlns}>{sheet_xml([['Legend']])}</worksheet>",
        "xl/worksheets/sheet2.xml": f"<worksheet {main_xmlns}>{sheet_data}</worksheet>",
        "xl/sharedStrings.xml": f"<sst {main_xmlns}>{shared_strings}</sst>",
        "xl/styles.xml": f"<styleSheet {main_xmlns}>{styles}</styleSheet>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def sheet(*data_rows, labels=("Loc", "OAC")):
    """Return worksheet rows in the standard layout: metadata, header, data rows and footer."""
    footer = [[], ["Row count", str(len(data_rows))], ["Note"], ["End"]]
    return [["TSP"], ["007"], [], list(labels), *data_rows, *footer]


# A small workbook, a sparse variant with one distant cell, and their expected row and value counts.
NORMAL_AND_SPARSE_WORKBOOKS = [
    workbook(sheet_xml(sheet(["1", "2"])) + extra_row)
    for extra_row in ("", '<row r="65536"><c r="XFD65536"><v>9</v></c></row>')
]
NORMAL_AND_SPARSE_COUNTS = [(1, 3), (65_528, 65_528 + 6)]
