"""Parse the first sheet of an XLSX workbook. Spark cannot unzip, so this runs in Python."""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from datetime import datetime, timedelta
from decimal import Decimal
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# IDs of the built-in date and time number formats.
_DATE_FORMAT_IDS = frozenset([*range(14, 23), *range(45, 48)])
# Quoted text, bracketed colours or locales, and escaped characters in a format code.
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_LAST_ROW_NO, _LAST_COLUMN_NO = 1_048_576, 16_384


def _read_relationships(package: zipfile.ZipFile, part_path: str) -> dict[str, str]:
    """Return the target paths of a part's relationships, keyed by both ID and type."""
    folder, name = posixpath.split(part_path)
    targets = {}
    for rel in ElementTree.fromstring(
        package.read(posixpath.join(folder, f"_rels/{name}.rels"))
    ):
        path = posixpath.normpath(posixpath.join(folder, rel.get("Target"))).lstrip("/")
        targets[rel.get("Id")] = targets[posixpath.basename(rel.get("Type"))] = path
    return targets


def _find_date_styles(styles: ElementTree.Element, ns: str) -> set[str]:
    codes = {
        int(fmt.get("numFmtId")): fmt.get("formatCode")
        for fmt in styles.iter(f"{ns}numFmt")
    }

    def is_date_format(format_id: int) -> bool:
        if format_id not in codes:
            return format_id in _DATE_FORMAT_IDS
        return bool(
            re.search("[dmyhs]", _FORMAT_LITERALS.sub("", codes[format_id]).lower())
        )

    formats = styles.iterfind(f"{ns}cellXfs/{ns}xf")
    return {
        str(i)
        for i, xf in enumerate(formats)
        if is_date_format(int(xf.get("numFmtId", 0)))
    }


def _read_string_item(item: ElementTree.Element, ns: str) -> str:
    return "".join(
        node.findtext(f"{ns}t") or "" for node in (item, *item.findall(f"{ns}r"))
    )


def _format_number(raw: str) -> str:
    if raw.isdigit():
        return str(int(raw))
    return format(Decimal(repr(float(raw) + 0.0)).normalize(), "f")


def _format_serial_date(serial: float, date1904: bool) -> str | None:
    if date1904:
        epoch = datetime(1904, 1, 1)
    else:
        # Excel's 1900 date system incorrectly treats 1900 as a leap year.
        epoch = datetime(1899, 12, 31 if 1 <= serial < 60 else 30)
    try:
        return (epoch + timedelta(days=serial, milliseconds=500)).isoformat(
            " ", "seconds"
        )
    except OverflowError:
        # Treat an out-of-range date as a cell-level error, as spreadsheets do.
        return None


def _parse_column_no(cell_ref: str) -> int:
    column_no = 0
    for letter in cell_ref.rstrip("0123456789"):
        column_no = column_no * 26 + ord(letter) - ord("A") + 1
    return column_no


def _read_grid(package: zipfile.ZipFile) -> list[list[str | None]]:
    workbook_path = _read_relationships(package, "")["officeDocument"]
    workbook = ElementTree.fromstring(package.read(workbook_path))
    paths = _read_relationships(package, workbook_path)
    ns = workbook.tag.removesuffix("workbook")

    def read_part(key: str) -> ElementTree.Element:
        return ElementTree.fromstring(
            package.read(paths[key]) if key in paths else "<none/>"
        )

    strings = [
        _read_string_item(item, ns)
        for item in read_part("sharedStrings").findall(f"{ns}si")
    ]
    date_styles = _find_date_styles(read_part("styles"), ns)
    date1904 = any(
        p.get("date1904") in ("1", "true") for p in workbook.iter(f"{ns}workbookPr")
    )

    def read_cell(cell: ElementTree.Element) -> str | None:
        cell_type = cell.get("t", "n")
        raw = cell.findtext(f"{ns}v")
        if cell_type == "inlineStr":
            return "".join(
                _read_string_item(item, ns) for item in cell.findall(f"{ns}is")
            )
        if not raw or cell_type == "e":
            return None
        if cell_type == "s":
            return strings[int(raw)]
        if cell_type == "b":
            return str(raw in ("1", "true"))
        if cell_type == "d":
            return datetime.fromisoformat(raw).strftime("%Y-%m-%d %H:%M:%S")
        if cell_type == "n":
            is_date = cell.get("s", "0") in date_styles
            return (
                _format_serial_date(float(raw), date1904)
                if is_date
                else _format_number(raw)
            )
        return raw

    first_sheet = workbook.find(f"{ns}sheets/{ns}sheet")
    sheet_path = next(
        paths[value] for key, value in first_sheet.items() if key.endswith("}id")
    )
    rows: dict[int, list[str | None]] = {}
    row_no = 0
    for row in ElementTree.fromstring(package.read(sheet_path)).iter(f"{ns}row"):
        row_no, column_no, values = int(row.get("r", row_no + 1)), 0, {}
        for cell in row.findall(f"{ns}c"):
            column_no = _parse_column_no(cell.get("r", "")) or column_no + 1
            if value := read_cell(cell):
                values[column_no] = value
        if row_no > _LAST_ROW_NO or max(values, default=0) > _LAST_COLUMN_NO:
            raise ValueError(f"row {row_no} reaches outside the sheet")
        if values:
            rows[row_no] = [values.get(i + 1) for i in range(max(values))]
    return [rows.get(i + 1, []) for i in range(max(rows, default=0))]


def _try_read_grid(body: bytes | None) -> list[list[str | None]] | None:
    if not body:
        return None
    try:
        with zipfile.ZipFile(io.BytesIO(body)) as package:
            return _read_grid(package)
    except MemoryError:
        raise
    except Exception:
        # Corruption can raise errors in the ZIP, deflate or XML layer or in any cell value.
        # A single corrupt workbook must not fail the task.
        return None


def read_first_sheet(body: Column) -> Column:
    """Return the first sheet as rows of strings starting at A1, or null if it is unreadable.

    Blank and error cells are null. Trailing empty cells and rows are dropped. Dates are
    formatted as ``YYYY-MM-DD HH:MM:SS``, and formulas return their cached result.
    """

    def read(bodies: pa.Array) -> pa.Array:
        # Only one workbook at a time is held in memory as Python objects.
        grid_type = pa.list_(pa.list_(pa.string()))
        grids = [pa.array([_try_read_grid(body.as_py())], grid_type) for body in bodies]
        return pa.chunked_array(grids, grid_type).combine_chunks()

    return F.arrow_udf(read, "array<array<string>>")(body)
