"""Parse and serialize delimited text stored in a column.

Spark's CSV source maps all files to one header by position, and cannot reject a single
document as a whole. These expressions parse each document with its own header. The
patterns never backtrack, so fields of any length are parsed in linear time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gasboard.functions.binding import let
from gasboard.functions.cells import header_labels, report

# <SEP> is a placeholder for the delimiter. A "+" after a quantifier makes it possessive.
_INSIDE_QUOTES = r'(?:[^"]+|"")*+'
# A field is an optional quoted part, followed by anything up to the next delimiter.
_FIELD = rf'(?:"{_INSIDE_QUOTES}"?)?+(?>[^<SEP>]*)'
# A blank line contains only spaces and tabs (only spaces if tab is the delimiter).
_NONBLANK_LINE_START = r"(?<![^\r\n])(?![ [\t&&[^<SEP>]]]*+(?:[\r\n]|\z))"
# A record ends at a line break outside quotes. A quote at the start of a field opens a quoted
# section that runs to the closing quote or the end of input; any other quote is a literal.
_RECORD = (
    rf'{_NONBLANK_LINE_START}(?:[^"\r\n]+|(?<![^<SEP>\r\n])"{_INSIDE_QUOTES}"?|")++'
)
_ENDS_INSIDE_QUOTES = rf'\A(?:{_FIELD}<SEP>)*+"{_INSIDE_QUOTES}\z'
# Group 1 captures the quoted text, and group 2 anything after the closing quote.
_QUOTED_FIELD = rf'(?s)\A"({_INSIDE_QUOTES})"?(.*)'

# Quote CSV special characters, and values a parser could mistake for a blank line or a BOM.
_NEEDS_QUOTES = r'[",\r\n]|\A(?:[ \t]*+\z|\x{FEFF})'


def _unquote(field: Column) -> Column:
    """Unquote a field, skipping the regex in the common case of exactly two quotes."""
    content = F.replace(
        F.regexp_extract(field, _QUOTED_FIELD, 1), F.lit('""'), F.lit('"')
    )
    suffix = F.regexp_extract(field, _QUOTED_FIELD, 2)
    stripped = F.replace(field, F.lit('"'))
    return (
        F.when(~field.startswith('"'), field)
        .when(F.octet_length(field) - F.octet_length(stripped) == 2, stripped)
        .otherwise(F.concat(content, suffix))
    )


def _build_pattern(template: str, escaped_delimiter: Column) -> Column:
    return F.replace(F.lit(template), F.lit("<SEP>"), escaped_delimiter)


def _split_records(records: Column, delimiter: Column, patterns: Column) -> Column:
    def split_fields(record: Column) -> Column:
        raw_fields = F.regexp_extract_all(
            F.concat(record, delimiter), patterns["field"], 1
        )
        return F.when(
            record.contains('"'), F.transform(raw_fields, _unquote)
        ).otherwise(F.split(record, patterns["separator"]))

    return F.transform(records, split_fields)


def _build_report_from_lines(lines: Column, has_unclosed_quote: Column) -> Column:
    header = F.get(lines, 0)
    n_cols = F.size(header)

    def has_extra_values(cells: Column) -> Column:
        extra_cells = F.slice(cells, n_cols + 1, F.size(cells))
        return (F.size(cells) > n_cols) & (F.array_join(extra_cells, "") != "")

    return report(
        header_labels(header),
        F.transform(
            F.slice(lines, 2, F.size(lines)), lambda cells: F.slice(cells, 1, n_cols)
        ),
        F.when(header.isNull(), "empty_body").when(
            has_unclosed_quote | F.exists(lines, has_extra_values), "bad_row"
        ),
    )


def read_delimited(text: Column, delimiter: Column) -> Column:
    """Parse one document into ``struct<col_names, data_rows, error_code>``.

    ``delimiter`` is a single character and may vary by row. Blank lines are skipped and
    the first record is the header. Cell text is preserved, short rows are not padded and
    extra empty fields are ignored. An extra value or an unclosed quote fails the whole
    document with ``bad_row``. A document without a header fails with ``empty_body``.
    """
    escaped_delimiter = F.regexp_replace(delimiter, "[^A-Za-z0-9]", r"\\$0")

    def parse_document(patterns: Column) -> Column:
        def parse_records(records: Column) -> Column:
            last = F.try_element_at(records, F.lit(-1))
            has_unclosed_quote = last.contains('"') & F.regexp_like(
                last, patterns["open_quote"]
            )
            lines = _split_records(records, delimiter, patterns)
            return let(
                lines, lambda rows: _build_report_from_lines(rows, has_unclosed_quote)
            )

        return let(F.regexp_extract_all(text, patterns["record"], 0), parse_records)

    patterns = F.struct(
        escaped_delimiter.alias("separator"),
        _build_pattern(_RECORD, escaped_delimiter).alias("record"),
        _build_pattern(f"({_FIELD})<SEP>", escaped_delimiter).alias("field"),
        _build_pattern(_ENDS_INSIDE_QUOTES, escaped_delimiter).alias("open_quote"),
    )
    return let(patterns, parse_document)


def skip_lines(text: Column, count: Column) -> Column:
    """Drop the first ``count`` lines, including blank ones. A count below 1 or null is a no-op."""
    line_pattern = r"(?:[^\r\n]++(?:\r\n?+|\n)?+|\r\n?+|\n)"
    pattern = F.concat(
        F.lit(rf"\A{line_pattern}{{0,"), F.greatest(count, F.lit(0)), F.lit("}+")
    )
    return let(
        text,
        lambda doc: F.when(
            count > 0, F.regexp_replace(doc, pattern, F.lit(""))
        ).otherwise(doc),
    )


def csv_line(cells: Column) -> Column:
    """Serialize an array of cells as one CSV line, with nulls as empty fields."""

    def quote_if_needed(cell: Column) -> Column:
        quoted = F.concat(
            F.lit('"'), F.replace(cell, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(cell.rlike(_NEEDS_QUOTES), quoted).otherwise(cell)

    joined = F.array_join(F.transform(cells, quote_if_needed), ",", "")
    # Quote a single empty field so that parsers do not skip it as a blank line.
    return let(
        joined,
        lambda line: F.concat(F.when(line == "", '""').otherwise(line), F.lit("\n")),
    )
