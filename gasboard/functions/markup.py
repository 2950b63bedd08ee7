"""Extract links and form inputs from HTML pages, which may be malformed.

Pages are scanned in the JVM in linear time. Only the extracted strings are sent to
Python, whose standard library provides the HTML entity table.
"""

from __future__ import annotations

import html
import re
from html.entities import html5

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_NAME_END = r"(?=[\s/>])"
# The rest of a tag after its name, up to the first ">" outside a quoted value.
_TAG_REST = r"""(?:[^>=]+|=\s*(?:"[^"]*"|'[^']*')?)*+(?:>|\z)"""
_COMMENT = r"<!--.*?(?:-->|\z)"
# Raw text elements, whose content is not parsed as markup.
_RAW_TEXT = "|".join(
    rf"<{name}{_NAME_END}{_TAG_REST}.*?(?:</{name}{_NAME_END}{_TAG_REST}|\z)"
    for name in ("script", "style")
)
# Any non-text token that starts with "<".
_MARKUP = rf"{_COMMENT}|{_RAW_TEXT}|</?[a-z]{_TAG_REST}|<[!?][^>]*+(?:>|\z)"
_ASSIGNMENT = r"""\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+)"""

# Group 1 captures the name of a named entity, including any trailing ";" or "=".
_ENTITY = re.compile(r"&(?:#\w+;?|([A-Za-z0-9]+[;=]?))", re.ASCII)
_LONG_REFERENCE = re.compile(r"&#([0-9]{9,})")


def _pattern_until_tag(stop: str) -> str:
    """Return a pattern for all text and markup before the next actual tag matching ``stop``."""
    return rf"(?:[^<]+|(?!{stop})(?:{_MARKUP}|<))*+"


def _extract_elements(page: Column, tag: str, content: str = "") -> Column:
    """Return each element's raw HTML: its start tag, followed by the match for ``content``."""
    start = f"<{tag}{_NAME_END}"
    pattern = rf"(?is)\G{_pattern_until_tag(start)}({start}{_TAG_REST}(?<=>){content})"
    return F.regexp_extract_all(page, F.lit(pattern), 1)


def _extract_attribute(element: Column, name: str) -> Column:
    """Return an attribute's raw value from the element's start tag, or null if it is absent."""
    target_attr = rf"{name}(?=[\s/>=])"
    other_attrs = (
        rf"(?:[\s/]++|(?!{target_attr})[^\s/>][^\s/>=]*+(?:{_ASSIGNMENT})?+)*+"
    )
    value = r"""\s*+=\s*+["']?+((?<=")[^"]*+|(?<=')[^']*+|[^\s>]*+)"""
    pattern = rf"(?is)\A<[a-z]++{other_attrs}{target_attr}"
    return F.when(element.rlike(pattern), F.regexp_extract(element, pattern + value, 1))


def unescape_text(text: str) -> str:
    """Unescape HTML entities.

    Python rejects very long integers, so decimal references are truncated to eight
    significant digits, which is still outside the Unicode range.
    """
    return html.unescape(
        _LONG_REFERENCE.sub(lambda match: f"&#0{match[1].lstrip('0')[:8]}", text)
    )


def unescape_attribute(value: str) -> str:
    """Unescape entities, preserving query strings such as ``?a=1&region=2`` as browsers do."""
    return _ENTITY.sub(
        lambda match: (
            unescape_text(match[0]) if not match[1] or match[1] in html5 else match[0]
        ),
        value,
    )


def _resolve_entities(elements: Column, *fields: str) -> Column:
    """Unescape entities in an array of structs. All fields except ``text`` are attributes."""

    def unescape_field(strings: pa.Array, field: str) -> pa.Array:
        unescape = unescape_text if field == "text" else unescape_attribute
        encoded = strings.dictionary_encode()
        unescaped = [unescape(string) for string in encoded.dictionary.to_pylist()]
        return pa.array(unescaped, strings.type).take(encoded.indices)

    def resolve(batch: pa.Array) -> pa.Array:
        columns = [unescape_field(batch.values.field(field), field) for field in fields]
        return pa.ListArray.from_arrays(
            batch.offsets, pa.StructArray.from_arrays(columns, fields)
        )

    result_type = f"array<struct<{', '.join(f'{field}: string' for field in fields)}>>"
    return F.arrow_udf(resolve, result_type)(elements)


def links(page: Column) -> Column:
    """Return a page's ``<a>`` elements in document order, as ``array<struct<href, text>>``.

    ``text`` concatenates all nested text. An unclosed link ends at the end of its table
    cell or at the start of the next link.
    """

    def parse_link(element: Column) -> Column:
        text = F.regexp_replace(element, f"(?is)(?=<)(?:{_MARKUP})", "")
        return F.struct(
            _extract_attribute(element, "href").alias("href"), text.alias("text")
        )

    closed_pattern = _pattern_until_tag(f"</?a{_NAME_END}") + "(?=</)"
    unclosed_pattern = _pattern_until_tag(f"</?(?:a|t[dhr]|table){_NAME_END}")
    anchors = _extract_elements(
        page, "a", content=f"(?:{closed_pattern}|{unclosed_pattern})"
    )
    return _resolve_entities(F.transform(anchors, parse_link), "href", "text")


def inputs(page: Column) -> Column:
    """Return a page's ``<input>`` elements in document order, as ``array<struct<id, value>>``."""
    fields = ("id", "value")

    def parse_input(element: Column) -> Column:
        return F.struct(
            *(_extract_attribute(element, field).alias(field) for field in fields)
        )

    return _resolve_entities(
        F.transform(_extract_elements(page, "input"), parse_input), *fields
    )
