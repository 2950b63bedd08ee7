"""Decode response bodies using their declared charset, replacing invalid byte sequences.

Spark's ``decode`` fails on invalid bytes and supports few charsets. ISO-8859-1 never
fails and maps each byte to one character, so it is used as an intermediate
representation in which string functions can replace invalid sequences.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from gasboard.functions.binding import let

REPLACEMENT = "\N{REPLACEMENT CHARACTER}"
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Charset aliases, lowercased and without punctuation. Any other name falls back to UTF-8.
_LATIN_1 = ("iso88591", "latin1", "l1")
_WINDOWS_1252 = ("windows1252", "cp1252")
_ASCII = ("usascii", "ascii")
_UTF_16 = ("utf16", "utf16le", "utf16be")

_CHARSET_PARAM_PATTERN = r"(?i)(?:\A|;)\s*charset\s*=([^;]*)"
_NON_ALPHANUMERIC_PATTERN = "[^A-Za-z0-9]"
_TEXT_TYPE_PATTERN = r"(?i)\A\s*text/"

# The only bytes on which windows-1252 differs from ISO-8859-1.
_WINDOWS_BYTES = bytes(range(0x80, 0xA0))


def _parse_charset(content_type: Column) -> Column:
    declared = F.regexp_replace(
        F.regexp_extract(content_type, _CHARSET_PARAM_PATTERN, 1),
        _NON_ALPHANUMERIC_PATTERN,
        "",
    )
    return F.when(content_type.rlike(_CHARSET_PARAM_PATTERN), declared).when(
        content_type.rlike(_TEXT_TYPE_PATTERN), _LATIN_1[0]
    )


def _matches_charset(charset: Column, *aliases: str) -> Column:
    return charset.rlike(rf"(?i)\A(?:{'|'.join(aliases)})\z")


def _decode_windows_1252(latin1_text: Column) -> Column:
    """Remap only the bytes that differ from ISO-8859-1, which is faster than a full translate."""
    mapping = _WINDOWS_BYTES.decode("latin-1"), _WINDOWS_BYTES.decode(
        "cp1252", "replace"
    )
    matches = F.array_distinct(
        F.regexp_extract_all(latin1_text, F.lit(r"[\x80-\x9F]"), 0)
    )
    return F.aggregate(
        matches,
        latin1_text,
        lambda acc, byte: F.replace(acc, byte, F.translate(byte, *mapping)),
    )


def _decode_utf16_units(latin1_text: Column, encoding: str) -> Column:
    """Replace unpaired surrogates and a truncated final code unit, then decode."""
    code_unit = "{}." if encoding == "UTF-16BE" else ".{}"
    bmp, high, low = map(
        code_unit.format, (r"[^\xD8-\xDF]", r"[\xD8-\xDB]", r"[\xDC-\xDF]")
    )
    # Each match starts where the previous one ended: valid code units, then an invalid one.
    invalid_pattern = rf"(?s)\G((?:{bmp}|{high}{low})*+)(?:{high}.\z|..?)"
    sanitized = F.regexp_replace(
        latin1_text,
        invalid_pattern,
        "$1" + REPLACEMENT.encode(encoding).decode("latin-1"),
    )
    return F.decode(F.encode(sanitized, "ISO-8859-1"), encoding)


def _decode_utf16(latin1_text: Column, charset: Column) -> Column:
    is_big_endian = _matches_charset(charset, "utf16be") | (
        _matches_charset(charset, "utf16") & latin1_text.startswith("\xfe\xff")
    )
    return F.when(
        is_big_endian, _decode_utf16_units(latin1_text, "UTF-16BE")
    ).otherwise(_decode_utf16_units(latin1_text, "UTF-16LE"))


def decode_utf8(body: Column) -> Column:
    """Decode UTF-8, replacing each invalid sequence with U+FFFD."""
    return F.make_valid_utf8(body.cast("string"))


def decode_body(body: Column, content_type: Column) -> Column:
    """Decode a response body and strip any leading byte-order mark.

    The ``charset`` parameter always takes precedence over the content. If it is absent,
    ``text/*`` defaults to ISO-8859-1 and other types to UTF-8. A null body decodes to an
    empty string.
    """
    latin1_text = F.decode(body, "ISO-8859-1")
    ascii_text = F.regexp_replace(latin1_text, r"\P{ASCII}", REPLACEMENT)

    def decode(charset: Column) -> Column:
        return (
            F.when(body.isNull(), "")
            .when(_matches_charset(charset, *_LATIN_1), latin1_text)
            .when(
                _matches_charset(charset, *_WINDOWS_1252),
                _decode_windows_1252(latin1_text),
            )
            .when(_matches_charset(charset, *_ASCII), ascii_text)
            .when(
                _matches_charset(charset, *_UTF_16), _decode_utf16(latin1_text, charset)
            )
            .otherwise(decode_utf8(body))
        )

    def strip_bom(text: Column) -> Column:
        return F.when(
            text.startswith(BYTE_ORDER_MARK), F.substr(text, F.lit(2))
        ).otherwise(text)

    return let(let(_parse_charset(content_type), decode), strip_bom)


def decode_page(body: bytes | None, content_type: str | None) -> str:
    """Decode a single response body within a task. Python equivalent of ``decode_body``."""
    charset = _LATIN_1[0] if re.search(_TEXT_TYPE_PATTERN, content_type or "") else ""
    if match := re.search(_CHARSET_PARAM_PATTERN, content_type or ""):
        charset = re.sub(_NON_ALPHANUMERIC_PATTERN, "", match[1]).lower()
    utf_16 = charset.replace("utf", "utf-")
    codecs = {
        _LATIN_1: "latin-1",
        _WINDOWS_1252: "cp1252",
        _ASCII: "ascii",
        _UTF_16: utf_16,
    }
    codec = next(
        (codec for aliases, codec in codecs.items() if charset in aliases), "utf-8"
    )
    return (body or b"").decode(codec, "replace").removeprefix(BYTE_ORDER_MARK)
