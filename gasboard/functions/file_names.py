"""Build and parse report file names: ``<site>_data_<gas day>_<epoch seconds>.csv``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gasboard.functions.dates import ISO_DATE, format_epoch, parse_date, parse_epoch

_FILE_NAME = rf"(?s)\A(.+)_data_({ISO_DATE})_([0-9]{{1,10}}(?:\.[0-9]{{1,6}})?)\.csv\z"

# Characters that are unsafe in a path segment, and their percent-encodings.
_ESCAPES = (("%", "%25"), ("/", "%2F"), (":", "%3A"), ("\0", "%00"))


def file_name(
    site_name: Column | str, post_date: Column | str, saved_at: Column | str
) -> Column:
    """Build the report file name for a site's run for one gas day."""
    iso_date = F.date_format(post_date, "yyyy-MM-dd")
    return F.concat(
        site_name,
        F.lit("_data_"),
        iso_date,
        F.lit("_"),
        format_epoch(saved_at),
        F.lit(".csv"),
    )


def parse_file_name(name: Column) -> Column:
    """Return ``struct<site_name, post_date, saved_at>``, or null if the name is invalid."""
    post_date = parse_date(F.regexp_extract(name, _FILE_NAME, 2))
    parts = F.struct(
        F.regexp_extract(name, _FILE_NAME, 1).alias("site_name"),
        post_date.alias("post_date"),
        parse_epoch(F.regexp_extract(name, _FILE_NAME, 3)).alias("saved_at"),
    )
    return F.when(post_date.isNotNull(), parts)


def escape_name(name: Column) -> Column:
    """Percent-encode a name derived from data so it is safe as the last path segment."""
    for char, encoded in _ESCAPES:
        name = F.replace(name, F.lit(char), F.lit(encoded))
    return name


def extract_name_from_path(path: Column) -> Column:
    """Return the last path segment, reversing the encoding applied by ``escape_name``."""
    name = F.substring_index(path, "/", -1)
    for char, encoded in reversed(_ESCAPES):
        name = F.replace(name, F.lit(encoded), F.lit(char))
    return name
