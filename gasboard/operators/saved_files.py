"""Parse the file name metadata and the rows of saved CSV files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gasboard.functions.binding import expand
from gasboard.functions.cells import value_of
from gasboard.functions.delimited import read_delimited
from gasboard.functions.file_names import parse_file_name

SITE_DAY_KEY = ["site_name", "post_date"]
SAVE_ORDER = ["saved_at", "file_name"]


def parse_saved_files(files: DataFrame) -> DataFrame:
    """Parse ``(file_name, csv_text)`` rows, using each file's own header.

    Adds ``site_name``, ``post_date`` and ``saved_at`` from the name, ``col_names`` and
    ``data_rows`` from the text, and ``error_code``: ``bad_name`` or the parse error.
    """
    with_metadata = expand(files, parse_file_name(F.col("file_name")))
    has_valid_name = F.col("post_date").isNotNull()
    parsed = expand(
        with_metadata,
        F.when(has_valid_name, read_delimited(F.col("csv_text"), F.lit(","))),
    )
    error = F.when(has_valid_name, F.col("error_code")).otherwise("bad_name")
    return parsed.withColumn("error_code", error)


def row_digests() -> Column:
    """Return a SHA-256 digest of the normalized content of each row in a parsed file.

    The digest ignores column order, missing values and the trailing ``.0`` added to integers
    when a column is saved as floating point.
    """

    def hash_row(cells: Column) -> Column:
        def build_pair(label: Column, cell: Column) -> Column:
            integer_text = F.regexp_replace(cell, r"\A(-?[0-9]+)\.0\z", "$1")
            normalized = F.when(cell.endswith(".0"), integer_text).otherwise(
                value_of(cell)
            )
            return F.struct(label.alias("label"), normalized.alias("cell"))

        pairs = F.filter(
            F.zip_with("col_names", cells, build_pair),
            lambda pair: pair["cell"].isNotNull(),
        )
        return F.sha2(F.to_json(F.sort_array(pairs)), 256)

    return F.transform("data_rows", hash_row)
