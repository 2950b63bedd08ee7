"""Column expressions for report labels and cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gasboard.functions.binding import let

# Missing-value tokens, matched against the whole cell. Case- and whitespace-sensitive.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

UNNAMED = "Unnamed"

_QUANTITY_PATTERN = r"\A[+-]?(?:[0-9]+|[0-9]{1,3}(?:,[0-9]{3})++)(?:\.0+)?\z"


def is_value(cell: Column) -> Column:
    """Return whether a cell is neither null nor a missing-value token."""
    return cell.isNotNull() & ~cell.isin(*MISSING_TOKENS)


def value_of(cell: Column) -> Column:
    """Return a cell's text unchanged, or null if it is a missing-value token."""
    return F.when(~cell.isin(*MISSING_TOKENS), cell)


def array_indices(items: Column) -> Column:
    """Return the zero-based indices of an array's elements."""
    return F.transform(items, lambda _, position: position)


def array_index_of(items: Column | str, item: Column | str) -> Column:
    """Return the first zero-based index of ``item``, or -1, for which ``get`` returns null."""
    return (F.array_position(items, item) - 1).cast("int")


def normalize_label(text: Column | str) -> Column:
    """Trim and lowercase a label or name for comparison."""
    return F.lower(F.trim(text))


def blank_to_null(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def label_or_unnamed(label: Column, position: Column) -> Column:
    """Return the label, or ``Unnamed: <position>`` if it is null or empty."""
    return F.when(label != "", label).otherwise(
        F.concat(F.lit(f"{UNNAMED}: "), position)
    )


def deduplicate_labels(labels: Column) -> Column:
    """Deduplicate labels left to right, using the first unused suffix of ``.1``, ``.2``, ..."""

    def append_unique(acc: Column, label: Column) -> Column:
        suffixes = F.sequence(F.lit(1), F.size(acc))
        candidates = F.transform(
            suffixes, lambda suffix: F.concat(label, F.lit("."), suffix)
        )
        unique_label = F.when(
            F.array_contains(acc, label), F.array_except(candidates, acc)[0]
        )
        return F.concat(acc, F.array(unique_label.otherwise(label)))

    def rename_duplicates(original: Column) -> Column:
        renamed = F.aggregate(original, F.array().cast("array<string>"), append_unique)
        return F.when(
            F.size(F.array_distinct(original)) < F.size(original), renamed
        ).otherwise(original)

    return let(labels, rename_duplicates)


def header_labels(header: Column) -> Column:
    """Build unique column names for delimited text, so ``A,A,A.1`` becomes ``A,A.2,A.1``.

    A duplicate gets the first suffix that collides with no other column. An explicit label takes
    precedence over the ``Unnamed`` label generated for an empty one, regardless of position.
    """

    def rename_duplicates(labels: Column) -> Column:
        def resolve_label(label: Column, position: Column) -> Column:
            n_before = F.when(F.get(header, position) == "", F.size(header)).otherwise(
                position
            )
            n_duplicates = n_before - F.size(
                F.array_remove(F.slice(header, 1, n_before), label)
            )
            suffixes = F.sequence(F.lit(1), F.size(labels))
            candidates = F.transform(
                suffixes, lambda suffix: F.concat(label, F.lit("."), suffix)
            )
            unique_label = F.get(F.array_except(candidates, labels), n_duplicates - 1)
            return F.when(n_duplicates == 0, label).otherwise(unique_label)

        has_duplicates = F.size(F.array_distinct(labels)) < F.size(labels)
        return F.when(has_duplicates, F.transform(labels, resolve_label)).otherwise(
            labels
        )

    return let(F.transform(header, label_or_unnamed), rename_duplicates)


def report(col_names: Column, data_rows: Column, error_code: Column) -> Column:
    """Build the struct that every document reader returns. Labels and rows are null on error."""
    null_col = F.lit(None)

    def build_struct(names: Column, rows: Column, error: Column) -> Column:
        return F.struct(
            names.alias("col_names"), rows.alias("data_rows"), error.alias("error_code")
        )

    return let(
        error_code.cast("string"),
        lambda error: F.when(
            error.isNull(), build_struct(col_names, data_rows, error)
        ).otherwise(build_struct(null_col, null_col, error)),
    )


def count_rows(data_rows: Column | str) -> Column:
    """Count a report's rows, returning 0 for a failed report."""
    return F.coalesce(F.array_size(data_rows), F.lit(0)).cast("long")


def count_values(data_rows: Column | str) -> Column:
    """Count a report's non-missing cells, returning 0 for a failed report."""
    return count_rows(F.filter(F.flatten(data_rows), is_value))


def parse_quantity(text: Column) -> Column:
    """Parse an integer quantity such as ``-1,200`` or ``1200.00``; return null for other text."""
    digits = F.replace(F.substring_index(text, ".", 1), F.lit(","))
    return F.when(text.rlike(_QUANTITY_PATTERN), digits.try_cast("long"))
