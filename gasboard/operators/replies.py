"""Select the latest attempt per call from the raw reply archive and parse reply bodies."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gasboard.functions.binding import built_once, expand
from gasboard.functions.charsets import REPLACEMENT, decode_body
from gasboard.functions.delimited import read_delimited
from gasboard.functions.replies import ATTEMPT_ORDER, is_usable, reply_error
from gasboard.functions.workbooks import read_first_sheet
from gasboard.operators.grouping import latest_per_key
from gasboard.sources.tables import read_table

CALL_KEY = ["run_id", "endpoint_id", "step", "url"]
LAST_REPLY_COLUMNS = [
    *ATTEMPT_ORDER,
    "archived_at",
    "call_error",
    "content_type",
    "body",
]


class SplitResult(NamedTuple):
    """The rows that passed a step, and those that failed it with an ``error_code``."""

    succeeded: DataFrame
    failed: DataFrame


def split_failures(df: DataFrame) -> SplitResult:
    """Split rows into succeeded and failed, based on whether ``error_code`` is set."""
    has_error = F.col("error_code").isNotNull()
    return SplitResult(df.filter(~has_error).drop("error_code"), df.filter(has_error))


def usable_bodies(replies: DataFrame, condition: Column, *columns: str) -> DataFrame:
    """Return the body and ``columns`` of matching successful replies, deduplicated by ID."""
    usable = replies.filter(condition & is_usable())
    return usable.select("reply_id", "content_type", "body", *columns).dropDuplicates(
        ["reply_id"]
    )


def with_last_reply(
    requests: DataFrame, replies: DataFrame, keys: list[str]
) -> DataFrame:
    """Left-join the ``LAST_REPLY_COLUMNS`` of the latest reply to each request on ``keys``.

    Requests are shuffled to match the replies' partitioning, so bodies are not shuffled again.
    A failed reply has a null body, and a missing reply sets ``call_error`` to ``no_response``.
    """
    attempts = replies.withColumns(
        {"call_error": reply_error(), "body": F.when(is_usable(), F.col("body"))}
    )
    latest = latest_per_key(
        attempts, keys, ATTEMPT_ORDER, LAST_REPLY_COLUMNS[len(ATTEMPT_ORDER) :]
    )
    error = F.when(F.col("reply_id").isNull(), "no_response").otherwise(
        F.col("call_error")
    )
    return requests.join(latest.hint("merge"), keys, "left").withColumn(
        "call_error", error
    )


@built_once
def reply_text() -> Column:
    """Decode a reply's ``body`` according to its ``content_type``."""
    return decode_body(F.col("body"), F.col("content_type"))


@built_once
def read_text_reply() -> Column:
    """Parse a reply as TSV if its ``body_kind`` is ``tsv``, otherwise as CSV."""
    return read_delimited(
        reply_text(), F.when(F.col("body_kind") == "tsv", "\t").otherwise(",")
    )


def get_last_attempts(replies: DataFrame) -> DataFrame:
    """Return the latest attempt for each call, even if it failed and an earlier one succeeded."""
    attempts = replies.select(
        *CALL_KEY, *ATTEMPT_ORDER, "status", reply_error().alias("error_code")
    )
    latest = latest_per_key(
        attempts.distinct(),
        CALL_KEY,
        ATTEMPT_ORDER,
        ["status", "error_code"],
        n_attempts=F.count("*"),
    )
    return latest.select(*CALL_KEY, "n_attempts", "reply_id", "status", "error_code")


def split_calls_by_outcome(replies: DataFrame) -> SplitResult:
    """Split archived calls into succeeded and failed, based on their latest attempt."""
    return split_failures(get_last_attempts(replies))


def call_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every archived call with its latest reply, without reading the bodies."""
    return get_last_attempts(read_table(spark, data_dir, "replies"))


def decode_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every successful non-workbook reply and count its replacement characters."""
    bodies = usable_bodies(
        read_table(spark, data_dir, "replies"), F.col("body_kind") != "xlsx"
    )
    decoded = bodies.select("reply_id", reply_text().alias("body_text"))
    valid_text = F.replace("body_text", F.lit(REPLACEMENT))
    return decoded.withColumn(
        "n_replaced", (F.length("body_text") - F.length(valid_text)).cast("long")
    )


def _cell_or_failure(*columns: Column | str) -> list[Column | str]:
    """Return the output columns for a cell. A failed document's error row has position (-1, -1)."""
    position_cols = [
        F.coalesce(name, F.lit(-1)).alias(name) for name in ("row_idx", "col_pos")
    ]
    return ["reply_id", *position_cols, *columns, "error_code"]


def parse_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cells of every CSV and TSV reply, or one error row if it cannot be parsed."""
    replies = read_table(spark, data_dir, "replies")
    bodies = usable_bodies(replies, F.col("body_kind").isin("csv", "tsv"), "body_kind")
    return (
        expand(bodies, read_text_reply())
        .select("*", F.posexplode_outer("data_rows").alias("row_idx", "cells"))
        .filter("row_idx IS NOT NULL OR error_code IS NOT NULL")
        .select("*", F.posexplode_outer("col_names").alias("col_pos", "col_name"))
        .select(
            *_cell_or_failure(
                "col_name", F.get("cells", F.col("col_pos")).alias("cell")
            )
        )
    )


def workbook_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the non-null cells of every workbook's first sheet, or one error row if unreadable."""
    bodies = usable_bodies(
        read_table(spark, data_dir, "replies"), F.col("body_kind") == "xlsx"
    )
    return (
        expand(bodies, F.struct(read_first_sheet(F.col("body")).alias("grid")))
        .select(
            "reply_id",
            F.when(F.col("grid").isNull(), "bad_workbook").alias("error_code"),
            F.posexplode_outer("grid").alias("row_idx", "cells"),
        )
        .select("*", F.posexplode_outer("cells").alias("col_pos", "cell"))
        .filter("cell IS NOT NULL OR error_code IS NOT NULL")
        .select(*_cell_or_failure("cell"))
    )
