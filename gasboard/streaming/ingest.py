"""Parse report downloads as they arrive in the archive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gasboard.functions.binding import built_once, expand
from gasboard.functions.cells import count_rows, count_values
from gasboard.functions.grids import read_workbook
from gasboard.functions.replies import reply_error
from gasboard.operators.replies import read_text_reply, split_failures
from gasboard.operators.reports import clean_reports
from gasboard.sinks.store import Append, Store
from gasboard.streaming.batches import FETCH_DATE, start, filter_new_replies

_REPLY_ID_COLUMNS = ["reply_id", "run_id", "endpoint_id"]


@built_once
def _read_download() -> Column:
    is_workbook = F.col("body_kind") == "xlsx"
    workbook = read_workbook(F.when(is_workbook, F.col("body")))
    report = F.when(is_workbook, workbook).otherwise(read_text_reply())
    return F.when(F.col("call_error").isNull(), report)


def _ingest_batch(batch: DataFrame, store: Store) -> Store:
    parsed_df = clean_reports(
        expand(filter_new_replies(batch, store, "ingested"), _read_download())
    )
    error_code = F.coalesce("call_error", "error_code").alias("error_code")
    reports_df = parsed_df.select(
        *_REPLY_ID_COLUMNS, FETCH_DATE, error_code, "col_names", "data_rows"
    )
    staged_store = store.stage(Append("reports", reports_df))
    appended_df = staged_store.read_added("reports")
    return staged_store.stage(
        Append(
            "errors",
            split_failures(appended_df).failed.select(*_REPLY_ID_COLUMNS, "error_code"),
        ),
        Append("ingested", appended_df.select("reply_id", FETCH_DATE), FETCH_DATE),
        concurrently=True,
    )


def ingest_reports(
    replies: DataFrame, destination: str, interval: str | None = None
) -> StreamingQuery:
    """Append each CSV, TSV or XLSX reply to ``reports`` once, recording failures in ``errors``."""
    call_error = reply_error().alias("call_error")
    downloads_df = replies.filter(F.col("body_kind").isin("csv", "tsv", "xlsx")).select(
        *_REPLY_ID_COLUMNS,
        "fetched_at",
        "body_kind",
        "content_type",
        "body",
        call_error,
    )
    return start(downloads_df, destination, _ingest_batch, interval)


def summarize_ingested_reports(store: Store) -> DataFrame:
    """Return the error code and the stored row and value counts for each ingested reply."""
    return store.read("reports").select(
        *_REPLY_ID_COLUMNS,
        "error_code",
        count_rows("data_rows").alias("n_rows"),
        count_values("data_rows").alias("n_values"),
    )
