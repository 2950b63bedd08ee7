"""Classify failed HTTP requests. These expressions reference response columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sort key for attempts at the same call. The latest attempt determines the outcome.
ATTEMPT_ORDER = ("fetched_at", "reply_id")


def reply_error() -> Column:
    """Return ``transport`` for a transport failure, ``http_status`` for 4xx or 5xx, else null."""
    status = F.col("status")
    transport_failed = F.col("transport_error").isNotNull() | status.isNull()
    return F.when(transport_failed, "transport").when(
        status.between(400, 599), "http_status"
    )


def is_usable() -> Column:
    """Check whether ``reply_error`` is null, in a form that allows Parquet predicate pushdown."""
    status = F.col("status")
    return (
        F.col("transport_error").isNull()
        & status.isNotNull()
        & ~status.between(400, 599)
    )
