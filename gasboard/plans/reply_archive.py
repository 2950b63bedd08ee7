"""Compact the reply archive for long-term storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gasboard.functions.replies import ATTEMPT_ORDER
from gasboard.operators.grouping import join_summary
from gasboard.sinks.store import Replace, Store
from gasboard.sources.tables import SCHEMAS, validate_schema, read_table


def compact_replies(replies: DataFrame, destination: Store) -> None:
    """Split replies into deduplicated ``bodies`` and ``replies`` tables.

    Each reply references its body by SHA-256 hash. Session cookies are dropped.
    """
    hashed = validate_schema(replies, "replies").withColumns(
        {"body_sha256": F.sha2("body", 256), "n_bytes": F.length("body").cast("long")}
    )
    bodies = hashed.filter("body IS NOT NULL").select("body_sha256", "body")
    destination.commit(
        Replace("bodies", bodies.dropDuplicates(["body_sha256"])),
        Replace("replies", hashed.drop("body", "set_cookies").distinct()),
    )


def restore_replies(store: Store) -> DataFrame:
    """Read a compacted archive in the ``replies`` schema so any job can use it as a source."""
    null_cookies = F.lit(None).cast(SCHEMAS["replies"]["set_cookies"])
    restored = store.read("replies").join(store.read("bodies"), "body_sha256", "left")
    return validate_schema(restored.withColumn("set_cookies", null_cookies), "replies")


def compact_reply_archive(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Compact the archive and return deduplication statistics for each reply.

    Each row gives the number of replies with the same body and the ID of the earliest one.
    """
    store = Store(spark, destination)
    compact_replies(read_table(spark, data_dir, "replies"), store)
    replies = store.read("replies")
    body_stats = replies.groupBy("body_sha256").agg(
        F.count("*").alias("n_same"),
        F.min_by("reply_id", F.struct(*ATTEMPT_ORDER)).alias("first_reply_id"),
    )
    return join_summary(replies, body_stats, ["body_sha256"], "left").select(
        "reply_id", "body_sha256", "n_bytes", "n_same", "first_reply_id"
    )
