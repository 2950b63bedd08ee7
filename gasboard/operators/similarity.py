"""Exact set similarity join that uses prefix filtering to avoid comparing all pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gasboard.functions.binding import expand
from gasboard.workspace import materialize

# Relax the bounds by this factor so that floating-point error cannot prune a valid candidate.
_TOLERANCE_FACTOR = 1 - 1e-9


def _shared_items(sets: DataFrame) -> DataFrame:
    """Return each set's ``size`` and the IDs of ``items`` shared with other sets, rarest first."""
    members = sets.select(
        "set_id", F.size("items").alias("size"), F.explode("items").alias("item")
    )
    shared_counts = members.groupBy("item").count().filter("count > 1")
    item_ids = materialize(
        shared_counts.withColumn("item_no", F.monotonically_increasing_id())
    )
    sorted_items = F.sort_array(F.collect_list(F.struct("count", "item_no")))["item_no"]
    return (
        members.join(item_ids, "item")
        .groupBy("set_id", "size")
        .agg(sorted_items.alias("items"))
    )


def _prefix_items(sets: DataFrame, min_overlap: float, side: str) -> DataFrame:
    """Explode each set's rarest-first prefix, which any ``min_overlap`` fraction must intersect."""
    min_common = F.ceil(F.col("size") * min_overlap * _TOLERANCE_FACTOR).cast("int")
    prefix = F.slice("items", 1, F.greatest(F.size("items") - min_common + 1, F.lit(0)))
    exploded = sets.select("set_id", "size", F.explode(prefix))
    return exploded.toDF(f"set_{side}", f"size_{side}", "item")


def find_similar_sets(sets: DataFrame, threshold: float) -> DataFrame:
    """Return every ``(set_a, set_b, similarity)`` with a Jaccard index of at least ``threshold``.

    ``sets`` is ``(set_id, items)`` with distinct items; deduplicate identical sets first.
    Two sets can only meet the threshold if they share one of their rarest items (prefix
    filtering, Xiao et al. 2008), so very frequent items generate no candidate pairs.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    shared = materialize(_shared_items(sets))
    smaller_set_prefixes = _prefix_items(shared, 2 * threshold / (1 + threshold), "a")
    larger_set_prefixes = _prefix_items(shared, threshold, "b")
    candidates = (
        smaller_set_prefixes.join(larger_set_prefixes, "item")
        .filter(F.struct("size_a", "set_a") < F.struct("size_b", "set_b"))
        .filter(F.col("size_a") >= F.col("size_b") * threshold * _TOLERANCE_FACTOR)
        .drop("item")
        .distinct()
    )
    items = shared.drop("size")
    n_common = F.size(F.array_intersect("items_a", "items_b"))
    return (
        candidates.join(items.toDF("set_a", "items_a"), "set_a")
        .join(items.toDF("set_b", "items_b"), "set_b")
        .transform(expand, F.struct(n_common.alias("n_common")))
        .selectExpr(
            "set_a", "set_b", "n_common / (size_a + size_b - n_common) AS similarity"
        )
        .filter(F.col("similarity") >= threshold)
    )
