"""Per-group steps that stay balanced when one group holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str] = (),
    **aggregates: Column,
) -> DataFrame:
    """Keep each key's row with the greatest ``order``; ``columns`` all come from that row.

    This is an aggregate and not a window, so each task shuffles one row per key.
    Further ``aggregates`` are computed over all the rows of the key.
    """
    named = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    newest = F.max(F.struct(*order, *columns)).alias("_newest")
    return (
        rows.groupBy(*keys).agg(newest, *named).select(*keys, "_newest.*", *aggregates)
    )


def join_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to an aggregate on the same keys, such that a hot key can be split.

    Adaptive execution splits a skewed join only if both sides come straight from a
    shuffle, but an aggregate would reuse its own partitioning. Passing it through a
    generator hides that partitioning. A small summary is still broadcast.
    """
    return rows.join(summary.select(F.inline(F.array(F.struct("*")))), list(keys), how)
