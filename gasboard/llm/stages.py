"""Helpers for materializing intermediate tables and broadcasting size-bounded data."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from functools import reduce

from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession

from gasboard.workspace import materialize

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage and have Spark delete its shuffle files.

    The table replaces those files as the recovery point. If cleanup were left to the garbage
    collector, shuffle files from every step of an operator would fill the executors' disks.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)


class _ByValuePickle:
    def __init__(self, value):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)


def broadcast_with_classes(value) -> Broadcast:
    """Broadcast a value with its class definitions, so executors don't need the package."""
    return SparkSession.active().sparkContext.broadcast(_ByValuePickle(value))


def _blocks(
    df: DataFrame, size_fn: Callable[[Row], int], block_size: int
) -> Iterator[list[Row]]:
    block, current_size = [], 0
    for row in df.toLocalIterator():
        if block and current_size + size_fn(row) > block_size:
            yield block
            block, current_size = [], 0
        block.append(row)
        current_size += size_fn(row)
    if block:
        yield block


def search_in_blocks(
    queries_df: DataFrame,
    search_fn: Callable[[list[Row]], DataFrame],
    schema: str,
    size_fn: Callable[[Row], int],
    block_size: int,
) -> DataFrame:
    """Run ``search_fn`` on ``queries_df`` one block of rows at a time and union the results.

    A block's total size is at most ``block_size``, unless it is a single oversized row. This
    bounds the data that ``search_fn`` broadcasts, regardless of the number of queries.
    """
    results = [
        stage(search_fn(block)) for block in _blocks(queries_df, size_fn, block_size)
    ]
    if not results:
        return queries_df.sparkSession.createDataFrame([], schema)
    return reduce(DataFrame.union, results)
