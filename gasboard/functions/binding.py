"""Helpers that avoid rebuilding or re-evaluating expensive column expressions."""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass the result to ``body``.

    A reused Column object is re-evaluated, once per element if it is inside a lambda.
    Folding an empty array binds the value without copying it or the result.
    """
    return F.aggregate(F.array(), value, lambda acc, _: acc, lambda acc: body(acc))


def expand(rows: DataFrame, record: Column) -> DataFrame:
    """Add the fields of the struct ``record`` as columns, evaluating it once per row.

    The fields are produced by a generator, so downstream filters reference them instead of
    being pushed down with their own copy of the expression.
    """
    return rows.select("*", F.inline(F.array(record)))


def built_once(build: Callable[..., Column]) -> Callable[..., Column]:
    """Memoize the expression returned by ``build``. Arguments must be hashable.

    Building a document reader takes thousands of JVM calls, which batched jobs would
    otherwise repeat for every batch. No data is cached.
    """
    cached_build = functools.lru_cache(lambda _context, *args: build(*args))

    @functools.wraps(build)
    def wrapper(*args) -> Column:
        return cached_build(SparkContext.getOrCreate(), *args)

    return wrapper
