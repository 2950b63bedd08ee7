"""Numeric helper expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gasboard.functions.binding import let


def array_median(values: Column) -> Column:
    """Return the exact median of non-null numbers as a double, or null for an empty array."""

    def compute_median(sorted_values: Column) -> Column:
        size = F.size(sorted_values)
        lower, upper = (
            F.get(sorted_values, F.shiftright(n, 1)) for n in (size - 1, size)
        )
        return (lower.cast("double") + upper) / 2

    return let(F.sort_array(values), compute_median)


def clip(value: Column, low: float, high: float) -> Column:
    """Clip a value to the range ``[low, high]``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)
