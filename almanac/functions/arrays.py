"""Order statistics for array columns, and a let-binding helper for column expressions."""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind_once(value: Column | str, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once per row no matter how often it is referenced.

    Without this, an expression referenced inside a lambda is re-evaluated for every array element.
    """
    return F.transform(F.array(value), func)[0]


def exact_median(decimals: Column | str) -> Column:
    """Return the exact median of an array of decimals. Spark's built-in median would convert to floating point."""

    def median_of_sorted(sorted_values: Column) -> Column:
        size = F.array_size(sorted_values)
        return (
            F.get(sorted_values, F.shiftright(size - 1, 1))
            + F.get(sorted_values, F.shiftright(size, 1))
        ) * Decimal("0.5")

    return bind_once(F.sort_array(decimals), median_of_sorted)


def quantile(sorted_values: Column, q: float) -> Column:
    """Return the linearly interpolated quantile ``q`` of a sorted array of doubles, or null if the array is empty."""
    index = (F.array_size(sorted_values) - 1) * q
    lower = F.get(sorted_values, F.floor(index).cast("int"))
    upper = F.get(sorted_values, F.ceil(index).cast("int"))
    return lower + (upper - lower) * (index - F.floor(index))
