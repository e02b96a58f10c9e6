"""Array expressions for class-probability vectors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def argmax_first(arr: str | Column) -> Column:
    """0-based position of the largest element, the first one on ties."""
    a = _col(arr)
    return (F.array_position(a, F.array_max(a)) - F.lit(1)).cast("int")


def multiply_elementwise(arr: str | Column, weights: str | Column) -> Column:
    return F.zip_with(_col(arr), _col(weights), lambda p, w: p * w)


def normalise(arr: str | Column) -> Column:
    """Divide by the element sum; null when the sum is 0."""
    a = _col(arr)
    total = F.aggregate(a, F.lit(0.0), lambda acc, x: acc + x)
    return F.when(total != F.lit(0.0), F.transform(a, lambda x: x / total))


def weighted_argmax(arr: str | Column, weights: str | Column) -> Column:
    return argmax_first(multiply_elementwise(arr, weights))
