"""Vector expressions: validity checks, conversions and widening.

Conversions between arrays and ML vectors use the JVM functions of
``pyspark.ml.functions`` instead of row-at-a-time Python UDFs.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "array_to_vector",
    "vector_to_array",
    "all_finite",
    "is_valid_vector",
    "widen",
    "squared_norm",
    "array_subscript",
]


def all_finite(arr: Column) -> Column:
    """True when no element is null, NaN or infinite (null array gives null)."""
    return F.forall(
        arr,
        lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))),
    )


def is_valid_vector(arr: Column, dim: int) -> Column:
    """Exactly ``dim`` elements, all finite; false (never null) otherwise."""
    return F.coalesce(arr.isNotNull() & (F.size(arr) == dim) & all_finite(arr), F.lit(False))


def array_subscript(arr: Column, i: int) -> Column:
    """0-based element access that gives null when out of range."""
    return F.get(arr, i)


def widen(arr: Column, k: int, prefix: str = "f_", cast: str | None = None) -> list[Column]:
    """Expand an array into columns ``f_0 .. f_{k-1}`` in one projection."""
    cols = []
    for i in range(k):
        c = F.get(arr, i)
        if cast:
            c = c.cast(cast)
        cols.append(c.alias(f"{prefix}{i}"))
    return cols


def squared_norm(arr: Column) -> Column:
    """Sum of squared elements of a numeric array, as double."""
    return F.aggregate(arr, F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double") * x.cast("double"))


def dot(a: Column, b: Column) -> Column:
    """Dot product of two equal-length numeric arrays, as double."""
    return F.aggregate(
        F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")),
        F.lit(0.0).cast("double"),
        lambda acc, x: acc + x,
    )


def euclidean(a: Column, b: Column) -> Column:
    """Euclidean distance between two equal-length numeric arrays."""
    diff = F.zip_with(a, b, lambda x, y: x.cast("double") - y.cast("double"))
    return F.sqrt(squared_norm(diff))
