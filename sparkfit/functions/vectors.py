"""Column expressions over dense vectors stored as ``array<double>``.

Where the width is known on the driver the expressions are unrolled into plain
arithmetic so that they stay inside whole-stage code generation; the
higher-order forms are used only when the width varies from row to row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(x) -> Column:
    """True when ``x`` is neither null, NaN nor infinite (never null itself)."""
    x = col(x)
    return F.coalesce(x.isNotNull() & (F.abs(x) < F.lit(INF)), F.lit(False))


def all_finite(arr) -> Column:
    """True when every element is finite; false for a null array."""
    arr = col(arr)
    return F.coalesce(arr.isNotNull() & F.forall(arr, is_finite), F.lit(False))


def finite_vector(arr, width) -> Column:
    """Non-null, exactly ``width`` long and all elements finite."""
    arr = col(arr)
    width = width if isinstance(width, Column) else F.lit(width)
    return F.coalesce(arr.isNotNull() & (F.size(arr) == width) & all_finite(arr), F.lit(False))


def element(arr, i: int) -> Column:
    """Element ``i`` (0-based), null when out of range."""
    return F.get(col(arr), i)


def with_intercept(arr) -> Column:
    """``[1.0] + arr`` as doubles."""
    return F.concat(F.array(F.lit(1.0)), col(arr).cast("array<double>"))


def dot(a, b) -> Column:
    """Dot product of two array columns of equal length."""
    return F.aggregate(F.zip_with(col(a), col(b), lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def squared_distance(a, b) -> Column:
    """Squared Euclidean distance of two array columns of equal length."""
    diffs = F.zip_with(col(a), col(b), lambda x, y: (x - y) * (x - y))
    return F.aggregate(diffs, F.lit(0.0), lambda acc, v: acc + v)


def squared_distance_to(arr, point: Sequence[float]) -> Column:
    """Squared distance from an array column to a driver-side point, unrolled."""
    total = None
    for i, p in enumerate(point):
        d = element(arr, i) - F.lit(float(p))
        term = d * d
        total = term if total is None else total + term
    return total if total is not None else F.lit(0.0)


def distance_to(arr, point: Sequence[float]) -> Column:
    """Euclidean distance from an array column to a driver-side point."""
    return F.sqrt(squared_distance_to(arr, point))


def sum_elements(arr, width: int) -> list[Column]:
    """Aggregate expressions summing each of the first ``width`` elements."""
    return [F.sum(element(arr, i)) for i in range(width)]


def vector_sum(arr, width: int) -> Column:
    """Aggregate: the element-wise sum of a vector column of known width."""
    return F.array(*sum_elements(arr, width))
