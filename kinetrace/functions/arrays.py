"""Validation and arithmetic expressions for numeric and numeric array columns."""

from __future__ import annotations

import math
from collections.abc import Iterable
from functools import reduce
from operator import add, and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    call_function,
    coalesce,
    expr,
    lit,
    size,
    sqrt,
    zip_with,
)


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with logical AND."""
    return reduce(and_, conditions)


def long_array(values: Iterable[int]) -> Column:
    """Build an ``array<bigint>`` literal, sending all values to the JVM in a single call."""
    return expr(f"array({', '.join(f'{int(value)}L' for value in values)})").cast(
        "array<long>"
    )


def is_finite(value: Column | str) -> Column:
    """Check that a value is neither NaN nor infinite. Returns null for null input."""
    return F.abs(value) < math.inf


def is_finite_vector(values: Column | str, width: int) -> Column:
    """Check that an array contains exactly ``width`` finite numbers. Never returns null.

    NaN sorts above infinity, and ``array_contains`` returns null on a null element with no match,
    so two code-generated loops cover every case without an interpreted lambda.
    """
    all_finite = (array_max(values) < math.inf) & ~array_contains(values, -math.inf)
    return coalesce((size(values) == width) & all_finite, lit(False))


def array_sum(values: Column | str, dtype: str = "double") -> Column:
    """Sum an array's elements using an accumulator of type ``dtype``."""
    return aggregate(values, lit(0).cast(dtype), lambda acc, x: acc + x)


def interpolate(start: Column | str, end: Column | str, fraction: Column) -> Column:
    """Linearly interpolate from vector ``start`` to vector ``end`` by ``fraction``."""
    return zip_with(start, end, lambda x, y: x + fraction * (y - x))


def magnitude(*components: Column | str) -> Column:
    """Return the Euclidean norm of scalar columns."""
    return sqrt(reduce(add, (as_column(col) * as_column(col) for col in components)))


def integer_divide(dividend: Column | str, divisor: Column | int) -> Column:
    """Perform integer division without losing precision through conversion to double."""
    return call_function("div", as_column(dividend), lit(divisor))
