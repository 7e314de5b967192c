"""Array expressions that Spark's built-in functions do not provide."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    concat,
    least,
    lit,
    log2,
    sequence,
    size,
    transform,
    zip_with,
)


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of non-negative integers in O(log n) passes."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        offset = least(F.pow(2, exponent).cast("int"), size(acc))
        prefix = F.slice(acc, 1, size(acc) - offset)
        shifted = concat(array_repeat(lit(0), offset), prefix)
        return zip_with(
            acc, shifted, lambda current, previous: combine(current, previous)
        )

    def scan(initial: Column) -> Column:
        exponents = sequence(lit(0), log2(size(initial) + 1).cast("int"))
        return aggregate(exponents, initial, scan_step)

    return bind_once(values.cast("array<int>"), scan)
