"""Helpers for array expressions built on higher-order functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    get,
    lit,
    log2,
    sequence,
    size,
    transform,
    when,
)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` uses it inside a loop."""
    return transform(array(value), lambda bound: body(bound))[0]


def cumulative_sums(numbers: Column) -> Column:
    """Compute the inclusive prefix sums of an array in O(n log n) steps, doubling the offset on each pass."""

    def scan_step(sums: Column, exponent: Column) -> Column:
        offset = F.pow(2, exponent).cast("int")
        return transform(
            sums, lambda x, index: x + coalesce(get(sums, index - offset), lit(0))
        )

    def scan(values: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(values) + 1).cast("int")), values, scan_step
        )

    return bind(numbers, scan)


def count_below(sorted_values: Column, limit: Column) -> Column:
    """Count the elements less than `limit` using binary search. The array must be sorted in ascending order."""

    def search_step(count: Column, exponent: Column) -> Column:
        candidate = count + F.pow(2, exponent).cast("int")
        return when(get(sorted_values, candidate - 1) < limit, candidate).otherwise(
            count
        )

    return aggregate(
        sequence(log2(size(sorted_values) + 1).cast("int"), lit(0)), lit(0), search_step
    )
