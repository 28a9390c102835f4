"""Mergeable aggregates that support partial aggregation."""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from milepost.functions.numbers import as_column, wide


class Measure(NamedTuple):
    """A per-row input expression and an aggregate function that also merges partial results."""

    value: Column
    combine: Callable[[Column | str], Column]


Measures = Mapping[str, Measure]


def count(condition: Column | None = None) -> Measure:
    """Count all rows, or only those matching ``condition`` if given."""
    return total(F.lit(1) if condition is None else F.when(condition, 1).otherwise(0))


def total(value: Column | str) -> Measure:
    """Sum an integer column."""
    return Measure(wide(value), F.sum)


def min_measure(value: Column | str) -> Measure:
    """Take the minimum of a column."""
    return Measure(as_column(value), F.min)


def max_measure(value: Column | str) -> Measure:
    """Take the maximum of a column."""
    return Measure(as_column(value), F.max)


def bits(position: Column) -> Measure:
    """Aggregate bit positions (0 to 63) into a bitmask."""
    return Measure(
        F.call_function("shiftleft", wide(F.lit(1)), position.cast("int")), F.bit_or
    )


def distinct_values(value: Column | str) -> Measure:
    """Collect the distinct values into an array, in no particular order."""
    return Measure(
        F.array(value),
        lambda arrays: F.array_distinct(F.flatten(F.collect_set(arrays))),
    )


def contribution_exprs(measures: Measures) -> list[Column]:
    """Return each measure's per-row input expression, aliased to the measure name."""
    return [measure.value.alias(name) for name, measure in measures.items()]


def aggregate_exprs(measures: Measures) -> list[Column]:
    """Return aggregate expressions that compute each measure from raw rows."""
    return [
        measure.combine(measure.value).alias(name) for name, measure in measures.items()
    ]


def combine_exprs(measures: Measures) -> list[Column]:
    """Return aggregate expressions that merge each measure's contributions or partial results."""
    return [measure.combine(name).alias(name) for name, measure in measures.items()]
