"""Skew-tolerant window operators for ordered groups: lag/lead, runs and running aggregates.

Each operator is equivalent to a window over the whole group and shuffles the rows once, but
processes slices of hot keys in parallel. See ``slicing`` for the input requirements. The result
must not depend on the relative order of rows that tie in ``order``.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milepost.operators.measures import (
    Measure,
    Measures,
    aggregate_exprs,
    combine_exprs,
    contribution_exprs,
    count,
    max_measure,
)
from milepost.operators.slicing import SLICE, SlicedFrame, slice_groups

_STARTS = "_starts"
_ENDS = "_ends"
_PIECE = "_piece"
_SEED = "_seed"

# Maps a column name to its value in a specific row.
RowView = Callable[[str], Column]


class Neighbour(NamedTuple):
    """A column at a row ``offset`` within the group: positive for lead, negative for lag."""

    column: str
    offset: int


def previous(column: str, offset: int = 1) -> Neighbour:
    """Reference ``column`` at ``offset`` rows before the current row (lag)."""
    return Neighbour(column, -offset)


def following(column: str, offset: int = 1) -> Neighbour:
    """Reference ``column`` at ``offset`` rows after the current row (lead)."""
    return Neighbour(column, offset)


def with_neighbours(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    sample: DataFrame | None = None,
    partitions: int | None = None,
    **neighbours: Neighbour,
) -> DataFrame:
    """Add lag/lead columns per key, with nulls where the offset falls outside the group."""
    sliced = _slice_with_neighbours(
        rows, key, order, neighbours, reach=0, sample=sample, partitions=partitions
    )
    return sliced.rows.filter(sliced.is_own).select(*rows.columns, *neighbours)


def first_in_run(column: str) -> Measure:
    """Return an ``aggregate_runs`` measure for the value in a run's first row."""
    return max_measure(F.when(F.col(_STARTS), F.col(column)))


def last_in_run(column: str) -> Measure:
    """Return an ``aggregate_runs`` measure for the value in a run's last row."""
    return max_measure(F.when(F.col(_ENDS), F.col(column)))


def aggregate_runs(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    in_same_run: Callable[[RowView, RowView], Column],
    measures: Measures,
    min_rows: int = 1,
    neighbours: Mapping[str, Neighbour] | None = None,
    having: Column | None = None,
    partitions: int | None = None,
    alone: Column | None = None,
) -> DataFrame:
    """Aggregate each maximal run of consecutive rows where ``in_same_run(row, next_row)`` holds.

    Returns the key, ``n_rows`` and the measures of every run that has at least ``min_rows`` rows
    and whose measures satisfy ``having``. The measures may use the ``neighbours`` columns.

    If ``alone`` is given, single-row runs are kept only if they satisfy it. This filter is applied
    before the aggregation, which is much cheaper when most runs have a single row.
    """
    sliced = _slice_with_neighbours(
        rows, key, order, neighbours or {}, reach=1, partitions=partitions
    )
    window = sliced.window
    linked_to_previous = in_same_run(lambda name: F.lag(name).over(window), F.col)
    linked_to_next = in_same_run(F.col, lambda name: F.lead(name).over(window))
    flagged = sliced.rows.withColumns(
        {
            _STARTS: ~linked_to_previous.eqNullSafe(True),
            _ENDS: ~linked_to_next.eqNullSafe(True),
        }
    ).filter(sliced.is_own)
    is_complete_run = F.col(_STARTS) & F.col(_ENDS)
    if min_rows > 1:
        flagged = flagged.filter(~is_complete_run)
    elif alone is not None:
        flagged = flagged.filter(~is_complete_run | alone)

    measures = {"n_rows": count(), **measures}
    run_filter = F.col("n_rows") >= min_rows
    if having is not None:
        run_filter &= having
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runs = (
        flagged.withColumn(_PIECE, F.count_if(_STARTS).over(running_window))
        .groupBy(*key, SLICE, _PIECE)
        .agg(
            F.max(_STARTS).alias(_STARTS),
            F.max(_ENDS).alias(_ENDS),
            *aggregate_exprs(measures),
        )
    )
    if sliced.cuts:
        runs = _merge_split_runs(
            runs.filter(run_filter | ~is_complete_run), key, measures
        )
    return runs.filter(run_filter).select(*key, *measures)


def with_running_aggregates(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], measures: Measures
) -> DataFrame:
    """Add each measure as a running aggregate per key, up to and including the current row.

    An empty key aggregates over the whole table. Every slice of a hot key starts with a seed row
    that holds the aggregates of the preceding slices.
    """
    sliced = slice_groups(rows, key, order)
    inputs = sliced.rows.select(
        "*", *contribution_exprs(measures), F.lit(False).alias(_SEED)
    )
    if sliced.cuts:
        preceding = (
            Window.partitionBy(*key)
            .orderBy(SLICE)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        has_contribution = reduce(or_, map(F.isnotnull, measures))
        seeds = (
            inputs.filter(sliced.is_hot() & has_contribution)
            .unionByName(sliced.later_slices(), allowMissingColumns=True)
            .groupBy(*key, SLICE)
            .agg(*combine_exprs(measures))
            .withColumns(
                {name: m.combine(name).over(preceding) for name, m in measures.items()}
            )
            .withColumn(_SEED, F.lit(True))
        )
        # Seed rows have nulls in the order columns, so they sort first.
        inputs = inputs.unionByName(seeds, allowMissingColumns=True)

    running_window = sliced.window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        inputs.withColumns(
            {name: m.combine(name).over(running_window) for name, m in measures.items()}
        )
        .filter(~F.col(_SEED))
        .select(*rows.columns, *measures)
    )


def _slice_with_neighbours(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    neighbours: Mapping[str, Neighbour],
    reach: int,
    sample: DataFrame | None = None,
    partitions: int | None = None,
) -> SlicedFrame:
    """Slice with enough overlap for all offsets (at least ``reach`` rows) and add neighbours."""
    offsets = [-reach, reach, *(neighbour.offset for neighbour in neighbours.values())]
    sliced = slice_groups(
        rows, key, order, -min(offsets), max(offsets), sample, partitions
    )
    neighbour_cols = [
        F.lead(column, offset).over(sliced.window).alias(name)
        for name, (column, offset) in neighbours.items()
    ]
    return sliced._replace(rows=sliced.rows.select("*", *neighbour_cols))


def _merge_split_runs(
    partial_runs: DataFrame, key: Sequence[str], measures: Measures
) -> DataFrame:
    """Merge runs that were split across slice boundaries.

    Each complete run is its own group, so a key collects at most two partial runs per slice.
    """
    complete_run_id = F.when(F.col(_STARTS) & F.col(_ENDS), F.struct(SLICE, _PIECE))
    running_window = Window.partitionBy(*key, "_alone").orderBy(SLICE, _PIECE)
    return (
        partial_runs.withColumn("_alone", complete_run_id)
        .withColumn("_run", F.count_if(_STARTS).over(running_window))
        .groupBy(*key, "_alone", "_run")
        .agg(*combine_exprs(measures))
    )
