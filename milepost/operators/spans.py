"""Sessionization and merging of time spans, from ``start_time`` to ``end_time`` inclusive."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milepost.functions.numbers import difference
from milepost.operators.measures import Measures, aggregate_exprs, combine_exprs
from milepost.operators.slicing import SLICE, SlicedFrame, slice_groups


def sessionize(
    rows: DataFrame,
    key: Sequence[str],
    max_gap: int,
    measures: Measures,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Aggregate each key's rows into sessions, splitting at ``time`` gaps larger than ``max_gap``.

    Returns the key, ``start_time``, ``end_time`` and the measures. Unlike ``session_window``, this
    sessionizes the slices of a hot key in parallel and merges only the resulting partial sessions.
    """
    sliced = slice_groups(rows, key, ["time"], sample=sample)
    partials = _sessionize_slices(sliced, max_gap, measures)
    return merge_spans(partials, key, max_gap, measures) if sliced.cuts else partials


def build_partial_sessions(
    rows: DataFrame,
    key: Sequence[str],
    max_gap: int,
    measures: Measures,
    partitions: int | None = None,
) -> DataFrame:
    """Like ``sessionize``, but leave the partial sessions of hot keys for the caller to merge."""
    return _sessionize_slices(
        slice_groups(rows, key, ["time"], partitions=partitions), max_gap, measures
    )


def merge_spans(
    spans: DataFrame, key: Sequence[str], max_gap: int, measures: Measures
) -> DataFrame:
    """Merge spans of the same key that overlap or are at most ``max_gap`` seconds apart.

    ``spans`` must have a column for each measure. One task processes all spans of a key, so they
    must be pre-aggregated to at most about one row per key and second.
    """
    return _merge_intervals(
        spans, key, "start_time", "end_time", max_gap, combine_exprs(measures)
    )


def _sessionize_slices(
    sliced: SlicedFrame, max_gap: int, measures: Measures
) -> DataFrame:
    key = (*sliced.key, SLICE)
    return _merge_intervals(
        sliced.rows, key, "time", "time", max_gap, aggregate_exprs(measures)
    ).drop(SLICE)


def _merge_intervals(
    rows: DataFrame,
    key: Sequence[str],
    start: str,
    end: str,
    max_gap: int,
    agg_exprs: list[Column],
) -> DataFrame:
    window = Window.partitionBy(*key).orderBy(start)
    previous_max_end = F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        rows.withColumn("_opens", difference(start, previous_max_end) > max_gap)
        .withColumn("_span", F.count_if("_opens").over(running_window))
        .groupBy(*key, "_span")
        .agg(F.min(start).alias("start_time"), F.max(end).alias("end_time"), *agg_exprs)
        .drop("_span")
    )
