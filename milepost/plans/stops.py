"""Stop detection and accident alerts.

A report's *frame* is a sliding window of that report and the three before it on the same track. A
frame whose reports all have the same position raises an *alert*, regardless of speed, lane and
time. A *stop* is a maximal run of such reports; a stop of n reports raises n - 3 alerts.
"""

from collections.abc import Mapping
from functools import reduce
from itertools import pairwise
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.functions.numbers import difference
from milepost.operators.measures import Measures, max_measure
from milepost.operators.sequences import (
    Neighbour,
    RowView,
    last_in_run,
    first_in_run,
    aggregate_runs,
    following,
    previous,
    with_neighbours,
)
from milepost.rules import MIN_ALERT_REPORTS
from milepost.schema import TRACK_KEY

# Event-time order, with deterministic tie-breakers for reports in the same second.
EVENT_ORDER = ("time", "pos", "seg")


def with_frames(
    reports: DataFrame,
    size: int = MIN_ALERT_REPORTS,
    max_gap_seconds: int | None = None,
    sample: DataFrame | None = None,
    partitions: int | None = None,
    **neighbours: Neighbour,
) -> DataFrame:
    """Add ``stationary``, ``time1``, ``time2`` and ``first_seg`` of each frame in event time.

    If ``max_gap_seconds`` is set, a frame with a longer gap between reports is not stationary.
    """
    lags = _lag_columns(size, "time", "pos", "seg")
    times = _frame_values("time", size)
    stationary = _is_stationary(size)
    if max_gap_seconds is not None:
        for later, earlier in pairwise(times):
            stationary &= difference(later, earlier) <= max_gap_seconds
    all_neighbours = {**lags, **neighbours}
    return with_neighbours(
        reports, TRACK_KEY, EVENT_ORDER, sample, partitions, **all_neighbours
    ).select(
        *reports.columns,
        *neighbours,
        stationary.alias("stationary"),
        times[-1].alias("time1"),
        times[0].alias("time2"),
        _frame_values("seg", size)[-1].alias("first_seg"),
    )


def with_arrival_frames(
    reports: DataFrame, size: int = MIN_ALERT_REPORTS, **neighbours: Neighbour
) -> DataFrame:
    """Add the same columns as ``with_frames``, using arrival order instead of event time.

    Duplicates of the frame's first report add no information, so ``time2`` comes from the last
    report that differs from it.
    """
    packed = reports.withColumn("content", F.struct("time", "spd", "lane", "seg"))
    lags = _lag_columns(size, "pos", "content")
    *later, first = _frame_values("content", size)
    time2 = F.coalesce(
        *(F.when(report != first, report.time) for report in later), first.time
    )
    return with_neighbours(
        packed, TRACK_KEY, ["arrival_no"], **lags, **neighbours
    ).select(
        *reports.columns,
        *neighbours,
        _is_stationary(size).alias("stationary"),
        first.time.alias("time1"),
        time2.alias("time2"),
        first.seg.alias("first_seg"),
    )


def build_alerts(frames: DataFrame) -> DataFrame:
    """Return one alert per stationary frame."""
    return frames.filter("stationary").select(
        "time1", "time2", "vid", "xway", F.col("first_seg").alias("seg"), "dir", "pos"
    )


def accidents(
    reports: DataFrame,
    min_reports: int = MIN_ALERT_REPORTS,
    max_gap_seconds: int | None = None,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Return one alert per event-time frame of ``min_reports`` reports at the same position."""
    return build_alerts(with_frames(reports, min_reports, max_gap_seconds, sample))


def accidents_by_arrival(
    reports: DataFrame, min_reports: int = MIN_ALERT_REPORTS
) -> DataFrame:
    """Return the alerts raised when reports are processed in arrival order."""
    return build_alerts(with_arrival_frames(reports, min_reports))


def report_frames(reports: DataFrame, size: int = MIN_ALERT_REPORTS) -> DataFrame:
    """Describe every report's frame, even partial ones, to show why it did or did not alert."""
    lags = _lag_columns(size, "time", "pos", "seg")
    positions = _frame_values("pos", size)
    return with_neighbours(
        reports, TRACK_KEY, (*EVENT_ORDER, "arrival_no"), **lags
    ).select(
        "arrival_no",
        *TRACK_KEY,
        "time",
        sum(pos.isNotNull().cast("int") for pos in positions).alias("n_frame"),
        F.coalesce(*reversed(_frame_values("time", size))).alias("first_time"),
        F.coalesce(*reversed(_frame_values("seg", size))).alias("first_seg"),
        difference(F.greatest(*positions), F.least(*positions)).alias("pos_spread"),
        _is_stationary(size).alias("stationary"),
    )


def with_in_stop(reports: DataFrame, size: int = MIN_ALERT_REPORTS) -> DataFrame:
    """Add ``in_stop``: whether any frame containing the report is stationary."""
    lags = _lag_columns(size, "pos")
    leads = {
        f"later_pos_{offset}": following("pos", offset) for offset in range(1, size)
    }
    same_pos = [
        F.col("pos").eqNullSafe(F.col(name)) for name in (*reversed(lags), *leads)
    ]
    in_stop = reduce(
        or_, (reduce(and_, same_pos[start : start + size - 1]) for start in range(size))
    )
    windowed = with_neighbours(reports, TRACK_KEY, EVENT_ORDER, **lags, **leads)
    return windowed.select(*reports.columns, in_stop.alias("in_stop"))


def same_position(report: RowView, next_report: RowView) -> Column:
    """Check whether two consecutive reports share a position, which puts them in the same run."""
    return report("pos") == next_report("pos")


def detect_stops(
    reports: DataFrame,
    measures: Measures,
    neighbours: Mapping[str, Neighbour] | None = None,
    min_reports: int = MIN_ALERT_REPORTS,
) -> DataFrame:
    """Return each stop's track, location, time range and ``n_rows``.

    ``measures`` are aggregated as in ``aggregate_runs``.
    """
    measures = {
        "pos": first_in_run("pos"),
        "seg": first_in_run("seg"),
        "start_time": first_in_run("time"),
        "end_time": last_in_run("time"),
        **measures,
    }
    return aggregate_runs(
        reports,
        TRACK_KEY,
        EVENT_ORDER,
        same_position,
        measures,
        min_reports,
        neighbours,
    )


def stop_episodes(
    reports: DataFrame, min_reports: int = MIN_ALERT_REPORTS
) -> DataFrame:
    """Return one row per stop. A ``max_spd`` above 0 suggests a stale position, not a real stop."""
    return detect_stops(
        reports, {"max_spd": max_measure("spd")}, min_reports=min_reports
    ).select(
        *TRACK_KEY,
        "pos",
        "seg",
        "start_time",
        "end_time",
        F.col("n_rows").alias("n_reports"),
        (F.col("n_rows") - (min_reports - 1)).alias("n_alerts"),
        "max_spd",
    )


def _lag_columns(size: int, *columns: str) -> dict[str, Neighbour]:
    if size < 2:
        raise ValueError(f"a frame needs at least two reports, not {size}")
    return {
        f"{name}_{offset}": previous(name, offset)
        for name in columns
        for offset in range(1, size)
    }


def _frame_values(column: str, size: int) -> list[Column]:
    """Return a column's values across the frame, newest first."""
    return [F.col(column), *(F.col(f"{column}_{offset}") for offset in range(1, size))]


def _is_stationary(size: int) -> Column:
    current_pos, *prev_positions = _frame_values("pos", size)
    return reduce(and_, (current_pos.eqNullSafe(pos) for pos in prev_positions))
