"""Per-track analysis: trips, harsh braking, wrong-way driving and missing reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.functions.numbers import difference, wide
from milepost.functions.road import has_valid_direction, direction_sign, is_speeding
from milepost.operators.measures import count, max_measure, min_measure, total
from milepost.operators.sequences import (
    RowView,
    last_in_run,
    first_in_run,
    aggregate_runs,
    previous,
    with_neighbours,
)
from milepost.operators.spans import sessionize
from milepost.rules import (
    ENTRY_LANE,
    EXIT_LANE,
    FEET_PER_MILE,
    MAX_GAP_SECONDS,
    REPORT_INTERVAL_SECONDS,
)
from milepost.schema import ROAD_KEY, TRACK_KEY

TRIP_GAP_SECONDS = 120


def with_previous_report(reports: DataFrame, *columns: str) -> DataFrame:
    """Add ``prev_<column>`` from the track's previous report by time, position and arrival."""
    lags = {f"prev_{name}": previous(name) for name in columns}
    return with_neighbours(reports, TRACK_KEY, ("time", "pos", "arrival_no"), **lags)


def is_consecutive_report() -> Column:
    """Check whether the report follows ``prev_time`` by 1 to ``MAX_GAP_SECONDS`` seconds."""
    return difference("time", "prev_time").between(1, MAX_GAP_SECONDS)


def track_summary(reports: DataFrame) -> DataFrame:
    """Return one summary row per track, regardless of reporting gaps."""
    return reports.groupBy(*TRACK_KEY).agg(
        F.count("*").alias("n_reports"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        F.min("seg").alias("min_seg"),
        F.max("seg").alias("max_seg"),
        F.count_distinct("seg").alias("n_segs"),
        F.avg("spd").alias("mean_spd"),
        F.max("spd").alias("max_spd"),
    )


def vehicle_trips(
    reports: DataFrame, max_gap_seconds: int = TRIP_GAP_SECONDS
) -> DataFrame:
    """Sessionize each track into trips; ``entered`` and ``exited`` flag reports on the ramps."""
    point = F.struct("time", "pos", "seg")
    measures = {
        "origin": min_measure(point),
        "destination": max_measure(point),
        "n_reports": count(),
        "n_speed_fines": count(is_speeding()),
        "spd_sum": total("spd"),
        "entered": max_measure(F.col("lane") == ENTRY_LANE),
        "exited": max_measure(F.col("lane") == EXIT_LANE),
    }
    return sessionize(reports, TRACK_KEY, max_gap_seconds, measures).select(
        *TRACK_KEY,
        "start_time",
        "end_time",
        F.col("origin.seg").alias("entry_seg"),
        F.col("destination.seg").alias("exit_seg"),
        (F.abs(difference("destination.pos", "origin.pos")) / FEET_PER_MILE).alias(
            "miles"
        ),
        "n_reports",
        "n_speed_fines",
        (F.col("spd_sum") / F.col("n_reports")).alias("mean_spd"),
        "entered",
        "exited",
    )


def origin_destination_matrix(reports: DataFrame) -> DataFrame:
    """Aggregate complete trips (seen on both ramps) by road, entry segment and exit segment."""
    return (
        vehicle_trips(reports)
        .filter(F.col("entered") & F.col("exited"))
        .groupBy(*ROAD_KEY, "entry_seg", "exit_seg")
        .agg(
            F.count("*").alias("n_trips"),
            F.count_distinct("vid").alias("n_vehicles"),
            F.avg(difference("end_time", "start_time")).alias("mean_seconds"),
        )
    )


def harsh_braking(reports: DataFrame, min_drop_mph: int = 40) -> DataFrame:
    """Find speed drops of at least ``min_drop_mph`` between consecutive reports."""
    return (
        with_previous_report(reports, "time", "spd")
        .filter(
            is_consecutive_report() & (difference("prev_spd", "spd") >= min_drop_mph)
        )
        .select("arrival_no", *TRACK_KEY, "time", "seg", "pos", "prev_spd", "spd")
    )


def wrong_way_runs(reports: DataFrame, min_steps: int = 3) -> DataFrame:
    """Find runs of steps against the reported direction.

    A report with a duplicate time and position neither counts as a step nor ends the run.
    """

    def is_wrong_way_step(report: RowView, next_report: RowView) -> Column:
        seconds = difference(next_report("time"), report("time"))
        feet = difference(next_report("pos"), report("pos")) * direction_sign()
        return seconds.between(1, MAX_GAP_SECONDS) & (feet < 0)

    def continues_run(report: RowView, next_report: RowView) -> Column:
        is_duplicate = (report("time") == next_report("time")) & (
            report("pos") == next_report("pos")
        )
        return is_duplicate | is_wrong_way_step(report, next_report)

    lags = {"prev_time": previous("time"), "prev_pos": previous("pos")}
    measures = {
        "start_time": first_in_run("time"),
        "end_time": last_in_run("time"),
        "start_pos": first_in_run("pos"),
        "end_pos": last_in_run("pos"),
        "n_steps": count(is_wrong_way_step(lambda name: F.col(f"prev_{name}"), F.col)),
    }
    valid_reports = reports.filter(has_valid_direction())
    has_min_steps = F.col("n_steps") >= min_steps
    return aggregate_runs(
        valid_reports,
        TRACK_KEY,
        ("time", "pos"),
        continues_run,
        measures,
        min_steps + 1,
        lags,
        has_min_steps,
    ).drop("n_rows")


def interpolate_missing_reports(
    reports: DataFrame, max_gap_seconds: int = 150
) -> DataFrame:
    """Linearly interpolate position and speed for the missing reports in short gaps."""
    lags = {f"prev_{name}": previous(name) for name in ("time", "pos", "spd")}
    start = wide("prev_time") + REPORT_INTERVAL_SECONDS
    end = wide("time") - REPORT_INTERVAL_SECONDS // 2
    gap = difference("time", "prev_time")

    def interpolate(name: str) -> Column:
        delta = (
            difference(name, f"prev_{name}") * difference("missed", "prev_time") / gap
        )
        return (F.col(f"prev_{name}") + delta).alias(f"est_{name}")

    return (
        with_neighbours(reports, TRACK_KEY, ("time", "pos", "spd"), **lags)
        .filter((start <= end) & (gap <= max_gap_seconds))
        .withColumn(
            "missed", F.explode(F.sequence(start, end, F.lit(REPORT_INTERVAL_SECONDS)))
        )
        .select(
            *TRACK_KEY,
            F.col("missed").cast("int").alias("time"),
            interpolate("pos"),
            interpolate("spd"),
        )
    )
