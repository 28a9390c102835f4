"""Data quality checks: invalid fields, duplicates, shared ids, gaps and position jumps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.functions.numbers import HOUR, bucket, difference, minute_no, wide
from milepost.operators.sequences import previous, with_neighbours
from milepost.plans.tracks import with_previous_report
from milepost.rules import (
    EXIT_LANE,
    FEET_PER_MILE,
    MAX_GAP_SECONDS,
    REPORT_INTERVAL_SECONDS,
)
from milepost.schema import REPORT_FIELDS, TRACK_KEY

# The documented range of each field, inclusive. Time and vehicle id have none.
FIELD_RANGES = {
    "spd": (0, 100),
    "xway": (0, 2**31 - 1),
    "lane": (0, 4),
    "dir": (0, 1),
    "seg": (0, 99),
    "pos": (0, 527999),
}


def in_range(name: str) -> Column:
    """Check whether the field is within its documented range."""
    return F.col(name).between(*FIELD_RANGES[name])


def is_invalid() -> Column:
    """Check whether any field of a report is null, out of range or inconsistent with another."""
    return F.coalesce(*map(_violation_reason, REPORT_FIELDS)).isNotNull()


def field_violations(reports: DataFrame) -> DataFrame:
    """Return one row per invalid field. Accepts reports that contain nulls."""
    checks = (
        F.struct(
            F.lit(name).alias("field_name"),
            wide(name).alias("field_value"),
            _violation_reason(name).alias("problem"),
        )
        for name in REPORT_FIELDS
    )
    return reports.select("arrival_no", F.inline(F.array(*checks))).filter(
        F.isnotnull("problem")
    )


def deduplicate(reports: DataFrame) -> DataFrame:
    """Return the first arrival and copy count of each distinct report. Keeps rows with nulls."""
    return (
        reports.groupBy(*REPORT_FIELDS)
        .agg(F.min("arrival_no").alias("arrival_no"), F.count("*").alias("n_copies"))
        .select("arrival_no", *REPORT_FIELDS, "n_copies")
    )


def shared_vehicle_ids(
    reports: DataFrame, min_reports_per_minute: int = 4
) -> DataFrame:
    """Find vehicle ids with more distinct reports in a minute than one device can send."""
    return (
        reports.groupBy("vid", minute_no())
        .agg(F.count_distinct("time", "xway", "dir", "pos").alias("n"))
        .filter(F.col("n") >= min_reports_per_minute)
        .groupBy("vid")
        .agg(
            F.count("*").alias("n_minutes"),
            F.min("minute_no").alias("first_minute"),
            F.max("minute_no").alias("last_minute"),
            F.max("n").alias("peak_reports"),
        )
    )


def reporting_gaps(reports: DataFrame) -> DataFrame:
    """Find gaps between a track's reports, excluding those that start on the exit ramp."""
    # Exits sort last within their second, so the report before a gap shows if the vehicle exited.
    flagged = reports.withColumn("exits", (F.col("lane") == EXIT_LANE).cast("int"))
    lags = {"gap_start": previous("time"), "exited": previous("exits")}
    gap = difference("time", "gap_start")
    return (
        with_neighbours(flagged, TRACK_KEY, ("time", "exits"), **lags)
        .filter((gap > MAX_GAP_SECONDS) & (F.col("exited") == 0))
        .select(
            *TRACK_KEY,
            "gap_start",
            F.col("time").alias("gap_end"),
            (
                bucket(gap + REPORT_INTERVAL_SECONDS // 2, REPORT_INTERVAL_SECONDS) - 1
            ).alias("n_missed"),
        )
    )


def position_jumps(reports: DataFrame, max_mph: int = 120) -> DataFrame:
    """Find reports whose distance from the previous one implies a speed above ``max_mph``."""
    feet = F.abs(difference("pos", "prev_pos"))
    seconds = difference("time", "prev_time")
    return (
        with_previous_report(reports, "time", "pos")
        .filter(feet * HOUR > seconds * (max_mph * FEET_PER_MILE))
        .select("arrival_no", *TRACK_KEY, "prev_time", "time", "prev_pos", "pos")
    )


def _violation_reason(name: str) -> Column:
    reason = F.when(F.isnull(name), "missing")
    if name in FIELD_RANGES:
        reason = reason.when(~in_range(name), "range")
    if name == "seg":
        is_mismatch = in_range("pos") & (F.col("seg") != bucket("pos", FEET_PER_MILE))
        reason = reason.when(is_mismatch, "mismatch")
    return reason
