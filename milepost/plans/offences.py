"""Views across all three reports: speed fines, average-speed fines and accident alerts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.functions.numbers import hour_no
from milepost.functions.road import in_zone, is_speeding
from milepost.operators.measures import count, total
from milepost.operators.sequences import aggregate_runs, previous
from milepost.operators.slicing import draw_sample
from milepost.plans.stops import EVENT_ORDER, accidents, same_position
from milepost.plans.zones import build_passes
from milepost.rules import MIN_ALERT_REPORTS, CONTROL_ZONE
from milepost.schema import REPORT_FIELDS, ROAD_KEY, TRACK_KEY
from milepost.sources.scratch import materialize

SPEED = "speedfines"
AVG_SPEED = "avgspeedfines"
ALERT = "accidents"
COUNT_COLUMN_NAMES = {
    SPEED: "n_speed_fines",
    AVG_SPEED: "n_avg_speed_fines",
    ALERT: "n_alerts",
}


def offences(reports: DataFrame) -> DataFrame:
    """Return every fine and alert with its type (``report``), track and last report ``time``."""
    sample = draw_sample(reports)
    fined_passes = build_passes(reports, sample=sample).filter("fined")
    return (
        reports.filter(is_speeding())
        .select(F.lit(SPEED).alias("report"), *TRACK_KEY, "time")
        .union(fined_passes.select(F.lit(AVG_SPEED), *TRACK_KEY, "end_time"))
        .union(
            accidents(reports, sample=sample).select(F.lit(ALERT), *TRACK_KEY, "time2")
        )
    )


def vehicle_offence_summary(reports: DataFrame) -> DataFrame:
    """Return one row per reporting vehicle with its fine and alert counts across all roads."""
    vehicle_stats = reports.groupBy("vid").agg(
        F.count("*").alias("n_reports"), F.max("spd").alias("max_spd")
    )
    offence_counts = offences(reports).groupBy("vid").agg(*_offence_count_columns())
    return vehicle_stats.join(offence_counts, "vid", "left").fillna(0)


def offence_rollup(reports: DataFrame) -> DataFrame:
    """Roll up fine and alert counts by highway, direction and hour.

    ``depth`` is the number of columns a row is grouped by, so the grand total has depth 0.
    """
    levels = (*ROAD_KEY, "hour_no")
    depth = (len(levels) - F.bit_count(F.grouping_id())).alias("depth")
    return (
        offences(reports)
        .select("*", hour_no())
        .rollup(*levels)
        .agg(depth, *_offence_count_columns())
        .select("depth", *levels, *COUNT_COLUMN_NAMES.values())
    )


def speed_limit_sweep(
    reports: DataFrame,
    radar_limits: range = range(70, 101, 5),
    zone_limits: range = range(50, 81, 5),
) -> DataFrame:
    """Count fines and fined vehicles for each candidate radar and zone speed limit."""
    is_radar = F.col("control") == "radar"
    limits = F.when(is_radar, F.lit(list(radar_limits))).otherwise(
        F.lit(list(zone_limits))
    )
    exploded_limits = F.explode(limits).alias("limit_mph")
    spd, limit = F.col("spd"), F.col("limit_mph")
    fine_counts = (
        reports.filter(is_speeding(min(radar_limits)))
        .select(F.lit("radar").alias("control"), "vid", "spd")
        .union(
            build_passes(reports)
            .filter("complete")
            .select(F.lit("zone"), "vid", "avg_spd")
        )
        .select("*", exploded_limits)
        .filter(F.when(is_radar, spd > limit).otherwise(spd >= limit))
        .groupBy("control", "limit_mph")
        .agg(F.count("*").alias("n_fines"), F.count_distinct("vid").alias("n_vehicles"))
    )
    return (
        reports.sparkSession.range(1, numPartitions=1)
        .select(F.explode(F.lit(["radar", "zone"])).alias("control"))
        .select("control", exploded_limits)
        .join(fine_counts, ["control", "limit_mph"], "left")
        .fillna(0)
    )


def repeat_impact(reports: DataFrame) -> DataFrame:
    """Count each highway's fines and alerts with and without duplicate reports.

    Each rule is evaluated once and produces both counts.
    """
    return (
        _speed_fine_duplicate_impact(reports)
        .union(_avg_speed_fine_duplicate_impact(reports))
        .union(_alert_duplicate_impact(reports))
        .toDF("xway", "report", "n_raw", "n_distinct")
        .groupBy("xway", "report")
        .agg(F.sum("n_raw").alias("n_raw"), F.sum("n_distinct").alias("n_distinct"))
        .filter(F.greatest("n_raw", "n_distinct") > 0)
    )


def _offence_count_columns() -> list[Column]:
    return [
        F.count_if(F.col("report") == kind).alias(name)
        for kind, name in COUNT_COLUMN_NAMES.items()
    ]


def _count_duplicates(reports: DataFrame) -> DataFrame:
    return reports.groupBy(*REPORT_FIELDS).agg(F.count("*").alias("n_copies"))


def _speed_fine_duplicate_impact(reports: DataFrame) -> DataFrame:
    speeding = _count_duplicates(reports.filter(is_speeding()))
    return speeding.select("xway", F.lit(SPEED), "n_copies", F.lit(1))


def _avg_speed_fine_duplicate_impact(reports: DataFrame) -> DataFrame:
    """Flag whether each complete pass is fined with and without duplicates.

    Duplicates only change a pass's mean speed; they do not affect pass detection.
    """
    deduplicated = materialize(_count_duplicates(reports.filter(in_zone())))
    raw_measures = {
        "raw_n": total("n_copies"),
        "raw_sum": total(F.col("n_copies") * F.col("spd")),
    }
    is_raw_speeding = F.col("raw_sum") / F.col("raw_n") >= CONTROL_ZONE.limit_mph
    return (
        build_passes(deduplicated, **raw_measures)
        .filter("complete")
        .select(
            "xway",
            F.lit(AVG_SPEED),
            is_raw_speeding.cast("int"),
            F.col("fast").cast("int"),
        )
    )


def _alert_duplicate_impact(reports: DataFrame) -> DataFrame:
    """Count each stop's alerts with and without duplicates.

    Sorting by all fields makes duplicates adjacent, so comparing with the previous row finds them.
    """
    order = (*EVENT_ORDER, "spd", "lane")
    lags = {f"prev_{name}": previous(name) for name in order}
    measures = {"n_originals": count(~F.array(*order).eqNullSafe(F.array(*lags)))}
    stops = aggregate_runs(
        reports, TRACK_KEY, order, same_position, measures, MIN_ALERT_REPORTS, lags
    )
    n_raw, n_distinct = (
        F.col(name) - (MIN_ALERT_REPORTS - 1) for name in ("n_rows", "n_originals")
    )
    return stops.select("xway", F.lit(ALERT), n_raw, F.greatest(n_distinct, F.lit(0)))
