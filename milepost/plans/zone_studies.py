"""Effectiveness of average-speed control: missed offences, driver behaviour and zone placement."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from milepost.functions.numbers import HOUR, difference, wide
from milepost.functions.road import in_zone, is_speeding
from milepost.operators.joins import with_totals_in_period
from milepost.operators.measures import (
    bits,
    contribution_exprs,
    count,
    max_measure,
    min_measure,
)
from milepost.operators.spans import merge_spans
from milepost.plans.zones import (
    assess_passes,
    pass_measures,
    build_passes,
    segment_visits,
    speed_measures,
)
from milepost.rules import (
    CONTROL_ZONE,
    FEET_PER_MILE,
    MAX_GAP_SECONDS,
    NUM_SEGMENTS,
    Zone,
)
from milepost.schema import TRACK_KEY
from milepost.sources.scratch import materialize


def distance_speed_check(reports: DataFrame, zone: Zone = CONTROL_ZONE) -> DataFrame:
    """Compare each complete pass's reported speed with the speed derived from distance and time.

    ``disagree`` flags passes where only one speed warrants a fine, suggesting a faulty speedometer.
    """
    seconds = difference("end_time", "start_time")
    distance = difference("max_pos", "min_pos")
    is_fast_by_distance = distance * HOUR >= seconds * FEET_PER_MILE * zone.limit_mph
    return (
        build_passes(
            reports, zone, min_pos=min_measure("pos"), max_pos=max_measure("pos")
        )
        .filter("complete")
        .select(
            *TRACK_KEY,
            "start_time",
            seconds.alias("seconds"),
            distance.alias("distance"),
            "avg_spd",
            F.try_divide(distance * HOUR, seconds * FEET_PER_MILE).alias("travel_mph"),
            F.when(seconds > 0, F.col("fast") != is_fast_by_distance).alias("disagree"),
        )
    )


def gap_escapes(
    reports: DataFrame, zone: Zone = CONTROL_ZONE, max_gap_seconds: int = 120
) -> DataFrame:
    """Find speeding end-to-end zone crossings that were not fined because of missing reports.

    A crossing is like a pass but tolerates longer gaps, so it is built by merging passes.
    """
    count_measures = {"n_passes": count(), "n_fined": count(F.col("fined"))}
    passes = build_passes(reports, zone).select(
        "*", *contribution_exprs(count_measures)
    )
    crossings = merge_spans(
        passes, TRACK_KEY, max_gap_seconds, {**pass_measures(zone), **count_measures}
    )
    is_end_to_end = F.isnotnull("west_time") & F.isnotnull("east_time")
    return (
        assess_passes(crossings, zone)
        .filter(is_end_to_end & F.col("fast") & (F.col("n_fined") == 0))
        .select(*TRACK_KEY, "start_time", "end_time", "n_passes", "n_segs", "avg_spd")
    )


def double_fined_passes(reports: DataFrame, zone: Zone = CONTROL_ZONE) -> DataFrame:
    """Find average-speed fines whose period includes a radar fine for the track, in any segment."""
    period_renames = {"time1": "from_time", "time2": "to_time"}
    fines = (
        build_passes(reports, zone)
        .filter("fined")
        .select(*TRACK_KEY, *period_renames, "avg_spd")
    )
    radar_measures = {"n_speed_fines": count(), "max_spd": max_measure("spd")}
    periods = materialize(fines.withColumnsRenamed(period_renames))
    return (
        with_totals_in_period(
            periods, reports.filter(is_speeding()), TRACK_KEY, radar_measures
        )
        .filter(F.col("n_speed_fines") > 0)
        .toDF(*fines.columns, *radar_measures)
    )


def braking_effect(
    reports: DataFrame, zone: Zone = CONTROL_ZONE, window_seconds: int = 300
) -> DataFrame:
    """Compute the mean speed during each complete pass and outside the zone before and after it."""
    start, end = wide("start_time"), wide("end_time")
    adjacent_periods = F.stack(
        F.lit(2),
        *(F.lit("before_spd"), start - window_seconds, start - 1),
        *(F.lit("after_spd"), end + 1, end + window_seconds),
    )
    pass_columns = [*TRACK_KEY, "start_time", "end_time"]
    periods = materialize(
        build_passes(reports, zone)
        .filter("complete")
        .select(
            *pass_columns,
            "avg_spd",
            adjacent_periods.alias("side", "from_time", "to_time"),
        )
    )
    return (
        with_totals_in_period(
            periods, reports.filter(~in_zone(zone)), TRACK_KEY, speed_measures()
        )
        .groupBy(*pass_columns, "avg_spd")
        .pivot("side", ["before_spd", "after_spd"])
        .agg(F.max(F.col("spd_sum") / F.col("n_reports")))
        .select(
            *pass_columns, "before_spd", F.col("avg_spd").alias("zone_spd"), "after_spd"
        )
    )


def placement_ranking(
    reports: DataFrame, limit_mph: float = CONTROL_ZONE.limit_mph
) -> DataFrame:
    """Rank every candidate zone of the control zone's length by how many fines it would issue."""
    seg = F.col("seg")
    zone_length = CONTROL_ZONE.length
    last_start = NUM_SEGMENTS - zone_length
    zone_starts = F.sequence(
        F.greatest(seg - zone_length + 1, F.lit(0)), F.least(seg, F.lit(last_start))
    )
    coverage_measures = {"segs": bits(seg - F.col("first_seg"))}
    visits = (
        segment_visits(
            reports.filter(seg.between(0, NUM_SEGMENTS - 1)), copies=zone_length
        )
        .withColumn("first_seg", F.explode(zone_starts))
        .select("*", *contribution_exprs(coverage_measures))
    )
    zone_counts = (
        merge_spans(
            visits,
            (*TRACK_KEY, "first_seg"),
            MAX_GAP_SECONDS,
            {**speed_measures(), **coverage_measures},
        )
        .filter(F.bit_count("segs") == zone_length)
        .groupBy("first_seg")
        .agg(
            F.count("*").alias("n_complete"),
            F.count_if(F.col("spd_sum") / F.col("n_reports") >= limit_mph).alias(
                "n_fines"
            ),
        )
    )
    # There are fewer candidate zones than segments, so ranking in a single partition is safe.
    candidates = reports.sparkSession.range(last_start + 1, numPartitions=1)
    return (
        candidates.select(F.col("id").cast("int").alias("first_seg"))
        .join(zone_counts, "first_seg", "left")
        .fillna(0)
        .withColumn("place", F.rank().over(Window.orderBy(F.desc("n_fines"))))
    )
