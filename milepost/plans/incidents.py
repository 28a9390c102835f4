"""Stop analysis: collisions, hotspots, preceding offences and impact on other traffic."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milepost.functions.labels import is_confirmed_incident
from milepost.functions.numbers import difference, wide
from milepost.functions.road import is_speeding
from milepost.operators.joins import (
    lookup_join,
    with_totals_in_period,
    with_totals_as_of,
)
from milepost.operators.measures import (
    aggregate_exprs,
    count,
    distinct_values,
    max_measure,
    total,
)
from milepost.operators.spans import merge_spans
from milepost.plans.stops import stop_episodes
from milepost.plans.zones import build_passes
from milepost.schema import ROAD_KEY, SEGMENT_KEY, STOP_KEY, TRACK_KEY
from milepost.sources.scratch import materialize

PHASES = ("before", "during", "after")


def multi_vehicle_accidents(reports: DataFrame) -> DataFrame:
    """Detect likely collisions by merging overlapping stops of multiple vehicles at one position.

    Stops are pre-aggregated by start time, which limits a hot position to at most one row per
    second.
    """
    position_key = (*ROAD_KEY, "pos")
    measures = {"n_stops": count(), "vids": distinct_values("vid")}
    stops_by_start = (
        stop_episodes(reports)
        .groupBy(*position_key, "start_time")
        .agg(F.max("end_time").alias("end_time"), *aggregate_exprs(measures))
    )
    return (
        merge_spans(stops_by_start, position_key, 0, measures)
        .withColumns({"n_vehicles": wide(F.size("vids")), "vids": F.sort_array("vids")})
        .filter(F.col("n_vehicles") > 1)
        .select(
            *position_key, "start_time", "end_time", "n_stops", "n_vehicles", "vids"
        )
    )


def accident_hotspots(reports: DataFrame) -> DataFrame:
    """Rank each highway's segments by stop count and compute stops per distinct vehicle."""
    stop_stats = (
        stop_episodes(reports)
        .groupBy(*SEGMENT_KEY)
        .agg(
            F.count("*").alias("n_stops"),
            F.sum(difference("end_time", "start_time")).alias("stopped_seconds"),
        )
    )
    vehicle_counts = reports.groupBy(*SEGMENT_KEY).agg(
        F.count_distinct("vid").alias("n_vehicles")
    )
    return stop_stats.join(vehicle_counts, list(SEGMENT_KEY)).withColumns(
        {
            "stops_per_vehicle": F.col("n_stops") / F.col("n_vehicles"),
            "place": F.rank().over(
                Window.partitionBy("xway").orderBy(F.desc("n_stops"))
            ),
        }
    )


def traffic_impact(reports: DataFrame, window_seconds: int = 600) -> DataFrame:
    """Compute other vehicles' report count and mean speed before, during and after each stop.

    Only reports from the stop's segment count. Joining stops to reports would be quadratic in a
    traffic jam, so the segment's running totals are looked up at the four phase boundaries instead,
    and the stopped vehicle's own totals are subtracted.
    """
    stop_columns = [*TRACK_KEY, "pos", "seg", "start_time", "end_time"]
    stops = materialize(stop_episodes(reports).select(*stop_columns))
    start, end = wide("start_time"), wide("end_time")
    bounds = F.array(start - window_seconds - 1, start - 1, end, end + window_seconds)
    boundaries = stops.select("*", F.posexplode(bounds).alias("moment", "time"))

    visit_key = (*SEGMENT_KEY, "vid")
    own_reports = materialize(
        lookup_join(reports, stops.select(*visit_key).distinct(), visit_key, "semi")
    )
    totals = {"n": count(), "spd_sum": total("spd")}
    segment_totals = with_totals_as_of(
        boundaries, reports, SEGMENT_KEY, totals
    ).withColumn("sign", F.lit(1))
    own_totals = with_totals_as_of(
        boundaries, own_reports, visit_key, totals
    ).withColumn("sign", F.lit(-1))

    def sum_over_phase(name: str, phase: int) -> Column:
        boundary_sign = F.when(F.col("moment") == phase + 1, 1).when(
            F.col("moment") == phase, -1
        )
        return F.coalesce(F.sum(boundary_sign * F.col("sign") * F.col(name)), F.lit(0))

    counts = [sum_over_phase("n", phase) for phase in range(len(PHASES))]
    return (
        segment_totals.union(own_totals)
        .groupBy(*stop_columns)
        .agg(
            *(counts[phase].alias(f"n_{name}") for phase, name in enumerate(PHASES)),
            *(
                F.try_divide(sum_over_phase("spd_sum", phase), counts[phase]).alias(
                    f"{name}_spd"
                )
                for phase, name in enumerate(PHASES)
            ),
        )
    )


def speeding_before_stops(reports: DataFrame, lookback_seconds: int = 600) -> DataFrame:
    """Count the track's speed and average-speed fines in the lookback window before each stop."""
    start = wide("start_time")
    lookback_windows = materialize(
        stop_episodes(reports).select(
            *STOP_KEY,
            (start - lookback_seconds).alias("from_time"),
            (start - 1).alias("to_time"),
        )
    )
    radar_fines = (
        reports.filter(is_speeding())
        .groupBy(*TRACK_KEY, "time")
        .agg(F.count("*").alias("n"))
    )
    zone_fines = (
        build_passes(reports)
        .filter("fined")
        .select(*TRACK_KEY, F.col("end_time").alias("time"))
    )
    fines = materialize(radar_fines.unionByName(zone_fines, allowMissingColumns=True))
    measures = {
        "n_speed_fines": total("n"),
        "last_fine_time": max_measure(F.when(F.isnotnull("n"), F.col("time"))),
        "n_avg_speed_fines": count(F.isnull("n")),
    }
    return (
        with_totals_in_period(lookback_windows, fines, TRACK_KEY, measures)
        .select(*STOP_KEY, *measures)
        .fillna(0, ["n_speed_fines", "n_avg_speed_fines"])
    )


def with_review_status(stops: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add ``confirmed``: whether the last finding filed during the stop was a real incident.

    It is null for unreviewed stops. ``stops`` is read more than once.
    """
    periods = stops.withColumns(
        {"from_time": F.col("start_time"), "to_time": F.col("end_time")}
    )
    findings = reviews.dropna(subset=["vid", "finding"]).select(
        "vid", "time", "review_id", is_confirmed_incident("finding").alias("confirmed")
    )
    latest_review = {"review": max_measure(F.struct("review_id", "confirmed"))}
    return with_totals_in_period(periods, findings, ["vid"], latest_review).select(
        *stops.columns, "review.confirmed"
    )


def alert_threshold_sweep(
    reports: DataFrame, reviews: DataFrame, thresholds: range = range(2, 13)
) -> DataFrame:
    """Count stops, alerts and review outcomes for each candidate ``min_reports`` threshold."""
    stops = materialize(
        stop_episodes(reports, min(thresholds)).select(
            "vid", "start_time", "end_time", "n_reports"
        )
    )
    exploded_thresholds = F.explode(F.lit(list(thresholds))).alias("min_reports")
    counts = (
        with_review_status(stops, reviews)
        .select("n_reports", "confirmed", exploded_thresholds)
        .filter(F.col("n_reports") >= F.col("min_reports"))
        .groupBy("min_reports")
        .agg(
            F.count("*").alias("n_stops"),
            F.sum(F.col("n_reports") - F.col("min_reports") + 1).alias("n_alerts"),
            F.count_if("confirmed").alias("n_confirmed"),
            F.count_if(~F.col("confirmed")).alias("n_dismissed"),
        )
    )
    all_thresholds = reports.sparkSession.range(1, numPartitions=1).select(
        exploded_thresholds
    )
    return all_thresholds.join(counts, "min_reports", "left").fillna(0)
