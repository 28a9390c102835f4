"""Queries for trips, traffic volume, speed and congestion."""

from pyspark.sql import DataFrame, SparkSession

from milepost.plans import congestion, estimates, tracks, traffic
from milepost.sources.scratch import create_scratch_dir
from milepost.sources.sinks import write_table
from milepost.sources.tables import load_reports


def track_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the reports by vehicle, highway and direction."""
    return tracks.track_summary(load_reports(spark, data_dir))


def vehicle_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's trips, with distance, speed and speed fines."""
    return tracks.vehicle_trips(load_reports(spark, data_dir)).drop("entered")


def origin_destination_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate complete trips by entry and exit segment, with their mean duration."""
    return tracks.origin_destination_matrix(load_reports(spark, data_dir))


def fill_missed_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate position and speed for reports lost in short transmission gaps."""
    return tracks.interpolate_missing_reports(load_reports(spark, data_dir))


def segment_traffic_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume, speed and speeding per segment and minute, with a five-minute mean speed."""
    return traffic.segment_minutes(load_reports(spark, data_dir))


def segment_speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median, 85th and 95th percentile speed per segment."""
    return traffic.speed_percentiles(load_reports(spark, data_dir))


def lane_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the traffic distribution across ramps and lanes, and where lane changes occur."""
    return traffic.lane_usage(load_reports(spark, data_dir))


def congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time and duration of each segment's congestion episodes."""
    return congestion.congestion_episodes(load_reports(spark, data_dir))


def jam_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster congested segments into traffic jams across space and time."""
    return congestion.jam_clusters(load_reports(spark, data_dir))


def corridor_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the end-to-end travel time of each highway by departure time."""
    return congestion.corridor_travel_times(load_reports(spark, data_dir))


def approx_zone_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate typical and worst-case travel times through the control zone."""
    return estimates.zone_travel_times(load_reports(spark, data_dir))


def approx_distinct_vehicles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct vehicle and speeder counts per highway and hour from stored sketches."""
    sketches = estimates.build_vehicle_sketches(load_reports(spark, data_dir))
    stored_sketches = write_table(
        sketches, output_dir or create_scratch_dir(spark), "vehicle_sketches"
    )
    return estimates.distinct_vehicle_rollup(stored_sketches)
