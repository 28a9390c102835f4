"""Stops, their causes and effects, and dangerous driving."""

from pyspark.sql import DataFrame, SparkSession

from milepost.plans import chains, incidents, stops, tracks, upstream
from milepost.sources.tables import load_reports, load_table


def report_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the four-report window ending at each report to explain an alert or its absence."""
    return stops.report_frames(load_reports(spark, data_dir))


def stop_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping accident alerts into one record per stop."""
    return stops.stop_episodes(load_reports(spark, data_dir))


def multi_vehicle_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accidents where multiple vehicles stopped at the same position at the same time."""
    return incidents.multi_vehicle_accidents(load_reports(spark, data_dir))


def upstream_accident_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest accident ahead for each report approaching an active alert."""
    return upstream.nearest_accident_ahead(load_reports(spark, data_dir))


def accident_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each highway's segments by how often vehicles stop there."""
    return incidents.accident_hotspots(load_reports(spark, data_dir))


def accident_traffic_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the flow of other traffic in the segment before, during and after each stop."""
    return incidents.traffic_impact(load_reports(spark, data_dir))


def alert_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stops, alerts and confirmed incidents for alert thresholds of 2 to 12 reports."""
    reviews = load_table(spark, data_dir, "stop_reviews")
    return incidents.alert_threshold_sweep(load_reports(spark, data_dir), reviews)


def speeding_before_accident(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fines a vehicle received in the ten minutes before each stop."""
    return incidents.speeding_before_stops(load_reports(spark, data_dir))


def accident_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each stop back to the root stop of its pile-up or queue."""
    return chains.accident_chains(load_reports(spark, data_dir))


def harsh_braking_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find speed drops of 40 mph or more between consecutive reports."""
    return tracks.harsh_braking(load_reports(spark, data_dir))


def wrong_way_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vehicles that keep moving against their reported direction."""
    return tracks.wrong_way_runs(load_reports(spark, data_dir))
