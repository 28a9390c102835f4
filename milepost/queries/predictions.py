"""Scores, forecasts and estimates from the models."""

from pyspark.sql import DataFrame, SparkSession

from milepost.models import (
    anomalies,
    false_alarms,
    forecast,
    smoothing,
    vehicles,
    zone_fines,
)
from milepost.sources.tables import load_reports, load_table


def false_alarm_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each stop is to be a real incident, using operator reviews as labels."""
    reviews = load_table(spark, data_dir, "stop_reviews")
    return false_alarms.score_stops(load_reports(spark, data_dir), reviews)


def zone_fine_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each complete pass is to be fined, using features as of zone entry."""
    return zone_fines.score_passes(load_reports(spark, data_dir))


def segment_speed_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each segment's mean speed five minutes ahead over the last 90 minutes of data."""
    return forecast.forecast_speeds(load_reports(spark, data_dir))


def driver_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vehicles into four driving styles by speed, speed variability and speeding."""
    return vehicles.cluster_driving_styles(load_reports(spark, data_dir))


def vehicle_class_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each vehicle's class from its driving behaviour."""
    registry = load_table(spark, data_dir, "vehicles")
    return vehicles.predict_vehicle_classes(load_reports(spark, data_dir), registry)


def traffic_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score per segment and minute from speed and traffic volume."""
    return anomalies.score_anomalies(load_reports(spark, data_dir))


def smooth_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the true position and speed for every distinct report."""
    return smoothing.smooth_tracks(load_reports(spark, data_dir))
