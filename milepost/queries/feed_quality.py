"""Data quality checks for the position report feed."""

from pyspark.sql import DataFrame, SparkSession

from milepost.jobs.archive import validate_reports
from milepost.plans import arrival, offences, quality
from milepost.sources.scratch import create_scratch_dir
from milepost.sources.tables import load_reports, load_table


def out_of_range_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid reports and return every missing or out-of-range field."""
    reports = load_table(spark, data_dir, "position_reports")
    return validate_reports(reports, output_dir or create_scratch_dir(spark))


def deduplicate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate reports, keeping the first arrival of each with its occurrence count."""
    return quality.deduplicate(load_table(spark, data_dir, "position_reports"))


def repeat_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how duplicate reports affect the number of fines and alerts per highway."""
    return offences.repeat_impact(load_reports(spark, data_dir))


def shared_vehicle_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vehicle ids used by multiple devices at the same time."""
    return quality.shared_vehicle_ids(load_reports(spark, data_dir))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each vehicle's reports while it was on the road."""
    return quality.reporting_gaps(load_reports(spark, data_dir))


def position_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reports whose position is unreachable from the previous one."""
    return quality.position_jumps(load_reports(spark, data_dir))


def arrival_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reports that would be late under each candidate watermark delay."""
    return arrival.profile_lateness(load_reports(spark, data_dir))
