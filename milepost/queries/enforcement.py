"""Speed enforcement queries beyond the two basic fines, and analyses of their effectiveness."""

from pyspark.sql import DataFrame, SparkSession

from milepost.plans import estimates, offences, racing, radar, zone_studies, zones
from milepost.rules import CONTROL_ZONE
from milepost.sources.scratch import create_scratch_dir
from milepost.sources.sinks import write_table
from milepost.sources.tables import load_reports, load_table


def speeding_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each run of consecutive speed fines into a single offence."""
    return radar.speeding_episodes(load_reports(spark, data_dir))


def posted_limit_fines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fines for reports above the variable speed limit posted at the time."""
    limit_changes = load_table(spark, data_dir, "limit_changes")
    return radar.posted_limit_fines(load_reports(spark, data_dir), limit_changes)


def top_speeders_per_highway(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most-fined vehicles per highway and direction."""
    return radar.top_speeders(load_reports(spark, data_dir))


def approx_frequent_speeders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 100 most-fined vehicles in the network using bounded memory."""
    return estimates.frequent_speeders(load_reports(spark, data_dir))


def fleet_speeding_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute speed fine rates by fleet and owner type, relative to how much each drives."""
    vehicles = load_table(spark, data_dir, "vehicles")
    return radar.fleet_speeding_rates(load_reports(spark, data_dir), vehicles)


def fine_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 20 speed fines per highway and direction."""
    return radar.audit_sample(load_reports(spark, data_dir))


def racing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of vehicles connected, directly or transitively, by speeding together."""
    return racing.racing_groups(load_reports(spark, data_dir))


def zone_passes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every pass through the control zone with its metrics and verdict."""
    column_renames = {
        "west_time": f"t{CONTROL_ZONE.first_seg}",
        "east_time": f"t{CONTROL_ZONE.last_seg}",
    }
    return zones.zone_passes(load_reports(spark, data_dir)).withColumnsRenamed(
        column_renames
    )


def multi_zone_avg_speed_fines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average-speed fines for every configured zone, each with its own limit."""
    control_zones = load_table(spark, data_dir, "control_zones")
    return zones.multi_zone_fines(load_reports(spark, data_dir), control_zones)


def avg_speed_fine_evidence(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive and return the reports that support each average-speed fine."""
    evidence = zones.fine_evidence(load_reports(spark, data_dir))
    return write_table(
        evidence, output_dir or create_scratch_dir(spark), "fine_evidence"
    )


def zone_distance_speed_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each complete pass's reported speed with the speed derived from distance and time."""
    return zone_studies.distance_speed_check(load_reports(spark, data_dir))


def zone_gap_escapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find speeding control zone crossings that were not fined because of missing reports."""
    return zone_studies.gap_escapes(load_reports(spark, data_dir))


def double_fined_passes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find average-speed fines whose period includes a radar fine for the same vehicle."""
    return zone_studies.double_fined_passes(load_reports(spark, data_dir))


def zone_braking_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vehicle's mean speed before, inside and after the control zone."""
    return zone_studies.braking_effect(load_reports(spark, data_dir))


def zone_placement_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every five-segment candidate zone by how many fines it would issue."""
    return zone_studies.placement_ranking(load_reports(spark, data_dir))


def speed_limit_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fines and fined vehicles under alternative speed limits."""
    return offences.speed_limit_sweep(load_reports(spark, data_dir))


def vehicle_offence_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three reports combined into one record per vehicle."""
    return offences.vehicle_offence_summary(load_reports(spark, data_dir))


def offence_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up fines and alerts by highway, direction and hour, with subtotals and a grand total."""
    return offences.offence_rollup(load_reports(spark, data_dir))
