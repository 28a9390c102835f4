"""Loading, exporting and correcting stored data."""

from pyspark.sql import DataFrame, SparkSession

from milepost.jobs import archive, late_uploads, loading, retention
from milepost.jobs.late_uploads import STORED_ALERTS, STORED_FINES
from milepost.sources.files import join_path
from milepost.sources.scratch import create_scratch_dir
from milepost.sources.tables import load_reports, load_table, load_uploads
from milepost.streaming.replay import record_files


def parse_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the valid raw lines into a typed table with event time."""
    lines = load_table(spark, data_dir, "report_lines").select("line_id", "line")
    return loading.load_lines(
        lines, output_dir or create_scratch_dir(spark), skip_malformed=True
    )


def malformed_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the raw lines that cannot be parsed and return them with the reason."""
    lines = load_table(spark, data_dir, "report_lines")
    return loading.quarantine_lines(lines, output_dir or create_scratch_dir(spark))


def strict_file_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load feed files, rejecting any with a malformed line, and return a per-file summary."""
    lines = load_table(spark, data_dir, "report_lines")
    return loading.load_clean_files(lines, output_dir or create_scratch_dir(spark))


def incremental_file_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load feed files over several runs and summarize the hourly table by file and hour."""
    recording = record_files(load_table(spark, data_dir, "report_lines"))
    output_dir = output_dir or create_scratch_dir(spark)
    for _ in recording.deliver():
        loading.load_new_files(spark, recording.feed.folder, output_dir)
    return loading.summarize_hourly_table(loading.read_hourly_table(spark, output_dir))


def export_reports_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the stored reports in the feed's CSV format, partitioned by highway."""
    return archive.export_feed(
        load_reports(spark, data_dir), output_dir or create_scratch_dir(spark)
    )


def merge_late_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge late uploads into the report table, skipping duplicates, and return the table."""
    output_dir = output_dir or create_scratch_dir(spark)
    late_uploads.store_live_reports(load_reports(spark, data_dir), output_dir)
    return late_uploads.merge_uploads(load_uploads(spark, data_dir), output_dir)


def restate_avg_speed_fines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restate stored average-speed fines for late uploads and compare the old and new versions."""
    reports = load_reports(spark, data_dir)
    output_dir = output_dir or create_scratch_dir(spark)
    original = STORED_FINES.store(reports, output_dir)
    restated = STORED_FINES.restate(reports, load_uploads(spark, data_dir), output_dir)
    return STORED_FINES.compare(
        spark, output_dir, "avg_spd", old_avg_spd=original, new_avg_spd=restated
    )


def restate_accidents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restate stored accident alerts for late uploads and compare the old and new versions."""
    reports = load_reports(spark, data_dir)
    output_dir = output_dir or create_scratch_dir(spark)
    original = STORED_ALERTS.store(reports, output_dir)
    restated = STORED_ALERTS.restate(reports, load_uploads(spark, data_dir), output_dir)
    return STORED_ALERTS.compare(
        spark, output_dir, "n_alerts", n_before=original, n_after=restated
    ).fillna(0)


def purge_old_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: int = 2_151_000,
) -> DataFrame:
    """Delete old reports that no fine or alert depends on and return the retained reports."""
    reports = load_table(spark, data_dir, "position_reports")
    output_dir = output_dir or create_scratch_dir(spark)
    table_name = "retained_reports"
    schema = retention.store_by_hour(reports, output_dir, table_name).schema
    retention.purge(spark, join_path(output_dir, table_name), cutoff)
    return (
        spark.read.schema(schema)
        .parquet(join_path(output_dir, table_name))
        .select(reports.columns)
    )
