"""The single steps of the three reports, for following a report from raw line to verdict."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.road import in_zone, is_speeding
from milepost.jobs.loading import with_event_ms
from milepost.plans import radar, stops, zones
from milepost.schema import TRACK_KEY
from milepost.sources import text
from milepost.sources.files import join_path
from milepost.sources.scratch import create_scratch_dir
from milepost.sources.sinks import write_csv_file
from milepost.sources.tables import load_reports, load_table

PASS_KEY = (*TRACK_KEY, "start_time")


def scan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the recorded lines as feed files and read them back through the text source."""
    feed_dir = join_path(create_scratch_dir(spark), "inbox")
    text.write_feed_files(load_table(spark, data_dir, "report_lines"), feed_dir)
    return text.scan_lines(spark.read, feed_dir)


def event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's event time in milliseconds."""
    return with_event_ms(load_reports(spark, data_dir)).select(
        "arrival_no", "time", "event_ms"
    )


def group_by_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reports per track."""
    return (
        load_reports(spark, data_dir)
        .groupBy(*TRACK_KEY)
        .agg(F.count("*").alias("n_reports"))
    )


def filter_speeding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reports that exceed the radar speed limit."""
    return load_reports(spark, data_dir).filter(is_speeding())


def project_speed_fine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the speeding reports to the speed fine schema."""
    return radar.speed_fines(load_reports(spark, data_dir))


def write_report_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the speed fines to a single CSV file instead of part files, and read them back."""
    fines = project_speed_fine(spark, data_dir)
    return write_csv_file(
        fines, output_dir or create_scratch_dir(spark), "speedfines.csv"
    )


def filter_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reports inside the control zone."""
    return load_reports(spark, data_dir).filter(in_zone())


def sessionize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start and end time of each pass through the control zone."""
    return zones.build_passes(load_reports(spark, data_dir)).select(
        *PASS_KEY, "end_time"
    )


def session_report_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reports per pass."""
    return zones.build_passes(load_reports(spark, data_dir)).select(
        *PASS_KEY, "n_reports"
    )


def session_mean_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean reported speed per pass."""
    return zones.build_passes(load_reports(spark, data_dir)).select(
        *PASS_KEY, "avg_spd"
    )


def session_distinct_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct reported segments per pass."""
    return zones.build_passes(load_reports(spark, data_dir)).select(*PASS_KEY, "n_segs")


def session_boundary_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pass's times at the western and eastern boundaries of the control zone."""
    return zones.build_passes(load_reports(spark, data_dir)).select(
        *PASS_KEY, "west_time", "east_time"
    )


def filter_complete_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the passes with a report in every segment of the control zone."""
    return (
        zones.build_passes(load_reports(spark, data_dir))
        .filter("complete")
        .select(*PASS_KEY, "end_time")
    )


def filter_fast_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the passes with a mean speed at or above the limit, including incomplete ones."""
    return (
        zones.build_passes(load_reports(spark, data_dir))
        .filter("fast")
        .select(*PASS_KEY, "avg_spd")
    )


def order_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time interval that a fine would record for each complete pass."""
    complete_passes = zones.build_passes(load_reports(spark, data_dir)).filter(
        "complete"
    )
    return complete_passes.select(*PASS_KEY, "time1", "time2")


def sliding_count_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's window frame. ``time1`` is null until the track has four reports."""
    frames = stops.with_frames(load_reports(spark, data_dir))
    return frames.select(*TRACK_KEY, "time1", "time2", "stationary")


def frame_first_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alert fields for each full window frame, stationary or not."""
    frames = stops.with_frames(load_reports(spark, data_dir)).filter(
        F.isnotnull("time1")
    )
    return frames.select(*TRACK_KEY, "time1", "time2", "first_seg")


def filter_stationary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the window frames whose reports all have the same position."""
    frames = stops.with_frames(load_reports(spark, data_dir)).filter("stationary")
    return frames.select(*TRACK_KEY, "time1", "time2", "pos")
