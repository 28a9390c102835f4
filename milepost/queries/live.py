"""Streaming jobs, each run to completion over a replay of the recorded feed."""

from pyspark.sql import DataFrame, SparkSession

from milepost.jobs.reports import union_reports
from milepost.sources.scratch import create_scratch_dir
from milepost.sources.tables import load_table
from milepost.streaming import accidents, fines, monitoring
from milepost.streaming.catalog import REPORT_JOBS, build_report_jobs
from milepost.streaming.job import LiveJob
from milepost.streaming.replay import record_files, record_lines, record_reports, replay


def stream_all_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream raw files through the full pipeline and return the union of its three CSV outputs."""
    recording = record_files(load_table(spark, data_dir, "report_lines"))
    jobs = build_report_jobs(recording.feed, output_dir or create_scratch_dir(spark))
    return union_reports(dict(zip(REPORT_JOBS, replay(recording, *jobs), strict=True)))


def stream_feed_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream raw text through the full pipeline in line order, without waiting for late data."""
    recording = record_lines(load_table(spark, data_dir, "report_lines"))
    jobs = build_report_jobs(
        recording.feed, output_dir or create_scratch_dir(spark), line_order=True
    )
    return union_reports(dict(zip(REPORT_JOBS, replay(recording, *jobs), strict=True)))


def stream_speed_fines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append a fine as each speeding report arrives."""
    return _replay_job(fines.SpeedFines, spark, data_dir, output_dir)


def stream_avg_speed_fines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append each average-speed fine once its pass has ended in event time."""
    return _replay_job(fines.AvgSpeedFines, spark, data_dir, output_dir)


def stream_avg_speed_fines_drop_late(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit average-speed fines, closing passes immediately and dropping late reports."""
    return _replay_job(fines.AvgSpeedFinesOnArrival, spark, data_dir, output_dir)


def stream_watermark(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit average-speed fines with a watermark one second behind the latest zone report."""
    return _replay_job(fines.AvgSpeedFines, spark, data_dir, output_dir, wait_seconds=0)


def stream_repeat_speeders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit a patrol call after ten speed fines in ten minutes, at most once per half hour."""
    return _replay_job(fines.RepeatSpeeders, spark, data_dir, output_dir)


def stream_accidents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit an alert as soon as a vehicle's fourth consecutive report from one position arrives."""
    return _replay_job(accidents.AccidentsOnArrival, spark, data_dir, output_dir)


def stream_accidents_idle_expiry(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit accident alerts in event time, expiring state for vehicles that stop reporting."""
    return _replay_job(accidents.ExpiringAccidents, spark, data_dir, output_dir)


def stream_stop_episodes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain one incident record per stop, open until the vehicle moves."""
    return _replay_job(accidents.IncidentBoard, spark, data_dir, output_dir)


def stream_accident_warnings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit one warning per approaching vehicle and accident position."""
    return _replay_job(accidents.AccidentWarnings, spark, data_dir, output_dir)


def stream_deduplicate_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the feed, emitting each report once."""
    return _replay_job(monitoring.DeduplicatedReports, spark, data_dir, output_dir)


def stream_latest_positions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a table of each vehicle's last known position."""
    return _replay_job(monitoring.LatestPositions, spark, data_dir, output_dir)


def stream_segment_speeds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate speed and speeding per segment over a five-minute window sliding every minute."""
    return _replay_job(monitoring.SegmentSpeeds, spark, data_dir, output_dir)


def stream_silent_tracks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect vehicles that stop reporting without having left the highway."""
    return _replay_job(monitoring.SilentTracks, spark, data_dir, output_dir)


def stream_out_of_order_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect control zone reports that arrive out of event-time order."""
    return _replay_job(monitoring.OutOfOrderReports, spark, data_dir, output_dir)


def _replay_job(
    kind: type[LiveJob],
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    wait_seconds: int | None = None,
) -> DataFrame:
    recording = record_reports(load_table(spark, data_dir, "position_reports"))
    if wait_seconds is None and kind.in_event_time:
        # Same result as an unbounded watermark delay, but the job still emits and evicts state.
        wait_seconds = recording.lossless_wait()
    job = kind(recording.feed, output_dir or create_scratch_dir(spark), wait_seconds)
    return replay(recording, job)[0]
