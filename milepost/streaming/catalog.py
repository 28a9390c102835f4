"""Registry of streaming jobs by name."""

from milepost.plans.offences import ALERT, AVG_SPEED, SPEED
from milepost.streaming import accidents, fines, monitoring
from milepost.streaming.feed import Feed
from milepost.streaming.job import LiveJob

# Streaming version of the full pipeline: three queries that read the same feed.
REPORT_JOBS = {
    SPEED: fines.SpeedFines,
    AVG_SPEED: fines.AvgSpeedFines,
    ALERT: accidents.Accidents,
}
REPORT_JOBS_ON_ARRIVAL = {
    SPEED: fines.SpeedFines,
    AVG_SPEED: fines.AvgSpeedFinesOnArrival,
    ALERT: accidents.AccidentsOnArrival,
}

LIVE_JOBS = {
    job_class.name.removesuffix(".csv"): job_class
    for job_class in (
        *REPORT_JOBS.values(),
        fines.AvgSpeedFinesOnArrival,
        fines.RepeatSpeeders,
        accidents.AccidentsOnArrival,
        accidents.ExpiringAccidents,
        accidents.AccidentWarnings,
        accidents.IncidentBoard,
        monitoring.DeduplicatedReports,
        monitoring.LatestPositions,
        monitoring.SegmentSpeeds,
        monitoring.SilentTracks,
        monitoring.OutOfOrderReports,
    )
}


def build_report_jobs(
    feed: Feed,
    output_dir: str,
    wait_seconds: int | None = None,
    line_order: bool = False,
) -> list[LiveJob]:
    """The jobs that append to ``speedfines.csv``, ``avgspeedfines.csv`` and ``accidents.csv``.

    They work in event time, unless ``line_order`` has them take the reports as they come.
    """
    job_classes = REPORT_JOBS_ON_ARRIVAL if line_order else REPORT_JOBS
    return [
        job_class(feed, output_dir, wait_seconds, f"{name}.csv")
        for name, job_class in job_classes.items()
    ]
