"""The three reports, from raw files or from the stored feed."""

from pyspark.sql import DataFrame, SparkSession

from milepost.jobs.reports import union_reports, write_reports
from milepost.plans import arrival, radar, stops, zones
from milepost.sources.files import join_path
from milepost.sources.scratch import create_scratch_dir
from milepost.sources.sinks import write_csv
from milepost.sources.tables import load_reports, load_table


def all_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage the recorded lines as text files, run the pipeline and union its three CSV outputs."""
    input_dir = join_path(create_scratch_dir(spark), "inbox")
    load_table(spark, data_dir, "report_lines").select("line").write.text(input_dir)
    output_dir = output_dir or create_scratch_dir(spark)
    return union_reports(
        write_reports(spark, input_dir, output_dir, skip_malformed=True)
    )


def speed_fines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """A fine for every report above 90 mph, written to speedfines.csv."""
    fines = radar.speed_fines(load_reports(spark, data_dir))
    return write_csv(fines, output_dir or create_scratch_dir(spark), "speedfines.csv")


def avg_speed_fines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """A fine for every pass of segments 52-56 at 60 mph or more, written to avgspeedfines.csv."""
    fines = zones.avg_speed_fines(load_reports(spark, data_dir))
    return write_csv(
        fines, output_dir or create_scratch_dir(spark), "avgspeedfines.csv"
    )


def accidents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """An alert for every four consecutive reports from one position, written to accidents.csv."""
    alerts = stops.accidents(load_reports(spark, data_dir))
    return write_csv(alerts, output_dir or create_scratch_dir(spark), "accidents.csv")


def accidents_arrival_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the streaming job's accident alerts by processing reports in arrival order."""
    return stops.accidents_by_arrival(load_reports(spark, data_dir))


def avg_speed_fines_arrival_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the average-speed fines of a streaming job that does not wait for late data."""
    return arrival.avg_speed_fines_by_arrival(load_reports(spark, data_dir))
