"""End-to-end job from raw feed files to speed fines, average-speed fines and accident alerts."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.operators.slicing import draw_sample
from milepost.plans.arrival import avg_speed_fines_by_arrival
from milepost.plans.offences import ALERT, AVG_SPEED, SPEED
from milepost.plans.radar import speed_fines
from milepost.plans.stops import accidents, accidents_by_arrival
from milepost.plans.zones import avg_speed_fines
from milepost.sources.sinks import write_csv, write_csv_file
from milepost.sources.text import read_numbered_reports


def write_reports(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    skip_malformed: bool = False,
    single_files: bool = True,
    line_order: bool = False,
) -> dict[str, DataFrame]:
    """Write ``speedfines.csv``, ``avgspeedfines.csv`` and ``accidents.csv`` and read them back.

    The text is read and validated once, before any output is touched. For very large results, turn
    ``single_files`` off to get each report as a folder of parts.

    The order of the lines does not matter, unless ``line_order`` asks for the results of a live
    system that reads the files by name and waits for no stragglers.
    """
    reports = read_numbered_reports(
        spark, input_path, skip_malformed, in_order=line_order
    )
    if line_order:
        fines = avg_speed_fines_by_arrival(reports)
        alerts = accidents_by_arrival(reports)
    else:
        sample = draw_sample(reports)
        fines = avg_speed_fines(reports, sample=sample)
        alerts = accidents(reports, sample=sample)
    results = {SPEED: speed_fines(reports), AVG_SPEED: fines, ALERT: alerts}
    write = write_csv_file if single_files else write_csv
    return {name: write(df, output_dir, f"{name}.csv") for name, df in results.items()}


def union_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """The three reports under a ``report`` column, with nulls for the columns that one lacks."""
    labelled_dfs = (
        df.withColumnRenamed("time", "time1").withColumn("report", F.lit(name))
        for name, df in reports.items()
    )
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), labelled_dfs)
        .withColumn("vid", F.col("vid").cast("int"))
        .select(
            "report",
            "time1",
            "time2",
            "vid",
            "xway",
            "seg",
            "dir",
            "spd",
            "avg_spd",
            "pos",
        )
    )
