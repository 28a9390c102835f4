"""Replay recorded input through streaming jobs, to backtest them or rebuild their output.

The recording is split into batches (*deliveries*) in arrival order. These are moved into the input
directory one at a time, and the jobs resume from their checkpoints for each, as under a scheduler.
"""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.operators.joins import lookup_join
from milepost.session import default_settings
from milepost.sources.files import FileSystem, join_path
from milepost.sources.scratch import (
    SPLITTABLE_PARQUET_OPTIONS,
    materialize,
    create_scratch_dir,
)
from milepost.sources.tables import drop_incomplete_reports
from milepost.sources.text import parse_lines, write_feed_files
from milepost.streaming.feed import Feed, TableFeed, TextFeed
from milepost.streaming.job import LiveJob, catch_up, finish

DEFAULT_NUM_BATCHES = 3


@dataclass(frozen=True)
class Recording:
    """Batches in the ``staged`` directory, ready to be moved into the input directory of ``feed``."""

    feed: Feed
    staged: str
    # The ``delivery`` and ``time`` of every report.
    times: DataFrame

    def deliver(self) -> Iterator[bool]:
        """Publish one batch per iteration and yield whether it is the last.

        An empty recording still yields True once.
        """
        fs = FileSystem(self.feed.spark, self.staged)
        fs.make_folder(self.feed.folder)
        partition_dirs = [
            name for name in fs.sizes(self.staged) if name.startswith("delivery=")
        ]
        partition_dirs.sort(key=lambda name: int(name.partition("=")[2]))
        for name in partition_dirs:
            fs.move(join_path(self.staged, name), join_path(self.feed.folder, name))
            yield name == partition_dirs[-1]
        if not partition_dirs:
            yield True

    def lossless_wait(self) -> int:
        """Return the smallest ``wait_seconds`` at which no recorded report is dropped as late."""
        time_ranges = (
            self.times.groupBy("delivery").agg(F.min("time"), F.max("time")).collect()
        )
        max_lateness, high_water_mark = 0, float("-inf")
        for _, min_time, max_time in sorted(time_ranges):
            max_lateness = max(max_lateness, high_water_mark - min_time)
            high_water_mark = max(high_water_mark, max_time)
        return max_lateness


def record_reports(
    reports: DataFrame, deliveries: int = DEFAULT_NUM_BATCHES
) -> Recording:
    """Stage typed reports, including rows with nulls, in batches of roughly equal size."""
    staging_dir, input_dir = _create_replay_dirs(reports.sparkSession)
    batched_reports = reports.withColumn(
        "delivery", _batch_number(reports, "arrival_no", deliveries)
    )
    # With a concurrent writer per output partition, a task does not have to sort its input split.
    writer_conf = {"spark.sql.maxConcurrentOutputFileWriters": str(deliveries + 1)}
    with default_settings(reports.sparkSession, writer_conf):
        batched_reports.write.options(**SPLITTABLE_PARQUET_OPTIONS).partitionBy(
            "delivery"
        ).parquet(staging_dir)
    return Recording(
        TableFeed(reports.sparkSession, input_dir),
        staging_dir,
        drop_incomplete_reports(batched_reports),
    )


def record_files(lines: DataFrame, deliveries: int = DEFAULT_NUM_BATCHES) -> Recording:
    """Stage raw lines as their original, unsplit files, ordered by each file's first ``line_id``."""
    staging_dir, input_dir = _create_replay_dirs(lines.sparkSession)
    file_offsets = materialize(
        lines.groupBy("file_name").agg(F.min("line_id").alias("begun"))
    )
    file_batches = file_offsets.select(
        "file_name", _batch_number(file_offsets, "begun", deliveries).alias("delivery")
    )
    batched_lines = lookup_join(lines, file_batches, ["file_name"])
    write_feed_files(batched_lines, staging_dir, "delivery")
    return _build_text_recording(batched_lines, staging_dir, input_dir)


def record_lines(lines: DataFrame, deliveries: int = DEFAULT_NUM_BATCHES) -> Recording:
    """Stage raw lines sorted by ``line_id``, split into files whose names preserve that order."""
    staging_dir, input_dir = _create_replay_dirs(lines.sparkSession)
    batched_lines = lines.withColumn(
        "delivery", _batch_number(lines, "line_id", deliveries)
    )
    sorted_lines = batched_lines.orderBy("delivery", "line_id").select(
        "delivery", "line"
    )
    sorted_lines.write.partitionBy("delivery").text(staging_dir)
    return _build_text_recording(batched_lines, staging_dir, input_dir)


def replay(recording: Recording, *jobs: LiveJob) -> list[DataFrame]:
    """Replay the whole recording through jobs that read its feed, and return their results."""
    for is_last in recording.deliver():
        (finish if is_last else catch_up)(*jobs)
    return [job.result() for job in jobs]


def _build_text_recording(
    lines: DataFrame, staging_dir: str, input_dir: str
) -> Recording:
    spark = lines.sparkSession
    feed = TextFeed(spark, input_dir, create_scratch_dir(spark), skip_malformed=True)
    return Recording(feed, staging_dir, parse_lines(lines, skip_malformed=True))


def _create_replay_dirs(spark: SparkSession) -> tuple[str, str]:
    scratch_dir = create_scratch_dir(spark)
    return join_path(scratch_dir, "staged"), join_path(scratch_dir, "inbox")


def _batch_number(df: DataFrame, order_column: str, deliveries: int) -> Column:
    """Return a quantile-based batch number that is non-decreasing in ``order_column``."""
    quantiles = [i / deliveries for i in range(1, deliveries + 1)]
    upper_bounds = (
        df.agg(F.percentile_approx(order_column, quantiles, 100)).first()[0] or []
    )
    return sum(
        ((F.col(order_column) > bound).cast("int") for bound in upper_bounds), F.lit(0)
    )
