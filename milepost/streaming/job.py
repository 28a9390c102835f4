"""Shared streaming job logic: startup, checkpoint recovery, event time and end-of-input handling."""

from abc import ABC, abstractmethod
from collections.abc import Iterable
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from milepost.functions.numbers import wide
from milepost.sources.files import FileSystem, join_path
from milepost.streaming.feed import Feed, start_query

# Later than the end of any window that a 32-bit time can open.
MAX_FEED_TIME = 2**32
# Spark's watermark starts at the Unix epoch and treats anything at or before it as late. Event time
# is shifted by a whole number of hours so that every 32-bit time falls after the epoch.
CLOCK_SHIFT_SECONDS = 2_160_000_000


def to_event_time(feed_time: Column | str = "time") -> Column:
    """Convert feed time in seconds to the timestamp used for windows and watermarks."""
    return F.timestamp_seconds(wide(feed_time) + CLOCK_SHIFT_SECONDS)


def to_feed_time(timestamp: Column | str) -> Column:
    """Convert a timestamp back to feed time. This is the inverse of ``to_event_time``."""
    return F.unix_seconds(timestamp) - CLOCK_SHIFT_SECONDS


class LiveJob(ABC):
    """A streaming query that reads a feed and writes to ``name`` in ``output_dir``.

    The checkpoint is stored in the same directory, so a job restarted there resumes without losing
    or duplicating output.

    Allowed lateness is unbounded by default, so an event-time job withholds any result that a late
    report could change until the input ends. With ``wait_seconds`` it emits sooner, but may drop
    reports that are more than that far behind the maximum event time seen.
    """

    name: str
    schema: ClassVar[str]
    # False for jobs that process reports in arrival order and never wait for late data.
    in_event_time: ClassVar[bool] = True

    def __init__(
        self,
        feed: Feed,
        output_dir: str,
        wait_seconds: int | None = None,
        name: str | None = None,
    ):
        self.spark = feed.spark
        self.feed = feed
        self.wait_seconds = MAX_FEED_TIME if wait_seconds is None else wait_seconds
        self.name = name or self.name
        self.path = join_path(output_dir, self.name)
        self._format = "csv" if self.name.endswith(".csv") else "parquet"
        self._files = FileSystem(self.spark, output_dir)
        self._checkpoint = join_path(output_dir, "_checkpoints", self.name)
        self._end_folder = join_path(self._checkpoint, "end")

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start only this job's query. Use ``start_jobs`` or ``catch_up`` to also start its feed."""
        for directory in (self.path, self._end_folder):
            self._files.make_folder(directory)
        return start_query(
            self.spark, self._writer(), join_path(self._checkpoint, "query"), every
        )

    def mark_end(self) -> None:
        """Permanently mark the input as complete. The next micro-batch flushes pending results."""
        with self._files.staging_folder(self._checkpoint) as staging_dir:
            self._files.write_text(
                join_path(staging_dir, "mark"), str(self._end_time())
            )
            self._files.make_folder(self._end_folder)
            self._files.publish(
                join_path(staging_dir, "mark"), join_path(self._end_folder, "mark")
            )

    def result(self) -> DataFrame:
        """Read all output that the job has written so far."""
        reader = self.spark.read.format(self._format).schema(self.schema)
        return reader.option("recursiveFileLookup", True).load(self.path)

    @abstractmethod
    def _writer(self) -> DataStreamWriter:
        """Build the stream writer, fully configured except for its checkpoint and trigger."""

    def _end_time(self) -> int:
        """Return the time up to which results are final once the input ends."""
        return MAX_FEED_TIME

    def _end_marks(self) -> DataFrame:
        """Return a stream that is empty until ``mark_end`` writes a single ``ends_at`` marker."""
        return self.spark.readStream.schema("ends_at BIGINT").csv(self._end_folder)

    def _watermarked(self, reports: DataFrame) -> DataFrame:
        """Add the event-time column ``ts`` and a watermark delayed by ``wait_seconds + 1``.

        The end-of-input marker is included only to advance the watermark. The filter that removes
        it must reference ``ts``, or predicate pushdown would drop it before the watermark sees it.
        """
        end_markers = self._end_marks().withColumn(
            "ts", to_event_time(F.col("ends_at") + self.wait_seconds)
        )
        return (
            reports.withColumn("ts", to_event_time())
            .unionByName(end_markers.select("ts"), allowMissingColumns=True)
            .withWatermark("ts", f"{self.wait_seconds + 1} seconds")
            .filter(F.col("ts").eqNullSafe(to_event_time()))
        )

    def _append(self, df: DataFrame) -> DataStreamWriter:
        return df.writeStream.format(self._format).option("path", self.path)


def start_jobs(*jobs: LiveJob, every: str) -> list[StreamingQuery]:
    """Start the jobs and their feeds, polling for new files at the trigger interval ``every``."""
    feed_queries = [
        query for feed in {job.feed for job in jobs} for query in feed.start(every)
    ]
    return feed_queries + [job.start(every) for job in jobs]


def catch_up(*jobs: LiveJob) -> None:
    """Run the jobs concurrently until each has processed all available files."""
    _await_queries(
        query for feed in {job.feed for job in jobs} for query in feed.start()
    )
    _await_queries(job.start() for job in jobs)


def finish(*jobs: LiveJob) -> None:
    """Process the remaining files, mark the input as complete and flush all pending results."""
    _await_queries(
        query for feed in {job.feed for job in jobs} for query in feed.start()
    )
    # The end-of-input marker may share a micro-batch with the last files, but must not precede any.
    _await_queries(job.start() for job in jobs if job.feed.max_files_per_batch)
    for job in jobs:
        job.mark_end()
    _await_queries(job.start() for job in jobs)


def _await_queries(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate, and stop the rest if one fails."""
    started_queries = []
    try:
        for query in queries:
            started_queries.append(query)
        for query in started_queries:
            query.awaitTermination()
    finally:
        for query in started_queries:
            query.stop()
