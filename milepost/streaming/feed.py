"""File sources for streaming jobs. Input files must appear atomically, by a move or an upload."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from milepost.functions.numbers import wide
from milepost.schema import NUMBERED_REPORT_SCHEMA
from milepost.session import stream_defaults
from milepost.sources.files import FileSystem, join_path
from milepost.sources.scratch import SPLITTABLE_PARQUET_OPTIONS, short_lived_scratch
from milepost.sources.tables import drop_incomplete_reports
from milepost.sources.text import ALL_FILES_OPTIONS, number_in_line_order, scan_reports


def start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    every: str | None,
) -> StreamingQuery:
    """Start a query with trigger interval ``every``. If None, process available files and stop."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    with stream_defaults(spark):
        return (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )


@dataclass(frozen=True)
class TableFeed:
    """Parquet source of reports with an ``arrival_no``, read in order of file modification time.

    ``max_files_per_batch`` limits the size of each micro-batch.
    """

    spark: SparkSession
    folder: str
    max_files_per_batch: int | None = None

    def start(self, every: str | None = None) -> list[StreamingQuery]:
        """Return an empty list, since this feed needs no ingestion query."""
        return []

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame of reports, dropping incomplete ones."""
        return self._reports(_stream_reader(self.spark, self.max_files_per_batch))

    def newest_time(self) -> int | None:
        """Return the maximum event time of the reports in the source directory."""
        return self._reports(self.spark.read).agg(F.max("time")).first()[0]

    def _reports(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        return drop_incomplete_reports(
            reader.schema(NUMBERED_REPORT_SCHEMA)
            .options(**ALL_FILES_OPTIONS)
            .parquet(self.folder)
        )


@dataclass(frozen=True)
class TextFeed:
    """Raw text source, parsed once into a table in ``work_dir`` that all jobs read.

    Arrival numbers are assigned in line order, and files in the same micro-batch are ordered by
    path. A malformed line fails the query unless ``skip_malformed`` is set.
    """

    spark: SparkSession
    folder: str
    work_dir: str
    max_files_per_batch: int | None = None
    skip_malformed: bool = False

    def start(self, every: str | None = None) -> list[StreamingQuery]:
        """Start the ingestion query that parses the files."""
        reader = _stream_reader(self.spark, self.max_files_per_batch)
        reports = scan_reports(reader, self.folder, self.skip_malformed)
        writer = reports.writeStream.foreachBatch(self._append)
        return [
            start_query(
                self.spark, writer, join_path(self.work_dir, "_feed", "query"), every
            )
        ]

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame of the parsed reports."""
        return self._parsed().stream()

    def newest_time(self) -> int | None:
        """Return the maximum event time of the parsed reports."""
        return self._parsed().newest_time()

    def _parsed(self) -> TableFeed:
        table_path = join_path(self.work_dir, "_feed", "reports")
        FileSystem(self.spark, table_path).make_folder(table_path)
        return TableFeed(self.spark, table_path)

    def _append(self, reports: DataFrame, batch_id: int) -> None:
        """Commit the batch as one directory whose name ends with the cumulative report count."""
        table_path = self._parsed().folder
        fs = FileSystem(self.spark, self.work_dir)
        if fs.find(join_path(table_path, f"batch-{batch_id}-to-*")):
            return
        previous_batch_dirs = fs.find(
            join_path(table_path, f"batch-{batch_id - 1}-to-*")
        )
        start_offset = int(previous_batch_dirs[0].rpartition("-")[2]) if batch_id else 0
        with short_lived_scratch(self.spark, self.work_dir) as scratch_dir:
            staging_dir = join_path(scratch_dir, "batch")
            numbered_reports = number_in_line_order(reports, start_offset).withColumn(
                "vid", wide("vid")
            )
            numbered_reports.write.options(**SPLITTABLE_PARQUET_OPTIONS).parquet(
                staging_dir
            )
            report_count = (
                self.spark.read.schema(NUMBERED_REPORT_SCHEMA)
                .parquet(staging_dir)
                .count()
            )
            fs.move(
                staging_dir,
                join_path(
                    table_path, f"batch-{batch_id}-to-{start_offset + report_count}"
                ),
            )


Feed = TableFeed | TextFeed


def _stream_reader(spark: SparkSession, max_files: int | None) -> DataStreamReader:
    reader = spark.readStream
    return reader.option("maxFilesPerTrigger", max_files) if max_files else reader
