"""Base classes for streaming jobs that run batch operators on each micro-batch."""

import json
import logging
from abc import abstractmethod
from collections.abc import Iterable, Sequence
from functools import cached_property
from typing import ClassVar, NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from milepost.plans.arrival import with_newest_time
from milepost.schema import NUMBERED_REPORT_SCHEMA
from milepost.sources.files import join_path
from milepost.sources.keyed_table import KeyedTable
from milepost.sources.scratch import SPLITTABLE_PARQUET_OPTIONS, short_lived_scratch
from milepost.sources.tables import empty_dataframe
from milepost.streaming.job import MAX_FEED_TIME, LiveJob

log = logging.getLogger(__name__)


class MicroBatchJob(LiveJob):
    """Calls ``_step`` on each micro-batch through ``foreachBatch``.

    A step reads its tables as of the previous batch, merges into them with the batch ID as the
    version, and overwrites its own output and saved rows. This makes retries after a failure
    idempotent. Each step runs a few Spark jobs, so trigger intervals of several seconds or more
    work best.
    """

    output_mode: ClassVar[str] = "append"

    def _source(self) -> DataFrame:
        """Return the streaming DataFrame to process."""
        return self.feed.stream()

    @abstractmethod
    def _step(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one batch. Rows from a stateful stream must be evaluated exactly once."""

    def _table(self, name: str, schema: str, key_columns: Sequence[str]) -> KeyedTable:
        """Return an internal state table stored in the job's checkpoint directory."""
        return KeyedTable(
            self.spark, join_path(self._checkpoint, name), schema, key_columns
        )

    def _save(self, name: str, df: DataFrame, batch_id: int) -> None:
        """Save rows for later batches as plain Parquet in the checkpoint directory."""
        df.write.mode("overwrite").options(**SPLITTABLE_PARQUET_OPTIONS).parquet(
            self._folder(name, batch_id)
        )

    def _folder(self, name: str, batch_id: int) -> str:
        return join_path(self._checkpoint, name, f"batch={batch_id}")

    def _saved(
        self, name: str, schema: str, before: int, only_last: bool = False
    ) -> DataFrame:
        """Read rows saved by earlier batches, which are complete as Spark runs batches serially."""
        state_dir = join_path(self._checkpoint, name)
        batch_ids = sorted(
            int(entry.removeprefix("batch=")) for entry in self._files.sizes(state_dir)
        )
        paths = [
            self._folder(name, batch_id) for batch_id in batch_ids if batch_id < before
        ]
        if not paths:
            return empty_dataframe(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *(paths[-1:] if only_last else paths)
        )

    def _emit(self, df: DataFrame, batch_id: int) -> None:
        """Write the batch's output to its own partition directory."""
        df.write.format(self._format).mode("overwrite").save(
            join_path(self.path, f"batch={batch_id}")
        )

    def _emitted(self, batch_id: int) -> DataFrame:
        """Read back the batch's output."""
        reader = self.spark.read.format(self._format).schema(self.schema)
        return reader.load(join_path(self.path, f"batch={batch_id}"))

    def _writer(self) -> DataStreamWriter:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with short_lived_scratch(self.spark, self._checkpoint):
                self._step(batch_df, batch_id)

        return (
            self._source()
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(process_batch)
        )


class Seconds(NamedTuple):
    """The time range and total of the per-second counts in one batch of a ``WatermarkedJob``."""

    first: int | None
    last: int | None
    n_reports: int | None

    @staticmethod
    def figures() -> list[Column]:
        """Return the metrics to observe while a batch is written, which avoids a second scan."""
        counted_time = F.when(F.isnotnull("count"), F.col("time"))
        report_count = F.sum("count").alias("n_reports")
        return [
            F.min(counted_time).alias("first"),
            F.max(counted_time).alias("last"),
            report_count,
        ]

    @classmethod
    def of(cls, metrics: Observation) -> "Seconds":
        """Build from the observed metrics. All fields are None if the batch has no count rows."""
        values = metrics.get
        return cls(*(values[name] for name in cls._fields))

    def reports_in(self, df: DataFrame) -> DataFrame:
        """Return the reports in this time range. Any that arrived too late fall before ``first``."""
        in_range = F.col("time").between(self.first, self.last)
        return df.filter(F.isnull("count") & in_range).drop("count")


class WatermarkedJob(MicroBatchJob):
    """Applies the watermark to per-second counts, so the state store does not grow with traffic.

    A batch contains the raw reports plus aggregate rows with a non-null ``count``. In update mode
    these cover the seconds that received an on-time report; in append mode, the finalized seconds.
    """

    def _source(self) -> DataFrame:
        reports = self.feed.stream()
        counts_per_second = (
            self._watermarked(reports).groupBy("ts", "time").count().drop("ts")
        )
        return reports.unionByName(counts_per_second, allowMissingColumns=True)


class BufferedEventTimeJob(WatermarkedJob):
    """Buffers each report until it is *finalized*, meaning that the watermark has passed it.

    Each batch writes its reports once, as plain Parquet. A small index file lists the batches that
    still have pending reports, and only those are read. Fully finalized batches are deleted if this
    job instance wrote them; those from a previous run remain in storage but are not read.
    """

    @abstractmethod
    def _settle(
        self, reports: DataFrame, report_count: int, batch_id: int, cutoff_time: int
    ) -> None:
        """Process newly finalized reports. The input is complete before ``cutoff_time``."""

    def _step(self, batch_df: DataFrame, batch_id: int) -> None:
        max_time_by_batch = (
            dict(json.loads(self._files.read_text(self._index(batch_id - 1))))
            if batch_id
            else {}
        )
        for finalized_id in self._written - max_time_by_batch.keys():
            self._files.discard(self._folder("waiting", finalized_id))
            self._written.remove(finalized_id)

        metrics = Observation()
        max_time_metric = F.max("time").alias("latest")
        self._save(
            "waiting",
            batch_df.observe(metrics, max_time_metric, *Seconds.figures()),
            batch_id,
        )
        self._written.add(batch_id)
        if metrics.get["latest"] is not None:
            max_time_by_batch[batch_id] = metrics.get["latest"]

        finalized_range = Seconds.of(metrics)
        if finalized_range.n_reports:
            reports = finalized_range.reports_in(self._waiting(max_time_by_batch))
            self._settle(
                reports, finalized_range.n_reports, batch_id, finalized_range.last + 1
            )
            max_time_by_batch = {
                buffered_id: time
                for buffered_id, time in max_time_by_batch.items()
                if time > finalized_range.last
            }
        self._files.write_text(
            self._index(batch_id), json.dumps(list(max_time_by_batch.items()))
        )

    @cached_property
    def _written(self) -> set[int]:
        return set()

    def _waiting(self, batch_ids: Iterable[int]) -> DataFrame:
        reader = self.spark.read.schema(f"{NUMBERED_REPORT_SCHEMA}, count BIGINT")
        return reader.parquet(
            *(self._folder("waiting", batch_id) for batch_id in batch_ids)
        )

    def _index(self, batch_id: int) -> str:
        """Return the path of the index file written at the end of ``batch_id``.

        The index maps each batch that still has pending reports to its maximum event time.
        """
        return join_path(self._checkpoint, f"waiting-{batch_id % 2}")


class HighWaterMarkJob(MicroBatchJob):
    """Compares each report with the high-water mark: the maximum event time of earlier arrivals.

    Spark's watermark only advances between micro-batches, so the job tracks its own high-water mark
    and persists it in a file. This makes results independent of batch boundaries.
    """

    in_event_time = False

    def _arrivals(self) -> DataFrame:
        """Return the stream of reports that advance the high-water mark."""
        return self.feed.stream()

    @abstractmethod
    def _advance(self, reports: DataFrame, batch_id: int, high_water_mark: int) -> None:
        """Process reports with a ``newest_time`` column, given the end-of-batch high-water mark."""

    def _source(self) -> DataFrame:
        return self._arrivals().unionByName(self._end_marks(), allowMissingColumns=True)

    def _step(self, batch_df: DataFrame, batch_id: int) -> None:
        # The batch is scanned more than once, which costs less than caching it.
        previous_max_time = (
            int(self._files.read_text(self._clock(batch_id - 1)))
            if batch_id
            else -MAX_FEED_TIME
        )
        max_time_expr = F.greatest(
            F.max("time"), F.max("ends_at"), F.lit(previous_max_time)
        )
        high_water_mark, report_count = batch_df.agg(
            max_time_expr, F.count("time")
        ).first()
        reports = batch_df.filter(F.isnull("ends_at")).drop("ends_at")
        if previous_max_time < MAX_FEED_TIME:
            self._advance(
                with_newest_time(reports, previous_max_time), batch_id, high_water_mark
            )
        elif report_count:
            log.warning(
                "%s ignores %d reports that came after the end", self.name, report_count
            )
        self._files.write_text(self._clock(batch_id), str(high_water_mark))

    def _clock(self, batch_id: int) -> str:
        return join_path(self._checkpoint, f"clock-{batch_id % 2}")
