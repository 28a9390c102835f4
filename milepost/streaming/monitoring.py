"""Streaming jobs that monitor feed quality and traffic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from milepost.functions.numbers import difference
from milepost.functions.road import in_zone, is_speeding
from milepost.operators.copies import drop_local_duplicates
from milepost.plans.arrival import is_expired
from milepost.rules import CONTROL_ZONE, EXIT_LANE
from milepost.schema import (
    NUMBERED_REPORT_SCHEMA,
    REPORT_FIELDS,
    REPORT_SCHEMA,
    SEGMENT_KEY,
    TRACK_KEY,
)
from milepost.sources.keyed_table import KeyedTable
from milepost.streaming.job import LiveJob, to_feed_time
from milepost.streaming.stepwise import HighWaterMarkJob, MicroBatchJob


class DeduplicatedReports(MicroBatchJob):
    """Emits each distinct report immediately and evicts its state once the watermark passes it.

    Reports are checked against the state store row by row, so no task has to buffer its partition
    in a hash table or a sort. Local deduplication reduces bursts of duplicates before the shuffle.
    """

    name = "clean_reports"
    schema = REPORT_SCHEMA

    def _source(self) -> DataFrame:
        reports = drop_local_duplicates(self.feed.stream().select(*REPORT_FIELDS))
        # ``time`` can be derived from ``ts``, so leave it out of the shuffle and the state.
        deduplicated = self._watermarked(reports).drop("time").dropDuplicates()
        return deduplicated.withColumn("time", to_feed_time("ts").cast("int"))

    def _step(self, batch_df: DataFrame, batch_id: int) -> None:
        self._emit(batch_df.select(*REPORT_FIELDS), batch_id)


class LatestPositions(LiveJob):
    """Maintains a table of each vehicle's latest report and report count.

    Each batch upserts only the vehicles that appear in it.
    """

    name = "latest_positions"
    schema = (
        "vid BIGINT, time INT, spd INT, xway INT, lane INT, dir INT, seg INT, pos INT, "
        "n_reports BIGINT"
    )
    in_event_time = False

    def result(self) -> DataFrame:
        """Return the current snapshot of the table."""
        return self._table().read()

    def _writer(self) -> DataStreamWriter:
        report_struct = F.struct(
            "time", "arrival_no", "spd", "xway", "lane", "dir", "seg", "pos"
        )
        return (
            self.feed.stream()
            .groupBy("vid")
            .agg(F.max(report_struct).alias("latest"), F.count("*").alias("n_reports"))
            .select("vid", "latest.*", "n_reports")
            .drop("arrival_no")
            .writeStream.outputMode("update")
            .foreachBatch(self._upsert)
        )

    def _upsert(self, updates: DataFrame, batch_id: int) -> None:
        table = self._table()
        if batch_id in table.versions():
            # Already merged, but Spark commits its own state only if the batch is evaluated.
            updates.write.format("noop").mode("overwrite").save()
        else:
            table.merge(updates, version=batch_id)

    def _table(self) -> KeyedTable:
        return KeyedTable(self.spark, self.path, self.schema, ["vid"])


class SegmentSpeeds(LiveJob):
    """Appends final speed statistics per segment over five-minute windows sliding every minute."""

    name = "segment_speeds"
    schema = (
        "xway INT, dir INT, seg INT, window_start BIGINT, n_reports BIGINT, mean_spd DOUBLE, "
        "max_spd INT, n_speeding BIGINT"
    )

    def _writer(self) -> DataStreamWriter:
        aggregations = {
            "n_reports": F.count("*"),
            "mean_spd": F.avg("spd"),
            "max_spd": F.max("spd"),
            "n_speeding": F.count_if(is_speeding()),
        }
        return self._append(
            self._watermarked(self.feed.stream())
            .groupBy(*SEGMENT_KEY, F.window("ts", "5 minutes", "1 minute"))
            .agg(*(expr.alias(name) for name, expr in aggregations.items()))
            .select(
                *SEGMENT_KEY,
                to_feed_time("window.start").alias("window_start"),
                *aggregations,
            )
        )


class SilentTracks(LiveJob):
    """Emits an alert when a track stops reporting without having taken the exit ramp.

    Inactivity is detected with a session window, which closes when reports from other vehicles
    advance the watermark.
    """

    name = "silent_tracks"
    schema = "vid BIGINT, xway INT, dir INT, last_time INT, pos INT"
    silence_seconds = 120

    def _writer(self) -> DataStreamWriter:
        exit_time = F.when(F.col("lane") == EXIT_LANE, F.col("time"))
        return self._append(
            self._watermarked(self.feed.stream())
            .groupBy(
                *TRACK_KEY, F.session_window("ts", f"{self.silence_seconds} seconds")
            )
            .agg(
                F.max(F.struct("time", "pos")).alias("last"),
                F.max(exit_time).alias("exit_time"),
            )
            .filter(~F.col("last.time").eqNullSafe(F.col("exit_time")))
            .select(*TRACK_KEY, F.col("last.time").alias("last_time"), "last.pos")
        )

    def _end_time(self) -> int:
        """Return the latest report time, so the end of the input does not count as inactivity."""
        return self.feed.newest_time() or 0


class OutOfOrderReports(HighWaterMarkJob):
    """Logs zone reports that arrive after one with a later event time.

    ``expired`` flags those too late to start a pass through the zone with zero allowed lateness.
    Each report is compared with all earlier arrivals, regardless of batch boundaries.
    """

    name = "out_of_order_reports"
    schema = (
        "arrival_no BIGINT, vid BIGINT, xway INT, dir INT, time INT, newest_time INT, "
        "expired BOOLEAN"
    )
    zone = CONTROL_ZONE

    def _arrivals(self) -> DataFrame:
        return (
            self.feed.stream()
            .filter(in_zone(self.zone))
            .select("arrival_no", *TRACK_KEY, "time")
        )

    def _advance(self, reports: DataFrame, batch_id: int, high_water_mark: int) -> None:
        late_reports = reports.filter(F.col("time") < F.col("newest_time"))
        expired = is_expired(self.zone).alias("expired")
        self._emit(
            late_reports.select(
                "arrival_no", *TRACK_KEY, "time", "newest_time", expired
            ),
            batch_id,
        )


class LateReports(HighWaterMarkJob):
    """Logs every report that is more than ``wait_seconds`` behind an earlier arrival.

    This includes every report that other jobs with the same ``wait_seconds`` may have dropped.
    """

    name = "late_reports"
    schema = f"{NUMBERED_REPORT_SCHEMA}, newest_time INT"

    def _advance(self, reports: DataFrame, batch_id: int, high_water_mark: int) -> None:
        self._emit(
            reports.filter(difference("newest_time", "time") > self.wait_seconds),
            batch_id,
        )
