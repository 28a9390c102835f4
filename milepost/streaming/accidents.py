"""Streaming accident detection: alerts, the incident board and warnings to approaching traffic."""

from abc import abstractmethod
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from milepost.operators.joins import lookup_join
from milepost.operators.measures import max_measure, min_measure, total
from milepost.operators.sequences import (
    last_in_run,
    first_in_run,
    aggregate_runs,
    following,
    previous,
)
from milepost.operators.sizing import estimate_partition_count
from milepost.plans.stops import (
    build_alerts,
    same_position,
    with_arrival_frames,
    with_frames,
)
from milepost.plans.upstream import WARNING_SECONDS, first_warnings
from milepost.rules import MIN_ALERT_REPORTS
from milepost.schema import ACCIDENT_SCHEMA, ROAD_KEY, STOP_KEY, TRACK_KEY
from milepost.sources.files import join_path
from milepost.sources.keyed_table import KeyedTable
from milepost.sources.scratch import materialize
from milepost.streaming.job import MAX_FEED_TIME
from milepost.streaming.stepwise import (
    Seconds,
    BufferedEventTimeJob,
    MicroBatchJob,
    WatermarkedJob,
)

# The preceding reports that fall in the window frames of both a report and the track's next report.
_LAG_REPORTS = {
    f"report_{n}": previous("report", n) for n in range(1, MIN_ALERT_REPORTS - 1)
}
_NEIGHBOUR_COLUMNS = {**_LAG_REPORTS, "next_pos": following("pos")}

_TRACK_SCHEMA = "vid BIGINT, xway INT, dir INT"
_TAIL_REPORT_SCHEMA = "arrival_no BIGINT, time INT, spd INT, lane INT, seg INT, pos INT"
_TAIL_SCHEMA = (
    f"{_TRACK_SCHEMA}, last_time INT, tail ARRAY<STRUCT<{_TAIL_REPORT_SCHEMA}>>"
)
_RECENT_ALERT_SCHEMA = f"{_TRACK_SCHEMA}, pos INT, time2 INT"
_WARNING_KEY = (*TRACK_KEY, "accident_pos")
_OBSERVATION_KEY = (*TRACK_KEY, "time", "pos")
_OBSERVATION_SCHEMA = f"{_TRACK_SCHEMA}, time INT, pos INT, weight BIGINT"
_FINALIZED_RUN_SCHEMA = f"{_OBSERVATION_SCHEMA}, start_time INT"


class _FrameJob(MicroBatchJob):
    """Base class for alert jobs whose window frames span micro-batches.

    The state per track is its *tail*: the last one to three reports that could still be part of an
    alert.
    """

    def tails(self) -> KeyedTable:
        """Return the state table holding each retained track's tail and ``last_time``."""
        return self._table("tails", _TAIL_SCHEMA, TRACK_KEY)

    @abstractmethod
    def _frames(self, reports: DataFrame, new_report_count: int | None) -> DataFrame:
        """Add the window frame columns and ``_NEIGHBOUR_COLUMNS`` to the reports.

        ``new_report_count`` is the number of rows flagged ``new``, or None if it is unknown.
        """

    def _alerts(
        self,
        reports: DataFrame,
        batch_id: int,
        new_report_count: int | None = None,
        is_idle: Column | None = None,
    ) -> DataFrame:
        """Return the batch's alerts and update the tails, evicting those that match ``is_idle``.

        Eviction needs a full scan of the state and leaves only active tracks. Reprocessing all of
        them is cheaper than listing the batch's track keys for a lookup.
        """
        state_table = self.tails()
        if is_idle is None:
            previous_tails = state_table.lookup(
                reports.select(*TRACK_KEY), before=batch_id
            )
        else:
            previous_tails = materialize(state_table.before(batch_id))
        previous_reports = previous_tails.select(
            *TRACK_KEY, F.inline("tail"), F.lit(False).alias("new")
        )
        reports = reports.withColumn("new", F.lit(True)).unionByName(previous_reports)
        report_struct = F.struct("arrival_no", "time", "spd", "lane", "seg", "pos")
        frames = materialize(
            self._frames(reports.withColumn("report", report_struct), new_report_count)
            .filter("stationary OR next_pos IS NULL")
            .withColumn("tail", F.when(F.isnull("next_pos"), _tail_reports()))
            .drop("report", *_NEIGHBOUR_COLUMNS)
        )

        tails = frames.filter("tail IS NOT NULL").select(
            *TRACK_KEY, F.expr("time AS last_time"), "tail"
        )
        if is_idle is None:
            state_table.merge(tails, version=batch_id)
        else:
            state_table.merge(tails.filter(~is_idle), previous_tails, batch_id)
        return build_alerts(frames.filter("new"))


class AccidentsOnArrival(_FrameJob):
    """Emits an alert as soon as a track's fourth report from the same position arrives.

    Late reports are never dropped and track state is never evicted.
    """

    name = "accidents_on_arrival.csv"
    schema = ACCIDENT_SCHEMA
    in_event_time = False

    def _frames(self, reports: DataFrame, new_report_count: int | None) -> DataFrame:
        return with_arrival_frames(reports, **_NEIGHBOUR_COLUMNS)

    def _step(self, batch_df: DataFrame, batch_id: int) -> None:
        self._emit(self._alerts(batch_df, batch_id), batch_id)


class Accidents(_FrameJob, BufferedEventTimeJob):
    """Emits alerts in event time as reports are finalized. Track state is never evicted."""

    name = "accidents.csv"
    schema = ACCIDENT_SCHEMA
    idle_seconds: int | None = None

    def _frames(self, reports: DataFrame, new_report_count: int) -> DataFrame:
        num_partitions = estimate_partition_count(
            self.spark, new_report_count + reports.filter("NOT new").count()
        )
        return with_frames(
            reports,
            max_gap_seconds=self.idle_seconds,
            partitions=num_partitions,
            **_NEIGHBOUR_COLUMNS,
        )

    def _settle(
        self, reports: DataFrame, report_count: int, batch_id: int, cutoff_time: int
    ) -> None:
        self._emit(self._output(reports, report_count, batch_id, cutoff_time), batch_id)

    def _output(
        self, reports: DataFrame, report_count: int, batch_id: int, cutoff_time: int
    ) -> DataFrame:
        """Return the rows to append for newly finalized reports.

        The input is complete for all event times before ``cutoff_time``.
        """
        if self.idle_seconds is None:
            return self._alerts(reports, batch_id, report_count)
        is_idle = F.col("last_time") < cutoff_time - self.idle_seconds
        return self._alerts(reports, batch_id, report_count, is_idle)


class ExpiringAccidents(Accidents):
    """Like ``Accidents``, but a two-minute idle timeout ends a stop and evicts the track's state."""

    name = "expiring_accidents.csv"
    idle_seconds = 120


class AccidentWarnings(Accidents):
    """Warns each approaching track once per accident location.

    Alerts from the last finalized minute are retained because they can still trigger warnings.
    Each batch looks up previous warnings only for its own accident locations.
    """

    name = "accident_warnings"
    schema = f"{_TRACK_SCHEMA}, accident_pos INT, warn_time INT"

    def _settle(
        self, reports: DataFrame, report_count: int, batch_id: int, cutoff_time: int
    ) -> None:
        super()._settle(reports, report_count, batch_id, cutoff_time)
        self._warned().merge(self._emitted(batch_id), version=batch_id)

    def _warned(self) -> KeyedTable:
        return self._table("warned", self.schema, _WARNING_KEY)

    def _output(
        self, reports: DataFrame, report_count: int, batch_id: int, cutoff_time: int
    ) -> DataFrame:
        alert_columns = (*TRACK_KEY, "pos", "time2")
        previous_alerts = self._saved(
            "fresh_alerts", _RECENT_ALERT_SCHEMA, before=batch_id, only_last=True
        )
        new_alerts = self._alerts(reports, batch_id, report_count).select(
            *alert_columns
        )
        alerts = materialize(new_alerts.union(previous_alerts).distinct())
        self._save(
            "fresh_alerts",
            alerts.filter(F.col("time2") >= cutoff_time - WARNING_SECONDS),
            batch_id,
        )

        accident_locations = alerts.select(
            *ROAD_KEY, F.col("pos").alias("accident_pos")
        )
        previous_warnings = self._warned().lookup(accident_locations, batch_id)
        return first_warnings(reports, alerts, report_count).join(
            previous_warnings, list(_WARNING_KEY), "anti"
        )


class _BatchState(NamedTuple):
    """A batch's track keys and the state rows that previous batches saved for them."""

    tracks: DataFrame
    rows: DataFrame
    n_rows: int
    newest: int


class IncidentBoard(WatermarkedJob):
    """Maintains one entry per stop, opened at its fourth report and cleared when the track moves.

    Entries reflect all reports so far, without waiting for the watermark, and are updated or deleted
    when late reports invalidate them. Each batch saves its *observations* (report counts per track,
    second and position, stored under ``sightings``) and recomputes the stops of those tracks. If
    ``wait_seconds`` is set, a track's finalized observations are superseded by a single weighted row
    for their last run.
    """

    name = "incident_board"
    schema = (
        f"{_TRACK_SCHEMA}, pos INT, start_time INT, end_time INT, n_reports BIGINT, cleared_time INT, "
        "status STRING, is_final BOOLEAN"
    )
    output_mode = "update"

    def result(self) -> DataFrame:
        """Return the current snapshot of the board."""
        return self._board().read().drop("is_final")

    def _step(self, batch_df: DataFrame, batch_id: int) -> None:
        metrics = Observation()
        materialized_batch = materialize(
            batch_df.select(*_OBSERVATION_KEY, "count").observe(
                metrics, *Seconds.figures()
            )
        )
        time_range = Seconds.of(metrics)
        if not time_range.n_reports:
            return
        previous_report_count = self._n_reports_before(batch_id)
        new_observations = self._add_sightings(
            time_range.reports_in(materialized_batch), time_range.n_reports, batch_id
        )
        tracks, state_df, state_count, max_time = self._known(
            new_observations.select(*TRACK_KEY), previous_report_count, batch_id
        )

        observations = state_df.unionByName(new_observations, allowMissingColumns=True)
        num_partitions = estimate_partition_count(
            self.spark, state_count + time_range.n_reports
        )
        runs = materialize(
            _build_runs(observations, max_time - self.wait_seconds, num_partitions)
        )
        last_finalized_runs = runs.filter("n_settled > 0 AND NOT is_final").selectExpr(
            *TRACK_KEY,
            "settled_time AS time",
            "pos",
            "n_settled AS weight",
            "start_time",
        )
        self._save("settled_runs", last_finalized_runs, batch_id)

        provisional_entries = (
            self._board().lookup(tracks, before=batch_id).filter("NOT is_final")
        )
        updated_entries = runs.filter(F.col("n_reports") >= MIN_ALERT_REPORTS).select(
            provisional_entries.columns
        )
        self._board().merge(updated_entries, provisional_entries, batch_id)

    def _add_sightings(
        self, reports: DataFrame, report_count: int, batch_id: int
    ) -> DataFrame:
        """Save the batch's observations with a report-count marker file, and read them back."""
        self._save(
            "sightings",
            _count_observations(
                reports, estimate_partition_count(self.spark, report_count)
            ),
            batch_id,
        )
        batch_dir = self._folder("sightings", batch_id)
        self._files.write_text(
            join_path(batch_dir, f"_reports-{batch_id}-{report_count}"), ""
        )
        return self.spark.read.schema(_OBSERVATION_SCHEMA).parquet(batch_dir)

    def _n_reports_before(self, batch_id: int) -> int:
        """Sum the report counts recorded in the marker file names of previous batches."""
        marker_names = self._files.find(
            join_path(self._checkpoint, "sightings", "*", "_reports-*")
        )
        markers = (name.split("-") for name in marker_names)
        return sum(
            int(report_count)
            for _, saved_id, report_count in markers
            if int(saved_id) < batch_id
        )

    def _known(
        self, tracks: DataFrame, previous_report_count: int, batch_id: int
    ) -> _BatchState:
        """Load each track's last finalized run and later observations, as of the previous batch."""
        observations = self._saved("sightings", _OBSERVATION_SCHEMA, before=batch_id)
        runs = self._saved("settled_runs", _FINALIZED_RUN_SCHEMA, before=batch_id)
        if not previous_report_count:
            if observations.inputFiles():
                raise RuntimeError(
                    f"{self._checkpoint} has an older layout; use a new folder"
                )
            return _BatchState(tracks, runs, 0, -MAX_FEED_TIME)

        run_struct = F.struct("time", "pos", "weight", "start_time")
        latest_runs = runs.groupBy(*TRACK_KEY).agg(F.max(run_struct).alias("run"))
        batch_tracks = materialize(
            latest_runs.join(tracks.distinct(), list(TRACK_KEY), "right")
        )
        track_cutoffs = batch_tracks.select(
            *TRACK_KEY, F.col("run.time").alias("up_to")
        )
        track_observations = lookup_join(
            observations,
            track_cutoffs,
            TRACK_KEY,
            partitions=estimate_partition_count(self.spark, previous_report_count),
        )
        pending_observations = track_observations.filter(
            "up_to IS NULL OR time > up_to"
        ).drop("up_to")
        last_finalized_runs = batch_tracks.filter(F.isnotnull("run")).select(
            *TRACK_KEY, "run.*"
        )

        metrics = Observation()
        state_df = last_finalized_runs.unionByName(
            pending_observations, allowMissingColumns=True
        ).observe(
            metrics,
            F.count("*").alias("n_rows"),
            F.coalesce(F.max("time"), F.lit(-MAX_FEED_TIME)).alias("newest"),
        )
        materialized_state = materialize(state_df)
        return _BatchState(
            batch_tracks.select(*TRACK_KEY), materialized_state, **metrics.get
        )

    def _board(self) -> KeyedTable:
        return KeyedTable(self.spark, self.path, self.schema, STOP_KEY)


def _tail_reports() -> Column:
    """Return an array of the report and its consecutive predecessors at the same position."""
    is_stationary = F.lit(True)
    reports = [F.col("report")]
    for lag_column in _LAG_REPORTS:
        is_stationary &= F.col(f"{lag_column}.pos") == F.col("pos")
        reports.append(F.when(is_stationary, F.col(lag_column)))
    return F.array_compact(F.array(*reports))


def _count_observations(reports: DataFrame, num_partitions: int) -> DataFrame:
    """Count reports per track, second and position as ``weight``.

    If a key occurs in several batches, its weights are summed when the runs are aggregated.
    """
    grouped = reports.repartition(num_partitions, *_OBSERVATION_KEY).groupBy(
        *_OBSERVATION_KEY
    )
    return grouped.agg(F.count("*").alias("weight"))


def _build_runs(
    observations: DataFrame, cutoff_time: int, num_partitions: int
) -> DataFrame:
    """Aggregate observations into runs, keeping stops and each track's last finalized run.

    A run is flagged ``is_final`` once a finalized report has ended it.
    """
    is_before_cutoff = F.col("time") < cutoff_time
    measures = {
        "pos": first_in_run("pos"),
        "start_time": min_measure(F.coalesce("start_time", "time")),
        "end_time": last_in_run("time"),
        "n_reports": total("weight"),
        "cleared_time": last_in_run("next_time"),
        "n_settled": total(F.when(is_before_cutoff, F.col("weight")).otherwise(0)),
        "settled_time": max_measure(F.when(is_before_cutoff, F.col("time"))),
    }
    lead_columns = {"next_time": following("time")}
    is_cleared = F.isnotnull("cleared_time")
    is_final = is_cleared & (F.col("cleared_time") < cutoff_time)
    run_filter = (F.col("n_reports") >= MIN_ALERT_REPORTS) | (
        (F.col("n_settled") > 0) & ~is_final
    )
    is_last_before_cutoff = is_before_cutoff & (
        F.isnull("next_time") | (F.col("next_time") >= cutoff_time)
    )
    return aggregate_runs(
        observations,
        TRACK_KEY,
        ("time", "pos"),
        same_position,
        measures,
        neighbours=lead_columns,
        having=run_filter,
        partitions=num_partitions,
        alone=(F.col("weight") >= MIN_ALERT_REPORTS) | is_last_before_cutoff,
    ).withColumns(
        {
            "status": F.when(is_cleared, "cleared").otherwise("open"),
            "is_final": is_final,
        }
    )
