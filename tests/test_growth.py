"""Scalability tests: larger inputs must add tasks without growing task size, state or scratch files."""

import pyarrow.parquet as pq
import pytest

from milepost.models import smoothing
from milepost.operators import sizing
from milepost.plans import traffic, upstream, zone_studies, zones
from milepost.sources.keyed_table import KeyedTable
from milepost.sources.scratch import materialize
from milepost.streaming import accidents, monitoring
from tests.support import (
    LiveJobHarness,
    Report,
    make_reports_df,
    rows,
    count_rows_read,
    make_df,
    parse_track,
)

ROWS_PER_TASK = 100


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", ROWS_PER_TASK)


@pytest.fixture
def job_group(spark, request):
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", request.node.name)
    yield request.node.name
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def max_stage_tasks(spark, job_group: str) -> int:
    """Return the largest task count of any stage in the job group."""
    tracker = spark.sparkContext.statusTracker()
    jobs = filter(None, map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group)))
    stages = (tracker.getStageInfo(stage) for job in jobs for stage in job.stageIds)
    return max(stage.numTasks for stage in stages if stage)


def make_convoy(n_vehicles: int) -> list[Report]:
    """Generate one report per vehicle for each segment from 52 to 56."""
    return [
        Report(30 * step, vid, seg=52 + step, pos=5280 * (52 + step))
        for vid in range(100, 100 + n_vehicles)
        for step in range(5)
    ]


@pytest.mark.parametrize("n_vehicles", [60, 120])
def test_ranking_task_count_accounts_for_every_candidate_zone(
    spark, small_tasks, job_group, n_vehicles
):
    reports = make_convoy(n_vehicles)
    ranking_df = zone_studies.placement_ranking(make_reports_df(spark, reports))
    assert rows(ranking_df.filter("n_complete > 0")) == [
        (52, n_vehicles, n_vehicles, 1)
    ]
    assert max_stage_tasks(spark, job_group) >= 5 * len(reports) / ROWS_PER_TASK


def test_incident_board_keys_state_by_second_and_partitions_reports(
    spark, small_tasks, tmp_path
):
    harness = LiveJobHarness(spark, tmp_path, accidents.IncidentBoard)
    reports = make_convoy(400)
    assert harness.send(reports + parse_track("0 30 60 90"), "vid", "n_reports") == [
        (1, 4)
    ]
    assert harness.state_rows == 5
    assert (
        max_stage_tasks(spark, str(harness.query.runId)) >= len(reports) / ROWS_PER_TASK
    )
    # Reports and their event times come from one file source listing, so they share a micro-batch.
    sources = [
        source["description"] for source in harness.query.lastProgress["sources"]
    ]
    assert sum(str(harness.inbox) in source for source in sources) == 1


def test_incident_board_scans_batch_six_times_and_history_once(spark, tmp_path):
    harness = LiveJobHarness(spark, tmp_path, accidents.IncidentBoard, 0)
    harness.send([Report(time, vid=1, pos=time) for time in range(2000)])
    harness.send([Report(2000 + i // 100, vid=2, pos=i) for i in range(2000)])
    assert 2000 < count_rows_read(spark, str(harness.query.runId)) < 7.1 * 2000


def test_smoothing_materializes_only_hot_keys(spark, as_if_large, monkeypatch):
    materialized_vids = set()

    def materialize_spy(df):
        materialized_vids.update(rows(df := materialize(df), "vid"))
        return df

    monkeypatch.setattr(smoothing, "materialize", materialize_spy)
    reports = make_convoy(20) + [
        Report(30 * step, 0, 60, pos=2640 * step) for step in range(100)
    ]
    assert smoothing.smooth_tracks(make_reports_df(spark, reports)).count() == len(
        reports
    )
    assert materialized_vids == {(0,)}


def test_buffered_reports_are_not_kept_in_state_store(spark, tmp_path):
    harness = LiveJobHarness(spark, tmp_path, accidents.AccidentWarnings, 500)
    assert (
        harness.send(make_convoy(50) + parse_track("0 30 60 90", pos=5280 * 57)) == []
    )
    assert harness.state_rows == 5
    assert harness.send(parse_track("1000"), "vid", "warn_time") == [
        (v, 120) for v in range(100, 150)
    ]


def test_accident_warnings_scan_batch_six_times(spark, tmp_path):
    harness = LiveJobHarness(spark, tmp_path, accidents.AccidentWarnings, 0)
    harness.send(parse_track("0 30 60 90", pos=5000))
    upstream_reports = [Report(100 + i // 400, vid=2, pos=i) for i in range(4000)]
    assert harness.send(upstream_reports + parse_track("999"), "vid", "warn_time") == [
        (2, 100)
    ]
    assert 4000 < count_rows_read(spark, str(harness.query.runId)) < 6.1 * 4000


def test_finalized_reports_are_evicted_from_checkpoint(spark, tmp_path):
    harness = LiveJobHarness(spark, tmp_path, accidents.Accidents, 100)
    for times in ("0 30 60 90", "1000", "1001"):
        alerts = harness.send(parse_track(times), "time1", "time2")
    assert alerts == [(0, 90)]
    (buffer_dir,) = tmp_path.glob("out/_checkpoints/*/waiting")
    assert set(pq.read_table(buffer_dir)["time"].to_pylist()) == {1000, 1001}


def test_deduplication_avoids_aggregation_and_prefilters_duplicates(
    spark, tmp_path, capsys
):
    harness = LiveJobHarness(spark, tmp_path, monitoring.DeduplicatedReports, 0)
    assert harness.send(parse_track("0 30") * 2500, "time") == [(0,), (30,)]
    assert harness.state_rows == 1
    harness.query.explain()
    plan = capsys.readouterr().out
    assert "Exchange" in plan and "Aggregate" not in plan and "Sort" not in plan
    (state_operator,) = harness.query.recentProgress[0]["stateOperators"]
    assert state_operator["customMetrics"]["numDroppedDuplicateRows"] == 0


def test_filter_keeps_only_cells_matching_an_alert(spark):
    schema = "xway INT, dir INT, stretch BIGINT, period BIGINT"
    cells = [
        (0, 0, stretch, period) for stretch in (-1, 0) for period in range(-130, 130)
    ]
    alert_cells = [(0, 0, -1, period) for period in (-65, -64, -1, 0, 63, 64)]
    filtered_df = upstream._filter_to_matching_cells(
        *(make_df(spark, side, schema) for side in (cells, alert_cells)), 4
    )
    assert rows(filtered_df) == alert_cells


@pytest.mark.parametrize("n_zones", [6, 12])
def test_fines_task_count_scales_with_overlapping_zones(
    spark, small_tasks, job_group, n_zones
):
    schema = "zone_id BIGINT, first_seg INT, last_seg INT, limit_mph INT"
    zones_df = make_df(
        spark, [(zone_id, 52, 56, 60) for zone_id in range(n_zones)], schema
    )
    reports = make_convoy(60)
    assert (
        len(rows(zones.multi_zone_fines(make_reports_df(spark, reports), zones_df)))
        == 60 * n_zones
    )
    assert max_stage_tasks(spark, job_group) >= n_zones * len(reports) / ROWS_PER_TASK


@pytest.mark.parametrize("n_vehicles", [300, 600])
def test_segment_metrics_task_count_scales_with_input(
    spark, small_tasks, job_group, n_vehicles
):
    reports = make_convoy(n_vehicles)
    metrics_df = traffic.segment_minutes(make_reports_df(spark, reports))
    assert rows(metrics_df, "n_vehicles", "trailing_spd") == [(n_vehicles, 70.0)] * 5
    assert max_stage_tasks(spark, job_group) >= len(reports) / ROWS_PER_TASK


def test_expiring_accidents_resume_tracks_without_key_lookup(
    spark, tmp_path, monkeypatch
):
    monkeypatch.delattr(KeyedTable, "lookup")
    harness = LiveJobHarness(spark, tmp_path, accidents.ExpiringAccidents, 0)
    assert harness.send(make_convoy(50) + parse_track("30 60 90")) == []
    assert harness.state_rows == 1
    next_batch = parse_track("150") + parse_track("250 251", vid=2)
    assert harness.send(next_batch, "vid", "time1", "time2") == [(1, 30, 150)]
    assert rows(harness.job.tails().read(), "vid") == [(1,), (2,)]
