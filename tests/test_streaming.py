"""Tests for streaming job output timing, state eviction and failure recovery."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from milepost.queries.catalog import sql_definitions
from milepost.queries.live import stream_watermark
from milepost.sources.tables import load_reports, load_table
from milepost.streaming import accidents, monitoring
from milepost.streaming.job import catch_up, finish
from milepost.streaming.replay import record_reports
from tests.awkward_data import write_tables
from tests.support import LiveJobHarness, Report, assert_matches_sql, rows, parse_track

PASS_REPORTS = parse_track("0:52 30:53 60:54 90:55 120:56")
EXPECTED_FINE = (0, 120, 1, 0, 0, 70.0)


@pytest.fixture
def live(spark, tmp_path):
    return lambda kind, wait_seconds=0: LiveJobHarness(
        spark, tmp_path, kind, wait_seconds
    )


def make_heartbeat(time: int, **fields: int) -> list[Report]:
    """Build a report from an unrelated vehicle to advance event time."""
    return [Report(time, **{"vid": 99, "seg": 52, "pos": time, **fields})]


@pytest.mark.parametrize("kind", [monitoring.SilentTracks])
def test_sessions_are_merged_before_the_shuffle(live, kind, capsys):
    harness = live(kind)
    harness.send(PASS_REPORTS)
    harness.query.explain()
    assert "MergingSessions" in capsys.readouterr().out.rpartition("Exchange")[2]


def test_zero_delay_watermark_drops_no_rows_from_ordered_feed(
    spark, awkward_dir, tmp_path
):
    sorted_reports = rows(load_reports(spark, awkward_dir).drop("arrival_no"))
    data_dir = write_tables(
        tmp_path, position_reports=[(i, *r) for i, r in enumerate(sorted_reports)]
    )
    fines_df = stream_watermark(spark, data_dir)
    assert (
        assert_matches_sql(fines_df, sql_definitions()["avg_speed_fines"], data_dir) > 0
    )


def test_alert_is_emitted_on_fourth_arrival_regardless_of_lateness(live):
    harness = live(accidents.AccidentsOnArrival)
    assert harness.send(parse_track("30 60")) == []
    assert harness.send(make_heartbeat(90_000) + parse_track("90")) == []
    assert harness.send(parse_track("0"), "time1", "time2") == [(30, 0)]
    assert harness.send(parse_track("95000"), "time1", "time2") == [
        (30, 0),
        (60, 95000),
    ]


def test_batch_writes_state_only_for_updated_tracks(live, tmp_path):
    harness = live(accidents.AccidentsOnArrival)
    harness.send([Report(0, vid) for vid in range(100_000)] + parse_track("30 60"))
    existing_files = set(tmp_path.glob("out/**/*.parquet"))
    assert harness.send(parse_track("90"), "time1", "time2") == [(0, 90)]
    new_files = set(tmp_path.glob("out/**/*.parquet")) - existing_files
    assert sum(pq.read_metadata(file).num_rows for file in new_files) == 1


def test_idle_track_is_evicted_only_after_timeout(live):
    harness = live(accidents.ExpiringAccidents)
    tails = harness.job.tails()
    harness.send(parse_track("0 30 60") + make_heartbeat(179) + make_heartbeat(180))
    assert rows(tails.read().filter("vid = 1"), "last_time") == [(60,)]
    assert harness.send(
        parse_track("180") + make_heartbeat(299) + make_heartbeat(300), "time1", "time2"
    ) == [(0, 180)]
    assert rows(tails.read().filter("vid = 1"), "last_time") == [(180,)]
    harness.send(make_heartbeat(301))
    assert tails.read().filter("vid = 1").isEmpty()


def test_reports_are_buffered_across_batches_in_bounded_state(live):
    harness = live(accidents.Accidents, 70)
    for time in (30, 0, 90, 60, 120, 150, 180, 210):
        alerts = harness.send([Report(time)], "time1", "time2")
    assert alerts == [(0, 90), (30, 120)]
    assert harness.state_rows == 3
    finish(harness.job)
    assert rows(harness.job.result(), "time1") == [
        (time,) for time in range(0, 121, 30)
    ]


def test_alert_triggers_warnings_across_batches(live):
    harness = live(accidents.AccidentWarnings)
    harness.send(
        parse_track("0 30 60 90")
        + parse_track("100", pos=0)
        + make_heartbeat(101, xway=1)
    )
    harness.send(
        parse_track("120 140", vid=2, pos=139_000) + make_heartbeat(141, xway=1)
    )
    upstream_reports = [
        Report(time, vid, pos=139_000) for vid, time in ((2, 145), (3, 150), (4, 151))
    ]
    assert harness.send(
        upstream_reports + make_heartbeat(999, xway=1), "vid", "warn_time"
    ) == [(2, 120), (3, 150)]


def test_warnings_count_duplicates_and_skip_batch_of_incomplete_reports(live):
    harness = live(accidents.AccidentWarnings)
    upstream_report = Report(70, vid=3, pos=139_000)
    assert (
        harness.send(
            [upstream_report._replace(**{field: None}) for field in Report._fields]
        )
        == []
    )
    reports = (
        parse_track("0 30 60 60")
        + parse_track("61 61", vid=2, pos=139_000)
        + make_heartbeat(999, xway=1)
    )
    assert harness.send(reports, "vid", "warn_time") == [(2, 61)]


def test_reports_beyond_allowed_lateness_are_dropped(live):
    harness = live(accidents.Accidents, 100)
    harness.send(make_heartbeat(1000))
    assert harness.send(parse_track("0 30 60 90") + make_heartbeat(2000)) == []


def test_deduplication_emits_reports_immediately_and_only_once(live):
    harness = live(monitoring.DeduplicatedReports, None)
    assert harness.send(parse_track("0 0 9000"), "time") == [(0,), (9000,)]
    assert harness.send(parse_track("0 30"), "time") == [(0,), (30,), (9000,)]


def test_deduplication_compares_all_fields_and_drops_nulls(live):
    harness = live(monitoring.DeduplicatedReports, None)
    report = Report(0)
    distinct = [
        report._replace(**{f: v}) for f in Report._fields for v in (-(2**31), 2**31 - 1)
    ]
    assert (
        harness.send([report._replace(**{field: None}) for field in Report._fields])
        == []
    )
    assert harness.send(distinct * 2) == sorted(distinct)
    assert harness.send([report, *distinct]) == sorted([report, *distinct])


def test_board_opens_extends_retracts_and_clears_incident(live):
    harness = live(accidents.IncidentBoard, 100)
    columns = ("start_time", "n_reports", "cleared_time", "status")
    assert harness.send(parse_track("0 30 60 90"), *columns) == [(0, 4, None, "open")]
    assert harness.send(parse_track("120"), *columns) == [(0, 5, None, "open")]
    assert harness.send(parse_track("45", pos=9), *columns) == []
    assert harness.send(parse_track("150") + make_heartbeat(5000), *columns) == [
        (60, 4, None, "open")
    ]
    assert harness.send(parse_track("9000", pos=9), *columns) == [
        (60, 4, 9000, "cleared")
    ]


def test_board_counts_duplicates_across_batches(live):
    harness = live(accidents.IncidentBoard, 10)
    harness.send(parse_track("0", pos=9) + parse_track("0 30 60"))
    assert harness.send(parse_track("60"), "start_time", "n_reports") == [(0, 4)]
    assert harness.send(parse_track("90"), "start_time", "n_reports") == [(0, 5)]


def test_board_counts_finalized_duplicates_once_and_drops_null_and_late_reports(live):
    harness = live(accidents.IncidentBoard, 100)
    columns = ("start_time", "end_time", "n_reports", "cleared_time")
    incomplete = [Report(60)._replace(**{field: None}) for field in Report._fields]
    assert harness.send(parse_track("0 30 60") + incomplete) == []
    assert harness.send(parse_track("30 60 200"), *columns) == [(0, 200, 6, None)]
    for n_reports in (7, 8):
        assert harness.send(parse_track("200 45{pos=9}"), *columns) == [
            (0, 200, n_reports, None)
        ]
    assert harness.send(incomplete, *columns) == [(0, 200, 8, None)]
    assert harness.send(parse_track("230", pos=9), *columns) == [(0, 200, 8, 230)]


def test_board_retains_single_sightings_that_form_or_may_start_a_stop(live):
    harness = live(accidents.IncidentBoard, 100)
    harness.send(
        parse_track("0") + parse_track("0 0 0 0 30{pos=9}", vid=2) + make_heartbeat(500)
    )
    harness.send(parse_track("500", pos=9) + make_heartbeat(500))
    actual = harness.send(
        parse_track("410 440 470"), "vid", "start_time", "n_reports", "cleared_time"
    )
    assert actual == [(1, 0, 4, 500), (2, 0, 4, 30)]


def test_board_rejects_legacy_state_layout(live, tmp_path):
    harness = live(accidents.IncidentBoard)
    harness.send(parse_track("0"))
    next(tmp_path.glob("out/_checkpoints/*/sightings/*/_reports-*")).unlink()
    with pytest.raises(StreamingQueryException, match="older layout"):
        harness.send(parse_track("30"))


@pytest.mark.parametrize(
    ("kind", "name", "n_rows"),
    [
        (accidents.AccidentWarnings, "fresh_alerts", 1),
        (accidents.IncidentBoard, "sightings", 5),
    ],
)
def test_cross_batch_state_is_stored_as_plain_parquet(
    live, tmp_path, kind, name, n_rows
):
    live(kind).send(
        [Report(time, seg=52) for time in (0, 30, 60, 90)] + make_heartbeat(91)
    )
    (state_dir,) = tmp_path.glob(f"out/_checkpoints/*/{name}")
    state_table = pq.read_table(state_dir)
    assert (
        "batch" in state_table.column_names
        and "_version" not in state_table.column_names
    )
    assert state_table.num_rows == n_rows


def test_silent_track_is_detected_when_watermark_advances(live):
    harness = live(monitoring.SilentTracks)
    assert (
        harness.send(
            parse_track("0") + parse_track("0", vid=2, lane=4) + make_heartbeat(120)
        )
        == []
    )
    assert harness.send(make_heartbeat(121), "vid", "last_time") == [(1, 0)]
    finish(harness.job)
    assert rows(harness.job.result(), "vid") == [(1,)]


@pytest.mark.parametrize(
    ("kind", "query"),
    [
        (accidents.AccidentsOnArrival, "stream_accidents"),
        (accidents.ExpiringAccidents, "stream_accidents_idle_expiry"),
        (accidents.IncidentBoard, "stream_stop_episodes"),
        (accidents.AccidentWarnings, "stream_accident_warnings"),
        (monitoring.DeduplicatedReports, "stream_deduplicate_reports"),
        (monitoring.LatestPositions, "stream_latest_positions"),
        (monitoring.OutOfOrderReports, "stream_out_of_order_reports"),
    ],
)
def test_replaying_uncommitted_batch_is_idempotent(
    spark, awkward_dir, tmp_path, kind, query
):
    recording = record_reports(
        load_table(spark, awkward_dir, "position_reports"), deliveries=4
    )
    job = kind(recording.feed, str(tmp_path), recording.lossless_wait())
    for _ in recording.deliver():
        catch_up(job)
        # Delete the latest commit file to simulate a crash and force the batch to be replayed.
        latest_commit = max(
            tmp_path.glob("_checkpoints/*/query/commits/[0-9]*"),
            key=lambda p: int(p.name),
        )
        latest_commit.unlink()
        latest_commit.with_name(f".{latest_commit.name}.crc").unlink(missing_ok=True)
    finish(job)
    assert_matches_sql(job.result(), sql_definitions()[query], awkward_dir)
