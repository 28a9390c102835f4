"""One hand-computed test case per query, covering both sides of its boundary conditions.

Reports use the ``Report`` defaults unless overridden, so four consecutive reports form a stop.
"""

from typing import NamedTuple

import pytest

from milepost.queries.catalog import all_queries
from tests.awkward_data import write_tables
from tests.support import Report, rows, parse_track

QUERIES = all_queries()
PASS_SPEC = "0:52 30:53 60:54 90:55 120:56"


class Case(NamedTuple):
    reports: list[Report]
    columns: str
    expected: list[tuple]
    where: str = "true"
    tables: dict[str, list[tuple]] | None = None


def stop(start_time: int, **fields: int) -> list[Report]:
    """Build four reports at the same position, spanning 90 seconds."""
    return [Report(start_time + 30 * step, **fields) for step in range(4)]


def make_congested_cell(
    start_time: int, seg: int = 26, spd: int = 39, n_reports: int = 3
) -> list[Report]:
    return [Report(start_time, vid, spd, seg=seg) for vid in range(n_reports)]


FEED_QUALITY_CASES = {
    "out_of_range_reports": Case(
        parse_track(
            "0{spd=100,lane=4} 1{spd=101} 2:99{pos=527999} 3:99{pos=528000} 4:25"
        ),
        "arrival_no field_name field_value problem",
        [
            (1, "spd", 101, "range"),
            (3, "pos", 528000, "range"),
            (4, "seg", 25, "mismatch"),
        ],
    ),
    "deduplicate_reports": Case(
        [*parse_track("0 0{lane=2} 0"), Report(0, spd=None), Report(0, spd=None)],
        "arrival_no n_copies",
        [(0, 2), (1, 1), (3, 2)],
    ),
    "repeat_impact": Case(
        parse_track("0 30 60{spd=91} 60{spd=91}"),
        "report n_raw n_distinct",
        [("accidents", 1, 0), ("speedfines", 2, 1)],
    ),
    "shared_vehicle_ids": Case(
        parse_track("60 60{pos=5} 90 119") + parse_track("59 60 60 90 119 120", vid=2),
        "vid first_minute peak_reports",
        [(1, 1, 4)],
    ),
    "reporting_gaps": Case(
        parse_track("0 31 63 108{lane=4} 900"),
        "gap_start gap_end n_missed",
        [(31, 63, 0), (63, 108, 1)],
    ),
    "position_jumps": Case(
        parse_track("0{pos=0} 30{pos=5280} 60{pos=10561} 60{pos=10562}"),
        "prev_pos pos",
        [(5280, 10561), (10561, 10562)],
    ),
    "arrival_lateness_profile": Case(
        parse_track("1000{xway=1} 1000 970 969 100"),
        "wait_seconds n_late",
        [(0, 3), (1, 3), (30, 2), (60, 1), (300, 1), (900, 0)],
        where="xway = 0",
    ),
    "strict_file_load": Case(
        [],
        "file_name first_bad_line_id n_loaded",
        [("a", None, 1), ("b", 3, 0)],
        # The last line is intentionally malformed: its time overflows a signed 32-bit integer.
        tables={
            "report_lines": [
                (1, "a", "2147483647,1,1,1,1,1,1,+1,,"),
                (2, "b", "1,1,1,1,1,1,1,1"),
                (3, "b", "2147483648,1,1,1,1,1,1,1"),
            ]
        },
    ),
}

ENFORCEMENT_CASES = {
    "speeding_episodes": Case(
        parse_track("0{spd=91} 10{spd=5} 31{spd=94} 50{spd=90} 63{spd=99}"),
        "start_time end_time n_fines mean_spd",
        [(0, 31, 2, 92.5), (63, 63, 1, 99.0)],
    ),
    "posted_limit_fines": Case(
        parse_track("99 100 101{spd=60} 200 201{spd=91}"),
        "time limit_mph change_id",
        [(100, 60, 2), (201, 90, 3)],
        tables={
            "limit_changes": [
                (1, 100, 0, 0, 26, 80),
                (2, 100, 0, 0, 26, 60),
                (3, 200, 0, 0, 26, None),
            ]
        },
    ),
    "top_speeders_per_highway": Case(
        [Report(0, vid, 91 + (vid == 11)) for vid in (*range(13), 12)],
        "place vid",
        list(enumerate([12, 11, *range(8)], 1)),
    ),
    "fleet_speeding_rates": Case(
        parse_track("0{spd=91} 30{spd=90} 0{vid=2} 0{vid=3,spd=91}"),
        "owner_kind fleet_id fine_share",
        [("fleet", 7, 0.5), ("private", None, 0.0), ("unregistered", None, 1.0)],
        tables={"vehicles": [(1, 7, "car"), (2, None, "car"), (9, 8, "van")]},
    ),
    "racing_groups": Case(
        [
            Report(60 * minute, vid, 91)
            for vid, first, last in [(1, 0, 4), (2, 0, 9), (3, 5, 9), (4, 6, 10)]
            for minute in range(first, last + 1)
        ],
        "vid n_partners group_vid group_size",
        [(1, 1, 1, 3), (2, 2, 1, 3), (3, 1, 1, 3)],
    ),
    "zone_passes": Case(
        parse_track(f"{PASS_SPEC} 151:56 183:56", spd=60)
        + parse_track(f"{PASS_SPEC} 20:52", dir=1, spd=59),
        "dir start_time t52 t56 verdict",
        [
            (0, 0, 0, 151, "fined"),
            (0, 183, None, 183, "incomplete"),
            (1, 0, 20, 120, "legal"),
        ],
    ),
    "multi_zone_avg_speed_fines": Case(
        parse_track("0:1 30:1 60:2{spd=40}"),
        "zone_id time1 time2 avg_spd",
        [(1, 0, 30, 70.0), (2, 0, 60, 60.0)],
        tables={
            "control_zones": [(1, 1, 1, 70), (2, 1, 2, 60), (3, 1, 2, 61), (4, 2, 1, 0)]
        },
    ),
    "avg_speed_fine_evidence": Case(
        parse_track(f"151:55 {PASS_SPEC} 60:54 183:55"),
        "time2 report_no arrival_no",
        [(120, n, arrival) for n, arrival in enumerate([1, 2, 3, 6, 4, 5, 0], 1)],
    ),
    "zone_distance_speed_check": Case(
        parse_track(PASS_SPEC + "{pos=10560}", pos=0)
        + parse_track(PASS_SPEC + "{pos=10559}", pos=0, vid=2),
        "vid distance disagree",
        [(1, 10560, False), (2, 10559, True)],
    ),
    "zone_gap_escapes": Case(
        parse_track("0:52 120:56", spd=60)
        + parse_track("0:52 121:56", vid=2)
        + parse_track(PASS_SPEC, vid=3),
        "vid n_passes n_segs avg_spd",
        [(1, 2, 2, 60.0)],
    ),
    "double_fined_passes": Case(
        parse_track(PASS_SPEC + " 120:9{spd=91} 121:9{spd=99} 60:9{spd=90}")
        + parse_track(PASS_SPEC, vid=2),
        "vid n_speed_fines max_spd",
        [(1, 1, 91)],
    ),
    "zone_braking_effect": Case(
        parse_track(
            PASS_SPEC
            + " 0:51{spd=1} 120:57{spd=1} 121:57{spd=80} 420:58{spd=90} 421:58{spd=1}"
        ),
        "before_spd zone_spd after_spd",
        [(None, 70.0, 85.0)],
    ),
    "zone_placement_ranking": Case(
        parse_track(PASS_SPEC + " 151:57 182:58{spd=59} 214:59", spd=60),
        "first_seg n_fines place",
        [(52, 1, 1), (53, 1, 1), (54, 0, 3)],
        where="n_complete > 0",
    ),
    "speed_limit_sweep": Case(
        parse_track(PASS_SPEC, spd=75),
        "control limit_mph n_fines n_vehicles",
        [("radar", 70, 5, 1), ("zone", 70, 1, 1), ("zone", 75, 1, 1)],
        where="limit_mph >= 70 AND n_fines > 0",
    ),
    "vehicle_offence_summary": Case(
        parse_track(PASS_SPEC + " 0{xway=1,spd=91} 0{vid=2,spd=90}"),
        "vid n_reports n_speed_fines n_avg_speed_fines n_alerts",
        [(1, 6, 1, 1, 2), (2, 1, 0, 0, 0)],
    ),
    "offence_rollup": Case(
        parse_track("3510 3540 3599{spd=91} 3600"),
        "depth hour_no n_speed_fines n_alerts",
        [(0, None, 1, 1), (1, None, 1, 1), (2, None, 1, 1), (3, 0, 1, 0), (3, 1, 0, 1)],
    ),
}

SAFETY_CASES = {
    "report_frames": Case(
        parse_track("0{pos=139150} 30 60 90 9000"),
        "time n_frame first_time pos_spread stationary",
        [(60, 3, 0, 8, False), (90, 4, 0, 8, False), (9000, 4, 30, 0, True)],
        where="time >= 60",
    ),
    "stop_episodes": Case(
        parse_track("0:3 0 60{spd=80} 90 9000")
        + parse_track("0 30 60 70{pos=1} 90", vid=2),
        "vid seg end_time n_reports n_alerts max_spd",
        [(1, 3, 9000, 5, 2, 80)],
    ),
    "multi_vehicle_accidents": Case(
        stop(0, vid=3) + stop(90, vid=2, lane=3) + stop(180) + stop(271, vid=4),
        "start_time end_time vids",
        [(0, 270, [1, 2, 3])],
    ),
    "upstream_accident_warnings": Case(
        stop(0, pos=26401)
        + parse_track("90 91 92{pos=0} 93{pos=26402} 150{pos=26401} 151", vid=2, pos=1),
        "time distance",
        [(91, 26400), (150, 0)],
    ),
    "accident_hotspots": Case(
        stop(0)
        + stop(0, vid=2)
        + stop(0, dir=1)
        + stop(0, vid=3, seg=5)
        + parse_track("0:5{vid=4}"),
        "dir seg stopped_seconds stops_per_vehicle place",
        [(0, 5, 90, 0.5, 2), (0, 26, 180, 1.0, 1), (1, 26, 90, 1.0, 2)],
    ),
    "accident_traffic_impact": Case(
        stop(1000)
        + [Report(time, time, time % 100) for time in (399, 400, 999, 1090, 1691)],
        "n_before n_during n_after before_spd during_spd after_spd",
        [(2, 1, 0, 49.5, 90.0, None)],
    ),
    "alert_threshold_sweep": Case(
        parse_track("0 30 60") + parse_track("0 30", vid=2),
        "min_reports n_stops n_alerts n_confirmed n_dismissed",
        [(2, 2, 3, 1, 1), (3, 1, 1, 1, 0), (4, 0, 0, 0, 0)],
        where="min_reports <= 4",
        tables={
            "stop_reviews": [
                (1, 1, 0, "queue", None),
                (2, 1, 60, " Crash ", None),
                (3, 1, 61, "parked", None),
                (4, 2, 30, "parked", None),
                (5, 2, 30, None, None),
            ]
        },
    ),
    "speeding_before_accident": Case(
        parse_track(PASS_SPEC + " 119{spd=91,pos=1} 120{spd=91} 719{spd=91,pos=2}")
        + stop(720, spd=91),
        "n_speed_fines last_fine_time n_avg_speed_fines",
        [(2, 719, 1)],
        where="start_time = 720",
    ),
    "accident_chains": Case(
        [
            *stop(0, pos=31681),
            *stop(90, vid=2, pos=21121),
            *stop(180, vid=3, pos=10561),
            *stop(200, vid=4, pos=0),
            *stop(271, vid=5, pos=10561),
        ],
        "vid root_vid depth",
        [(1, 1, 0), (2, 1, 1), (3, 1, 2), (4, 4, 0), (5, 5, 0)],
    ),
    "harsh_braking_events": Case(
        parse_track(
            "0{spd=100} 31{spd=60} 60{spd=21} 90{spd=99} 122{spd=50} 122{spd=0}"
        ),
        "time prev_spd spd",
        [(31, 100, 60)],
    ),
    "wrong_way_runs": Case(
        [Report(time, dir=1, pos=time) for time in (0, 31, 31, 60, 90, 122, 150, 180)],
        "start_time end_time n_steps",
        [(0, 90, 3)],
    ),
}

TRAFFIC_CASES = {
    "track_summary": Case(
        parse_track("9000:3{spd=255} 0:7{spd=0} 0:7{spd=0}"),
        "first_time last_time min_seg n_segs mean_spd",
        [(0, 9000, 3, 2, 85.0)],
    ),
    "vehicle_trips": Case(
        parse_track("0:1{pos=7920,lane=4} 120:0{pos=0,spd=91} 241"),
        "start_time entry_seg exit_seg miles n_speed_fines exited",
        [(0, 1, 0, 1.5, 1, True), (241, 26, 26, 0.0, 0, False)],
    ),
    "origin_destination_matrix": Case(
        parse_track(
            "0:1{lane=0} 120:2{lane=4} 500:1 510{lane=0} 530:2{lane=4} 900{lane=0} 1021{lane=4}"
        ),
        "entry_seg exit_seg n_trips n_vehicles mean_seconds",
        [(1, 2, 2, 1, 75.0)],
    ),
    "fill_missed_reports": Case(
        parse_track("0{pos=0} 44{pos=0} 104{pos=100} 255{pos=0} 300{pos=0}"),
        "time est_pos",
        [(74, 50.0), (285, 0.0)],
    ),
    "segment_traffic_stats": Case(
        parse_track("59{spd=10} 60{spd=91} 60{spd=90} 300{spd=59}"),
        "minute_no n_vehicles n_speeding trailing_spd",
        [(0, 1, 0, 10.0), (1, 1, 1, 191 / 3), (5, 1, 0, 80.0)],
    ),
    "segment_speed_percentiles": Case(
        [Report(0, spd=spd) for spd in range(10, 101, 10)]
        + parse_track("0{lane=0,spd=1}"),
        "p50 p85 p95 speeding_share",
        [(50, 90, 100, 0.1)],
    ),
    "lane_usage": Case(
        parse_track("0{lane=0} 30 61{lane=2} 93{lane=3} 93 120{lane=5}"),
        "n_entry n_lane1 n_lane2 n_lane3 n_exit n_other n_changes",
        [(1, 2, 1, 1, 0, 1, 1)],
    ),
    "congestion_episodes": Case(
        make_congested_cell(299)
        + make_congested_cell(300)
        + make_congested_cell(600, spd=40)
        + make_congested_cell(900, n_reports=2),
        "start_time end_time n_reports n_vehicles",
        [(0, 600, 6, 3)],
    ),
    "jam_clusters": Case(
        make_congested_cell(0, 5)
        + make_congested_cell(300, 4)
        + make_congested_cell(300, 7)
        + make_congested_cell(900, 4),
        "start_time start_seg end_time min_seg n_cells",
        [(0, 5, 600, 4, 2), (300, 7, 600, 7, 1), (900, 4, 1200, 4, 1)],
    ),
    # Segment 0 takes 720 s at the minimum speed, segment 1 takes 515 s, and the other 98 take 60 s each.
    "corridor_travel_times": Case(
        parse_track("0:0{spd=0} 0:1{spd=99} 600:1{spd=7}"),
        "travel_seconds n_measured",
        [(7115, 2)],
        where="depart_time = 0",
    ),
}

LIVE_CASES = {
    "stream_latest_positions": Case(
        parse_track("30{pos=1} 30{pos=0} 29{pos=2}"), "time pos n_reports", [(30, 0, 3)]
    ),
    "stream_segment_speeds": Case(
        parse_track("0{spd=91} 299{spd=90} 300"),
        "window_start n_reports n_speeding",
        [(-240, 1, 1), (0, 2, 1), (60, 2, 0), (300, 1, 0)],
        where="window_start IN (-300, -240, 0, 60, 300, 360)",
    ),
    "stream_out_of_order_reports": Case(
        parse_track("999:51 100:52 100:56 70:52 69:52"),
        "time newest_time expired",
        [(69, 100, True), (70, 100, False)],
    ),
}

CASES = (
    FEED_QUALITY_CASES | ENFORCEMENT_CASES | SAFETY_CASES | TRAFFIC_CASES | LIVE_CASES
)


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(spark, tmp_path, name):
    case = CASES[name]
    report_rows = [
        (arrival_no, *report) for arrival_no, report in enumerate(case.reports)
    ]
    data_dir = write_tables(
        tmp_path, position_reports=report_rows, **(case.tables or {})
    )
    result_df = QUERIES[name](spark, data_dir).filter(case.where)
    assert rows(result_df, *case.columns.split()) == case.expected
