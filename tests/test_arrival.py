"""Compare arrival-order average-speed fines (no wait for late data) with a sequential reference."""

import random
from statistics import fmean

import pytest
from milepost.plans.arrival import avg_speed_fines_by_arrival
from milepost.plans.stops import accidents_by_arrival
from milepost.queries import live
from milepost.queries import reports as report_queries
from milepost.sources.tables import load_reports, load_table
from milepost.sources.text import parse_lines
from tests.support import Report, make_reports_df, rows, parse_track


def reference_fines(reports: list[Report]) -> list[tuple]:
    max_event_time, sessions, latest_session = float("-inf"), [], {}
    for report in (report for report in reports if 52 <= report.seg <= 56):
        max_event_time = max(max_event_time, report.time)
        key = report.vid, report.xway, report.dir
        current = latest_session.get(key, [])
        is_open = any(max_event_time - r.time <= 31 for r in current)
        if is_open and any(abs(report.time - r.time) <= 31 for r in current):
            current.append(report)
        elif max_event_time - report.time < 31:
            latest_session[key] = [report]
            sessions.append((key, latest_session[key]))

    fines = []
    for (vid, xway, direction), session in sessions:
        avg_speed = fmean(r.spd for r in session)
        if len({r.seg for r in session}) == 5 and avg_speed >= 60:
            west, east = ([r.time for r in session if r.seg == seg] for seg in (52, 56))
            times_by_direction = {0: (min(west), max(east)), 1: (max(west), min(east))}
            times = times_by_direction.get(direction, (west[0], east[0]))
            fines.append((*sorted(times), vid, xway, direction, avg_speed))
    return sorted(fines)


def generate_out_of_order_feed(rng: random.Random) -> list[Report]:
    """Generate sessions with reports that are reversed, duplicated or about one session gap late."""
    arrivals = []
    for vid in range(60):
        time = rng.randrange(6000)
        for _ in range(4):
            backlog = rng.choice([0, 0, 3, 5])
            for step, seg in enumerate([52, 52, 53, 54, 55, 56, 56]):
                time += rng.choice([1, 29, 30, 31])
                report = Report(time, vid, rng.randrange(50, 99), dir=vid % 3, seg=seg)
                delay = rng.choice([0] * 12 + [29, 30, 31, 32, 33]) + 32 * max(
                    backlog - step, 0
                )
                for redelivery_delay in rng.choice([[0], [0], [0, 20], [0, 5, 60]]):
                    arrivals.append(
                        (time + delay + redelivery_delay + rng.random(), report)
                    )
            time += rng.choice([2, 40, 300])
    return [report for _, report in sorted(arrivals)]


@pytest.mark.parametrize(
    ("arrivals", "expected"),
    [
        ("0:52 30:53 60:54 90:55 120:56", [70.0]),
        ("0:52 30:53 61:52{vid=2} 60:54 90:55 120:56", [70.0]),
        ("0:52 30:53 62:52{vid=2} 60:54 90:55 120:56", []),
        ("0:52 30:53 999:10{vid=2} 60:54 90:55 120:56", [70.0]),
        ("30:53 60:54 90:55 120:56 0:52", [70.0]),
        ("30:53 60:54 90:55 120:56 152:52{vid=2} 0:52", []),
        ("100:52 130:53 160:54 0:52{spd=0} 190:55 220:56", [70.0]),
        ("120:56 90:55 60:54 30:53 0:52", [70.0]),
        ("120:56 60:54 90:55 30:53 0:52", []),
    ],
)
def test_late_report_handling(spark, arrivals, expected):
    fines_df = avg_speed_fines_by_arrival(make_reports_df(spark, parse_track(arrivals)))
    assert [fine.avg_spd for fine in fines_df.collect()] == expected


@pytest.mark.parametrize(
    ("arrivals", "expected"),
    [
        (
            "0:52 30:53 60:54 90:55 120:56 1000:52{vid=2} 969:52 999:52 1029:53 1059:54 1089:55"
            " 1119:56",
            [(0, 120), (999, 1119)],
        ),
        ("1000:52{vid=2} 960:52 990:53 960:52 1020:54 1050:55 1080:56", [(960, 1080)]),
    ],
    ids=[
        "a dropped report reopens nothing",
        "a dropped report counts when it comes again",
    ],
)
def test_dropped_reports_do_not_affect_session_state(spark, arrivals, expected):
    fines_df = avg_speed_fines_by_arrival(make_reports_df(spark, parse_track(arrivals)))
    assert rows(fines_df, "time1", "time2") == expected


def test_raw_text_stream_is_processed_in_line_order(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    lines_df = load_table(spark, data_dir, "report_lines").select("line_id", "line")
    parsed_df = parse_lines(lines_df.toDF("arrival_no", "line"), skip_malformed=True)
    feed = [Report(*row[1:]) for row in rows(parsed_df)]
    result_df = live.stream_feed_reports(spark, data_dir)

    def collect_output(report_name: str, columns: str) -> list[tuple]:
        return rows(result_df.filter(f"report = '{report_name}'"), *columns.split())

    assert collect_output("speedfines", "time1 vid spd") == sorted(
        r[:3] for r in feed if r.spd > 90
    )
    assert collect_output(
        "avgspeedfines", "time1 time2 vid xway dir avg_spd"
    ) == reference_fines(feed)
    alerts_df = accidents_by_arrival(parsed_df)
    assert (
        collect_output("accidents", " ".join(alerts_df.columns))
        == rows(alerts_df)
        != []
    )


@pytest.mark.parametrize(
    "query",
    [
        report_queries.avg_speed_fines_arrival_order,
        live.stream_avg_speed_fines_drop_late,
    ],
)
@pytest.mark.parametrize("data", ["awkward", "sample"])
@pytest.mark.usefixtures("as_if_large")
def test_batch_and_stream_match_sequential_reference(
    spark, awkward_dir, sample_data, query, data
):
    data_dir = awkward_dir if data == "awkward" else str(sample_data / "sf0.01")
    expected = reference_fines(
        [Report(*row[1:]) for row in rows(load_reports(spark, data_dir))]
    )
    assert expected
    assert rows(query(spark, data_dir)) == expected
