"""Boundary and edge-case tests for the speed, average-speed and accident rules on handwritten tracks."""

import pytest

from milepost.plans.radar import speed_fines
from milepost.plans.stops import accidents, accidents_by_arrival, stop_episodes
from milepost.plans.zones import avg_speed_fines
from milepost.rules import Zone
from tests.support import make_reports_df, rows, parse_track

EASTBOUND_PASS_SPEC = "0:52 30:53 60:54 90:55 120:56"

RADAR_CASES = {
    "the limit itself is legal": (
        parse_track("0{spd=90} 30{spd=91}"),
        [(30, 1, 0, 26, 0, 91)],
    ),
    "column order": (
        parse_track("60:40", vid=7, xway=2, lane=3, dir=1, spd=95),
        [(60, 7, 2, 40, 1, 95)],
    ),
    "repeats are fined again": (
        parse_track("0 0", spd=100),
        [(0, 1, 0, 26, 0, 100)] * 2,
    ),
    "ramps and impossible speeds count": (
        parse_track("0", lane=4, spd=150),
        [(0, 1, 0, 26, 0, 150)],
    ),
}

ZONE_CASES = {
    "eastbound": (parse_track(EASTBOUND_PASS_SPEC), [(0, 120, 70.0)]),
    "westbound": (
        parse_track("0:56 30:55 60:54 90:53 120:52", dir=1),
        [(0, 120, 70.0)],
    ),
    "the limit itself is fined": (
        parse_track(EASTBOUND_PASS_SPEC, spd=60),
        [(0, 120, 60.0)],
    ),
    "the mean is not rounded up": (
        parse_track(EASTBOUND_PASS_SPEC + "{spd=59}", spd=60),
        [],
    ),
    "leaves early": (parse_track("0:52 30:52 60:53 90:53 120:54"), []),
    "skips a segment": (parse_track("0:52 30:53 60:53 90:55 120:56"), []),
    "every report weighs the same": (
        parse_track("0:52 30:52 60:53 90:54 120:55 150:56 180:56{spd=29}"),
        [(0, 180, 449 / 7)],
    ),
    "westbound with repeated ends": (
        parse_track("0:56 30:56 60:55 90:54 120:53 150:52 180:52", dir=1),
        [(0, 180, 70.0)],
    ),
    "a gap of 31 s holds": (
        parse_track("0:52 30:53 61:54 91:55 121:56"),
        [(0, 121, 70.0)],
    ),
    "a gap of 32 s breaks": (parse_track("0:52 30:53 62:54 92:55 122:56"), []),
    "reports outside are not averaged": (
        parse_track("0:51{spd=10} 30:52 60:53 90:54 120:55 150:56 180:57{spd=10}"),
        [(30, 150, 70.0)],
    ),
    "going the wrong way gives the inner times": (
        parse_track("0:56 30:56 60:55 90:54 120:53 150:52 180:52"),
        [(30, 150, 70.0)],
    ),
    "two passes": (
        parse_track(EASTBOUND_PASS_SPEC + " 600:52 630:53 660:54 690:55 720:56"),
        [(0, 120, 70.0), (600, 720, 70.0)],
    ),
    "a report before time1 is averaged": (
        parse_track("0:53{spd=100} 30:52 60:53 90:54 120:55 150:56", spd=55),
        [(30, 150, 62.5)],
    ),
    "a report outside bridges no gap": (
        parse_track("0:52 30:53 60:51 90:54 120:55 150:56"),
        [],
    ),
    "changes highway": (
        parse_track("0:52 30:53 60:54 90:55{xway=1} 120:56{xway=1}"),
        [],
    ),
    "changes direction": (
        parse_track("0:52 30:53 60:54 90:55{dir=1} 120:56{dir=1}"),
        [],
    ),
    "milliseconds outgrow 32 bits": (
        parse_track("2147430:52 2147460:53 2147490:54 2147520:55 2147550:56"),
        [(2147430, 2147550, 70.0)],
    ),
    "an unknown direction gives the earliest times": (
        parse_track("0:52 30:52 60:53 90:54 120:55 150:56 180:56", dir=2),
        [(0, 150, 70.0)],
    ),
}

# Each case is (reports in arrival order, event-time alerts, arrival-order alerts or None if the same).
ACCIDENT_CASES = {
    "three reports": (parse_track("0 30 60"), [], None),
    "four reports": (parse_track("0 30 60 90"), [(0, 90, 26)], None),
    "eight reports": (
        parse_track("870 900 930 960 990 1020 1050 1080"),
        [(time, time + 90, 26) for time in range(870, 991, 30)],
        None,
    ),
    "moves and comes back": (parse_track("0 30 60{pos=139159} 90 120"), [], None),
    "lane does not matter": (
        parse_track("0 30{lane=2} 60{lane=4} 90"),
        [(0, 90, 26)],
        None,
    ),
    "elapsed time does not matter": (
        parse_track("0 30 5000 9000"),
        [(0, 9000, 26)],
        None,
    ),
    "direction does": (parse_track("0 30 60{dir=1} 90{dir=1}"), [], None),
    "another track does not interrupt": (
        parse_track("0 30 60{xway=1} 90 120"),
        [(0, 120, 26)],
        None,
    ),
    "four copies": (parse_track("0 0 0 0"), [(0, 0, 26)], None),
    "a copy counts": (parse_track("0 0 30 60"), [(0, 60, 26)], None),
    "the first report gives the segment": (
        parse_track("0:25 30 60 90"),
        [(0, 90, 25)],
        None,
    ),
    "two stops": (
        parse_track("0 30 60 90") + parse_track("120 150 180 210", pos=9),
        [(0, 90, 26), (120, 210, 26)],
        None,
    ),
    "swapped": (parse_track("30 0 60 90"), [(0, 90, 26)], [(30, 90, 26)]),
    "the first report comes again": (parse_track("0 30 60 0"), [(0, 60, 26)], None),
    "an old report lands in the stop": (
        parse_track("30 60 0{pos=9} 90 120"),
        [(30, 120, 26)],
        [],
    ),
}


@pytest.mark.parametrize("case", RADAR_CASES)
def test_radar(spark, case):
    reports, expected = RADAR_CASES[case]
    assert rows(speed_fines(make_reports_df(spark, reports))) == expected


@pytest.mark.parametrize("case", ZONE_CASES)
def test_average_speed(spark, case):
    reports, expected = ZONE_CASES[case]
    fines = avg_speed_fines(make_reports_df(spark, reports))
    assert rows(fines, "time1", "time2", "avg_spd") == expected


@pytest.mark.parametrize("case", ACCIDENT_CASES)
def test_accidents(spark, case):
    reports, event_time_alerts, arrival_order_alerts = ACCIDENT_CASES[case]
    reports_df = make_reports_df(spark, reports)
    columns = ("time1", "time2", "seg")
    assert rows(accidents(reports_df), *columns) == event_time_alerts
    expected = (
        event_time_alerts if arrival_order_alerts is None else arrival_order_alerts
    )
    assert rows(accidents_by_arrival(reports_df), *columns) == expected


def test_zone_can_disable_fines_at_exact_limit(spark):
    reports = make_reports_df(
        spark,
        parse_track(EASTBOUND_PASS_SPEC, spd=60)
        + parse_track(EASTBOUND_PASS_SPEC, spd=61, vid=2),
    )
    assert rows(avg_speed_fines(reports, Zone(fine_at_limit=False)), "vid") == [(2,)]


@pytest.mark.parametrize("length", [1, 2, 64, 65, 100])
def test_zone_of_any_length_requires_every_segment(spark, length):
    complete_pass = parse_track(" ".join(f"{seg}:{seg}" for seg in range(length)))
    incomplete_pass = [
        report._replace(vid=2) for report in complete_pass if report.seg != length // 2
    ]
    fines = avg_speed_fines(
        make_reports_df(spark, complete_pass + incomplete_pass), Zone(0, length - 1)
    )
    assert rows(fines, "vid", "time1", "time2") == [(1, 0, length - 1)]


@pytest.mark.parametrize("min_reports", [2, 4, 6])
def test_alert_count_depends_on_stop_length(spark, min_reports):
    stops = [
        r for n in range(1, 9) for r in parse_track(" ".join(map(str, range(n))), vid=n)
    ]
    reports = make_reports_df(spark, stops)
    expected = [(n, n - min_reports + 1) for n in range(min_reports, 9)]
    assert rows(accidents(reports, min_reports).groupBy("vid").count()) == expected
    assert rows(stop_episodes(reports, min_reports), "vid", "n_alerts") == expected


def test_rejects_invalid_rule_parameters(spark):
    with pytest.raises(ValueError, match="east of"):
        Zone(56, 52)
    with pytest.raises(ValueError, match="at least two"):
        accidents(make_reports_df(spark, parse_track("0")), min_reports=1)
