"""Compare queries that avoid all-pairs joins on dense groups with brute-force reference SQL."""

import random

import pytest

from milepost.operators import graphs
from milepost.plans import racing
from milepost.queries.catalog import all_queries, sql_definitions
from milepost.sources.scratch import materialize
from tests.awkward_data import write_tables
from tests.support import Report, assert_matches_sql, make_reports_df

QUERIES, SQL = all_queries(), sql_definitions()

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def check(spark, tmp_path):
    def assert_query_matches(name: str, reports: list[Report]) -> int:
        numbered_reports = [(i, *report) for i, report in enumerate(sorted(reports))]
        data_dir = write_tables(tmp_path, position_reports=numbered_reports)
        return assert_matches_sql(QUERIES[name](spark, data_dir), SQL[name], data_dir)

    return assert_query_matches


@pytest.mark.parametrize("seed", range(2))
def test_racing_groups(check, seed):
    rng, reports = random.Random(seed), []
    for vid in range(0, 180, 3):
        n_cells = rng.randrange(12)
        cells = [
            (rng.randrange(12), rng.choice([0, 0, 0, 1, 2])) for _ in range(n_cells)
        ]
        for vid_offset in range(rng.choice([1, 1, 1, 3])):
            reports += [
                Report(60 * minute, vid + vid_offset, 95, seg=seg)
                for minute, seg in cells
            ]
    assert check("racing_groups", reports) > 20


def test_racing_groups_do_not_materialize_pairs(spark, monkeypatch):
    def count_materialized_rows(n_vehicles: int) -> int:
        rng, row_counts = random.Random(0), []
        minutes = (
            (vid, m) for vid in range(n_vehicles) for m in rng.sample(range(16), 8)
        )
        reports_df = make_reports_df(
            spark, [Report(60 * minute, vid, 95) for vid, minute in minutes]
        )

        def materialize_spy(df):
            row_counts.append((df := materialize(df)).count())
            return df

        for module in (racing, graphs):
            monkeypatch.setattr(module, "materialize", materialize_spy)
        assert (
            racing.racing_groups(reports_df).filter("n_partners > 100").count()
            == n_vehicles
        )
        return sum(row_counts)

    monkeypatch.undo()
    assert count_materialized_rows(2000) < 2.3 * count_materialized_rows(1000)


@pytest.mark.parametrize(
    "name",
    [
        "accident_chains",
        "accident_traffic_impact",
        "upstream_accident_warnings",
        "stream_accident_warnings",
    ],
)
def test_accident_queries_with_clustered_stops(check, name):
    rng, reports = random.Random(0), []
    for vid in range(25):
        time = rng.randrange(-1200, 0)
        for _ in range(8):
            pos = 5280 * rng.randrange(-6, 7) + rng.choice([0, 0, 1, -1])
            for step in (
                0,
                0,
                rng.choice([0, 1, 7]),
                rng.choice([1, 8, 60, 63, 500, 1100]),
            ):
                time += step
                reports.append(
                    Report(time, vid, rng.randrange(9), dir=vid % 2, pos=pos)
                )
    assert check(name, reports) > 10


def test_multi_vehicle_accidents_with_few_distinct_positions(check):
    rng, reports = random.Random(0), []
    for vid in range(120):
        start, pos = 30 * rng.randrange(100), rng.randrange(3)
        reports += [
            Report(start + rng.choice([0, 30, 90]), vid, pos=pos) for _ in range(4)
        ]
    assert check("multi_vehicle_accidents", reports) > 10


def test_jam_clusters_with_irregular_shapes(check):
    rng = random.Random(0)
    cells = [
        (w, seg) for w in range(-15, 15) for seg in range(30) if rng.random() < 0.4
    ]
    reports = [
        Report(300 * w, vid, 39, seg=seg) for w, seg in cells for vid in range(3)
    ]
    assert check("jam_clusters", reports) > 5


def test_corridor_travel_times_across_day_boundary(check):
    rng = random.Random(0)
    cells = [
        (w, seg) for w in range(200, 420) for seg in range(100) if rng.random() < 0.7
    ]
    reports = [Report(300 * w, spd=rng.choice([0, 7, 60]), seg=seg) for w, seg in cells]
    assert check("corridor_travel_times", reports) == 220
