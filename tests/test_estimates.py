"""Compare sketch-based estimates and samples with exact results."""

import pytest

from milepost.plans.estimates import frequent_speeders
from milepost.plans.radar import audit_sample
from milepost.queries import enforcement, traffic_flow
from milepost.queries.catalog import sql_definitions
from milepost.sources.tables import load_reports
from tests.support import connect_duckdb, rows

SQL_DEFINITIONS = sql_definitions()


@pytest.fixture(params=["awkward", "sample"])
def data_dir(request, awkward_dir, sample_data):
    return awkward_dir if request.param == "awkward" else str(sample_data / "sf0.1")


def run_reference_sql(data_dir: str, sql: str) -> list[tuple]:
    return connect_duckdb(data_dir).execute(sql).fetchall()


def test_distinct_vehicle_counts_are_within_five_percent(spark, data_dir):
    expected = run_reference_sql(
        data_dir,
        """SELECT xway, floor(time / 3600) AS hour_no, count(*), count(DISTINCT vid),
                  count(DISTINCT vid) FILTER (spd > 90)
           FROM position_reports WHERE COLUMNS(*) IS NOT NULL GROUP BY ROLLUP (xway, hour_no)""",
    )
    actual = {
        row[1:3]: row
        for row in rows(traffic_flow.approx_distinct_vehicles(spark, data_dir))
    }
    assert len(actual) == len(expected)
    for xway, hour, n_reports, *counts in expected:
        depth, _, _, n, *estimates = actual[xway, hour]
        assert (depth, n) == ((xway is not None) + (hour is not None), n_reports)
        assert estimates == pytest.approx(counts, rel=0.05, abs=2)


def test_travel_time_percentiles_are_within_one_percent_rank_error(spark, data_dir):
    expected = run_reference_sql(
        data_dir,
        f"""SELECT xway, dir, list(end_time - start_time) FROM ({SQL_DEFINITIONS["filter_complete_sessions"]})
            GROUP BY ALL ORDER BY ALL""",
    )
    actual = rows(traffic_flow.approx_zone_travel_times(spark, data_dir))
    for (*road_key, durations), (xway, direction, n, *estimates) in zip(
        expected, actual, strict=True
    ):
        assert [xway, direction, n] == [*road_key, len(durations)]
        for q, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert estimate in durations
            assert sum(d < estimate for d in durations) <= (q + 0.01) * n
            assert sum(d <= estimate for d in durations) >= (q - 0.01) * n


def test_frequent_speeders_are_exact(spark, data_dir):
    fine_counts = dict(
        run_reference_sql(
            data_dir,
            f"SELECT vid, count(*) FROM ({SQL_DEFINITIONS['speed_fines']}) GROUP BY vid",
        )
    )
    actual = rows(enforcement.approx_frequent_speeders(spark, data_dir))
    assert [n for _, _, n, _ in actual] == sorted(fine_counts.values(), reverse=True)[
        :100
    ]
    assert all(
        (n, total) == (fine_counts[vid], sum(fine_counts.values()))
        for _, vid, n, total in actual
    )
    assert actual == sorted(actual, key=lambda row: (-row[2], row[1]))


def test_finds_top_speeders_in_high_cardinality_input(spark):
    fines_expr = "explode(sequence(1, if(id % 6000 = 5999, 2 + id div 6000, 1)))"
    reports_df = spark.range(600_000).selectExpr("id vid", "95 spd", fines_expr)
    expected = [
        (100 - n, 6000 * n + 5999, 2 + n, 605_050) for n in reversed(range(100))
    ]
    assert rows(frequent_speeders(reports_df)) == expected


def test_audit_sample_is_unbiased_and_deterministic(spark, data_dir):
    reports_df = load_reports(spark, data_dir)
    sample = rows(audit_sample(reports_df))
    assert sample == rows(audit_sample(reports_df.repartition(7, "pos")))
    assert sample != rows(audit_sample(reports_df, seed=1))

    in_first_half = []
    for *road_key, fines in run_reference_sql(
        data_dir,
        f"""SELECT xway, dir, list(arrival_no ORDER BY arrival_no)
            FROM ({SQL_DEFINITIONS["filter_speeding"]}) GROUP BY ALL""",
    ):
        stratum_sample = [row for row in sample if list(row[:2]) == road_key]
        sample_size = min(20, len(fines))
        assert [row[2:4] for row in stratum_sample] == [
            (i + 1, len(fines)) for i in range(sample_size)
        ]
        assert len({row[4] for row in stratum_sample} & set(fines)) == sample_size
        in_first_half += [
            fines.index(row[4]) < len(fines) / 2 for row in stratum_sample
        ]
    assert 0.35 < sum(in_first_half) / len(in_first_half) < 0.65
