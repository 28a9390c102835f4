"""Tests for the physical plan properties that determine query cost at scale."""

import pytest

from milepost.operators import slicing
from milepost.plans import quality, radar, stops, tracks, zone_studies, zones
from milepost.queries.catalog import all_queries
from milepost.sources.tables import load_reports


@pytest.fixture
def plan_of(spark, sample_data, capsys):
    reports = load_reports(spark, str(sample_data / "sf0.1"))

    def explain(analysis) -> str:
        analysis(reports).explain()
        return capsys.readouterr().out

    return explain


# Any second shuffle moves aggregated passes or runs rather than raw reports.
@pytest.mark.parametrize(
    ("analysis", "shuffles"),
    [
        (radar.speed_fines, 0),
        (zones.avg_speed_fines, 2),
        (stops.accidents, 1),
        (stops.accidents_by_arrival, 1),
        (stops.report_frames, 1),
        (stops.stop_episodes, 2),
        (quality.reporting_gaps, 1),
        (quality.position_jumps, 1),
        (tracks.vehicle_trips, 2),
        (tracks.wrong_way_runs, 2),
        (zone_studies.gap_escapes, 2),
    ],
)
def test_plan_has_expected_shuffles_and_no_expensive_operators(
    plan_of, analysis, shuffles
):
    plan = plan_of(analysis)
    assert plan.count("Exchange") == shuffles
    for forbidden in ("Join", "Cartesian", "Python", "SinglePartition"):
        assert forbidden not in plan


@pytest.mark.parametrize(
    ("analysis", "pushed"),
    [
        (radar.speed_fines, "GreaterThan(spd,90)"),
        (zones.avg_speed_fines, "GreaterThanOrEqual(seg,52), LessThanOrEqual(seg,56)"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, plan_of, analysis, pushed):
    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)
    assert pushed in plan_of(analysis)


@pytest.mark.parametrize("analysis", [radar.top_speeders, radar.audit_sample])
def test_top_n_applies_partial_limit_before_shuffle(plan_of, analysis):
    limits = [
        line for line in plan_of(analysis).splitlines() if "WindowGroupLimit" in line
    ]
    assert any(line.endswith("Partial") for line in limits)


@pytest.mark.parametrize("name", ["all_reports", "offence_rollup"])
def test_rules_over_the_same_reports_share_one_sample(
    spark, awkward_dir, monkeypatch, name
):
    original_sampler = slicing._drawn
    sample_calls = []
    monkeypatch.setattr(
        slicing,
        "_drawn",
        lambda *args: sample_calls.append(args) or original_sampler(*args),
    )
    all_queries()[name](spark, awkward_dir)
    assert len(sample_calls) == 1
