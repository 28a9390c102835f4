"""Tests for held-out model accuracy and the absence of data leakage."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from milepost.models import (
    anomalies,
    false_alarms,
    forecast,
    smoothing,
    vehicles,
    zone_fines,
)
from milepost.queries import predictions
from milepost.queries.catalog import sql_definitions
from milepost.sources.tables import load_reports, load_table
from tests.support import Report, assert_matches_sql, make_reports_df, rows, make_df

SQL_DEFINITIONS = sql_definitions()


@pytest.fixture(scope="module")
def data_dir(sample_data):
    return str(sample_data / "sf0.1")


def held_out_auc(scored: pd.DataFrame, label_col: str) -> float:
    test_set = scored[scored.held_out & scored[label_col].notna()]
    is_positive = test_set[label_col].astype(bool)
    n_pos = is_positive.sum()
    n_neg = (~is_positive).sum()
    assert min(n_pos, n_neg) >= 50
    return (test_set.score.rank()[is_positive].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )


def rmse(predicted, actual) -> float:
    return float(np.sqrt(np.mean((np.asarray(predicted) - np.asarray(actual)) ** 2)))


class TestFalseAlarms:
    def test_accuracy(self, spark, data_dir):
        scored = predictions.false_alarm_classifier(spark, data_dir).toPandas()
        assert held_out_auc(scored, "confirmed") > 0.85

    def test_held_out_labels_do_not_affect_scores(self, spark, awkward_dir):
        reports = load_reports(spark, awkward_dir)
        reviews = load_table(spark, awkward_dir, "stop_reviews")
        altered = reviews.withColumn(
            "finding", F.expr("if(vid % 4 = 0, 'crash', finding)")
        )
        scored, rescored = (
            false_alarms.score_stops(reports, r) for r in (reviews, altered)
        )
        assert rows(scored.drop("confirmed")) == rows(rescored.drop("confirmed"))
        assert scored.where("score BETWEEN 0 AND 1").count() == scored.count()
        labels_sql = f"""
            SELECT s.vid, xway, dir, pos, start_time, end_time,
                   arg_max(lower(trim(finding, ' ')), review_id) IN ('crash', 'breakdown')
                     AS confirmed,
                   s.vid % 4 = 0 AS held_out
            FROM ({SQL_DEFINITIONS["stop_episodes"]}) s
            LEFT JOIN stop_reviews r ON r.vid = s.vid AND time BETWEEN start_time AND end_time
            GROUP BY ALL"""
        assert_matches_sql(scored.drop("score"), labels_sql, awkward_dir)


class TestZoneFines:
    def test_accuracy(self, spark, data_dir):
        scored = predictions.zone_fine_prediction(spark, data_dir).toPandas()
        assert held_out_auc(scored, "fined") > 0.85

    def test_every_complete_pass_is_scored(self, spark, awkward_dir):
        scored = predictions.zone_fine_prediction(spark, awkward_dir).where(
            "score BETWEEN 0 AND 1"
        )
        labels_sql = f"""
            SELECT vid, xway, dir, start_time, verdict = 'fined' AS fined, vid % 4 = 0 AS held_out
            FROM ({SQL_DEFINITIONS["zone_passes"]}) WHERE n_segs = 5"""
        assert_matches_sql(scored.drop("score"), labels_sql, awkward_dir)

    def test_features_ignore_future_reports(self, spark, awkward_dir):
        reports = load_reports(spark, awkward_dir)
        altered = reports.withColumn("spd", F.expr("if(time > 90, 1, spd)"))
        original_features, altered_features = (
            rows(
                zone_fines.build_entry_examples(r)
                .where("start_time <= 90")
                .drop("fined")
            )
            for r in (reports, altered)
        )
        assert original_features
        assert original_features == altered_features


class TestForecast:
    @pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
    def test_outperforms_persistence_and_mean_baselines(
        self, spark, sample_data, scale
    ):
        result = predictions.segment_speed_forecast(
            spark, str(sample_data / scale)
        ).toPandas()
        error = rmse(result.predicted_spd, result.actual_spd)
        assert error < 0.9 * rmse(result.last_spd, result.actual_spd)
        assert error < 0.95 * result.actual_spd.std()

    @pytest.mark.parametrize("n_cells", [1, 10])
    def test_fits_on_small_training_set(self, spark, n_cells):
        reports = [Report(300 * w, spd=(80, 40)[w % 2]) for w in range(n_cells + 2)]
        (row,) = forecast.forecast_speeds(make_reports_df(spark, reports), 1).collect()
        assert row.predicted_spd == pytest.approx(40, abs=5)

    def test_forecasts_the_last_windows_from_earlier_reports_only(self, spark):
        rng = random.Random(0)
        speeds = {
            (w, seg): rng.randrange(30, 90) for w in range(40) for seg in range(-1, 9)
        }
        del speeds[30, 4]

        def run_forecast(last_window_spd: int | None):
            reports = (
                Report(
                    300 * w + 299,
                    spd=last_window_spd or spd if w == 39 else spd,
                    seg=seg,
                )
                for (w, seg), spd in speeds.items()
            )
            return forecast.forecast_speeds(make_reports_df(spark, reports))

        original = run_forecast(None)
        altered = run_forecast(1)
        assert rows(original, "window_start", "seg", "actual_spd", "last_spd") == [
            (300 * w, seg, spd, speeds[w - 1, seg])
            for (w, seg), spd in speeds.items()
            if w >= 22 and (w - 1, seg) in speeds
        ]
        forecasts = (
            rows(df, "window_start", "seg", "predicted_spd")
            for df in (original, altered)
        )
        np.testing.assert_allclose(*forecasts)


class TestVehicles:
    @pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
    def test_style_clusters_are_compact_and_ordered_by_speed(
        self, spark, sample_data, scale
    ):
        result = predictions.driver_style_clusters(
            spark, str(sample_data / scale)
        ).toPandas()
        features = result[list(vehicles.STYLE_FEATURES)]
        scaled = (features - features.mean()) / features.std(ddof=0)
        residuals = scaled - scaled.groupby(result.style_no).transform("mean")
        assert (residuals**2).to_numpy().sum() < 0.35 * (scaled**2).to_numpy().sum()
        assert list(result.groupby("style_no").mean_spd.mean().sort_values().index) == [
            0,
            1,
            2,
            3,
        ]

    def test_style_features(self, spark, awkward_dir):
        result = (
            predictions.driver_style_clusters(spark, awkward_dir)
            .toPandas()
            .set_index("vid")
        )
        reports = load_reports(spark, awkward_dir).toPandas()
        moving = reports[reports.lane.between(1, 3) & reports.spd.between(1, 100)]
        speeds = moving.groupby("vid").spd
        expected = speeds.agg(
            ["mean", lambda s: s.std(ddof=0), lambda s: (s > 90).mean()]
        )
        actual = result.sort_index()[list(vehicles.STYLE_FEATURES)]
        np.testing.assert_allclose(actual, expected[speeds.size() >= 10], atol=1e-9)

    def test_identical_vehicles_share_one_cluster(self, spark):
        reports = make_reports_df(
            spark, [Report(time, vid) for vid in (1, 2) for time in range(10)]
        )
        assert rows(vehicles.cluster_driving_styles(reports), "style_no") == [
            (0,),
            (0,),
        ]

    def test_class_accuracy(self, spark, data_dir):
        result = predictions.vehicle_class_prediction(spark, data_dir).toPandas()
        test_set = result[result.held_out & result.known_class.notna()]
        majority_baseline = test_set.known_class.value_counts(normalize=True).max()
        assert (
            test_set.predicted_class == test_set.known_class
        ).mean() > majority_baseline + 0.1

    @pytest.mark.parametrize("taught", [[], [" Car"], ["car ", "VAN"]])
    def test_predicts_only_classes_in_training_set(self, spark, taught):
        registry = [*enumerate(taught, 1), (3, " "), (4, "bus")]
        result = vehicles.predict_vehicle_classes(
            make_reports_df(spark, [Report(0, vid) for vid in range(1, 7)]),
            make_df(spark, registry, "vid BIGINT, vehicle_class STRING"),
        ).toPandas()
        assert len(result) == 6
        assert set(result.predicted_class) <= (
            {name.strip().lower() for name in taught} or {None}
        )


def test_anomaly_detection_flags_slowdown_and_blockage_but_not_rush_hour(spark):
    rng = random.Random(0)
    slow, blocked = (3, 20), (7, 45)
    reports = [
        Report(
            60 * minute,
            vid,
            round(rng.gauss(30 if (seg, minute) == slow else 65, 6)),
            seg=seg,
        )
        for minute in range(60)
        for seg in range(10)
        for vid in range(rng.randint(10, 14) * (2 if minute > 40 else 1))
        if (seg, minute) != blocked
    ]
    reports += [
        Report(0, spd=255, seg=0),
        Report(0, seg=-1),
        Report(0, spd=0, lane=4, seg=0),
    ]
    scores = anomalies.score_anomalies(make_reports_df(spark, reports))
    assert scores.count() == 600
    assert rows(scores.where("unusual"), "seg", "minute_no") == [slow, blocked]


class TestSmoothing:
    FROZEN, STRAYS = range(30, 42), (10, 55, 79)

    @pytest.fixture
    def drives(self) -> pd.DataFrame:
        """Return ground-truth tracks and their reports, with synthetic faults injected."""
        rng, records = random.Random(0), []
        for vid, (direction, sign, speed_factor) in enumerate(
            [(0, 1, 1), (1, -1, 0.8), (0, -1, 1)]
        ):
            true_pos, mph = 264_000, 60
            for step in range(80):
                mph += rng.randint(-3, 3)
                true_pos += sign * 44 * mph
                if step not in self.FROZEN:
                    pos = (
                        true_pos
                        + round(rng.gauss(0, 40))
                        + 50_000 * (step in self.STRAYS)
                    )
                spd = 255 if step == 20 else round(mph * speed_factor)
                records.append(
                    (Report(30 * step, vid, spd, dir=direction, pos=pos), true_pos, mph)
                )
        return pd.DataFrame(records, columns=["report", "true_pos", "true_spd"])

    def smooth(self, spark, reports) -> pd.DataFrame:
        return (
            smoothing.smooth_tracks(make_reports_df(spark, reports))
            .orderBy("arrival_no")
            .toPandas()
        )

    def test_estimates_are_close_to_ground_truth(self, spark, drives):
        result = self.smooth(spark, list(drives.report) * 2).join(drives)
        step = result.time // 30
        assert set(step[result.quality == "frozen"]) == set(self.FROZEN)
        assert set(step[result.quality == "stray"]) == set(self.STRAYS)
        assert (result.est_pos - result.true_pos).abs().max() < 500
        assert rmse(result.est_spd, result.true_spd) < 1
        valid_df = result[result.quality == "good"]
        assert rmse(valid_df.est_pos, valid_df.true_pos) < rmse(
            valid_df.pos, valid_df.true_pos
        )

    @pytest.mark.parametrize("sliced", [False, True])
    def test_corrects_long_run_of_frozen_positions(self, spark, request, sliced):
        if sliced:
            request.getfixturevalue("as_if_large")
        pos_steps = [9 if 10 <= step < 70 else step for step in range(80)]
        reports = [
            Report(30 * step, spd=60, pos=2640 * pos_step)
            for step, pos_step in enumerate(pos_steps)
        ]
        result = self.smooth(spark, reports)
        assert list(result.est_pos) == pytest.approx(
            [2640 * step for step in range(80)]
        )

    def test_real_stops_shared_ids_and_single_reports_are_unchanged(self, spark):
        stop_reports = [Report(time, 1, spd=0) for time in range(0, 300, 30)]
        shared_id_reports = [
            Report(time, 2, pos=time * 7919 % 99_999) for time in range(0, 300, 10)
        ]
        result = self.smooth(spark, [*stop_reports, *shared_id_reports, Report(0, 3)])
        assert (result.est_pos == result.pos).all()
        assert (result.est_spd == result.spd).all()
        assert set(result.quality[result.vid == 1]) == {"good"}
        assert set(result.quality[result.vid == 3]) == {"unverified"}

    def test_preserves_speed_on_return_trip_with_same_reported_direction(self, spark):
        outbound_trip = [
            Report(30 * step, spd=60, pos=2640 * step) for step in range(8)
        ]
        return_trip = [
            Report(900 + 30 * step, spd=60, pos=2640 * (7 - step)) for step in range(8)
        ]
        assert set(self.smooth(spark, outbound_trip + return_trip).est_spd) == {60}

    def test_slicing_does_not_change_estimates(self, spark, awkward_dir, request):
        unsliced_rows = rows(predictions.smooth_tracks(spark, awkward_dir))
        request.getfixturevalue("as_if_large")
        assert rows(predictions.smooth_tracks(spark, awkward_dir)) == unsliced_rows
