"""Predicting on entry to the control zone whether a pass will be fined."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.functions.numbers import wide
from milepost.functions.road import in_zone, on_travel_lane
from milepost.models.learning import feature_vector, is_held_out, with_probability
from milepost.operators.joins import with_totals_in_period
from milepost.operators.measures import count, max_measure, total
from milepost.plans.congestion import CELL_SECONDS, aggregate_cells, window_start
from milepost.plans.zones import build_passes
from milepost.rules import CONTROL_ZONE, Zone
from milepost.schema import ROAD_KEY, TRACK_KEY
from milepost.sources.scratch import materialize

APPROACH_SECONDS = 300


def score_passes(reports: DataFrame, zone: Zone = CONTROL_ZONE) -> DataFrame:
    """Predict the probability of a fine for each complete pass, using features known at entry."""
    return with_probability(
        materialize(build_entry_examples(reports, zone)), "fined"
    ).drop("features")


def build_entry_examples(reports: DataFrame, zone: Zone = CONTROL_ZONE) -> DataFrame:
    """Build features for each complete pass from its approach and the zone's last closed window."""
    entries = materialize(
        build_passes(reports, zone)
        .filter("complete")
        .select(*TRACK_KEY, "start_time", "fined", F.col("start_time").alias("to_time"))
        .withColumn("from_time", wide("start_time") - APPROACH_SECONDS)
    )
    at_entry = F.col("time") == F.col("to_time")
    spd = F.col("spd")
    approach_measures = {
        "n_entry": count(at_entry),
        "entry_sum": total(F.when(at_entry, spd)),
        "entry_lane": max_measure(F.when(at_entry, F.col("lane"))),
        "n_approach": count(on_travel_lane()),
        "approach_sum": total(F.when(on_travel_lane(), spd)),
        "top_spd": max_measure(spd),
    }
    zone_speeds = (
        aggregate_cells(reports.filter(in_zone(zone)))
        .groupBy(*ROAD_KEY, "window_start")
        .agg(
            F.avg("mean_spd").alias("zone_spd"), F.min("mean_spd").alias("slowest_spd")
        )
    )
    features = {
        "speed on entry": F.col("entry_sum") / F.col("n_entry"),
        "lane on entry": F.col("entry_lane"),
        "speed on the approach": F.try_divide("approach_sum", "n_approach"),
        "top speed on the approach": F.col("top_spd"),
        "speed in the zone": F.col("zone_spd"),
        "speed in its slowest segment": F.col("slowest_spd"),
    }
    return (
        with_totals_in_period(entries, reports, TRACK_KEY, approach_measures)
        .withColumn("window_start", window_start("start_time") - CELL_SECONDS)
        .join(zone_speeds, [*ROAD_KEY, "window_start"], "left")
        .select(
            *TRACK_KEY, "start_time", "fined", is_held_out(), feature_vector(features)
        )
    )
