"""Classifier that separates real incidents from queues, parking and frozen positions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.functions.numbers import difference
from milepost.functions.road import on_travel_lane
from milepost.models.learning import feature_vector, is_held_out, with_probability
from milepost.operators.measures import count, total
from milepost.operators.sequences import last_in_run, first_in_run, following, previous
from milepost.plans.congestion import (
    CELL_KEY,
    CELL_SECONDS,
    aggregate_cells,
    window_start,
)
from milepost.plans.incidents import with_review_status
from milepost.plans.stops import detect_stops
from milepost.schema import STOP_KEY
from milepost.sources.scratch import materialize


def score_stops(reports: DataFrame, reviews: DataFrame) -> DataFrame:
    """Predict the probability that an operator would confirm each stop as a crash or breakdown.

    The features capture frozen positions (speed reported during the stop), parking (lane), queues
    (slow traffic beforehand) and crashes (an abrupt, long stop).
    """
    neighbour_speeds = {"prev_spd": previous("spd"), "next_spd": following("spd")}
    measures = {
        "spd_sum": total("spd"),
        "n_on_road": count(on_travel_lane()),
        "spd_before": first_in_run("prev_spd"),
        "spd_after": last_in_run("next_spd"),
    }
    features = {
        "seconds": difference("end_time", "start_time"),
        "reports": F.col("n_rows"),
        "speed while standing": F.col("spd_sum") / F.col("n_rows"),
        "share on travel lanes": F.col("n_on_road") / F.col("n_rows"),
        "speed before": F.col("spd_before"),
        "speed after": F.col("spd_after"),
        "speed of the traffic before": F.col("mean_spd"),
    }
    examples = materialize(
        with_review_status(
            materialize(detect_stops(reports, measures, neighbour_speeds)), reviews
        )
        .withColumn("window_start", window_start("start_time") - CELL_SECONDS)
        .join(
            aggregate_cells(reports).select(*CELL_KEY, "mean_spd"),
            list(CELL_KEY),
            "left",
        )
        .select(
            *STOP_KEY, "end_time", "confirmed", is_held_out(), feature_vector(features)
        )
    )
    return with_probability(examples, "confirmed").drop("features")
