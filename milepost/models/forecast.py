"""Forecasting each segment's mean speed for the next five minutes."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from milepost.functions.numbers import HOUR, wide
from milepost.functions.road import directed_position
from milepost.models.learning import feature_vector
from milepost.plans.congestion import CELL_KEY, CELL_SECONDS, aggregate_cells
from milepost.schema import ROAD_KEY, SEGMENT_KEY
from milepost.sources.scratch import materialize

# The ridge penalty is a constant plus a term that decays with the number of training cells.
RIDGE, FADING_RIDGE = 0.05, 50.0
# Shrinkage strength: a mean over this many reports has the same weight as the prior.
SHRINKAGE_PRIOR_REPORTS = 8


def forecast_speeds(reports: DataFrame, n_eval_windows: int = 18) -> DataFrame:
    """Forecast cell speeds in the last windows using a linear model trained on earlier ones.

    A cell is forecast only if its segment had traffic in the previous window, whose mean speed is
    ``last_spd``. The forecast falls back to that speed if there is no training data.
    """
    cells = materialize(aggregate_cells(reports))
    latest_start = cells.agg(F.max("window_start")).first()[0] or 0
    is_training = (
        F.col("window_start") < latest_start - (n_eval_windows - 1) * CELL_SECONDS
    )
    examples = materialize(_build_examples(cells))
    train_df = examples.filter(is_training)
    eval_df = examples.filter(~is_training)

    if n_cells := train_df.count():
        reg_param = RIDGE + FADING_RIDGE / n_cells
        estimator = LinearRegression(
            labelCol="actual_spd",
            predictionCol="predicted_spd",
            solver="normal",
            regParam=reg_param,
        )
        predictions = estimator.fit(train_df).transform(eval_df)
    else:
        predictions = eval_df.withColumn("predicted_spd", F.col("last_spd"))
    return predictions.select(*CELL_KEY, "actual_spd", "last_spd", "predicted_spd")


def _build_examples(cells: DataFrame) -> DataFrame:
    """Build an example for each cell with a predecessor, using features from earlier windows only.

    Upstream traffic reaches the segment within five minutes, and downstream congestion may spill
    back into it. Deviations from the baseline speed are shrunk toward zero when reports are few.
    """
    history_window = Window.partitionBy(*SEGMENT_KEY).orderBy("window_start")
    road_window = Window.partitionBy(*ROAD_KEY, "window_start")
    position_window = road_window.orderBy(
        F.coalesce(directed_position("seg"), wide("seg"))
    )
    baseline_spd = F.col("usual_spd")
    last_spd = F.col("mean_spd")

    def mean_speed_over(window: WindowSpec) -> Column:
        return F.sum("spd_sum").over(window) / F.sum("n_reports").over(window)

    def speed_deviation(start_offset: int, end_offset: int) -> Column:
        frame = position_window.rangeBetween(start_offset, end_offset)
        n = F.sum("n_reports").over(frame)
        spd_sum = F.sum("spd_sum").over(frame)
        return F.coalesce(
            (spd_sum - n * baseline_spd) / (n + SHRINKAGE_PRIOR_REPORTS), F.lit(0)
        )

    features = {
        "last speed": last_spd,
        "usual speed": baseline_spd,
        "speed of the whole road": mean_speed_over(road_window),
        "here": speed_deviation(0, 0),
        "slowdown here": F.least(speed_deviation(0, 0), F.lit(0)),
        "just upstream": speed_deviation(-2, -1),
        "five minutes upstream": speed_deviation(-7, -3),
        "just ahead": speed_deviation(1, 2),
    }
    return (
        cells.withColumns(
            {
                "usual_spd": mean_speed_over(history_window.rangeBetween(-2 * HOUR, 0)),
                "next_start": F.lead("window_start").over(history_window),
                "actual_spd": F.lead(last_spd).over(history_window),
            }
        )
        .withColumn("features", feature_vector(features))
        .filter(F.col("next_start") == F.col("window_start") + CELL_SECONDS)
        .select(
            *SEGMENT_KEY,
            F.col("next_start").alias("window_start"),
            "actual_spd",
            last_spd.alias("last_spd"),
            "features",
        )
    )
