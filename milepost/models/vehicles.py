"""Vehicle clustering and classification based on driving behaviour."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.functions.labels import normalize_label
from milepost.functions.numbers import difference
from milepost.functions.road import is_speeding, on_travel_lane
from milepost.models.learning import feature_vector, is_held_out, with_predicted_class
from milepost.plans.tracks import is_consecutive_report, with_previous_report
from milepost.sources.scratch import materialize

STYLE_FEATURES = ("mean_spd", "sd_spd", "speeding_share")
# Speeds below this mostly reflect congestion and say little about the vehicle class.
FREE_FLOW_MPH = 40
MAX_MPH = 100


def cluster_driving_styles(
    reports: DataFrame, n_styles: int = 4, min_reports: int = 10
) -> DataFrame:
    """Cluster vehicles by speed, variability and speeding with k-means; style 0 is the slowest."""
    spd = F.col("spd")
    # Integer sums keep the statistics deterministic regardless of aggregation order.
    mean = F.sum(spd) / F.count("*")
    mean_square = F.sum(spd * spd) / F.count("*")
    profiles = materialize(
        reports.filter(on_travel_lane() & spd.between(1, MAX_MPH))
        .groupBy("vid")
        .agg(
            F.count("*").alias("n"),
            mean.alias("mean_spd"),
            F.sqrt(F.greatest(mean_square - mean * mean, F.lit(0))).alias("sd_spd"),
            (F.count_if(is_speeding()) / F.count("*")).alias("speeding_share"),
        )
        .filter(F.col("n") >= min_reports)
        .drop("n")
    )
    if len(profiles.select(*STYLE_FEATURES).distinct().take(2)) < 2:
        return profiles.withColumn("style_no", F.lit(0))

    examples = profiles.select(
        "*", feature_vector({name: F.col(name) for name in STYLE_FEATURES})
    )
    scaler = StandardScaler(inputCol="features", outputCol="scaled")
    kmeans = KMeans(k=n_styles, featuresCol="scaled", tol=0.01, seed=0)
    clustered = Pipeline(stages=[scaler, kmeans]).fit(examples).transform(examples)
    cluster_speeds = (
        clustered.groupBy("prediction").agg(F.avg("mean_spd").alias("spd")).collect()
    )
    clusters_by_speed = F.lit(
        [row.prediction for row in sorted(cluster_speeds, key=lambda row: row.spd)]
    )
    style_no = (F.array_position(clusters_by_speed, F.col("prediction")) - 1).cast(
        "int"
    )
    return clustered.select(*profiles.columns, style_no.alias("style_no"))


def predict_vehicle_classes(reports: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Predict each reporting vehicle's class from its reports, training on registry labels."""

    def is_free_flow(lane: str = "lane", spd: str = "spd") -> Column:
        return on_travel_lane(lane) & F.col(spd).between(FREE_FLOW_MPH, MAX_MPH)

    def fraction_matching(condition: Column, row_filter: Column) -> Column:
        return F.avg(F.when(row_filter, condition.cast("int")))

    lane = F.col("lane")
    free_flow_spd = F.when(is_free_flow(), F.col("spd"))
    is_free_flow_step = (
        is_consecutive_report() & is_free_flow() & is_free_flow("prev_lane", "prev_spd")
    )
    features = {
        "reports": F.count("*"),
        "mean speed": F.avg(free_flow_spd),
        "top speed": F.max(free_flow_spd),
        "spread of speed": F.stddev_pop(free_flow_spd),
        "speed change per step": F.avg(
            F.when(is_free_flow_step, F.abs(difference("spd", "prev_spd")))
        ),
        "lane changes per step": fraction_matching(
            lane != F.col("prev_lane"), is_free_flow_step
        ),
        "share on lane 1": fraction_matching(lane == 1, on_travel_lane()),
        "share on lane 3": fraction_matching(lane == 3, on_travel_lane()),
    }
    known_class = F.nullif(normalize_label("vehicle_class"), F.lit("")).alias(
        "known_class"
    )
    examples = materialize(
        with_previous_report(reports, "time", "spd", "lane")
        .groupBy("vid")
        .agg(feature_vector(features))
        .join(vehicles, "vid", "left")
        .select("vid", known_class, is_held_out(), "features")
    )
    return with_predicted_class(examples, "known_class", "predicted_class").drop(
        "features"
    )
