"""Per-minute segment anomaly detection, to catch incidents where no reporting vehicle stops."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.functions.numbers import minute_no
from milepost.functions.road import on_travel_lane
from milepost.plans.quality import in_range
from milepost.rules import NUM_SEGMENTS
from milepost.schema import ROAD_KEY, SEGMENT_KEY
from milepost.sources.scratch import materialize

# The interquartile range of a normal distribution, in standard deviations.
IQR_IN_SIGMAS = 1.349
# Floor on the spread, so segments with few, similar reports don't get inflated z-scores.
MIN_SPREAD_MPH = 5


def score_anomalies(reports: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Score each segment for every minute in which its road has traffic, including empty segments.

    ``speed_z`` compares the mean speed with the segment's median, in standard errors for the
    vehicle count. The median and spread are robust, so incidents do not shift the baseline.
    ``volume_z`` compares the vehicle count with the segment's usual share of its road's traffic
    in that minute, so a pile-up or a blocked road is anomalous but rush hour is not.
    ``score`` is the Euclidean norm of the two. Only in-range reports on travel lanes are used.
    """
    valid_reports = reports.filter(on_travel_lane() & in_range("spd") & in_range("seg"))
    minute_stats = materialize(
        valid_reports.groupBy(*SEGMENT_KEY, minute_no()).agg(
            F.count_distinct("vid").alias("n_vehicles"), F.avg("spd").alias("mean_spd")
        )
    )
    n = F.col("n_vehicles")
    expected = F.col("expected_vehicles")
    speed_z = (F.col("mean_spd") - F.col("usual_spd")) * F.sqrt(n) / F.col("spread")
    score = F.hypot(F.coalesce("speed_z", F.lit(0)), "volume_z")
    return (
        _compute_expected_volumes(minute_stats)
        .join(_compute_baseline_speeds(valid_reports), list(SEGMENT_KEY))
        .join(minute_stats, [*SEGMENT_KEY, "minute_no"], "left")
        .fillna(0, ["n_vehicles"])
        .select(
            *SEGMENT_KEY,
            "minute_no",
            n,
            expected,
            "mean_spd",
            "usual_spd",
            speed_z.alias("speed_z"),
            (_anscombe_transform(n) - _anscombe_transform(expected)).alias("volume_z"),
        )
        .withColumns({"score": score, "unusual": score >= threshold})
    )


def _compute_baseline_speeds(reports: DataFrame) -> DataFrame:
    """Compute each segment's median speed and spread from a speed histogram."""
    quartiles = F.percentile("spd", [0.25, 0.5, 0.75], F.col("count"))
    spread = F.greatest(
        (quartiles[2] - quartiles[0]) / IQR_IN_SIGMAS, F.lit(MIN_SPREAD_MPH)
    )
    return (
        reports.groupBy(*SEGMENT_KEY, "spd")
        .count()
        .groupBy(*SEGMENT_KEY)
        .agg(quartiles[1].alias("usual_spd"), spread.alias("spread"))
    )


def _compute_expected_volumes(minute_stats: DataFrame) -> DataFrame:
    """Compute expected vehicle counts by segment and minute, assuming the two are independent."""

    def sum_volume(name: str, *key: str) -> DataFrame:
        return minute_stats.groupBy(*key).agg(F.sum("n_vehicles").alias(name))

    totals = sum_volume("of_segment", *SEGMENT_KEY).join(
        sum_volume("of_road", *ROAD_KEY), list(ROAD_KEY)
    )
    expected = F.col("of_segment") / F.col("of_road") * F.col("of_minute")
    return (
        sum_volume("of_minute", *ROAD_KEY, "minute_no")
        .withColumn("seg", F.explode(F.sequence(F.lit(0), F.lit(NUM_SEGMENTS - 1))))
        .join(totals, list(SEGMENT_KEY))
        .select(*SEGMENT_KEY, "minute_no", expected.alias("expected_vehicles"))
    )


def _anscombe_transform(count: Column) -> Column:
    """Rescale a Poisson count so that its standard deviation is about one."""
    return 2 * F.sqrt(count + 3 / 8)
