"""Traffic metrics per segment: volume, speed and lane usage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from milepost.functions.numbers import minute_no
from milepost.functions.road import is_speeding, on_travel_lane
from milepost.operators.sizing import estimate_partition_count
from milepost.plans.tracks import is_consecutive_report, with_previous_report
from milepost.schema import SEGMENT_KEY

# Indexed by lane number, from the entry ramp to the exit ramp.
LANE_NAMES = ("entry", "lane1", "lane2", "lane3", "exit")


def segment_minutes(reports: DataFrame, trailing_minutes: int = 5) -> DataFrame:
    """Aggregate volume, speed and speeding per segment and minute, with a trailing mean speed.

    A vehicle reports about once per segment and minute, so map-side aggregation would hold nearly a
    whole input split in memory. The reports are repartitioned first and aggregated in one stage.
    """
    partitions = estimate_partition_count(reports.sparkSession, reports.count())
    window = (
        Window.partitionBy(*SEGMENT_KEY)
        .orderBy("minute_no")
        .rangeBetween(1 - trailing_minutes, 0)
    )
    return (
        reports.select(*SEGMENT_KEY, minute_no(), "vid", "spd")
        .repartition(partitions, *SEGMENT_KEY, "minute_no")
        .groupBy(*SEGMENT_KEY, "minute_no")
        .agg(
            F.count("*").alias("n_reports"),
            F.count_distinct("vid").alias("n_vehicles"),
            F.count_if(is_speeding()).alias("n_speeding"),
            F.sum("spd").alias("spd_sum"),
        )
        .repartition(partitions, *SEGMENT_KEY)
        .withColumns(
            {
                "mean_spd": F.col("spd_sum") / F.col("n_reports"),
                "trailing_spd": F.sum("spd_sum").over(window)
                / F.sum("n_reports").over(window),
            }
        )
        .drop("spd_sum")
    )


def speed_percentiles(
    reports: DataFrame, percentiles: Sequence[int] = (50, 85, 95)
) -> DataFrame:
    """Compute exact nearest-rank speed percentiles for each segment's travel lanes.

    They are computed from a histogram, so even the busiest segment needs only one row per speed.
    """
    segment_window = Window.partitionBy(*SEGMENT_KEY)
    percentile_exprs = (
        F.min(
            F.when(F.col("n_so_far") * 100 >= F.col("n_all") * p, F.col("spd"))
        ).alias(f"p{p}")
        for p in percentiles
    )
    n_speeding = F.sum(F.when(is_speeding(), F.col("n")).otherwise(0))
    return (
        reports.filter(on_travel_lane())
        .groupBy(*SEGMENT_KEY, "spd")
        .agg(F.count("*").alias("n"))
        .withColumn("n_so_far", F.sum("n").over(segment_window.orderBy("spd")))
        .withColumn("n_all", F.sum("n").over(segment_window))
        .groupBy(*SEGMENT_KEY)
        .agg(
            F.sum("n").alias("n_reports"),
            *percentile_exprs,
            (n_speeding / F.sum("n")).alias("speeding_share"),
        )
    )


def lane_usage(reports: DataFrame) -> DataFrame:
    """Count each segment's reports per ramp and lane, and the lane changes that ended there."""
    lane = F.col("lane")
    is_lane_change = (
        on_travel_lane() & on_travel_lane("prev_lane") & (lane != F.col("prev_lane"))
    )
    return (
        with_previous_report(reports, "time", "lane")
        .groupBy(*SEGMENT_KEY)
        .agg(
            *(
                F.count_if(lane == i).alias(f"n_{name}")
                for i, name in enumerate(LANE_NAMES)
            ),
            F.count_if(~lane.between(0, len(LANE_NAMES) - 1)).alias("n_other"),
            F.count_if(is_consecutive_report() & is_lane_change).alias("n_changes"),
        )
    )
