"""Network-wide metrics computed in bounded memory, mostly from fixed-size sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from milepost.functions.numbers import difference, hour_no
from milepost.functions.road import is_speeding
from milepost.plans.zones import build_passes
from milepost.rules import CONTROL_ZONE, Zone
from milepost.schema import ROAD_KEY

# 2^14 registers: at most 16 KB per sketch and a standard error of 0.8%.
HLL_PRECISION = 14


def build_vehicle_sketches(reports: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of vehicles and speeders per highway and hour."""
    return reports.groupBy("xway", hour_no()).agg(
        F.count("*").alias("n_reports"),
        F.hll_sketch_agg("vid", HLL_PRECISION).alias("vehicles"),
        F.hll_sketch_agg(F.when(is_speeding(), F.col("vid")), HLL_PRECISION).alias(
            "speeders"
        ),
    )


def distinct_vehicle_rollup(sketches: DataFrame) -> DataFrame:
    """Estimate distinct vehicles and speeders from sketches by highway-hour, highway and overall."""
    rollup_cols = ("xway", "hour_no")
    return (
        sketches.rollup(*rollup_cols)
        .agg(
            (len(rollup_cols) - F.bit_count(F.grouping_id())).alias("depth"),
            F.sum("n_reports").alias("n_reports"),
            F.hll_sketch_estimate(F.hll_union_agg("vehicles")).alias("est_vehicles"),
            F.hll_sketch_estimate(F.hll_union_agg("speeders")).alias("est_speeders"),
        )
        .select("depth", *rollup_cols, "n_reports", "est_vehicles", "est_speeders")
    )


def zone_travel_times(
    reports: DataFrame,
    zone: Zone = CONTROL_ZONE,
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Estimate duration percentiles of complete passes per road, with at most 0.01% rank error."""
    duration = difference("end_time", "start_time")
    quantiles = F.percentile_approx(duration, [p / 100 for p in percentiles], 10_000)
    return (
        build_passes(reports, zone)
        .filter("complete")
        .groupBy(*ROAD_KEY)
        .agg(
            F.count("*").alias("n_passes"),
            *(quantiles[i].alias(f"p{p}") for i, p in enumerate(percentiles)),
        )
    )


def frequent_speeders(reports: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the ``top_n`` vehicles with the most fines across the network.

    Counts are exact, because a frequent-items sketch cannot rank vehicles once its error exceeds
    their fine counts. Memory stays bounded: counts spill to disk and each task emits only its top N.
    """
    counts = (
        reports.filter(is_speeding())
        .groupBy("vid")
        .agg(F.count("*").alias("est_fines"))
    )
    sort_order = [F.desc("est_fines"), "vid"]
    top_speeders = counts.orderBy(*sort_order).limit(top_n)
    # There are at most ``top_n`` rows, so an unpartitioned window is safe.
    return top_speeders.select(
        F.row_number().over(Window.orderBy(*sort_order)).alias("place"),
        "vid",
        "est_fines",
        counts.agg(F.sum("est_fines")).scalar().alias("total_fines"),
    )
