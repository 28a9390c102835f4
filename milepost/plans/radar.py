"""Radar speed fines for individual reports, and the views derived from them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.functions.road import is_speeding
from milepost.operators.joins import with_totals_as_of
from milepost.operators.measures import count, max_measure, min_measure, total
from milepost.operators.ranking import top_n_per_group
from milepost.operators.spans import sessionize
from milepost.rules import MAX_GAP_SECONDS, RADAR_LIMIT_MPH
from milepost.schema import ROAD_KEY, SEGMENT_KEY, TRACK_KEY

FINE_COLUMNS = ("time", "vid", "xway", "seg", "dir", "spd")


def speed_fines(reports: DataFrame, limit_mph: int = RADAR_LIMIT_MPH) -> DataFrame:
    """Return one fine per report above the limit. Supports batch and streaming DataFrames."""
    return reports.filter(is_speeding(limit_mph)).select(*FINE_COLUMNS)


def speeding_episodes(
    reports: DataFrame, limit_mph: int = RADAR_LIMIT_MPH
) -> DataFrame:
    """Sessionize each track's speed fines, returning one row per speeding episode."""
    measures = {
        "n_fines": count(),
        "max_spd": max_measure("spd"),
        "spd_sum": total("spd"),
        "min_seg": min_measure("seg"),
        "max_seg": max_measure("seg"),
    }
    return sessionize(
        reports.filter(is_speeding(limit_mph)), TRACK_KEY, MAX_GAP_SECONDS, measures
    ).select(
        *TRACK_KEY,
        "start_time",
        "end_time",
        "n_fines",
        "max_spd",
        (F.col("spd_sum") / F.col("n_fines")).alias("mean_spd"),
        "min_seg",
        "max_seg",
    )


def posted_limit_fines(
    reports: DataFrame, limit_changes: DataFrame, default_mph: int = RADAR_LIMIT_MPH
) -> DataFrame:
    """Return fines for reports above the segment's posted limit as of the report time.

    For changes in the same second, the highest ``change_id`` applies. The default is used when the
    limit is null and before the first change. Reports that do not exceed the lowest limit are
    filtered out before the shuffle.
    """
    min_limit = limit_changes.agg(
        F.least(F.min("limit_mph"), F.lit(default_mph))
    ).first()[0]
    latest_change = {"sign": max_measure(F.struct("time", "change_id", "limit_mph"))}
    return (
        with_totals_as_of(
            reports.filter(is_speeding(min_limit)),
            limit_changes,
            SEGMENT_KEY,
            latest_change,
        )
        .withColumn("limit_mph", F.coalesce("sign.limit_mph", F.lit(default_mph)))
        .filter(F.col("spd") > F.col("limit_mph"))
        .select("arrival_no", *FINE_COLUMNS, "limit_mph", "sign.change_id")
    )


def top_speeders(reports: DataFrame, places: int = 10) -> DataFrame:
    """Return each road's most-fined vehicles, breaking ties by higher speed, then lower id."""
    speeders = (
        speed_fines(reports)
        .groupBy(*ROAD_KEY, "vid")
        .agg(F.count("*").alias("n_fines"), F.max("spd").alias("max_spd"))
    )
    order = [F.desc("n_fines"), F.desc("max_spd"), "vid"]
    return top_n_per_group(speeders, ROAD_KEY, order, places, "place").select(
        *ROAD_KEY, "place", "vid", "n_fines", "max_spd"
    )


def fleet_speeding_rates(reports: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Compute speed fine rates for each fleet, private owners and unregistered vehicles.

    Reports are pre-aggregated to one row per vehicle, so the join to the registry has no hot key.
    """
    vehicle_stats = reports.groupBy("vid").agg(
        F.count("*").alias("reports"), F.count_if(is_speeding()).alias("fines")
    )
    owner_kind = F.when(F.isnull("fleet_id"), "private").otherwise("fleet")
    owners = vehicles.select("vid", "fleet_id", owner_kind.alias("owner_kind"))
    return (
        vehicle_stats.join(owners, "vid", "left")
        .fillna({"owner_kind": "unregistered"})
        .groupBy("owner_kind", "fleet_id")
        .agg(
            F.count("*").alias("n_vehicles"),
            F.sum("reports").alias("n_reports"),
            F.sum("fines").alias("n_fines"),
            F.count_if(F.col("fines") > 0).alias("n_fined_vehicles"),
            (F.sum("fines") / F.sum("reports")).alias("fine_share"),
        )
    )


def audit_sample(reports: DataFrame, size: int = 20, seed: int = 0) -> DataFrame:
    """Return a random sample of each road's speed fines for manual review.

    Fines are ordered by a seeded hash of their arrival number, so the same seed gives the same
    sample regardless of partitioning or row order.
    """
    fines = reports.filter(is_speeding())
    hash_order = [F.xxhash64(F.lit(seed), "arrival_no"), "arrival_no"]
    totals = fines.groupBy(*ROAD_KEY).agg(F.count("*").alias("n_fines"))
    return (
        top_n_per_group(fines, ROAD_KEY, hash_order, size, "draw_no")
        .join(totals, list(ROAD_KEY))
        .select(
            *ROAD_KEY, "draw_no", "n_fines", "arrival_no", "time", "vid", "seg", "spd"
        )
    )
