"""Congestion and travel times, on a grid of *cells*: one segment's travel lanes for five minutes.

The grid size depends on the network and the time range but not on traffic volume, so busy roads
cause no data skew once reports are aggregated into cells.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milepost.functions.numbers import HOUR, bucket, wide
from milepost.functions.road import has_valid_direction, on_travel_lane
from milepost.operators.graphs import connected_components
from milepost.operators.joins import lookup_join
from milepost.rules import EASTBOUND, NUM_SEGMENTS
from milepost.schema import ROAD_KEY, SEGMENT_KEY
from milepost.sources.scratch import materialize

CELL_KEY = (*SEGMENT_KEY, "window_start")
CELL_SECONDS = 300

# A cell is congested if it has at least this many reports and a mean speed below this threshold.
MIN_CONGESTED_REPORTS = 3
CONGESTED_BELOW_MPH = 40

# Minimum assumed speed, and the default travel time for a one-mile segment with no reports.
CRAWL_MPH = 5
UNMEASURED_CELL_TRAVEL_SECONDS = 60
DEPARTURE_TILE_SECONDS = 24 * HOUR


def window_start(time: Column | str = "time") -> Column:
    """Return the start of the five-minute tumbling window that contains ``time``."""
    return bucket(time, CELL_SECONDS) * CELL_SECONDS


def aggregate_cells(reports: DataFrame) -> DataFrame:
    """Compute ``n_reports``, ``spd_sum`` and ``mean_spd`` for every cell that has reports."""
    return (
        _assign_cells(reports)
        .groupBy(*CELL_KEY)
        .agg(F.count("*").alias("n_reports"), F.sum("spd").alias("spd_sum"))
        .withColumn("mean_spd", F.col("spd_sum") / F.col("n_reports"))
    )


def congestion_episodes(reports: DataFrame) -> DataFrame:
    """Return one row per segment and period of continuous congestion."""
    congested = materialize(_congested_cells(reports).select(*CELL_KEY, "start_time"))
    return (
        lookup_join(_assign_cells(reports), congested, CELL_KEY)
        .groupBy(*SEGMENT_KEY, "start_time")
        .agg(
            (F.max("window_start") + CELL_SECONDS).alias("end_time"),
            F.count("*").alias("n_reports"),
            F.count_distinct("vid").alias("n_vehicles"),
            F.avg("spd").alias("mean_spd"),
        )
    )


def jam_clusters(reports: DataFrame) -> DataFrame:
    """Cluster congested cells that are adjacent in space or time, including diagonally, into jams.

    Each jam is a connected component whose nodes are per-segment episodes. Nodes sort by start time
    and then by segment, so the minimum node identifies where the jam began.
    """
    episode = F.struct(*ROAD_KEY, "start_time", F.col("seg").alias("start_seg"))
    congested = materialize(_congested_cells(reports).withColumn("node", episode))
    start = F.col("window_start")
    east_neighbours = congested.select(
        *ROAD_KEY,
        (wide("seg") + 1).alias("seg"),
        F.explode(F.array(start - CELL_SECONDS, start, start + CELL_SECONDS)).alias(
            "window_start"
        ),
        F.col("node").alias("a"),
    )
    edges = east_neighbours.join(
        congested.withColumnRenamed("node", "b"), list(CELL_KEY)
    )
    agg_exprs = {
        "end_time": F.max(start) + CELL_SECONDS,
        "min_seg": F.min("seg"),
        "max_seg": F.max("seg"),
        "n_cells": F.count("*"),
        "n_reports": F.sum("n_reports"),
    }
    return (
        congested.join(connected_components(edges), "node", "left")
        .groupBy(F.coalesce("component", "node").alias("jam"))
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .select("jam.*", *agg_exprs)
    )


def corridor_travel_times(reports: DataFrame) -> DataFrame:
    """Compute end-to-end travel time per road and departure, using each cell's speed on arrival.

    Each step of a journey depends on the previous one, which would require a hundred joins. Instead,
    a day's departures are collected into one row with the cells they can reach, and each journey is
    computed with an array fold. Even at the minimum speed, that row holds under two days of one
    road, about 53,000 cells.
    """
    n = F.col("n_reports")
    spd_sum = F.col("spd_sum")
    seg = F.col("seg")
    clamped_spd_sum = F.greatest(spd_sum, n * CRAWL_MPH)
    crossing_seconds = F.call_function(
        "div", n * HOUR + clamped_spd_sum - 1, clamped_spd_sum
    )
    step = F.when(F.col("dir") == EASTBOUND, seg).otherwise(NUM_SEGMENTS - 1 - seg)
    crossing_entry = F.when(
        seg.between(0, NUM_SEGMENTS - 1), F.struct(step, crossing_seconds)
    )

    start = F.col("window_start")
    max_travel_seconds = NUM_SEGMENTS * HOUR // CRAWL_MPH
    tiles = F.sequence(
        *(
            bucket(t, DEPARTURE_TILE_SECONDS)
            for t in (start - max_travel_seconds, start)
        )
    )
    departs_in_tile = bucket(start, DEPARTURE_TILE_SECONDS) == F.col("tile")

    def cross_segment(journey: Column, step_no: Column) -> Column:
        entry_time = journey.depart_time + journey.travel_seconds
        seconds = F.try_element_at(
            F.try_element_at("grid", window_start(entry_time)), step_no
        )
        return _journey_struct(
            journey.depart_time,
            journey.travel_seconds
            + F.coalesce(seconds, F.lit(UNMEASURED_CELL_TRAVEL_SECONDS)),
            journey.n_measured + seconds.isNotNull().cast("int"),
        )

    def simulate_journey(depart_time: Column) -> Column:
        route = F.sequence(F.lit(0), F.lit(NUM_SEGMENTS - 1))
        return F.aggregate(
            route, _journey_struct(depart_time, wide(F.lit(0)), F.lit(0)), cross_segment
        )

    return (
        aggregate_cells(reports.filter(has_valid_direction()))
        .groupBy(*ROAD_KEY, start)
        .agg(F.map_from_entries(F.collect_list(crossing_entry)).alias("crossings"))
        .withColumn("tile", F.explode(tiles))
        .groupBy(*ROAD_KEY, "tile")
        .agg(
            F.map_from_entries(F.collect_list(F.struct(start, "crossings"))).alias(
                "grid"
            ),
            F.collect_list(F.when(departs_in_tile, start)).alias("departures"),
        )
        .select(*ROAD_KEY, F.inline(F.transform("departures", simulate_journey)))
    )


def _assign_cells(reports: DataFrame) -> DataFrame:
    return reports.filter(on_travel_lane()).withColumn("window_start", window_start())


def _congested_cells(reports: DataFrame) -> DataFrame:
    """Return the congested cells, each with the ``start_time`` of its congestion episode."""
    start = F.col("window_start")
    running_window = Window.partitionBy(*SEGMENT_KEY).orderBy(start)
    is_consecutive = F.lag(start).over(running_window).eqNullSafe(start - CELL_SECONDS)
    return (
        aggregate_cells(reports)
        .filter(F.col("n_reports") >= MIN_CONGESTED_REPORTS)
        .filter(F.col("mean_spd") < CONGESTED_BELOW_MPH)
        .withColumn("opens", F.when(~is_consecutive, start))
        .select(
            *CELL_KEY,
            "n_reports",
            F.max("opens").over(running_window).alias("start_time"),
        )
    )


def _journey_struct(
    depart_time: Column, travel_seconds: Column, n_measured: Column
) -> Column:
    return F.struct(
        depart_time.alias("depart_time"),
        travel_seconds.alias("travel_seconds"),
        n_measured.alias("n_measured"),
    )
