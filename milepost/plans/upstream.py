"""Accident warnings for upstream traffic.

An alert triggers a warning for every report from another vehicle on the same road that occurs
within the next minute and is at most five miles upstream of the alert's position.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from milepost.functions.numbers import bucket, difference, wide
from milepost.functions.road import has_valid_direction, directed_position
from milepost.operators.joins import lookup_join
from milepost.operators.measures import aggregate_exprs, bits
from milepost.operators.sequences import following
from milepost.operators.sizing import estimate_partition_count
from milepost.operators.slicing import SLICE, salt_hot_keys
from milepost.plans.stops import with_frames
from milepost.rules import FEET_PER_MILE
from milepost.schema import ROAD_KEY, TRACK_KEY
from milepost.sources.scratch import materialize

WARNING_SECONDS = 60
WARNING_FEET = 5 * FEET_PER_MILE


def nearest_accident_ahead(reports: DataFrame) -> DataFrame:
    """Return the nearest alert ahead of each report that receives a warning.

    Ties are broken by latest alert time, then lowest vehicle id. Reports and active alerts are
    unioned, partitioned by road and second, and scanned against the direction of travel, so the
    cost does not depend on how many alerts are in range of a report.
    """
    reports = reports.filter(has_valid_direction())
    traffic = reports.select(
        "arrival_no", *TRACK_KEY, "time", directed_position().alias("x")
    )
    traffic, alerts = salt_hot_keys(
        traffic, _alerts_by_second(reports), (*ROAD_KEY, "time")
    )

    ahead_window = (
        Window.partitionBy("time", *ROAD_KEY, SLICE)
        .orderBy(F.desc("x"), F.asc_nulls_last("alert.time"), F.desc("alert.vid"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # If the nearest alert is the vehicle's own, fall back to the nearest from another vehicle.
    nearest = F.col("nearest")
    superseded_alert = F.when(F.col("alert.vid") != nearest.vid, nearest)
    fallback_alert = F.last(superseded_alert, ignorenulls=True).over(ahead_window)
    return (
        traffic.unionByName(alerts, allowMissingColumns=True)
        .withColumn("nearest", F.last("alert", ignorenulls=True).over(ahead_window))
        .withColumn(
            "warner",
            F.when(nearest.vid != F.col("vid"), nearest).otherwise(fallback_alert),
        )
        .withColumn("distance", directed_position("warner.pos") - F.col("x"))
        .filter(F.isnull("alert") & (F.col("distance") <= WARNING_FEET))
        .select(
            "arrival_no",
            *TRACK_KEY,
            F.col("time").cast("int"),
            F.col("warner.vid").alias("accident_vid"),
            F.col("warner.pos").alias("accident_pos"),
            F.col("warner.time").alias("alert_time"),
            F.col("distance").cast("int"),
        )
    )


def first_warnings(
    reports: DataFrame, alerts: DataFrame, n_reports: int | None = None
) -> DataFrame:
    """Return the earliest warning time per track and ``accident_pos`` for the given alerts.

    Both sides are pre-aggregated, so the join yields a bounded number of rows per warning. Alerts
    are reduced to the min and max vehicle id per position and second, then, for each minute, to a
    stop's last alert before that minute and its first alert within it. Reports are filtered to
    cells with an active alert and reduced to the min and max position per track, second and
    five-mile bucket. The reports are scanned once, plus an initial count unless ``n_reports`` is
    given.
    """
    accident_x = directed_position("accident_pos")
    alert_time = wide("alert_time")
    pos_bucket = bucket(accident_x, WARNING_FEET)
    periods = F.sequence(
        bucket(alert_time + 1, WARNING_SECONDS), bucket(alert_time, WARNING_SECONDS) + 1
    )
    is_earlier = bucket(alert_time, WARNING_SECONDS) < F.col("period")
    alert_cells = materialize(
        alerts.filter(has_valid_direction())
        .groupBy(
            *ROAD_KEY,
            F.col("pos").alias("accident_pos"),
            F.col("time2").alias("alert_time"),
        )
        .agg(F.min("vid").alias("low_vid"), F.max("vid").alias("high_vid"))
        .withColumn(
            "own_vid", F.when(F.col("low_vid") == F.col("high_vid"), F.col("low_vid"))
        )
        .withColumn("period", F.explode(periods))
        .groupBy(*ROAD_KEY, "accident_pos", "own_vid", "period")
        .agg(
            F.max(F.when(is_earlier, alert_time + WARNING_SECONDS)).alias(
                "fresh_until"
            ),
            F.min(F.when(~is_earlier, alert_time + 1)).alias("fresh_from"),
        )
    ).withColumn("stretch", F.explode(F.array(pos_bucket - 1, pos_bucket)))
    cell_key = [*ROAD_KEY, "period", "stretch"]
    n_partitions = estimate_partition_count(
        reports.sparkSession, n_reports or reports.count()
    )
    bucketed_reports = reports.filter(has_valid_direction()).select(
        *TRACK_KEY,
        "time",
        "pos",
        bucket("time", WARNING_SECONDS).alias("period"),
        bucket(directed_position(), WARNING_FEET).alias("stretch"),
    )
    traffic = (
        _filter_to_matching_cells(bucketed_reports, alert_cells, n_partitions)
        .repartition(n_partitions, *cell_key)
        .groupBy(*cell_key, "vid", "time")
        .agg(
            F.min(directed_position()).alias("rear"),
            F.max(directed_position()).alias("front"),
        )
    )
    rear_in_range, front_in_range = (
        difference(accident_x, pos_col).between(0, WARNING_FEET)
        for pos_col in ("rear", "front")
    )
    is_active = (F.col("time") <= F.col("fresh_until")) | (
        F.col("time") >= F.col("fresh_from")
    )
    is_other_vehicle = ~F.col("own_vid").eqNullSafe(F.col("vid"))
    return (
        traffic.join(alert_cells.repartition(n_partitions, *cell_key), cell_key)
        .filter((rear_in_range | front_in_range) & is_active & is_other_vehicle)
        .groupBy(*TRACK_KEY, "accident_pos")
        .agg(F.min("time").alias("warn_time"))
    )


def _filter_to_matching_cells(
    df: DataFrame, alert_cells: DataFrame, n_partitions: int
) -> DataFrame:
    """Keep the rows that match ``alert_cells`` on road, ``stretch`` and ``period``.

    Periods are packed into a bitmask, so the lookup can be broadcast even for a large network.
    """
    join_key = [*ROAD_KEY, "stretch", "block"]
    block = bucket("period", 64).alias("block")
    bit_index = F.pmod("period", F.lit(64)).cast("int")
    period_masks = (
        alert_cells.select("*", block)
        .groupBy(*join_key)
        .agg(*aggregate_exprs({"periods": bits(bit_index)}))
    )
    joined = lookup_join(
        df.select("*", block),
        materialize(period_masks),
        join_key,
        partitions=n_partitions,
    )
    return joined.filter(F.bit_get("periods", bit_index) == 1).select(df.columns)


def _alerts_by_second(reports: DataFrame) -> DataFrame:
    """Explode each alert into one row per second until it expires or its stop alerts again."""
    frames = with_frames(
        reports, next_time=following("time"), next_pos=following("pos")
    )
    next_alert_time = F.when(F.col("next_pos") == F.col("pos"), F.col("next_time"))
    active_from = wide("time") + 1
    active_until = F.least(wide("time") + WARNING_SECONDS, next_alert_time)
    return frames.filter(F.col("stationary") & (active_from <= active_until)).select(
        *ROAD_KEY,
        directed_position().alias("x"),
        F.struct("vid", "pos", "time").alias("alert"),
        F.explode(F.sequence(active_from, active_until)).alias("time"),
    )
