"""Estimation of a vehicle's true position and speed by cross-checking two sensors.

Positions are precise but may be frozen or outliers. The speedometer is stable but may read low.
Positions corroborated by an adjacent report are used to calibrate the speedometer, and the
remaining positions are estimated by dead reckoning from the calibrated speeds.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from milepost.functions.numbers import HOUR, difference, wide
from milepost.functions.road import direction_sign, on_travel_lane
from milepost.operators.joins import lookup_join
from milepost.operators.sizing import estimate_partition_count
from milepost.operators.slicing import SLICE, slice_groups
from milepost.plans.quality import deduplicate, in_range
from milepost.rules import FEET_PER_MILE
from milepost.schema import TRACK_KEY
from milepost.sources.scratch import materialize

FEET_PER_SECOND_AT_1_MPH = FEET_PER_MILE / HOUR

# Reports further apart than this are treated as unrelated.
MAX_STEP_SECONDS = 120
# Three reports within this interval indicate multiple devices sharing an ID.
CROWDED_SECONDS = 45
# An unchanged position is frozen if the vehicle reports at least this speed.
MOVING_MPH = 10
# A step is plausible if its distance is within these tolerances of what its endpoint speeds imply.
STEP_TOLERANCE_SHARE = 0.5
STEP_TOLERANCE_FEET = 300
# Speedometer calibration uses the steady steps within this many rows on either side, if they cover
# the minimum distance. A step is steady if its lower speed is at least this fraction of the higher.
CALIBRATION_STEPS = 4
MIN_CALIBRATION_FEET = FEET_PER_MILE
STEADY_SHARE = 0.8

_ODOMETRY_COLUMNS = ("no", "leg", "odometer")
_ANCHOR_SIDES = ("earlier", "later")
_ORDER_COLUMNS = ("time", "pos", "arrival_no")
_REPORT_COLUMNS = ("arrival_no", *TRACK_KEY, "time", "pos", "spd")
_ASSESSMENT_COLUMNS = ("mph", "scale", "good", "shared", "frozen", "anchor")


def smooth_tracks(reports: DataFrame) -> DataFrame:
    """Deduplicate reports and add ``est_pos``, ``est_spd`` and ``quality``.

    ``quality`` is ``good`` if an adjacent report corroborates the position. ``frozen`` and
    ``stray`` positions are dead-reckoned from the nearest good ones, at any distance. A position is
    left unchanged if its ID is ``shared`` by several devices, and is ``unverified`` if no
    contiguous sequence of reports connects it to a good one.
    """
    spark = reports.sparkSession
    n_reports = reports.count()
    partitions = estimate_partition_count(spark, n_reports)
    sliced = slice_groups(reports, TRACK_KEY, _ORDER_COLUMNS, partitions=partitions)
    if not sliced.cuts:
        return _smooth_whole_tracks(reports, partitions)
    is_hot = sliced.is_hot().eqNullSafe(True)
    smoothed_non_hot = _smooth_whole_tracks(reports.filter(~is_hot), partitions)
    return smoothed_non_hot.unionByName(_smooth_sliced_tracks(reports.filter(is_hot)))


def _smooth_whole_tracks(reports: DataFrame, partitions: int) -> DataFrame:
    """Deduplicate and smooth tracks that fit in one task, using a single shuffle."""
    window = Window.partitionBy(*TRACK_KEY).orderBy(*_ORDER_COLUMNS)
    deduplicated = deduplicate(reports.repartition(partitions, *TRACK_KEY))
    return _estimate_from_anchors(
        _with_anchors(
            _with_calibration(_with_steps(deduplicated, window), window), window
        )
    )


def _smooth_sliced_tracks(reports: DataFrame) -> DataFrame:
    """Smooth hot tracks in slices, using scratch tables to propagate anchors between slices."""
    deduplicated = materialize(deduplicate(reports))
    partitions = estimate_partition_count(reports.sparkSession, deduplicated.count())
    overlap = CALIBRATION_STEPS + 2
    sliced = slice_groups(
        deduplicated, TRACK_KEY, _ORDER_COLUMNS, overlap, overlap, partitions=partitions
    )
    rows = _with_calibration(_with_steps(sliced.rows, sliced.window), sliced.window)
    rows = _with_anchors(rows.filter(sliced.is_own), sliced.window)
    if sliced.cuts:
        rows = materialize(
            rows.select(
                *_REPORT_COLUMNS,
                *_ASSESSMENT_COLUMNS,
                *_ODOMETRY_COLUMNS,
                *_ANCHOR_SIDES,
                SLICE
            )
        )
        rows = _with_anchors_of_other_slices(rows, sliced.is_hot())
    return _estimate_from_anchors(rows)


def _estimate_from_anchors(anchored: DataFrame) -> DataFrame:
    estimates = anchored.withColumns(
        {side: _dead_reckon_from(F.col(side)) for side in _ANCHOR_SIDES}
    )
    return estimates.select(*_REPORT_COLUMNS, *_estimate_columns())


def _with_steps(rows: DataFrame, window: WindowSpec) -> DataFrame:
    """Add duration, distance, speed and quality flags for the step from the previous report."""
    valid_spd = F.when(in_range("spd"), F.col("spd"))
    prev_spd = F.lag(valid_spd).over(window)
    next_spd = F.lead(valid_spd).over(window)
    prev_time = F.lag("time").over(window)
    next_time = F.lead("time").over(window)
    seconds = difference("time", prev_time)
    is_shared = (difference(next_time, prev_time) < CROWDED_SECONDS).eqNullSafe(True)
    steps = rows.withColumns(
        {
            "shared": is_shared,
            "seconds": F.when(
                seconds.between(1, MAX_STEP_SECONDS) & ~is_shared, seconds
            ),
            "feet": difference("pos", F.lag("pos").over(window)),
            "mph": F.coalesce(valid_spd, prev_spd, next_spd),
            "earlier_mph": prev_spd,
        }
    )
    feet_per_mph = F.col("seconds") * FEET_PER_SECOND_AT_1_MPH
    min_mph = F.least("mph", "earlier_mph")
    max_mph = F.greatest("mph", "earlier_mph")
    # Ramps lead away from the highway, so a step onto one has no minimum distance.
    min_feet = F.when(
        on_travel_lane(), min_mph * feet_per_mph * (1 - STEP_TOLERANCE_SHARE)
    ).otherwise(0)
    max_feet = max_mph * feet_per_mph * (1 + STEP_TOLERANCE_SHARE)
    in_tolerance = F.abs("feet").between(
        min_feet - STEP_TOLERANCE_FEET, max_feet + STEP_TOLERANCE_FEET
    )
    is_frozen = (
        F.isnotnull("seconds") & (F.col("feet") == 0) & (F.col("mph") >= MOVING_MPH)
    )
    is_steady = (
        on_travel_lane() & (min_mph >= MOVING_MPH) & (min_mph >= max_mph * STEADY_SHARE)
    )
    return steps.withColumns(
        {
            "frozen": is_frozen.eqNullSafe(True),
            "plausible": (in_tolerance & ~is_frozen).eqNullSafe(True),
            "steady": is_steady,
            "metered_feet": wide(F.rint(F.col("mph") * feet_per_mph)),
        }
    )


def _with_calibration(rows: DataFrame, window: WindowSpec) -> DataFrame:
    """Flag ``good`` positions and calibrate the speedometer against nearby positions.

    ``scale`` is the ratio of observed distance to odometer distance around the report.
    ``course`` is the sign of the latest movement, so wrong-way vehicles are also tracked.
    """
    calibration_window = window.rowsBetween(-CALIBRATION_STEPS, CALIBRATION_STEPS)
    observed_feet, metered_feet = (
        F.sum(F.when(F.col("plausible") & F.col("steady"), F.abs(name))).over(
            calibration_window
        )
        for name in ("feet", "metered_feet")
    )
    step_sign = F.when(
        F.col("plausible") & (F.abs("feet") > STEP_TOLERANCE_FEET), F.signum("feet")
    )
    is_corroborated = F.col("plausible") | F.lead("plausible", 1, False).over(window)
    return rows.withColumns(
        {
            "scale": F.when(
                metered_feet >= MIN_CALIBRATION_FEET, observed_feet / metered_feet
            ),
            "course": F.coalesce(
                step_sign, F.lead(step_sign).over(window), direction_sign()
            ),
            "good": is_corroborated & ~F.col("frozen") & ~F.col("shared"),
        }
    )


def _with_anchors(rows: DataFrame, window: WindowSpec) -> DataFrame:
    """Add ``_ODOMETRY_COLUMNS`` and the slice's nearest good reports, ``earlier`` and ``later``.

    ``odometer`` integrates the reported speeds and is only comparable within a contiguous ``leg``.
    """
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    odometry = {
        "no": F.count("*").over(running_window),
        "leg": F.count_if(F.isnull("metered_feet")).over(running_window),
        "odometer": F.coalesce(F.sum("metered_feet").over(running_window), F.lit(0)),
    }
    return (
        rows.withColumns(odometry)
        .withColumn(
            "anchor",
            F.when(
                F.col("good"), F.struct(*_ODOMETRY_COLUMNS, "pos", "scale", "course")
            ),
        )
        .withColumn("earlier", F.expr("lag(anchor) IGNORE NULLS").over(window))
        .withColumn("later", F.expr("lead(anchor) IGNORE NULLS").over(window))
    )


def _with_anchors_of_other_slices(rows: DataFrame, is_hot: Column) -> DataFrame:
    """Fill missing anchors from other slices, using one summary row per slice."""
    slice_window = Window.partitionBy(*TRACK_KEY).orderBy(SLICE)
    preceding = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    following = slice_window.orderBy(F.desc(SLICE)).rowsBetween(
        Window.unboundedPreceding, -1
    )

    def shift_anchor(anchor: Column, sign: int) -> Column:
        """Convert an anchor's odometry between slice-relative and track-relative values."""
        shifted_fields = (
            (anchor[name] + sign * F.col(name)).alias(name)
            for name in _ODOMETRY_COLUMNS
        )
        other_fields = (anchor[name].alias(name) for name in ("pos", "scale", "course"))
        return F.when(anchor.isNotNull(), F.struct(*shifted_fields, *other_fields))

    slice_id = F.col(SLICE).alias("part")
    totals = (F.max_by(name, "no").alias(name) for name in _ODOMETRY_COLUMNS)
    external_anchors = (
        rows.filter(is_hot)
        .groupBy(*TRACK_KEY, SLICE)
        .agg(F.min("anchor").alias("first"), F.max("anchor").alias("last"), *totals)
        .withColumns(
            {
                name: F.coalesce(F.sum(name).over(preceding), F.lit(0))
                for name in _ODOMETRY_COLUMNS
            }
        )
        .withColumn("last", F.max(shift_anchor(F.col("last"), 1)).over(preceding))
        .withColumn("first", F.min(shift_anchor(F.col("first"), 1)).over(following))
        .select(
            *TRACK_KEY,
            slice_id,
            *(shift_anchor(F.col(end), -1).alias(end) for end in ("last", "first"))
        )
    )
    joined = lookup_join(
        rows.select("*", slice_id),
        materialize(external_anchors),
        [*TRACK_KEY, "part"],
        "left",
    )
    return joined.withColumns(
        {
            "earlier": F.coalesce("earlier", "last"),
            "later": F.coalesce("later", "first"),
        }
    )


def _dead_reckon_from(good: Column) -> Column:
    """Estimate the position from a good report in the same leg, using the calibrated odometer."""
    distance = (F.col("odometer") - good.odometer) * F.coalesce(good.scale, F.lit(1))
    estimate = F.struct(
        (good.pos + distance * good.course).alias("pos"),
        F.abs(good.no - F.col("no")).alias("steps"),
        good.scale.alias("scale"),
    )
    return F.when((good.leg == F.col("leg")) & ~F.col("shared"), estimate)


def _estimate_columns() -> list[Column]:
    """Build the ``est_pos``, ``est_spd`` and ``quality`` columns.

    Good positions use the median of the reported position and both dead-reckoned estimates.
    Other positions are interpolated between the two estimates.
    """
    pos = F.col("pos")
    earlier = F.col("earlier")
    later = F.col("later")
    interpolated = earlier.pos + (later.pos - earlier.pos) * earlier.steps / (
        earlier.steps + later.steps
    )
    imputed = F.coalesce(interpolated, earlier.pos, later.pos)
    low = F.least(earlier.pos, later.pos)
    high = F.greatest(earlier.pos, later.pos)
    median = F.when(interpolated.isNotNull(), F.greatest(low, F.least(high, pos)))
    calibrated_spd = F.col("mph") * F.coalesce(
        "scale", earlier.scale, later.scale, F.lit(1)
    )
    quality = (
        F.when(F.col("good"), "good")
        .when(F.col("shared"), "shared")
        .when(F.col("frozen"), "frozen")
        .when(F.abs(imputed - pos) > STEP_TOLERANCE_FEET, "stray")
        .when(imputed.isNotNull(), "good")
        .otherwise("unverified")
    )
    return [
        F.coalesce(F.when(F.col("good"), median).otherwise(imputed), pos).alias(
            "est_pos"
        ),
        F.coalesce(F.when(~F.col("shared"), calibrated_spd), "spd").alias("est_spd"),
        quality.alias("quality"),
    ]
