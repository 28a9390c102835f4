"""Average-speed control.

A *pass* is a gap-based session of a track's reports inside the zone. It is *complete* if it has a
report from every segment, in any order, and *fined* if it is complete and the mean of its reported
speeds reaches the limit.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from milepost.functions.numbers import difference
from milepost.functions.road import in_zone
from milepost.operators.joins import lookup_join
from milepost.operators.measures import (
    Measure,
    Measures,
    bits,
    contribution_exprs,
    count,
    distinct_values,
    max_measure,
    min_measure,
    total,
)
from milepost.operators.sequences import with_running_aggregates
from milepost.operators.sizing import estimate_partition_count
from milepost.operators.spans import merge_spans, build_partial_sessions, sessionize
from milepost.rules import (
    CONTROL_ZONE,
    EASTBOUND,
    MAX_GAP_SECONDS,
    NUM_SEGMENTS,
    WESTBOUND,
    Zone,
)
from milepost.schema import TRACK_KEY
from milepost.sources.scratch import materialize

FINE_COLUMNS = ("time1", "time2", *TRACK_KEY, "avg_spd")

# Up to this zone length, visited segments fit in one integer bitmask, which aggregates fastest.
_MAX_MASK_LENGTH = 64


def speed_measures() -> Measures:
    """Return the count and sum measures needed to compute a mean speed."""
    return {"n_reports": count(), "spd_sum": total("spd")}


def pass_measures(zone: Zone = CONTROL_ZONE) -> Measures:
    """Return the speed and segment coverage measures needed to assess a pass."""
    zone_bounds = F.lit(zone.first_seg), F.lit(zone.last_seg)
    return {
        **speed_measures(),
        **_coverage_measures(*zone_bounds, zone.length, "time", "time"),
    }


def assess_passes(passes: DataFrame, zone: Zone = CONTROL_ZONE) -> DataFrame:
    """Add metrics and the ``complete``, ``fast`` and ``fined`` flags from ``pass_measures``."""
    avg_spd = F.col("avg_spd")
    is_complete = F.col("n_segs") == zone.length
    is_fast = (
        avg_spd >= zone.limit_mph if zone.fine_at_limit else avg_spd > zone.limit_mph
    )
    return _with_pass_metrics(passes).withColumns(
        {"complete": is_complete, "fast": is_fast, "fined": is_complete & is_fast}
    )


def build_passes(
    reports: DataFrame,
    zone: Zone = CONTROL_ZONE,
    sample: DataFrame | None = None,
    **extra_measures: Measure
) -> DataFrame:
    """Return every assessed pass with its ``start_time``, ``end_time`` and any extra measures."""
    measures = {**pass_measures(zone), **extra_measures}
    sample = sample and sample.filter(in_zone(zone))
    passes = sessionize(
        reports.filter(in_zone(zone)), TRACK_KEY, zone.max_gap_seconds, measures, sample
    )
    return assess_passes(passes, zone)


def build_fines(assessed_passes: DataFrame) -> DataFrame:
    """Return a fine record for each assessed pass flagged as ``fined``."""
    return assessed_passes.filter("fined").select(*FINE_COLUMNS)


def avg_speed_fines(
    reports: DataFrame, zone: Zone = CONTROL_ZONE, sample: DataFrame | None = None
) -> DataFrame:
    """Return one fine for every complete pass whose average speed violates the limit."""
    return build_fines(build_passes(reports, zone, sample))


def zone_passes(reports: DataFrame, zone: Zone = CONTROL_ZONE) -> DataFrame:
    """Return every pass, fined or not, with its metrics and verdict."""
    verdict = F.when(F.col("fined"), "fined").when(F.col("complete"), "legal")
    return build_passes(reports, zone).select(
        *TRACK_KEY,
        "start_time",
        "end_time",
        "n_reports",
        "n_segs",
        "avg_spd",
        "west_time",
        "east_time",
        verdict.otherwise("incomplete").alias("verdict"),
    )


def segment_visits(reports: DataFrame, copies: int = 1) -> DataFrame:
    """Sessionize reports into visits per track and segment, partitioned by track.

    A pass through any zone can be built by merging whole visits. When many zones overlap, this
    allows replicating visits per zone after the shuffle instead of replicating reports before it.
    The partition count is sized for the given number of ``copies`` of each visit.
    """
    spark = reports.sparkSession
    n_reports = reports.count()
    n_partitions = estimate_partition_count(spark, n_reports)
    visits = build_partial_sessions(
        reports, (*TRACK_KEY, "seg"), MAX_GAP_SECONDS, speed_measures(), n_partitions
    )
    return visits.repartition(
        estimate_partition_count(spark, n_reports * copies), *TRACK_KEY
    )


def multi_zone_fines(reports: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute average-speed fines for every ``zone_id, first_seg, last_seg, limit_mph`` row.

    Zones are independent, so a report counts in each zone that covers its segment.
    """
    length = F.col("length")
    zones = zones.withColumn("length", difference("last_seg", "first_seg") + 1).filter(
        length > 0
    )
    max_length = zones.agg(F.max(length)).first()[0] or 0
    if max_length > NUM_SEGMENTS:
        # A zone longer than the number of distinct reported segments cannot have a complete pass.
        max_length = reports.select("seg").distinct().count()
        zones = zones.filter(length <= max_length)

    zone_segments = zones.withColumn(
        "seg", F.explode(F.sequence("first_seg", "last_seg"))
    )
    zone_measures = {
        **_coverage_measures(
            F.col("first_seg"), F.col("last_seg"), max_length, "start_time", "end_time"
        ),
        "zone_length": max_measure(length),
        "zone_limit": max_measure("limit_mph"),
    }
    zone_reports = lookup_join(reports, zone_segments.select("seg"), ["seg"], "semi")
    max_overlap = (
        zone_segments.groupBy("seg").count().agg(F.max("count")).first()[0] or 1
    )
    visits = lookup_join(
        segment_visits(zone_reports, copies=max_overlap), zone_segments, ["seg"]
    )
    passes = merge_spans(
        visits.select("*", *contribution_exprs(zone_measures)),
        (*TRACK_KEY, "zone_id"),
        MAX_GAP_SECONDS,
        {**speed_measures(), **zone_measures},
    )
    return (
        _with_pass_metrics(passes)
        .filter(F.col("n_segs") == F.col("zone_length"))
        .filter(F.col("avg_spd") >= F.col("zone_limit"))
        .select("zone_id", *FINE_COLUMNS)
    )


def fine_evidence(reports: DataFrame, zone: Zone = CONTROL_ZONE) -> DataFrame:
    """Return the reports of every fined pass, numbered within the pass by time and arrival order.

    Each fine is sorted into its track's timeline just before its first report, so one running
    aggregation both numbers the reports and forward-fills the fine. A pass for a shared vehicle id
    can last for hours and is numbered in parallel like any other hot key.
    """
    track_window = Window.partitionBy(*TRACK_KEY).orderBy("start_time")
    n_earlier = F.sum("n_reports").over(track_window) - F.col("n_reports")
    fine = F.struct("end_time", "time1", "time2", n_earlier.alias("n_earlier"))
    fines = materialize(
        build_passes(reports, zone)
        .withColumn("opens", fine)
        .filter("fined")
        .select(
            *TRACK_KEY,
            F.col("start_time").alias("time"),
            F.lit(0).alias("is_report"),
            "opens",
        )
    )
    timeline = (
        reports.filter(in_zone(zone))
        .withColumn("is_report", F.lit(1))
        .unionByName(fines, allowMissingColumns=True)
    )
    running_measures = {"n_so_far": total("is_report"), "fine": max_measure("opens")}
    return (
        with_running_aggregates(
            timeline, TRACK_KEY, ("time", "is_report", "arrival_no"), running_measures
        )
        .filter((F.col("is_report") == 1) & (F.col("time") <= F.col("fine.end_time")))
        .select(
            *TRACK_KEY,
            "fine.time1",
            "fine.time2",
            (F.col("n_so_far") - F.col("fine.n_earlier")).alias("report_no"),
            "arrival_no",
            "time",
            "seg",
            "pos",
            "spd",
        )
    )


def _coverage_measures(
    first_seg: Column, last_seg: Column, max_length: int, start_col: str, end_col: str
) -> Measures:
    """Return measures for a pass's visited segments and first and last times at each zone end."""
    seg = F.col("seg")
    return {
        "segs": (
            bits(seg - first_seg)
            if max_length <= _MAX_MASK_LENGTH
            else distinct_values(seg)
        ),
        "west_first": min_measure(F.when(seg == first_seg, F.col(start_col))),
        "west_last": max_measure(F.when(seg == first_seg, F.col(end_col))),
        "east_first": min_measure(F.when(seg == last_seg, F.col(start_col))),
        "east_last": max_measure(F.when(seg == last_seg, F.col(end_col))),
    }


def _with_pass_metrics(passes: DataFrame) -> DataFrame:
    """Add pass metrics, timed by the first entry-segment and last exit-segment reports."""
    is_array = isinstance(passes.schema["segs"].dataType, ArrayType)
    west_time = F.when(F.col("dir") == WESTBOUND, F.col("west_last")).otherwise(
        F.col("west_first")
    )
    east_time = F.when(F.col("dir") == EASTBOUND, F.col("east_last")).otherwise(
        F.col("east_first")
    )
    return passes.withColumns(
        {
            "n_segs": F.size("segs") if is_array else F.bit_count("segs"),
            "avg_spd": F.col("spd_sum") / F.col("n_reports"),
            "west_time": west_time,
            "east_time": east_time,
            "time1": F.least(west_time, east_time),
            "time2": F.greatest(west_time, east_time),
        }
    )
