"""Analyses of the feed in arrival order, using the maximum event time seen so far as the watermark.

An average-speed control with no allowed lateness closes a pass as soon as the watermark is more
than the maximum gap past its last report. A report joins its track's open pass if it is within that
gap of any report already in the pass. Otherwise it starts a new pass, unless it is *expired* (at
least the maximum gap behind the watermark), in which case it is dropped.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.functions.numbers import difference
from milepost.functions.road import has_valid_direction, in_zone
from milepost.operators.joins import lookup_join
from milepost.operators.measures import (
    Measures,
    aggregate_exprs,
    combine_exprs,
    contribution_exprs,
    max_measure,
    min_measure,
)
from milepost.operators.ranking import top_n_per_group
from milepost.operators.sequences import with_running_aggregates
from milepost.operators.spans import merge_spans
from milepost.plans.zones import assess_passes, build_fines, pass_measures
from milepost.rules import CONTROL_ZONE, Zone
from milepost.schema import TRACK_KEY
from milepost.sources.scratch import materialize

# Maximum number of late reports (older than their pass) that one task handles per iteration.
LATE_REPORTS_PER_ITERATION = 1000

_PASS_KEY = (*TRACK_KEY, "opened_by")


def with_newest_time(
    reports: DataFrame, initial_watermark: int | None = None
) -> DataFrame:
    """Add ``newest_time``, the watermark just after each report arrives.

    ``initial_watermark`` is the maximum event time of the reports that arrived before this batch.
    """
    watermarked = with_running_aggregates(
        reports, (), ["arrival_no"], {"newest_time": max_measure("time")}
    )
    return watermarked.withColumn(
        "newest_time", F.greatest("newest_time", F.lit(initial_watermark)).cast("int")
    )


def is_expired(zone: Zone = CONTROL_ZONE) -> Column:
    """Return whether a report is too far behind its ``newest_time`` to start a pass."""
    return difference("newest_time", "time") >= zone.max_gap_seconds


def profile_lateness(
    reports: DataFrame, delays: Sequence[int] = (0, 1, 30, 60, 300, 900)
) -> DataFrame:
    """Count the reports a streaming job would drop, per highway and watermark delay in seconds."""
    lateness = difference("newest_time", "time")
    late_counts = (
        F.struct(
            F.lit(delay).alias("wait_seconds"),
            F.count_if(lateness > delay).alias("n_late"),
        )
        for delay in delays
    )
    return (
        with_newest_time(reports)
        .groupBy("xway")
        .agg(F.count("*").alias("n_reports"), F.array(*late_counts).alias("outcomes"))
        .select("xway", "n_reports", F.inline("outcomes"))
        .withColumn("late_share", F.col("n_late") / F.col("n_reports"))
        .select("xway", "wait_seconds", "n_reports", "n_late", "late_share")
    )


def to_partial_passes(watermarked: DataFrame, zone: Zone = CONTROL_ZONE) -> DataFrame:
    """Convert each zone report, which must include ``newest_time``, into its own partial pass."""
    return watermarked.select(
        *TRACK_KEY, *contribution_exprs(_arrival_pass_measures(zone))
    )


def build_passes_by_arrival(
    partials: DataFrame, zone: Zone = CONTROL_ZONE
) -> DataFrame:
    """Merge partial passes into passes, which can be fed back with later partials to extend them.

    Only unexpired reports can open a pass or keep it open, so they alone determine when each pass
    is open. Every report is then assigned to the pass that was open when it arrived.
    """
    partials = materialize(partials)
    max_gap = zone.max_gap_seconds
    timeline = partials.withColumn("is_piece", F.lit(1)).unionByName(
        materialize(_find_pass_starts(partials, max_gap)), allowMissingColumns=True
    )
    assigned = materialize(
        with_running_aggregates(
            timeline,
            TRACK_KEY,
            ("arrival_no", "is_piece"),
            {"last": max_measure("opening")},
        )
        .filter(
            (F.col("is_piece") == 1)
            & (difference("newest_time", "last.end_time") <= max_gap)
        )
        .select(*partials.columns, "last.opened_by", "last.earliest")
    )
    members = reduce(DataFrame.unionByName, _members(assigned, max_gap))
    return (
        members.groupBy(*_PASS_KEY)
        .agg(*combine_exprs(_arrival_pass_measures(zone)))
        .drop("opened_by")
    )


def build_fines_by_arrival(passes: DataFrame, zone: Zone = CONTROL_ZONE) -> DataFrame:
    """Build fines for these passes, timing those with no valid direction by first arrivals."""
    endpoint_times = {
        f"{end}_first": F.when(has_valid_direction(), F.col(f"{end}_first")).otherwise(
            F.col(f"{end}.time")
        )
        for end in ("west", "east")
    }
    return build_fines(assess_passes(passes.withColumns(endpoint_times), zone))


def avg_speed_fines_by_arrival(
    reports: DataFrame, zone: Zone = CONTROL_ZONE
) -> DataFrame:
    """Compute fines with no allowed lateness. Only zone reports advance the watermark."""
    partials = to_partial_passes(with_newest_time(reports.filter(in_zone(zone))), zone)
    return build_fines_by_arrival(build_passes_by_arrival(partials, zone), zone)


def _arrival_pass_measures(zone: Zone) -> Measures:
    arrival = F.struct("arrival_no", "time")
    return {
        "arrival_no": min_measure("arrival_no"),
        "newest_time": min_measure("newest_time"),
        "time": min_measure("time"),
        "end_time": max_measure("time"),
        "west": min_measure(F.when(F.col("seg") == zone.first_seg, arrival)),
        "east": min_measure(F.when(F.col("seg") == zone.last_seg, arrival)),
        **pass_measures(zone),
    }


def _find_pass_starts(partials: DataFrame, max_gap: int) -> DataFrame:
    """Find the arrival that opens each pass, pre-aggregating by track and watermark second."""
    opener_measures = {"opener": min_measure(F.struct("arrival_no", "time"))}
    spans = (
        partials.filter(difference("newest_time", "end_time") < max_gap)
        .groupBy(*TRACK_KEY, F.col("newest_time").alias("start_time"))
        .agg(F.max("end_time").alias("end_time"), *aggregate_exprs(opener_measures))
    )
    pass_start = F.expr(
        "struct(opener.arrival_no AS opened_by, opener.time AS earliest, end_time)"
    )
    return merge_spans(spans, TRACK_KEY, max_gap, opener_measures).select(
        *TRACK_KEY,
        "opener.arrival_no",
        F.lit(0).alias("is_piece"),
        pass_start.alias("opening"),
    )


def _members(assigned: DataFrame, max_gap: int) -> Iterator[DataFrame]:
    """Yield the partials accepted into their assigned pass, given its current ``earliest`` time.

    Partials at or after that time are always accepted. An older one is accepted if it is within
    ``max_gap`` of it, which extends the pass backwards and may admit even older ones. These late
    partials are therefore processed in arrival order, in bounded batches.
    """
    columns = ["arrival_no", *assigned.drop("arrival_no", "earliest").columns]
    is_late = F.col("time") < F.col("earliest")
    initial_steps = F.array(F.expr("struct(opened_by AS arrival_no, earliest AS time)"))

    def extend_pass_start(steps: Column, partial: Column) -> Column:
        gap = difference(F.element_at(steps, -1).time, partial.time)
        step = F.struct(
            partial.arrival_no.alias("arrival_no"), partial.time.alias("time")
        )
        return F.when(gap.between(1, max_gap), F.array_append(steps, step)).otherwise(
            steps
        )

    def is_accepted(partial: Column) -> Column:
        return F.exists(
            "steps",
            lambda s: (s.arrival_no <= partial.arrival_no)
            & (difference(s.time, partial.time) <= max_gap),
        )

    while True:
        yield assigned.filter(~is_late).select(columns)
        late = assigned.filter(is_late)
        within_gap = late.filter(difference("earliest", "time") <= max_gap)
        first_arrivals = within_gap.groupBy(*_PASS_KEY).agg(
            F.min("arrival_no").alias("first")
        )
        candidates = lookup_join(late, first_arrivals, _PASS_KEY).filter(
            "arrival_no >= first"
        )
        batches = materialize(
            top_n_per_group(
                candidates,
                _PASS_KEY,
                ["arrival_no"],
                LATE_REPORTS_PER_ITERATION,
                "place",
            )
            .groupBy(*_PASS_KEY, "earliest")
            .agg(F.sort_array(F.collect_list(F.struct(*columns))).alias("pieces"))
            .withColumn(
                "steps", F.aggregate("pieces", initial_steps, extend_pass_start)
            )
        )
        yield batches.select(F.inline(F.filter("pieces", is_accepted)))

        unfinished = batches.filter(
            F.size("pieces") == LATE_REPORTS_PER_ITERATION
        ).select(
            *_PASS_KEY,
            F.element_at("pieces", -1).arrival_no.alias("done"),
            F.element_at("steps", -1).time.alias("earliest"),
        )
        if unfinished.isEmpty():
            return
        remaining = lookup_join(late.drop("earliest"), unfinished, _PASS_KEY).filter(
            "arrival_no > done"
        )
        assigned = materialize(remaining.drop("done"))
