"""Lookup, range and as-of joins whose cost stays linear under skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.functions.numbers import bucket
from milepost.operators.measures import Measure, Measures, aggregate_exprs
from milepost.operators.sequences import with_running_aggregates
from milepost.operators.slicing import SLICE, salt_hot_keys

# Lookup tables have only a few numeric columns, so this many rows take tens of megabytes.
MAX_BROADCAST_ROWS = 500_000
PERIOD_BUCKET_SECONDS = 300


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    partitions: int | None = None,
) -> DataFrame:
    """Join a large, possibly skewed DataFrame to a narrow lookup table with few rows per key.

    The lookup table is counted, so it should be cheap to compute. If small, it is broadcast.
    Otherwise hot keys are salted and both sides are shuffled, into ``partitions`` if given.
    ``how`` must specify an inner or left join.
    """
    if lookup.count() <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(lookup), list(key), how)
    salted, replicated = salt_hot_keys(rows, lookup, key)
    if partitions:
        salted, replicated = (
            side.repartition(partitions, *key, SLICE) for side in (salted, replicated)
        )
    return salted.join(replicated, [*key, SLICE], how).drop(SLICE)


def with_totals_in_period(
    periods: DataFrame, events: DataFrame, key: Sequence[str], measures: Measures
) -> DataFrame:
    """Add measures aggregated over each key's events from ``from_time`` to ``to_time``, inclusive.

    Measures are null for periods without events. Each event is compared only with the distinct
    periods for its key that overlap its five-minute bucket. ``periods`` is read more than once.
    """
    period_key = [*key, "from_time", "to_time"]
    start_bucket, end_bucket, event_bucket = (
        bucket(t, PERIOD_BUCKET_SECONDS) for t in ("from_time", "to_time", "time")
    )
    period_buckets = (
        periods.select(*period_key)
        .distinct()
        .withColumn("_bucket", F.explode(F.sequence(start_bucket, end_bucket)))
    )
    totals = (
        lookup_join(
            events.withColumn("_bucket", event_bucket),
            period_buckets,
            [*key, "_bucket"],
        )
        .filter(F.col("time").between(F.col("from_time"), F.col("to_time")))
        .groupBy(*period_key)
        .agg(*aggregate_exprs(measures))
    )
    return periods.join(totals, period_key, "left")


def with_totals_as_of(
    rows: DataFrame, events: DataFrame, key: Sequence[str], measures: Measures
) -> DataFrame:
    """Add measures over each key's events at or before the row's ``time``, or null if none exist.

    Taking the max of a struct whose first field is the time makes this an as-of join. Both inputs
    are unioned into one sorted timeline, which avoids a pairwise join of rows and events.
    """
    measure_inputs = [
        measure.value.alias(f"_{name}") for name, measure in measures.items()
    ]
    timeline = rows.withColumn("_asks", F.lit(1)).unionByName(
        events.select(*key, "time", *measure_inputs, F.lit(0).alias("_asks")),
        allowMissingColumns=True,
    )
    running_measures = {
        name: Measure(F.col(f"_{name}"), m.combine) for name, m in measures.items()
    }
    return (
        with_running_aggregates(timeline, key, ("time", "_asks"), running_measures)
        .filter(F.col("_asks") == 1)
        .select(*rows.columns, *measures)
    )
