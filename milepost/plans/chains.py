"""Link vehicle stops into causal chains to identify pile-ups and queues."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milepost.functions.numbers import bucket, wide
from milepost.functions.road import has_valid_direction, directed_position
from milepost.operators.graphs import find_forest_roots
from milepost.plans.stops import stop_episodes
from milepost.rules import FEET_PER_MILE
from milepost.schema import ROAD_KEY, STOP_KEY
from milepost.sources.scratch import materialize

# Each block width must evenly divide the next.
BLOCK_SECONDS = (1, 8, 64, 512)


def accident_chains(
    reports: DataFrame, max_distance_feet: int = 2 * FEET_PER_MILE
) -> DataFrame:
    """Return each stop with the root stop of its chain and its depth in that chain.

    A stop's parent is another vehicle's stop that started earlier, was still active and was at most
    ``max_distance_feet`` ahead. Candidates rank by latest start, then nearest, then lowest id.
    """
    stops = materialize(
        stop_episodes(reports).select(
            *STOP_KEY, "end_time", F.struct(*STOP_KEY).alias("node")
        )
    )
    roots = find_forest_roots(
        _find_parent_stops(stops.filter(has_valid_direction()), max_distance_feet)
    )
    root = F.coalesce("root", "node")
    return stops.join(roots, "node", "left").select(
        *STOP_KEY,
        *(root[name].alias(f"root_{name}") for name in ("vid", "pos", "start_time")),
        F.coalesce("depth", F.lit(0)).alias("depth"),
    )


def _find_parent_stops(stops: DataFrame, max_distance: int) -> DataFrame:
    """Find each ``node``'s ``parent`` without a quadratic self-join of the stops in a queue.

    Each stop's active interval is decomposed into a few aligned time blocks, and a new stop probes
    the one block of each width that contains its start time. The road is bucketed into stretches of
    ``max_distance``, so the search range is the rest of the stop's own stretch and the start of the
    next. Each block and stretch is scanned from both ends, and the probe reads the running best
    candidate.
    """
    x = F.col("x")
    is_next_stretch = F.col("side") == 1
    stops = stops.withColumns(
        {"x": directed_position(), "side": F.explode(F.lit([0, 1]))}
    )
    partition_cols = (*ROAD_KEY, "stretch", "side", "width", "block")
    probes = stops.select(
        *ROAD_KEY,
        (bucket(x, max_distance) + F.col("side")).alias("stretch"),
        "side",
        F.inline(
            F.array(
                *(
                    _block_struct(width, bucket("start_time", width))
                    for width in BLOCK_SECONDS
                )
            )
        ),
        F.when(is_next_stretch, x + max_distance).otherwise(-x).alias("swept"),
        F.col("node").alias("searcher"),
    )
    priority = F.struct(
        "start_time", (-x).alias("near"), F.bitwise_not("vid").alias("low"), "node"
    )
    candidates = stops.select(
        *ROAD_KEY,
        bucket(x, max_distance).alias("stretch"),
        "side",
        F.inline(_covering_blocks(wide("start_time") + 1, wide("end_time") + 1)),
        F.when(is_next_stretch, x).otherwise(-x).alias("swept"),
        priority.alias("merit"),
    )

    # A vehicle has at most one active stop, so if the best candidate is its own, the second is not.
    preceding = (
        Window.partitionBy(*partition_cols)
        .orderBy("swept", F.isnotnull("searcher"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    runner_up = F.when(
        F.isnotnull("merit") & F.isnotnull("best"), F.least("merit", "best")
    )
    is_same_vehicle = F.col("best.node.vid") == F.col("searcher.vid")
    return (
        probes.unionByName(candidates, allowMissingColumns=True)
        .withColumn("best", F.max("merit").over(preceding))
        .withColumn(
            "choice",
            F.when(is_same_vehicle, F.max(runner_up).over(preceding)).otherwise(
                F.col("best")
            ),
        )
        .filter(F.isnotnull("searcher") & F.isnotnull("choice"))
        .groupBy(F.col("searcher").alias("node"))
        .agg(F.max("choice").node.alias("parent"))
    )


def _covering_blocks(start: Column, end: Column) -> Column:
    """Decompose the interval ``[start, end)``, in seconds, into the fewest aligned blocks."""

    def block_range(width: int) -> tuple[Column, Column]:
        return bucket(start + (width - 1), width), bucket(end, width)

    def build_blocks(width: int, first: Column, stop: Column) -> Column:
        indices = F.when(first < stop, F.sequence(first, stop - 1)).otherwise(F.array())
        return F.transform(indices, lambda index: _block_struct(width, index))

    parts = [build_blocks(BLOCK_SECONDS[-1], *block_range(BLOCK_SECONDS[-1]))]
    for width, next_width in pairwise(BLOCK_SECONDS):
        first, stop = block_range(width)
        covered_from, covered_to = (
            index * (next_width // width) for index in block_range(next_width)
        )
        parts.append(build_blocks(width, first, F.least(stop, covered_from)))
        parts.append(build_blocks(width, F.greatest(covered_from, covered_to), stop))
    return F.concat(*parts)


def _block_struct(width: int, index: Column) -> Column:
    return F.struct(F.lit(width).alias("width"), index.alias("block"))
