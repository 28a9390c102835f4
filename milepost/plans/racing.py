"""Detect groups of vehicles that speed together.

Two vehicles co-occur when both speed in the same segment-minute (the ``scene`` column). They are
*partners* if they co-occur in enough distinct minutes. A self-join on segment-minute would be
quadratic on hot keys, so partners are found with an exact set-similarity join:

* Vehicles with identical sets of segment-minutes form one *convoy* and are compared once.
* Each convoy's busiest segment-minutes are skipped during candidate generation, since partners must
  also share a rarer one (prefix filtering; Chaudhuri et al., 2006).
* Each convoy row holds an array of its segment-minutes, so a pair is verified in the first one it
  shares. Only ids whose array would be too long (ids shared by many devices) have their
  co-occurrences counted with a shuffle.
* Hot segment-minutes are salted into blocks and spread across tasks. Instead of pairs, each task
  emits only each convoy's partner count and one edge that keeps its component connected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.functions.numbers import minute_no
from milepost.functions.road import is_speeding
from milepost.operators.graphs import connected_components, contract_edges
from milepost.operators.joins import lookup_join
from milepost.schema import SEGMENT_KEY
from milepost.session import get_shuffle_partitions
from milepost.sources.scratch import materialize

SEGMENT_MINUTE_KEY = (*SEGMENT_KEY, "minute_no")
BLOCK_SIZE = 256
MAX_LISTED_SCENES = 256

_PAIR_COLUMNS = ("a.convoy", "b.convoy", "a.convoy_size", "b.convoy_size")


def racing_groups(reports: DataFrame, min_minutes: int = 5) -> DataFrame:
    """Return each vehicle that has partners, with its partner count and connected component."""
    occurrences = _vehicles_by_segment_minute(reports)
    members = _convoy_members(occurrences, min_minutes)
    convoys = members.filter(F.col("vid") == F.col("convoy")).drop("vid")
    convoy_rows = lookup_join(
        occurrences.withColumnRenamed("vid", "convoy"), convoys, ["convoy"]
    )
    pairs = _find_partners_by_prefix_filter(convoy_rows, min_minutes).union(
        _find_partners_by_count(convoy_rows, min_minutes)
    )
    edges = materialize(
        contract_edges(pairs.toDF("a", "b", "a_weight", "b_weight"))
        .groupBy(F.col("node").alias("a"), F.col("least").alias("b"))
        .agg(F.sum("degree").alias("degree"))
    )

    degrees = edges.groupBy(F.col("a").alias("convoy")).agg(
        F.sum("degree").alias("n_outside")
    )
    convoy_groups = (
        convoys.join(degrees, "convoy", "left")
        .join(
            connected_components(edges).withColumnRenamed("node", "convoy"),
            "convoy",
            "left",
        )
        .select(
            "convoy",
            "convoy_size",
            (F.col("convoy_size") - 1 + F.coalesce("n_outside", F.lit(0))).alias(
                "n_partners"
            ),
            F.coalesce("component", "convoy").alias("group_vid"),
        )
        .filter(F.col("n_partners") > 0)
    )
    group_sizes = convoy_groups.groupBy("group_vid").agg(
        F.sum("convoy_size").alias("group_size")
    )
    return members.join(convoy_groups.join(group_sizes, "group_vid"), "convoy").select(
        "vid", "n_partners", "group_vid", "group_size"
    )


def _vehicles_by_segment_minute(reports: DataFrame) -> DataFrame:
    """Return the speeding vehicles in each segment-minute that has at least two.

    ``crowd`` is the segment-minute's vehicle count and ``scene`` is its surrogate key.
    """
    speeding = reports.filter(is_speeding())
    occurrences = materialize(
        speeding.select("vid", *SEGMENT_KEY, minute_no()).distinct()
    )
    counts = (
        occurrences.groupBy(*SEGMENT_MINUTE_KEY)
        .agg(F.count("*").alias("crowd"))
        .filter(F.col("crowd") > 1)
    )
    counts = materialize(counts.withColumn("scene", F.monotonically_increasing_id()))
    return materialize(lookup_join(occurrences, counts, SEGMENT_MINUTE_KEY))


def _convoy_members(occurrences: DataFrame, min_minutes: int) -> DataFrame:
    """Return each vehicle that could have a partner, with its convoy's minimum id and size.

    Sets of segment-minutes are compared by an order-independent 128-bit digest.
    """
    digest = {
        f"digest_{seed}": F.xxhash64(F.lit(seed), *SEGMENT_MINUTE_KEY)
        for seed in range(2)
    }
    signatures = (
        occurrences.groupBy("vid")
        .agg(
            F.count_distinct("minute_no").alias("n_minutes"),
            (F.count("*") <= MAX_LISTED_SCENES).alias("is_listed"),
            *(F.bit_xor(hash_expr).alias(name) for name, hash_expr in digest.items()),
        )
        .filter(F.col("n_minutes") >= min_minutes)
    )
    convoys = signatures.groupBy(*digest).agg(
        F.min("vid").alias("convoy"), F.count("*").alias("convoy_size")
    )
    members = signatures.join(convoys, list(digest))
    return materialize(members.select("vid", "convoy", "convoy_size", "is_listed"))


def _find_partners_by_prefix_filter(
    occurrences: DataFrame, min_minutes: int
) -> DataFrame:
    """Find partner pairs among ``is_listed`` convoys by joining on their rarest segment-minutes."""
    segment_minutes = F.sort_array(
        F.collect_list(F.struct("crowd", "scene", "minute_no"))
    )
    prefix_index = F.col("place")
    payload = F.struct(
        "convoy",
        "convoy_size",
        F.col("own.scene").alias("scenes"),
        F.col("own.minute_no").alias("minutes"),
        F.slice("own.scene", 1, prefix_index).alias("rarer"),
        (F.size("own") - F.size(F.array_distinct("own.minute_no"))).alias("n_repeats"),
    )
    prefixes = (
        occurrences.filter("is_listed")
        .groupBy("convoy", "convoy_size")
        .agg(segment_minutes.alias("own"))
        .withColumn(
            "place", F.explode(F.sequence(F.lit(0), F.size("own") - min_minutes))
        )
        .select(F.col("own")[prefix_index].alias("here"), payload.alias("who"))
        .select("here.*", "who")
    )

    overlap = F.array_intersect("a.scenes", "b.scenes")
    shared_minutes = F.filter(
        "a.minutes", lambda _, i: F.array_contains("b.scenes", F.col("a.scenes")[i])
    )
    # Distinct minutes only need counting if several shared segment-minutes may fall in one minute.
    is_guaranteed_match = (
        F.size(overlap) - F.least("a.n_repeats", "b.n_repeats") >= min_minutes
    )
    return (
        _join_on_segment_minute(prefixes, prefixes)
        .filter(
            (F.col("a.convoy") < F.col("b.convoy"))
            & ~F.arrays_overlap("a.rarer", "b.rarer")
        )
        .filter(F.size(overlap) >= min_minutes)
        .filter(
            is_guaranteed_match
            | (F.size(F.array_distinct(shared_minutes)) >= min_minutes)
        )
        .select(*_PAIR_COLUMNS)
    )


def _find_partners_by_count(occurrences: DataFrame, min_minutes: int) -> DataFrame:
    """Find partners of convoys that are not ``is_listed`` by counting their shared minutes."""
    payload = F.struct("convoy", "convoy_size", "is_listed", "minute_no")
    candidates = occurrences.select("crowd", "scene", payload.alias("who"))
    return (
        _join_on_segment_minute(candidates, candidates.filter("NOT who.is_listed"))
        .filter("a.is_listed OR a.convoy < b.convoy")
        .groupBy(F.array(*_PAIR_COLUMNS).alias("pair"))
        .agg(F.count_distinct("a.minute_no").alias("n_minutes"))
        .filter(F.col("n_minutes") >= min_minutes)
        .select(*(F.col("pair")[i] for i in range(len(_PAIR_COLUMNS))))
    )


def _join_on_segment_minute(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join on a salted segment-minute key, returning the ``who`` structs as ``a`` and ``b``."""
    n_blocks = F.ceil(F.col("crowd") / BLOCK_SIZE)
    left = left.select("scene", F.pmod(F.xxhash64("who.convoy"), n_blocks), "who")
    right = right.select("scene", F.explode(F.sequence(F.lit(0), n_blocks - 1)), "who")
    # The join output is far larger than its input, so AQE must not coalesce its partitions.
    return (
        left.toDF("scene", "block", "a")
        .repartition(get_shuffle_partitions(left.sparkSession), "scene", "block")
        .join(right.toDF("scene", "block", "b"), ["scene", "block"])
    )
