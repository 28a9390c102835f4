"""Pack document pieces into training sequences to reduce padding.

Pieces are distributed round-robin into bounded-size shards with similar length distributions. Each
shard is bin-packed by an island-model genetic algorithm, with islands running in separate tasks.
Between epochs, a shuffle migrates each island's best packing to the next island in a ring. The
shuffled packings carry only lengths and bin assignments, not the piece contents.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from milepost.llm.genetic import Island, Packing
from milepost.session import get_shuffle_partitions
from milepost.sources.scratch import materialize

SHARD_PIECES = 4096
# Maximum number of shards filled from each sorted pool of pieces.
SHARDS_PER_POOL = 16

_POPULATION_SCHEMA = "shard long, island int, lengths array<int>, n_bins long, fill long, bin_of array<int>"


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    n_islands: int = 3,
    n_epochs: int = 3,
    n_children: int = 20,
) -> DataFrame:
    """Pack rows by ``length``, adding a ``sequence_id`` and an ``offset`` within that sequence.

    The lengths in a sequence sum to at most ``capacity``, and pieces are contiguous from offset 0.
    Each island generates ``n_children`` offspring per epoch, for ``n_epochs`` epochs.

    Every row is assigned exactly once, including duplicates. A row whose length is null,
    non-positive or above the capacity gets its own sequence. Existing ``sequence_id`` and
    ``offset`` columns are overwritten and all others are preserved. Empty input returns no rows.
    """
    pieces = pieces.drop("sequence_id", "offset")
    # Generate and materialize the row ids in one step so they stay stable after executor loss.
    pieces_with_id = materialize(
        pieces.select(
            F.monotonically_increasing_id().alias("no"), F.struct("*").alias("row")
        )
    )
    items = _assign_shards(
        pieces_with_id.select("no", "row.length").filter(
            f"length > 0 AND length < {capacity}"
        )
    )
    bins = _find_best_packings(items, capacity, n_islands, n_epochs, n_children)

    bin_window = Window.partitionBy("shard", "bin").orderBy("slot")
    assignments = items.join(bins, ["shard", "slot"]).select(
        "no",
        F.first("no").over(bin_window).alias("sequence_id"),
        (F.sum("length").over(bin_window) - F.col("length")).alias("offset"),
    )
    return pieces_with_id.join(assignments, "no", "left").select(
        "row.*",
        F.coalesce("sequence_id", "no").alias("sequence_id"),
        F.coalesce("offset", F.lit(0)).alias("offset"),
    )


def build_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one ``sequence_id, doc_ids, offsets, ids`` row per sequence."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
            ids.alias("ids"),
        )
    )


def _assign_shards(items: DataFrame) -> DataFrame:
    """Assign each item a ``shard`` and ``slot``, round-robin by descending length in each pool."""
    n_shards = max(1, math.ceil(items.count() / SHARD_PIECES))
    n_pools = math.ceil(n_shards / SHARDS_PER_POOL)
    n_pool_shards = math.ceil(n_shards / n_pools)
    pool = F.pmod(F.xxhash64("no"), F.lit(n_pools))
    rank_in_pool = (
        F.row_number().over(Window.partitionBy(pool).orderBy(F.desc("length"), "no"))
        - 1
    )
    return materialize(
        items.withColumn("turn", rank_in_pool).select(
            "no",
            F.col("length").cast("int"),
            (pool * n_pool_shards + F.col("turn") % n_pool_shards).alias("shard"),
            F.expr(f"int(turn div {n_pool_shards})").alias("slot"),
        )
    )


def _find_best_packings(
    items: DataFrame, capacity: int, n_islands: int, n_epochs: int, n_children: int
) -> DataFrame:
    """Return ``shard, slot, bin`` rows for each shard's best packing across all islands."""
    populations = (
        items.groupBy("shard")
        .agg(F.sort_array(F.collect_list("length"), asc=False).alias("lengths"))
        .withColumn("island", F.explode(F.sequence(F.lit(0), F.lit(n_islands - 1))))
    )
    for epoch in range(n_epochs):
        # Islands are small but CPU-intensive, so their partitions must not be coalesced by size.
        populations = (
            populations.repartition(
                get_shuffle_partitions(items.sparkSession), "shard", "island"
            )
            .groupBy("shard", "island")
            .applyInArrow(
                _make_epoch_function(epoch, capacity, n_islands, n_children),
                _POPULATION_SCHEMA,
            )
        )
    best_packing = F.min(F.struct("n_bins", (-F.col("fill")).alias("slack"), "bin_of"))
    return (
        populations.groupBy("shard")
        .agg(best_packing["bin_of"].alias("bin_of"))
        .select("shard", F.posexplode("bin_of").alias("slot", "bin"))
    )


def _make_epoch_function(
    epoch: int, capacity: int, n_islands: int, n_children: int
) -> Callable[[pa.Table], pa.Table]:
    """Return a function that evolves an island for one epoch, seeded for deterministic retries."""

    def evolve_island(group: pa.Table) -> pa.Table:
        shard = group["shard"][0].as_py()
        island_id = group["island"][0].as_py()
        lengths = group["lengths"][0].values.to_numpy()
        island = Island(
            lengths, capacity, np.random.default_rng([shard, island_id, epoch])
        )
        if epoch:
            fields = (group[name].to_numpy() for name in Packing._fields)
            population = sorted(
                map(Packing, *fields), key=lambda packing: packing.bin_of.tobytes()
            )
        else:
            population = island.found()
        population = island.evolve(population, n_children)

        target_islands = [island_id] * len(population) + [(island_id + 1) % n_islands]
        n_bins, fill, bin_assignments = zip(*population, population[0], strict=True)
        return pa.table(
            {
                "shard": [shard] * len(target_islands),
                "island": pa.array(target_islands, pa.int32()),
                "lengths": [lengths] * len(target_islands),
                "n_bins": pa.array(n_bins),
                "fill": pa.array(fill),
                "bin_of": [bins.astype(np.int32) for bins in bin_assignments],
            }
        )

    return evolve_island
