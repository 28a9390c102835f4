"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and a Gray-order index.

Distinct fingerprints are range-partitioned by Gray rank into equal-sized blocks. The top level of
the index has one leaf per block and routes each fingerprint to the blocks that may contain a match.
Within a block, the bottom level has one leaf per fingerprint and finds the matches.

Fingerprints within Hamming distance d agree in at least one of d + 1 bands. The index stores one
rotation per band, with that band as the prefix, and searches only the ranks sharing that prefix.
A fingerprint is therefore rarely routed outside its own block, yet no match is missed.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.llm.batches import make_text_udf, text_or_empty, probe_blocks
from milepost.llm.gray_index import GrayIndex, Nodes, Probes
from milepost.operators.graphs import (
    connected_components,
    contract_edges,
    local_connected_components,
)
from milepost.operators.joins import lookup_join
from milepost.sources.scratch import materialize

FINGERPRINT_BITS = 64
HASH_SEED = 42
BLOCK_ROWS = 1_000_000
LINKS_PER_TASK = 1_000_000
_EDGE_SCHEMA = "a long, b long"


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a non-null text column as a long.

    Text is ASCII-lowercased and split on ASCII whitespace. A bit is set if it is set in the XXH64
    of more than half of the shingles, counting duplicates. A text with too few words forms a single
    shingle, and a text with no words has a fingerprint of zero.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.binary()).to_pylist()
        packed = b"".join(
            _compute_fingerprint(doc.lower().split(), shingle_words) for doc in encoded
        )
        return pa.array(np.frombuffer(packed, np.int64))

    return make_text_udf(fingerprint_batch, "long")(text)


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id, kept`` for each ``doc_id, text`` row.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the
    smallest id in the connected component. The row with that id is kept, with ties broken by the
    smallest fingerprint. Sharing an id does not connect two texts.

    Null text is treated as empty, and texts are never truncated. Duplicate rows are preserved, rows
    with a null id are dropped, and other columns are ignored. Empty input produces an empty result.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"max_distance must be from 0 to {FINGERPRINT_BITS - 1}")
    fingerprints = materialize(
        docs.filter(F.col("doc_id").isNotNull()).select(
            F.col("doc_id").cast("long"),
            fingerprint(text_or_empty(), shingle_words).alias("fingerprint"),
        )
    )
    row_key = F.struct("doc_id", "fingerprint")
    representative = F.coalesce("leader", row_key)
    return lookup_join(
        fingerprints,
        _find_representatives(fingerprints, max_distance),
        ["fingerprint"],
        "left",
    ).select(
        "doc_id",
        "fingerprint",
        representative.doc_id.alias("component_id"),
        (representative == row_key).alias("kept"),
    )


def find_hamming_edges(
    distinct_fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Return edges ``a, b`` between the nodes of distinct ``fingerprint, node`` rows.

    The edges yield the same connected components as all pairs within ``max_distance``, but each
    task emits only a spanning forest of the pairs it finds.
    """
    n_bands = max_distance + 1
    suffix_mask = (1 << FINGERPRINT_BITS - FINGERPRINT_BITS // n_bands) - 1
    parallelism = distinct_fingerprints.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(
        parallelism, math.ceil(n_bands * distinct_fingerprints.count() / BLOCK_ROWS)
    )
    entries = materialize(
        _partition_by_gray_rank(distinct_fingerprints, n_bands, n_blocks)
    )
    block_indexes = _build_block_indexes(entries)

    def build_probes(rows: pa.RecordBatch) -> Probes:
        """Probe from each rank to the last with its prefix; pairs are found from the lower rank."""
        ranks = rows["rank"].to_numpy()
        return Probes(rows["bits"].to_numpy(), ranks, ranks | suffix_mask)

    def route_to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for band, (index, block_ids) in block_indexes.items():
                rows = batch.filter(pc.equal(batch["band"], band))
                for probe, leaf in index.search(build_probes(rows), max_distance):
                    yield rows.take(probe).set_column(
                        0, "block", pa.array(block_ids[leaf])
                    )

    def search_block(block: pa.RecordBatch, probe_batches: Iterable[pa.RecordBatch]):
        block = block.sort_by("rank")
        bits, ranks, nodes = (
            block[name].to_numpy() for name in ("bits", "rank", "node")
        )
        index = GrayIndex(Nodes(np.full_like(bits, -1), bits, ranks, ranks))
        for rows in probe_batches:
            probe_nodes = rows["node"].to_numpy()
            matches = index.search(build_probes(rows), max_distance)
            yield _spanning_forest(
                (probe_nodes[probe], nodes[leaf]) for probe, leaf in matches
            )

    return probe_blocks(
        entries,
        entries.mapInArrow(route_to_blocks, entries.schema),
        search_block,
        _EDGE_SCHEMA,
        n_blocks,
    )


def _compute_fingerprint(words: list[bytes], shingle_words: int) -> bytes:
    shifted = (words[shift:] for shift in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()


def _find_representatives(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Map each ``fingerprint`` in a multi-row group to the group's minimum row, as ``leader``."""
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("n")
        )
    ).withColumn("node", F.col("fingerprint"))
    components = connected_components(
        _merge_forests(find_hamming_edges(distinct_fingerprints, max_distance))
    )
    members = materialize(
        distinct_fingerprints.join(components, "node", "left")
        .filter((F.col("n") > 1) | F.col("component").isNotNull())
        .select(
            "doc_id", "fingerprint", F.coalesce("component", "node").alias("component")
        )
    )
    min_row_key = F.min(F.struct("doc_id", "fingerprint"))
    representatives = members.groupBy("component").agg(min_row_key.alias("leader"))
    return materialize(
        lookup_join(members, representatives, ["component"]).select(
            "fingerprint", "leader"
        )
    )


def _partition_by_gray_rank(
    distinct_fingerprints: DataFrame, n_bands: int, n_blocks: int
) -> DataFrame:
    """Range-partition all fingerprint rotations, returning ``block, band, bits, rank, node``."""
    bits = F.col("fingerprint")
    shifts = (band * (FINGERPRINT_BITS // n_bands) for band in range(1, n_bands))
    rotated = (
        F.shiftleft(bits, s).bitwiseOR(F.shiftrightunsigned(bits, FINGERPRINT_BITS - s))
        for s in shifts
    )
    entries = distinct_fingerprints.select(
        "node", F.posexplode(F.array(bits, *rotated)).alias("band", "bits")
    )
    # Each bit of a Gray rank is the XOR of the input bits at or above that position.
    rank = F.col("bits")
    for shift in (1, 2, 4, 8, 16, 32):
        entries = entries.withColumn(
            "rank", rank.bitwiseXOR(F.shiftrightunsigned(rank, shift))
        )
        rank = F.col("rank")
    block = F.spark_partition_id().cast("long") * n_bands + F.col("band")
    return entries.repartitionByRange(n_blocks, "band", "rank").select(
        block.alias("block"), "band", "bits", "rank", "node"
    )


def _build_block_indexes(entries: DataFrame) -> dict[int, tuple[GrayIndex, np.ndarray]]:
    """Return each band's block index and block ids, built from one summary row per block."""
    summaries = (
        entries.groupBy("band", "block")
        .agg(
            F.bitwise_not(F.bit_and("bits").bitwiseXOR(F.bit_or("bits"))).alias("mask"),
            F.bit_and("bits").alias("bits"),
            F.min("rank").alias("first"),
            F.max("rank").alias("last"),
        )
        .toArrow()
        .sort_by("first")
    )
    indexes = {}
    for band in summaries["band"].unique().to_pylist():
        blocks = summaries.filter(pc.equal(summaries["band"], band))
        leaves = Nodes(*(blocks[name].to_numpy() for name in Nodes._fields))
        indexes[band] = GrayIndex(leaves), blocks["block"].to_numpy()
    return indexes


def _merge_forests(edges: DataFrame) -> DataFrame:
    """Merge per-block spanning forests so global connected components needs fewer iterations."""
    edges = materialize(edges)
    repartitioned = edges.repartition(edges.count() // LINKS_PER_TASK + 1)
    return contract_edges(repartitioned).select("node", "least").toDF("a", "b")


def _spanning_forest(
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
) -> pa.RecordBatch:
    """Reduce node pairs to one edge from each non-root node to its component's smallest node."""
    forest = np.empty((2, 0), np.int64)
    for pairs in batches:
        nodes, endpoints = np.unique(np.hstack([forest, pairs]), return_inverse=True)
        roots = nodes[local_connected_components(endpoints.reshape(2, -1), len(nodes))]
        forest = np.stack([nodes, roots])[:, nodes != roots]
    return pa.record_batch({"a": forest[0], "b": forest[1]})
