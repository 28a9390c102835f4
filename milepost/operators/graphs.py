"""Iterative graph operators. Each step is materialized, so executor loss reruns only one step."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.functions.numbers import wide
from milepost.operators.joins import lookup_join
from milepost.sources.scratch import materialize

EDGES_PER_CONTRACTION = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with its ``component``'s minimum node.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The edge count never grows, and the number of iterations is
    logarithmic in the component size. Neighbours are aggregated rather than collected, so
    high-degree nodes are not a bottleneck. Self-loops are ignored.
    """
    oriented_edges = materialize(
        edges.filter(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
        .distinct()
    )
    while not _is_star_forest(oriented_edges):
        oriented_edges = materialize(
            _small_star(materialize(_large_star(oriented_edges)))
        )
    roots = oriented_edges.select("low", "low").distinct()
    return oriented_edges.select("high", "low").union(roots).toDF("node", "component")


def contract_edges(edges: DataFrame) -> DataFrame:
    """Contract edges ``a, b`` map-side into rows of ``node, least, degree``.

    Each chunk of edges yields one row per node, linking it to the minimum node of its component
    within the chunk. This preserves the graph's connected components. A node's degrees sum to the
    total weight of its neighbours. Weights are 1 unless the edges have ``a_weight, b_weight``.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _coalesce_batches(batches, EDGES_PER_CONTRACTION):
            a, b, a_weight, b_weight = (column.to_numpy() for column in chunk.columns)
            nodes, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
            roots = nodes[
                local_connected_components(endpoints.reshape(2, -1), len(nodes))
            ]
            degree = np.bincount(
                endpoints, np.concatenate([b_weight, a_weight])
            ).astype(np.int64)
            yield pa.record_batch({"node": nodes, "least": roots, "degree": degree})

    weights = (
        name if name in edges.columns else F.lit(1) for name in ("a_weight", "b_weight")
    )
    weighted_edges = edges.select(*map(wide, ["a", "b", *weights])).toDF(
        "a", "b", "a_weight", "b_weight"
    )
    return weighted_edges.mapInArrow(
        contract_partition, "node long, least long, degree long"
    )


def local_connected_components(endpoints: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return each node's minimum reachable node, given a ``(2, n_edges)`` array of node indices."""
    parent = np.arange(n_nodes)
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
    return parent


def find_forest_roots(parents: DataFrame) -> DataFrame:
    """Resolve acyclic ``(node, parent)`` edges to their roots, returning ``node, root, depth``.

    Uses pointer jumping, which doubles the distance covered in each iteration.
    """
    ancestors = materialize(
        parents.select("node", F.col("parent").alias("root"), F.lit(1).alias("depth"))
    )
    max_depth = 1
    while not (frontier := ancestors.filter(F.col("depth") == max_depth)).isEmpty():
        next_hops = ancestors.toDF("root", "next_root", "next_depth")
        updated = lookup_join(frontier, next_hops, ["root"], "left").select(
            "node",
            F.coalesce("next_root", "root").alias("root"),
            (F.col("depth") + F.coalesce("next_depth", F.lit(0))).alias("depth"),
        )
        ancestors = materialize(
            ancestors.filter(F.col("depth") < max_depth).union(updated)
        )
        max_depth *= 2
    return ancestors


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], n_rows: int
) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= n_rows:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return edges.join(min_neighbours, "low", "left").select(
        "high", F.coalesce("least", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    source_node = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        edges.join(_min_neighbours(edges), "high")
        .select(source_node.alias("high"), F.col("least").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    violates_star = (F.max("is_high") == 1) & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(violates_star.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )
