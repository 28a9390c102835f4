"""Approximate maximum inner product search using a kd-tree over Gaussian random projections.

Adding one coordinate maps all vectors onto a sphere, where a larger inner product means a smaller
distance. A Gaussian projection scales a squared distance by a chi-square variable. The search
therefore visits candidates in order of projected distance, rescores them on the original vectors,
and terminates once any point closer than the k-th best would very likely have been seen. See Sun
et al., "SRS: Solving c-Approximate Nearest Neighbor Queries in High Dimensional Euclidean Space
with a Tiny Index" (2014).

The upper levels of the tree partition the vectors into regions, and large regions are
hash-partitioned by id into cells of bounded size. Each query first probes one cell in its own
region, then uses the resulting score threshold to prune the remaining cells before probing them.
"""

import math
from collections.abc import Iterable, Iterator
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.llm.batches import build_list_array, probe_blocks
from milepost.llm.kd_tree import KdTree, RegionPartitioner, box_distances
from milepost.operators.ranking import top_n_per_group
from milepost.session import get_shuffle_partitions
from milepost.sources.scratch import materialize
from milepost.sources.tables import empty_dataframe

# Target number of vector components per cell, at 8 bytes each.
CELL_COMPONENTS = 2**20
# Together these cap the sample used to fit the regions at 131,072 projected points.
MAX_REGION_DEPTH = 12
SAMPLE_PER_REGION = 32
# Prevents rounding errors from pruning exact duplicates of a query.
TOLERANCE = 1e-9

_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
_HITS_SCHEMA = "vec_id long, hits array<struct<score: double, vec_id: long>>"


class Projection(NamedTuple):
    """Projects queries, and vectors with norm at most ``max_norm``, into the index space."""

    matrix: np.ndarray
    max_norm: float
    # Chi-square quantile: the projection rarely scales a squared distance by more than this.
    stretch: float

    def dense(self, vectors: pa.ListArray) -> np.ndarray:
        """Convert vectors to the rows of a dense matrix, zero-padding short ones."""
        is_present = (
            np.arange(len(self.matrix) - 1)
            < vectors.value_lengths().to_numpy()[:, None]
        )
        rows = np.zeros(is_present.shape)
        rows[is_present] = vectors.flatten().to_numpy()
        return rows

    def of_vectors(self, rows: np.ndarray) -> np.ndarray:
        """Map vectors onto the unit sphere and project them into the index space."""
        scaled = rows / self.max_norm
        extra_coordinate = np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))
        return np.column_stack([scaled, extra_coordinate]) @ self.matrix

    def of_queries(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the projections of the normalised queries, and their original norms."""
        norms = np.linalg.norm(rows, axis=1)
        return rows @ self.matrix[:-1] / norms[:, None], norms

    def reach(self, score: float, query_norm: float) -> float:
        """Return the squared projected distance beyond which a higher score is unlikely."""
        return self.stretch * (2 - 2 * score / (self.max_norm * query_norm)) + TOLERANCE


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    n_projections: int = 12,
    confidence: float = 0.97,
) -> DataFrame:
    """Return the top ``k`` inner products found per query as ``query_id, rank, vec_id, score``.

    Both inputs need ``vec_id, embedding`` columns, and a query never matches its own id. Each true
    neighbour is found with probability at least ``confidence``. Scores are exact, in double
    precision, and ties are broken by ascending id.

    Rows are dropped if the id is null, or the vector is null, zero or has a null or non-finite
    component. Short vectors are zero-padded. Rows are deduplicated by id, keeping the
    lexicographically largest vector. Other columns are ignored, and empty input returns no rows.
    """
    vectors = materialize(_filter_valid_vectors(vectors))
    queries = materialize(_filter_valid_vectors(queries))
    n_vectors, max_norm = vectors.agg(F.count("*"), F.max("norm")).first()
    if not n_vectors:
        return empty_dataframe(vectors.sparkSession, _RESULT_SCHEMA)
    (n_dims,) = vectors.union(queries).agg(F.max("width")).first()
    matrix = np.random.default_rng(0).standard_normal((n_dims + 1, n_projections))
    projection = Projection(
        matrix, max_norm, chi_square_quantile(confidence, n_projections)
    )
    index = _Index(
        vectors, n_vectors, projection, max(CELL_COMPONENTS // n_dims, 2 * k)
    )

    queries = queries.select("vec_id", "vector", index.home_cell().alias("cell"))
    initial_hits = materialize(
        index.search(queries.withColumn("floor", F.lit(-math.inf)), k)
    )
    min_score = F.coalesce(F.get("hits", k - 1)["score"], F.lit(-math.inf))
    bounded_queries = queries.join(
        initial_hits.select("vec_id", min_score.alias("floor")), "vec_id"
    )
    remaining_hits = index.search(
        bounded_queries.withColumn("cell", F.explode(index.other_cells())), k
    )

    hits = initial_hits.union(remaining_hits).select(
        F.col("vec_id").alias("query_id"), F.inline("hits")
    )
    ranked = top_n_per_group(hits, ["query_id"], [F.desc("score"), "vec_id"], k, "rank")
    return ranked.select("query_id", "rank", "vec_id", "score")


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the chi-square quantile using the Wilson-Hilferty (1931) approximation."""
    variance = 2 / (9 * dof)
    return dof * NormalDist(1 - variance, math.sqrt(variance)).inv_cdf(probability) ** 3


class _Index:
    """A vector index partitioned into cells, with column expressions for routing queries."""

    def __init__(
        self,
        vectors: DataFrame,
        n_vectors: int,
        projection: Projection,
        rows_per_cell: int,
    ):
        def project(embeddings: pa.Array) -> pa.Array:
            return pa.array(list(projection.of_vectors(projection.dense(embeddings))))

        depth = min(((n_vectors - 1) // rows_per_cell).bit_length(), MAX_REGION_DEPTH)
        hash_ordered_ids = vectors.select("vec_id").orderBy(
            F.xxhash64("vec_id"), "vec_id"
        )
        sample = (
            vectors.join(
                F.broadcast(hash_ordered_ids.limit(SAMPLE_PER_REGION << depth)),
                "vec_id",
            )
            .select(
                "vec_id", F.arrow_udf(project, "array<double>")("vector").alias("point")
            )
            .toArrow()
            .sort_by("vec_id")
        )
        regions = RegionPartitioner(np.stack(sample["point"].to_numpy()), depth)

        def assign_regions(embeddings: pa.Array) -> pa.Array:
            return pa.array(
                regions.locate(projection.of_vectors(projection.dense(embeddings)))
            )

        region = F.arrow_udf(assign_regions, "long")("vector")
        sizes = vectors.groupBy(region.alias("region")).count().toArrow()
        counts = np.bincount(
            sizes["region"].to_numpy(), sizes["count"].to_numpy(), 2**depth
        )
        self._n_cells = np.ceil(counts / rows_per_cell).astype(np.int64)
        self._projection = projection
        self._regions = regions
        self._vectors = vectors.select(
            "vec_id", "vector", self._cell_in(region).alias("cell")
        )

    def home_cell(self) -> Column:
        """Return the first cell to probe, chosen from the query's own region."""
        projection = self._projection
        regions = self._regions

        def assign_regions(embeddings: pa.Array) -> pa.Array:
            return pa.array(
                regions.locate(projection.of_queries(projection.dense(embeddings))[0])
            )

        return self._cell_in(F.arrow_udf(assign_regions, "long")("vector"))

    def other_cells(self) -> Column:
        """Return the cells, excluding the query's ``cell``, that may beat its ``floor`` score."""
        projection = self._projection
        regions = self._regions
        n_cells = self._n_cells

        def find_candidate_cells(
            embeddings: pa.Array, min_scores: pa.Array, home_cells: pa.Array
        ) -> pa.Array:
            points, norms = projection.of_queries(projection.dense(embeddings))
            sq_radii = projection.reach(min_scores.to_numpy(), norms)
            candidate_cells = []
            for point, sq_radius, home_cell in zip(
                points, sq_radii, home_cells.to_pylist(), strict=True
            ):
                in_radius = (
                    box_distances(point, regions.lows, regions.highs) <= sq_radius
                )
                cells = np.flatnonzero(np.repeat(in_radius, n_cells))
                candidate_cells.append(cells[cells != home_cell])
            return pa.array(candidate_cells, pa.list_(pa.int64()))

        return F.arrow_udf(find_candidate_cells, "array<long>")(
            "vector", "floor", "cell"
        )

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return the top ``k`` ``hits`` in the cell of each ``vec_id, vector, floor, cell`` row."""
        projection = self._projection
        spark = queries.sparkSession

        def search_cell(cell: pa.RecordBatch, query_batches: Iterable[pa.RecordBatch]):
            return _search_cell(cell, query_batches, projection, k)

        # With too few cells to use every core, replicate each cell and salt its queries.
        n_cells = int(self._n_cells.sum())
        n_replicas = math.ceil(2 * spark.sparkContext.defaultParallelism / n_cells)
        first_block = F.col("cell") * n_replicas
        blocks = F.sequence(first_block, first_block + n_replicas - 1)
        replicas = self._vectors.withColumn("block", F.explode(blocks))
        salted_queries = queries.filter(F.col("cell").isNotNull()).withColumn(
            "block", first_block + F.pmod(F.hash("vec_id"), F.lit(n_replicas))
        )
        n_partitions = min(n_cells * n_replicas, get_shuffle_partitions(spark))
        return probe_blocks(
            replicas, salted_queries, search_cell, _HITS_SCHEMA, n_partitions
        )

    def _cell_in(self, region: Column) -> Column:
        """Select a cell in the region by hashing the id, or return null if the region is empty."""
        n_cells = F.lit(self._n_cells)
        cell_offsets = F.lit(np.cumsum(self._n_cells) - self._n_cells)
        region_idx = region.cast("int")
        return cell_offsets[region_idx] + F.pmod(
            F.xxhash64("vec_id"), F.nullifzero(n_cells[region_idx])
        )


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x * x)
    return (
        rows.select(
            F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
        )
        .toDF("vec_id", "vector")
        .withColumn("norm", F.sqrt(squared_norm))
        .filter(
            F.col("vec_id").isNotNull()
            & (F.col("norm") > 0)
            & (F.col("norm") < math.inf)
        )
        .groupBy("vec_id")
        .agg(F.max(F.struct("vector", "norm")).alias("row"))
        .select("vec_id", "row.*", F.size("row.vector").alias("width"))
    )


def _search_cell(
    cell: pa.RecordBatch,
    query_batches: Iterable[pa.RecordBatch],
    projection: Projection,
    k: int,
) -> Iterator[pa.RecordBatch]:
    cell = cell.sort_by("vec_id")
    ids = cell["vec_id"].to_numpy()
    vectors = projection.dense(cell["vector"])
    tree = KdTree(projection.of_vectors(vectors))
    # Prefilter in float32 to halve memory reads. Most candidates miss by more than its error bound.
    vectors_f32 = (vectors / projection.max_norm).astype(np.float32)
    error_bound = (vectors.shape[1] + 2) * float(np.finfo(np.float32).eps)

    def find_top_k(
        query_id: int,
        query: np.ndarray,
        point: np.ndarray,
        norm: float,
        min_score: float,
    ):
        top_indices = np.empty(0, np.int64)
        scores = np.empty(0)
        unit_query = (query / norm).astype(np.float32)
        for batch in tree.nearest_first(
            point, lambda: projection.reach(min_score, norm), 4 * k
        ):
            threshold = min_score / (projection.max_norm * norm) - error_bound
            if not len(
                batch := batch[
                    vectors_f32.take(batch, axis=0) @ unit_query >= threshold
                ]
            ):
                continue
            exact_scores = np.einsum("pd,d->p", vectors.take(batch, axis=0), query)
            if (is_hit := (exact_scores >= min_score) & (ids[batch] != query_id)).any():
                top_indices = np.append(top_indices, batch[is_hit])
                scores = np.append(scores, exact_scores[is_hit])
                order = np.lexsort((top_indices, -scores))[:k]
                top_indices = top_indices[order]
                scores = scores[order]
                min_score = scores[-1] if len(top_indices) == k else min_score
        return scores, ids[top_indices]

    for queries in query_batches:
        query_ids = queries["vec_id"].to_numpy()
        min_scores = queries["floor"].to_numpy()
        rows = projection.dense(queries["vector"])
        results = map(
            find_top_k, query_ids, rows, *projection.of_queries(rows), min_scores
        )
        scores, vec_ids = zip(*results, strict=True)
        fields = [np.concatenate(scores), np.concatenate(vec_ids)]
        row_indices = np.repeat(np.arange(len(rows)), list(map(len, scores)))
        hits = pa.StructArray.from_arrays(fields, ["score", "vec_id"])
        yield pa.record_batch(
            {
                "vec_id": query_ids,
                "hits": build_list_array(hits, row_indices, len(rows)),
            }
        )
