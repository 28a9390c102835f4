import math

import numpy as np
import pytest

from milepost.llm import neighbours
from milepost.llm.kd_tree import KdTree, RegionPartitioner, box_distances
from milepost.llm.neighbours import chi_square_quantile, find_nearest_neighbours
from milepost.llm.queries import similar_vectors
from milepost.sources.tables import load_table
from tests.llm.texts import with_clashing_columns
from tests.support import rows, make_df


def make_vectors_df(spark, records):
    return with_clashing_columns(
        make_df(spark, records, "vec_id long, embedding array<double>")
    )


def measure_recall(result_df, matrix, query_ids, k):
    """Validate ranks and scores, and return recall@k against a brute-force search."""
    by_query = result_df.toPandas().sort_values("rank").groupby("query_id")
    hits = 0
    assert list(by_query.groups) == list(query_ids)
    for query_id, top_k in by_query:
        scores = (matrix * matrix[query_id]).sum(axis=1)
        scores[query_id] = -math.inf
        order = list(zip(-top_k.score, top_k.vec_id, strict=True))
        assert top_k["rank"].tolist() == list(range(1, k + 1)) and order == sorted(
            set(order)
        )
        assert top_k.score.tolist() == pytest.approx(scores[top_k.vec_id], rel=1e-12)
        hits += np.isin(top_k.vec_id, np.argsort(-scores, kind="stable")[:k]).sum()
    return hits / (k * len(query_ids))


def test_chi_square_quantile_matches_reference_value():
    assert chi_square_quantile(0.95, 12) == pytest.approx(21.026, rel=1e-3)


@pytest.mark.parametrize("n_points", [1, 129, 3001])
def test_kd_tree_yields_points_in_distance_order(n_points):
    points = np.random.default_rng(0).normal(size=(n_points, 3))
    distances = ((points - 0.5) ** 2).sum(axis=1)
    for max_distance in (math.inf, 1.0):
        batches = KdTree(points).nearest_first(
            np.full(3, 0.5), lambda limit=max_distance: limit, 5
        )
        expected = [
            point for point in np.argsort(distances) if distances[point] <= max_distance
        ]
        assert [point for batch in batches for point in batch] == expected


def test_points_lie_within_their_region_bounding_box():
    points = np.random.default_rng(0).normal(size=(2000, 4))
    regions = RegionPartitioner(points[:300], 3)
    region_ids = regions.locate(points)
    assert not box_distances(
        points, regions.lows[region_ids], regions.highs[region_ids]
    ).any()
    assert np.bincount(region_ids).min() > 100


def test_recall_with_varying_norms_and_heavily_duplicated_vector(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL_COMPONENTS", 16 * 200)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 16))
    matrix = centres[rng.integers(12, size=3000)] + 0.3 * rng.normal(size=(3000, 16))
    matrix *= rng.uniform(0.5, 1.5, size=(3000, 1))
    matrix[::3] = 1.5 * centres[0]
    vectors = make_vectors_df(spark, enumerate(matrix.tolist()))
    result_df = find_nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), 10)
    assert measure_recall(result_df, matrix, range(0, 3000, 20), 10) >= 0.9


@pytest.mark.parametrize("scale", [1e-60, 1.0, 1e60])
def test_scores_that_differ_only_in_double_precision_are_ranked_exactly(spark, scale):
    rng = np.random.default_rng(2)
    matrix = scale * (rng.normal(size=16) + 1e-10 * rng.normal(size=(600, 16)))
    vectors = make_vectors_df(spark, enumerate(matrix.tolist()))
    result_df = find_nearest_neighbours(vectors, vectors.where("vec_id < 3"), 5)
    assert measure_recall(result_df, matrix, range(3), 5) == 1


def test_handles_edge_case_rows_and_ties(spark):
    invalid = [None, [], [0.0, 0.0], [1.0, None], [math.nan, 1.0], [math.inf, 1.0]]
    valid = [
        (10, [1.0, 1.0]),
        (11, [2.0]),
        (12, [0.0, 2.0]),
        (12, [0.0, 2.0]),
        (-3, [-1.0, 0.0]),
    ]
    vectors = make_vectors_df(spark, [*enumerate(invalid), (None, [9.0, 9.0]), *valid])
    result_df = find_nearest_neighbours(
        vectors, vectors.where("vec_id BETWEEN 0 AND 10"), 20
    )
    assert rows(result_df) == [(10, 1, 11, 2.0), (10, 2, 12, 2.0), (10, 3, -3, -1.0)]


@pytest.mark.parametrize("records", [[], [(0, [1.0])]])
def test_returns_empty_result_without_candidates(spark, records):
    vectors = make_vectors_df(spark, records)
    result_df = find_nearest_neighbours(vectors, vectors, 3)
    assert (
        result_df.columns == ["query_id", "rank", "vec_id", "score"]
        and rows(result_df) == []
    )


def test_recall_on_sample_embeddings(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    records = rows(load_table(spark, data_dir, "embeddings"), "vec_id", "embedding")
    matrix = np.array([embedding for _, embedding in records])
    assert (
        measure_recall(
            similar_vectors(spark, data_dir), matrix, range(0, len(matrix), 20), 20
        )
        >= 0.9
    )
