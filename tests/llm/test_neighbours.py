"""Tests for nearest-neighbour search against a brute-force baseline."""

import math

import numpy as np
import pytest

from cardwatch.llm.kdtree import KdTree
from cardwatch.llm.neighbours import SearchSettings, find_nearest_neighbours
from cardwatch.llm.projection_search import Shard, ProjectionSpace, chi_square_quantile
from cardwatch.llm.queries import embedding_neighbours
from tests.llm.corpus_support import read_rows
from tests.support import to_multiset


def make_vectors_df(spark, rows):
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    return df.selectExpr(
        "*", "'extra' AS shard", "'extra' AS floor", "'extra' AS score"
    )


def compute_recall(neighbours_df, matrix, query_ids, k):
    """Return recall@k, asserting that scores are exact and ranks are ordered. IDs are row indices into `matrix`."""
    rows = sorted(map(tuple, neighbours_df.collect()))
    hits = 0
    assert [row[:2] for row in rows] == [
        (query_id, rank) for query_id in query_ids for rank in range(1, k + 1)
    ]
    assert rows == sorted(rows, key=lambda row: (row[0], -row[3], row[2]))
    for query_id in query_ids:
        scores = matrix @ matrix[query_id]
        assert all(
            math.isclose(row[3], scores[row[2]], abs_tol=1e-12)
            for row in rows
            if row[0] == query_id
        )
        scores[query_id] = -np.inf
        top_k = np.argsort(-scores.round(12), kind="stable")[:k]
        hits += len(set(top_k) & {row[2] for row in rows if row[0] == query_id})
    return hits / len(rows)


def test_recall_on_sample_embeddings(spark, medium_tables):
    rows = sorted(read_rows(medium_tables, "embeddings"), key=lambda row: row["vec_id"])
    matrix = np.array([row["embedding"] for row in rows])
    assert (
        compute_recall(
            embedding_neighbours(spark, medium_tables),
            matrix,
            range(0, len(rows), 20),
            20,
        )
        >= 0.9
    )


def test_recall_across_shards_with_varying_norms_and_duplicates(spark):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(1500, 24)) * rng.uniform(0.2, 3, (1500, 1))
    matrix[::3] = 2 * matrix[0]
    vectors_df = make_vectors_df(spark, list(enumerate(matrix.tolist())))
    small_shard_settings = SearchSettings(
        min_shard_rows=90, max_shard_bytes=20_000, sample_rows=400
    )
    neighbours_df = find_nearest_neighbours(
        vectors_df.where("vec_id % 25 = 0"), vectors_df, 10, small_shard_settings
    )
    assert compute_recall(neighbours_df, matrix, range(0, 1500, 25), 10) >= 0.9


def test_edge_case_vectors_and_ties(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [2.0, 1.0]),
        (3, [2.0]),
        (4, [-1.0, 5.0]),
        (None, [9.0, 9.0]),
    ]
    vectors_df = make_vectors_df(spark, [*rows, *enumerate(invalid_vectors, 10)])
    neighbours_df = find_nearest_neighbours(
        vectors_df.where("vec_id = 1 OR vec_id >= 10"), vectors_df
    )
    assert to_multiset(neighbours_df) == to_multiset(
        [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -1.0)]
    )


def test_no_queries_or_no_candidates(spark):
    vectors_df = make_vectors_df(spark, [(1, [1.0])])
    for queries_df, candidates_df in (
        (vectors_df.limit(0), vectors_df),
        (vectors_df, vectors_df.limit(0)),
        (vectors_df, vectors_df),
    ):
        assert find_nearest_neighbours(queries_df, candidates_df).isEmpty()


def test_early_termination_prunes_most_candidates_on_clustered_data():
    rng = np.random.default_rng(2)
    matrix = np.repeat(rng.normal(size=(100, 32)), 40, axis=0) + rng.normal(
        0, 0.1, (4000, 32)
    )
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    shard = Shard(
        ProjectionSpace.draw(32, 1.0, 8, 0.95, 1), np.arange(4000), matrix, 10
    )
    query_ids = np.arange(0, 4000, 40)
    top_k = shard.search(query_ids, matrix[query_ids], np.full(100, -np.inf))
    assert np.array_equal(top_k.ids // 40, np.repeat(np.arange(100), 10))
    assert shard.verified < 0.05 * 100 * 4000


def test_kd_tree_range_query_covers_all_points_within_radius():
    rng = np.random.default_rng(3)
    points = rng.integers(0, 9, (500, 3)).astype(float)
    centres = rng.uniform(0, 9, (40, 3))
    tree = KdTree.build(points, 5)
    visited = np.zeros((40, 500), bool)
    for leaf, query_indices in tree.leaves_within(centres, np.full(40, 2.0)):
        visited[np.ix_(query_indices, tree.leaves[leaf])] = True
    assert (
        visited[((centres[:, None] - points) ** 2).sum(axis=2) <= 2].all()
        and visited.mean() < 0.3
    )


@pytest.mark.parametrize(
    ("degrees", "tabulated"), [(2, 5.991), (8, 15.507), (16, 26.296)]
)
def test_chi_square_quantiles(degrees, tabulated):
    assert chi_square_quantile(0.95, degrees) == pytest.approx(tabulated, abs=1e-3)
