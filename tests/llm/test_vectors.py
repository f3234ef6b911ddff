"""Test embedding deduplication and nearest neighbour search against brute-force results."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from lakewarden.llm import jobs
from lakewarden.llm.embedding_dedup import PStableLsh, find_embedding_duplicates
from lakewarden.llm.kd_tree import KdTree
from lakewarden.llm.neighbours import chi_square_quantile, find_nearest_neighbours
from lakewarden.llm.vectors import normalize_rows
from tests.helpers import bag
from tests.llm.helpers import create_embeddings_df, reference_connected_components

INVALID_VECTORS = [None, [], [0, 0], [1, None], [math.nan, 1], [math.inf, 1], [1, 0, 0]]


def exact_nearest_neighbours(
    vectors: np.ndarray, query_ids, k: int
) -> set[tuple[int, int]]:
    pairs = set()
    for query_id in query_ids:
        ranked_ids = np.argsort(
            -(vectors * vectors[query_id]).sum(axis=1), kind="stable"
        )
        pairs |= {
            (query_id, vec_id) for vec_id in ranked_ids[ranked_ids != query_id][:k]
        }
    return pairs


def assert_valid_search_results(rows, vectors: np.ndarray, query_ids, k: int) -> None:
    ground_truth = exact_nearest_neighbours(vectors, query_ids, k)
    assert len(
        ground_truth & {(row.query_id, row.vec_id) for row in rows}
    ) >= 0.95 * len(ground_truth)
    assert len({(row.query_id, row.vec_id) for row in rows}) == len(ground_truth)
    sorted_rows = sorted(rows, key=lambda row: (row.query_id, -row.score, row.vec_id))
    assert [row.rank for row in sorted_rows] == list(range(1, k + 1)) * len(query_ids)
    exact_scores = [vectors[row.query_id] @ vectors[row.vec_id] for row in rows]
    assert [row.score for row in rows] == pytest.approx(exact_scores, rel=1e-12)


def test_lsh_collision_rate_meets_target_recall_at_threshold():
    rng = np.random.default_rng(1)
    base = normalize_rows(rng.normal(size=(2000, 32)))
    noise = rng.normal(size=(2000, 32))
    orthogonal = normalize_rows(
        noise - (noise * base).sum(axis=1, keepdims=True) * base
    )
    buckets = PStableLsh.tuned(32, 100_000, 0.95, 0.995, seed=0).buckets
    similar = 0.95 * base + math.sqrt(1 - 0.95**2) * orthogonal
    assert (buckets(base) == buckets(similar)).any(axis=1).mean() > 0.985
    assert (buckets(base) == buckets(orthogonal)).any(axis=1).mean() < 0.005


@pytest.mark.parametrize("block_rows", [512, 16])
def test_duplicates_match_brute_force_comparison(spark, block_rows):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 16))[np.r_[[0] * 100, rng.integers(0, 40, 150)]]
    vectors = (centres + rng.normal(0, 0.2, centres.shape)) * rng.uniform(
        0.1, 9, (250, 1)
    )
    vectors = np.vstack([vectors, vectors[[3] * 30 + [120, 121, 121]]])
    adjacency = normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.95
    roots = reference_connected_components(
        range(len(vectors)), zip(*np.nonzero(adjacency), strict=True)
    )
    embeddings_df = create_embeddings_df(spark, enumerate(vectors))
    assert bag(
        find_embedding_duplicates(embeddings_df, recall=1 - 1e-7, block_rows=block_rows)
    ) == bag(
        (vec_id, adjacency[vec_id].sum() - 1, root, vec_id == root)
        for vec_id, root in roots.items()
    )


def test_dense_near_duplicate_cluster_keeps_all_edges_to_border_points(spark):
    rng = np.random.default_rng(5)
    noise_scale = np.r_[np.full(3000, 0.01), rng.uniform(0.05, 0.5, 60)][:, None]
    vectors = rng.normal(size=16) + noise_scale * rng.normal(size=(3060, 16))
    vectors = np.vstack([vectors, vectors[[7, 7, 3030]], rng.normal(size=(100, 16))])
    adjacency = normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.95
    roots = np.arange(len(vectors))
    while (
        (next_roots := np.where(adjacency, roots, len(roots)).min(axis=1)) < roots
    ).any():
        roots = next_roots
    result_df = find_embedding_duplicates(
        create_embeddings_df(spark, enumerate(vectors)), recall=1 - 1e-6, block_rows=64
    )
    assert bag(result_df) == bag(
        (vec_id, adjacency[vec_id].sum() - 1, root, vec_id == root)
        for vec_id, root in enumerate(roots.tolist())
    )


def test_invalid_vectors_have_no_duplicates(spark):
    rows = [
        *enumerate(INVALID_VECTORS * 2),
        (20, [1e200, 1e200]),
        (21, [1e-200, 1e-200]),
    ]
    rows += [(22, [2, 2]), (22, [2, 2]), (22, None), (23, [-1, -1]), (None, [1, 1])]
    embeddings_df = create_embeddings_df(spark, rows).withColumns(
        {"id": lit(0), "vector": lit("old")}
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id in [*range(6), *range(7, 13), 23]]
    expected += [(6, 1, 6, True), (13, 1, 6, False)]
    expected += [(20, 2, 20, True), (21, 2, 20, False), (22, 2, 20, False)]
    assert bag(find_embedding_duplicates(embeddings_df)) == bag(expected)
    assert find_embedding_duplicates(create_embeddings_df(spark, [])).collect() == []


def test_duplicates_are_found_per_vector_dimension(spark):
    vectors = [[1, 0], [1, 0.01], [0, 1], [-1, 0], [0, -1]]
    vectors += [[1, 0, 0], [1, 0, 0], [1, 0.01, 0], [0, 0, 1], [1, 0, 0, 0]]
    roots = [0, 0, 2, 3, 4, 5, 5, 5, 8, 9]
    edge_counts = [1, 1, 0, 0, 0, 2, 2, 2, 0, 0]
    assert bag(
        find_embedding_duplicates(create_embeddings_df(spark, enumerate(vectors)))
    ) == bag(
        (vec_id, edge_counts[vec_id], root, vec_id == root)
        for vec_id, root in enumerate(roots)
    )


@pytest.mark.parametrize(
    ("degrees", "level", "value"), [(1, 0.95, 3.841), (10, 0.99, 23.209)]
)
def test_chi_square_quantiles_match_reference_values(degrees, level, value):
    assert chi_square_quantile(degrees, level) == pytest.approx(value, abs=1e-3)


def test_kd_tree_visits_all_points_within_radius_and_prunes_most_others():
    rng = np.random.default_rng(3)
    points = rng.normal(size=(2000, 3)).round(1)
    queries = rng.normal(size=(50, 3))
    tree = KdTree(points, 16)
    visited = np.zeros((50, 2000), bool)
    for leaf, query_indices in tree.reached(queries, np.full(50, 0.2)):
        visited[np.ix_(query_indices, tree.leaves[leaf])] = True
    assert visited[((queries[:, None] - points) ** 2).sum(axis=2) <= 0.2].all()
    assert visited.mean() < 0.15


def test_multi_cell_search_finds_top_k_inner_products(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(12, 24))[rng.integers(0, 12, 1500)]
    vectors = (vectors + rng.normal(0, 0.5, vectors.shape)) * rng.uniform(
        0.5, 2, (1500, 1)
    )
    vectors[::3] = vectors[0]
    embeddings_df = create_embeddings_df(spark, enumerate(vectors))
    options = {"cell_rows": 200, "query_block_rows": 40, "sample_rows": 300}
    results = find_nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id % 10 = 0"), 10, **options
    ).collect()
    assert_valid_search_results(results, vectors, range(0, 1500, 10), 10)


def test_ties_among_many_identical_vectors_are_broken_by_id(spark):
    embeddings_df = spark.range(60_000).selectExpr(
        "id AS vec_id", "array(1D, 2D) AS embedding"
    )
    result_df = find_nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id % 20 = 1"), 3
    )
    assert bag(result_df) == bag(
        (query_id, rank, vec_id, 5.0)
        for query_id in range(1, 60_000, 20)
        for rank, vec_id in enumerate([0, 2, 3] if query_id == 1 else [0, 1, 2], 1)
    )


def test_search_excludes_invalid_vectors(spark):
    rows = [
        *enumerate(INVALID_VECTORS),
        (10, [1, 0]),
        (11, [2, 5]),
        (12, [2, 5]),
        (12, [2, 5]),
    ]
    embeddings_df = create_embeddings_df(
        spark, [*rows, (13, [-3, 0]), (None, [9, 9])]
    ).withColumn("score", lit(0))
    result_df = find_nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id <= 10"), 20
    )
    assert bag(result_df) == bag(
        [(10, 1, 11, 2.0), (10, 2, 12, 2.0), (10, 3, 13, -3.0)]
    )
    assert (
        find_nearest_neighbours(
            create_embeddings_df(spark, []), embeddings_df, 20
        ).collect()
        == []
    )


def test_queries_only_match_vectors_of_same_dimension(spark):
    vectors = [[1, 0], [2, 0], [3, 1], [-1, 0], [1, 0, 1], [2, 0, 5], [4, 1, 0]]
    queries_df = create_embeddings_df(
        spark, [(0, vectors[0]), (4, vectors[4]), (9, [1, 1, 1, 1])]
    )
    result_df = find_nearest_neighbours(
        create_embeddings_df(spark, enumerate(vectors)), queries_df, 2
    )
    assert bag(result_df) == bag(
        [(0, 1, 2, 3.0), (0, 2, 1, 2.0), (4, 1, 5, 7.0), (4, 2, 6, 4.0)]
    )


def test_neighbours_job_meets_target_recall_on_sample_embeddings(
    spark, data_dir, stored
):
    vectors = np.vstack(stored("embeddings").sort_values("vec_id").embedding).astype(
        float
    )
    results = jobs.embedding_neighbours(spark, data_dir).collect()
    assert_valid_search_results(results, vectors, range(0, len(vectors), 20), 20)
