"""Maximum inner product search with stable projections and a kd-tree (SRS, Sun et al., 2014).

An extra coordinate maps all vectors onto a sphere, where a larger inner product means a smaller
distance. Under ``m`` Gaussian projections, a squared distance is multiplied by a chi-square
variable with ``m`` degrees of freedom. A query therefore verifies candidates in order of projected
distance, and stops once that exceeds the chi-square quantile times the true distance of its k-th
best result: at that confidence level, any better vector would already have been seen.

The top of the tree is fitted on a sample and partitions the vectors into cells; tasks build the
subtrees. A query searches its own cell first, then only the cells its stopping test cannot prune.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    desc,
    expr,
    lit,
    row_number,
)

from lakewarden.frames import create_local_df, materialize
from lakewarden.llm.arrays import run_offsets
from lakewarden.llm.kd_tree import KdTree
from lakewarden.llm.linking import hash_to_block
from lakewarden.llm.tasks import map_batches, uniform
from lakewarden.llm.vectors import (
    as_matrix,
    count_by_dimension,
    filter_by_dimension,
    normalize_rows,
    select_valid_vectors,
)

LEAF_ROWS = 256
PAIR_BATCH_SIZE = 1024

# Well above the floating-point rounding error of a squared distance on the unit sphere.
_TOLERANCE = 1e-9
_NEIGHBOURS_SCHEMA = "query_id long, id long, score double"


def find_nearest_neighbours(
    df: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    projections: int = 10,
    confidence: float = 0.99,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    cell_rows: int = 8192,
    query_block_rows: int = 1024,
    sample_rows: int = 16_384,
    seed: int = 0,
) -> DataFrame:
    """Return the approximate top ``k`` rows by inner product per ``query_id``, with 1-based ``rank``.

    Every row is indexed; ``sample_rows`` only limits the sample used to fit the cells. Each true
    neighbour is found with probability at least ``confidence``. ``score`` is the exact inner
    product in double precision, and ties are broken by the smaller id. A query never matches its
    own id, and returns all other rows if there are at most ``k``. A task holds about ``cell_rows``
    vectors and ``query_block_rows`` queries, regardless of cell skew. Identical vectors tie for
    every query, so only their ``k + 1`` smallest ids are kept, which does not affect the results.

    A query only searches vectors of the same dimension. A vector is skipped if it is null or zero,
    has a null or non-finite component, or has a null id. For duplicate ids, the smallest valid
    vector is used. Other columns are ignored, and the result is empty if either input is empty.
    """
    if k < 1 or not 0 < confidence < 1:
        raise ValueError(
            "k is at least 1, and confidence lies strictly between 0 and 1"
        )
    vectors = materialize(
        _limit_duplicate_vectors(select_valid_vectors(df, id_col, vector_col), k + 1),
        "vectors",
    )
    valid_queries = select_valid_vectors(queries, id_col, vector_col)
    result_df = create_local_df(df.sparkSession, [], f"{_NEIGHBOURS_SCHEMA}, rank int")
    for dimension, count in count_by_dimension(vectors).items():
        dim_vectors = filter_by_dimension(vectors, dimension)
        dim_queries = filter_by_dimension(valid_queries, dimension)
        max_norm = dim_vectors.selectExpr(
            "max(aggregate(vector, 0D, (n, x) -> hypot(n, x)))"
        ).first()[0]
        projection_matrix = np.random.default_rng(seed).normal(
            size=(dimension + 1, projections)
        )
        params = _SearchParams(
            projection_matrix, max_norm, chi_square_quantile(projections, confidence), k
        )

        sampled_df = dim_vectors.filter(uniform("id") < sample_rows / count)
        sample = (
            sampled_df.orderBy(uniform("id"), "id")
            .limit(sample_rows)
            .toArrow()["vector"]
        )
        sampled_per_cell = math.ceil(cell_rows * len(sample) / count)
        cell_tree = KdTree(
            params.project_rows(params.read(sample)), max(sampled_per_cell, 1)
        )
        neighbours = _search_cells(
            params, cell_tree, dim_vectors, dim_queries, (cell_rows, query_block_rows)
        )
        result_df = result_df.unionByName(neighbours)
    return result_df.select("query_id", "rank", col("id").alias(id_col), "score")


def chi_square_quantile(degrees_of_freedom: int, probability: float) -> float:
    """Return the chi-square quantile (inverse CDF) at ``probability``, found by bisection."""

    def cdf(value: float) -> float:
        half = value / 2
        orders = (degrees_of_freedom / 2 + term for term in range(int(value) + 100))
        return sum(
            math.exp(n * math.log(half) - half - math.lgamma(n + 1)) for n in orders
        )

    low, high = 0.0, 10.0 * degrees_of_freedom + 100
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


@dataclass(frozen=True)
class _SearchParams:
    """Projection ``matrix``, maximum vector norm (``longest``) and early-stopping ``quantile``."""

    matrix: np.ndarray
    longest: float
    quantile: float
    k: int

    def read(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        return as_matrix(vectors, len(self.matrix) - 1)

    def project_rows(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.longest
        extra_coord = np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))
        return np.column_stack([scaled, extra_coord]) @ self.matrix

    def project_queries(self, queries: np.ndarray) -> np.ndarray:
        return normalize_rows(queries) @ self.matrix[:-1]

    def stopping_reach(self, queries: np.ndarray, bar: np.ndarray) -> np.ndarray:
        """Return each query's squared projected stopping radius, given its k-th best score ``bar``."""
        norms = np.einsum("ij,ij->i", queries, normalize_rows(queries))
        return (
            self.quantile * np.maximum(2 - 2 * bar / norms / self.longest, 0)
            + _TOLERANCE
        )

    def search_tile(self, rows: pa.Table, queries: pa.Table) -> pa.Table:
        """Verify candidates in an expanding projected radius until each query's stopping test passes."""
        vectors = self.read(rows["vector"])
        query_vectors = self.read(queries["vector"])
        ids = rows["id"].to_numpy()
        query_ids = queries["id"].to_numpy()
        points = self.project_rows(vectors)
        query_points = self.project_queries(query_vectors)
        tree = KdTree(points, LEAF_ROWS)
        top_k = _TopK(queries["bar"].to_numpy(), self.k)
        max_sq_radius = 4 * np.linalg.norm(self.matrix, 2) ** 2 + _TOLERANCE
        stop_sq_radius = self.stopping_reach(query_vectors, top_k.bar)
        sq_radius = np.where(
            np.isfinite(stop_sq_radius), stop_sq_radius / 2, self.quantile / 64
        )
        searched_sq_radius = np.full(len(query_vectors), -1.0)
        while len(active := np.flatnonzero(searched_sq_radius < sq_radius)):
            for leaf, leaf_queries in tree.reached(
                query_points[active], sq_radius[active]
            ):
                leaf_queries = active[leaf_queries]
                leaf_rows = tree.leaves[leaf]
                sq_dists = _squared_distances(
                    query_points[leaf_queries], points[leaf_rows]
                )
                in_shell = (searched_sq_radius[leaf_queries, None] < sq_dists) & (
                    sq_dists <= sq_radius[leaf_queries, None]
                )
                query_idx, row_idx = np.nonzero(in_shell)
                not_self = query_ids[leaf_queries[query_idx]] != ids[leaf_rows[row_idx]]
                query_idx = leaf_queries[query_idx[not_self]]
                row_idx = leaf_rows[row_idx[not_self]]
                top_k.offer(
                    query_idx,
                    ids[row_idx],
                    _pairwise_inner_products(
                        query_vectors, query_idx, vectors, row_idx
                    ),
                )
            stop_sq_radius = np.minimum(
                self.stopping_reach(query_vectors, top_k.bar), max_sq_radius
            )
            searched_sq_radius = np.maximum(searched_sq_radius, sq_radius)
            sq_radius = np.minimum(2 * sq_radius, stop_sq_radius)
        query_idx, rank_idx = np.nonzero(top_k.scores > -np.inf)
        columns = [
            query_ids[query_idx],
            top_k.ids[query_idx, rank_idx],
            top_k.scores[query_idx, rank_idx],
        ]
        return pa.table(columns, names=["query_id", "id", "score"])


class _TopK:
    """Running top ``k`` rows per query, and the minimum score (``bar``) a new candidate needs."""

    def __init__(self, bar: np.ndarray, k: int):
        self.bar = bar.copy()
        self.scores = np.full((len(bar), k), -np.inf)
        self.ids = np.zeros((len(bar), k), np.int64)

    def offer(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        eligible = scores >= self.bar[query_idx]
        k = self.ids.shape[1]
        changed = np.unique(query_idx[eligible])
        query_idx = np.concatenate([query_idx[eligible], np.repeat(changed, k)])
        ids = np.concatenate([ids[eligible], self.ids[changed].ravel()])
        scores = np.concatenate([scores[eligible], self.scores[changed].ravel()])
        order = np.lexsort((ids, -scores, query_idx))
        top_idx = order[run_offsets(query_idx[order])[:-1, None] + np.arange(k)]
        self.ids[changed], self.scores[changed] = ids[top_idx], scores[top_idx]
        self.bar[changed] = np.maximum(self.bar[changed], scores[top_idx[:, -1]])


def _search_cells(
    params: _SearchParams,
    cell_tree: KdTree,
    vectors: DataFrame,
    queries: DataFrame,
    tile_rows: tuple[int, int],
) -> DataFrame:
    """Return each query's ranked neighbours. All vectors and queries must have the same dimension."""

    @arrow_udf("long")
    def locate_row_cell(values: pa.Array) -> pa.Array:
        return pa.array(cell_tree.locate(params.project_rows(params.read(values))))

    @arrow_udf("long")
    def locate_query_cell(values: pa.Array) -> pa.Array:
        return pa.array(cell_tree.locate(params.project_queries(params.read(values))))

    def route_to_other_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            query_vectors = params.read(batch["vector"])
            min_scores = batch["bar"].to_numpy()
            sq_radius = params.stopping_reach(query_vectors, min_scores)
            for cell, query_idx in cell_tree.reached(
                params.project_queries(query_vectors), sq_radius
            ):
                routed = batch.take(
                    query_idx[batch["cell"].to_numpy()[query_idx] != cell]
                )
                yield [
                    routed["id"],
                    routed["vector"],
                    routed["bar"],
                    np.full(len(routed), cell),
                ]

    index = materialize(
        vectors.withColumn("cell", locate_row_cell("vector")), "vector-index"
    )
    located_queries = materialize(
        queries.withColumn("cell", locate_query_cell("vector")), "queries"
    )
    same_cell_matches = _scan_cells(
        params, index, located_queries.withColumn("bar", lit(-math.inf)), *tile_rows
    )
    same_cell_matches = materialize(
        _rank_top_k(same_cell_matches, params.k), "neighbours"
    )
    kth_scores = same_cell_matches.filter(col("rank") == params.k).selectExpr(
        "query_id AS id", "score AS bar"
    )
    bounded_queries = located_queries.join(kth_scores, "id", "left").fillna(
        {"bar": -math.inf}
    )
    schema = f"id long, vector {dict(queries.dtypes)['vector']}, bar double, cell long"
    other_cell_matches = _scan_cells(
        params,
        index,
        map_batches(bounded_queries, route_to_other_cells, schema),
        *tile_rows,
    )
    return _rank_top_k(
        same_cell_matches.drop("rank").unionByName(other_cell_matches), params.k
    )


def _scan_cells(
    params: _SearchParams,
    index: DataFrame,
    probes: DataFrame,
    cell_rows: int,
    block_rows: int,
) -> DataFrame:
    """Search each query's ``cell`` for scores of at least its ``bar``, in tiles of bounded size."""
    part_counts = index.groupBy("cell").agg(
        ceil(F.count("*") / cell_rows).alias("parts")
    )
    block_counts = probes.groupBy("cell").agg(
        ceil(F.count("*") / block_rows).alias("blocks")
    )
    # Safe to broadcast: the number of cells is bounded by the sample size.
    layout = broadcast(materialize(part_counts.join(block_counts, "cell"), "cells"))
    tiled_rows = index.join(layout, "cell").select(
        *index.columns,
        hash_to_block("id", col("parts")).alias("part"),
        expr("explode(sequence(0, blocks - 1))").alias("block"),
    )
    tiled_queries = probes.join(layout, "cell").select(
        *probes.columns,
        expr("explode(sequence(0, parts - 1))").alias("part"),
        hash_to_block("id", col("blocks")).alias("block"),
    )
    tile_keys = ("cell", "part", "block")
    tiles = tiled_rows.groupBy(*tile_keys).cogroup(tiled_queries.groupBy(*tile_keys))
    return tiles.applyInArrow(
        lambda rows, queries: params.search_tile(rows, queries), _NEIGHBOURS_SCHEMA
    )


def _limit_duplicate_vectors(vectors: DataFrame, max_copies: int) -> DataFrame:
    """Keep the ``max_copies`` smallest ids per vector. Spark prunes large groups before the shuffle."""
    row_num = row_number().over(Window.partitionBy("vector").orderBy("id"))
    return (
        vectors.withColumn("copy", row_num)
        .filter(col("copy") <= max_copies)
        .drop("copy")
    )


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    score_window = Window.partitionBy("query_id").orderBy(desc("score"), "id")
    return matches.withColumn("rank", row_number().over(score_window)).filter(
        col("rank") <= k
    )


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T


def _pairwise_inner_products(
    queries: np.ndarray, query_idx: np.ndarray, vectors: np.ndarray, row_idx: np.ndarray
) -> np.ndarray:
    """Compute inner products pair by pair, so identical vectors get bit-identical scores."""
    products = np.empty(len(query_idx))
    for start in range(0, len(query_idx), PAIR_BATCH_SIZE):
        pairs = slice(start, start + PAIR_BATCH_SIZE)
        left = queries.take(query_idx[pairs], axis=0)
        right = vectors.take(row_idx[pairs], axis=0)
        products[pairs] = np.einsum("ij,ij->i", left, right)
    return products
