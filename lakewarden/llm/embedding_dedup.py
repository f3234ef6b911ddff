"""Near-duplicate embedding detection using Euclidean p-stable LSH (Datar et al., 2004).

For unit vectors, a cosine threshold is equivalent to a Euclidean distance threshold. In each hash
table, a vector's bucket is a tuple of shifted and floored Gaussian projections. Candidate pairs
that share a bucket are verified by exact cosine similarity, and each link is counted only in the
first table where the pair collides.

Near-duplicates cause bucket skew. Vectors within half the threshold angle of a hub vector form a
cluster (the ``clump`` column). By the triangle inequality they are all linked to each other, so
these links are counted directly and members only need comparing with vectors outside the cluster.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, expr, struct

from lakewarden.frames import (
    create_local_df,
    materialize,
    prepare_for_skew_join,
    union_all,
)
from lakewarden.llm.arrays import slice_by_size, hash_rows, parent_indices
from lakewarden.llm.linking import (
    TILE_KEYS,
    hash_to_block,
    component_roots,
    replicate_to_tiles,
    with_connected_components,
)
from lakewarden.llm.tasks import quoted_col, map_batches, map_groups
from lakewarden.llm.vectors import (
    as_matrix,
    count_by_dimension,
    filter_by_dimension,
    normalize_rows,
    select_valid_vectors,
)

BUCKET_WIDTH_IN_RADII = 4.0
FALSE_POSITIVES_PER_BUCKET = 0.1
ROW_BATCH_SIZE = 256

# Well above the floating-point error of a cosine similarity.
_TOLERANCE = 1e-9
_LINKS_SCHEMA = "id long, root long, n_links long"


@dataclass(frozen=True)
class PStableLsh:
    """Random projections and shifts for each hash table, in units of the bucket width."""

    projections: np.ndarray
    shifts: np.ndarray

    @classmethod
    def tuned(
        cls,
        dimension: int,
        num_vectors: int,
        threshold: float,
        recall: float,
        seed: int,
    ):
        """Choose enough projections to separate unrelated vectors, and tables to meet ``recall``."""
        radius = math.sqrt(2 - 2 * threshold)
        width = BUCKET_WIDTH_IN_RADII * radius
        p_near = _collision_probability(width / radius)
        p_far = _collision_probability(width / math.sqrt(2))
        hashes_per_table = math.ceil(
            math.log(FALSE_POSITIVES_PER_BUCKET / max(num_vectors, 1)) / math.log(p_far)
        )
        num_tables = math.ceil(
            math.log1p(-recall) / math.log1p(-(p_near**hashes_per_table))
        )
        rng = np.random.default_rng(seed)
        projections = rng.normal(size=(dimension, num_tables, hashes_per_table)) / width
        return cls(projections, rng.random((num_tables, hashes_per_table)))

    def units(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        return normalize_rows(as_matrix(vectors, len(self.projections)))

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket id in each hash table. Ids are distinct across tables."""
        cells = np.floor(
            np.tensordot(unit_vectors, self.projections, 1) + self.shifts
        ).astype(np.int64)
        return hash_rows(cells).view(np.int64) ^ np.arange(len(self.shifts))


def find_embedding_duplicates(
    df: DataFrame,
    *,
    threshold: float = 0.95,
    recall: float = 0.995,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    block_rows: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Find near-duplicates and return ``n_links``, ``component_id`` and ``kept`` for each id.

    ``component_id`` is the minimum id in the connected component. Pairs with cosine similarity
    below ``threshold`` are never linked. A pair exactly at the threshold is found with probability
    ``recall``, and closer pairs with higher probability. Identical vectors are always found, and
    are counted without pairwise comparison. Buckets of any size are compared in tiles of two
    blocks of about ``block_rows`` rows, and a tight cluster of near-duplicates takes linear time.

    Only vectors of the same dimension are compared. A vector has no links if it is null or zero,
    or has a null or non-finite component. Rows are deduplicated by id, keeping the minimum valid
    vector, and rows with a null id are dropped. Other columns are ignored, and empty input returns
    no rows.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("threshold and recall lie strictly between 0 and 1")
    vectors_df = materialize(select_valid_vectors(df, id_col, vector_col), "vectors")
    distinct_df = vectors_df.groupBy("vector").agg(
        F.min("id").alias("id"), F.count("*").alias("copies")
    )
    distinct_df = materialize(distinct_df, "distinct-vectors")

    links_df = create_local_df(df.sparkSession, [], _LINKS_SCHEMA)
    for dimension, count in count_by_dimension(vectors_df).items():
        if count > 1:
            hashing = PStableLsh.tuned(dimension, count, threshold, recall, seed)
            same_dim_df = filter_by_dimension(distinct_df, dimension)
            links_df = links_df.unionByName(
                _find_similarity_links(same_dim_df, hashing, threshold, block_rows)
            )
    canonical_df = distinct_df.filter("copies > 1").withColumnRenamed("id", "root")
    exact_dups_df = vectors_df.join(prepare_for_skew_join(canonical_df), "vector").drop(
        "vector"
    )
    links_df = materialize(links_df, "vector-links")
    exact_dups_df = materialize(exact_dups_df, "vector-copies")

    degrees_df = links_df.groupBy(col("id").alias("root")).agg(
        F.sum("n_links").alias("n_links")
    )
    link_counts_df = (
        df.select(quoted_col(id_col).cast("long").alias("id"))
        .dropna()
        .distinct()
        .join(exact_dups_df, "id", "left")
        .withColumn("root", coalesce("root", "id"))
        .join(prepare_for_skew_join(degrees_df), "root", "left")
        .selectExpr("id", "coalesce(n_links, 0) + coalesce(copies, 1) - 1 AS n_links")
    )
    edges_df = links_df.select("id", "root").unionByName(
        exact_dups_df.select("id", "root")
    )
    return with_connected_components(link_counts_df, edges_df).toDF(
        id_col, "n_links", "component_id", "kept"
    )


def _collision_probability(ratio: float) -> float:
    """Return one projection's collision probability for a ``ratio`` of bucket width to distance."""
    p_within_width = math.erf(ratio / math.sqrt(2))
    return p_within_width + math.sqrt(2 / math.pi) * math.expm1(-(ratio**2) / 2) / ratio


def _find_similarity_links(
    distinct_df: DataFrame, hashing: PStableLsh, threshold: float, block_rows: int
) -> DataFrame:
    """Find the links among distinct vectors of the same dimension."""
    compare_fn = partial(_compare_tiles, hashing, threshold)
    members_df = materialize(_bucket_members(distinct_df, hashing), "vector-buckets")
    oversized_df = members_df.filter(col("size") > block_rows)
    clusters_df = materialize(
        _cluster_around_hubs(distinct_df, oversized_df, hashing, threshold), "clumps"
    )
    tiles_df = _build_tiles(distinct_df, members_df, clusters_df, block_rows)
    links_df = map_groups(
        tiles_df, ["bucket", *TILE_KEYS], ["id"], compare_fn, _LINKS_SCHEMA
    )
    return union_all([links_df, _intra_cluster_links(clusters_df)])


def _bucket_members(distinct_df: DataFrame, hashing: PStableLsh) -> DataFrame:
    """Return the ids in each non-singleton ``bucket``, with its ``size`` and a sampled ``hub`` id."""

    def hash_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            for chunk in pa.table(batch).to_batches(ROW_BATCH_SIZE):
                buckets = hashing.buckets(hashing.units(chunk["vector"]))
                yield [
                    np.repeat(chunk["id"].to_numpy(), buckets.shape[1]),
                    buckets.ravel(),
                ]

    hashed_df = map_batches(distinct_df, hash_vectors, "id long, bucket long")
    hub = expr("min_by(id, xxhash64(id))").alias("hub")
    shared_buckets_df = (
        hashed_df.groupBy("bucket")
        .agg(F.count("*").alias("size"), hub)
        .filter("size > 1")
    )
    return hashed_df.join(prepare_for_skew_join(shared_buckets_df), "bucket")


def _cluster_around_hubs(
    distinct_df: DataFrame,
    oversized_df: DataFrame,
    hashing: PStableLsh,
    threshold: float,
) -> DataFrame:
    """Assign vectors to the cluster of their lowest-hash hub, if within half the threshold angle.

    Returns the ``id``, cluster id (``clump``) and ``copies`` of each clustered vector.
    """
    half_angle_cosine = math.sqrt((1 + threshold) / 2) + _TOLERANCE

    def filter_near_hub(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            cosines = (
                hashing.units(batch["vector"]) * hashing.units(batch["centre"])
            ).sum(axis=1)
            matches = batch.filter(cosines >= half_angle_cosine)
            yield [matches["id"], matches["clump"], matches["copies"]]

    hubs_df = oversized_df.groupBy("id").agg(
        expr("min_by(hub, xxhash64(hub))").alias("clump")
    )
    centres_df = distinct_df.selectExpr("id AS clump", "vector AS centre")
    candidates_df = hubs_df.join(distinct_df, "id").join(centres_df, "clump")
    return map_batches(
        candidates_df, filter_near_hub, "id long, clump long, copies long"
    )


def _intra_cluster_links(clusters_df: DataFrame) -> DataFrame:
    """Count each vector's links to the rest of its cluster, using the hub as its ``root``."""
    totals_df = clusters_df.groupBy("clump").agg(F.sum("copies").alias("total"))
    joined_df = clusters_df.join(prepare_for_skew_join(totals_df), "clump")
    return joined_df.selectExpr("id", "clump AS root", "total - copies AS n_links")


def _build_tiles(
    distinct_df: DataFrame,
    members_df: DataFrame,
    clusters_df: DataFrame,
    block_rows: int,
) -> DataFrame:
    """Split each bucket into comparison tiles, skipping pairs within its largest cluster."""
    members_df = members_df.select("id", "bucket").join(
        clusters_df.drop("copies"), "id", "left"
    )
    cluster_sizes_df = members_df.groupBy("bucket", "clump").agg(
        F.count("*").alias("size"), F.count("clump").alias("clumped")
    )
    layout_df = cluster_sizes_df.groupBy("bucket").agg(
        F.max(struct("clumped", "clump"))["clump"].alias("largest"),
        ceil(F.max("clumped") / block_rows).alias("settled_blocks"),
        ceil((F.sum("size") - F.max("clumped")) / block_rows).alias("unsettled_blocks"),
    )
    in_largest_cluster = expr("coalesce(clump = largest, false)")
    flagged_df = members_df.join(prepare_for_skew_join(layout_df), "bucket").withColumn(
        "settled", in_largest_cluster
    )
    tiles_df = replicate_to_tiles(flagged_df.join(distinct_df, "id"))
    return tiles_df.select(
        "bucket", *TILE_KEYS, "block", "id", "clump", "copies", "vector"
    )


def _compare_tiles(
    hashing: PStableLsh, threshold: float, table: pa.Table, offsets: np.ndarray
) -> Iterator[list]:
    """Compare vectors within tiles; yield each linked row's id, component root and new link count."""
    tile_sizes = np.diff(offsets)
    for tile_slice in slice_by_size(tile_sizes, ROW_BATCH_SIZE):
        chunk = table[offsets[tile_slice.start] : offsets[tile_slice.stop]]
        unit_vectors = hashing.units(chunk["vector"])
        left, right = np.nonzero(np.triu(unit_vectors @ unit_vectors.T >= threshold, 1))
        tile = parent_indices(tile_sizes[tile_slice])
        block = chunk["block"].to_numpy()
        is_diagonal = np.equal(*(chunk[name].to_numpy() for name in TILE_KEYS))
        pair_mask = (tile[left] == tile[right]) & (
            is_diagonal[left] | (block[left] != block[right])
        )
        cluster_ids = chunk["clump"]
        pair_mask &= (
            pc.not_equal(cluster_ids.take(left), cluster_ids.take(right))
            .fill_null(True)
            .to_numpy()
        )
        if not pair_mask.any():
            continue
        buckets = hashing.buckets(unit_vectors)
        left, right = _filter_first_collisions(
            left[pair_mask], right[pair_mask], buckets, chunk["bucket"].to_numpy()
        )
        ids, copies = chunk["id"].to_numpy(), chunk["copies"].to_numpy()
        link_counts = np.bincount(
            np.r_[left, right], copies[np.r_[right, left]], len(ids)
        )
        roots = ids[component_roots(len(ids), left, right)]
        yield [
            values[link_counts > 0]
            for values in (ids, roots, link_counts.astype(np.int64))
        ]


def _filter_first_collisions(
    left: np.ndarray,
    right: np.ndarray,
    buckets: np.ndarray,
    current_buckets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Drop pairs that already collided in a hash table before that of their current bucket."""
    current_table = (buckets == current_buckets[:, None]).argmax(axis=1)
    for table, bucket in enumerate(buckets.T[: current_table.max()]):
        is_new = (current_table[left] <= table) | (bucket[left] != bucket[right])
        left, right = left[is_new], right[is_new]
    return left, right
