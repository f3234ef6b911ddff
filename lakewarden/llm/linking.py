"""Cluster candidate groups into duplicate clusters without materializing all pairs in a group.

Each group is split into blocks of bounded size. A task compares the rows of one tile (at most two
blocks) and emits only one edge per row, which is enough to preserve connectivity within the tile.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from lakewarden.operators.graphs import connected_components

TILE_KEYS = ("low_block", "high_block")
MAX_BITMAP_WORDS = 1 << 20


def hash_to_block(id_col: str, num_blocks: Column) -> Column:
    return pmod(xxhash64(id_col), num_blocks)


def replicate_to_tiles(df: DataFrame) -> DataFrame:
    """Replicate rows so that every pair in a group shares a tile, unless both are ``settled``.

    Each input row must carry its group's ``unsettled_blocks`` and ``settled_blocks`` counts.
    """
    settled = col("settled")
    unsettled_blocks = col("unsettled_blocks")
    settled_blocks = col("settled_blocks")
    block = when(settled, unsettled_blocks + hash_to_block("id", settled_blocks))
    num_partners = unsettled_blocks + when(settled, 0).otherwise(settled_blocks)
    tile_key_cols = (least("block", "partner"), greatest("block", "partner"))
    return (
        df.filter(unsettled_blocks > 0)
        .withColumn("block", block.otherwise(hash_to_block("id", unsettled_blocks)))
        .withColumn("partner", explode(sequence(lit(0), num_partners - 1)))
        .withColumns(dict(zip(TILE_KEYS, tile_key_cols, strict=True)))
        .drop("partner")
    )


def prefilter_by_id_bitmap(df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Keep rows whose ``id`` is in ``ids_df``, plus false positives, without shuffling ``df``.

    Broadcasts a bitmap of hashed ids, capped at ``MAX_BITMAP_WORDS`` words regardless of the id
    count. As the bitmap fills up, more false positives are left for the downstream exact join.
    """
    word_index = pmod(xxhash64("id"), lit(MAX_BITMAP_WORDS))
    bit_mask = expr("shiftleft(1L, int(shiftrightunsigned(xxhash64(id), 58)))")
    bitmap = broadcast(
        ids_df.groupBy(word_index.alias("word")).agg(bit_or(bit_mask).alias("bits"))
    )
    is_set = (word_index == col("word")) & (bit_mask.bitwiseAND(col("bits")) != 0)
    return df.join(bitmap, is_set, "left_semi")


def component_roots(num_rows: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest row index in each row's connected component, within a single task."""
    roots = np.arange(num_rows)
    while (unmerged := left != right).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        left, right = roots[left], roots[right]
    return roots


def with_connected_components(df: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the smallest id reachable via edges (``id``, ``root``), and ``kept``."""
    components = connected_components(edges.selectExpr("id AS node", "root AS other"))
    return (
        df.join(
            components.selectExpr("node AS id", "component AS component_id"),
            "id",
            "left",
        )
        .withColumn("component_id", coalesce("component_id", "id"))
        .withColumn("kept", col("id") == col("component_id"))
    )
