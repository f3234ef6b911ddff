"""Near-duplicate detection with BagMinHash, LSH banding and exact multiset overlap verification.

1. Texts with identical bags of shingles are linked by digest and reduced to one representative.
2. Texts that match on a signature band share a bucket. Each bucket is assigned to its most
   connected member, its *hub*, so a text is shuffled once per hub instead of once per band.
3. A hub's members are compared in blocks, with the hub replicated to every block. This resolves a
   group of near-duplicates of any size in linear time.
4. In multi-block groups, members that were not linked to the hub must still be compared with the
   other blocks. A lossless prefix filter first prunes those that only share a passage.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
    struct,
    when,
)

from lakewarden.frames import materialize, prepare_for_skew_join, union_all
from lakewarden.llm.arrays import to_string_array, slice_by_size, hash_rows, run_offsets
from lakewarden.llm.bags import Bags
from lakewarden.llm.linking import (
    TILE_KEYS,
    hash_to_block,
    component_roots,
    replicate_to_tiles,
    prefilter_by_id_bitmap,
    with_connected_components,
)
from lakewarden.llm.tasks import (
    TEXT_BATCH_BYTES,
    select_id_and_text,
    map_batches,
    map_groups,
)

# Added to each text's byte length when sizing blocks, which also bounds the rows per block.
ROW_OVERHEAD_BYTES = 2048


def find_near_duplicates(
    docs: DataFrame,
    *,
    threshold: float = 0.8,
    shingle_words: int = 5,
    bands: int = 25,
    band_size: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = 1 << 20,
) -> DataFrame:
    """Return each id with the smallest id in its duplicate cluster (``component_id``) and ``kept``.

    Texts are linked only if the weighted Jaccard similarity of their shingles is at least
    ``threshold``; clusters are the connected components. The default bands miss 1 in 20,000 pairs
    at similarity 0.8. Case and whitespace differences are ignored, and texts are not truncated.

    A text shorter than one shingle matches only texts with the same words, so null, empty and blank
    texts form one cluster. Rows that share an id are treated as one document with the edges of all
    its texts, and rows with a null id are dropped. Other columns are ignored; empty input returns
    no rows.
    """
    verifier = _SimilarityVerifier(threshold, shingle_words, bands, band_size)
    texts = select_id_and_text(docs, id_col, text_col)
    schema = "id long, load long, digest binary, buckets array<long>"
    signatures = materialize(map_batches(texts, verifier.sign, schema), "signatures")
    first_row = F.min(struct("id", "load", "buckets")).alias("first")
    representatives = signatures.groupBy("digest").agg(
        first_row, count("*").alias("copies")
    )
    representatives = materialize(
        representatives.select("digest", "copies", "first.*"), "originals"
    )
    duplicate_roots = representatives.filter("copies > 1").selectExpr(
        "digest", "id AS root"
    )
    edges = [signatures.join(duplicate_roots, "digest")]

    members = _hub_members(representatives)
    block_counts = members.groupBy("hub").agg(
        _count_blocks(lit(True), block_bytes).alias("blocks")
    )
    hashed_block = array(hash_to_block("id", col("blocks")))
    blocks = when(expr("id = hub"), expr("sequence(0, blocks - 1)")).otherwise(
        hashed_block
    )
    blocked_df = members.join(prepare_for_skew_join(block_counts), "hub").withColumn(
        "block", explode(blocks)
    )
    candidate_texts = prefilter_by_id_bitmap(texts, members)
    verified_df = verifier.check(
        blocked_df, candidate_texts, ["block"], split=expr("blocks > 1")
    )
    verified_df = materialize(verified_df, "checked")
    edges.append(verified_df)

    multi_block_df = verified_df.filter("prefix IS NOT NULL")
    if not multi_block_df.filter("NOT settled").isEmpty():
        candidates = _prefix_filter_candidates(multi_block_df)
        tiles = _build_candidate_tiles(candidates, block_bytes)
        candidate_texts = prefilter_by_id_bitmap(texts, candidates)
        edges.append(
            verifier.check(tiles, candidate_texts, list(TILE_KEYS), split=lit(False))
        )
    edges = union_all(df.select("id", "root") for df in edges)
    clusters = with_connected_components(signatures.select("id").distinct(), edges)
    return clusters.toDF(id_col, "component_id", "kept")


@dataclass(frozen=True)
class _SimilarityVerifier:
    threshold: float
    shingle_words: int
    bands: int
    band_size: int

    def sign(self, batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            row_bytes = pc.binary_length(batch["text"]).to_numpy() + ROW_OVERHEAD_BYTES
            for rows in slice_by_size(row_bytes, TEXT_BATCH_BYTES):
                bags = Bags.of(to_string_array(batch["text"][rows]), self.shingle_words)
                signatures = bags.signatures(self.bands * self.band_size)
                buckets = hash_rows(signatures.reshape(-1, self.bands, self.band_size))
                digests = [digest.tobytes() for digest in bags.digests()]
                yield [
                    batch["id"][rows],
                    row_bytes[rows],
                    digests,
                    list(buckets.view(np.int64)),
                ]

    def check(
        self, df: DataFrame, texts: DataFrame, group_keys: list[str], split: Column
    ) -> DataFrame:
        """Link similar rows within each group defined by ``hub`` and ``group_keys``.

        ``root`` is the smallest id reachable within the group, and ``settled`` marks rows connected
        to the hub. ``prefix`` is populated only for rows where ``split`` is true.
        """
        group_keys = ["hub", *group_keys]
        joined_df = df.select(*group_keys, "id", "load", split.alias("split")).join(
            texts, "id"
        )
        schema = "hub long, id long, load long, root long, settled boolean, prefix array<long>"
        return map_groups(joined_df, group_keys, ["id"], self._check_groups, schema)

    def _check_groups(self, table: pa.Table, offsets: np.ndarray) -> Iterator[list]:
        hubs, ids, split = (table[name].to_numpy() for name in ("hub", "id", "split"))
        roots = ids.copy()
        settled = np.zeros(len(ids), bool)
        prefixes = [None] * len(ids)
        for rows in (slice(*bounds) for bounds in pairwise(offsets)):
            bags = Bags.of(to_string_array(table["text"][rows]), self.shingle_words)
            similar_pairs = np.nonzero(
                np.triu(bags.similarities() >= self.threshold, 1)
            )
            roots[rows] = ids[rows][component_roots(bags.count, *similar_pairs)]
            hub_idx = np.argmax(ids[rows] == hubs[rows])
            settled[rows] = roots[rows] == roots[rows][hub_idx]
            if split[rows.start]:
                prefixes[rows] = self._prefixes(bags, hub_idx)
        yield [hubs, ids, table["load"].to_numpy(), roots, settled, prefixes]

    def _prefixes(self, bags: Bags, hub_idx: int) -> list[np.ndarray]:
        """Return each bag's prefix, long enough that the prefixes of similar bags must overlap.

        This holds for any element order shared by all bags. The hub's elements are sorted last
        because they are common to the whole group.
        """
        bag_idx, elements = bags.occurrences()
        sorted_elements = elements[
            np.lexsort(
                (elements, np.isin(elements, elements[bag_idx == hub_idx]), bag_idx)
            )
        ]
        sorted_bags = np.split(
            sorted_elements.view(np.int64), run_offsets(bag_idx)[1:-1]
        )
        return [
            bag[: len(bag) - int(self.threshold * len(bag)) + 1] for bag in sorted_bags
        ]


def _hub_members(representatives: DataFrame) -> DataFrame:
    """Return one row per text and hub, for texts that share a bucket with another text."""
    bucketed_df = representatives.select(
        "id", "load", explode("buckets").alias("bucket")
    )
    shared_buckets = bucketed_df.groupBy("bucket").count().filter("count > 1")
    popularity_df = (
        bucketed_df.join(prepare_for_skew_join(shared_buckets), "bucket")
        .groupBy("id", "load")
        .agg(F.sum("count").alias("popularity"), collect_set("bucket").alias("buckets"))
    )
    bucketed_df = materialize(popularity_df, "buckets").withColumn(
        "bucket", explode("buckets")
    )
    hubs = bucketed_df.groupBy("bucket").agg(
        expr("min(struct(-popularity, id)).id AS hub")
    )
    members = bucketed_df.join(prepare_for_skew_join(hubs), "bucket").select(
        "hub", "id", "load"
    )
    return materialize(members.distinct(), "members")


def _prefix_filter_candidates(members: DataFrame) -> DataFrame:
    """Keep members whose prefix overlaps another's, where at least one of the two is unsettled."""
    elements = members.select(
        "hub", "id", "load", "settled", explode("prefix").alias("element")
    )
    shared_elements = (
        elements.groupBy("hub", "element")
        .agg(expr("min(id) < max(id) AND NOT bool_and(settled)").alias("contested"))
        .filter("contested")
    )
    candidates = elements.join(
        prepare_for_skew_join(shared_elements), ["hub", "element"], "left_semi"
    ).drop("element")
    return materialize(candidates.distinct(), "rivals")


def _build_candidate_tiles(candidates: DataFrame, block_bytes: int) -> DataFrame:
    """Build tiles that pair each unsettled candidate with every other candidate of its hub."""
    settled = col("settled")
    block_counts = candidates.groupBy("hub").agg(
        _count_blocks(~settled, block_bytes).alias("unsettled_blocks"),
        _count_blocks(settled, block_bytes).alias("settled_blocks"),
    )
    return replicate_to_tiles(
        candidates.join(prepare_for_skew_join(block_counts), "hub")
    )


def _count_blocks(condition: Column, block_bytes: int) -> Column:
    return ceil(F.sum(when(condition, col("load")).otherwise(0)) / block_bytes)
