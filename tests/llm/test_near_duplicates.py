"""Tests for BagMinHash and near-duplicate clustering. All texts are synthetic."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from lakewarden.llm import jobs
from lakewarden.llm.arrays import to_string_array
from lakewarden.llm.bags import Bags
from lakewarden.llm.near_duplicates import find_near_duplicates
from tests.helpers import bag
from tests.llm.helpers import (
    create_documents_df,
    reference_duplicate_clusters,
    apply_random_edits,
    prose,
    shingle_bag,
    weighted_jaccard,
)

REPEATED_PHRASE = "a b c d e f "
TEXTS = [
    prose(1, 200),
    apply_random_edits(prose(1, 200), 1, 5),
    REPEATED_PHRASE * 3,
    REPEATED_PHRASE * 40,
    REPEATED_PHRASE * 100,
    REPEATED_PHRASE * 100 + prose(1, 200),
    "a b",
    "",
]


def expected_rows(clusters: dict[int, int]):
    return bag(
        (doc_id, min_id, doc_id == min_id) for doc_id, min_id in clusters.items()
    )


def test_similarities_match_exact_weighted_jaccard():
    bags = list(map(shingle_bag, TEXTS))
    expected = [[weighted_jaccard(left, right) for right in bags] for left in bags]
    assert Bags.of(to_string_array(TEXTS), 5).similarities().tolist() == expected


def test_signatures_give_unbiased_weighted_jaccard_estimate():
    bags = Bags.of(to_string_array(TEXTS), 5)
    signatures = bags.signatures(8192)
    estimates = (signatures[:, None] == signatures).mean(axis=2)
    assert np.isfinite(signatures).all()
    assert np.abs(estimates - bags.similarities()).max() < 0.02


def test_signatures_are_independent_of_batching():
    texts = [prose(2, 50_000), *TEXTS]
    unbatched = [
        Bags.of(to_string_array([text]), 5).signatures(125)[0] for text in texts
    ]
    assert np.array_equal(
        Bags.of(to_string_array(texts[::-1]), 5).signatures(125)[::-1], unbatched
    )


@pytest.mark.parametrize("block_bytes", [1 << 20, 12_000])
def test_clusters_match_brute_force_reference(spark, block_bytes):
    original, passage = prose(1, 150), prose(2, 120)
    texts = [apply_random_edits(original, seed, 1 + seed % 5) for seed in range(60)] + [
        original
    ] * 20
    # These near-duplicate pairs share a passage with many others, so a pair can span two blocks.
    for seed in range(100, 130):
        texts += [
            f"{passage} {prose(seed, 30)}",
            f"{passage} {prose(seed, 26)} other words",
        ]
    edit_chain = [prose(3, 150)]
    for seed in range(200, 212):
        edit_chain.append(apply_random_edits(edit_chain[-1], seed, 2))
    texts += [*edit_chain, *TEXTS, REPEATED_PHRASE * 90]
    actual = find_near_duplicates(
        create_documents_df(spark, texts), block_bytes=block_bytes
    )
    assert bag(actual) == expected_rows(
        reference_duplicate_clusters(dict(enumerate(texts)))
    )


def test_clusters_edge_case_rows(spark):
    long_text = prose(4, 150_000)
    words = [f"w{i}" for i in range(14)]
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two words"),
        (5, "two\twords"),
        (5, "two\twords"),
    ]
    rows += [
        (6, "two"),
        (6, "three"),
        (7, "three"),
        (None, "two"),
        (8, long_text),
        (9, "so " + long_text),
    ]
    rows += [(10, long_text[:300_000] + prose(5, 100_000)), (11, " ".join(words))]
    rows += [(12, " ".join(words[:12])), (13, " ".join(words[3:]))]
    docs = create_documents_df(spark, rows).withColumns(
        {"id": lit(0), "kept": lit("old")}
    )
    clusters = {
        1: 1,
        2: 1,
        3: 1,
        4: 4,
        5: 4,
        6: 6,
        7: 6,
        8: 8,
        9: 8,
        10: 10,
        11: 11,
        12: 11,
        13: 13,
    }
    assert bag(find_near_duplicates(docs)) == expected_rows(clusters)
    assert find_near_duplicates(create_documents_df(spark, [])).collect() == []


def test_job_finds_duplicate_clusters_in_sample_corpus(spark, data_dir, stored):
    clusters = reference_duplicate_clusters(
        stored("documents").set_index("doc_id").text.to_dict()
    )
    assert len(set(clusters.values())) < len(clusters)
    assert bag(jobs.text_duplicates(spark, data_dir)) == expected_rows(clusters)
