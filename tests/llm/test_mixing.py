import math
import re

import pytest
from pyspark.sql.functions import lit

from lakewarden.llm import jobs
from lakewarden.llm.mixing import cyclic_weights, mix_sources, repeat_rows, word_count
from tests.helpers import bag, create_df
from tests.llm.helpers import create_documents_df

SIZED_DOCUMENTS_SCHEMA = "doc_id long, source string, size long, quality double"
WEIGHTS_SCHEMA = "source string, weight double"


def reference_source_targets(
    sizes: dict, weights: dict, budget: float, max_epochs: int
) -> dict:
    capped = {}
    while True:
        uncapped_weights = {
            source: weights[source] for source in sizes if source not in capped
        }
        per_weight = (budget - sum(capped.values())) / sum(uncapped_weights.values())
        shares = {
            source: per_weight * weight for source, weight in uncapped_weights.items()
        }
        over_cap = [
            source
            for source, share in shares.items()
            if share > max_epochs * sizes[source]
        ]
        if not over_cap:
            return capped | shares
        capped |= {source: max_epochs * sizes[source] for source in over_cap}


def test_repeats_full_epochs_and_samples_remainder_by_quality(spark):
    rows = [(doc_id, "hot", 10, 9.0 if doc_id % 2 else 1.0) for doc_id in range(6000)]
    docs = create_df(spark, rows, SIZED_DOCUMENTS_SCHEMA)
    weights = create_df(spark, [("hot", 1.0)], WEIGHTS_SCHEMA)
    mixed = mix_sources(docs, weights, scale=2.1).collect()
    partial_epoch = [row for row in mixed if row.copies == 3]
    assert {row.copies for row in mixed} == {2, 3} and len(partial_epoch) == 600
    assert 0.85 < sum(row.quality == 9 for row in partial_epoch) / 600 < 0.93
    assert bag(mix_sources(docs.repartition(5), weights, scale=2.1)) == bag(mixed)


def test_mix_sources_handles_edge_case_rows(spark):
    rows = [
        (1, None, 10, 1.0),
        (1, None, 10, 1.0),
        (2, "none", None, 1.0),
        (3, "none", -4, 1.0),
    ]
    rows += [
        (4, "b", 10, None),
        (5, "b", 10, math.nan),
        (6, "b", 10, -1.0),
        (7, "b", 10, math.inf),
    ]
    rows += [(None, "b", 10, 0.5), (8, "unweighted", 30, 1.0)]
    docs = create_df(spark, rows, SIZED_DOCUMENTS_SCHEMA).withColumns(
        {"target": lit("old"), "key": lit(7)}
    )
    weights = create_df(
        spark, [(None, 9.0), ("none", 1.0), ("b", 1.0), ("absent", 5.0)], WEIGHTS_SCHEMA
    )
    mixed = mix_sources(docs, weights, scale=0.6, max_epochs=2)
    assert bag(
        mixed.select("source", "source_size", "target", "key").distinct()
    ) == bag(
        [
            (None, 20, 40.0, 7),
            ("none", 0, 0.0, 7),
            ("b", 50, 20.0, 7),
            ("unweighted", 30, 0.0, 7),
        ]
    )
    assert bag(repeat_rows(mixed).select("doc_id")) == bag([(1,)] * 4 + [(7,), (None,)])
    assert (
        mix_sources(create_df(spark, [], SIZED_DOCUMENTS_SCHEMA), weights).collect()
        == []
    )


def test_cyclic_weights_orders_sources_by_code_point_with_nulls_last(spark):
    docs = create_df(
        spark, [(name,) for name in ["a", None, "😀", "B", "￮", "a"]], "source string"
    )
    expected = [("B", 3.0), ("a", 1.0), ("￮", 2.0), ("😀", 3.0), (None, 1.0)]
    assert bag(cyclic_weights(docs, (3, 1, 2))) == bag(expected)


def test_word_count_splits_only_on_ascii_whitespace(spark):
    docs = create_documents_df(
        spark, [None, "", " a\xa0b\tc\x0bd\n", "word " * 200_000]
    )
    assert [size for (size,) in docs.select(word_count(docs.text)).collect()] == [
        0,
        0,
        3,
        200_000,
    ]


def test_job_meets_per_source_targets(spark, data_dir, stored):
    docs = stored("documents").set_index("doc_id")
    sizes = docs.text.map(lambda text: len(re.findall(r"[^\x20\x09-\x0D]+", text)))
    totals = sizes.groupby(docs.source).sum().to_dict()
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted(totals))}
    targets = reference_source_targets(totals, weights, 1.5 * sizes.sum(), 2)
    mixed = jobs.source_mixture(spark, data_dir).toPandas().set_index("doc_id")
    assert mixed["size"].to_dict() == sizes.to_dict()
    assert (mixed.taken <= 2 * mixed["size"]).all()
    for source, rows in mixed.groupby("source"):
        assert set(rows.source_size) == {totals[source]}
        assert rows.target.tolist() == pytest.approx([targets[source]] * len(rows))
        assert abs(rows.taken.sum() - targets[source]) <= rows["size"].max() / 2
