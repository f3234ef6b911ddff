import string
from functools import cache

import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from lakewarden.llm import jobs
from lakewarden.llm.arrays import to_string_array, batch_by_bytes
from lakewarden.llm.tokens import Tokenizer, count_tokens
from tests.helpers import bag, get_physical_plan
from tests.llm.helpers import create_documents_df, prose

TOKENIZER_FILES = ["piece_bpe_32k.model", "word_bpe_49k.json", "byte_bpe_50k.json"]
FRAGMENTS = [
    *" \n\t\r.,!?;:'_\x00\x1c\x85\xa0\u2003\u2581\u3000\u0301\u0338\ufeffİΣéя中😀",
    *[" ", " ", "  ", "the", "A", "s", "42", "'ll", "<s>", "</s>", "<|endoftext|>"],
]
EDGE_CASE_TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join), max_size=6
)
load_cached_tokenizer = cache(Tokenizer)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(texts=EDGE_CASE_TEXTS)
def test_segmented_encoding_matches_full_text_encoding(library_encoder, name, texts):
    expected = [library_encoder(name)(text) for text in texts]
    encoded = load_cached_tokenizer(name).encode(to_string_array(texts))
    assert [encoded.ids_of(i).tolist() for i in range(len(texts))] == expected
    assert load_cached_tokenizer(name).count(to_string_array(texts)).tolist() == list(
        map(len, expected)
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_token_ids_match_reference_for_characters_in_any_word_position(
    library_encoder, name
):
    texts = [f"{c} {c}{c} x{c} {c}y\n{c}z a{c}B{c}." for c in map(chr, range(0x600))]
    encoded = load_cached_tokenizer(name).encode(to_string_array(texts))
    token_ids = [encoded.ids_of(i).tolist() for i in range(len(texts))]
    assert token_ids == list(map(library_encoder(name), texts))


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_token_ids_match_reference_for_words_before_punctuation_pairs(
    library_encoder, name
):
    pairs = [
        first + second
        for first in string.punctuation
        for second in string.punctuation + " s"
    ]
    texts = [
        " ".join(f"{word}{pair}the" for pair in pairs)
        for word in ("a", "it", "http", "Z")
    ]
    encoded = load_cached_tokenizer(name).encode(to_string_array(texts))
    token_ids = [encoded.ids_of(i).tolist() for i in range(len(texts))]
    assert token_ids == list(map(library_encoder(name), texts))


@pytest.mark.parametrize(
    "name", [name for name in TOKENIZER_FILES if name.endswith(".json")]
)
def test_word_segments_are_deduplicated_across_trailing_punctuation(name):
    segments = (
        load_cached_tokenizer(name)
        .encode(to_string_array(['a word) word" word- word* word.']))
        .segments
    )
    assert [text for text in segments.distinct.to_pylist() if "word" in text] == [
        " word",
        " word.",
    ]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_long_text_is_split_into_deduplicated_segments(name):
    segments = (
        load_cached_tokenizer(name)
        .encode(to_string_array(["one two three " * 10_000]))
        .segments
    )
    assert len(segments.distinct) <= 5


def test_added_token_containing_space_disables_segmentation(tmp_path):
    hf_tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel({"?": 0}, unk_token="?")
    )
    hf_tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    hf_tokenizer.add_tokens(["new york"])
    hf_tokenizer.enable_truncation(2)
    hf_tokenizer.save(str(tmp_path / "words.json"))
    assert Tokenizer(str(tmp_path / "words.json")).count(
        to_string_array(["in new york today"])
    ) == [3]


def test_batches_are_balanced_by_bytes():
    texts = to_string_array(["a" * size for size in (4, 4, 30, 0, 9, 1, 1)])
    assert [len(batch) for batch in batch_by_bytes(texts, 10)] == [2, 1, 3, 1]


def test_count_tokens_handles_edge_case_rows(spark, library_encoder):
    rows = [(1, None), (2, ""), (3, "é <s> x "), (3, "é <s> x "), (None, "中" * 20_000)]
    rows.append((5, prose(0, 100_000)))
    docs = create_documents_df(spark, rows).withColumns(
        {"N_TOKENS": lit("old"), "a.b": lit(7)}
    )
    counts = count_tokens(
        docs, load_cached_tokenizer(TOKENIZER_FILES[0]), batch_bytes=1000
    )
    encode = library_encoder(TOKENIZER_FILES[0])
    assert bag(counts.select("doc_id", "`a.b`", "n_bytes", "n_tokens")) == bag(
        (doc_id, 7, len((text or "").encode()), len(encode(text or "")))
        for doc_id, text in rows
    )
    assert (
        count_tokens(
            create_documents_df(spark, []), load_cached_tokenizer(TOKENIZER_FILES[0])
        ).collect()
        == []
    )


def test_job_counts_tokens_for_all_documents_without_shuffle(
    spark, data_dir, stored, library_encoder
):
    texts = stored("documents").set_index("doc_id").text
    expected_counts = texts.map(library_encoder(TOKENIZER_FILES[0])).map(len)
    counts = jobs.token_counts(spark, data_dir)
    assert "Exchange" not in get_physical_plan(counts)
    assert bag(counts) == bag(
        (
            doc_id,
            len(text.encode()),
            expected_counts[doc_id],
            expected_counts[doc_id] > 4096,
        )
        for doc_id, text in texts.items()
    )
