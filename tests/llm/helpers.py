"""Synthetic text and embedding builders, and brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np

from lakewarden.llm.arrays import to_string_array
from lakewarden.llm.training import TrainingSample
from tests.helpers import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Syllables for three synthetic test languages.
SYLLABLES = {
    "aa": ["ka", "to", "mi", "ra", "su", "ne", "ho", "ki"],
    "bb": ["schl", "ürf", "eng", "pfa", "ötz", "ung", "ich", "erb"],
    "cc": ["до", "ра", "ни", "ск", "ов", "ле", "му", "ят"],
}


def prose(seed: int, words: int, language: str = "aa") -> str:
    rng = random.Random(seed)
    tokens = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(words)
    )
    return " ".join(token + "." * (i % 9 == 8) for i, token in enumerate(tokens))


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def create_documents_df(spark, texts):
    """Create a documents DataFrame from a list of texts or ``(doc_id, text)`` pairs."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(texts)
    ]
    return create_df(spark, rows, "doc_id long, text string")


def create_embeddings_df(spark, rows):
    records = [
        (vec_id, None if vector is None else list(vector)) for vec_id, vector in rows
    ]
    return create_df(spark, records, "vec_id long, embedding array<double>")


def sample(texts: list[str], labels: list) -> TrainingSample:
    return TrainingSample(to_string_array(texts), np.array(labels), np.ones(len(texts)))


def reference_connected_components(ids, edges) -> dict[int, int]:
    roots = {node: node for node in ids}
    for left, right in edges:
        old_root, new_root = max(roots[left], roots[right]), min(
            roots[left], roots[right]
        )
        if old_root != new_root:
            roots = {
                node: new_root if root == old_root else root
                for node, root in roots.items()
            }
    return roots


def shingle_bag(text: str | None) -> Counter:
    words = (text or "").lower().split()
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


def weighted_jaccard(left: Counter, right: Counter) -> float:
    intersection = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return intersection / (left.total() + right.total() - intersection)


def reference_duplicate_clusters(texts: dict[int, str | None]) -> dict[int, int]:
    bags = {doc_id: shingle_bag(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id, shingles in bags.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    candidates = {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }
    similar_pairs = (
        pair for pair in candidates if weighted_jaccard(*map(bags.get, pair)) >= 0.8
    )
    return reference_connected_components(texts, similar_pairs)


def roc_auc(scores, labels) -> float:
    scores = np.asarray(scores)
    is_positive = np.asarray(labels) == 1
    return (np.sign(scores[is_positive, None] - scores[~is_positive]).mean() + 1) / 2
