"""Multiple-instance toxicity classifier: a document is toxic if any of its sentences is.

Labels are per document. Sentence probabilities are combined with a leaky noisy-OR,
``1 - (1 - leak) * product(1 - p)``, and trained end to end, so the model can attribute a label to
specific sentences. A sentence with no learned cue (a word or stem that indicates toxicity) has
probability 0, so no amount of clean text raises or lowers a document's score.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lakewarden.llm.arrays import (
    batch_by_bytes,
    byte_lookup_table,
    hash_spans,
    parent_indices,
    run_offsets,
    find_true_spans,
    get_utf8_buffers,
)
from lakewarden.llm.tasks import TEXT_BATCH_BYTES, map_text_batches
from lakewarden.llm.training import Adam, TrainingSample, sigmoid

STEM_BYTES = np.array([4, 5, 6, 7])
NEUTRAL_LOGIT = -6.0
MIN_CUE_DOCUMENTS = 2
MIN_CUE_LIFT = 3.0

# Gaussian prior on a high-confidence cue's weight. At the mean, it alone scores a sentence ~0.5.
SURE_CUE_WEIGHT = -NEUTRAL_LOGIT
SURE_CUE_PRECISION = 0.05

_RESULT_SCHEMA = """score double, n_sentences long,
    offending array<struct<start: long, length: long, score: double>>"""
_IS_WORD_BYTE = byte_lookup_table(
    (string.ascii_lowercase + string.digits).encode() + bytes(range(128, 256))
)
_IS_SENTENCE_TERMINATOR = byte_lookup_table(b".!?")
_NO_FEATURE = np.uint64(0)
_SLOT_BITS = 20


@dataclass(frozen=True)
class _SentenceBatch:
    """The sentences in a batch of texts, with their code point offsets and per-word features."""

    document: np.ndarray
    start: np.ndarray
    end: np.ndarray
    of_word: np.ndarray
    features: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted hashes of the toxic words and stems (``cues``), with their positive weights."""

    cues: np.ndarray
    weights: np.ndarray
    leak: float

    def judge(self, texts: pa.LargeStringArray, sentence_threshold: float) -> list:
        """Return the score, sentence count and offending sentences of each text."""
        sentences = _featurize_sentences(texts)
        sentence_idx, cue_idx = self.find_cues(sentences)
        hazards = _hazards(
            np.bincount(sentence_idx, self.weights[cue_idx], len(sentences.document))
        )
        scores = 1 - (1 - self.leak) * np.exp(
            -np.bincount(sentences.document, hazards, len(texts))
        )
        sentence_probs = -np.expm1(-hazards)
        offending = [[] for _ in range(len(texts))]
        for i in np.flatnonzero(sentence_probs >= sentence_threshold):
            start, end = sentences.start[i], sentences.end[i]
            offending[sentences.document[i]].append(
                (start, end - start, sentence_probs[i])
            )
        return [
            scores,
            np.bincount(sentences.document, minlength=len(texts)),
            offending,
        ]

    def find_cues(self, sentences: _SentenceBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (sentence index, cue index) matches as two parallel arrays."""
        feature_type, word_idx = np.nonzero(
            self._slots_in_use[_hash_slot(sentences.features)]
        )
        features = sentences.features[feature_type, word_idx]
        cue_idx = np.minimum(np.searchsorted(self.cues, features), len(self.cues) - 1)
        pairs = (sentences.of_word[word_idx] * len(self.cues) + cue_idx)[
            self.cues[cue_idx] == features
        ]
        return np.divmod(np.unique(pairs), len(self.cues))

    @cached_property
    def _slots_in_use(self) -> np.ndarray:
        """A bitmap prefilter that rejects nearly all non-cue features before the binary search."""
        return np.bincount(_hash_slot(self.cues), minlength=1 << _SLOT_BITS) > 0


def fit_toxicity(
    sample: TrainingSample, *, sparsity: float = 0.6, steps: int = 300
) -> ToxicityModel:
    """Train a sentence-level model on documents labelled 1 (toxic) or anything else (clean).

    Maximizes the noisy-OR likelihood with an L1 penalty of ``sparsity``, which shifts weight from
    words that merely occur in toxic documents to the words that explain the label. Words that are
    significantly overrepresented in toxic documents are exempt from the penalty, so they are
    flagged on their own even if they were only seen alongside other toxic words. Unless both
    classes are present, training is skipped and every text scores the proportion of toxic ones.
    """
    is_toxic = sample.labels == 1
    if is_toxic.all() or not is_toxic.any():
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0), float(is_toxic.any()))
    model, confidence = _select_candidate_cues(sample.texts, is_toxic)
    doc_idx, sentence_idx, cue_idx = _cue_occurrences(model, sample.texts)
    sample_weights = sample.weights / sample.weights[is_toxic].mean()
    weights = model.weights.copy()
    log_leak = np.log([model.leak])
    optimizer = Adam(weights, log_leak)
    for step in range(steps):
        evidence = np.bincount(sentence_idx, weights[cue_idx], len(doc_idx))
        doc_hazards = np.exp(log_leak) + np.bincount(
            doc_idx, _hazards(evidence), len(is_toxic)
        )
        doc_grad = sample_weights * np.where(
            is_toxic, np.exp(-doc_hazards) / np.expm1(-doc_hazards), 1
        )
        sentence_grad = doc_grad[doc_idx] * sigmoid(NEUTRAL_LOGIT + evidence)
        prior_grad = (1 - confidence) * sparsity + confidence * SURE_CUE_PRECISION * (
            weights - SURE_CUE_WEIGHT
        )
        cue_grad = (
            np.bincount(cue_idx, sentence_grad[sentence_idx], len(weights)) + prior_grad
        )
        # A pseudo-count of one toxic document with no cues keeps the leak above zero.
        leak_grad = doc_grad.sum() * np.exp(log_leak) - 1
        optimizer.step(0.2 * (1 - step / steps), cue_grad, leak_grad)
        np.maximum(weights, 0, out=weights)
    nonzero = weights > 0
    return ToxicityModel(
        model.cues[nonzero], weights[nonzero], float(-np.expm1(-np.exp(log_leak[0])))
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    text_col: str = "text",
    sentence_threshold: float = 0.3,
) -> DataFrame:
    """Add ``score``, ``n_sentences`` and ``offending`` columns for each full text.

    ``offending`` lists, in order, the sentences that score at least ``sentence_threshold``, each
    with its zero-based ``start`` and ``length`` in code points and its ``score``. A null or empty
    text has no sentences and scores the model's leak probability. Duplicate rows are kept and get
    the same score, an empty input returns no rows, and existing columns with the output names are
    overwritten.
    """
    return map_text_batches(
        docs,
        text_col,
        lambda texts: model.judge(texts, sentence_threshold),
        _RESULT_SCHEMA,
    )


def _hazards(evidence: np.ndarray) -> np.ndarray:
    """Return ``-log(1 - p)`` for each sentence, which turns the noisy-OR into a sum."""
    return np.logaddexp(0, NEUTRAL_LOGIT + evidence) - np.logaddexp(0, NEUTRAL_LOGIT)


def _hash_slot(features: np.ndarray) -> np.ndarray:
    return (features >> np.uint64(64 - _SLOT_BITS)).view(np.int64)


def _select_candidate_cues(
    texts: pa.LargeStringArray, is_toxic: np.ndarray
) -> tuple[ToxicityModel, np.ndarray]:
    """Return an initial model of the high-lift features, and a confidence score for each.

    Confidence is computed on deduplicated sentences, because copies of a toxic text would also
    inflate the counts of its harmless words.
    """
    toxic_texts = texts.filter(is_toxic)
    toxic_features = _document_features(_sentence_batches(toxic_texts))
    clean_features = _document_features(_sentence_batches(texts.filter(~is_toxic)))
    offsets = run_offsets(toxic_features)
    features = toxic_features[offsets[:-1]]
    support = np.diff(offsets)
    clean_counts = _count_in_sorted(clean_features, features)
    toxic_rate = _smoothed_proportion(len(toxic_features), len(clean_features))
    lift = (support / is_toxic.sum()) / ((clean_counts + 0.5) / (~is_toxic).sum())
    is_eligible = (support >= MIN_CUE_DOCUMENTS) & (features != _NO_FEATURE)
    is_candidate = is_eligible & (lift >= MIN_CUE_LIFT)
    model = ToxicityModel(features[is_candidate], np.log(lift[is_candidate]), leak=0.01)

    deduped_features = _document_features(
        _deduplicate_sentences(_sentence_batches(toxic_texts))
    )
    llr = _log_likelihood_ratio(
        _count_in_sorted(deduped_features, model.cues),
        clean_counts[is_candidate],
        toxic_rate,
    )
    # Multiple-testing correction: about one of the tested features reaches this ratio by chance.
    return model, sigmoid(llr - np.log1p(is_eligible.sum()))


def _log_likelihood_ratio(
    n_toxic: np.ndarray, n_clean: np.ndarray, base_rate: float
) -> np.ndarray:
    """Return the one-sided binomial log-likelihood ratio for a toxic rate above ``base_rate``."""
    total = np.maximum(n_toxic + n_clean, 1)
    ratio = n_toxic * np.log(np.maximum(n_toxic, 1) / total / base_rate)
    ratio += n_clean * np.log(np.maximum(n_clean, 1) / total / (1 - base_rate))
    return np.where(n_toxic > base_rate * total, ratio, 0)


def _smoothed_proportion(n_positive: int, n_negative: int) -> float:
    return (n_positive + 1) / (n_positive + n_negative + 2)


def _count_in_sorted(sorted_array: np.ndarray, values: np.ndarray) -> np.ndarray:
    return np.searchsorted(sorted_array, values, "right") - np.searchsorted(
        sorted_array, values
    )


def _sentence_batches(texts: pa.LargeStringArray) -> Iterator[_SentenceBatch]:
    return map(_featurize_sentences, batch_by_bytes(texts, TEXT_BATCH_BYTES))


def _deduplicate_sentences(
    batches: Iterator[_SentenceBatch],
) -> Iterator[_SentenceBatch]:
    """Drop the words of any sentence that has the same bag of words as an earlier one."""
    seen = np.empty(0, np.uint64)
    for sentences in batches:
        sentence_hashes = np.add.reduceat(
            sentences.features[0], run_offsets(sentences.of_word)[:-1]
        )
        unique_hashes, first_idx = np.unique(sentence_hashes, return_index=True)
        is_new = _count_in_sorted(seen, unique_hashes) == 0
        seen = np.sort(np.concatenate([seen, unique_hashes[is_new]]))
        word_mask = np.isin(sentences.of_word, first_idx[is_new])
        sentence_idx = sentences.of_word[word_mask]
        features = sentences.features[:, word_mask]
        yield replace(sentences, of_word=sentence_idx, features=features)


def _document_features(batches: Iterator[_SentenceBatch]) -> np.ndarray:
    """Return a sorted array with each feature repeated once per document that contains it."""
    features_per_doc = []
    for sentences in batches:
        offsets = run_offsets(sentences.document[sentences.of_word])
        for word_features in np.split(sentences.features, offsets[1:-1], axis=1):
            features = np.sort(word_features, axis=None)
            features_per_doc.append(features[run_offsets(features)[:-1]])
    features = np.concatenate(features_per_doc)
    features.sort()
    return features


def _cue_occurrences(
    model: ToxicityModel, texts: pa.LargeStringArray
) -> list[np.ndarray]:
    """Return the document index of each sentence with a cue, and the (sentence, cue) pairs."""
    results, doc_offset, sentence_offset = [], 0, 0
    for batch in batch_by_bytes(texts, TEXT_BATCH_BYTES):
        sentences = _featurize_sentences(batch)
        sentence_idx, cue_idx = model.find_cues(sentences)
        matched_sentences, dense_idx = np.unique(sentence_idx, return_inverse=True)
        doc_idx = sentences.document[matched_sentences]
        results.append((doc_idx + doc_offset, dense_idx + sentence_offset, cue_idx))
        doc_offset += len(batch)
        sentence_offset += len(matched_sentences)
    return [np.concatenate(arrays) for arrays in zip(*results, strict=True)]


def _featurize_sentences(texts: pa.LargeStringArray) -> _SentenceBatch:
    """Split texts into sentences and hash each lowercased word and its prefix stems."""
    data, offsets = get_utf8_buffers(pc.utf8_lower(texts))
    in_word, sentence_ends = _find_words_and_sentence_ends(data)
    word_starts, word_ends = find_true_spans(in_word, offsets)
    stem_ends = word_starts + STEM_BYTES[:, None]
    features = hash_spans(
        data, word_starts, np.vstack([word_ends, np.minimum(stem_ends, word_ends)])
    )
    features[1:] = np.where(stem_ends < word_ends, ~features[1:], _NO_FEATURE)

    first_words = np.unique(
        np.searchsorted(word_starts, np.concatenate([sentence_ends, offsets]))
    )
    start, end = word_starts[first_words[:-1]], word_ends[first_words[1:] - 1]
    doc_idx = np.searchsorted(offsets, start, "right") - 1
    continuations = np.flatnonzero(data & 0xC0 == 0x80)
    doc_start, start, end = (
        byte_pos - np.searchsorted(continuations, byte_pos)
        for byte_pos in (offsets[doc_idx], start, end)
    )
    sentence_idx = parent_indices(np.diff(first_words))
    return _SentenceBatch(
        doc_idx, start - doc_start, end - doc_start, sentence_idx, features
    )


def _find_words_and_sentence_ends(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the bytes inside words, and the byte positions of sentence ends."""
    in_word = _IS_WORD_BYTE[data]
    # Treat U+0080-00BF, U+2000-203F and U+3000-303F as non-ASCII punctuation.
    latin_punct = np.flatnonzero(data == 0xC2)
    wide_punct = np.flatnonzero(data | 1 == 0xE3)
    wide_punct = wide_punct[data[wide_punct + 1] == 0x80]
    in_word[
        np.concatenate(
            [latin_punct, latin_punct + 1, wide_punct, wide_punct + 1, wide_punct + 2]
        )
    ] = False
    terminators = np.flatnonzero(_IS_SENTENCE_TERMINATOR[data[:-1]] & ~in_word[1:])
    ideographic_stops = wide_punct[
        (data[wide_punct] == 0xE3) & (data[wide_punct + 2] == 0x82)
    ]
    return in_word, np.concatenate(
        [terminators, ideographic_stops, np.flatnonzero(data == ord("\n"))]
    )
