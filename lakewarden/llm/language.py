"""Language identification with a small byte-level convolutional network.

The architecture follows Kim (2014): byte embeddings, convolution filters of several widths over a
fixed-length window, max-over-time pooling and a softmax output layer. Each text is split into
windows that cover all of it, and their predictions are averaged, weighted by window length.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from lakewarden.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    get_utf8_buffers,
)
from lakewarden.llm.tasks import map_text_batches
from lakewarden.llm.training import Adam, TrainingSample

UNDETERMINED = "und"
WINDOW_BYTES = 128
PADDING_BYTE = 0xFF
WINDOW_BATCH_SIZE = 16
TRAINING_BATCH_SIZE = 64


@dataclass(frozen=True)
class LanguageModel:
    """The network's parameters. All ``filters`` are zero-padded to the maximum filter width."""

    languages: np.ndarray
    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def judge(self, texts: pa.LargeStringArray) -> list[np.ndarray]:
        """Predict each text's most likely language and its mean probability across windows."""
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        has_letter = _has_letter(texts)
        if len(self.languages) and has_letter.any():
            probs = self._language_shares(texts.filter(has_letter))
            languages[has_letter] = self.languages[probs.argmax(axis=1)]
            scores[has_letter] = probs.max(axis=1)
        return [languages, scores]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean cross-entropy loss, in parameter order."""
        batch_idx = np.arange(len(windows))
        feature_maps = self._responses(windows)
        pooled = self._pooled(feature_maps)
        grad_logits = self._softmax(pooled)
        grad_logits[batch_idx, labels] -= 1
        grad_logits /= len(windows)
        grad_pooled = (grad_logits @ self.output.T) * (pooled > 0)
        # Max pooling passes gradients only to the bytes under each filter's maximum activation.
        positions = feature_maps.argmax(axis=0)[:, :, None] + np.arange(
            self.filters.shape[1]
        )
        patch_bytes = windows[batch_idx[:, None, None], positions]
        grad_filters = np.einsum(
            "bf,bfwe->fwe", grad_pooled, self.embedding[patch_bytes]
        )
        grad_patches = grad_pooled[:, :, None, None] * self.filters
        grad_embedding = np.column_stack(
            [
                np.bincount(patch_bytes.ravel(), grad.ravel(), 256)
                for grad in np.moveaxis(grad_patches, -1, 0)
            ]
        )
        grad_output = pooled.T @ grad_logits
        return [
            grad_embedding,
            grad_filters,
            grad_pooled.sum(axis=0),
            grad_output,
            grad_logits.sum(axis=0),
        ]

    def _language_shares(self, texts: pa.LargeStringArray) -> np.ndarray:
        data, offsets = get_utf8_buffers(texts)
        # Windows overlap by just enough for the widest filter to start at every byte.
        stride = WINDOW_BYTES - self.filters.shape[1] + 1
        window_counts = -(-np.diff(offsets) // stride)
        text_idx = parent_indices(window_counts)
        starts = offsets[text_idx] + stride * concat_ranges(0, window_counts)
        lengths = offsets[text_idx + 1] - starts
        windows = _extract_windows(_pad_bytes(data), starts, lengths)
        batches = np.split(
            windows, range(WINDOW_BATCH_SIZE, len(windows), WINDOW_BATCH_SIZE)
        )
        pooled = np.vstack([self._pooled(self._responses(batch)) for batch in batches])
        weighted_probs = self._softmax(pooled) * np.minimum(lengths, stride)[:, None]
        totals = np.add.reduceat(weighted_probs, lengths_to_offsets(window_counts)[:-1])
        return totals / totals.sum(axis=1, keepdims=True)

    def _responses(self, windows: np.ndarray) -> np.ndarray:
        """Return the convolution feature maps, indexed by position, window and filter."""
        num_filters, width, embedding_size = self.filters.shape
        embedded = self.embedding.take(windows, axis=0).reshape(len(windows), -1)
        patches = sliding_window_view(embedded, width * embedding_size, axis=1)[
            :, ::embedding_size
        ].swapaxes(0, 1)
        feature_maps = (
            patches.reshape(-1, width * embedding_size)
            @ self.filters.reshape(num_filters, -1).T
        )
        return feature_maps.reshape(-1, len(windows), num_filters)

    def _pooled(self, feature_maps: np.ndarray) -> np.ndarray:
        return np.maximum(feature_maps.max(axis=0) + self.filter_bias, 0)

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        logits = pooled @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_language(
    sample: TrainingSample,
    *,
    widths: Sequence[int] = (2, 3, 5),
    filters_per_width: int = 16,
    embedding_size: int = 8,
    steps: int = 600,
    seed: int = 0,
) -> LanguageModel:
    """Train the network on random windows of texts labelled with their language.

    Sampling is balanced across languages, and a third of the windows are truncated to simulate
    short texts. Texts without letters are ignored; if none remain, the model has no languages.
    """
    has_letter = _has_letter(sample.texts)
    languages, labels = np.unique(
        sample.labels[has_letter].astype(str), return_inverse=True
    )
    rng = np.random.default_rng(seed)
    filter_mask = (
        np.arange(max(widths)) < np.repeat(widths, filters_per_width)[:, None]
    )[:, :, None]
    initial_values = [
        rng.normal(0, 0.5, (256, embedding_size)),
        rng.normal(0, 0.2, (len(filter_mask), max(widths), embedding_size))
        * filter_mask,
        np.zeros(len(filter_mask)),
        rng.normal(0, 0.1, (len(filter_mask), len(languages))),
        np.zeros(len(languages)),
    ]
    parameters = [values.astype(np.float32) for values in initial_values]
    model = LanguageModel(languages, *parameters)
    if len(languages) < 2:
        return model

    data, offsets = get_utf8_buffers(sample.texts.filter(has_letter))
    padded = _pad_bytes(data)
    text_lengths = np.diff(offsets)
    sampling_probs = 1 / (np.bincount(labels)[labels] * len(languages))
    optimizer = Adam(*parameters)
    for step, text_idx in enumerate(
        rng.choice(len(labels), (steps, TRAINING_BATCH_SIZE), p=sampling_probs)
    ):
        target_lengths = rng.integers(4, 3 * WINDOW_BYTES, len(text_idx)).clip(
            max=WINDOW_BYTES
        )
        lengths = np.minimum(target_lengths, text_lengths[text_idx])
        starts = offsets[text_idx] + rng.integers(text_lengths[text_idx] - lengths + 1)
        gradients = model.gradients(
            _extract_windows(padded, starts, lengths), labels[text_idx]
        )
        gradients[1] *= filter_mask
        optimizer.step(0.02 * (1 - step / steps), *gradients)
    return model


def identify_language(
    docs: DataFrame, model: LanguageModel, *, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its ``score``, computed over each full text, without a shuffle.

    The score approximates the fraction of the text in that language; ties go to the first language
    in sorted order. Null texts and texts without letters get ``und`` with score 0, as do all texts
    if the model has no languages. Duplicate rows are preserved, empty input returns no rows, and
    input columns with the same names as the output columns are overwritten.
    """
    return map_text_batches(
        docs, text_col, model.judge, "lang_pred string, score double"
    )


def _has_letter(texts: pa.LargeStringArray) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)


def _pad_bytes(data: np.ndarray) -> np.ndarray:
    return np.pad(data, (0, WINDOW_BYTES))


def _extract_windows(
    padded: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Extract fixed-length windows, padded after ``lengths`` with a byte that UTF-8 never uses."""
    windows = sliding_window_view(padded, WINDOW_BYTES)[starts]
    windows[np.arange(WINDOW_BYTES) >= lengths[:, None]] = PADDING_BYTE
    return windows
