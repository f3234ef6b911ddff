"""Compression-based text quality classifier.

Trains one Zstandard dictionary on good texts and one on bad texts. A text compresses better with
the dictionary of the class it resembles. The difference in compressed size, normalized by the sum
of both sizes, is converted to a probability with Platt scaling.
"""

from dataclasses import dataclass, replace
from itertools import compress

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from lakewarden.llm.tasks import map_text_batches
from lakewarden.llm.training import TrainingSample, sigmoid

COMPRESSION_LEVEL = 3
EXAMPLE_BYTES = 2048
CALIBRATION_STRIDE = 3
SCORE_BATCH_BYTES = 8 << 20

# Smoothing term, so that a one-byte difference does not dominate the score of a very short text.
SIZE_PRIOR = 128


@dataclass(frozen=True)
class QualityModel:
    """The good and bad dictionaries, and the linear coefficients that map a saving to a logit."""

    good: bytes
    bad: bytes
    slope: float = 0.0
    intercept: float = 0.0

    def savings(self, texts: list[bytes]) -> np.ndarray:
        """Return the bytes saved per text by the good dictionary, normalized by both sizes."""
        good_sizes = _compressed_sizes(texts, self.good)
        bad_sizes = _compressed_sizes(texts, self.bad)
        return (bad_sizes - good_sizes) / (bad_sizes + good_sizes + SIZE_PRIOR)

    def judge(self, texts: pa.LargeStringArray) -> list[np.ndarray]:
        savings = self.savings(_to_utf8_bytes(texts))
        return [sigmoid(self.slope * savings + self.intercept), savings]


def fit_quality(
    sample: TrainingSample, *, dictionary_bytes: int = 110 << 10
) -> QualityModel:
    """Train a quality model on documents labelled 1 (good) or anything else (bad).

    Every third document of each class is held out for calibration, because texts used to train a
    dictionary compress misleadingly well. If either class has fewer than three documents, the
    model scores every text with the smoothed proportion of good documents.
    """
    texts = _to_utf8_bytes(sample.texts)
    is_good = sample.labels == 1
    if min(is_good.sum(), (~is_good).sum()) < CALIBRATION_STRIDE:
        odds = (is_good.sum() + 1) / ((~is_good).sum() + 1)
        return QualityModel(b"", b"", intercept=float(np.log(odds)))
    is_holdout = (
        np.where(is_good, np.cumsum(is_good), np.cumsum(~is_good)) % CALIBRATION_STRIDE
        == 0
    )
    train_sets = [
        list(compress(texts, mask & ~is_holdout)) for mask in (is_good, ~is_good)
    ]
    # Use the same size for both dictionaries, or the larger would compress every text better.
    size = min(
        dictionary_bytes, *(sum(map(len, train_set)) // 2 for train_set in train_sets)
    )
    model = QualityModel(
        *(_train_dictionary(train_set, size) for train_set in train_sets)
    )
    savings = model.savings(list(compress(texts, is_holdout)))
    slope, intercept = _platt_scaling(
        savings, is_good[is_holdout], sample.weights[is_holdout]
    )
    return replace(model, slope=slope, intercept=intercept)


def score_quality(
    docs: DataFrame, model: QualityModel, *, text_col: str = "text"
) -> DataFrame:
    """Add a quality ``score`` and the underlying compression ``saving`` for each full text.

    The score is the probability that the text is good. A null or empty text has a saving of 0,
    like any text that both dictionaries compress equally well. Duplicate rows are kept and get
    the same score, an empty input returns no rows, and existing columns with the output names are
    overwritten.
    """
    schema = "score double, saving double"
    return map_text_batches(docs, text_col, model.judge, schema, SCORE_BATCH_BYTES)


def _to_utf8_bytes(texts: pa.LargeStringArray) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()


def _split_into_blocks(text: bytes) -> list[bytes]:
    """Split a text into equal blocks, short enough for the dictionary to stay effective."""
    n_blocks = max(1, round(len(text) / EXAMPLE_BYTES))
    return [
        text[len(text) * i // n_blocks : len(text) * (i + 1) // n_blocks]
        for i in range(n_blocks)
    ]


def _compressed_sizes(texts: list[bytes], dictionary: bytes) -> np.ndarray:
    compressor = zstandard.ZstdCompressor(
        level=COMPRESSION_LEVEL,
        dict_data=zstandard.ZstdCompressionDict(dictionary),
        write_dict_id=False,
    )
    sizes = (
        sum(len(compressor.compress(block)) for block in _split_into_blocks(text))
        for text in texts
    )
    return np.fromiter(sizes, np.int64)


def _train_dictionary(texts: list[bytes], size: int) -> bytes:
    blocks = [block for text in texts for block in _split_into_blocks(text)]
    try:
        dictionary = zstandard.train_dictionary(
            size, blocks, k=200, d=6, level=COMPRESSION_LEVEL
        )
    except zstandard.ZstdError:
        # Not enough training data: fall back to using the raw text as the dictionary.
        return b"".join(blocks)[:size]
    return dictionary.as_bytes()


def _platt_scaling(
    values: np.ndarray, is_good: np.ndarray, weights: np.ndarray
) -> list[float]:
    """Return the slope and intercept of a logistic fit, smoothing labels to curb overconfidence."""
    targets = np.where(
        is_good, (is_good.sum() + 1) / (is_good.sum() + 2), 1 / ((~is_good).sum() + 2)
    )
    design = np.column_stack([values, np.ones(len(values))])
    # The logistic curvature is at most 1/4, so steps based on this Hessian bound never overshoot.
    inv_hessian = np.linalg.pinv(design.T * weights @ design / 4)
    coefs = np.zeros(2)
    for _ in range(2000):
        coefs -= inv_hessian @ (
            design.T @ (weights * (sigmoid(design @ coefs) - targets))
        )
    return coefs.tolist()
