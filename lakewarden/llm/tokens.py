"""Token ids and counts from a public tokenizer, exactly as its own library gives them.

Texts are cut where no token can cross, and each distinct segment of a batch is encoded once. Words
repeat, so the tokenizer sees a fraction of the bytes, and never a long text at once. A shortcut is
taken only if it leaves the ids of an awkward probe text as they are.
"""

import os
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, compress
from operator import not_
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame

from lakewarden.llm.arrays import (
    to_string_array,
    slice_by_size,
    batch_by_bytes,
    byte_lookup_table,
    lengths_to_offsets,
    get_utf8_buffers,
)
from lakewarden.llm.tasks import TEXT_BATCH_BYTES, map_text_batches

ID_BYTES = 4
COUNT_BATCH_BYTES = 16 << 20
LIBRARY_BATCH_BYTES = 16 << 10
SEGMENT_BATCH_SIZE = 1 << 16

# The bytes before which a text may be cut, from the finest choice to none at all.
SPLIT_CHAR_CANDIDATES = (b' \n.,;:!?"#$%&()*+-/=@[]{}', b" \n.,;:!?", b" ", b"")

# Latin, Greek and Cyrillic letters, none of which combines with its neighbour.
_ALPHABETS = "".join(filter(str.isalpha, map(chr, range(0x500))))
_PROBE_TEXT = (
    " Two  spaces,   three\tand a tab.\nIt's 12,345.67 (or so)!!\n\n  Indented: a.b, c;d? 'Yes'."
    "\r\nGröße été año. Привет, мир! 你好 世界。 e\u0301 \u0301 a\xa0 \xa0b \u2581 x, of the end "
    "camelCaseWords iPhone HTMLParser ΟΔΟΣ well-known and/or C# C++ US$ R&D me@home **bold** "
    'f(x) a[i]={b} x=y%z "said" '
)
_IS_LETTER = byte_lookup_table(string.ascii_letters.encode())
_IS_WHITESPACE = byte_lookup_table(b" \n")
# The first bytes of the characters among which are white space and the word marker U+2581.
_MAY_BE_WHITESPACE = byte_lookup_table(
    bytes([*range(0x21), 0x7F, 0xC2, 0xE1, 0xE2, 0xE3, 0xEF])
)


class _FastPathConfig(NamedTuple):
    """Where texts are cut, and whether plain words go straight to the tokenizer's model."""

    cuts: bytes
    plain_words: bool


@dataclass(frozen=True)
class Segments:
    """Texts as ``codes`` into their ``distinct`` segments; ``offsets`` bound each text's codes."""

    distinct: pa.LargeStringArray
    codes: np.ndarray
    offsets: np.ndarray

    def totals(self, per_distinct: np.ndarray) -> np.ndarray:
        """For each text, the sum of a number that every distinct segment has."""
        totals = np.empty(len(self.offsets) - 1, np.int64)
        for texts in slice_by_size(np.diff(self.offsets), SEGMENT_BATCH_SIZE):
            own = self.offsets[texts.start : texts.stop + 1]
            numbers = per_distinct[self.codes[own[0] : own[-1]]]
            totals[texts] = np.add.reduceat(numbers, own[:-1] - own[0])
        return totals


@dataclass(frozen=True)
class EncodedTexts:
    """The ids of many texts, held once per distinct segment.

    A segment's ids are one string of bytes, which Arrow copies much faster than a list of numbers.
    """

    segments: Segments
    ids: pa.LargeBinaryArray

    def counts(self) -> np.ndarray:
        lengths = pc.binary_length(self.ids).to_numpy() // ID_BYTES
        return self.segments.totals(lengths.astype(np.int32))

    def ids_of(self, text: int) -> np.ndarray:
        codes = self.segments.codes[slice(*self.segments.offsets[text : text + 2])]
        return get_utf8_buffers(self.ids.take(codes))[0].view(np.uint32)


class Tokenizer:
    """A ``.json`` file of ``tokenizers`` or a ``.model`` file of ``sentencepiece``.

    A relative ``path`` lies in the folder that ``TOKENIZER_DIR`` names, if that is set. The file
    is read here and travels with the job. No begin, end or padding token is added, nothing is
    truncated, and special strings in a text are treated as the library does by default.
    """

    def __init__(self, path: str):
        file = Path(os.environ.get("TOKENIZER_DIR", ""), path)
        if file.suffix not in (".json", ".model"):
            raise ValueError(
                f"a tokenizer is a .json or a .model file, not {file.name}"
            )
        self._is_sentencepiece = file.suffix == ".model"
        self._content = file.read_bytes()

    def count(self, texts: pa.LargeStringArray) -> np.ndarray:
        """The number of tokens of each text. Ids are dropped as soon as they are counted."""
        segments = self._segments(texts, self._shortcuts.cuts)
        encoded = chain.from_iterable(self._encode_segments(segments, self._shortcuts))
        return segments.totals(np.fromiter(map(len, encoded), np.int32))

    def encode(self, texts: pa.LargeStringArray) -> EncodedTexts:
        return self._encode(texts, self._shortcuts)

    def _encode(
        self, texts: pa.LargeStringArray, shortcuts: _FastPathConfig
    ) -> EncodedTexts:
        segments = self._segments(texts, shortcuts.cuts)
        ids = [np.empty(0, np.uint32)]
        counts = [np.empty(0, np.int32)]
        for batch in self._encode_segments(segments, shortcuts):
            ids.append(np.fromiter(chain.from_iterable(batch), np.uint32))
            counts.append(np.fromiter(map(len, batch), np.int32))
        offsets = ID_BYTES * lengths_to_offsets(np.concatenate(counts))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.concatenate(ids))]
        per_segment = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        )
        return EncodedTexts(segments, per_segment)

    def _segments(self, texts: pa.LargeStringArray, cuts: bytes) -> Segments:
        if self._is_sentencepiece:
            texts = pc.binary_replace_slice(texts, 0, 0, " ")
        data, offsets = get_utf8_buffers(texts)
        bounds, first_segments = _segment_bounds(data, offsets, cuts)
        cut = pa.LargeStringArray.from_buffers(
            len(bounds) - 1, *map(pa.py_buffer, (bounds, data))
        )
        coded = cut.dictionary_encode()
        # Arrow would hold on to the memory of its hash table, which NumPy cannot reuse.
        pa.default_memory_pool().release_unused()
        return Segments(coded.dictionary, coded.indices.to_numpy(), first_segments)

    def _encode_segments(
        self, segments: Segments, shortcuts: _FastPathConfig
    ) -> Iterator[list]:
        for batch in batch_by_bytes(segments.distinct, LIBRARY_BATCH_BYTES):
            strings = batch.to_numpy(zero_copy_only=False).tolist()
            if self._is_sentencepiece:
                # Every segment starts with a space, which the library puts back by itself.
                yield self._library.encode(
                    [text[1:] for text in strings], num_threads=1
                )
            elif shortcuts.plain_words:
                yield self._encode_plain_words(strings)
            else:
                yield self._encode_in_full(strings)

    def _encode_in_full(self, strings: list[str]) -> list[list[int]]:
        encodings = self._library.encode_batch_fast(strings, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    def _encode_plain_words(self, strings: list[str]) -> list[list[int]]:
        """Spare words of letters the normalizer and pre-tokenizer, which take most of the time."""
        (plain, spelling), tokenize = self._spelling, self._library.model.tokenize
        matches = list(map(plain.fullmatch, strings))
        others = iter(self._encode_in_full(list(compress(strings, map(not_, matches)))))
        return [
            (
                [token.id for token in tokenize(word[0].translate(spelling))]
                if word
                else next(others)
            )
            for word in matches
        ]

    @cached_property
    def _library(self) -> sentencepiece.SentencePieceProcessor | tokenizers.Tokenizer:
        if self._is_sentencepiece:
            return sentencepiece.SentencePieceProcessor(model_proto=self._content)
        # A task owns one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        library = tokenizers.Tokenizer.from_buffer(self._content)
        library.no_truncation()
        library.no_padding()
        return library

    @cached_property
    def _spelling(self) -> tuple[re.Pattern, dict[int, str]]:
        """The plain words, and how their characters reach the model, as the library shows."""
        normalizer = self._library.normalizer
        splitter = self._library.pre_tokenizer

        def pieces(text: str) -> list[str]:
            text = text if normalizer is None else normalizer.normalize_str(text)
            return (
                [text]
                if splitter is None
                else [p for p, _ in splitter.pre_tokenize_str(text)]
            )

        inside_words = {letter: pieces(f"a{letter}a") for letter in _ALPHABETS}
        spelling = {
            letter: word[1:-1]
            for letter, (word, *cut) in inside_words.items()
            if not cut
        }
        blanks = " \n" if pieces("\na") == pieces(" a") else " "
        plain = re.compile(f"[{blanks}]?[a{''.join(spelling)}]+")
        return plain, str.maketrans(
            spelling | dict.fromkeys(blanks, "".join(pieces(" a"))[:-1])
        )

    @cached_property
    def _shortcuts(self) -> _FastPathConfig:
        """The best shortcuts that change neither the probe's ids nor an added token's."""
        added = (
            {} if self._is_sentencepiece else self._library.get_added_tokens_decoder()
        )
        probe = to_string_array(
            [" a ".join([*(token.content for token in added.values()), _PROBE_TEXT])]
        )
        exact = self._encode(probe, _FastPathConfig(b"", False)).ids_of(0)
        choices = (
            _FastPathConfig(cuts, plain)
            for cuts in SPLIT_CHAR_CANDIDATES
            for plain in (True, False)
        )
        return next(
            c
            for c in choices
            if np.array_equal(self._encode(probe, c).ids_of(0), exact)
        )


def count_tokens(
    docs: DataFrame,
    tokenizer: Tokenizer,
    *,
    text_col: str = "text",
    batch_bytes: int = COUNT_BATCH_BYTES,
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` of every whole text, without a shuffle.

    A null or empty text has 0 of both. A text of any length is counted exactly; a stretch without
    a safe boundary is encoded in one piece. Repeated rows stay, an empty table gives no rows, and
    input columns named like the two results are replaced.
    """

    def measure(texts: pa.LargeStringArray) -> list:
        return [pc.binary_length(texts), tokenizer.count(texts)]

    return map_text_batches(
        docs, text_col, measure, "n_bytes long, n_tokens long", batch_bytes
    )


def _segment_bounds(
    data: np.ndarray, offsets: np.ndarray, cuts: bytes
) -> tuple[np.ndarray, ...]:
    """The offsets of the segments in ``data``, and those of the texts among the segments."""
    bounds, counts = [], [np.empty(0, np.int64)]
    for texts in slice_by_size(np.diff(offsets), TEXT_BATCH_BYTES):
        own = offsets[texts.start : texts.stop + 1]
        inner = own[0] + _safe_boundaries(data[own[0] : own[-1]], own - own[0], cuts)
        places = np.searchsorted(inner, own)
        bounds.append(np.insert(inner, places[:-1], own[:-1]))
        counts.append(np.diff(places) + 1)
    return np.concatenate([*bounds, offsets[-1:]]), lengths_to_offsets(
        np.concatenate(counts)
    )


def _safe_boundaries(data: np.ndarray, offsets: np.ndarray, cuts: bytes) -> np.ndarray:
    """Where white space follows a visible character, or punctuation follows an ASCII letter."""
    wanted = byte_lookup_table(cuts)[data]
    filled = np.diff(offsets) > 0
    wanted[offsets[:-1][filled]] = wanted[offsets[1:][filled] - 1] = False
    places = np.flatnonzero(wanted)
    previous = data[places - 1]
    for back in (2, 3, 4):
        inside_character = np.flatnonzero(previous & 0xC0 == 0x80)
        previous[inside_character] = data[places[inside_character] - back]
    return places[
        np.where(
            _IS_WHITESPACE[data[places]],
            ~_MAY_BE_WHITESPACE[previous],
            _IS_LETTER[previous],
        )
    ]
