"""NumPy utilities for ragged arrays, stored as a flat array of values plus offsets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

_GOLDEN_RATIO_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 2**64))
_SPAN_BATCH_SIZE = 1 << 14


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return each item's start offset in the flat array, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the parent item for each element of the flat array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of consecutive runs in which all ``keys`` are constant."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices of total size up to ``max_size``; an oversized item gets its own."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def to_string_array(values: pa.Array | pa.ChunkedArray | list) -> pa.LargeStringArray:
    """Convert values to a contiguous string array, replacing nulls with empty strings."""
    if isinstance(values, list):
        values = pa.array(values, pa.large_string())
    values = values.cast(pa.large_string()).fill_null("")
    return values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values


def get_utf8_buffers(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the UTF-8 bytes and each string's offset into it."""
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def batch_by_bytes(
    texts: pa.LargeStringArray, max_bytes: int
) -> Iterator[pa.LargeStringArray]:
    """Yield the texts in order, batched by byte size rather than row count."""
    for batch_slice in slice_by_size(np.diff(get_utf8_buffers(texts)[1]), max_bytes):
        yield texts[batch_slice]


def byte_lookup_table(byte_values: bytes) -> np.ndarray:
    """Build a boolean lookup table for testing whether a byte is in ``byte_values``."""
    return np.isin(np.arange(256), list(byte_values))


def find_true_spans(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of maximal runs of True in ``mask``, split at ``offsets``."""
    padded = np.concatenate([[False], mask, [False]])
    is_boundary = padded[:-1] != padded[1:]
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary & padded[1:]), np.flatnonzero(
        is_boundary & padded[:-1]
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to uint64 values so each input bit affects all output bits."""
    values = values ^ (values >> np.uint64(30))
    values *= _MIX_MULTIPLIER_1
    values ^= values >> np.uint64(27)
    values *= _MIX_MULTIPLIER_2
    values ^= values >> np.uint64(31)
    return values


def hash_rows(values: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each row of 64-bit values along the last axis."""
    position_salts = (
        np.arange(1, values.shape[-1] + 1, dtype=np.uint64) * GOLDEN_RATIO_64
    )
    return mix64(values.view(np.uint64) + position_salts).sum(axis=-1, dtype=np.uint64)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of ``data[start:end]`` for each span. Spans must be in ascending order.

    ``ends`` may have multiple rows to hash several spans per start. This is a polynomial rolling
    hash, so a span of any length is computed from two prefix sums.
    """
    hashes = np.empty(ends.shape, np.uint64)
    powers = inverse_powers = np.empty(0, np.uint64)
    for batch_start in range(0, len(starts), _SPAN_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _SPAN_BATCH_SIZE)
        rel_starts = starts[batch] - starts[batch_start]
        rel_ends = ends[..., batch] - starts[batch_start]
        size = int(rel_ends.max())
        if size >= len(powers):
            powers = np.cumprod(np.full(size + size // 4 + 1, GOLDEN_RATIO_64))
            inverse_powers = np.cumprod(np.full(len(powers), _GOLDEN_RATIO_INVERSE))
        prefix_sums = np.zeros(size + 1, np.uint64)
        np.cumsum(
            (data[starts[batch_start] :][:size] + np.uint64(1)) * powers[:size],
            out=prefix_sums[1:],
        )
        hashes[..., batch] = mix64(
            (prefix_sums[rel_ends] - prefix_sums[rel_starts])
            * inverse_powers[rel_starts]
        )
    return hashes
