"""Weighted bags (multisets) of word shingles and their BagMinHash signatures (Ertl, 2018).

The weight of a shingle is its occurrence count. The weighted Jaccard similarity of two bags is
the sum of the element-wise minimum weights divided by the sum of the element-wise maximum weights.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lakewarden.llm.arrays import (
    GOLDEN_RATIO_64,
    byte_lookup_table,
    hash_spans,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    find_true_spans,
    get_utf8_buffers,
)

_IS_WORD_BYTE = ~byte_lookup_table(b" \t\n\v\f\r")
_PROCESS_BATCH_SIZE = 1 << 15
_SHARED_BATCH_SIZE = 2048

# Layout of a point's 64 random bits: signature component, weight unit and inter-arrival time.
_POINT_DTYPE = np.dtype([("slot", "<u2"), ("unit", "<u2"), ("gap", "<u4")])


@dataclass(frozen=True)
class Bags:
    """The distinct ``shingles`` of ``count`` texts, each with its ``bag`` index and weight."""

    count: int
    bag: np.ndarray
    shingles: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, texts: pa.LargeStringArray, shingle_size: int) -> "Bags":
        """Build bags from lowercased, whitespace-delimited words.

        A text with fewer than ``shingle_size`` words produces a single shingle.
        """
        data, offsets = get_utf8_buffers(pc.utf8_lower(texts))
        starts, ends = find_true_spans(_IS_WORD_BYTE[data], offsets)
        word_counts = np.diff(np.searchsorted(starts, offsets))
        # Zero-pad each text so that its shingles do not cross into the next text.
        padded_offsets = lengths_to_offsets(word_counts + shingle_size)
        word_hashes = np.zeros(padded_offsets[-1] + shingle_size, np.uint64)
        word_hashes[concat_ranges(padded_offsets[:-1], word_counts)] = hash_spans(
            data, starts, ends
        )
        rolling_hashes = np.zeros(padded_offsets[-1], np.uint64)
        for word_idx in range(shingle_size):
            rolling_hashes *= GOLDEN_RATIO_64
            rolling_hashes += word_hashes[word_idx:][: len(rolling_hashes)]
        shingle_counts = np.maximum(word_counts - shingle_size + 1, 1)
        shingles = rolling_hashes[concat_ranges(padded_offsets[:-1], shingle_counts)]
        for start, stop in pairwise(lengths_to_offsets(shingle_counts)):
            shingles[start:stop].sort()
        bag_ids = parent_indices(shingle_counts)
        runs = run_offsets(bag_ids, shingles)
        return cls(
            len(texts), bag_ids[runs[:-1]], mix64(shingles[runs[:-1]]), np.diff(runs)
        )

    def digests(self) -> np.ndarray:
        """Return a 128-bit fingerprint per bag, as two 64-bit values, for equality checks."""
        hashes = mix64(self.shingles + self.weights.view(np.uint64))
        hash_pairs = np.column_stack([hashes, mix64(hashes + GOLDEN_RATIO_64)])
        return np.add.reduceat(hash_pairs, run_offsets(self.bag)[:-1])

    def occurrences(self) -> tuple[np.ndarray, np.ndarray]:
        """Expand bags into sets with one element per shingle occurrence, preserving similarity."""
        occurrence_idx = concat_ranges(0, self.weights).view(np.uint64)
        shingle_idx = parent_indices(self.weights)
        return self.bag[shingle_idx], mix64(self.shingles[shingle_idx] + occurrence_idx)

    def similarities(self) -> np.ndarray:
        """Return the exact pairwise weighted Jaccard similarity matrix."""
        bag_ids, elements = self.occurrences()
        order = np.argsort(elements)
        doc_freq = np.diff(run_offsets(elements[order]))
        rows = bag_ids[order][np.repeat(doc_freq > 1, doc_freq)]
        columns = parent_indices(doc_freq[doc_freq > 1])
        intersections = np.zeros((self.count, self.count))
        for start, stop in pairwise(run_offsets(columns // _SHARED_BATCH_SIZE)):
            incidence = np.zeros(
                (self.count, columns[stop - 1] - columns[start] + 1), np.float32
            )
            incidence[rows[start:stop], columns[start:stop] - columns[start]] = 1
            intersections += incidence @ incidence.T
        sizes = np.bincount(bag_ids)
        np.fill_diagonal(intersections, sizes)
        return intersections / (sizes[:, None] + sizes - intersections)

    def signatures(self, signature_size: int) -> np.ndarray:
        """Compute a BagMinHash signature of ``signature_size`` components for each bag.

        Two bags match on each component with probability equal to their similarity.

        Each unit of a shingle's weight is a rate-1 Poisson process whose points are assigned to
        random components, and each component keeps its minimum arrival time. Units are simulated
        in tiers (1, 2, 3-4, 5-8...) rather than individually: a tier is a single process with
        their combined rate, and each point is assigned to a random unit and accepted if the bag
        has that unit. The cost is therefore logarithmic in the weight.
        """
        tier_counts = np.frexp(self.weights - 1)[1] + 1
        shingle_idx = parent_indices(tier_counts)
        tier = concat_ranges(0, tier_counts)
        lower_bounds = (1 << tier) >> 1
        rates = (1 << tier) - lower_bounds
        seeds = mix64(self.shingles[shingle_idx] + tier.view(np.uint64))
        processes = (
            self.bag[shingle_idx],
            seeds,
            rates,
            (self.weights[shingle_idx] - lower_bounds) / rates,
        )
        min_times = np.full((self.count, signature_size), np.inf)
        for start in range(0, len(seeds), _PROCESS_BATCH_SIZE):
            _simulate_poisson_processes(
                min_times,
                *(values[start:][:_PROCESS_BATCH_SIZE] for values in processes)
            )
        return min_times


def _simulate_poisson_processes(
    min_times: np.ndarray,
    bag_ids: np.ndarray,
    seeds: np.ndarray,
    rates: np.ndarray,
    accept_probs: np.ndarray,
) -> None:
    """Update ``min_times`` in place with the arrival times of the given Poisson processes.

    ``accept_probs`` is the fraction of each process's weight units that its bag contains.
    A process stops once it passes its bag's largest component, as later points have no effect.
    Points are always drawn in the same batch sizes, so a shingle's arrival times are bitwise
    identical in all bags.
    """
    signature_size = min_times.shape[1]
    min_times, bag_ids = min_times[bag_ids[0] : bag_ids[-1] + 1], bag_ids - bag_ids[0]
    elapsed, num_drawn = np.zeros(len(bag_ids)), 0
    while len(bag_ids):
        counters = np.arange(
            num_drawn + 1, num_drawn + 2 + num_drawn // 3, dtype=np.uint64
        )
        bits = mix64(seeds + counters[:, None] * GOLDEN_RATIO_64)
        gap, unit, slot = (
            bits.view(_POINT_DTYPE)[name] for name in ("gap", "unit", "slot")
        )
        times = elapsed - np.cumsum(np.log((gap + 0.5) / 2**32), axis=0) / rates
        component_idx = bag_ids * signature_size + (
            slot.astype(np.int64) * signature_size >> 16
        )
        accepted_times = np.where(unit < accept_probs * 2**16, times, np.inf)
        np.minimum.at(
            min_times.reshape(-1), component_idx.ravel(), accepted_times.ravel()
        )
        active = np.flatnonzero(times[-1] < min_times.max(axis=1)[bag_ids])
        bag_ids, seeds, rates, accept_probs, elapsed = (
            v[active] for v in (bag_ids, seeds, rates, accept_probs, times[-1])
        )
        num_drawn += len(counters)
